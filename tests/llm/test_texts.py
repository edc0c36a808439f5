"""Test the text array helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_words
from tradeloom.llm.texts import (
    CHUNK_BYTES,
    byte_ngrams,
    fold_case,
    iter_text_chunks,
    window_hashes,
    word_hashes,
)

TEXTS = st.lists(st.none() | st.text("aAbÉé\0 \n\x0b😀", max_size=40), max_size=8)
HYPOTHESIS_SETTINGS = settings(database=None, deadline=None, derandomize=True)


def convert_to_rows(convert, texts):
    return [
        row.tolist()
        for _, chunk in iter_text_chunks(pa.array(texts, pa.string()))
        for row in convert(chunk)
    ]


def assert_one_to_one(hashed_rows, reference_rows):
    assert list(map(len, hashed_rows)) == list(map(len, reference_rows))
    pairs = {pair for rows in zip(hashed_rows, reference_rows) for pair in zip(*rows)}
    assert (
        len(pairs)
        == len({pair[0] for pair in pairs})
        == len({pair[1] for pair in pairs})
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_word_and_window_hashes_match_only_for_equal_inputs(texts):
    words = [split_words(text, lower=True) for text in texts]
    assert_one_to_one(convert_to_rows(word_hashes, texts), words)
    bigram_hashes = convert_to_rows(
        lambda chunk: window_hashes(word_hashes(chunk), 2), texts
    )
    assert_one_to_one(bigram_hashes, [list(zip(row, row[1:])) for row in words])


def test_every_byte_of_long_word_affects_hash():
    variants = ["a" * offset + "b" + "a" * (99 - offset) for offset in range(100)]
    assert len(set(convert_to_rows(word_hashes, [" ".join(variants)])[0])) == 100


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_byte_ngrams_do_not_cross_text_boundaries(texts):
    padded = [b"\xff\xff" + (text or "").encode() + b"\xff" for text in texts]
    expected = [
        [int.from_bytes(data[offset : offset + 3]) for offset in range(len(data) - 2)]
        for data in padded
    ]
    assert convert_to_rows(lambda chunk: byte_ngrams(chunk, 3, 0xFF), texts) == expected


def test_chunks_contain_each_text_once_without_splitting():
    texts = ["skipped", "a" * CHUNK_BYTES, None, "b" * 3 * CHUNK_BYTES, "c", ""]
    chunks = list(
        iter_text_chunks(
            pa.chunked_array(
                [pa.array(texts)[1:4], pa.array([], pa.string()), texts[4:]]
            )
        )
    )
    assert [(rows.start, rows.stop) for rows, _ in chunks] == [(0, 1), (1, 3), (3, 5)]
    assert [row.tobytes().decode() for _, chunk in chunks for row in chunk] == [
        text or "" for text in texts[1:]
    ]


def test_case_folding_preserves_byte_offsets():
    folded = fold_case(np.frombuffer("ÉCOLE ЖУК İ ẞ 中".encode(), np.uint8))
    assert folded.tobytes().decode() == "école жук İ ẞ 中"
