"""Feature extraction for the quality classifier's two co-training views: content and metadata."""

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, lit, xxhash64

from tradeloom.llm.texts import (
    Ragged,
    sorted_distinct,
    iter_text_chunks,
    window_hashes,
    word_hashes,
)

VIEWS = ("content", "metadata")

# Byte groups whose relative frequencies are used as features. All other bytes form one additional group.
_BYTE_GROUPS = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\r\n",
    b".,;:'\"-()",
    b"!?",
    b"#*$%&@^~=+",
    b"|<>[]{}/\\_",
)
_BYTE_TO_GROUP = np.array(
    [
        next(
            (i for i, group in enumerate(_BYTE_GROUPS) if byte in group),
            len(_BYTE_GROUPS),
        )
        for byte in range(256)
    ]
)
_WORD_BUCKETS = 64
_CATEGORY_BUCKETS = 64
# Repetition is counted within passages of this many words, since any long text eventually repeats most of its words.
_PASSAGE_WORDS = 256


def category_hashes(columns: Sequence[str]) -> Column:
    """Hash a row's categorical metadata, such as its source. Null is treated as its own category."""
    return array(*(xxhash64(lit(name), name) for name in columns)).cast("array<long>")


def view_features(texts: pa.Array, categories: pa.Array) -> list[np.ndarray]:
    """Return a feature matrix for each of the ``VIEWS``, with one row per text. Values range from about 0 to 1."""
    hashes = categories.flatten().to_numpy().reshape(len(texts), -1)
    chunk_features = [
        (_content_features(chunk), _metadata(chunk, hashes[rows]))
        for rows, chunk in iter_text_chunks(texts)
    ]
    return [
        np.concatenate(matrices).astype(np.float32) for matrices in zip(*chunk_features)
    ]


def _content_features(texts: Ragged) -> np.ndarray:
    """Compute relative frequencies of byte groups, repeated words and trigrams, and word hash buckets."""
    words, ratios = word_hashes(texts), []
    for text_bytes, doc_words, trigrams in zip(texts, words, window_hashes(words, 3)):
        n_words = max(len(doc_words), 1)
        group_ratios = np.bincount(
            _BYTE_TO_GROUP, np.bincount(text_bytes, minlength=256)
        ) / max(len(text_bytes), 1)
        passage_ids = np.arange(len(doc_words), dtype=np.uint64) // _PASSAGE_WORDS
        repeat_counts = [
            len(hashes) - len(sorted_distinct(hashes + passage_ids[: len(hashes)]))
            for hashes in (doc_words, trigrams)
        ]
        repeat_counts.append(np.count_nonzero(doc_words[1:] == doc_words[:-1]))
        bucket_counts = np.bincount(
            doc_words.view(np.int64) & (_WORD_BUCKETS - 1), minlength=_WORD_BUCKETS
        )
        ratios.append(
            np.concatenate(
                [
                    group_ratios,
                    np.array(repeat_counts) / n_words,
                    bucket_counts / n_words,
                ]
            )
        )
    ratios = np.array(ratios)
    return np.hstack([ratios, np.sqrt(ratios[:, :-_WORD_BUCKETS])])


def _metadata(texts: Ragged, category_hashes: np.ndarray) -> np.ndarray:
    """Compute features from metadata typical of a crawl index: raw and compressed size, layout and categories."""
    n_bytes = texts.lengths + 1
    n_compressed_bytes = np.array(
        [len(zlib.compress(text_bytes, 1)) for text_bytes in texts]
    )
    n_lines, n_words = (
        texts.where(texts.values == ord(separator)).lengths + 1 for separator in "\n "
    )
    sizes = np.stack(
        [
            np.log(n_bytes) / 8,
            np.log(n_bytes / n_lines) / 8,
            np.log(n_bytes / n_words) / 2,
        ],
        axis=1,
    )
    sizes = np.hstack([sizes, np.minimum(n_compressed_bytes / n_bytes, 1)[:, None]])
    left_indices, right_indices = np.triu_indices(sizes.shape[1])
    category_features = np.zeros((len(texts), _CATEGORY_BUCKETS))
    np.put_along_axis(
        category_features, category_hashes % _CATEGORY_BUCKETS, 0.1, axis=1
    )
    return np.hstack(
        [sizes, sizes[:, left_indices] * sizes[:, right_indices], category_features]
    )
