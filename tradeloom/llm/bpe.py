"""Streaming byte-pair encoding (BPE) with bounded lookahead, and incremental decoding.

A merge list bounds how far back a later symbol can change the tokenization (Berglund and van der Merwe,
"Formalizing BPE tokenization", 2023). The transducer computes that bound, keeps a fixed-size buffer and emits each
token once it can no longer change, so a word of any length is merged in constant memory. Texts are processed in
small chunks, and each task keeps a size-limited cache of the segments it has already tokenized.

Vocabularies are byte-level ``tokenizer.json`` files. Normalization and pre-tokenization are delegated to the
tokenizers library, so the Unicode tables match those used to train the vocabulary.
"""

import codecs
import json
import re
import string
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from tradeloom.llm.texts import Ragged, between, iter_text_chunks
from tradeloom.operators.selections import quoted_column_names

# Byte-level vocabularies map these bytes to their own code points, and all other bytes to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)))
}

# A supported tokenizer must split this text into the same words whether it is passed whole or in segments.
_PROBE_TEXT = "It's  a\ttest.\n\n Of 12, or ((more)) a-b é 中\n x \n"

_NO_MERGE = 1 << 29
_CHUNK_BYTES = 2 << 20
_MEMO_BYTES, _MEMO_ENTRY_BYTES = 64 << 20, 128
_TOKENS_PER_BATCH = 1 << 16
_ROWS_PER_BATCH = 256
_ID_TYPES = {False: "array<int>", True: "binary"}


class MergeTransducer:
    """Applies BPE merges to a stream of symbols. ``merges`` holds (left, right, merged) ids in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        left_ids, right_ids, self._products = (
            np.array(merges, np.int64).reshape(-1, 3).T
        )
        pairs = left_ids << 32 | right_ids
        self._pairs = np.append(np.sort(pairs), 2**63 - 1)
        self._ranks = np.append(np.argsort(pairs), _NO_MERGE)
        self._widths: dict[int, int] = {}
        used_ids: set[int] = set()
        for left, right, merged in merges:
            if merged in used_ids:
                raise ValueError(
                    "the merge list makes a token after using it, so its lookahead has no bound"
                )
            used_ids |= {left, right}
            self._widths[merged] = self._width(left) + self._width(right)
        self.lookahead = self._sufficient_lookahead(merges)
        self.capacity = 6 * self.lookahead + max(self._widths.values(), default=1)

    def transduce(self, symbols: Iterator[int]) -> Iterator[int]:
        """Yield the tokens of one word, buffering at most ``capacity`` symbols."""
        buffer = []
        while buffer := [*buffer, *islice(symbols, self.capacity - len(buffer))]:
            n_stable = len(buffer) - self.lookahead * (len(buffer) == self.capacity)
            for token in self._merged(
                Ragged.of_lengths(np.array(buffer), [len(buffer)])
            ).values.tolist():
                if (n_stable := n_stable - self._width(token)) < 0:
                    break
                del buffer[: self._width(token)]
                yield token

    def transduce_all(self, words: Ragged) -> Ragged:
        """Tokenize a batch of words. Merging is vectorized for words shorter than ``capacity``."""
        buckets = np.where(
            words.lengths < self.capacity, np.log2(words.lengths + 1).astype(int), -1
        )
        streamed = [
            list(self.transduce(iter(word)))
            for word in words.take(np.flatnonzero(buckets < 0))
        ]
        groups = (
            words.take(np.flatnonzero(buckets == bucket))
            for bucket in np.unique(buckets[buckets >= 0])
        )
        tokens = [
            pa.array(streamed, pa.large_list(pa.int32())),
            *(self._merged(group).to_arrow() for group in groups),
        ]
        return Ragged.from_arrow(pa.concat_arrays(tokens)).take(
            np.argsort(np.argsort(buckets, kind="stable"))
        )

    def _width(self, token: int) -> int:
        return self._widths.get(token, 1)

    def _sufficient_lookahead(self, merges: Sequence[tuple[int, int, int]]) -> int:
        """Return an upper bound on the number of trailing symbols whose tokenization future input can change.

        The unstable suffix starts at the end of the buffer and grows one token to the left whenever a merge can
        join that token to the first unstable one. Merges apply in rank order, so one pass finds the longest such
        chain. ``suffix_lengths`` maps each token to the maximum length of an unstable suffix that starts with it.
        """
        suffix_lengths: dict[int, int] = {}
        for left, right, merged in merges:
            suffix_lengths[left] = max(
                suffix_lengths.get(left, 0),
                suffix_lengths.get(right, 0) + self._width(left),
            )
            suffix_lengths[merged] = max(
                suffix_lengths.get(merged, 0), suffix_lengths[left]
            )
        return max(suffix_lengths.values(), default=0)

    def _merged(self, buffers: Ragged) -> Ragged:
        """Repeatedly merge the lowest-rank pairs in each buffer, left to right, until no merge applies."""
        terminated = buffers.closed_by(-1)
        tokens = terminated.values.astype(np.int64)
        offsets = terminated.offsets
        ranks = self._rank_of(tokens, np.roll(tokens, -1))
        while (min_ranks := np.minimum.reduceat(ranks, offsets[:-1])).min() < _NO_MERGE:
            idx = np.flatnonzero(
                ranks
                == np.repeat(
                    np.minimum(min_ranks, _NO_MERGE - 1), offsets[1:] - offsets[:-1]
                )
            )
            if (overlaps := idx[1:] - idx[:-1] == 1).any():
                run_starts = np.maximum.accumulate(
                    idx * np.concatenate([[True], ~overlaps])
                )
                idx = idx[(idx - run_starts) % 2 == 0]
            tokens[idx] = self._products[ranks[idx]]
            tokens = np.delete(tokens, idx + 1)
            ranks = np.delete(ranks, idx + 1)
            offsets = offsets - idx.searchsorted(offsets)
            idx = idx - np.arange(len(idx))
            changed = np.concatenate([idx - 1, idx])
            ranks[changed] = self._rank_of(tokens[changed], tokens[changed + 1])
        return Ragged(tokens.astype(np.int32), offsets).where(tokens >= 0)

    def _rank_of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pairs = left_ids << 32 | right_ids
        idx = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[idx] == pairs, self._ranks[idx], _NO_MERGE)


@dataclass(frozen=True)
class Vocabulary:
    """Token ids, merges and encoding and decoding settings loaded from a tokenizer file."""

    ids: dict[str, int]
    added_ids: dict[str, int]
    word_end: str
    transducer: MergeTransducer
    normalizer: Normalizer | None
    pre_tokenizer: PreTokenizer
    has_decoder: bool

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a byte-level BPE tokenizer file on the driver. Raise ``ValueError`` for unsupported options."""
        source = Path(path).read_text(encoding="utf-8")
        spec = json.loads(source)
        tokenizer = Tokenizer.from_str(source)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        decoder = spec["decoder"]
        ids = model["vocab"]
        word_end = model.get("end_of_word_suffix") or ""
        if (
            model["type"] != "BPE"
            or '"ByteLevel"' not in json.dumps(spec["pre_tokenizer"])
            or any(
                symbol not in ids or symbol + word_end not in ids
                for symbol in _CHAR_TO_BYTE
            )
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            )
            or (
                spec["normalizer"]
                and any(token["normalized"] for token in added_tokens)
            )
            or (decoder and decoder["type"] != "ByteLevel")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        transducer = MergeTransducer(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        )
        added_ids = {token["content"]: token["id"] for token in added_tokens}
        vocab = cls(
            ids,
            added_ids,
            word_end,
            transducer,
            tokenizer.normalizer,
            tokenizer.pre_tokenizer,
            bool(decoder),
        )
        segments, _ = _split_segments(
            next(iter_text_chunks(pa.array([_PROBE_TEXT])))[1], []
        )
        if vocab.words(_PROBE_TEXT) != [
            word for segment in segments.to_pylist() for word in vocab.words(segment)
        ]:
            raise ValueError(
                f"{path} does not end its words at white space and punctuation"
            )
        return vocab

    def words(self, text: str) -> list[str]:
        """Normalize and pre-tokenize text into words with one character per byte. Added tokens are not split."""
        if text in self.added_ids:
            return [text]
        normalized = (
            self.normalizer.normalize_str(text) if self.normalizer is not None else text
        )
        return [word for word, _ in self.pre_tokenizer.pre_tokenize_str(normalized)]

    def tokens_of_each(self, segments: pa.Array) -> Ragged:
        """Encode text segments. Each segment must be a single added token or contain no added tokens."""
        words = self._words_of_each(segments)
        return self.transducer.transduce_all(self._symbols(words.flatten())).joined(
            words.offsets.to_numpy()
        )

    def _words_of_each(self, segments: pa.Array) -> pa.ListArray:
        """Split segments into words.

        If the tokenizer treats a space followed by the lowercase ASCII alphabet as one word, it does the same for
        any segment matching ``^ [a-z]+$``, so those segments can skip the tokenizer call.
        """
        prefix, letters, suffix = " ".join(
            self.words(f" {string.ascii_lowercase}")
        ).rpartition(string.ascii_lowercase)
        fast_path_mask = pc.and_(
            pc.match_substring_regex(segments, "^ [a-z]+$"),
            bool(letters) and not suffix,
        )
        words = [
            f"{prefix}{segment[1:]}".split() if use_fast_path else self.words(segment)
            for segment, use_fast_path in zip(
                segments.to_numpy(False), fast_path_mask.to_numpy(False)
            )
        ]
        return pa.array(words, pa.list_(pa.string()))

    def _symbols(self, words: pa.Array) -> Ragged:
        """Convert words to symbol ids, applying the end-of-word suffix to the last byte of each word.

        An added token becomes a single symbol that is never merged.
        """
        codepoints = np.frombuffer(
            "".join(words.to_numpy(False)).encode("utf-32-le"), "<u4"
        )
        chars = Ragged.of_lengths(codepoints, pc.utf8_length(words).to_numpy())
        inner_ids, end_ids = (
            [self.ids.get(chr(i) + suffix, 0) for i in range(0x200)]
            for suffix in ("", self.word_end)
        )
        symbols = np.take(inner_ids, codepoints, mode="clip")
        ends = chars.offsets[1:] - 1
        symbols[ends] = np.take(end_ids, codepoints[ends], mode="clip")
        keep_mask = np.ones(len(symbols), bool)
        for row in np.flatnonzero(
            pc.is_in(words, pa.array(list(self.added_ids), pa.string()))
        ):
            symbols[ends[row]], keep_mask[chars.offsets[row] : ends[row]] = (
                self.added_ids[words[row].as_py()],
                False,
            )
        return chars.like(symbols).where(keep_mask)

    def token_bytes(self, readable: bool) -> pa.Array:
        """Build a lookup table by token id: decoded bytes if ``readable``, otherwise a space and the token string."""
        table = [b""] * (max(chain(self.ids.values(), self.added_ids.values())) + 1)
        for token, token_id in (self.ids | self.added_ids).items():
            if not readable:
                table[token_id] = f" {token}".encode()
            elif token in self.added_ids:
                table[token_id] = token.encode()
            else:
                stem = token.removesuffix(self.word_end)
                table[token_id] = bytes(map(_CHAR_TO_BYTE.get, stem)) + b" " * (
                    stem != token
                )
        return pa.array(table, pa.binary())


class StreamEncoder:
    """Encodes successive text chunks to token ids, using a segment cache that is cleared when full."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._forget()

    def feed(self, text: Ragged) -> Ragged:
        """Return the token ids for a chunk of complete texts, given as UTF-8 bytes."""
        if self._memo_bytes > _MEMO_BYTES:
            self._forget()
        segments, text_offsets = _split_segments(text, list(self._vocabulary.added_ids))
        encoded = segments.dictionary_encode()
        index = self._numbers
        rows = np.array(
            [
                index.setdefault(segment, len(index))
                for segment in encoded.dictionary.to_numpy(False)
            ],
            int,
        )
        cache_misses = encoded.dictionary.filter(rows >= len(self._tokens))
        self._tokens = pa.concat_arrays(
            [self._tokens, self._vocabulary.tokens_of_each(cache_misses).to_arrow()]
        )
        self._memo_bytes += cache_misses.nbytes + _MEMO_ENTRY_BYTES * len(cache_misses)
        return Ragged.from_arrow(
            self._tokens.take(rows[encoded.indices.to_numpy()])
        ).joined(text_offsets)

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._tokens, self._memo_bytes = pa.array([], pa.large_list(pa.int32())), 0


class StreamDecoder:
    """Incrementally decodes the token ids of one text.

    A token may end in the middle of a UTF-8 character. The decoder buffers up to three pending bytes and tracks
    whether the space before the first raw token string still needs stripping. Invalid sequences become U+FFFD.
    """

    def __init__(self, token_bytes: pa.Array, readable: bool):
        self._token_bytes = token_bytes
        self._bytes_to_drop = 0 if readable else 1
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray) -> str:
        """Decode the next ids and return any completed characters. Out-of-vocabulary ids are skipped."""
        tokens = self._token_bytes.take(
            ids[(ids >= 0) & (ids < len(self._token_bytes))]
        )
        if not tokens.total_values_length:
            return ""
        data = tokens.buffers()[2][
            self._bytes_to_drop : tokens.total_values_length
        ].to_pybytes()
        self._bytes_to_drop = 0
        return self._characters.decode(data)

    def finish(self) -> str:
        """Flush the decoder, replacing any incomplete trailing character with U+FFFD."""
        return self._characters.decode(b"", final=True)


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Replace the ``text`` column with token ``ids``, without adding special tokens, truncating or padding.

    The ids are an array or, if ``packed``, little-endian 32-bit integers in the training shard format. Special
    tokens that appear in the text map to their own ids. All rows are preserved, and null text produces no tokens.
    No shuffle is required.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_batches(batches, vocabulary, packed)

    return _replace_column(docs, "text", {"ids": _ID_TYPES[packed]}, encode)


def decode_texts(
    encoded_df: DataFrame, vocabulary: Vocabulary, readable: bool | None = None
) -> DataFrame:
    """Replace the ``ids`` column, in either :func:`encode_texts` format, with the decoded ``text``.

    The default follows the tokenizer file: if it defines no decoder, the output is the raw token strings joined by
    spaces. ``readable=True`` returns the normalized text instead, with each end-of-word suffix replaced by a space.
    All rows are preserved. Null ids decode to an empty string, and unknown or truncated ids are skipped.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.drop_columns("ids")
            for batch in _decode_batches(batches, vocabulary, readable)
        )

    return _replace_column(encoded_df, "ids", {"text": "string"}, decode)


def encode_and_decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    readable: bool | None = None,
) -> DataFrame:
    """Add ``ids`` as in :func:`encode_texts`, and replace ``text`` with their :func:`decode_texts` output.

    Both steps run in one Python worker, which halves the memory a task needs outside the JVM.
    """

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decode_batches(
            _encode_batches(batches, vocabulary, packed), vocabulary, readable
        )

    return _replace_column(
        docs, "text", {"ids": _ID_TYPES[packed], "text": "string"}, round_trip
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, packed: bool
) -> Iterator[pa.RecordBatch]:
    encoder = StreamEncoder(vocabulary)
    for batch in batches:
        for rows, text in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            ids = encoder.feed(text)
            column = (
                pa.array([row.tobytes() for row in ids])
                if packed
                else ids.to_arrow().cast(pa.list_(pa.int32()))
            )
            yield batch[rows].append_column("ids", column).drop_columns("text")


def _decode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, readable: bool | None
) -> Iterator[pa.RecordBatch]:
    readable = vocabulary.has_decoder if readable is None else readable
    token_bytes = vocabulary.token_bytes(readable)

    def decode(scalar: pa.Scalar) -> str:
        if not scalar.is_valid:
            return ""
        if isinstance(scalar, pa.ListScalar):
            ids = scalar.values.drop_null().to_numpy()
        else:
            ids = np.frombuffer(scalar.as_buffer(), "<u4", scalar.as_buffer().size // 4)
        decoder = StreamDecoder(token_bytes, readable)
        parts = [
            decoder.feed(ids[i : i + _TOKENS_PER_BATCH])
            for i in range(0, len(ids), _TOKENS_PER_BATCH)
        ]
        return "".join([*parts, decoder.finish()])

    for batch in batches:
        for chunk in (
            batch[i : i + _ROWS_PER_BATCH]
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        ):
            yield chunk.append_column("text", pa.array(map(decode, chunk["ids"])))


def _split_segments(
    text: Ragged, added_tokens: Sequence[str]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed word boundaries. Return the segments and the index of each text's first segment.

    Boundaries fall between a visible character and a space or line feed, between an ASCII letter and punctuation,
    and around added tokens. No UTF-8 whitespace character has a lead byte of C3 to DF, E0 or E4 to EF.
    """
    data = np.concatenate([np.zeros(3, np.uint8), text.values, np.zeros(1, np.uint8)])
    prev3, prev2, prev1, current = (
        data[offset : len(data) - 3 + offset] for offset in range(4)
    )
    after_visible = between(prev1, "!", "~") | between(prev2, 0xC3, 0xDF)
    after_visible |= (prev3 == 0xE0) | between(prev3, 0xE4, 0xEF)
    is_boundary = after_visible & ((current == ord(" ")) | (current == ord("\n")))
    is_boundary |= between(prev1 | 0x20, "a", "z") & (
        between(current, "!", "/") | between(current, ":", "@")
    )
    added_token_pattern = re.compile(
        "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True))).encode()
    )
    for start, end in pairwise(text.offsets.tolist() if added_tokens else []):
        for match in added_token_pattern.finditer(text.values, start, end):
            is_boundary[match.start() : match.end()] = False
            is_boundary[list(match.span())] = True
    is_boundary[text.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(text.values)
    )
    return segments, np.searchsorted(offsets, text.offsets)


def _replace_column(
    df: DataFrame, input_col: str, new_types: Mapping[str, str], transform: Callable
) -> DataFrame:
    """Replace ``input_col`` using ``mapInArrow``. The input and new columns come last in their respective batches."""
    # Temporarily rename passthrough columns to their positions, since mapInArrow rejects some column names.
    passthrough = df.drop(input_col, *new_types)
    renamed = df.select(*quoted_column_names(passthrough), input_col).toDF(
        *map(str, range(len(passthrough.columns))), input_col
    )
    schema = (
        renamed.drop(input_col)
        .withColumns({name: lit(None).cast(dtype) for name, dtype in new_types.items()})
        .schema
    )
    return renamed.mapInArrow(transform, schema).toDF(*passthrough.columns, *new_types)
