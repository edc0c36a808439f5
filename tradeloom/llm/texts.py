"""Vectorized tokenization and hashing of texts stored as flat arrays, avoiding per-word loops."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are processed in chunks of about this size, which keeps a task's arrays small and in cache.
CHUNK_BYTES = 1 << 19

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Lowercase lookup table for code points below U+0800, where both cases take two bytes in UTF-8.
_TWO_BYTE_LOWER = np.array(
    [
        ord(small) if len((small := chr(point).lower()).encode()) == 2 else point
        for point in range(0x800)
    ],
    np.uint16,
)


@dataclass(frozen=True)
class Ragged:
    """A ragged array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split ``values`` into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, list_array: pa.LargeListArray) -> "Ragged":
        """Create a view of an Arrow list array, which must not contain nulls."""
        return cls.of_lengths(
            list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()
        )

    def to_arrow(self) -> pa.LargeListArray:
        """Return a view of the rows as an Arrow list array."""
        return pa.LargeListArray.from_arrays(self.offsets, self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def like(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the given values and the same row offsets."""
        return Ragged(values, self.offsets)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index. Indices may be unordered or repeated."""
        return Ragged.from_arrow(self.to_arrow().take(indices))

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate the rows between consecutive ``group_offsets``. The last offset must be the row count."""
        return Ragged(self.values, self.offsets[group_offsets])

    def closed_by(self, terminator: int) -> "Ragged":
        """Append ``terminator`` to every row."""
        return Ragged.of_lengths(
            np.insert(self.values, self.offsets[1:], terminator), self.lengths + 1
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, keeping each in its original row."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` (one scalar or vector per value) by row. Empty rows sum to zero."""
        non_empty = self.lengths > 0
        totals = np.zeros((len(self), *weights.shape[1:]))
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], axis=0
        )
        return totals


def iter_text_chunks(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, Ragged]]:
    """Yield the row slice and UTF-8 bytes of each chunk. Texts are never split, and nulls are treated as empty."""
    row_offset = 0
    for array in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        if not len(array):
            continue
        array = array.cast(pa.large_binary())
        array = array.fill_null(b"") if array.null_count else array
        offsets = np.frombuffer(
            array.buffers()[1], np.int64, len(array) + 1, 8 * array.offset
        )
        data = np.frombuffer(array.buffers()[2] or b"", np.uint8)
        start = 0
        while start < len(array):
            end = min(
                len(array), int(np.searchsorted(offsets, offsets[start] + chunk_bytes))
            )
            bounds = offsets[start : end + 1]
            yield slice(row_offset + start, row_offset + end), Ragged(
                data[bounds[0] : bounds[-1]], bounds - bounds[0]
            )
            start = end
        row_offset += len(array)


def between(
    data: np.ndarray, lower_bound: int | str, upper_bound: int | str
) -> np.ndarray:
    """Return a mask of the bytes within the inclusive bounds, given as integers or characters."""
    low, high = (
        ord(bound) if isinstance(bound, str) else bound
        for bound in (lower_bound, upper_bound)
    )
    return data - np.uint8(low) <= high - low


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters only."""
    return data + between(data, "A", "Z") * np.uint8(32)


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lowercase Latin, Greek, Cyrillic and Armenian letters, preserving byte offsets."""
    folded = lower_ascii(data)
    lead_idx = np.flatnonzero(between(data[:-1], 0xC2, 0xDF))
    lowercase = _TWO_BYTE_LOWER[
        (data[lead_idx].astype(np.uint16) & 0x1F) << 6 | data[lead_idx + 1] & 0x3F
    ]
    folded[lead_idx], folded[lead_idx + 1] = (
        0xC0 | lowercase >> 6,
        0x80 | lowercase & 0x3F,
    )
    return folded


def find_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of runs of true values in ``mask``, splitting runs at ``boundaries``."""
    padded = np.concatenate([[False], mask, [False]])
    edges = padded[1:] != padded[:-1]
    edges[boundaries] = True
    return np.flatnonzero(edges & padded[1:]), np.flatnonzero(edges & padded[:-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span of any length, reading it in 8-byte blocks."""
    blocks = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    lengths = ends - starts
    hashes = (
        mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _ODD_MULTIPLIER
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    tail_starts = np.cumsum(n_tail_blocks) - n_tail_blocks
    span_idx = np.repeat(long_spans, n_tail_blocks)
    offsets = 8 * (np.arange(len(span_idx)) - np.repeat(tail_starts, n_tail_blocks) + 1)
    tail_blocks = (
        blocks[starts[span_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_blocks + offsets.astype(np.uint64) * _ODD_MULTIPLIER), tail_starts
    )
    return mix64(hashes)


def word_spans(text: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words, splitting on ASCII whitespace."""
    return find_runs(
        (text.values != 0x20) & ~between(text.values, 0x09, 0x0D), text.offsets
    )


def word_hashes(text: Ragged) -> Ragged:
    """Hash each text's words after lowercasing ASCII letters."""
    starts, ends = word_spans(text)
    return Ragged(
        hash_spans(lower_ascii(text.values), starts, ends),
        np.searchsorted(starts, text.offsets),
    )


def sliding_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` tokens, ignoring row boundaries."""
    n_windows = max(len(tokens) - width + 1, 0)
    hashes = np.full(n_windows, width, np.uint64)
    for offset in range(width):
        hashes *= _ODD_MULTIPLIER
        hashes += tokens[offset : offset + n_windows]
    return mix64(hashes)


def window_hashes(tokens: Ragged, width: int) -> Ragged:
    """Hash the sliding windows of ``width`` tokens within each row. Shorter rows produce no hashes."""
    hashes = sliding_hashes(tokens.values, width)
    row_ends = np.repeat(tokens.offsets[1:], tokens.lengths)[: len(hashes)]
    within_row = np.arange(width, width + len(hashes)) <= row_ends
    return Ragged.of_lengths(
        hashes[within_row], np.maximum(tokens.lengths - width + 1, 0)
    )


def byte_ngrams(text: Ragged, width: int, boundary_byte: int) -> Ragged:
    """Encode the n-gram of ``width`` bytes (at most seven) ending at each byte as a big-endian integer.

    ``boundary_byte`` is appended to every text and left-pads the n-grams that extend before its start.
    """
    terminated = text.closed_by(boundary_byte)
    padded = np.concatenate([np.zeros(7, np.uint8), terminated.values])
    ngrams = np.ndarray(len(terminated.values), ">i8", padded, strides=(1,)).astype(
        np.int64
    )
    ngrams &= (1 << 8 * width) - 1
    for prefix_len in range(1, width):
        positions = (
            terminated.offsets[:-1][terminated.lengths >= prefix_len] + prefix_len - 1
        )
        padding = int.from_bytes(
            bytes([boundary_byte] * (width - prefix_len)) + bytes(prefix_len)
        )
        ngrams[positions] = ngrams[positions] & (1 << 8 * prefix_len) - 1 | padding
    return terminated.like(ngrams)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
