"""Column expressions for finding regex matches and their offsets in a text."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    flatten,
    greatest,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

# Size of the context window on each side of a match, in characters.
CONTEXT_CHARS = 40

# A UTF-8 character is at most four bytes, so any character truncated by slicing falls outside the context window.
_CONTEXT_BYTES = 4 * CONTEXT_CHARS
_SCAN_LENGTH = 256
_MATCHES_SCHEMA = "array<struct<value:string,start:long,end:long,byte_start:long,byte_end:long,before:string,after:string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Spark would otherwise re-evaluate it for every element in a higher-order function that references it.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def has_word(text: Column, words: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of ``words`` (not regex-escaped), ignoring case, with no adjacent letter."""
    return text.rlike(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})")


def running_totals(numbers: Column) -> Column:
    """Return an array's cumulative sums. Appending copies the array, so long inputs are processed in chunks."""

    def prefix_sums(chunk: Column) -> Column:
        zero = array(lit(0).cast("long"))
        return aggregate(
            chunk,
            zero,
            lambda acc, number: concat(acc, array(element_at(acc, -1) + number)),
        )

    def scan_chunks(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(_SCAN_LENGTH))
        return transform(
            starts, lambda start: prefix_sums(F.slice(values, start, _SCAN_LENGTH))
        )

    def add_offset(chunk: Column, offset: Column) -> Column:
        return transform(F.slice(chunk, 2, _SCAN_LENGTH), lambda total: total + offset)

    def merge_chunks(chunks: Column) -> Column:
        offsets = prefix_sums(transform(chunks, lambda chunk: element_at(chunk, -1)))
        return flatten(zip_with(chunks, F.slice(offsets, 1, size(chunks)), add_offset))

    return let(let(numbers, scan_chunks), merge_chunks)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match has its ``value``, ``start`` and exclusive ``end`` in code points, ``byte_start`` and ``byte_end``
    in UTF-8, and up to ``CONTEXT_CHARS`` characters of context ``before`` and ``after`` it, which may include other
    matches. Null text yields an empty array.
    """

    def build_matches(values: Column, gaps: Column, text_bytes: Column) -> Column:
        def compute_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            return running_totals(
                transform(
                    values, lambda value, i: length_fn(gaps[i]) + length_fn(value)
                )
            )

        def slice_text(start: Column, end: Column) -> Column:
            return substring(
                text_bytes, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        def build_match_struct(value: Column, i: Column, ends: Column) -> Column:
            byte_start = ends[1][i] - octet_length(value)
            byte_end = ends[1][i]
            before = slice_text(
                greatest(byte_start - _CONTEXT_BYTES, lit(0)), byte_start
            )
            after = slice_text(byte_end, byte_end + _CONTEXT_BYTES)
            return struct(
                value.alias("value"),
                (ends[0][i] - length(value)).alias("start"),
                ends[0][i].alias("end"),
                byte_start.alias("byte_start"),
                byte_end.alias("byte_end"),
                substring(before, -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                substring(after, 1, CONTEXT_CHARS).alias("after"),
            )

        end_offsets = array(
            compute_end_offsets(length), compute_end_offsets(octet_length)
        )
        return let(
            end_offsets,
            lambda ends: transform(
                values, lambda value, i: build_match_struct(value, i, ends)
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = let(
            split(text, pattern),
            lambda gaps: let(text.cast("binary"), partial(build_matches, values, gaps)),
        )
        return when(size(values) > 0, matches).otherwise(array().cast(_MATCHES_SCHEMA))

    return let(regexp_extract_all(text, lit(pattern), 0), build_matches_or_empty)
