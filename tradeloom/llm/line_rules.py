"""Quality rules by cross-document line frequency, with built-in expressions only.

A line that many documents of one host carry is its menu, banner or footer. Such lines are removed, and a
document of which little is left is rejected. Only hashes of lines are shuffled for the counting.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tradeloom.llm.spans import let
from tradeloom.operators.joins import join_summary
from tradeloom.workspace import checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

_WINDOW_WORDS = 3


@dataclass(frozen=True)
class LineRules:
    """The limits for lines and documents.

    A line is removed if more than ``max_documents`` of a host's documents have it, or if more than
    ``max_host_percent`` of them do and these are at least ``min_documents``. A document fails the base rules with
    fewer than ``min_words``, or with over ``max_repeat_percent`` of them in repeated windows. It is depleted if
    removing lines leaves it fewer than ``min_words_left``, or less than ``min_percent_left`` of its words.
    """

    max_documents: int = 10
    max_host_percent: int = 30
    min_documents: int = 3
    min_words: int = 50
    max_repeat_percent: int = 50
    min_words_left: int = 20
    min_percent_left: int = 20


def apply_line_rules(
    docs: DataFrame, host: str = "source", rules: LineRules = LineRules()
) -> DataFrame:
    """Remove the lines that are frequent within a host, and judge every document.

    Lines are compared in lower case, with white space collapsed and every number read as 0. Lines without a word
    stay. Returns a row per input row:

    - ``doc_id``, and ``clean_text``, the text without the removed lines. Texts are shuffled only if it is selected.
    - Of the text as it came: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that
      equal an earlier one) and ``n_repeat_words`` (words in three-word windows that occur more than once).
    - ``n_removed_lines``, ``n_removed_words``, and the verdicts ``base_failed``, ``depleted`` and ``kept``.

    A null text has no words and stays null. Documents without a host count as one host. Rows that repeat an id,
    or have none, count as one document towards a line's frequency, and each is judged by its own text.
    """
    text = col("text")
    rows = docs.select("doc_id", col(host).alias("host"), "text")
    # Structs compare nulls as equal, and the hash tells different texts of one id apart.
    row = struct("doc_id", xxhash64("host", "text").alias("content"))
    rows = rows.select(row.alias("row"), struct("host").alias("host"), "text")

    lines = checkpoint(_hash_lines(rows))
    frequent = join_summary(
        lines, _find_frequent_lines(rows, lines, rules), ["host", "line_hash"]
    )
    removals = frequent.groupBy("row").agg(
        sort_array(collect_set(struct("line_no", "n_words"))).alias("gone")
    )

    measured = rows.select(
        "row", "text", inline(array(_text_metrics(coalesce(text, lit("")))))
    )
    gone = coalesce("gone", array())
    judged = join_summary(measured, removals, ["row"], "left").select(
        "row.doc_id",
        *measured.columns[2:],
        size(gone).cast("long").alias("n_removed_lines"),
        _array_sum(gone["n_words"]).alias("n_removed_words"),
        _remove_lines(text, gone["line_no"]).alias("clean_text"),
    )
    n_words = col("n_words")
    left = col("n_words") - col("n_removed_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    depleted = (left < n_words) & (
        (left < rules.min_words_left) | (100 * left < rules.min_percent_left * n_words)
    )
    return judged.withColumns(
        {
            "base_failed": base_failed,
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
        }
    )


def _hash_lines(rows: DataFrame) -> DataFrame:
    lines = rows.select(
        "row", "host", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.where(col("line").rlike(WORD_PATTERN)).withColumn(
        "words", regexp_extract_all("line", lit(WORD_PATTERN), 0)
    )
    line_hash = xxhash64(
        regexp_replace(F.lower(array_join("words", " ")), "[0-9]+", "0")
    )
    return lines.select(
        "row",
        "host",
        "line_no",
        size("words").alias("n_words"),
        line_hash.alias("line_hash"),
    )


def _find_frequent_lines(
    rows: DataFrame, lines: DataFrame, rules: LineRules
) -> DataFrame:
    """Count distinct documents in two steps, of which the first spreads a hot host or line by document."""
    n_documents = count_distinct(struct("row.doc_id"))
    hosts = rows.groupBy("host").agg(n_documents.alias("n_of_host"))
    counts = lines.groupBy("host", "line_hash").agg(n_documents.alias("n"))
    n = col("n")
    repeated = checkpoint(
        counts.where((n >= rules.min_documents) | (n > rules.max_documents))
    )
    is_frequent = (n > rules.max_documents) | (
        100 * n > rules.max_host_percent * col("n_of_host")
    )
    return (
        join_summary(repeated, hosts, ["host"])
        .where(is_frequent)
        .select("host", "line_hash")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Keep the stretches of lines between the given ones, which are counted from 0 and sorted."""

    def stretches(lines: Column) -> Column:
        after = concat(array(lit(-1)), line_numbers)
        before = concat(line_numbers, array(size(lines)))
        return flatten(
            zip_with(
                after, before, lambda low, high: F.slice(lines, low + 2, high - low - 1)
            )
        )

    return when(
        size(line_numbers) > 0, array_join(let(split(text, "\n"), stretches), "\n")
    ).otherwise(text)


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda total, number: total + number)


def _text_metrics(text: Column) -> Column:
    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def measure(words: Column) -> Column:
        measures = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                worded_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": when(
                size(words) > _WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in measures.items())
        )

    return let(regexp_extract_all(text, lit(WORD_PATTERN), 0), measure)


def _count_repeated_words(words: Column) -> Column:
    """Count the words that lie in a repeated window, by one sort of numbers within the row.

    A window's key is its hash, rounded down to a multiple of the number of words, plus its start. Sorting puts
    equal windows side by side, where their words are compared.
    """
    n_words = size(words)

    def key(start: Column) -> Column:
        window_hash = shiftrightunsigned(
            xxhash64(*(words[start + step] for step in range(_WINDOW_WORDS))), 2
        )
        return call_function("div", window_hash, n_words) * n_words + start

    def start_of(a_key: Column) -> Column:
        return (a_key % n_words).cast("int")

    def are_equal(lower: Column, higher: Column) -> Column:
        one, other = (
            F.slice(words, start_of(a_key) + 1, _WINDOW_WORDS)
            for a_key in (lower, higher)
        )
        return (higher - lower < n_words) & (one == other)

    def repeated_starts(keys: Column) -> Column:
        twins = F.filter(
            keys,
            lambda own, i: are_equal(get(keys, i - 1), own)
            | are_equal(own, get(keys, i + 1)),
        )
        return sort_array(transform(twins, start_of))

    def covered(starts: Column) -> Column:
        return _array_sum(
            transform(
                starts,
                lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW_WORDS)),
            )
        )

    sorted_keys = sort_array(transform(sequence(lit(0), n_words - _WINDOW_WORDS), key))
    return let(let(sorted_keys, repeated_starts), covered)
