"""Tests for line rules against a Python reference implementation, worked examples and SQL."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows
from tradeloom.llm import queries
from tradeloom.llm.line_rules import LineRules, apply_line_rules

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_python_reference(spark):
    rng, fragments = random.Random(2), [
        "a ",
        "b ",
        "A ",
        "c\n",
        "\n",
        "#",
        "😀\t",
        "ab ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "w " * 100_000,
        f"{random_text(1, 60_000)} {random_text(1, 500)}",
    ]
    result = apply_line_rules(documents(spark, texts))
    assert_same_rows(
        result.select("doc_id", *METRIC_COLUMNS),
        [(n, *reference_metrics(text)) for n, text in enumerate(texts)],
    )


def test_removes_line_only_on_hosts_where_it_is_frequent(spark):
    bodies = [random_text(n, 60) for n in range(80)]
    footers = [
        (
            f"{'PAGE' if n % 2 else ' page'}\t{n * 7}  of many\r"
            if n < 11 or n >= 70
            else ""
        )
        for n in range(80)
    ]
    texts = [f"{footer}\n{body}\n\n{footer}" for body, footer in zip(bodies, footers)]
    result = apply_line_rules(
        documents(spark, texts, source=[None] * 40 + ["other"] * 40)
    )
    expected = [
        (n, f"{bodies[n]}\n", 2, 8, True) if n < 11 else (n, texts[n], 0, 0, True)
        for n in range(80)
    ]
    assert (
        collect_sorted_rows(
            result, "doc_id", "clean_text", "n_removed_lines", "n_removed_words", "kept"
        )
        == expected
    )


def test_removes_boilerplate_on_small_host_and_rejects_depleted_pages(spark):
    banner = random_text("banner", 100)
    texts = [
        f"{banner}\n{random_text(n_body_words, n_body_words)}"
        for n_body_words in (0, 19, 24, 25)
    ] + [random_text("plain", 49)]
    result = apply_line_rules(documents(spark, texts))
    assert collect_sorted_rows(result, "doc_id", "depleted", "kept") == [
        *[(n, True, False) for n in range(3)],
        (3, False, True),
        (4, False, False),
    ]


def test_rows_with_same_id_count_once_and_are_evaluated_separately(spark):
    texts = ["twice\nx"] * 5 + ["twice", "menu\na", "b\nmenu", "menu", "menu\nc", None]
    docs = documents(spark, texts, doc_id=[1] * 5 + [2, 3, 3, 4, None, None])
    docs = with_conflicting_columns(
        docs, "row", "host", "n_words", "line", "gone", "kept"
    )
    result = apply_line_rules(docs, rules=LineRules(max_documents=2))
    expected = [(1, "twice\nx")] * 5 + [
        (2, "twice"),
        (3, "a"),
        (3, "b"),
        (4, ""),
        (None, "c"),
        (None, None),
    ]
    assert_same_rows(result.select("doc_id", "clean_text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(apply_line_rules(documents(spark, []))) == []


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_query_matches_reference_sql_without_python_udfs(spark, data_root, scale):
    result = queries.line_quality(spark, str(data_root / scale))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))
    assert_matches_corpus_sql(result, str(data_root / scale), queries.LINE_QUALITY_SQL)
