"""Test secret scanning accuracy on held-out data. All credentials are synthetic and grant no access."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    frame_of,
    get_physical_plan,
    collect_sorted_rows,
)
from tradeloom.llm.secret_scan import (
    ForestSettings,
    build_dictionary,
    find_candidates,
    scan_secrets,
    train_secret_model,
)

WORDS = [
    "account",
    "window",
    "number",
    "service",
    "market",
    "letter",
    "garden",
    "yellow",
    "simple",
    "reader",
]
FINDINGS_SCHEMA = (
    "path string, value string, before string, after string, is_secret boolean"
)


def generate_examples(seed, n_per_category):
    """Yield labelled secrets and false positives that each differ from a secret in only one feature group."""
    rng = random.Random(seed)

    def random_string(length, alphabet=string.ascii_lowercase + string.digits):
        return "".join(rng.choices(alphabet, k=length))

    for _ in range(n_per_category):
        joined_words = "".join(rng.sample(WORDS, 4))
        yield f'token = "{random_string(32)}"', "prod/app.env", True
        yield f'token = "{random_string(24)}"', "prod/app.env", True
        yield f'token = "{"".join(rng.sample(joined_words, len(joined_words)))}"', "prod/app.env", True
        yield f'token = "{joined_words}"', "prod/app.env", False
        yield f'token = "{random_string(32)}"', "tests/fixtures.py", False
        yield f'commit = "{random_string(32)}"', "prod/app.env", False
        yield f'token = "{"".join(sorted(random_string(32)))}"', "prod/app.env", False
        yield f'token = "{random_string(400)}"', "prod/app.env", False


def labelled_documents(spark, seed, n_per_category):
    lines, paths, labels = zip(*generate_examples(seed, n_per_category))
    texts = [f"{random_text(line, 5)} {line} {random_text(seed, 3)}" for line in lines]
    return documents(spark, texts, source=paths), frame_of(
        spark, enumerate(labels), "doc_id long, verdict boolean"
    )


@pytest.fixture(scope="module")
def model(spark):
    docs, labels = labelled_documents(spark, 1, 120)
    training_df = find_candidates(docs).join(
        labels.withColumnRenamed("verdict", "is_secret"), "doc_id"
    )
    return train_secret_model(
        training_df,
        [*WORDS, "it's"],
        ForestSettings(max_findings=800, n_context_words=8),
    )


def test_filters_each_false_positive_category_in_held_out_documents(spark, model):
    docs, labels = labelled_documents(spark, 2, 50)
    findings = scan_secrets(docs, model)
    assert not re.search("Python|Pandas|Arrow|UDF", get_physical_plan(findings))
    is_correct = (col("is_secret") == col("verdict")).cast("int")
    correct_by_category = (
        findings.join(labels, "doc_id")
        .groupBy(col("doc_id") % 8)
        .agg(F.sum(is_correct))
    )
    assert [
        n_correct >= 46 for _, n_correct in collect_sorted_rows(correct_by_category)
    ] == [True] * 8


def test_candidates_are_assigned_values_and_long_tokens(spark):
    text = "😀 a=short pw: 's3cr3t!pass', see https://example.org/x?a_name_of_many_characters=abcdefgh1"
    text += " or QUJDREVGR0hJSktMTU5PUFE=."
    candidates = collect_sorted_rows(
        find_candidates(documents(spark, [text])), "start", "end", "value"
    )
    assert [value for *_, value in candidates] == [
        "s3cr3t!pass",
        "abcdefgh1",
        "QUJDREVGR0hJSktMTU5PUFE=",
    ]
    assert all(text[start:end] == value for start, end, value in candidates)


def test_finds_candidate_after_any_number_of_spaces_and_tabs(spark):
    prefixes = [
        f"password:{padding}{quote}"
        for padding in ("", " " * 4, "\t", " \t" * 50_000)
        for quote in ("", "'")
    ]
    prefixes.append("a_name_of_many_characters \t = \t")
    texts = [
        f"{prefix}s3cr3t!pass" for prefix in [*prefixes, "password:\n", "link:\t//"]
    ]
    candidates = collect_sorted_rows(
        find_candidates(documents(spark, texts)), "doc_id", "start", "end", "value"
    )
    assert candidates == [
        (n, len(prefix), len(prefix) + 11, "s3cr3t!pass")
        for n, prefix in enumerate(prefixes)
    ]


def test_alignment_whitespace_does_not_affect_score(spark, model):
    paddings = (" ", "\t", " " * 100)
    texts = [
        f'{name} ={padding}"k3x9q7m2z8w4v6b1n5c0j7h3g9f2d8s4"'
        for padding in paddings
        for name in ("token", "commit")
    ]
    scores = [
        row[1:]
        for row in collect_sorted_rows(
            scan_secrets(documents(spark, texts), model), "doc_id", "score"
        )
    ]
    assert scores == scores[:2] * len(paddings) and scores[0] > scores[1]


def test_handles_edge_case_rows_and_secret_at_end_of_long_text(spark, model):
    secret = "k3x9q7m2z8w4v6b1n5c0j7h3g9f2d8s4"
    long_text = f'{random_text(1, 100_000)} token = "{secret}"'
    docs = documents(
        spark,
        [long_text, long_text, *EDGE_CASE_TEXTS],
        doc_id=[None] * 9,
        source=["prod/app.env"] * 2 + [None] * 7,
    )
    findings = scan_secrets(
        with_conflicting_columns(docs, "value", "path", "start", "score", "before"),
        model,
    )
    secret_finding = (
        len(long_text) - 33,
        len(long_text) - 1,
        "k3x9",
        hashlib.sha256(secret.encode()).hexdigest(),
        True,
    )
    padding_finding = (
        0,
        70_000,
        "xxxx",
        hashlib.sha256(b"x" * 70_000).hexdigest(),
        False,
    )
    assert_same_rows(
        findings.drop("doc_id", "score"),
        [secret_finding, secret_finding, padding_finding],
    )
    assert collect_sorted_rows(scan_secrets(documents(spark, []), model)) == []


@pytest.mark.parametrize(
    ("verdict", "expected"), [(None, True), (True, True), (False, False)]
)
def test_predicts_single_training_class_or_defaults_to_secret_without_labels(
    spark, verdict, expected
):
    training_df = frame_of(
        spark,
        [(None, "x" * 30, None, None, verdict), ("a", None, "b", "c", True)],
        FINDINGS_SCHEMA,
    )
    findings = scan_secrets(
        documents(spark, ["key=abcdefgh12"]), train_secret_model(training_df, [])
    )
    assert collect_sorted_rows(findings, "is_secret") == [(expected,)]


def test_dictionary_ranks_words_by_document_frequency(spark):
    docs = documents(
        spark, ["pear pear pear plum fig", "plum, Apple lime", "lime plum", None]
    )
    assert build_dictionary(docs, size=2) == ["plum", "lime"]
