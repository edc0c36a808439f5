"""Tests for mixed-language identification, using held-out accuracy and mixtures of synthetic languages."""

import pytest
from pyspark.sql.functions import col, size, when

from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows
from tradeloom.llm import queries
from tradeloom.llm.language_id import identify_languages, train_language_profiles

ALPHABETS = {"aa": "aeiklmn", "bb": "aeorstu", "cc": "абвгдео", "dd": "eioyzwé"}


@pytest.fixture(scope="module")
def profiles(spark):
    texts = [random_text(lang, 3000, alphabet) for lang, alphabet in ALPHABETS.items()]
    return train_language_profiles(
        documents(
            spark, [*texts, "unlabelled", None], lang=[*ALPHABETS, None, "textless"]
        )
    )


def test_identifies_languages_and_proportions(spark, profiles):
    mixtures = [
        {"aa": 400},
        {"aa": 280, "bb": 120},
        {"dd": 200, "bb": 120, "aa": 80},
        {"bb": 60_000, "dd": 20_000},
    ]
    texts = [
        " ".join(random_text(n, n, ALPHABETS[lang]) for lang, n in mixture.items())
        for mixture in mixtures
    ]
    for row in identify_languages(documents(spark, texts), profiles).collect():
        expected = {
            lang: n / sum(mixtures[row.doc_id].values())
            for lang, n in mixtures[row.doc_id].items()
        }
        assert row.proportions == pytest.approx(expected, abs=0.05)
        assert row.lang_pred == max(
            expected, key=expected.get
        ) and row.score == pytest.approx(max(expected.values()), 0.1)


@pytest.mark.parametrize(
    ("penalty", "n_languages"), [(0, [2, 2]), (8, [1, 2]), (40, [1, 1])]
)
def test_penalty_controls_minimum_span_length_for_second_language(
    spark, profiles, penalty, n_languages
):
    texts = [
        f"{random_text(1, 300, ALPHABETS['aa'])} {random_text(2, n_words, ALPHABETS['bb'])}"
        for n_words in (5, 11)
    ]
    predictions = identify_languages(documents(spark, texts), profiles, penalty)
    assert collect_sorted_rows(
        predictions.select("doc_id", size("proportions"))
    ) == list(enumerate(n_languages))


def test_assigns_language_only_to_texts_with_letters(spark, profiles):
    texts = [None, "", "12 ?! 😀 \N{EM DASH}", "ГДЕ", "ГДЕ", "中"]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[None] * 6, lang=["aa"] * 6),
        "score",
        "lang_pred",
    )
    predictions = identify_languages(docs, profiles)
    assert profiles.languages == tuple(ALPHABETS)
    assert_same_rows(
        predictions.where("lang_pred = 'und'").select("text", "score"),
        [(text, 0.0) for text in texts[:3]],
    )
    assert (
        collect_sorted_rows(predictions.where("score > 0.9"), "text", "lang_pred")
        == [("ГДЕ", "cc")] * 2
    )
    assert 0 < predictions.where("text = '中'").first().score < 0.5


def test_ties_empty_tables_and_too_many_labels(spark, profiles):
    duplicate_docs = documents(spark, ["same words"] * 2, lang=["yy", "xx"])
    empty_docs = documents(spark, [])
    assert (
        collect_sorted_rows(
            identify_languages(duplicate_docs, train_language_profiles(duplicate_docs)),
            "lang_pred",
            "score",
        )
        == [("xx", 0.5)] * 2
    )
    assert (
        collect_sorted_rows(
            identify_languages(duplicate_docs, train_language_profiles(empty_docs)),
            "lang_pred",
            "score",
        )
        == [("und", 0)] * 2
    )
    assert collect_sorted_rows(identify_languages(empty_docs, profiles)) == []
    with pytest.raises(ValueError, match="more than 1"):
        train_language_profiles(duplicate_docs, max_languages=1)


def test_identifies_held_out_documents_without_label_leakage(
    spark, larger_dir, tmp_path
):
    docs = queries.read_table(spark, larger_dir, "documents")
    masked_lang = when(queries.in_fold(2, 4), "leaked").otherwise(col("lang"))
    docs.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = (
        queries.document_languages(spark, str(tmp_path))
        .join(docs, "doc_id")
        .where("held_out")
        .collect()
    )
    assert len(predictions) > 200 and all(0 <= row.score <= 1 for row in predictions)
    assert sum(row.lang_pred == row.lang for row in predictions) > 0.97 * len(
        predictions
    )
