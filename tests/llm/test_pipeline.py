"""Test the corpus pipeline on injected cases. The spam, benchmark question and PII are synthetic."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame_of, collect_sorted_rows
from tests.test_recovery import simulate_executor_loss
from tradeloom.llm import queries

CLEAN_TEXTS = [random_text(n, 100 + 10 * n) for n in range(20)]
SPAM_TEXTS = [f"WIN{n}!!! $$$ " * 60 for n in range(10)]
QUESTION = random_text("question", 30)


@pytest.fixture
def data_dir(spark, tmp_path):
    labels = frame_of(
        spark, [(n, int(n < 20)) for n in range(0, 30, 2)], "doc_id long, quality int"
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    frame_of(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_applies_all_stages_and_retains_clean_documents(spark, data_dir):
    pii_text = f"{random_text('letter', 150)} someone@example.org"
    injected_texts = [
        pii_text,
        CLEAN_TEXTS[3],
        f"{CLEAN_TEXTS[5]} appended",
        f"{random_text('leak', 100)} {QUESTION}",
        None,
        "",
    ]
    docs = with_conflicting_columns(
        documents(spark, [*CLEAN_TEXTS, *SPAM_TEXTS, *injected_texts]),
        "score",
        "kept",
        "item_id",
        "spans",
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    reference_tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k"))
    expected_texts = {
        **dict(enumerate(CLEAN_TEXTS)),
        30: pii_text.replace("someone@example.org", "[EMAIL]"),
    }
    expected_token_ids = {
        n: reference_tokenizer.encode(text, add_special_tokens=False).ids
        for n, text in expected_texts.items()
    }
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir).select(
            "doc_id", "n_chars", "n_tokens", "ids", "kept"
        ),
        [
            (n, len(expected_texts[n]), len(ids), ids, "own kept")
            for n, ids in expected_token_ids.items()
        ],
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, data_dir, name, stage):
    texts = [*CLEAN_TEXTS[:3], *EDGE_CASE_TEXTS, random_text("long", 100_000)]
    docs = with_conflicting_columns(
        documents(spark, texts * 2, doc_id=[*range(len(texts) - 1), None] * 2),
        "score",
        "value",
        "id",
    )
    result = stage(spark, docs, data_dir)
    if name != "bpe_encoding":
        assert result.dtypes == docs.dtypes
    n_blank_dropped = 6 if name == "quality_classifier" else 0
    assert len(collect_sorted_rows(result)) == 2 * len(texts) - n_blank_dropped


def test_failed_run_resumes_after_last_completed_stage_unless_input_changed(
    spark, data_dir, tmp_path, monkeypatch, capsys
):
    started_stages, failing_stages = [], {"second"}

    def make_stage(name):
        def stage(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.where(
                assert_true(
                    (col("doc_id") < 0) | lit(name not in failing_stages)
                ).isNull()
            )

        return name, stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    documents(spark, CLEAN_TEXTS).write.parquet(f"{data_dir}/documents.parquet")
    output_dir = str(tmp_path / "output")
    with pytest.raises(PySparkException, match="is not true"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    failing_stages.clear()
    assert [
        corpus_pipeline.run(spark, data_dir, output_dir).count() for _ in range(2)
    ] == [20, 20]
    assert started_stages == ["first", "second", "second"]

    documents(spark, SPAM_TEXTS).write.parquet(
        f"{data_dir}/documents.parquet", mode="append"
    )
    corpus_pipeline.main(["--data", data_dir, "--output", output_dir])
    assert (
        started_stages[3:] == ["first", "second"]
        and "second: 30 documents" in capsys.readouterr().out
    )


def test_empty_corpus_returns_no_tokens(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, data_dir), "doc_id", "ids") == []
    )


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicates, queries.text_likelihood, queries.archive_round_trip],
)
def test_result_is_unchanged_after_executor_loss(spark, sample_dir, query):
    result = query(spark, sample_dir)
    expected = collect_sorted_rows(result)
    simulate_executor_loss(spark)
    assert_same_rows(result, expected)
