"""Tests for the co-trained quality classifier, based on its accuracy on held-out labels."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame_of, collect_sorted_rows
from tradeloom.llm import queries
from tradeloom.llm.cotraining import (
    CoTrainingSettings,
    cotrain,
    drop_low_quality_documents,
    score_quality,
)

LABELS_SCHEMA = "doc_id long, quality int"
FEW_LABELS_SETTINGS = CoTrainingSettings(max_labelled=150, picks_per_round=60)


@pytest.fixture(scope="module")
def corpus(spark, larger_dir):
    docs, labels = (
        queries.read_table(spark, larger_dir, name) for name in ("documents", "labels")
    )
    return docs, labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1")


@pytest.fixture(scope="module")
def model(corpus):
    return cotrain(*corpus[:2], FEW_LABELS_SETTINGS)


def test_predicts_held_out_labels_with_calibrated_scores(corpus, model):
    scored = score_quality(corpus[0], model).join(corpus[2], "doc_id").toPandas()
    assert len(scored) > 150 and (scored.kept == scored.quality).mean() > 0.95
    assert scored.kept[scored.quality == 1].mean() > 0.98
    for name in ("content_score", "metadata_score", "score"):
        assert abs(scored[name].mean() - scored.quality.mean()) < 0.05
        assert (
            (scored[name] - scored.quality) ** 2
        ).mean() < 0.5 * scored.quality.var()


def test_accepts_high_quality_text_much_longer_than_training_examples(
    spark, corpus, model
):
    good_texts = [
        text
        for (text,) in collect_sorted_rows(
            corpus[0].join(corpus[2], "doc_id").where("quality = 1"), "text"
        )
    ]
    assert (
        score_quality(documents(spark, ["\n".join(good_texts)]), model).first().score
        > 0.9
    )


def test_views_exchange_pseudo_labels_every_round(corpus, model):
    assert all(120 < n_labels <= 3 * 61 for n_labels in model.n_pseudo_labels)
    baseline_model = cotrain(
        *corpus[:2], CoTrainingSettings(max_labelled=150, rounds=0)
    )
    assert baseline_model.n_pseudo_labels == (0, 0)
    assert not any(map(np.allclose, baseline_model.view_weights, model.view_weights))


def test_model_is_independent_of_partitioning(corpus, model):
    retrained_model = cotrain(
        corpus[0].repartition(5), corpus[1].union(corpus[1]), FEW_LABELS_SETTINGS
    )
    assert all(map(np.allclose, retrained_model.view_weights, model.view_weights))


def test_scores_edge_case_rows_and_filter_preserves_extra_columns(spark):
    texts = [
        *(random_text(n, 80) for n in range(20)),
        *(f"BUY{n}!!! " * 80 for n in range(20)),
        *EDGE_CASE_TEXTS,
    ]
    ids = [*range(len(texts) - 2), 0, None]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=ids),
        "score",
        "kept",
        "label",
        "key",
        "views",
        "quality",
    )
    labels = [(n, int(n < 20)) for n in range(2, 40, 2)] + [
        (1, 0),
        (1, 1),
        (3, None),
        (None, 0),
        (999, 0),
    ]
    model = cotrain(
        docs,
        frame_of(spark, labels, LABELS_SCHEMA),
        CoTrainingSettings(rounds=1, picks_per_round=4),
    )
    scores = dict(collect_sorted_rows(score_quality(docs, model), "text", "score"))
    assert [scores[text] for text in EDGE_CASE_TEXTS[:3]] == [0, 0, 0] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [scores[text] > 0.5 for text in texts[:40]] == [True] * 20 + [False] * 20
    good_texts = [text for text in texts if scores[text] >= 0.5]
    assert_same_rows(
        drop_low_quality_documents(docs, model),
        docs.where(col("text").isin(good_texts)),
    )


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 1), (1, 1), (2, 1)]])
def test_keeps_all_documents_when_no_negative_labels_exist(spark, labels):
    docs = documents(
        spark, [random_text(1, 50), random_text(2, 9), random_text(3, 400), "$$$ " * 50]
    )
    model = cotrain(
        docs, frame_of(spark, labels, LABELS_SCHEMA), CoTrainingSettings(rounds=1)
    )
    assert collect_sorted_rows(score_quality(docs, model), "kept") == [(True,)] * 4


def test_empty_input_returns_no_scores(spark):
    empty_docs = documents(spark, [])
    assert (
        collect_sorted_rows(
            score_quality(
                empty_docs,
                cotrain(empty_docs, frame_of(spark, [(0, 1)], LABELS_SCHEMA)),
            )
        )
        == []
    )
