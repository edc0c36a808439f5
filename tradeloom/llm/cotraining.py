"""A quality classifier co-trained on text content and page metadata (Blum and Mitchell, 1998).

Each view has its own logistic regression. In every round, both models score all unlabelled documents, and each
model's most confident predictions become pseudo-labels for the other. The views are calibrated on held-out
ground-truth labels, and their log-odds are combined in an average weighted by held-out performance.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    exp,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tradeloom.llm.quality_views import VIEWS, category_hashes, view_features
from tradeloom.workspace import checkpoint

_FOLDS = 4
_RIDGE = 0.01
_NEWTON_STEPS = 40
_SCORE_COLUMNS = (*(f"{view}_score" for view in VIEWS), "score")


@dataclass(frozen=True)
class CoTrainingSettings:
    """Categorical metadata columns and training set limits for co-training.

    The models are fitted on the driver, using a hash-based sample of at most ``max_labelled`` labelled documents.
    In each of the ``rounds``, a view pseudo-labels up to ``picks_per_round`` documents for the other, matching the
    labelled class ratio. Only predictions with a probability of at least ``min_confidence`` are eligible.
    """

    categories: Sequence[str] = ("source", "lang")
    max_labelled: int = 10_000
    rounds: int = 3
    picks_per_round: int = 500
    min_confidence: float = 0.9


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view weights and ensemble weights, intercepts last. Both are None if trained without labels."""

    categories: Sequence[str]
    view_weights: list[np.ndarray] | None = None
    combination: np.ndarray | None = None
    n_pseudo_labels: tuple[int, ...] = (0,) * len(VIEWS)


def cotrain(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> QualityModel:
    """Co-train a quality model on ``labels`` (``doc_id``, ``quality`` 0 or 1) and all unlabelled documents.

    Documents with only null labels or with conflicting labels are treated as unlabelled. Labels with no matching
    document are ignored.
    """

    @arrow_udf(", ".join(f"{view} array<float>" for view in VIEWS))
    def extract_features(texts: pa.Array, categories: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [pa.array(list(rows)) for rows in view_features(texts, categories)], VIEWS
        )

    quality = col("quality").cast("int")
    consensus = labels.groupBy("doc_id").agg(
        when(F.min(quality) == F.max(quality), F.min(quality)).alias("label")
    )
    views = extract_features("text", category_hashes(settings.categories)).alias(
        "views"
    )
    examples = docs.select(
        "doc_id", xxhash64("doc_id", "text").alias("key"), views
    ).join(consensus, "doc_id", "left")
    examples = checkpoint(examples.select("key", "label", "views.*"))

    labelled = _collect_sample(
        examples.where(col("label").isNotNull()), settings.max_labelled
    )
    if not labelled.num_rows:
        return QualityModel(settings.categories)
    y_true = labelled["label"].to_numpy()
    pseudo_labelled = {view: labelled.slice(0, 0) for view in VIEWS}
    unlabelled = examples.where(col("label").isNull())
    for _ in range(settings.rounds):
        weights = [
            _fit_view(labelled, pseudo_labelled[view], view)[0] for view in VIEWS
        ]
        selected = checkpoint(
            _select_pseudo_labels(unlabelled, weights, y_true.mean(), settings)
        )
        for view in VIEWS:
            new_rows = (
                selected.where(col("teacher") != view)
                .select(labelled.column_names)
                .toArrow()
                .sort_by("key")
            )
            pseudo_labelled[view] = pa.concat_tables(
                [pseudo_labelled[view], new_rows.cast(labelled.schema)]
            )
        unlabelled = unlabelled.join(
            broadcast(selected.select("key")), "key", "left_anti"
        )

    weights, log_odds = zip(
        *(_fit_view(labelled, pseudo_labelled[view], view) for view in VIEWS)
    )
    ensemble_weights = _fit_ensemble_weights(np.stack(log_odds, axis=1), y_true)
    return QualityModel(
        settings.categories,
        list(weights),
        ensemble_weights,
        tuple(map(len, pseudo_labelled.values())),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Add per-view and ensemble probabilities of good quality, and a pass/fail flag, without a shuffle.

    The columns are ``content_score``, ``metadata_score``, ``score`` and ``kept`` (``score >= min_score``). All rows
    are preserved. Null, empty or whitespace-only text scores 0. If the model was trained without labels, all
    other texts score 0.5.
    """
    scored = docs.drop(*_SCORE_COLUMNS).select(
        "*", inline(array(_quality_scores(model)))
    )
    return scored.withColumn("kept", col("score") >= min_score)


def drop_low_quality_documents(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Filter to the rows that :func:`score_quality` marks as ``kept``, preserving the input schema."""
    return docs.where(_quality_scores(model)["score"] >= min_score)


def _quality_scores(model: QualityModel) -> Column:
    @arrow_udf(", ".join(f"{name} double" for name in _SCORE_COLUMNS))
    def predict(texts: pa.Array, categories: pa.Array, has_word: pa.Array) -> pa.Array:
        log_odds = [np.zeros(len(texts))] * len(_SCORE_COLUMNS)
        if model.view_weights:
            log_odds = list(
                map(_log_odds, view_features(texts, categories), model.view_weights)
            )
            log_odds.append(_log_odds(np.stack(log_odds, axis=1), model.combination))
        non_blank_mask = has_word.to_numpy(zero_copy_only=False)
        return pa.StructArray.from_arrays(
            [_sigmoid(x) * non_blank_mask for x in log_odds], _SCORE_COLUMNS
        )

    return predict(
        "text",
        category_hashes(model.categories),
        coalesce(col("text").rlike(r"\S"), lit(False)),
    )


def _collect_sample(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect the rows with the lowest keys, pre-filtering just above the expected cutoff to keep the sort small."""
    fraction = min(1.0, (1.1 * max_rows + 100) / max(df.count(), 1))
    return (
        df.where(col("key") <= (2 * fraction - 1) * 2.0**63)
        .orderBy("key")
        .limit(max_rows)
        .toArrow()
    )


def _select_pseudo_labels(
    unlabelled: DataFrame,
    weights: list[np.ndarray],
    positive_rate: float,
    settings: CoTrainingSettings,
) -> DataFrame:
    """Select the most confident prediction per view (``teacher``), class and hash bucket as a pseudo-label."""
    predictions = unlabelled.select(
        "key", *VIEWS, inline(array(*map(_view_prediction, VIEWS, weights)))
    )
    predictions = predictions.withColumn("label", (col("log_odds") > 0).cast("int"))
    candidates = predictions.where(
        1 / (1 + exp(-F.abs("log_odds"))) >= settings.min_confidence
    )
    class_fraction = when(col("label") == 1, float(positive_rate)).otherwise(
        float(1 - positive_rate)
    )
    bucket = pmod(
        "key", greatest(ceil(class_fraction * settings.picks_per_round), lit(1))
    )
    most_confident = F.max(
        struct(F.abs("log_odds").alias("confidence"), "key", *VIEWS)
    ).alias("surest")
    return (
        candidates.groupBy("teacher", "label", bucket)
        .agg(most_confident)
        .select("teacher", "label", "surest.*")
    )


def _view_prediction(view: str, weights: np.ndarray) -> Column:
    @arrow_udf("double")
    def predict_log_odds(features: pa.Array) -> pa.Array:
        return pa.array(_log_odds(_to_matrix(features), weights))

    return struct(lit(view).alias("teacher"), predict_log_odds(view).alias("log_odds"))


def _to_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1)


def _fit_view(
    labelled: pa.Table, pseudo_labelled: pa.Table, view: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return a view's calibrated weights and its calibrated out-of-fold log-odds for each labelled row."""
    examples = pa.concat_tables([labelled, pseudo_labelled])
    features = _to_matrix(examples[view].combine_chunks())
    targets = examples["label"].to_numpy()
    folds = np.concatenate(
        [np.arange(len(labelled)) % _FOLDS, np.full(len(pseudo_labelled), -1)]
    )
    oof_log_odds = np.zeros((len(labelled), 1))
    for fold in range(_FOLDS):
        fold_weights = _fit_logistic(features[folds != fold], targets[folds != fold])
        oof_log_odds[fold::_FOLDS, 0] = _log_odds(features[folds == fold], fold_weights)
    slope, intercept = _calibrate(oof_log_odds, targets[: len(labelled)])
    weights = slope * _fit_logistic(features, targets)
    weights[-1] += intercept
    return weights, slope * oof_log_odds[:, 0] + intercept


def _fit_ensemble_weights(log_odds: np.ndarray, y_true: np.ndarray) -> np.ndarray:
    """Weight the views by inverse out-of-fold log loss, then recalibrate their weighted average."""
    inverse_loss = 1 / np.logaddexp(0, log_odds * (1 - 2 * y_true[:, None])).sum(axis=0)
    weights = inverse_loss / inverse_loss.sum()
    slope, intercept = _calibrate(log_odds @ weights[:, None], y_true)
    return np.append(slope * weights, intercept)


def _calibrate(log_odds: np.ndarray, y_true: np.ndarray) -> np.ndarray:
    """Fit Platt scaling, with targets smoothed away from 0 and 1 by one pseudo-count per class."""
    n_pos, n_neg = y_true.sum(), (1 - y_true).sum()
    return _fit_logistic(
        log_odds, np.where(y_true == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    )


def _fit_logistic(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression with Newton's method, halving any step that increases the loss."""
    design = np.hstack([features, np.ones((len(features), 1))])

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            np.logaddexp(0, log_odds) - targets * log_odds
        ).sum() + _RIDGE * weights @ weights / 2

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design @ weights)
        prev_loss = compute_loss(weights)
        hessian = (design.T * (probs * (1 - probs))) @ design + _RIDGE * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, design.T @ (targets - probs) - _RIDGE * weights)
        while (new_loss := compute_loss(weights + step)) > prev_loss:
            step /= 2
        weights += step
        if prev_loss - new_loss < 1e-6:
            break
    return weights


def _log_odds(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (features * weights[:-1]).sum(axis=1) + weights[-1]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
