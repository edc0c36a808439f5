"""Test model accuracy on held-out data and behaviour with insufficient training history."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, year

from tests.datasets import QUARTERS
from tests.support import (
    assert_same_rows,
    make_export_row,
    collect_sorted_rows,
    run_duckdb_sql,
)
from tradeloom.models import forecasting, opportunities
from tradeloom.models.imputation import CELL_KEYS, ValueModel
from tradeloom.models.segments import partner_segments
from tradeloom.queries import models as queries
from tradeloom.queries.common import BASKETS_CTES, TRADE_CTES, load_trade
from tradeloom.queries.series import DIFFERENCES_CTES


def test_forecast_beats_seasonal_naive_baseline(spark, larger_dir, tmp_path):
    forecasts_df = queries.quarter_forecast(spark, larger_dir, str(tmp_path))
    expected = run_duckdb_sql(
        larger_dir,
        f"""WITH {TRADE_CTES},
        sums AS (SELECT country_code, year, q, sum(value) AS s FROM valued GROUP BY ALL HAVING s > 0),
        complete AS (SELECT country_code, year + 1 AS year FROM sums GROUP BY ALL HAVING count(*) = 4)
        SELECT country_code, year, q % 4 + 1, s::DOUBLE FROM sums JOIN complete USING (country_code, year)
        WHERE year = (SELECT max(year) FROM sums)""",
    ).fetchall()
    assert_same_rows(forecasts_df.drop("forecast"), expected)
    metrics = spark.read.parquet(str(tmp_path)).first()
    errors = [
        abs(math.log(row.forecast / row.actual)) for row in forecasts_df.collect()
    ]
    assert metrics.model_error == pytest.approx(np.mean(errors))
    assert metrics.model_error < 0.9 * metrics.last_year_error
    assert metrics.methods == "ridge regression"


def test_holdout_year_does_not_leak_into_forecasts(spark, sample_dir):
    trade_df = load_trade(spark, sample_dir)
    latest_year = trade_df.agg(year(F.max("time_ref"))).first()[0]
    perturbed_df = trade_df.withColumn(
        "value", col("value") * when(year("time_ref") == latest_year, 2).otherwise(1)
    )
    assert_same_rows(
        *(
            forecasting.quarter_forecast(df).drop("actual")
            for df in (trade_df, perturbed_df)
        )
    )


def test_forecast_falls_back_to_last_year_without_training_data(trade_of):
    trade_df = trade_of(
        [
            make_export_row(period, "CN", value)
            for value, period in enumerate(QUARTERS[:6], 1)
        ]
    )
    assert collect_sorted_rows(
        forecasting.quarter_forecast(trade_df), "quarter", "actual", "forecast"
    ) == [(1, 5, 1.0), (2, 6, 2.0)]
    assert (
        forecasting.forecast_accuracy(forecasting.quarter_forecast(trade_df))
        .first()
        .methods
        == "last year"
    )


def test_trend_direction_beats_majority_class_baseline(spark, larger_dir, tmp_path):
    predictions_df = queries.trend_direction_model(spark, larger_dir, str(tmp_path))
    expected = run_duckdb_sql(
        larger_dir,
        f"""WITH {DIFFERENCES_CTES} SELECT country_code, q // 4, q % 4 + 1, if(diff > 0, 'Increase', 'Decrease')
        FROM differences WHERE q // 4 = (SELECT max(q) // 4 FROM series)""",
    ).fetchall()
    assert_same_rows(predictions_df.drop("p_increase", "predicted"), expected)
    for row in predictions_df.collect():
        assert 0 <= row.p_increase <= 1 and (row.predicted == "Increase") == (
            row.p_increase > 0.5
        )
    metrics = spark.read.parquet(str(tmp_path)).first()
    assert metrics.accuracy > metrics.majority_share + 0.15


def test_trend_direction_has_no_target_leakage(spark, sample_dir):
    trade_df = load_trade(spark, sample_dir)
    last_period = trade_df.agg(F.max("time_ref")).first()[0]
    perturbed_df = trade_df.withColumn(
        "value", col("value") * when(col("time_ref") == last_period, 9).otherwise(1)
    )
    assert_same_rows(
        *(
            forecasting.trend_direction(df).drop("change")
            for df in (trade_df, perturbed_df)
        )
    )


def test_strictly_increasing_history_predicts_increase(trade_of):
    trade_df = trade_of(
        [
            make_export_row(period, "CN", value)
            for value, period in enumerate(QUARTERS[:5])
        ]
    )
    predictions = collect_sorted_rows(forecasting.trend_direction(trade_df))
    assert predictions == [
        ("CN", 2018, 1, "Increase", 0.8, "Increase", "share of rises")
    ]


def test_predictions_are_finite_for_extreme_values(trade_of):
    extreme_values = {
        "CN": ["0.01", "9999999999999999.99", 5],
        "AU": ["-9999999999999999.99", 0, 7],
    }
    rows = [
        make_export_row(period, partner, extreme_values[partner][n % 3])
        for partner in extreme_values
        for n, period in enumerate(QUARTERS)
    ]
    trade_df = trade_of(rows)
    forecasts = [
        row.forecast for row in forecasting.quarter_forecast(trade_df).collect()
    ]
    assert len(forecasts) == 4 and all(
        0 < forecast < math.inf for forecast in forecasts
    )
    probabilities = [
        row.p_increase for row in forecasting.trend_direction(trade_df).collect()
    ]
    assert len(probabilities) == 8 and all(
        0 <= probability <= 1 for probability in probabilities
    )


def test_imputed_values_are_close_to_observed_values_in_same_cell(spark, larger_dir):
    trade_df = load_trade(spark, larger_dir)
    model = ValueModel(trade_df)
    estimates_df = model.impute()
    metrics = model.accuracy().first()
    assert (
        metrics.n_held_out > 1000
        and metrics.model_error < 0.6 * metrics.common_level_error
    )
    missing_df = trade_df.dropna(subset=CELL_KEYS).where("value IS NULL")
    assert_same_rows(
        estimates_df.drop("estimate"), missing_df.groupBy(*CELL_KEYS).count()
    )
    log_pairs = np.log(
        np.array(
            collect_sorted_rows(
                trade_df.where("value > 0").join(estimates_df, list(CELL_KEYS)),
                "value",
                "estimate",
            ),
            float,
        )
    )
    assert (
        np.abs(log_pairs[:, 0] - log_pairs[:, 1]).mean()
        < 0.6 * np.abs(log_pairs[:, 0] - log_pairs[:, 0].mean()).mean()
    )


def test_imputation_with_zero_or_one_training_value(trade_of):
    non_training_rows = [
        make_export_row(202003, "CN", None),
        make_export_row(202003, "CN", None),
        make_export_row(202003, "CN", -4),
    ]
    assert collect_sorted_rows(
        ValueModel(trade_of(non_training_rows)).impute(), "n_missing", "estimate"
    ) == [(2, None)]
    model = ValueModel(
        trade_of([*non_training_rows, make_export_row(201903, "AU", 8, "9901")]),
        hold_out_one_in=1,
    )
    assert_same_rows(model.impute().select("n_missing", "estimate"), [(2, 8.0)])


def test_final_imputation_also_trains_on_held_out_values(spark, sample_dir):
    small_holdout_model, large_holdout_model = (
        ValueModel(load_trade(spark, sample_dir), hold_out_one_in)
        for hold_out_one_in in (10, 2)
    )
    assert_same_rows(small_holdout_model.impute(), large_holdout_model.impute())
    assert (
        small_holdout_model.accuracy().first().n_held_out
        < large_holdout_model.accuracy().first().n_held_out
    )


def test_segments_are_a_fixed_point_of_k_means(spark, sample_dir):
    baskets = run_duckdb_sql(
        sample_dir,
        f"WITH {BASKETS_CTES} SELECT * REPLACE (total::DOUBLE AS total) FROM baskets",
    ).df()
    amounts = baskets.pivot(
        index=["country_code", "year"], columns="code", values="total"
    ).fillna(0)
    assignments = (
        partner_segments(load_trade(spark, sample_dir))
        .toPandas()
        .set_index(["country_code", "year"])
    )
    assert len(assignments) == len(amounts)
    assignments = assignments.loc[amounts.index]
    profiles = amounts.div(amounts.sum(axis=1), axis=0)
    centroids = profiles.groupby(assignments.segment).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert np.allclose(assignments.total.astype(float), amounts.sum(axis=1))
    assert np.allclose(
        assignments.distance,
        distances[np.arange(len(assignments)), assignments.segment],
        atol=1e-7,
    )
    assert np.allclose(assignments.distance, distances.min(axis=1), atol=1e-7)


@pytest.mark.parametrize("n_profiles", [1, 3, 6])
def test_up_to_k_distinct_profiles_get_separate_segments(trade_of, n_profiles):
    rows = [
        make_export_row(202003, f"P{n}", n + 1, f"{min(n, n_profiles - 1):02}")
        for n in range(60)
    ]
    assignments = partner_segments(trade_of(rows)).collect()
    assert len({row.segment for row in assignments}) == n_profiles
    assert max(row.distance for row in assignments) < 1e-7


def test_recommends_unpurchased_chapters_from_similar_partners(trade_of):
    # Two markets of twelve partners. Each partner lacks one of its own market's six chapters.
    missing_chapters = {f"P{n:02}": (10 if n < 12 else 50) + n % 6 for n in range(24)}
    purchases = [
        (partner, missing_chapter // 10 * 10 + n)
        for partner, missing_chapter in missing_chapters.items()
        for n in range(6)
        if n != missing_chapter % 10
    ]
    rows = [
        make_export_row(202003, partner, 100, f"{chapter}{'0110' * (chapter % 2)}")
        for partner, chapter in purchases
    ]
    trade_df = trade_of(
        [
            *rows,
            make_export_row(202003, "P00", 100, "00"),
            make_export_row(202003, "P00", 100, "X1"),
        ]
    )
    recommendations_df = opportunities.recommend(
        opportunities.chapter_purchases(trade_df)
    )
    assert (
        dict(
            collect_sorted_rows(
                recommendations_df.where("pos = 1"), "country_code", "chapter"
            )
        )
        == missing_chapters
    )
    assert recommendations_df.count() == 5 * 24 and not set(
        collect_sorted_rows(recommendations_df, "country_code", "chapter")
    ) & set(purchases)


def test_recommendation_hit_rate_beats_random_baseline(spark, larger_dir):
    metrics = queries.export_opportunities_backtest(spark, larger_dir).first()
    assert metrics.n_recommended > 500 and metrics.hit_rate > 1.5 * metrics.chance_rate
