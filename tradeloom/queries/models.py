"""Forecasting, imputation, segmentation and recommendation queries.

Models evaluated on holdout data log their accuracy metrics and write them to ``accuracy_path``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from tradeloom.models import forecasting, opportunities, segments
from tradeloom.models.imputation import ValueModel
from tradeloom.operators.presentation import cast_numeric_for_output
from tradeloom.queries.common import load_trade
from tradeloom.sources.parquet import write_parquet
from tradeloom.workspace import generate_unique_path

log = logging.getLogger(__name__)


def quarter_forecast(
    spark: SparkSession, data_dir: str, accuracy_path: str | None = None
) -> DataFrame:
    """Forecast each partner's quarterly trade one year ahead, backtesting on the latest year."""
    forecasts_df = forecasting.quarter_forecast(load_trade(spark, data_dir))
    _report_accuracy(
        "forecast", forecasting.forecast_accuracy(forecasts_df), accuracy_path
    )
    return cast_numeric_for_output(forecasts_df.drop("year_before", "method"))


def trend_direction_model(
    spark: SparkSession, data_dir: str, accuracy_path: str | None = None
) -> DataFrame:
    """Predict whether each partner's trade will rise or fall next quarter, backtesting on the latest year."""
    predictions_df = forecasting.trend_direction(load_trade(spark, data_dir))
    _report_accuracy(
        "direction", forecasting.direction_accuracy(predictions_df), accuracy_path
    )
    return cast_numeric_for_output(predictions_df.drop("method"))


def impute_suppressed_values(
    spark: SparkSession, data_dir: str, accuracy_path: str | None = None
) -> DataFrame:
    """Impute suppressed or missing values from partner, product and period."""
    model = ValueModel(load_trade(spark, data_dir))
    _report_accuracy("imputation", model.accuracy(), accuracy_path)
    return cast_numeric_for_output(model.impute())


def partner_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster partners into six market segments by goods export mix and return each partner's segment per year."""
    return cast_numeric_for_output(
        segments.partner_segments(load_trade(spark, data_dir))
    )


def export_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five goods chapters that each partner has never bought, based on similar partners' purchases."""
    return cast_numeric_for_output(
        opportunities.recommend(
            opportunities.chapter_purchases(load_trade(spark, data_dir))
        )
    )


def export_opportunities_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest recommendations with the latest year held out, comparing hits with a random baseline."""
    return cast_numeric_for_output(
        opportunities.recommendation_accuracy(load_trade(spark, data_dir))
    )


def _report_accuracy(model_name: str, accuracy_df: DataFrame, path: str | None) -> None:
    path = path or generate_unique_path(
        accuracy_df.sparkSession, f"{model_name}-accuracy"
    )
    log.info(
        "%s accuracy, stored in %s: %s",
        model_name,
        path,
        write_parquet(accuracy_df, path).first().asDict(),
    )
