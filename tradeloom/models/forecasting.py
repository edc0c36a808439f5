"""Forecast quarterly trade by partner: its value a year ahead, and its direction a quarter ahead.

Each model is pooled across all partners, so small and noisy series benefit from the other series' data.
Features are window aggregates over a partner's earlier quarters, and the latest year is held out.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    exp,
    get,
    greatest,
    lag,
    least,
    lit,
    log,
    sort_array,
    stddev_pop,
    when,
)

from tradeloom.functions.money import signed_log, trend_label
from tradeloom.operators.selections import all_not_null
from tradeloom.operators.series import (
    quarterly_window,
    quarterly_totals,
    lag_quarters,
    year_and_quarter,
)
from tradeloom.schemas import INCREASE
from tradeloom.workspace import checkpoint

_KEY_COLUMNS = ("country_code", "year", "quarter")
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_RIDGE_PENALTY = 1e-3
# Added to the log-scale standard deviation to avoid division by zero for a constant series.
_MIN_NOISE = 0.05


def quarter_forecast(trade: DataFrame) -> DataFrame:
    """Forecast the latest year's quarters for every partner that traded in all four quarters of the previous year.

    A ridge regression predicts each quarter's log-scale deviation from last year's level, using longer-run
    levels and both partner-specific and shared seasonality. The noisier a series is, the less weight its
    last year gets. ``year_before`` is the total for the same quarter of the previous year.

    Predicted deviations are clipped to the training label range. With insufficient training data, the forecast
    falls back to last year's value (seasonal naive). ``method`` records which case applied to each row.
    """
    totals = quarterly_totals(trade, "country_code").where(col("total") > 0)
    totals = checkpoint(
        totals.select("*", *year_and_quarter(), log("total").alias("size"))
    )
    year_window = Window.partitionBy("country_code").orderBy("year")
    seasonal_window = Window.partitionBy("country_code", "quarter").orderBy("year")
    history = totals.withColumns(
        {
            "quarters_last_year": count("*").over(year_window.rangeBetween(-1, -1)),
            "level": avg("size").over(year_window.rangeBetween(-1, -1)),
            "recent_level": avg("size").over(year_window.rangeBetween(-3, -1)),
            "overall_level": avg("size").over(
                year_window.rangeBetween(*_PRECEDING_FRAME)
            ),
            "noise": stddev_pop("size").over(year_window.rangeBetween(-3, -1))
            + _MIN_NOISE,
            "seasonal_level": avg("size").over(
                seasonal_window.rangeBetween(*_PRECEDING_FRAME)
            ),
            "year_before": lag("total").over(seasonal_window),
        }
    ).where(col("quarters_last_year") == 4)
    level, noise = col("level"), col("noise")
    signals = [
        col("recent_level") - level,
        col("overall_level") - level,
        col("seasonal_level") - col("overall_level"),
        log("year_before") - level,
    ]
    features = [
        *signals,
        *[signal * noise / (noise + 1) for signal in signals],
        *_quarter_dummies(),
    ]
    examples = history.withColumns({"label": col("size") - level, "weight": 1 / noise})
    training, test = _train_test_split(examples, features, totals)

    forecast = col("year_before").cast("double")
    method = lit("last year")
    if bounds := _label_range(training):
        test = (
            LinearRegression(regParam=_RIDGE_PENALTY, weightCol="weight")
            .fit(training)
            .transform(test)
        )
        # A model trained on few rows can extrapolate badly, so clip predictions to the training label range.
        min_label, max_label = map(lit, bounds)
        forecast = exp(level + least(greatest("prediction", min_label), max_label))
        method = when(col("prediction").between(*bounds), "ridge regression").otherwise(
            "ridge regression, limited"
        )
    output_columns = [
        col("total").alias("actual"),
        forecast.alias("forecast"),
        "year_before",
        method.alias("method"),
    ]
    return test.select(*_KEY_COLUMNS, *output_columns)


def forecast_accuracy(forecasts: DataFrame) -> DataFrame:
    """Return the mean absolute log error of :func:`quarter_forecast` and of the seasonal naive baseline."""

    def mean_abs_log_error(prediction_column: str) -> Column:
        return avg(F.abs(log(prediction_column) - log("actual")))

    return forecasts.agg(
        count("*").alias("n_forecasts"),
        mean_abs_log_error("forecast").alias("model_error"),
        mean_abs_log_error("year_before").alias("last_year_error"),
        _collect_methods(),
    )


def trend_direction(trade: DataFrame) -> DataFrame:
    """Predict the probability that a partner's trade increases in each quarter of the latest year.

    A logistic regression uses the previous quarter's deviation from the partner's recent levels and the
    partner's mean seasonal change, all scaled by the series' standard deviation. If the training data has
    only one class, the smoothed proportion of increases is used instead, as recorded in ``method``.
    """
    totals = quarterly_totals(trade, "country_code")
    totals = checkpoint(
        totals.select("*", *year_and_quarter(), signed_log(col("total")).alias("size"))
    )
    partner_window = quarterly_window("country_code")
    changes = totals.withColumns(
        {
            "diff": col("total") - lag_quarters("total", partner_window, 1),
            "last_size": lag("size").over(partner_window),
            "level": avg("size").over(partner_window.rangeBetween(-4, -1)),
            "recent_level": avg("size").over(partner_window.rangeBetween(-12, -1)),
            "overall_level": avg("size").over(
                partner_window.rangeBetween(*_PRECEDING_FRAME)
            ),
            "noise": stddev_pop("size").over(partner_window.rangeBetween(-12, -1))
            + _MIN_NOISE,
        }
    ).where(all_not_null("diff"))
    last_size = col("last_size")
    seasonal_window = quarterly_window("country_code", "quarter")
    mean_seasonal_change = avg(col("size") - last_size).over(
        seasonal_window.rowsBetween(*_PRECEDING_FRAME)
    )
    examples = changes.withColumns(
        {
            "usual_move": coalesce(mean_seasonal_change, lit(0.0)),
            "label": (col("diff") > 0).cast("double"),
        }
    )
    signals = [
        col("usual_move"),
        *[col(name) - last_size for name in ("level", "recent_level", "overall_level")],
    ]
    features = [
        *[signed_log(signal / col("noise")) for signal in signals],
        *_quarter_dummies(),
    ]
    training, test = _train_test_split(examples, features, totals)

    if _label_range(training):
        test = (
            LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4)
            .fit(training)
            .transform(test)
        )
        p_increase = get(vector_to_array("probability"), 1)
        method = "logistic regression"
    else:
        p_increase = lit(
            training.agg((count_if(col("diff") > 0) + 1) / (count("*") + 2)).first()[0]
        )
        method = "share of rises"
    return test.select(
        *_KEY_COLUMNS,
        trend_label(col("diff")).alias("change"),
        p_increase.alias("p_increase"),
        trend_label(p_increase - 0.5).alias("predicted"),
        lit(method).alias("method"),
    )


def direction_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the accuracy of :func:`trend_direction` and of the majority-class baseline."""
    increase_rate = avg((col("change") == INCREASE).cast("double"))
    return predictions.agg(
        count("*").alias("n_predictions"),
        avg((col("predicted") == col("change")).cast("double")).alias("accuracy"),
        greatest(increase_rate, 1 - increase_rate).alias("majority_share"),
        _collect_methods(),
    )


def _collect_methods() -> Column:
    return array_join(sort_array(collect_set("method")), "; ").alias("methods")


def _quarter_dummies() -> list[Column]:
    return [(col("quarter") == quarter).cast("double") for quarter in (2, 3, 4)]


def _train_test_split(
    examples: DataFrame, features: Sequence[Column], totals: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split examples into training and test sets, holding out the latest year of ``totals``."""
    is_test = col("year") == totals.agg(F.max("year")).scalar()
    examples = checkpoint(
        examples.withColumns(
            {"features": array_to_vector(array(*features)), "is_test": is_test}
        )
    )
    return examples.where(~col("is_test")), examples.where("is_test")


def _label_range(training: DataFrame) -> tuple[float, float] | None:
    """Return the minimum and maximum label, or None if there are fewer than two distinct labels to train on."""
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    return None if min_label == max_label else (min_label, max_label)
