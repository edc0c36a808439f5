"""Year-on-year distribution drift per quarter, used to detect changes in coding or units."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from tradeloom.functions.money import value_bucket
from tradeloom.functions.periods import quarter_number
from tradeloom.operators.joins import join_lookup
from tradeloom.operators.ordering import sum_preceding
from tradeloom.operators.selections import all_not_null
from tradeloom.operators.series import year_and_quarter
from tradeloom.workspace import checkpoint

TEXT_COLUMNS = ("account", "code", "country_code", "product_type", "status")

_SIDES = ("now", "prev")
_LAG_QUARTERS = 4
_NULL_BIN = -(2**31)


def quarter_drift(trade: DataFrame) -> DataFrame:
    """Compute each column's exact ``distance``, from 0 to 1, between a quarter and the same quarter a year earlier.

    Text columns use the total variation distance, with null as its own category. ``value`` uses the
    Kolmogorov-Smirnov distance, with nulls ordered first. ``n_rows`` and ``n_prev`` are the quarters' row counts.
    """
    value_bin = coalesce(value_bucket(col("value")), lit(_NULL_BIN)).alias("band")
    quarter_no = quarter_number(col("time_ref")).alias("quarter_no")
    binned = trade.where(all_not_null("time_ref")).select(
        quarter_no, *TEXT_COLUMNS, "value", value_bin
    )
    histogram = checkpoint(_cumulative_histogram(binned))
    quarter_sizes = histogram.select("quarter_no", "all_now", "all_prev").distinct()
    distances = _total_variation_distances(binned, quarter_sizes).unionByName(
        _ks_distances(binned, histogram)
    )
    counts = [col("all_now").alias("n_rows"), col("all_prev").alias("n_prev")]
    return distances.select(*year_and_quarter(), "column_name", *counts, "distance")


def _year_on_year_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows per quarter and ``keys`` as ``n_now``, and those of a year earlier as ``n_prev``."""
    counts = (
        df.groupBy("quarter_no", *keys)
        .count()
        .withColumn("age", explode(lit([0, _LAG_QUARTERS])))
    )
    is_current = col("age") == 0
    return counts.groupBy(
        (col("quarter_no") + col("age")).alias("quarter_no"), *keys
    ).agg(
        F.sum(when(is_current, col("count")).otherwise(0)).alias("n_now"),
        F.sum(when(is_current, 0).otherwise(col("count"))).alias("n_prev"),
    )


def _abs_share_difference(n_current: Column, n_prev: Column) -> Column:
    return F.abs(
        try_divide(n_current, col("all_now")) - try_divide(n_prev, col("all_prev"))
    )


def _cumulative_histogram(df: DataFrame) -> DataFrame:
    quarter_window = Window.partitionBy("quarter_no")
    return (
        _year_on_year_counts(df, ["band"])
        .withColumns(
            {
                f"below_{side}": sum_preceding(
                    f"n_{side}", quarter_window.orderBy("band")
                )
                for side in _SIDES
            }
        )
        .withColumns(
            {f"all_{side}": F.sum(f"n_{side}").over(quarter_window) for side in _SIDES}
        )
        .where((col("all_now") > 0) & (col("all_prev") > 0))
    )


def _total_variation_distances(df: DataFrame, quarter_sizes: DataFrame) -> DataFrame:
    unpivoted = df.unpivot("quarter_no", list(TEXT_COLUMNS), "column_name", "text")
    counts = _year_on_year_counts(unpivoted, ["column_name", "text"])
    distance = least(
        F.sum(_abs_share_difference(col("n_now"), col("n_prev"))) / 2, lit(1.0)
    ).alias("distance")
    return (
        join_lookup(counts, quarter_sizes, ["quarter_no"])
        .groupBy(*quarter_sizes.columns, "column_name")
        .agg(distance)
    )


def _ks_distances(df: DataFrame, histogram: DataFrame) -> DataFrame:
    """Find the maximum CDF difference without sorting a whole quarter, by pruning bins that cannot contain it."""
    below_current = col("below_now")
    below_prev = col("below_prev")
    cum_current = below_current + col("n_now")
    cum_prev = below_prev + col("n_prev")
    bin_end_diff = _abs_share_difference(cum_current, cum_prev)
    upper_bound = greatest(
        _abs_share_difference(cum_current, below_prev),
        _abs_share_difference(below_current, cum_prev),
        bin_end_diff,
    )
    bins = histogram.withColumn(
        "reached", F.max(bin_end_diff).over(Window.partitionBy("quarter_no"))
    )
    bins = bins.where(upper_bound >= col("reached")).drop("n_now", "n_prev", "reached")

    both_quarters = explode(
        array("quarter_no", col("quarter_no") - _LAG_QUARTERS)
    ).alias("quarter_no")
    candidates = join_lookup(
        df,
        bins.select(both_quarters, "band").distinct(),
        ["quarter_no", "band"],
        "left_semi",
    )
    value_counts = join_lookup(
        _year_on_year_counts(candidates, ["band", "value"]),
        bins,
        ["quarter_no", "band"],
    )
    bin_window = Window.partitionBy("quarter_no", "band").orderBy("value")
    cdf_diff = _abs_share_difference(
        *(col(f"below_{side}") + F.sum(f"n_{side}").over(bin_window) for side in _SIDES)
    )
    by_quarter = value_counts.withColumn("gap", cdf_diff).groupBy(
        "quarter_no", "all_now", "all_prev"
    )
    return by_quarter.agg(
        lit("value").alias("column_name"), F.max("gap").alias("distance")
    )
