"""Exact distribution statistics for export values, computed without collecting a good's rows into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    stddev_samp,
)

from tradeloom.functions.codes import is_disclosed_good
from tradeloom.functions.money import safe_divide, value_bucket
from tradeloom.operators.exports import PARTNER_YEAR_KEYS, keep_max_per_group
from tradeloom.operators.joins import Lookup, join_lookup
from tradeloom.operators.ordering import sum_preceding
from tradeloom.operators.selections import goods_exports, all_not_null, with_year
from tradeloom.workspace import cached, checkpoint

# Prevents floating-point error from pushing a value that is exactly on a limit across it.
_LIMIT_TOLERANCE_FACTOR = 1 + 1e-12


def export_values(trade: DataFrame) -> DataFrame:
    """Filter to goods exports with a non-null code and value, including rows without a date."""
    return goods_exports(trade).where(all_not_null("code", "value"))


def export_outliers(trade: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Return exports more than ``z_threshold`` standard deviations from the mean for their partner and good."""
    flow_keys = ["country_code", "code"]
    exports = export_values(trade).select(*flow_keys, "time_ref", "value")
    stats = (
        _moments(exports, flow_keys)
        .where(col("stddev") > 0)
        .drop("n_values", "largest_offset")
    )
    z_score = (_offset_from_origin() - col("mean_offset")) / col("stddev")
    return (
        join_lookup(exports, stats, flow_keys)
        .select(*flow_keys, "time_ref", "value", "mean_value", z_score.alias("z_score"))
        .where(F.abs("z_score") > z_threshold * _LIMIT_TOLERANCE_FACTOR)
    )


def clipped_means(
    trade: DataFrame, z_threshold: float = 3.0, max_iterations: int = 5
) -> DataFrame:
    """Compute each good's sigma-clipped mean by iteratively removing outliers around the current mean.

    A good's retained values always form an interval, so each iteration joins two bounds per good
    to the values and re-aggregates. The facts are read once and never shuffled.
    """
    max_deviation = col("stddev") * (z_threshold * _LIMIT_TOLERANCE_FACTOR)
    low = col("mean_offset") - max_deviation
    high = col("mean_offset") + max_deviation
    has_outliers = (col("stddev") > 0) & ((low > 0) | (col("largest_offset") > high))
    interval = [
        "origin",
        greatest(low, lit(0)).alias("low"),
        least(high, "largest_offset").alias("high"),
    ]
    with cached(export_values(trade).select("code", "value")) as exports:
        history = stats = checkpoint(_moments(exports, ["code"]))
        for _ in range(max_iterations):
            bounds = Lookup(stats.where(has_outliers).select("code", *interval))
            if bounds.is_empty:
                break
            inliers = bounds.join(exports, ["code"]).where(
                _offset_from_origin().between(col("low"), col("high"))
            )
            stats = checkpoint(_moments(inliers.select("code", "value"), ["code"]))
            history = history.union(stats)
    # Every iteration that clips a good reduces its row count, so n_values orders its iterations.
    return history.groupBy("code").agg(
        F.max("n_values").alias("n_values"),
        max_by("mean_value", "n_values").alias("mean_value"),
        F.min("n_values").alias("n_kept"),
        min_by("mean_value", "n_values").alias("clipped_mean"),
    )


def top_export_percentile(trade: DataFrame) -> DataFrame:
    """Compute the percentile rank of each partner-year's top export among all exports of the same good.

    Medians and ranks are exact but need no full sort per good. A fine-grained histogram gives the row
    count below each bin, and only bins containing a median or a top export are ranked by value.
    """
    value = col("value")
    # Keep null codes for now, so that the second-largest export is not promoted when the top one has no code.
    exports = with_year(goods_exports(trade).where(all_not_null("value"))).withColumn(
        "band", value_bucket(value)
    )
    # Grouping sets compute the histogram and the top export candidates (null band) in one pass.
    aggregates = checkpoint(
        exports.groupingSets(
            [["code", "band"], [*PARTNER_YEAR_KEYS, "code"]],
            *PARTNER_YEAR_KEYS,
            "code",
            "band"
        ).agg(count("*").alias("count"), F.max(value).alias("value"))
    )
    candidates = aggregates.where(all_not_null("year")).select(
        *PARTNER_YEAR_KEYS, "code", "value"
    )
    top_exports = keep_max_per_group(candidates, "value").where(
        is_disclosed_good(col("code"))
    )
    histogram = aggregates.where(all_not_null("band")).select("code", "band", "count")
    ranked = checkpoint(
        _rank_within_bins(_select_candidate_bins(histogram, top_exports), exports)
    )
    medians = (
        ranked.where(_contains_median(col("below")))
        .groupBy("code")
        .agg(((F.min(value) + F.max(value)) / 2).alias("median_value"))
    )
    share_below = safe_divide(col("below"), col("n_peers"))
    return (
        top_exports.join(ranked, ["code", "value"])
        .join(medians, "code")
        .select(
            *PARTNER_YEAR_KEYS,
            "code",
            "value",
            "n_peers",
            "median_value",
            share_below.alias("share_below")
        )
    )


def _select_candidate_bins(histogram: DataFrame, top_exports: DataFrame) -> DataFrame:
    """Select the bins that contain a top export or its good's median, with the row count below each bin."""
    code_window = Window.partitionBy("code")
    top_export_bins = top_exports.select(
        "code", value_bucket(col("value")).alias("band"), lit(True).alias("has_winner")
    )
    return (
        histogram.join(top_export_bins.distinct(), ["code", "band"], "left")
        .withColumn("below_band", sum_preceding("count", code_window.orderBy("band")))
        .withColumns(
            {
                "n_peers": F.sum("count").over(code_window),
                "good_has_winner": F.max("has_winner").over(code_window),
            }
        )
        .where(
            col("has_winner")
            | (col("good_has_winner") & _contains_median(col("below_band")))
        )
        .select("code", "band", "below_band", "n_peers")
    )


def _rank_within_bins(bins: DataFrame, exports: DataFrame) -> DataFrame:
    """Return each distinct value in the bins with its ``count`` and the number of its good's rows ``below`` it."""
    frequencies = (
        join_lookup(exports, bins, ["code", "band"])
        .groupBy(*bins.columns, "value")
        .count()
    )
    n_below = col("below_band") + sum_preceding(
        "count", Window.partitionBy("code", "band").orderBy("value")
    )
    return frequencies.select(
        "code", "value", "count", "n_peers", n_below.alias("below")
    )


def _moments(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's moments, shifting by its minimum (``origin``) to keep cent precision for large values."""
    origins = df.groupBy(*keys).agg(F.min("value").alias("origin"))
    return (
        join_lookup(df, origins, keys)
        .groupBy(*keys, "origin")
        .agg(
            count("*").alias("n_values"),
            safe_divide(F.sum("value"), count("*")).alias("mean_value"),
            avg(_offset_from_origin()).alias("mean_offset"),
            stddev_samp(_offset_from_origin()).alias("stddev"),
            F.max(_offset_from_origin()).alias("largest_offset"),
        )
    )


def _offset_from_origin() -> Column:
    """Return ``value - origin`` in cents, subtracting exactly in decimal before casting to double."""
    return ((col("value") - col("origin")) * 100).cast("double")


def _contains_median(n_below: Column) -> Column:
    """Check whether the ``count`` rows after the first ``n_below`` rows include a median position."""
    return (n_below * 2 <= col("n_peers")) & (
        (n_below + col("count")) * 2 >= col("n_peers")
    )
