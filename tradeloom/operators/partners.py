"""Top trading partners and period-over-period changes in their trade.

Every operator aggregates the facts first. Windows then run over one row per period, so their size is
bounded by the number of periods regardless of how many fact rows a partner has.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    month,
    stack,
    struct,
    when,
    year,
)

from tradeloom.functions.money import safe_divide, trend_label
from tradeloom.operators.ordering import top_k_rows, with_lag_columns
from tradeloom.operators.selections import all_not_null
from tradeloom.workspace import checkpoint

# The two partners compared in previously published figures.
PUBLISHED_PARTNERS = ("CN", "AU")

TREND_AMOUNTS = ("total_a", "total_b", "prev_a", "prev_b", "diff_a", "diff_b")
TREND_COLUMNS = ("year", "month", *TREND_AMOUNTS, "change_a", "change_b")


def top_partners(
    trade: DataFrame, k: int = 2, by: Literal["total", "n_rows"] = "total"
) -> DataFrame:
    """Return the top ``k`` partners by total value or transaction count, breaking ties by country code."""
    measure = {"total": F.sum("value"), "n_rows": count("*")}[by]
    return top_k_rows(
        trade.groupBy("country_code").agg(measure.alias(by)),
        _descending_sort_keys(by),
        k,
    )


def period_totals(trade: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute counts, totals and any ``extra_aggs`` per partner and period. Also supports streaming DataFrames."""
    return trade.groupBy("country_code", "time_ref").agg(
        count("*").alias("n_rows"),
        count("value").alias("n_values"),
        F.sum("value").alias("total"),
        *extra_aggs,
    )


def period_change(trade: DataFrame) -> DataFrame:
    """Compare each partner's total with that of its previous non-empty period.

    A period with only null values has a null total, so both it and the following period are dropped.
    """
    totals = period_totals(trade.where(all_not_null("time_ref")))
    lagged = with_lag_columns(
        totals, {"total": "prev_total"}, ["time_ref"], ["country_code"]
    )
    diff = col("total") - col("prev_total")
    return lagged.where(all_not_null("total", "prev_total")).select(
        "country_code",
        *_year_and_month(),
        "total",
        "prev_total",
        diff.alias("diff"),
        trend_label(diff).alias("change"),
    )


def partner_trend(
    trade: DataFrame,
    partners: tuple[str, str] | None = None,
    fanout: bool = False,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Report whether trade with two partners rose or fell in each period where both have data.

    ``partners`` defaults to the two with the largest total. See :func:`trend_from_totals` for ``fanout``.
    Pass ``totals`` to reuse precomputed :func:`period_totals` of ``trade``.
    """
    totals = period_totals(trade) if totals is None else totals
    return trend_from_totals(totals, partners, fanout).select(*TREND_COLUMNS)


def trend_from_totals(
    totals: DataFrame, partners: tuple[str, str] | None = None, fanout: bool = False
) -> DataFrame:
    """Build the trend report from :func:`period_totals`, adding ``partner_a`` and ``partner_b`` columns.

    With ``fanout``, each total is multiplied by the other partner's row count. This reproduces the
    join fan-out in previously published figures, which summed over all pairs of the partners' rows,
    without materialising those pairs.
    """
    selected = (
        _select_top_partners(totals)
        if partners is None
        else _select_named_partners(totals, partners)
    )
    pivot_aggs = [
        F.max(when(col("pos") == pos, col(column))).alias(f"{name}_{side}")
        for pos, side in enumerate("ab", 1)
        for column, name in (
            ("country_code", "partner"),
            ("n_rows", "n"),
            ("total", "total"),
        )
    ]
    pivoted = (
        selected.where(all_not_null("time_ref"))
        .groupBy("time_ref")
        .agg(*pivot_aggs)
        .where(all_not_null("n_a", "n_b"))
    )
    if fanout:
        pivoted = pivoted.withColumns(
            {
                "total_a": col("total_a") * col("n_b"),
                "total_b": col("total_b") * col("n_a"),
            }
        )
    lagged = with_lag_columns(
        pivoted,
        {"total_a": "prev_a", "total_b": "prev_b"},
        ["time_ref"],
        ["partner_a", "partner_b"],
    )
    return (
        lagged.select("*", *_year_and_month())
        .withColumns(
            {
                f"diff_{side}": col(f"total_{side}") - col(f"prev_{side}")
                for side in "ab"
            }
        )
        .where(all_not_null("diff_a", "diff_b"))
        .withColumns(
            {f"change_{side}": trend_label(col(f"diff_{side}")) for side in "ab"}
        )
        .select(*TREND_COLUMNS, "partner_a", "partner_b")
    )


def fanout_distortion(
    trade: DataFrame, partners: tuple[str, str] = PUBLISHED_PARTNERS
) -> DataFrame:
    """Show, per partner and reported period, how fan-out inflates the total and whether it ``flips`` the trend label."""
    totals = checkpoint(period_totals(trade.where(col("country_code").isin(*partners))))

    def unpivot_trend(fanout: bool, total_col: str, change_col: str) -> DataFrame:
        partner_columns = [
            f"{column}_{side}"
            for side in "ab"
            for column in ("partner", "total", "change")
        ]
        stacked = stack(lit(2), *partner_columns).alias(
            "country_code", total_col, change_col
        )
        return trend_from_totals(totals, partners, fanout).select(
            "year", "month", stacked
        )

    return (
        unpivot_trend(False, "total", "change")
        .join(
            unpivot_trend(True, "fanout_total", "fanout_change"),
            ["country_code", "year", "month"],
        )
        .withColumn("inflation", safe_divide(col("fanout_total"), col("total")))
        .withColumn("flips", col("change") != col("fanout_change"))
    )


def compare_partners(
    trade: DataFrame,
    partners: tuple[str, str] = PUBLISHED_PARTNERS,
    keys: Sequence[str] = ("time_ref", "account", "product_type", "code"),
) -> DataFrame:
    """Compare two partners' row counts and totals for each combination of ``keys`` where both have rows."""
    is_a, is_b = (col("country_code") == partner for partner in partners)
    return (
        trade.where((is_a | is_b) & all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            count_if(is_a).alias("n_a"),
            count_if(is_b).alias("n_b"),
            F.sum(when(is_a, col("value"))).alias("total_a"),
            F.sum(when(is_b, col("value"))).alias("total_b"),
        )
        .where((col("n_a") > 0) & (col("n_b") > 0))
        .withColumn("gap", col("total_a") - col("total_b"))
    )


def _descending_sort_keys(measure: str) -> list[Column]:
    return [isnull(measure), -col(measure), col("country_code")]


def _year_and_month() -> list[Column]:
    return [year("time_ref").alias("year"), month("time_ref").alias("month")]


def _select_top_partners(totals: DataFrame) -> DataFrame:
    """Keep the period totals of the two largest partners, with ``pos`` 1 and 2.

    Each partner's periods (at most one per month) are collected into an array alongside its grand total
    to avoid a second scan of the facts.
    """
    partners = totals.groupBy("country_code").agg(
        F.sum("total").alias("grand_total"),
        collect_list(struct("time_ref", "n_rows", "total")).alias("periods"),
    )
    return top_k_rows(partners, _descending_sort_keys("grand_total"), 2).select(
        "pos", "country_code", inline("periods")
    )


def _select_named_partners(totals: DataFrame, partners: tuple[str, str]) -> DataFrame:
    """Keep the period totals of the two given partners, with ``pos`` 1 and 2; the same partner may be given twice."""
    positions = array(
        *[
            when(col("country_code") == partner, pos)
            for pos, partner in enumerate(partners, 1)
        ]
    )
    return totals.where(col("country_code").isin(*partners)).withColumn(
        "pos", explode(positions)
    )
