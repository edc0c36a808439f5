"""Yearly export baskets per partner: concentration, churn and growth contributions.

All operators first aggregate the facts to one row per year, partner and code, and apply window
functions to those aggregates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    lag,
    lead,
    lit,
    when,
)

from tradeloom.functions.money import safe_divide
from tradeloom.operators.exports import PARTNER_YEAR_KEYS, annual_export_sums
from tradeloom.operators.ordering import sum_preceding
from tradeloom.operators.selections import goods_exports, all_not_null, yearly_totals
from tradeloom.workspace import checkpoint


def export_baskets(trade: DataFrame) -> DataFrame:
    """Sum positive goods exports into ``total`` per year, partner and code."""
    return yearly_totals(
        goods_exports(trade).where(col("value") > 0), "country_code", "code"
    )


def export_concentration(trade: DataFrame) -> DataFrame:
    """Measure the product concentration of each partner's yearly purchases.

    ``concentration`` is the Herfindahl index, and ``n_codes_80`` is the fewest codes that cover 80% of the total.
    """
    basket_window = Window.partitionBy(*PARTNER_YEAR_KEYS)
    preceding_total = sum_preceding(
        "total", basket_window.orderBy(desc("total"), "code")
    )
    baskets = export_baskets(trade).withColumns(
        {"whole": F.sum("total").over(basket_window), "ahead": preceding_total}
    )
    share = safe_divide(col("total"), col("whole"))
    return baskets.groupBy(*PARTNER_YEAR_KEYS).agg(
        F.sum("total").alias("total"),
        count("*").alias("n_codes"),
        F.max(share).alias("top_share"),
        F.sum(share * share).alias("concentration"),
        count_if(col("ahead") * 5 < col("whole") * 4).alias("n_codes_80"),
    )


def export_churn(trade: DataFrame) -> DataFrame:
    """Count the goods that each partner started, resumed, kept or stopped buying in each year."""
    history_window = Window.partitionBy("country_code", "code").orderBy("year")
    year = col("year")
    prev_year = lag("year").over(history_window)
    next_year = lead("year").over(history_window)
    purchase_event = (
        when(prev_year.isNull(), "new")
        .when(prev_year == year - 1, "kept")
        .otherwise("resumed")
    )
    churn_event = when(~next_year.eqNullSafe(year + 1), "lost")
    baskets = export_baskets(trade)
    events = (
        baskets.select(
            "country_code",
            create_map(year, purchase_event, year + 1, churn_event).alias("events"),
        )
        .select("country_code", explode("events").alias("year", "event"))
        .where(all_not_null("event"))
    )
    event_counts = [
        count_if(col("event") == event).alias(f"n_{event}")
        for event in ("new", "resumed", "kept", "lost")
    ]
    # Exclude the year after the data ends, where every good bought in the final year would count as lost.
    return (
        events.where(year <= baskets.agg(F.max("year")).scalar())
        .groupBy(*PARTNER_YEAR_KEYS)
        .agg(*event_counts)
    )


def growth_contribution(trade: DataFrame) -> DataFrame:
    """Decompose each partner's year-on-year growth in goods exports into percentage ``points`` per good."""
    basket_window = Window.partitionBy(*PARTNER_YEAR_KEYS)
    diff = col("total") - col("prev_total")
    return (
        _with_previous_year_total(annual_export_sums(trade))
        .withColumns(
            {
                "whole": F.sum("total").over(basket_window),
                "prev_whole": F.sum("prev_total").over(basket_window),
            }
        )
        .where(all_not_null("whole", "prev_whole"))
        .withColumns({name: coalesce(name, lit(0)) for name in ("total", "prev_total")})
        .withColumns(
            {"diff": diff, "points": safe_divide(diff * 100, col("prev_whole"))}
        )
        .select(*PARTNER_YEAR_KEYS, "code", "total", "prev_total", "diff", "points")
    )


def balance_export_matrix(trade: DataFrame, n_iterations: int = 10) -> DataFrame:
    """Project last year's exports by partner and good onto this year's marginal totals.

    Uses iterative proportional fitting: each iteration scales the matrix cells to every partner's actual
    total and then to every good's. A flow whose ``actual`` differs from its ``expected`` has deviated
    from the overall growth of its partner and its good.
    """
    margin_windows = {
        "partner_target": Window.partitionBy("country_code", "year"),
        "code_target": Window.partitionBy("code", "year"),
    }
    cells = (
        _with_previous_year_total(export_baskets(trade))
        .withColumns(
            {
                target: F.sum("total").over(window).cast("double")
                for target, window in margin_windows.items()
            }
        )
        .where(all_not_null("prev_total", *margin_windows))
        .withColumns(
            {
                "expected": col("prev_total").cast("double"),
                "actual": coalesce("total", lit(0)),
            }
        )
        .select("year", "country_code", "code", "expected", "actual", *margin_windows)
    )
    # Checkpoint so that losing an executor at worst recomputes an iteration instead of rescanning the facts.
    cells = checkpoint(cells)
    for _ in range(n_iterations):
        for target, window in margin_windows.items():
            cells = cells.withColumn(
                "expected",
                col("expected") / F.sum("expected").over(window) * col(target),
            )
    return cells.drop(*margin_windows)


def _with_previous_year_total(totals: DataFrame) -> DataFrame:
    """Pair each yearly ``total`` with the previous year's as ``prev_total``; either is null if that year has no row."""
    both_years = totals.withColumn("age", explode(lit([0, 1])))
    return both_years.groupBy(
        (col("year") + col("age")).alias("year"), "country_code", "code"
    ).agg(
        F.max(when(col("age") == 0, col("total"))).alias("total"),
        F.max(when(col("age") == 1, col("total"))).alias("prev_total"),
    )
