"""Yearly aggregations across all partners: balances, rankings and subtotals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    grouping_id,
    least,
    rank,
    row_number,
    when,
)

from tradeloom.functions.codes import goods_chapter
from tradeloom.functions.money import safe_divide, sum_or_zero
from tradeloom.operators.selections import (
    exports_and_imports,
    all_not_null,
    with_year,
    yearly_totals,
)
from tradeloom.schemas import EXPORTS, GOODS, SERVICES

SUBTOTAL_DIMENSIONS = ("year", "country_code", "account", "product_type")


def trade_balance(trade: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute exports, imports and the goods and services balances per partner and year, with country labels."""
    rows = with_year(
        exports_and_imports(trade).where(all_not_null("time_ref", "value"))
    )
    subtotals = rows.groupBy(*SUBTOTAL_DIMENSIONS).agg(F.sum("value").alias("total"))
    total = col("total")
    is_export = col("account") == EXPORTS
    signed_total = when(is_export, total).otherwise(-total)
    measures = {
        "exports": sum_or_zero(total, is_export),
        "imports": sum_or_zero(total, ~is_export),
        "balance": sum_or_zero(signed_total),
        "goods_balance": sum_or_zero(signed_total, col("product_type") == GOODS),
        "services_balance": sum_or_zero(signed_total, col("product_type") == SERVICES),
    }
    return (
        subtotals.groupBy("country_code", "year")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .join(countries, "country_code", "left")
        .select("country_code", "year", "country_label", *measures)
    )


def two_way_trade(trade: DataFrame) -> DataFrame:
    """Compute the share of intra-industry (same-chapter) goods trade per partner and year.

    ``two_way_share`` is the Grubel-Lloyd index: 0 if every chapter is only exported or only imported, and 1 if
    every chapter is balanced. Includes only positive values of disclosed goods, grouped by :func:`goods_chapter`.
    """
    goods = exports_and_imports(trade).where(
        (col("product_type") == GOODS) & (col("value") > 0)
    )
    total = col("total")
    is_export = col("account") == EXPORTS
    chapter = goods_chapter(col("code"))
    disclosed_total = when(chapter > 0, total)
    chapter_totals = (
        yearly_totals(goods, "country_code", "account", "code")
        .groupBy("country_code", "year", chapter)
        .agg(
            sum_or_zero(disclosed_total, is_export).alias("sold"),
            sum_or_zero(disclosed_total, ~is_export).alias("bought"),
        )
    )
    return (
        chapter_totals.groupBy("country_code", "year")
        .agg(
            F.sum(col("sold") + col("bought")).alias("total"),
            F.sum(least("sold", "bought") * 2).alias("two_way_total"),
        )
        .where(total > 0)
        .withColumn("two_way_share", safe_divide(col("two_way_total"), total))
    )


def partner_rank_movement(trade: DataFrame) -> DataFrame:
    """Rank partners within each year, with their share of the total and year-over-year rank change."""
    year_window = Window.partitionBy("year")
    prev_year_window = (
        Window.partitionBy("country_code").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        yearly_totals(trade, "country_code")
        .withColumn("pos", rank().over(year_window.orderBy(desc("total"))))
        .withColumn(
            "share", safe_divide(col("total"), F.sum("total").over(year_window))
        )
        .withColumn("prev_pos", F.max("pos").over(prev_year_window))
        .withColumn("places_gained", col("prev_pos") - col("pos"))
    )


def trade_subtotals(trade: DataFrame) -> DataFrame:
    """Aggregate trade into a cube over year, partner, account and product type.

    ``rolled_up`` has one bit per rolled-up dimension, which distinguishes subtotals from nulls in the data. The
    facts are pre-aggregated at the finest grain, so the cube's 16x row expansion applies only to the aggregates.
    """
    pre_aggregated = (
        with_year(trade)
        .groupBy(*SUBTOTAL_DIMENSIONS)
        .agg(
            count("*").alias("n_rows"),
            F.sum("value").alias("total"),
            F.max("value").alias("largest"),
        )
    )
    cube = pre_aggregated.cube(*SUBTOTAL_DIMENSIONS).agg(
        grouping_id().alias("rolled_up"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("total").alias("total"),
        F.max("largest").alias("largest"),
    )
    return cube.select("rolled_up", *SUBTOTAL_DIMENSIONS, "n_rows", "total", "largest")


def top_markets_per_good(trade: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` export markets and import sources per good and year, with their shares."""
    goods = exports_and_imports(trade).where(col("product_type") == GOODS)
    market_window = Window.partitionBy("code", "year", "account")
    ranked = yearly_totals(goods, "account", "code", "country_code").select(
        "year",
        "account",
        "code",
        row_number()
        .over(market_window.orderBy(desc("total"), "country_code"))
        .alias("pos"),
        "country_code",
        "total",
        safe_divide(col("total"), F.sum("total").over(market_window)).alias("share"),
    )
    return ranked.where(col("pos") <= k)
