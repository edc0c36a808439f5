"""Largest export per partner and year, and its deviation from the product's mean."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, rank, struct, when

from tradeloom.functions.codes import code_number, is_disclosed_good
from tradeloom.functions.money import mean_to_cents, rounded_quotient
from tradeloom.operators.joins import join_lookup
from tradeloom.operators.selections import (
    quoted_column_names,
    with_columns_computed_once,
    exports_and_imports,
    goods_exports,
    is_goods_export,
    all_not_null,
    with_year,
    yearly_totals,
)
from tradeloom.schemas import MONEY_TOTAL, SERVICES
from tradeloom.workspace import checkpoint

PARTNER_YEAR_KEYS = ("country_code", "year")


def value_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``value`` by ``keys`` into its max (``largest``), sum (``total``) and non-null count (``n_values``)."""
    return df.groupBy(*keys).agg(
        F.max("value").alias("largest"),
        F.sum("value").alias("total"),
        count("value").alias("n_values"),
    )


def merge_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up :func:`value_summary` output to one row per ``keys``."""
    return summaries.groupBy(*keys).agg(
        F.max("largest").alias("largest"),
        F.sum("total").cast(MONEY_TOTAL).alias("total"),
        F.sum("n_values").alias("n_values"),
    )


def rounded_means(summaries: DataFrame, keys: Sequence[str] = ("code",)) -> DataFrame:
    """Compute ``mean_value`` per ``keys`` from :func:`value_summary` output, rounded to whole cents."""
    mean = mean_to_cents(col("total"), col("n_values"))
    return merge_summaries(summaries, keys).select(*keys, mean.alias("mean_value"))


def code_means(trade: DataFrame) -> DataFrame:
    """Return the all-time mean export value per goods code, including undated and duplicate rows."""
    return rounded_means(value_summary(goods_exports(trade), ["code"]))


def category_numbers(goods: DataFrame) -> DataFrame:
    """Return the highest ``chapter`` number for each ``goods_category``."""
    return goods.groupBy("goods_category").agg(F.max("code").alias("chapter"))


def with_category(df: DataFrame, goods: DataFrame) -> DataFrame:
    """Join each row to every category whose number equals its code, dropping unmatched rows."""
    with_chapter = with_columns_computed_once(df, {"chapter": code_number(col("code"))})
    return with_chapter.join(category_numbers(goods), "chapter").drop("chapter")


def category_means(trade: DataFrame, goods: DataFrame) -> DataFrame:
    """Return the all-time mean export value per goods code, labelled with its category."""
    return with_category(code_means(trade), goods).select(
        "code", "goods_category", "mean_value"
    )


def keep_max_per_group(
    df: DataFrame, value_col: str, keys: Sequence[str] = PARTNER_YEAR_KEYS
) -> DataFrame:
    """Keep the rows with the maximum ``value_col`` per group, including ties and excluding null keys and values.

    Spark rewrites the rank as a limit on both sides of the shuffle, so each task emits only its top-ranked rows.
    """
    ranked = df.withColumn(
        "_rank", rank().over(Window.partitionBy(*keys).orderBy(desc(value_col)))
    )
    return ranked.where((col("_rank") == 1) & all_not_null(*keys, value_col)).drop(
        "_rank"
    )


def largest_export() -> Column:
    """Return an aggregate expression for the ``largest`` goods export value, ignoring all other trade."""
    return F.max(when(is_goods_export(), col("value"))).alias("largest")


def export_summaries(exports: DataFrame, peaks: DataFrame | None = None) -> DataFrame:
    """Aggregate exports with a ``year`` column into a :func:`value_summary` per partner, year and code.

    If ``peaks`` (the :func:`largest_export` per partner and period) is given, group by code and ``winner`` instead.
    ``winner`` is a struct of the full row if it has the maximum value for its partner and year, and null otherwise.
    """
    if peaks is None:
        return value_summary(exports, [*PARTNER_YEAR_KEYS, "code"])
    joined = join_lookup(
        exports, _yearly_maxima(with_year(peaks), "_maximum"), PARTNER_YEAR_KEYS, "left"
    )
    top_row = when(
        col("value") == col("_maximum"), struct(*quoted_column_names(exports))
    )
    return value_summary(
        joined.select("code", "value", top_row.alias("winner")), ["code", "winner"]
    )


def select_max_value_rows(exports: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the distinct exports that match the ``largest`` value in ``summaries`` for their partner and year.

    The maxima are eagerly computed and sized for a broadcast join, so that only matching rows are shuffled.
    If the :func:`export_summaries` output already has a ``winner`` column, ``exports`` is not scanned again.
    """
    if "winner" in summaries.columns:
        return summaries.where(all_not_null("winner")).select("winner.*")
    maxima = _yearly_maxima(summaries, "value")
    return (
        join_lookup(exports, maxima, maxima.columns, "left_semi")
        .select(quoted_column_names(exports))
        .distinct()
    )


def top_export_rows(trade: DataFrame) -> DataFrame:
    """Find the largest single goods export per partner and year, keeping ties and removing duplicates.

    Undisclosed goods are filtered out after the maximum is selected, and the next largest row does not replace them.
    """
    exports = with_year(goods_exports(trade))
    top_exports = select_max_value_rows(
        exports, value_summary(exports, PARTNER_YEAR_KEYS)
    )
    flagged = with_columns_computed_once(
        top_exports, {"_disclosed": is_disclosed_good(col("code"))}
    )
    return flagged.where("_disclosed").drop("_disclosed")


def top_export_deviation(
    trade: DataFrame, goods: DataFrame, peaks: DataFrame | None = None
) -> DataFrame:
    """Return :func:`top_export_rows` with each row's category, its code's mean value and the deviation from that mean.

    ``trade`` is scanned twice, or once if ``peaks`` provides its :func:`largest_export` per partner and period.
    """
    exports = with_year(goods_exports(trade))
    summaries = checkpoint(export_summaries(exports, peaks))
    return deviation_report(select_max_value_rows(exports, summaries), summaries, goods)


def deviation_report(
    top_exports: DataFrame, summaries: DataFrame, goods: DataFrame
) -> DataFrame:
    """Add the category, mean and deviation to the top exports. ``summaries`` must have a ``code`` column."""
    means = with_category(
        rounded_means(summaries).where(is_disclosed_good(col("code"))), goods
    )
    top_exports = top_exports.drop("goods_category", "mean_value", "deviation")
    deviation = col("value") - col("mean_value")
    return top_exports.join(means, "code").select(
        *quoted_column_names(top_exports),
        "goods_category",
        "mean_value",
        deviation.alias("deviation")
    )


def with_deviation_pct(report: DataFrame) -> DataFrame:
    """Add the deviation as a percentage of the mean, to two decimals; null if the mean is zero."""
    return report.withColumn(
        "deviation_pct", rounded_quotient(col("deviation") * 100, col("mean_value"))
    )


def top_export_codes(trade: DataFrame) -> DataFrame:
    """List the code and ``value`` of each partner's largest goods export per year, in a single pass."""
    exports = with_year(goods_exports(trade).where(all_not_null("time_ref", "value")))
    return keep_max_per_group(
        exports.groupBy(*PARTNER_YEAR_KEYS, "code").agg(F.max("value").alias("value")),
        "value",
    )


def annual_export_sums(trade: DataFrame) -> DataFrame:
    """Sum goods exports per year, partner and code."""
    return yearly_totals(goods_exports(trade), "country_code", "code")


def most_sold_goods(annual_sums: DataFrame) -> DataFrame:
    """Select the disclosed goods with the largest total per partner and year from :func:`annual_export_sums`."""
    # Null out the total instead of filtering: a filter would be pushed down and run the code regex on every fact row.
    eligible_total = when(is_disclosed_good(col("code")), col("total"))
    return keep_max_per_group(
        annual_sums.select(*PARTNER_YEAR_KEYS, "code", eligible_total.alias("total")),
        "total",
    )


def find_dropped_top_exports(trade: DataFrame, goods: DataFrame) -> DataFrame:
    """List the top exports that :func:`top_export_deviation` drops, with the first reason that applies."""
    listed_chapters = goods.select(
        col("code").alias("chapter"), lit(False).alias("numbers_category")
    )
    category_chapters = category_numbers(goods).select(
        "chapter", lit(True).alias("numbers_category")
    )
    chapters = (
        listed_chapters.union(category_chapters)
        .groupBy("chapter")
        .agg(F.max("numbers_category").alias("numbers_category"))
    )
    reason = (
        when(col("chapter").isNull(), "no_number")
        .when(col("chapter") == 0, "zero_code")
        .when(col("numbers_category").isNull(), "unlisted")
        .when(~col("numbers_category"), "label_taken")
    )
    return (
        top_export_codes(trade)
        .withColumn("chapter", code_number(col("code")))
        .join(chapters, "chapter", "left")
        .select(*PARTNER_YEAR_KEYS, "code", "value", reason.alias("reason"))
        .where(all_not_null("reason"))
    )


def top_service_deviation(trade: DataFrame, services: DataFrame) -> DataFrame:
    """Compare each partner's largest service export and import per year with that service's mean."""
    service_trade = exports_and_imports(trade).where(
        (col("product_type") == SERVICES) & all_not_null("code", "value")
    )
    group_keys = ["country_code", "account", "year"]
    service_window = Window.partitionBy("account", "code")
    mean = mean_to_cents(
        F.sum("total").over(service_window).cast(MONEY_TOTAL),
        F.sum("n_values").over(service_window),
    )
    summaries = value_summary(
        with_year(service_trade), [*group_keys, "code"]
    ).withColumn("mean_value", mean)
    deviation = col("value") - col("mean_value")
    return (
        keep_max_per_group(summaries, "largest", group_keys)
        .withColumnRenamed("largest", "value")
        .join(services, "code", "left")
        .select(
            *group_keys,
            "code",
            "service_label",
            "value",
            "mean_value",
            deviation.alias("deviation")
        )
    )


def _yearly_maxima(summaries: DataFrame, output_col: str) -> DataFrame:
    return summaries.groupBy(*PARTNER_YEAR_KEYS).agg(F.max("largest").alias(output_col))
