"""Shared filters, column helpers and aggregations for reports on the cleaned trade data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct, when, year

from tradeloom.schemas import EXPORTS, GOODS, IMPORTS


def quoted_column_names(df: DataFrame, *exclude: str) -> list[str]:
    """Return backtick-quoted column names, since names passed through from a CSV header may contain dots."""
    return [
        "`" + name.replace("`", "``") + "`"
        for name in df.columns
        if name not in exclude
    ]


def all_not_null(*columns: str) -> Column:
    """Match rows where all given columns are non-null. Unlike ``dropna``, this is pushed down to the scan."""
    condition = col(columns[0]).isNotNull()
    for name in columns[1:]:
        condition = condition & col(name).isNotNull()
    return condition


def with_columns_computed_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns through a single-row generator so that they are evaluated only once.

    The optimizer inlines a regular column's expression into every downstream filter on it, and may push that filter
    below an aggregate, where it runs on every fact row. A generator acts as an optimization barrier.
    """
    return df.select(
        "*",
        inline(
            array(struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )


def is_goods_export() -> Column:
    """Return a predicate that matches goods exports."""
    return (col("account") == EXPORTS) & (col("product_type") == GOODS)


def goods_exports(trade: DataFrame) -> DataFrame:
    """Filter to goods exports."""
    return trade.where(is_goods_export())


def exports_and_imports(trade: DataFrame) -> DataFrame:
    """Filter to exports and imports, excluding re-exports and misspelt accounts."""
    return trade.where(col("account").isin(EXPORTS, IMPORTS))


def with_year(trade: DataFrame) -> DataFrame:
    """Add the calendar ``year`` of each row, null for undated rows."""
    return trade.withColumn("year", year("time_ref"))


def totals_per(trade: DataFrame, *keys: str) -> DataFrame:
    """Sum ``value`` into ``total`` by ``keys``, excluding null keys and values."""
    # A filter on the keys would be pushed below the aggregate and re-evaluate the cleaning expressions on every row.
    total = when(all_not_null(*keys), F.sum("value"))
    return (
        trade.where(all_not_null("value"))
        .groupBy(*keys)
        .agg(total.alias("total"))
        .where(all_not_null("total"))
    )


def yearly_totals(trade: DataFrame, *keys: str) -> DataFrame:
    """Sum ``value`` into ``total`` by ``year`` and ``keys``, excluding null dates, keys and values."""
    return totals_per(with_year(trade), "year", *keys)
