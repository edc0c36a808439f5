"""Order-dependent operators: top-k rows, lag columns and running totals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lag, posexplode, sort_array, struct


def top_k_rows(df: DataFrame, sort_keys: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``sort_keys`` (ascending, nulls first), with a 1-based ``pos`` column.

    Each task emits at most ``k`` rows, and only the final ``k`` are collected for numbering.
    """
    entry = struct(struct(*sort_keys).alias("keys"), struct("*").alias("row"))
    ranking = (
        df.orderBy(*sort_keys)
        .limit(k)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    numbered = ranking.select(posexplode("entries").alias("index", "entry"))
    return numbered.select((col("index") + 1).alias("pos"), "entry.row.*")


def with_lag_columns(
    df: DataFrame,
    lag_names: Mapping[str, str],
    order_by: Sequence[str],
    partition_by: Sequence[str],
    offset: int = 1,
) -> DataFrame:
    """Add columns lagged by ``offset`` rows; ``lag_names`` maps each source column to its output name."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumns(
        {name: lag(column, offset).over(window) for column, name in lag_names.items()}
    )


def sum_preceding(column: str, window: WindowSpec) -> Column:
    """Return the running total of a column over ``window``, excluding the current row; zero for the first row."""
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col(column)
