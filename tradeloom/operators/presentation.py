"""Table previews, column profiling and output formatting."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, format_number, lit, when
from pyspark.sql.types import DecimalType, IntegralType, StructField

from tradeloom.operators.ordering import top_k_rows
from tradeloom.operators.selections import quoted_column_names


def preview_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """Return the first ``n`` rows, sorted by all columns so that the preview is deterministic."""
    return top_k_rows(df, quoted_column_names(df), n)


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's data type and exact row, null and distinct counts.

    Each column is scanned separately, which adds up to one full read of columnar input.
    """

    def profile_column(pos: int, field: StructField) -> DataFrame:
        frequencies = df.groupBy(
            col(quoted_column_names(df)[pos - 1]).alias("value")
        ).count()
        return frequencies.agg(
            lit(pos).alias("pos"),
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            coalesce(F.sum("count"), lit(0)).alias("n_rows"),
            coalesce(F.sum(when(col("value").isNull(), col("count"))), lit(0)).alias(
                "n_null"
            ),
            count("value").alias("n_distinct"),
        )

    return reduce(
        DataFrame.union,
        (profile_column(pos, field) for pos, field in enumerate(df.schema, 1)),
    )


def format_measures(
    df: DataFrame, columns: Sequence[str], places: int = 0
) -> DataFrame:
    """Format amounts as strings with thousands separators, using half-even rounding."""
    return df.withColumns({name: format_number(name, places) for name in columns})


def suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    """Append ``suffix`` to every column name to avoid collisions when joining two subsets of a table."""
    return df.toDF(*[name + suffix for name in df.columns])


def cast_numeric_for_output(df: DataFrame) -> DataFrame:
    """Cast decimal columns to ``double`` and integer columns to ``bigint`` for client compatibility."""

    def cast_column(column: Column, field: StructField) -> Column:
        if isinstance(field.dataType, DecimalType):
            return column.cast("double").alias(field.name)
        return (
            column.cast("bigint").alias(field.name)
            if isinstance(field.dataType, IntegralType)
            else column
        )

    return df.select(
        [
            cast_column(col(name), field)
            for name, field in zip(quoted_column_names(df), df.schema)
        ]
    )
