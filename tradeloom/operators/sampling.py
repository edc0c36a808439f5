"""Deterministic, exact-size stratified sampling for strata of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    xxhash64,
)

from tradeloom.operators.joins import join_lookup
from tradeloom.operators.ordering import sum_preceding
from tradeloom.operators.selections import quoted_column_names


def stratified_sample(
    df: DataFrame,
    stratum: str = "country_code",
    size: int = 1000,
    seed: int = 0,
    buckets: int = 16_384,
) -> DataFrame:
    """Sample ``size`` rows from each non-null stratum (all rows if it has fewer), adding a sampling ``weight``.

    Uses systematic sampling: rows are logically ordered by a seeded hash of their content, and ``size`` evenly
    spaced positions are selected from a random start. Every row has the same inclusion probability, duplicates
    are sampled proportionally, and the result is independent of input order and partitioning.

    A stratum is never fully sorted. Row counts for ``buckets`` hash buckets identify the buckets that contain
    a sampled position, and only their rows are shuffled and sorted, within each bucket.
    """
    if size < 1 or buckets < 1:
        raise ValueError("size and buckets must be positive")
    columns = quoted_column_names(df)
    row_hash = xxhash64(lit(seed), *columns)
    hashed = df.withColumn("_hash", row_hash).withColumn(
        "_bucket", pmod("_hash", lit(buckets))
    )
    population = col("_population")
    n_rows = col("_rows")
    sample_size = least(population, lit(size))
    random_start = pmod(xxhash64(stratum, lit(seed)), population)

    def count_samples_before(position: Column) -> Column:
        return call_function("div", position * sample_size + random_start, population)

    def count_samples_in_range(start: Column) -> Column:
        return (
            count_samples_before(start + n_rows) - count_samples_before(start)
        ).cast("int")

    stratum_window = Window.partitionBy(stratum)
    sampled_buckets = (
        hashed.groupBy(stratum, "_bucket")
        .agg(count("*").alias("_rows"))
        .withColumn("_population", F.sum(n_rows).over(stratum_window))
        .withColumn(
            "_bucket_start", sum_preceding("_rows", stratum_window.orderBy("_bucket"))
        )
        .where(count_samples_in_range(col("_bucket_start")) > 0)
        .drop("_rows")
    )
    bucket_window = Window.partitionBy(stratum, "_bucket").orderBy("_hash", *columns)
    return (
        join_lookup(hashed, sampled_buckets, [stratum, "_bucket"])
        .groupBy(*quoted_column_names(hashed), "_bucket_start", "_population")
        .agg(count("*").alias("_rows"))
        .withColumn(
            "_draws",
            count_samples_in_range(
                col("_bucket_start") + sum_preceding("_rows", bucket_window)
            ),
        )
        .select(
            *columns,
            explode(array_repeat(population / sample_size, col("_draws"))).alias(
                "weight"
            ),
        )
    )
