"""Trade value distributions: exact statistics, approximate aggregates and sampling."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import distributions, sampling, sketches
from tradeloom.operators.presentation import cast_numeric_for_output
from tradeloom.queries.common import TRADE_CTES, load_facts, load_trade, code_as_int_sql
from tradeloom.queries.exports import TOP_EXPORTS_CTES
from tradeloom.sources.parquet import write_parquet
from tradeloom.workspace import generate_unique_path


def export_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find goods exports that are z-score outliers for their product and partner."""
    return cast_numeric_for_output(
        distributions.export_outliers(load_trade(spark, data_dir))
    )


EXPORT_OUTLIERS_SQL = f"""
WITH {TRADE_CTES}
SELECT country_code, code, time_ref, value::DOUBLE AS value, avg(value) OVER flow AS mean_value,
       (value - mean_value) / nullif(stddev_samp(value) OVER flow, 0) AS z_score
FROM sold WHERE code IS NOT NULL AND value IS NOT NULL
WINDOW flow AS (PARTITION BY country_code, code) QUALIFY round(abs(z_score), 11) > 3
"""


def clipped_category_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's sigma-clipped mean export value to limit the effect of outliers."""
    return cast_numeric_for_output(
        distributions.clipped_means(load_trade(spark, data_dir))
    )


CLIPPED_CATEGORY_MEANS_SQL = f"""
WITH RECURSIVE {TRADE_CTES},
remaining AS (
    SELECT 0 AS pass, code, value FROM sold WHERE code IS NOT NULL AND value IS NOT NULL
    UNION ALL
    SELECT pass + 1, code, value FROM remaining WHERE pass < 5 WINDOW good AS (PARTITION BY code)
    QUALIFY coalesce(round(abs(value - avg(value) OVER good) / nullif(stddev_samp(value) OVER good, 0), 11), 0) <= 3)
SELECT code, count(*) FILTER (pass = 0) AS n_values, avg(value) FILTER (pass = 0) AS mean_value,
       count(*) FILTER (pass = 5) AS n_kept, avg(value) FILTER (pass = 5) AS clipped_mean
FROM remaining GROUP BY code
"""


def top_export_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each top export's percentile rank within its product, since long tails skew the mean."""
    return cast_numeric_for_output(
        distributions.top_export_percentile(load_trade(spark, data_dir))
    )


TOP_EXPORT_PERCENTILE_SQL = f"""
WITH {TOP_EXPORTS_CTES},
ranks AS (
    SELECT DISTINCT code, value, count(*) OVER good AS n_peers, median(value::DOUBLE) OVER good AS median_value,
           (rank() OVER (good ORDER BY value) - 1) / n_peers AS share_below
    FROM sold WHERE value IS NOT NULL WINDOW good AS (PARTITION BY code))
SELECT DISTINCT country_code, year, code, value::DOUBLE AS value, n_peers, median_value, share_below
FROM winners JOIN ranks USING (code, value) WHERE {code_as_int_sql("code")} <> 0
"""


def approx_distinct_flows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a mergeable sketch per account and year, then estimate distinct flow counts from the sketches."""
    sketches_df = sketches.flow_sketches(load_facts(spark, data_dir))
    stored_df = write_parquet(
        sketches_df, output or generate_unique_path(spark, "flow-sketches")
    )
    return cast_numeric_for_output(sketches.distinct_flows(stored_df))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each product's export values."""
    return cast_numeric_for_output(
        sketches.value_quantiles(load_trade(spark, data_dir))
    )


def approx_frequent_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the combinations of partner, account and product that make up at least 0.1% of all transactions."""
    return cast_numeric_for_output(sketches.frequent_flows(load_trade(spark, data_dir)))


APPROX_FREQUENT_FLOWS_SQL = f"""
WITH {TRADE_CTES}
SELECT country_code, account, code, count(*) AS n_rows, (sum(count(*)) OVER ())::BIGINT AS n_all
FROM trade WHERE account IS NOT NULL AND code IS NOT NULL
GROUP BY country_code, account, code QUALIFY n_rows * 1000 >= n_all
"""


def stratified_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a weighted sample of 1,000 cleaned rows per partner, so that small partners are represented."""
    return cast_numeric_for_output(
        sampling.stratified_sample(load_trade(spark, data_dir), seed=seed)
    )
