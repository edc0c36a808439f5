"""Queries for the top export per partner and year, and the deviation report."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import exports
from tradeloom.operators.presentation import cast_numeric_for_output
from tradeloom.queries.common import (
    TRADE_CTES,
    load_goods,
    load_trade,
    code_as_int_sql,
    published,
    rounded_quotient_sql,
)
from tradeloom.sources.tables import InputTableReader

ROUNDED_MEAN_EXPR = rounded_quotient_sql("sum(value)", "count(value)")

TOP_EXPORTS_CTES = f"""{TRADE_CTES},
maxima AS (SELECT country_code, year, max(value) AS value FROM sold GROUP BY ALL),
winners AS (SELECT DISTINCT * EXCLUDE (q) FROM sold SEMI JOIN maxima USING (country_code, year, value))"""

DEVIATIONS_CTES = f"""{TOP_EXPORTS_CTES},
means AS (SELECT code, {ROUNDED_MEAN_EXPR} AS mean_value FROM sold GROUP BY code),
categories AS (SELECT level_1_desc AS goods_category, max(level_1) AS chapter FROM goods_classes GROUP BY ALL),
deviations AS (
    SELECT winners.*, goods_category, mean_value, value - mean_value AS deviation
    FROM winners JOIN means USING (code) JOIN categories ON chapter = {code_as_int_sql("code")} WHERE chapter <> 0)"""

_DEVIATIONS_AS_DOUBLES = """
* REPLACE (value::DOUBLE AS value, mean_value::DOUBLE AS mean_value, deviation::DOUBLE AS deviation)"""


def top_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the largest single goods export to each partner in each year, keeping ties."""
    return cast_numeric_for_output(exports.top_export_rows(load_trade(spark, data_dir)))


TOP_EXPORT_ROWS_SQL = f"""
WITH {TOP_EXPORTS_CTES} SELECT * REPLACE (value::DOUBLE AS value) FROM winners WHERE {code_as_int_sql("code")} <> 0
"""


def top_export_by_annual_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top export product per partner and year, ranked by annual total rather than by largest row."""
    return cast_numeric_for_output(
        exports.most_sold_goods(exports.annual_export_sums(load_trade(spark, data_dir)))
    )


TOP_EXPORT_BY_ANNUAL_SUM_SQL = f"""
WITH {TRADE_CTES}
SELECT country_code, year, code, sum(value)::DOUBLE AS total
FROM sold WHERE year IS NOT NULL AND value IS NOT NULL AND {code_as_int_sql("code")} <> 0
GROUP BY country_code, year, code
QUALIFY rank() OVER (PARTITION BY country_code, year ORDER BY sum(value) DESC) = 1
"""


def category_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's all-time mean export value, labelled with its goods category."""
    return cast_numeric_for_output(
        exports.category_means(load_trade(spark, data_dir), load_goods(spark, data_dir))
    )


CATEGORY_MEANS_SQL = f"""
WITH {DEVIATIONS_CTES}
SELECT code, goods_category, mean_value::DOUBLE AS mean_value
FROM means JOIN categories ON chapter = {code_as_int_sql("code")}
"""


def top_export_deviation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the largest goods export per partner and year with its deviation from the product mean."""
    report_df = exports.top_export_deviation(
        load_trade(spark, data_dir), load_goods(spark, data_dir)
    )
    return published(report_df, "top-export-deviation", output)


TOP_EXPORT_DEVIATION_SQL = (
    f"WITH {DEVIATIONS_CTES} SELECT {_DEVIATIONS_AS_DOUBLES} FROM deviations"
)


def top_export_deviation_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each top export's percentage deviation so that different products can be compared."""
    report_df = exports.top_export_deviation(
        load_trade(spark, data_dir), load_goods(spark, data_dir)
    )
    return cast_numeric_for_output(exports.with_deviation_pct(report_df))


TOP_EXPORT_DEVIATION_PCT_SQL = f"""
WITH {DEVIATIONS_CTES}
SELECT {_DEVIATIONS_AS_DOUBLES}, {rounded_quotient_sql("d.deviation * 100", "d.mean_value")}::DOUBLE AS deviation_pct
FROM deviations d
"""


def lost_winners_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top exports dropped from the deviation report, with the reason for each."""
    return cast_numeric_for_output(
        exports.find_dropped_top_exports(
            load_trade(spark, data_dir), load_goods(spark, data_dir)
        )
    )


LOST_WINNERS_AUDIT_SQL = f"""
WITH {DEVIATIONS_CTES},
numbered AS (SELECT DISTINCT country_code, year, code, value, {code_as_int_sql("code")} AS number FROM winners),
judged AS (
    SELECT country_code, year, code, value::DOUBLE AS value,
           CASE WHEN number IS NULL THEN 'no_number'
                WHEN number = 0 THEN 'zero_code'
                WHEN NOT EXISTS (FROM goods_classes WHERE level_1 = number) THEN 'unlisted'
                WHEN NOT EXISTS (FROM categories WHERE chapter = number) THEN 'label_taken' END AS reason
    FROM numbered)
SELECT * FROM judged WHERE reason IS NOT NULL
"""


def top_service_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the largest service export and import per partner and year with that service's mean."""
    services_df = InputTableReader(spark, data_dir).services()
    return cast_numeric_for_output(
        exports.top_service_deviation(load_trade(spark, data_dir), services_df)
    )


TOP_SERVICE_DEVIATION_SQL = f"""
WITH {TRADE_CTES},
kept AS (
    SELECT *, year(time_ref) AS year FROM trade
    WHERE product_type = 'Services' AND account IN ('Exports', 'Imports') AND code IS NOT NULL AND value IS NOT NULL),
winners AS (
    SELECT DISTINCT country_code, account, year, code, value AS v FROM kept WHERE year IS NOT NULL
    QUALIFY value = max(value) OVER (PARTITION BY country_code, account, year)),
means AS (SELECT account, code, {ROUNDED_MEAN_EXPR} AS m FROM kept GROUP BY account, code)
SELECT country_code, account, year, code, service_label, v::DOUBLE AS value, m::DOUBLE AS mean_value,
       (v - m)::DOUBLE AS deviation
FROM winners JOIN means USING (account, code) LEFT JOIN service_classes USING (code)
"""
