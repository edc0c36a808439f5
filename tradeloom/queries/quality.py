"""Cleaning, profiling and data quality queries for raw and cleaned trade data."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import cleaning, drift, presentation, quality
from tradeloom.operators.presentation import cast_numeric_for_output
from tradeloom.queries.common import (
    IS_TOTAL_EXPR,
    PERIOD_DATE_EXPR,
    TRADE_CTES,
    build_cleaning_ctes,
    load_facts,
)
from tradeloom.schemas import FACTS


def clean_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse periods as dates, drop total rows and roll goods codes up to chapters; other columns pass through."""
    trade_df = cleaning.clean_trade(load_facts(spark, data_dir))
    return trade_df.withColumn("value", trade_df["value"].cast("double"))


CLEAN_TRADE_SQL = (
    f"WITH {TRADE_CTES} SELECT * REPLACE (value::DOUBLE AS value) FROM trade"
)


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw fact table: data type, row count, null count and distinct count."""
    return cast_numeric_for_output(
        presentation.profile_table(load_facts(spark, data_dir))
    )


PROFILE_TABLE_SQL = " UNION ALL ".join(f"""
    SELECT {pos}::BIGINT AS pos, '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
           count(*) AS n_rows, count(*) - count({field.name}) AS n_null, count(DISTINCT {field.name}) AS n_distinct
    FROM trade_facts""" for pos, field in enumerate(FACTS, 1))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 20-row preview of the raw fact table."""
    return cast_numeric_for_output(
        presentation.preview_rows(load_facts(spark, data_dir))
    )


PREVIEW_ROWS_SQL = """
SELECT row_number() OVER (
           ORDER BY time_ref NULLS FIRST, account NULLS FIRST, code NULLS FIRST, country_code NULLS FIRST,
                    product_type NULLS FIRST, value NULLS FIRST, status NULLS FIRST) AS pos,
       * REPLACE (time_ref::BIGINT AS time_ref, value::DOUBLE AS value)
FROM trade_facts QUALIFY pos <= 20
"""


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cleaned rows, distinguishing source duplicates from those introduced by cleaning."""
    return cast_numeric_for_output(quality.distinct_rows(load_facts(spark, data_dir)))


DISTINCT_ROWS_SQL = f"""
WITH {build_cleaning_ctes("(SELECT *, {'time_ref': time_ref, 'code': code} AS raw_form FROM trade_facts)", "trade")}
SELECT time_ref, account, code, country_code, product_type, value::DOUBLE AS value, status,
       count(*) AS n_copies, count(DISTINCT raw_form) AS n_raw_forms
FROM trade GROUP BY time_ref, account, code, country_code, product_type, trade.value, status
"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and total value affected by each cleaning rule or data quality issue."""
    return cast_numeric_for_output(quality.cleaning_audit(load_facts(spark, data_dir)))


CLEANING_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS check_name, count(*) AS n_rows, coalesce(sum(value), 0)::DOUBLE AS total
    FROM trade_facts WHERE {condition}"""
    for name, condition in {
        "all_rows": "true",
        "null_country": "country_code IS NULL",
        "total_label": IS_TOTAL_EXPR,
        "undated": f"{PERIOD_DATE_EXPR} IS NULL",
        "off_quarter": f"month({PERIOD_DATE_EXPR}) NOT IN (3, 6, 9, 12)",
        "odd_account": "coalesce(account, '') NOT IN ('Exports', 'Imports')",
        "odd_product_type": "coalesce(product_type, '') NOT IN ('Goods', 'Services')",
        "code_shortened": "product_type = 'Goods' AND length(code) IN (3, 4)",
        "null_value": "value IS NULL",
        "negative_value": "value < 0",
    }.items()
)


def totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the publisher's total rows, which cleaning drops, against the sum over partners."""
    return cast_numeric_for_output(
        quality.totals_reconciliation(load_facts(spark, data_dir))
    )


TOTALS_RECONCILIATION_SQL = f"""
WITH dated AS (
    SELECT * FROM (SELECT {PERIOD_DATE_EXPR} AS time_ref, account, product_type, country_code, value FROM trade_facts)
    WHERE COLUMNS(*) IS NOT NULL),
labels AS (
    SELECT time_ref, account, product_type, country_code AS total_label, sum(value) AS p
    FROM dated WHERE {IS_TOTAL_EXPR} GROUP BY ALL),
partners AS (
    SELECT time_ref, account, product_type, sum(value) AS s FROM dated WHERE NOT {IS_TOTAL_EXPR} GROUP BY ALL)
SELECT time_ref, account, product_type, total_label, p::DOUBLE AS published,
       coalesce(s, 0)::DOUBLE AS partner_total, (p - coalesce(s, 0))::DOUBLE AS gap,
       100 * gap / nullif(published, 0) AS gap_pct
FROM labels LEFT JOIN partners USING (time_ref, account, product_type)
"""


def quarter_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column distribution drift between each quarter and the same quarter a year earlier."""
    return cast_numeric_for_output(
        drift.quarter_drift(cleaning.clean_trade(load_facts(spark, data_dir)))
    )


QUARTER_DRIFT_SQL = f"""
WITH {TRADE_CTES},
dated AS (SELECT *, year(time_ref) * 4 + quarter(time_ref) - 1 AS q FROM trade WHERE time_ref IS NOT NULL),
sizes AS (SELECT q, count(*) AS n FROM dated GROUP BY q),
weighted AS (
    SELECT * REPLACE (q + age AS q), if(age = 0, 1, -1) / n AS share
    FROM dated JOIN sizes USING (q), (VALUES (0), (4)) AS ages (age)),
texts AS (
    SELECT q, column_name, abs(sum(share)) AS gap
    FROM weighted UNPIVOT INCLUDE NULLS (text FOR column_name IN ({", ".join(drift.TEXT_COLUMNS)}))
    GROUP BY q, column_name, text),
amounts AS (SELECT q, abs(sum(share) OVER (PARTITION BY q ORDER BY value NULLS FIRST)) AS gap FROM weighted),
distances AS (
    SELECT q, column_name, sum(gap) / 2 AS distance FROM texts GROUP BY ALL
    UNION ALL SELECT q, 'value', max(gap) FROM amounts GROUP BY q)
SELECT now.q // 4 AS year, now.q % 4 + 1 AS quarter, column_name, now.n AS n_rows, prev.n AS n_prev, distance
FROM distances JOIN sizes now USING (q) JOIN sizes prev ON prev.q = now.q - 4
"""
