"""Queries for historical and current trade figures from the revision feed."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import revisions
from tradeloom.operators.presentation import cast_numeric_for_output
from tradeloom.plans.revisions import publish_most_sold, revise_most_sold
from tradeloom.queries.common import build_cleaning_ctes, code_as_int_sql, published
from tradeloom.schemas import FACT_COLUMNS
from tradeloom.sources.store import TableStore
from tradeloom.sources.tables import InputTableReader
from tradeloom.workspace import generate_unique_path

_FACT_SELECT_LIST = ", ".join(FACT_COLUMNS)

RECORDS_CTE = f"""
records AS (
    SELECT record_id, revision_id, released_at, {_FACT_SELECT_LIST} FROM trade_revisions
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY released_at DESC, revision_id DESC) = 1
        AND NOT withdrawn)"""


def revision_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the revision feed as validity intervals (SCD Type 2) to support point-in-time lookups."""
    return published(
        revisions.revision_history(InputTableReader(spark, data_dir).revisions()),
        "revision-history",
        output,
    )


REVISION_HISTORY_SQL = f"""
WITH versions AS (
    SELECT *, struct_pack(withdrawn, {_FACT_SELECT_LIST}) AS state FROM trade_revisions
    QUALIFY row_number() OVER (PARTITION BY record_id, released_at ORDER BY revision_id DESC) = 1),
changes AS (
    SELECT * FROM versions QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY record_id ORDER BY released_at))
SELECT record_id, released_at AS valid_from,
       lead(released_at) OVER (PARTITION BY record_id ORDER BY released_at) AS valid_to, revision_id,
       time_ref::BIGINT AS time_ref, account, code, country_code, product_type, value::DOUBLE AS value, status
FROM changes QUALIFY NOT withdrawn
"""


def vintage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each partner's annual totals as of every year end, with the change from the previous vintage."""
    return cast_numeric_for_output(
        revisions.vintage_totals(InputTableReader(spark, data_dir).revisions())
    )


VINTAGE_TOTALS_SQL = f"""
WITH year_ends AS (
    SELECT unnest(generate_series(min(year(released_at)), max(year(released_at)))) AS as_of_year FROM trade_revisions),
standing AS (
    SELECT * FROM year_ends JOIN trade_revisions ON year(released_at) <= as_of_year
    QUALIFY row_number() OVER (PARTITION BY as_of_year, record_id ORDER BY released_at DESC, revision_id DESC) = 1
        AND NOT withdrawn),
{build_cleaning_ctes("standing", "cleaned")},
vintages AS (
    SELECT as_of_year, country_code, year(time_ref) AS year, count(*) AS n_records, sum(value) AS s
    FROM cleaned WHERE time_ref IS NOT NULL AND value IS NOT NULL GROUP BY ALL),
earlier AS (SELECT as_of_year + 1 AS as_of_year, country_code, year, s AS p FROM vintages)
SELECT as_of_year, country_code, year, n_records, s::DOUBLE AS total, (s - p)::DOUBLE AS revised_by
FROM vintages LEFT JOIN earlier USING (as_of_year, country_code, year)
"""


def revision_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure first-release reliability using net and gross revisions per partner and year."""
    return cast_numeric_for_output(
        revisions.revision_reliability(InputTableReader(spark, data_dir).revisions())
    )


REVISION_RELIABILITY_SQL = f"""
WITH {RECORDS_CTE}, {build_cleaning_ctes("records", "cleaned")},
firsts AS (
    SELECT record_id, value AS released FROM trade_revisions WHERE NOT withdrawn
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY released_at, revision_id) = 1)
SELECT country_code, year(time_ref) AS year, count(*) AS n_records, count(*) FILTER (value <> released) AS n_revised,
       sum(released)::DOUBLE AS first_total, sum(value - released)::DOUBLE AS net_revision,
       sum(abs(value - released))::DOUBLE AS gross_revision
FROM cleaned JOIN firsts USING (record_id) WHERE time_ref IS NOT NULL AND value - released IS NOT NULL GROUP BY ALL
"""


def report_refresh_diff(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the most-sold-goods report, merge in the revisions and return only the changed rows."""
    reader = InputTableReader(spark, data_dir)
    store = TableStore(spark, output or generate_unique_path(spark, "most-sold"))
    publish_most_sold(store, reader.facts())
    return cast_numeric_for_output(revise_most_sold(store, reader.revisions()))


REPORT_REFRESH_DIFF_SQL = f"""
WITH {RECORDS_CTE},
both_states AS (
    SELECT unnest(['before', 'after']) AS state, {_FACT_SELECT_LIST} FROM trade_facts
    UNION ALL SELECT 'after', {_FACT_SELECT_LIST} FROM records),
{build_cleaning_ctes("both_states", "cleaned")},
reports AS (
    SELECT state, country_code, year(time_ref) AS year, code, sum(value) AS total FROM cleaned
    WHERE account = 'Exports' AND product_type = 'Goods' AND time_ref IS NOT NULL AND value IS NOT NULL
      AND {code_as_int_sql("code")} <> 0
    GROUP BY state, country_code, year, code
    QUALIFY total = max(total) OVER (PARTITION BY state, country_code, year)),
compared AS (
    SELECT country_code, year, code, max(total) FILTER (state = 'before') AS b, max(total) FILTER (state = 'after') AS a
    FROM reports GROUP BY ALL)
SELECT country_code, year, code,
       CASE WHEN b IS NULL THEN 'insert' WHEN a IS NULL THEN 'delete' ELSE 'update' END AS change,
       b::DOUBLE AS total_before, a::DOUBLE AS total_after
FROM compared WHERE a IS DISTINCT FROM b
"""
