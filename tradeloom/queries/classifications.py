"""Queries that label and aggregate trade using the classification lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import classifications
from tradeloom.operators.presentation import cast_numeric_for_output
from tradeloom.queries.common import (
    TRADE_CTES,
    load_facts,
    load_goods,
    load_trade,
    code_as_int_sql,
)
from tradeloom.sources.tables import InputTableReader


def labelled_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join country, goods and service labels to the cleaned facts without dropping or duplicating rows."""
    return cast_numeric_for_output(
        classifications.labelled_facts(
            *_load_trade_and_classifications(spark, data_dir)
        )
    )


LABELLED_FACTS_SQL = f"""
WITH {TRADE_CTES},
chapters AS (
    SELECT level_1, level_1_desc FROM goods_classes WHERE level_1_desc IS NOT NULL GROUP BY level_1, level_1_desc
    QUALIFY row_number() OVER (PARTITION BY level_1 ORDER BY count(*) DESC, level_1_desc) = 1)
SELECT trade.* REPLACE (value::DOUBLE AS value), country_label,
       CASE product_type WHEN 'Goods' THEN level_1_desc WHEN 'Services' THEN service_label END AS product_label
FROM trade LEFT JOIN country_classes USING (country_code) LEFT JOIN service_classes USING (code)
LEFT JOIN chapters ON level_1 = {code_as_int_sql("trade.code")}
"""


def lookup_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country, goods and service codes missing from their lookup tables, with the affected trade value."""
    return cast_numeric_for_output(
        classifications.find_unmatched_codes(
            *_load_trade_and_classifications(spark, data_dir)
        )
    )


LOOKUP_ORPHANS_SQL = f"""
WITH {TRADE_CTES},
orphans AS (
    SELECT 'countries' AS lookup_name, country_code AS code, value
    FROM trade ANTI JOIN country_classes USING (country_code)
    UNION ALL
    SELECT 'goods', code, value
    FROM trade ANTI JOIN goods_classes ON level_1 = {code_as_int_sql("code")} WHERE product_type = 'Goods'
    UNION ALL
    SELECT 'services', code, value FROM trade ANTI JOIN service_classes USING (code) WHERE product_type = 'Services')
SELECT lookup_name, code, count(*) AS n_rows, coalesce(sum(value), 0)::DOUBLE AS total FROM orphans GROUP BY ALL
"""


def heading_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each chapter's annual exports by heading, with descriptions and shares of the chapter total."""
    return cast_numeric_for_output(
        classifications.heading_drilldown(
            load_facts(spark, data_dir), load_goods(spark, data_dir)
        )
    )


HEADING_DRILLDOWN_SQL = f"""
WITH {TRADE_CTES},
headings AS (
    SELECT year(time_ref) AS year, TRY_CAST(code AS BIGINT) AS heading, sum(value) AS s FROM trade_dated
    WHERE account = 'Exports' AND product_type = 'Goods' AND time_ref IS NOT NULL AND value IS NOT NULL
      AND regexp_full_match(code, '[0-9]{{3,4}}')
    GROUP BY ALL)
SELECT year, heading, heading // 100 AS chapter,
       (SELECT min(level_2_desc) FROM goods_classes WHERE level_2 = heading) AS description,
       s::DOUBLE AS total, s / nullif(sum(s) OVER (PARTITION BY year, heading // 100), 0) AS share
FROM headings
"""


def service_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum annual services exports and imports at every level of the service hierarchy."""
    services_df = InputTableReader(spark, data_dir).services()
    return cast_numeric_for_output(
        classifications.service_rollup(load_trade(spark, data_dir), services_df)
    )


SERVICE_ROLLUP_SQL = f"""
WITH {TRADE_CTES},
nodes AS (
    SELECT *, (SELECT arg_max(up.code, length(up.code)) FROM service_classes up
               WHERE starts_with(node.code, up.code) AND up.code <> node.code) AS parent_code
    FROM service_classes node)
SELECT nodes.code, year, account, parent_code, service_label, sum(value)::DOUBLE AS total,
       coalesce(sum(value) FILTER (valued.code = nodes.code), 0)::DOUBLE AS own_total
FROM valued JOIN nodes ON starts_with(valued.code, nodes.code)
WHERE product_type = 'Services' AND account IN ('Exports', 'Imports') GROUP BY ALL
"""


def _load_trade_and_classifications(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ...]:
    reader = InputTableReader(spark, data_dir)
    return (
        load_trade(spark, data_dir),
        load_goods(spark, data_dir),
        reader.countries(),
        reader.services(),
    )
