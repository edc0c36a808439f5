"""Annual summary queries across all partners."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import summaries
from tradeloom.operators.presentation import cast_numeric_for_output
from tradeloom.queries.common import TRADE_CTES, goods_chapter_sql, load_trade
from tradeloom.sources.tables import InputTableReader


def trade_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exports, imports and the goods and services trade balances per partner and year."""
    countries_df = InputTableReader(spark, data_dir).countries()
    return cast_numeric_for_output(
        summaries.trade_balance(load_trade(spark, data_dir), countries_df)
    )


TRADE_BALANCE_SQL = f"""
WITH {TRADE_CTES},
signed AS (SELECT *, if(account = 'Exports', value, -value) AS net FROM valued WHERE account IN ('Exports', 'Imports'))
SELECT country_code, year, country_label,
       coalesce(sum(value) FILTER (account = 'Exports'), 0)::DOUBLE AS exports,
       coalesce(sum(value) FILTER (account = 'Imports'), 0)::DOUBLE AS imports,
       sum(net)::DOUBLE AS balance,
       coalesce(sum(net) FILTER (product_type = 'Goods'), 0)::DOUBLE AS goods_balance,
       coalesce(sum(net) FILTER (product_type = 'Services'), 0)::DOUBLE AS services_balance
FROM signed LEFT JOIN country_classes USING (country_code) GROUP BY ALL
"""


def two_way_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intra-industry goods trade and its share (Grubel-Lloyd index) per partner and year."""
    return cast_numeric_for_output(summaries.two_way_trade(load_trade(spark, data_dir)))


TWO_WAY_TRADE_SQL = f"""
WITH {TRADE_CTES},
chapters AS (
    SELECT country_code, year, {goods_chapter_sql("code")} AS chapter, sum(value) AS gross,
           abs(sum(if(account = 'Exports', value, -value))) AS net
    FROM valued WHERE product_type = 'Goods' AND account IN ('Exports', 'Imports') AND value > 0 GROUP BY ALL)
SELECT country_code, year, sum(gross)::DOUBLE AS total, sum(gross - net)::DOUBLE AS two_way_total,
       1 - sum(net) / sum(gross) AS two_way_share
FROM chapters WHERE chapter <> 0 GROUP BY ALL
"""


def partner_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all partners by trade value in each year, with their share and year-on-year rank change."""
    return cast_numeric_for_output(
        summaries.partner_rank_movement(load_trade(spark, data_dir))
    )


PARTNER_RANK_MOVEMENT_SQL = f"""
WITH {TRADE_CTES},
ranked AS (
    SELECT year, country_code, sum(value)::DOUBLE AS total,
           rank() OVER (PARTITION BY year ORDER BY sum(value) DESC) AS pos,
           total / nullif(sum(sum(value)) OVER (PARTITION BY year), 0) AS share
    FROM valued GROUP BY year, country_code)
SELECT *, prev_pos - pos AS places_gained
FROM ranked LEFT JOIN (SELECT year + 1 AS year, country_code, pos AS prev_pos FROM ranked) USING (year, country_code)
"""


def trade_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade over a cube of year, partner, account and product type, including all subtotals."""
    return cast_numeric_for_output(
        summaries.trade_subtotals(load_trade(spark, data_dir))
    )


TRADE_SUBTOTALS_SQL = f"""
WITH {TRADE_CTES}
SELECT grouping(year, country_code, account, product_type) AS rolled_up, year, country_code, account, product_type,
       count(*) AS n_rows, sum(value)::DOUBLE AS total, max(value)::DOUBLE AS largest
FROM (SELECT *, year(time_ref) AS year FROM trade)
GROUP BY CUBE (year, country_code, account, product_type) HAVING count(*) > 0
"""


def top_markets_per_good(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five export markets and import sources per goods code and year, with their shares."""
    return cast_numeric_for_output(
        summaries.top_markets_per_good(load_trade(spark, data_dir))
    )


TOP_MARKETS_PER_GOOD_SQL = f"""
WITH {TRADE_CTES}
SELECT year, account, code, row_number() OVER (market ORDER BY sum(value) DESC, country_code) AS pos, country_code,
       sum(value)::DOUBLE AS total, total / nullif(sum(sum(value)) OVER market, 0) AS share
FROM valued WHERE product_type = 'Goods' AND account IN ('Exports', 'Imports') AND code IS NOT NULL
GROUP BY year, account, code, country_code
WINDOW market AS (PARTITION BY year, account, code) QUALIFY pos <= 5
"""
