"""Queries on the product mix of annual goods exports to each partner."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import baskets
from tradeloom.operators.presentation import cast_numeric_for_output
from tradeloom.queries.common import BASKETS_CTES, TRADE_CTES, load_trade


def export_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product concentration of goods exports per partner and year."""
    return cast_numeric_for_output(
        baskets.export_concentration(load_trade(spark, data_dir))
    )


EXPORT_CONCENTRATION_SQL = f"""
WITH {BASKETS_CTES},
ranked AS (
    SELECT *, sum(total) OVER basket AS whole, row_number() OVER (basket ORDER BY total DESC, code) AS place,
           sum(total) OVER (basket ORDER BY total DESC, code) AS reached
    FROM baskets WINDOW basket AS (PARTITION BY country_code, year))
SELECT country_code, year, whole::DOUBLE AS total, count(*) AS n_codes, max(ranked.total / whole) AS top_share,
       sum((ranked.total / whole) ** 2) AS concentration, min(place) FILTER (reached * 10 >= whole * 8) AS n_codes_80
FROM ranked GROUP BY country_code, year, whole
"""


def export_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, resumed, retained and churned export products per partner and year."""
    return cast_numeric_for_output(baskets.export_churn(load_trade(spark, data_dir)))


EXPORT_CHURN_SQL = f"""
WITH {BASKETS_CTES},
bought AS (SELECT country_code, code, year, min(year) OVER (PARTITION BY country_code, code) AS since FROM baskets),
last_year AS (SELECT country_code, code, year + 1 AS year, true AS had FROM baskets)
SELECT country_code, year, count(*) FILTER (since = year) AS n_new,
       count(*) FILTER (since < year AND had IS NULL) AS n_resumed,
       count(*) FILTER (since IS NOT NULL AND had) AS n_kept, count(*) FILTER (since IS NULL) AS n_lost
FROM bought FULL JOIN last_year USING (country_code, code, year)
WHERE year <= (SELECT max(year) FROM baskets) GROUP BY ALL
"""


def growth_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's contribution to year-over-year growth in goods exports per partner."""
    return cast_numeric_for_output(
        baskets.growth_contribution(load_trade(spark, data_dir))
    )


GROWTH_CONTRIBUTION_SQL = f"""
WITH {TRADE_CTES},
now AS (
    SELECT country_code, year, code, sum(value) AS s
    FROM sold WHERE year IS NOT NULL AND code IS NOT NULL AND value IS NOT NULL GROUP BY ALL),
earlier AS (SELECT country_code, year + 1 AS year, code, s AS p FROM now),
compared AS (
    SELECT country_code, year, sum(p) AS whole FROM earlier SEMI JOIN now USING (country_code, year) GROUP BY ALL)
SELECT country_code, year, code, coalesce(s, 0)::DOUBLE AS total, coalesce(p, 0)::DOUBLE AS prev_total,
       (coalesce(s, 0) - coalesce(p, 0))::DOUBLE AS diff, 100 * diff / nullif(whole, 0) AS points
FROM now FULL JOIN earlier USING (country_code, year, code) JOIN compared USING (country_code, year)
"""


def balance_export_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale prior-year exports to current-year totals (RAS balancing) to compare expected and actual flows."""
    return cast_numeric_for_output(
        baskets.balance_export_matrix(load_trade(spark, data_dir))
    )


BALANCE_EXPORT_MATRIX_SQL = f"""
WITH RECURSIVE {BASKETS_CTES},
partners AS (SELECT year, country_code, sum(total)::DOUBLE AS by_partner FROM baskets GROUP BY ALL),
codes AS (SELECT year, code, sum(total)::DOUBLE AS by_code FROM baskets GROUP BY ALL),
scaled AS (
    SELECT 0 AS step, year, country_code, code, by_partner, by_code, total::DOUBLE AS expected
    FROM (SELECT * REPLACE (year + 1 AS year) FROM baskets)
    JOIN partners USING (year, country_code) JOIN codes USING (year, code)
    UNION ALL
    SELECT step + 1, year, country_code, code, by_partner, by_code,
           expected * if(step % 2 = 0, by_partner / sum(expected) OVER (PARTITION BY year, country_code),
                                       by_code / sum(expected) OVER (PARTITION BY year, code))
    FROM scaled WHERE step < 20)
SELECT year, country_code, code, expected, coalesce(total, 0)::DOUBLE AS actual
FROM scaled LEFT JOIN baskets USING (year, country_code, code) WHERE step = 20
"""
