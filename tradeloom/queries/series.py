"""Quarterly time series queries by partner and goods code."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import series
from tradeloom.operators.presentation import cast_numeric_for_output
from tradeloom.queries.common import TRADE_CTES, load_trade

_ACCOUNT_SERIES_CTES = f"""{TRADE_CTES},
series AS (
    SELECT country_code, account, q, sum(value) AS s
    FROM valued WHERE account IN ('Exports', 'Imports') GROUP BY ALL)"""

_GOODS_SERIES_CTES = f"""{TRADE_CTES},
series AS (
    SELECT country_code, code, q, sum(value) AS s
    FROM sold WHERE q IS NOT NULL AND code IS NOT NULL AND value IS NOT NULL GROUP BY ALL)"""

DIFFERENCES_CTES = f"""{TRADE_CTES},
series AS (SELECT country_code, q, sum(value) AS s FROM valued GROUP BY ALL),
differences AS (
    SELECT now.country_code, now.q, now.s - earlier.s AS diff
    FROM series now JOIN series earlier ON now.country_code = earlier.country_code AND now.q = earlier.q + 1)"""


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing quarters in each partner's series, which the trend report would silently skip."""
    return cast_numeric_for_output(series.series_gaps(load_trade(spark, data_dir)))


SERIES_GAPS_SQL = f"""
WITH {_ACCOUNT_SERIES_CTES}
SELECT country_code, account, (q + 1) // 4 AS from_year, (q + 1) % 4 + 1 AS from_quarter,
       lead(q) OVER (PARTITION BY country_code, account ORDER BY q) - q - 1 AS n_quarters
FROM series QUALIFY n_quarters > 0
"""


def year_on_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each quarter with the same quarter a year earlier to control for seasonality."""
    return cast_numeric_for_output(
        series.year_on_year_change(load_trade(spark, data_dir))
    )


YEAR_ON_YEAR_CHANGE_SQL = f"""
WITH {_ACCOUNT_SERIES_CTES}
SELECT country_code, account, q // 4 AS year, q % 4 + 1 AS quarter, s::DOUBLE AS total, p::DOUBLE AS prev_total,
       (s - p)::DOUBLE AS diff, 100 * diff / nullif(abs(prev_total), 0) AS growth_pct
FROM series LEFT JOIN (SELECT country_code, account, q + 4 AS q, s AS p FROM series) USING (country_code, account, q)
"""


def rolling_annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling four-quarter export totals per partner and goods code, zero-filling missing quarters."""
    return cast_numeric_for_output(
        series.rolling_annual_totals(load_trade(spark, data_dir))
    )


ROLLING_ANNUAL_TOTALS_SQL = f"""
WITH {_GOODS_SERIES_CTES},
spans AS (SELECT country_code, code, min(q) AS first_q, max(q) AS last_q FROM series GROUP BY ALL),
calendar AS (SELECT country_code, code, first_q, unnest(generate_series(first_q, last_q)) AS q FROM spans)
SELECT country_code, code, q // 4 AS year, q % 4 + 1 AS quarter, coalesce(s, 0)::DOUBLE AS total,
       CASE WHEN q >= first_q + 3 THEN sum(coalesce(s, 0)) OVER (
           PARTITION BY country_code, code ORDER BY q ROWS 3 PRECEDING) END::DOUBLE AS annual_total
FROM calendar LEFT JOIN series USING (country_code, code, q)
"""


def trend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each partner's streaks of consecutive quarterly increases or decreases in trade."""
    return cast_numeric_for_output(series.trend_streaks(load_trade(spark, data_dir)))


TREND_STREAKS_SQL = f"""
WITH {DIFFERENCES_CTES},
moves AS (
    SELECT *, if(diff > 0, 'Increase', 'Decrease') AS change,
           coalesce(lag(q) OVER partner <> q - 1 OR lag(diff > 0) OVER partner <> (diff > 0), true) AS opens
    FROM differences WINDOW partner AS (PARTITION BY country_code ORDER BY q)),
runs AS (SELECT *, max(q) FILTER (opens) OVER (PARTITION BY country_code ORDER BY q) AS start FROM moves)
SELECT country_code, start // 4 AS from_year, start % 4 + 1 AS from_quarter, change,
       count(*) AS n_quarters, sum(diff)::DOUBLE AS net_diff
FROM runs GROUP BY ALL
"""


def seasonal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each partner's quarterly seasonal factors as the mean ratio to a centred moving average."""
    return cast_numeric_for_output(series.seasonal_factors(load_trade(spark, data_dir)))


SEASONAL_FACTORS_SQL = f"""
WITH {_ACCOUNT_SERIES_CTES},
levels AS (
    SELECT country_code, account, middle.q, middle.s, sum(near.s * if(abs(near.q - middle.q) = 2, 1, 2)) AS eightfold
    FROM series middle JOIN series near USING (country_code, account)
    WHERE abs(near.q - middle.q) <= 2 GROUP BY ALL HAVING count(*) = 5)
SELECT country_code, account, q % 4 + 1 AS quarter, count(*) AS n_years, avg(8 * s / eightfold) AS factor
FROM levels WHERE eightfold > 0 GROUP BY ALL
"""


def series_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a long-run linear trend to quarterly exports for each partner and goods code."""
    return cast_numeric_for_output(series.series_trend_fit(load_trade(spark, data_dir)))


SERIES_TREND_FIT_SQL = f"""
WITH {_GOODS_SERIES_CTES}
SELECT country_code, code, count(*) AS n_quarters, regr_slope(s, q) AS slope,
       avg(s) + slope * (max(q) + 1 - avg(q)) AS next_total,
       CASE WHEN min(s) < max(s) THEN regr_r2(s, q) END AS r_squared
FROM series GROUP BY country_code, code HAVING count(*) >= 8
"""
