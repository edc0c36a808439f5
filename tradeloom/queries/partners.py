"""Queries for the top trading partners and the trend report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, format_number

from tradeloom.operators import partners, presentation
from tradeloom.operators.partners import PUBLISHED_PARTNERS, TREND_AMOUNTS
from tradeloom.operators.presentation import cast_numeric_for_output
from tradeloom.queries.common import TRADE_CTES, load_trade, published

TOP_PARTNERS_CTES = f"""{TRADE_CTES},
leaders AS (
    SELECT row_number() OVER (ORDER BY sum(value) DESC NULLS LAST, country_code) AS pos,
           country_code, sum(value) AS total
    FROM trade GROUP BY country_code QUALIFY pos <= 2)"""

# Requires a preceding CTE `shared` with columns time_ref, total_a and total_b.
_SHARED_PERIOD_TREND_CTE = """
trend AS (
    SELECT year(time_ref) AS year, month(time_ref) AS month, total_a, total_b,
           lag(total_a) OVER (ORDER BY time_ref) AS prev_a, lag(total_b) OVER (ORDER BY time_ref) AS prev_b,
           total_a - prev_a AS diff_a, total_b - prev_b AS diff_b,
           if(diff_a > 0, 'Increase', 'Decrease') AS change_a, if(diff_b > 0, 'Increase', 'Decrease') AS change_b
    FROM shared QUALIFY diff_a IS NOT NULL AND diff_b IS NOT NULL)"""

TREND_CTES = f"""{TOP_PARTNERS_CTES},
periods AS (SELECT pos, time_ref, sum(value) AS total FROM trade JOIN leaders USING (country_code) GROUP BY ALL),
shared AS (
    SELECT time_ref, a.total AS total_a, b.total AS total_b
    FROM periods a JOIN periods b USING (time_ref) WHERE a.pos = 1 AND b.pos = 2),
{_SHARED_PERIOD_TREND_CTE}"""

TREND_AS_DOUBLES = (
    "trend.* REPLACE ("
    + ", ".join(f"{name}::DOUBLE AS {name}" for name in TREND_AMOUNTS)
    + ")"
)


def format_amount_sql(amount: str, decimal_places: int) -> str:
    """Return SQL that formats an amount with thousands separators and 0 or 2 decimals, rounding half to even."""
    cents = f"CAST(abs({amount}) * 100 AS HUGEINT)"
    if decimal_places:
        digits = f"format('{{:,}}', ({cents} // 100)::BIGINT) || '.' || lpad(({cents} % 100)::VARCHAR, 2, '0')"
    else:
        digits = (
            f"format('{{:,}}', (({cents} + 49 + {cents} // 100 % 2) // 100)::BIGINT)"
        )
    return f"if({amount} < 0, '-', '') || {digits}"


def top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two partners by total trade value, with the total also formatted for display."""
    top_partners_df = partners.top_partners(load_trade(spark, data_dir))
    return cast_numeric_for_output(
        top_partners_df.withColumn("total_text", format_number("total", 2))
    )


TOP_PARTNERS_SQL = f"""
WITH {TOP_PARTNERS_CTES}
SELECT pos, country_code, total::DOUBLE AS total, {format_amount_sql("leaders.total", 2)} AS total_text FROM leaders
"""


def top_partners_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two partners by transaction count."""
    return cast_numeric_for_output(
        partners.top_partners(load_trade(spark, data_dir), by="n_rows")
    )


TOP_PARTNERS_BY_COUNT_SQL = f"""
WITH {TRADE_CTES}
SELECT row_number() OVER (ORDER BY count(*) DESC, country_code) AS pos, country_code, count(*) AS n_rows
FROM trade GROUP BY country_code QUALIFY pos <= 2
"""


def partner_trend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the quarterly trend report for the top two partners."""
    return published(
        partners.partner_trend(load_trade(spark, data_dir)), "partner-trend", output
    )


PARTNER_TREND_SQL = f"WITH {TREND_CTES} SELECT {TREND_AS_DOUBLES} FROM trend"


def partner_trend_fanout(
    spark: SparkSession,
    data_dir: str,
    pair: tuple[str, str] = PUBLISHED_PARTNERS,
    output: str | None = None,
) -> DataFrame:
    """Publish the trend for two partners with totals inflated by join fan-out, to reproduce legacy figures."""
    report_df = partners.partner_trend(load_trade(spark, data_dir), pair, fanout=True)
    return published(report_df, "partner-trend-fanout", output)


FANOUT_TREND_CTES = f"""{TRADE_CTES},
periods AS (SELECT country_code, time_ref, sum(value) AS total, count(*) AS n FROM trade GROUP BY ALL),
shared AS (
    SELECT time_ref, a.total * b.n AS total_a, b.total * a.n AS total_b
    FROM periods a JOIN periods b USING (time_ref) WHERE a.country_code = 'CN' AND b.country_code = 'AU'),
{_SHARED_PERIOD_TREND_CTE}"""

PARTNER_TREND_FANOUT_SQL = (
    f"WITH {FANOUT_TREND_CTES} SELECT {TREND_AS_DOUBLES} FROM trend"
)


def fanout_distortion(
    spark: SparkSession, data_dir: str, pair: tuple[str, str] = PUBLISHED_PARTNERS
) -> DataFrame:
    """Compare legacy fan-out totals with the correct totals and flag published trend labels that were wrong."""
    return cast_numeric_for_output(
        partners.fanout_distortion(load_trade(spark, data_dir), pair)
    )


FANOUT_DISTORTION_SQL = f"""
WITH {TRADE_CTES},
periods AS (
    SELECT country_code, time_ref, sum(value) AS s, count(*) AS n
    FROM trade WHERE country_code IN ('CN', 'AU') GROUP BY ALL),
paired AS (
    SELECT own.country_code, time_ref, own.s, own.s * other.n AS f
    FROM periods own JOIN periods other USING (time_ref) WHERE own.country_code <> other.country_code),
steps AS (
    SELECT *, s - lag(s) OVER partner AS true_diff, f - lag(f) OVER partner AS fanout_diff
    FROM paired WINDOW partner AS (PARTITION BY country_code ORDER BY time_ref))
SELECT country_code, year(time_ref) AS year, month(time_ref) AS month,
       s::DOUBLE AS total, if(true_diff > 0, 'Increase', 'Decrease') AS change,
       f::DOUBLE AS fanout_total, if(fanout_diff > 0, 'Increase', 'Decrease') AS fanout_change,
       f / nullif(s, 0) AS inflation, change <> fanout_change AS flips
FROM steps QUALIFY count(true_diff) OVER (PARTITION BY time_ref) = 2
"""


def format_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the trend report's amounts as whole dollars with thousands separators."""
    report_df = partners.partner_trend(load_trade(spark, data_dir))
    return cast_numeric_for_output(
        presentation.format_measures(report_df, TREND_AMOUNTS)
    )


FORMAT_MEASURES_SQL = f"""
WITH {TREND_CTES} SELECT * REPLACE ({", ".join(f"{format_amount_sql(name, 0)} AS {name}" for name in TREND_AMOUNTS)}) FROM trend
"""


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the period-over-period change in trade value for each partner."""
    return cast_numeric_for_output(partners.period_change(load_trade(spark, data_dir)))


PERIOD_CHANGE_SQL = f"""
WITH {TRADE_CTES},
steps AS (
    SELECT country_code, time_ref, sum(value) AS s,
           lag(sum(value)) OVER (PARTITION BY country_code ORDER BY time_ref) AS p
    FROM trade WHERE time_ref IS NOT NULL GROUP BY country_code, time_ref)
SELECT country_code, year(time_ref) AS year, month(time_ref) AS month, s::DOUBLE AS total, p::DOUBLE AS prev_total,
       (s - p)::DOUBLE AS diff, if(s > p, 'Increase', 'Decrease') AS change
FROM steps WHERE s IS NOT NULL AND p IS NOT NULL
"""


def partner_side_by_side(
    spark: SparkSession, data_dir: str, pair: tuple[str, str] = PUBLISHED_PARTNERS
) -> DataFrame:
    """Compare two partners for each product and period in which both traded."""
    return cast_numeric_for_output(
        partners.compare_partners(load_trade(spark, data_dir), pair)
    )


PARTNER_SIDE_BY_SIDE_SQL = f"""
WITH {TRADE_CTES},
cells AS (
    SELECT country_code, time_ref, account, product_type, code, count(*) AS n, sum(value) AS s FROM trade GROUP BY ALL)
SELECT time_ref, account, product_type, code, a.n AS n_a, b.n AS n_b,
       a.s::DOUBLE AS total_a, b.s::DOUBLE AS total_b, (a.s - b.s)::DOUBLE AS gap
FROM cells a JOIN cells b USING (time_ref, account, product_type, code)
WHERE a.country_code = 'CN' AND b.country_code = 'AU'
"""


def trend_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count periods by partner and trend label (increase or decrease)."""
    changes_df = partners.period_change(load_trade(spark, data_dir))
    return changes_df.groupBy("country_code", "change").agg(
        count("*").alias("n_periods")
    )


TREND_LABEL_SQL = f"SELECT country_code, change, count(*) AS n_periods FROM ({PERIOD_CHANGE_SQL}) GROUP BY ALL"
