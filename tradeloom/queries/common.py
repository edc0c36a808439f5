"""DataFrame loaders, SQL expressions and CTEs shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators.cleaning import clean_goods, clean_trade
from tradeloom.operators.presentation import cast_numeric_for_output
from tradeloom.plans.reports import RawTables
from tradeloom.schemas import TOTAL_LABELS
from tradeloom.sources.parquet import write_parquet
from tradeloom.sources.tables import InputTableReader
from tradeloom.workspace import generate_unique_path


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trade fact table."""
    return InputTableReader(spark, data_dir).facts()


def load_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the trade fact table."""
    return clean_trade(load_facts(spark, data_dir))


def load_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the goods classification with its staging column names."""
    return clean_goods(InputTableReader(spark, data_dir).goods())


def load_raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    """Read the raw trade fact table and its three classification tables."""
    reader = InputTableReader(spark, data_dir)
    return RawTables(
        reader.facts(), reader.goods(), reader.countries(), reader.services()
    )


def published(report_df: DataFrame, name: str, output: str | None) -> DataFrame:
    """Overwrite the Parquet table at ``output`` (a new unique path by default) and read it back."""
    return cast_numeric_for_output(
        write_parquet(
            report_df, output or generate_unique_path(report_df.sparkSession, name)
        )
    )


def code_as_int_sql(code: str) -> str:
    """Build a SQL expression that parses a code as a 32-bit integer."""
    digits = rf"regexp_extract({code}, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1)"
    return f"TRY_CAST({digits} AS INTEGER)"


def goods_chapter_sql(code: str) -> str:
    """Build a SQL expression that extracts the chapter from a goods code at any hierarchy level."""
    digits = f"replace(trim({code}, ' '), '.', '')"
    return f"TRY_CAST(regexp_extract({digits}, '^([0-9][0-9]?)([0-9][0-9]){{0,2}}$', 1) AS INTEGER)"


def rounded_quotient_sql(numerator: str, denominator: str) -> str:
    """Build a SQL expression for exact division to two decimals, rounding half away from zero."""
    dividend, divisor = (
        f"CAST(({amount}) * 100 AS HUGEINT)" for amount in (numerator, denominator)
    )
    magnitude = (
        f"((abs({dividend}) * 200 + abs({divisor})) // nullif(abs({divisor}) * 2, 0))"
    )
    return f"(CAST(sign({dividend}) * sign({divisor}) * {magnitude} AS DECIMAL(30, 0)) * 0.01)"


def build_cleaning_ctes(source: str, name: str) -> str:
    """Build the CTEs ``<name>_dated`` (parsed dates, raw codes) and ``<name>`` (fully cleaned)."""
    return f"""
{name}_dated AS (
    SELECT * REPLACE ({PERIOD_DATE_EXPR} AS time_ref) FROM {source} WHERE NOT {IS_TOTAL_EXPR}),
{name} AS (
    SELECT * REPLACE ({CHAPTER_CODE_EXPR} AS code) FROM {name}_dated)"""


IS_TOTAL_EXPR = f"(country_code IN {TOTAL_LABELS})"

PERIOD_DATE_EXPR = """CASE WHEN time_ref >= 100000 THEN
    TRY_CAST(substr(time_ref::VARCHAR, 1, 4) || '-' || substr(time_ref::VARCHAR, 5, 2) || '-30' AS DATE) END"""

CHAPTER_CODE_EXPR = "CASE WHEN product_type = 'Goods' AND length(code) IN (3, 4) THEN code[:-3] ELSE code END"

# `trade` holds the cleaned facts, `valued` its rows with a non-null date and value, and `sold` its goods exports.
TRADE_CTES = f"""{build_cleaning_ctes("trade_facts", "trade")},
valued AS (
    SELECT *, year(time_ref) AS year, year(time_ref) * 4 + quarter(time_ref) - 1 AS q
    FROM trade WHERE time_ref IS NOT NULL AND value IS NOT NULL),
sold AS (
    SELECT *, year(time_ref) AS year, year(time_ref) * 4 + quarter(time_ref) - 1 AS q
    FROM trade WHERE account = 'Exports' AND product_type = 'Goods')"""

BASKETS_CTES = f"""{TRADE_CTES},
baskets AS (
    SELECT year, country_code, code, sum(value) AS total
    FROM sold WHERE year IS NOT NULL AND code IS NOT NULL AND value > 0 GROUP BY ALL)"""
