"""Queries that show the column expressions used in cleaning and reporting alongside their inputs.

Expressions on raw fields are evaluated once per distinct input, with its ``n_rows`` count, which makes
malformed values easy to spot. Expressions on amounts are evaluated per partner and period.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    format_number,
    length,
    lit,
    substring,
    try_to_date,
    when,
)

from tradeloom.functions import codes, money, periods
from tradeloom.operators.presentation import cast_numeric_for_output
from tradeloom.queries.common import (
    CHAPTER_CODE_EXPR,
    IS_TOTAL_EXPR,
    PERIOD_DATE_EXPR,
    TRADE_CTES,
    load_facts,
    load_trade,
    rounded_quotient_sql,
)
from tradeloom.queries.partners import format_amount_sql
from tradeloom.schemas import EXPORTS, IMPORTS


def _evaluate_per_input(
    spark: SparkSession, data_dir: str, input_cols: list[str], **exprs: Column
) -> DataFrame:
    counts_df = (
        load_facts(spark, data_dir).groupBy(*input_cols).agg(count("*").alias("n_rows"))
    )
    return cast_numeric_for_output(counts_df.withColumns(exprs))


def _per_input_sql(input_cols: str, exprs: str) -> str:
    return f"SELECT {input_cols}, count(*) AS n_rows, {exprs} FROM trade_facts GROUP BY {input_cols}"


def _evaluate_per_balance(
    spark: SparkSession, data_dir: str, **exprs: Column
) -> DataFrame:
    account_totals = [
        F.sum(when(col("account") == account, col("value"))).alias(account.lower())
        for account in (EXPORTS, IMPORTS)
    ]
    balances_df = (
        load_trade(spark, data_dir)
        .groupBy("country_code", "time_ref")
        .agg(*account_totals)
    )
    return cast_numeric_for_output(balances_df.withColumns(exprs))


def _per_balance_sql(exprs: str) -> str:
    return f"""
    WITH {TRADE_CTES},
    balances AS (
        SELECT country_code, time_ref, sum(value) FILTER (account = 'Exports') AS sales,
               sum(value) FILTER (account = 'Imports') AS purchases
        FROM trade GROUP BY ALL)
    SELECT country_code, time_ref, sales::DOUBLE AS exports, purchases::DOUBLE AS imports, {exprs} FROM balances
    """


def _period_parts() -> tuple[Column, Column]:
    period_text = col("time_ref").cast("string")
    return substring(period_text, 1, 4), substring(period_text, 5, 2)


_YEAR_TEXT = "substr(time_ref::VARCHAR, 1, 4)"
_MONTH_TEXT = "substr(time_ref::VARCHAR, 5, 2)"


def _per_period_sql(exprs: str) -> str:
    return f"SELECT * REPLACE (time_ref::BIGINT AS time_ref) FROM ({_per_input_sql('time_ref', exprs)})"


def period_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw period to a string."""
    return _evaluate_per_input(
        spark, data_dir, ["time_ref"], period_text=col("time_ref").cast("string")
    )


PERIOD_AS_TEXT_SQL = _per_period_sql("time_ref::VARCHAR AS period_text")


def period_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year and month substrings from each raw period."""
    year, month = _period_parts()
    return _evaluate_per_input(
        spark, data_dir, ["time_ref"], year_text=year, month_text=month
    )


PERIOD_DIGITS_SQL = _per_period_sql(
    f"{_YEAR_TEXT} AS year_text, {_MONTH_TEXT} AS month_text"
)


def period_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each raw period as a ``yyyy/MM/30`` date string without validating the date."""
    return _evaluate_per_input(
        spark,
        data_dir,
        ["time_ref"],
        date_text=concat_ws("/", *_period_parts(), lit("30")),
    )


PERIOD_DATE_TEXT_SQL = _per_period_sql(
    f"concat_ws('/', {_YEAR_TEXT}, {_MONTH_TEXT}, '30') AS date_text"
)


def period_date_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each period's date string, returning null for invalid dates."""
    date_text = col("date_text")
    well_formed = when(date_text.rlike(r"\A[0-9]{4}/[0-9]{2}/"), date_text)
    return period_date_text(spark, data_dir).withColumn(
        "period", try_to_date(well_formed, "yyyy/MM/dd")
    )


PERIOD_DATE_FROM_TEXT_SQL = (
    f"SELECT *, {PERIOD_DATE_EXPR} AS period FROM ({PERIOD_DATE_TEXT_SQL})"
)


def parse_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw period into a date using the cleaning rules."""
    return _evaluate_per_input(
        spark, data_dir, ["time_ref"], period=periods.parse_period(col("time_ref"))
    )


PARSE_PERIOD_SQL = _per_period_sql(f"{PERIOD_DATE_EXPR} AS period")


def period_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting year of each raw period."""
    return _evaluate_per_input(
        spark,
        data_dir,
        ["time_ref"],
        year=F.year(periods.parse_period(col("time_ref"))),
    )


PERIOD_YEAR_SQL = _per_period_sql(f"year({PERIOD_DATE_EXPR}) AS year")


def period_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting month of each raw period."""
    return _evaluate_per_input(
        spark,
        data_dir,
        ["time_ref"],
        month=F.month(periods.parse_period(col("time_ref"))),
    )


PERIOD_MONTH_SQL = _per_period_sql(f"month({PERIOD_DATE_EXPR}) AS month")


def code_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each raw code, which determines whether it is rolled up."""
    return _evaluate_per_input(spark, data_dir, ["code"], n_characters=length("code"))


CODE_LENGTH_SQL = _per_input_sql("code", "length(code) AS n_characters")


def rollup_goods_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw code to its cleaned code, rolling goods headings up to chapters."""
    cleaned_code = codes.rollup_goods_code(col("code"), col("product_type"))
    return _evaluate_per_input(
        spark, data_dir, ["product_type", "code"], cleaned_code=cleaned_code
    )


ROLLUP_GOODS_CODE_SQL = _per_input_sql(
    "product_type, code", f"{CHAPTER_CODE_EXPR} AS cleaned_code"
)


def country_code_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw country code as partner, total or missing using the cleaning rules."""
    is_total = codes.is_total_label(col("country_code"))
    kind = when(is_total, "total").when(~is_total, "partner").otherwise("missing")
    return _evaluate_per_input(spark, data_dir, ["country_code"], kind=kind)


COUNTRY_CODE_KIND_SQL = _per_input_sql(
    "country_code",
    f"CASE WHEN country_code IS NULL THEN 'missing' WHEN {IS_TOTAL_EXPR} THEN 'total' ELSE 'partner' END AS kind",
)


def period_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract imports from exports; the balance is null if either is null."""
    return _evaluate_per_balance(
        spark, data_dir, balance=col("exports") - col("imports")
    )


PERIOD_BALANCE_SQL = _per_balance_sql("(sales - purchases)::DOUBLE AS balance")


def period_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag surplus, balanced and two-way trade; nulls follow SQL three-valued logic."""
    exports = col("exports")
    imports = col("imports")
    is_two_way = (exports != 0) & (imports != 0)
    return _evaluate_per_balance(
        spark,
        data_dir,
        surplus=exports > imports,
        balanced=exports == imports,
        two_way=is_two_way,
    )


PERIOD_SURPLUS_SQL = _per_balance_sql(
    "sales > purchases AS surplus, sales = purchases AS balanced, sales <> 0 AND purchases <> 0 AS two_way"
)


def period_cover_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the export-to-import ratio to two decimals, rounding half away from zero."""
    return _evaluate_per_balance(
        spark,
        data_dir,
        cover_ratio=money.rounded_quotient(col("exports"), col("imports")),
    )


PERIOD_COVER_RATIO_SQL = _per_balance_sql(
    f"{rounded_quotient_sql('sales', 'purchases')}::DOUBLE AS cover_ratio"
)


def period_exports_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format exports with thousands separators, in whole dollars and with cents."""
    dollars = format_number("exports", 0)
    with_cents = format_number("exports", 2)
    return _evaluate_per_balance(
        spark, data_dir, dollars=dollars, with_cents=with_cents
    )


PERIOD_EXPORTS_TEXT_SQL = _per_balance_sql(
    f"{format_amount_sql('sales', 0)} AS dollars, {format_amount_sql('sales', 2)} AS with_cents"
)
