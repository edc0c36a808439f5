"""Individual transformation steps of the two reports, each run over the full table.

Use these to inspect intermediate results when a published figure looks wrong.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    month,
    when,
)

from tradeloom.functions.codes import code_number, is_disclosed_good
from tradeloom.functions.money import safe_divide
from tradeloom.operators import cleaning, exports, partners, presentation
from tradeloom.operators.exports import PARTNER_YEAR_KEYS
from tradeloom.operators.joins import join_lookup
from tradeloom.operators.ordering import with_lag_columns
from tradeloom.operators.partners import PUBLISHED_PARTNERS
from tradeloom.operators.presentation import cast_numeric_for_output
from tradeloom.operators.selections import (
    quoted_column_names,
    with_columns_computed_once,
    goods_exports,
    all_not_null,
    with_year,
)
from tradeloom.queries.common import (
    IS_TOTAL_EXPR,
    TRADE_CTES,
    load_facts,
    load_goods,
    load_trade,
    code_as_int_sql,
)
from tradeloom.queries.exports import DEVIATIONS_CTES, TOP_EXPORTS_CTES

_TRADE_SELECT_LIST = "* REPLACE (value::DOUBLE AS value)"


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three columns used by the trend report."""
    return cast_numeric_for_output(
        load_trade(spark, data_dir).select("time_ref", "country_code", "value")
    )


PROJECT_COLUMNS_SQL = f"WITH {TRADE_CTES} SELECT time_ref, country_code, value::DOUBLE AS value FROM trade"


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the reports' year and month grouping columns to the cleaned rows."""
    return cast_numeric_for_output(
        with_year(load_trade(spark, data_dir)).withColumn("month", month("time_ref"))
    )


DERIVE_COLUMNS_SQL = f"WITH {TRADE_CTES} SELECT {_TRADE_SELECT_LIST}, year(time_ref) AS year, month(time_ref) AS month FROM trade"


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows with business-friendly column names."""
    column_mapping = {
        "time_ref": "period",
        "country_code": "partner",
        "value": "dollars",
    }
    return cast_numeric_for_output(
        load_trade(spark, data_dir).withColumnsRenamed(column_mapping)
    )


RENAME_COLUMNS_SQL = f"""
WITH {TRADE_CTES}
SELECT time_ref AS period, account, code, country_code AS partner, product_type, value::DOUBLE AS dollars, status
FROM trade
"""


def filter_partner(
    spark: SparkSession, data_dir: str, partner: str = PUBLISHED_PARTNERS[0]
) -> DataFrame:
    """Filter the cleaned rows to a single partner."""
    return cast_numeric_for_output(
        load_trade(spark, data_dir).where(col("country_code") == partner)
    )


FILTER_PARTNER_SQL = f"WITH {TRADE_CTES} SELECT {_TRADE_SELECT_LIST} FROM trade WHERE country_code = 'CN'"


def suffix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suffix the cleaned data's column names with ``_b``, as on the right side of a comparison."""
    return cast_numeric_for_output(
        presentation.suffix_columns(load_trade(spark, data_dir), "_b")
    )


SUFFIX_COLUMNS_SQL = rf"""WITH {TRADE_CTES} SELECT COLUMNS('(.+)') AS '\1_b' FROM (SELECT {_TRADE_SELECT_LIST} FROM trade)"""


def filter_goods_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the goods export rows from which the deviation report selects the top exports."""
    return cast_numeric_for_output(goods_exports(load_trade(spark, data_dir)))


FILTER_GOODS_EXPORTS_SQL = f"WITH {TRADE_CTES} SELECT * EXCLUDE (year, q) REPLACE (value::DOUBLE AS value) FROM sold"


def exclude_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw partner-level rows, excluding the publisher's totals."""
    return cast_numeric_for_output(cleaning.exclude_totals(load_facts(spark, data_dir)))


EXCLUDE_TOTALS_SQL = f"""
SELECT * REPLACE (time_ref::BIGINT AS time_ref, value::DOUBLE AS value) FROM trade_facts WHERE NOT {IS_TOTAL_EXPR}
"""


def exclude_zero_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows with a non-zero numeric code."""
    return cast_numeric_for_output(
        load_trade(spark, data_dir).where(is_disclosed_good(col("code")))
    )


EXCLUDE_ZERO_CODE_SQL = f"WITH {TRADE_CTES} SELECT {_TRADE_SELECT_LIST} FROM trade WHERE {code_as_int_sql('code')} <> 0"


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop cleaned rows that have a null in any column."""
    return cast_numeric_for_output(load_trade(spark, data_dir).dropna())


DROP_NULL_ROWS_SQL = f"WITH {TRADE_CTES} SELECT {_TRADE_SELECT_LIST} FROM trade WHERE COLUMNS(*) IS NOT NULL"


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the raw fact table."""
    return load_facts(spark, data_dir).agg(count("*").alias("n_rows"))


COUNT_ROWS_SQL = "SELECT count(*) AS n_rows FROM trade_facts"


def sum_by_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each partner's trade value over all periods, accounts and product types."""
    return cast_numeric_for_output(_load_partner_totals(spark, data_dir))


SUM_BY_PARTNER_SQL = f"WITH {TRADE_CTES} SELECT country_code, sum(value)::DOUBLE AS total FROM trade GROUP BY ALL"


def sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort partners by total trade value in descending order, nulls last."""
    return cast_numeric_for_output(
        _load_partner_totals(spark, data_dir).orderBy(
            desc_nulls_last("total"), "country_code"
        )
    )


SORT_DESCENDING_SQL = (
    f"{SUM_BY_PARTNER_SQL} ORDER BY sum(value) DESC NULLS LAST, country_code"
)


def sort_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort period totals by partner and period in ascending order, null periods first."""
    return cast_numeric_for_output(
        partners.period_totals(load_trade(spark, data_dir)).orderBy(
            "country_code", "time_ref"
        )
    )


SORT_ASCENDING_SQL = f"""
WITH {TRADE_CTES}
SELECT country_code, time_ref, count(*) AS n_rows, count(value) AS n_values, sum(value)::DOUBLE AS total
FROM trade GROUP BY ALL ORDER BY country_code, time_ref NULLS FIRST
"""


def top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Rank the top ``k`` partners by trade value, to show how close the others are to the top two."""
    return cast_numeric_for_output(
        partners.top_partners(load_trade(spark, data_dir), k)
    )


TOP_K_SQL = f"""
WITH {TRADE_CTES}
SELECT row_number() OVER (ORDER BY sum(value) DESC NULLS LAST, country_code) AS pos, country_code,
       sum(value)::DOUBLE AS total
FROM trade GROUP BY country_code QUALIFY pos <= 10
"""


def sum_by_period(
    spark: SparkSession, data_dir: str, pair: tuple[str, str] = PUBLISHED_PARTNERS
) -> DataFrame:
    """Sum two partners' trade value by year and month, including periods where only one has rows."""
    partner_col = col("country_code")
    sum_exprs = [
        F.sum(when(partner_col == code, col("value"))).alias(f"total_{side}")
        for code, side in zip(pair, "ab")
    ]
    pair_df = with_year(load_trade(spark, data_dir).where(partner_col.isin(*pair)))
    return cast_numeric_for_output(
        pair_df.groupBy("year", month("time_ref").alias("month")).agg(*sum_exprs)
    )


SUM_BY_PERIOD_SQL = f"""
WITH {TRADE_CTES}
SELECT year(time_ref) AS year, month(time_ref) AS month, (sum(value) FILTER (country_code = 'CN'))::DOUBLE AS total_a,
       (sum(value) FILTER (country_code = 'AU'))::DOUBLE AS total_b
FROM trade WHERE country_code IN ('CN', 'AU') GROUP BY ALL
"""


def join_partners_on_period(
    spark: SparkSession, data_dir: str, pair: tuple[str, str] = PUBLISHED_PARTNERS
) -> DataFrame:
    """Join two partners' totals on period; ``n_pairs`` is the row count a row-level join would produce."""
    periods_df = partners.compare_partners(
        load_trade(spark, data_dir), pair, keys=["time_ref"]
    )
    return cast_numeric_for_output(
        periods_df.withColumn(
            "n_pairs", col("n_a").cast("decimal(19,0)") * col("n_b")
        ).drop("gap")
    )


JOIN_PARTNERS_ON_PERIOD_SQL = f"""
WITH {TRADE_CTES},
periods AS (SELECT country_code, time_ref, count(*) AS n, sum(value)::DOUBLE AS total FROM trade GROUP BY ALL)
SELECT time_ref, a.n AS n_a, b.n AS n_b, a.total AS total_a, b.total AS total_b, (a.n * b.n)::DOUBLE AS n_pairs
FROM periods a JOIN periods b USING (time_ref) WHERE a.country_code = 'CN' AND b.country_code = 'AU'
"""


def lag_previous_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous period's total to each partner's period totals, keeping rows where either is null."""
    totals_df = partners.period_totals(
        load_trade(spark, data_dir).where(all_not_null("time_ref"))
    ).drop("n_rows", "n_values")
    return cast_numeric_for_output(
        with_lag_columns(
            totals_df, {"total": "prev_total"}, ["time_ref"], ["country_code"]
        )
    )


LAG_PREVIOUS_PERIOD_SQL = f"""
WITH {TRADE_CTES}
SELECT country_code, time_ref, sum(value)::DOUBLE AS total,
       lag(total) OVER (PARTITION BY country_code ORDER BY time_ref) AS prev_total
FROM trade WHERE time_ref IS NOT NULL GROUP BY country_code, time_ref
"""


def max_by_partner_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum goods export value per partner and year."""
    return cast_numeric_for_output(
        _load_goods_exports(spark, data_dir)
        .groupBy(*PARTNER_YEAR_KEYS)
        .agg(F.max("value").alias("value"))
    )


MAX_BY_PARTNER_YEAR_SQL = (
    f"WITH {TOP_EXPORTS_CTES} SELECT {_TRADE_SELECT_LIST} FROM maxima"
)


def join_back_group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goods exports matching their partner-year maximum, including duplicates and undisclosed goods."""
    exports_df = _load_goods_exports(spark, data_dir)
    max_df = exports_df.groupBy(*PARTNER_YEAR_KEYS).agg(F.max("value").alias("value"))
    return cast_numeric_for_output(
        join_lookup(exports_df, max_df, max_df.columns, "left_semi").select(
            quoted_column_names(exports_df)
        )
    )


JOIN_BACK_GROUP_MAX_SQL = f"""
WITH {TOP_EXPORTS_CTES}
SELECT sold.* EXCLUDE (q) REPLACE (value::DOUBLE AS value) FROM sold JOIN maxima USING (country_code, year, value)
"""


def mean_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean export value per goods code, before rounding to cents."""
    mean_expr = safe_divide(F.sum("value"), count("value"))
    return (
        _load_goods_exports(spark, data_dir)
        .groupBy("code")
        .agg(mean_expr.alias("mean_value"))
    )


MEAN_BY_CODE_SQL = (
    f"WITH {TRADE_CTES} SELECT code, avg(value) AS mean_value FROM sold GROUP BY code"
)


def canonical_category_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's canonical chapter and the number of export rows that match it."""
    code_counts_df = with_columns_computed_once(
        _load_goods_exports(spark, data_dir).groupBy("code").count(),
        {"chapter": code_number(col("code"))},
    )
    chapter_counts_df = code_counts_df.groupBy("chapter").agg(
        F.sum("count").alias("n_rows")
    )
    categories_df = exports.category_numbers(load_goods(spark, data_dir)).join(
        chapter_counts_df, "chapter", "left"
    )
    return cast_numeric_for_output(
        categories_df.select(
            "goods_category", "chapter", coalesce("n_rows", lit(0)).alias("n_rows")
        )
    )


CANONICAL_CATEGORY_CODE_SQL = f"""
WITH {DEVIATIONS_CTES}
SELECT goods_category, chapter::BIGINT AS chapter, count(code) AS n_rows
FROM categories LEFT JOIN sold ON chapter = {code_as_int_sql("code")} GROUP BY ALL
"""


def join_category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each goods code's export count, total and maximum to the category lookup, dropping unmatched codes."""
    code_summary_df = exports.value_summary(
        _load_goods_exports(spark, data_dir), ["code"]
    )
    return cast_numeric_for_output(
        exports.with_category(code_summary_df, load_goods(spark, data_dir))
    )


JOIN_CATEGORY_LOOKUP_SQL = f"""
WITH {DEVIATIONS_CTES}
SELECT code, max(value)::DOUBLE AS largest, sum(value)::DOUBLE AS total, count(value) AS n_values, goods_category
FROM sold JOIN categories ON chapter = {code_as_int_sql("code")} GROUP BY ALL
"""


def join_group_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the all-time mean per goods code to every goods export row, not just the top exports."""
    trade_df = load_trade(spark, data_dir)
    joined_df = join_lookup(
        goods_exports(trade_df), exports.code_means(trade_df), ["code"]
    )
    return cast_numeric_for_output(
        joined_df.select(*quoted_column_names(trade_df), "mean_value")
    )


JOIN_GROUP_STATISTIC_SQL = f"""
WITH {DEVIATIONS_CTES}
SELECT sold.* EXCLUDE (year, q) REPLACE (value::DOUBLE AS value), mean_value::DOUBLE AS mean_value
FROM sold JOIN means USING (code)
"""


def _load_partner_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        load_trade(spark, data_dir)
        .groupBy("country_code")
        .agg(F.sum("value").alias("total"))
    )


def _load_goods_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_year(goods_exports(load_trade(spark, data_dir)))
