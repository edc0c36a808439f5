"""Data quality checks on the raw facts, to be reviewed before publishing."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    month,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tradeloom.functions.codes import (
    is_goods_heading,
    is_total_label,
    rollup_goods_code,
)
from tradeloom.functions.money import safe_divide, sum_or_zero
from tradeloom.functions.periods import parse_period
from tradeloom.operators.cleaning import (
    STANDARDISED_COLUMNS,
    clean_trade,
    parse_periods,
    exclude_totals,
)
from tradeloom.operators.selections import quoted_column_names, all_not_null
from tradeloom.schemas import EXPORTS, FACT_COLUMNS, GOODS, IMPORTS, SERVICES

ROWS_PER_TASK_SETTING = "spark.tradeloom.distinct.rowsPerTask"

_DEFAULT_ROWS_PER_TASK = 400_000
_BUCKETS = 4096
_UNCHANGED_COLUMNS = set(FACT_COLUMNS) - set(STANDARDISED_COLUMNS)


def audit_checks() -> dict[str, Column]:
    """Map the name of each cleaning rule and data quality check to its predicate on raw rows."""
    date = parse_period(col("time_ref"))
    country = col("country_code")
    value = col("value")
    account = col("account")
    product_type = col("product_type")
    return {
        "all_rows": lit(True),
        "null_country": country.isNull(),
        "total_label": is_total_label(country),
        "undated": date.isNull(),
        "off_quarter": month(date) % 3 != 0,
        "odd_account": account.isNull() | ~account.isin(EXPORTS, IMPORTS),
        "odd_product_type": product_type.isNull() | ~product_type.isin(GOODS, SERVICES),
        "code_shortened": is_goods_heading(col("code"), product_type),
        "null_value": value.isNull(),
        "negative_value": value < 0,
    }


def cleaning_audit(facts: DataFrame) -> DataFrame:
    """Return the row count and total value matching each of the :func:`audit_checks`.

    Rows are aggregated once per combination of outcomes, instead of once per check.
    """
    checks = audit_checks()
    outcomes = facts.groupBy(
        *[predicate.alias(name) for name, predicate in checks.items()]
    ).agg(count("*").alias("n_rows"), F.sum("value").alias("total"))
    findings = [
        struct(
            lit(name).alias("check_name"),
            sum_or_zero(col("n_rows"), col(name)).alias("n_rows"),
            sum_or_zero(col("total"), col(name)).alias("total"),
        )
        for name in checks
    ]
    return outcomes.agg(array(*findings).alias("findings")).select(inline("findings"))


def totals_reconciliation(facts: DataFrame) -> DataFrame:
    """Reconcile each published total against the sum of the partner-level rows."""
    keys = ["time_ref", "account", "product_type"]
    label = when(is_total_label(col("country_code")), col("country_code"))
    partner_total = F.sum(when(col("total_label").isNull(), col("published"))).over(
        Window.partitionBy(*keys)
    )
    gap = col("published") - col("partner_total")
    return (
        parse_periods(facts)
        .where(all_not_null(*keys, "country_code", "value"))
        .groupBy(*keys, label.alias("total_label"))
        .agg(F.sum("value").alias("published"))
        .withColumn("partner_total", coalesce(partner_total, lit(0)))
        .where(all_not_null("total_label"))
        .withColumns({"gap": gap, "gap_pct": safe_divide(gap * 100, col("published"))})
    )


def distinct_rows(facts: DataFrame) -> DataFrame:
    """Clean and deduplicate rows, counting occurrences (``n_copies``) and distinct raw variants (``n_raw_forms``).

    Most rows are distinct, so each task must hold nearly all of its input. Rows are therefore counted eagerly and,
    if the count exceeds ``ROWS_PER_TASK_SETTING``, repartitioned across enough tasks in a single shuffle.
    Counting is done per hash bucket to detect skew from heavily duplicated rows. Only skewed buckets are shuffled twice.
    """
    spark = facts.sparkSession
    columns = quoted_column_names(facts)
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
    )
    # Rows that become duplicates after cleaning hash to the same bucket.
    bucket = pmod(
        xxhash64(
            *[name for name in facts.columns if name.lower() in _UNCHANGED_COLUMNS]
        ),
        _BUCKETS,
    )
    bucket_sizes = dict(facts.groupBy(bucket).count().collect())
    n_rows = sum(bucket_sizes.values())
    n_tasks = math.ceil(n_rows / rows_per_task)
    hot_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > n_rows / _BUCKETS + rows_per_task
    ]

    def repartition_if_needed(df: DataFrame, *keys: Column | str) -> DataFrame:
        return (
            df.repartition(max(n_tasks, spark.sparkContext.defaultParallelism), *keys)
            if n_tasks > 1
            else df
        )

    def deduplicate(df: DataFrame, count_expr: Column) -> DataFrame:
        # Partition raw rows by their cleaned keys to avoid shuffling both the raw and the cleaned columns.
        cleaned_keys = [
            parse_period(col("time_ref")),
            rollup_goods_code(col("code"), col("product_type")),
        ]
        partitioned = repartition_if_needed(
            df, *cleaned_keys, *quoted_column_names(facts, *STANDARDISED_COLUMNS)
        )
        raw_columns = {f"_raw_{name}": col(name) for name in STANDARDISED_COLUMNS}
        return (
            clean_trade(partitioned.withColumns(raw_columns))
            .groupBy(*columns, *raw_columns)
            .agg(count_expr.alias("n_copies"))
            .groupBy(*columns)
            .agg(F.sum("n_copies").alias("n_copies"), count("*").alias("n_raw_forms"))
        )

    partner_rows = exclude_totals(facts)
    if not hot_buckets:
        return deduplicate(partner_rows, count("*"))
    # Pre-aggregate duplicates per input partition so that a heavily duplicated row does not overload one task.
    hot_rows = partner_rows.where(bucket.isin(hot_buckets)).withColumn(
        "_origin", spark_partition_id()
    )
    partial_counts = (
        repartition_if_needed(hot_rows, *columns, "_origin")
        .groupBy(*columns, "_origin")
        .agg(count("*").alias("n_copies"))
    )
    return deduplicate(partner_rows.where(~bucket.isin(hot_buckets)), count("*")).union(
        deduplicate(partial_counts, F.sum("n_copies"))
    )
