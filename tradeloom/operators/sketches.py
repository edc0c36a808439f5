"""Compact summaries for exploratory analysis: approximate distinct counts, quantiles and frequent flows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from tradeloom.operators.cleaning import parse_periods, exclude_totals
from tradeloom.operators.distributions import export_values
from tradeloom.operators.selections import exports_and_imports, all_not_null, with_year

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def flow_sketches(facts: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of (partner, raw code) pairs for each account and year.

    The default size has a standard error of about 0.8%.
    """
    rows = exports_and_imports(parse_periods(exclude_totals(facts))).where(
        all_not_null("time_ref", "code")
    )
    sketch = hll_sketch_agg(xxhash64("country_code", "code"), log2_registers)
    return (
        with_year(rows)
        .groupBy("account", "year")
        .agg(count("*").alias("n_rows"), sketch.alias("sketch"))
    )


def distinct_flows(sketches: DataFrame) -> DataFrame:
    """Estimate ``n_flows`` per account and year, plus an all-years rollup with a null year.

    Reads only the output of :func:`flow_sketches`. Sketches are mergeable, so separate loads can be appended.
    """
    return sketches.groupingSets(
        [["account", "year"], ["account"]], "account", "year"
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_flows"),
    )


def value_quantiles(trade: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Estimate each good's median and upper quantiles, with a relative rank error of at most ``1 / accuracy``."""
    estimates = percentile_approx(
        col("value").cast("double"), list(QUANTILES.values()), accuracy
    )
    per_code = (
        export_values(trade)
        .groupBy("code")
        .agg(count("*").alias("n_values"), estimates.alias("estimates"))
    )
    return per_code.select(
        "code",
        "n_values",
        *[get("estimates", i).alias(name) for i, name in enumerate(QUANTILES)]
    )


def frequent_flows(trade: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find the (partner, account, code) combinations that make up at least ``1 / inverse_support`` of the rows.

    Counts are exact: partial aggregation before the shuffle makes this no more expensive than a sketch.
    """
    flow_keys = ["country_code", "account", "code"]
    counts = (
        trade.where(all_not_null(*flow_keys))
        .groupBy(*flow_keys)
        .agg(count("*").alias("n_rows"))
    )
    counts_with_total = counts.withColumn("n_all", counts.agg(F.sum("n_rows")).scalar())
    return counts_with_total.where(col("n_rows") * inverse_support >= col("n_all"))
