"""Quarterly time series: gaps, growth, rolling totals, streaks, seasonality and trend lines.

The facts are aggregated per series and calendar quarter first, so a window holds at most four rows per year.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    lag,
    lead,
    posexplode,
    row_number,
    sequence,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from tradeloom.functions.money import safe_divide, trend_label
from tradeloom.functions.periods import quarter_number, quarter_of, year_of
from tradeloom.operators.partners import top_partners
from tradeloom.operators.selections import (
    exports_and_imports,
    goods_exports,
    all_not_null,
    totals_per,
)

_ACCOUNT_SERIES_KEYS = ("country_code", "account")
_GOODS_SERIES_KEYS = ("country_code", "code")


def quarterly_totals(trade: DataFrame, *keys: str) -> DataFrame:
    """Sum ``value`` into ``total`` by ``keys`` and ``quarter_no``, excluding null dates, keys and values."""
    return totals_per(
        trade.withColumn("quarter_no", quarter_number(col("time_ref"))),
        *keys,
        "quarter_no",
    )


def quarterly_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by quarter."""
    return Window.partitionBy(*keys).orderBy("quarter_no")


def lag_quarters(column: str, window: WindowSpec, n_quarters: int) -> Column:
    """Lag a column by an exact number of calendar quarters; null if that quarter is missing."""
    return F.max(column).over(window.rangeBetween(-n_quarters, -n_quarters))


def year_and_quarter(quarter_col: str = "quarter_no", prefix: str = "") -> list[Column]:
    """Split a quarter number into year and quarter columns."""
    return [
        year_of(col(quarter_col)).alias(f"{prefix}year"),
        quarter_of(col(quarter_col)).alias(f"{prefix}quarter"),
    ]


def quarterly_differences(trade: DataFrame) -> DataFrame:
    """Compute each partner's quarter-on-quarter ``diff``, where both calendar quarters have a total."""
    diff = col("total") - lag_quarters("total", quarterly_window("country_code"), 1)
    totals = quarterly_totals(trade, "country_code")
    return totals.select("country_code", "quarter_no", diff.alias("diff")).where(
        all_not_null("diff")
    )


def leader_correlation(
    trade: DataFrame, n_leaders: int = 2, min_quarters: int = 8
) -> DataFrame:
    """Correlate every partner's quarterly changes with those of each of the top ``n_leaders`` partners.

    ``n_same`` counts the shared quarters in which both rose or neither did. The correlation is null if either
    change is constant. The top partners' changes are broadcast, since each has at most four rows per year.
    """
    differences = quarterly_differences(trade)
    leader_diffs = differences.join(
        broadcast(top_partners(trade, n_leaders)), "country_code", "left_semi"
    )
    joined = differences.join(
        broadcast(leader_diffs.toDF("leader", "quarter_no", "leader_diff")),
        "quarter_no",
    )
    diff = col("diff")
    leader_diff = col("leader_diff")
    both_vary = (F.min(diff) < F.max(diff)) & (F.min(leader_diff) < F.max(leader_diff))
    correlation = try_divide(
        covar_pop(diff, leader_diff), stddev_pop(diff) * stddev_pop(leader_diff)
    )
    return (
        joined.where(col("country_code") != col("leader"))
        .groupBy("country_code", "leader")
        .agg(
            count("*").alias("n_quarters"),
            count_if((diff > 0) == (leader_diff > 0)).alias("n_same"),
            when(both_vary, correlation).alias("correlation"),
        )
        .where(col("n_quarters") >= min_quarters)
    )


def series_gaps(trade: DataFrame) -> DataFrame:
    """List the ranges of missing quarters within each partner's export and import series."""
    next_observed = lead("quarter_no").over(quarterly_window(*_ACCOUNT_SERIES_KEYS))
    return (
        quarterly_totals(exports_and_imports(trade), *_ACCOUNT_SERIES_KEYS)
        .withColumns(
            {
                "first_absent": col("quarter_no") + 1,
                "n_quarters": next_observed - col("quarter_no") - 1,
            }
        )
        .where(col("n_quarters") > 0)
        .select(
            *_ACCOUNT_SERIES_KEYS,
            *year_and_quarter("first_absent", "from_"),
            "n_quarters",
        )
    )


def year_on_year_change(trade: DataFrame) -> DataFrame:
    """Compare each partner's exports and imports with the same quarter of the previous year."""
    diff = col("total") - col("prev_total")
    return (
        quarterly_totals(exports_and_imports(trade), *_ACCOUNT_SERIES_KEYS)
        .withColumn(
            "prev_total",
            lag_quarters("total", quarterly_window(*_ACCOUNT_SERIES_KEYS), 4),
        )
        .select(*_ACCOUNT_SERIES_KEYS, *year_and_quarter(), "total", "prev_total")
        .withColumns(
            {"diff": diff, "growth_pct": safe_divide(diff * 100, F.abs("prev_total"))}
        )
    )


def rolling_annual_totals(trade: DataFrame) -> DataFrame:
    """Compute rolling four-quarter export totals per partner and goods code, filling missing quarters with zero."""
    window = quarterly_window(*_GOODS_SERIES_KEYS)
    fill_end = coalesce(lead("quarter_no").over(window) - 1, col("quarter_no"))
    # Gap filling preserves the partition keys, so both windows share one shuffle.
    gap_filled = (
        quarterly_totals(goods_exports(trade), *_GOODS_SERIES_KEYS)
        .withColumn("stretch", sequence("quarter_no", fill_end))
        .select(
            *_GOODS_SERIES_KEYS,
            "total",
            posexplode("stretch").alias("quarters_after", "quarter_no"),
        )
        .withColumn(
            "total", when(col("quarters_after") == 0, col("total")).otherwise(0)
        )
    )
    rolling_total = col("total")
    for offset in (1, 2, 3):
        rolling_total = rolling_total + lag("total", offset).over(window)
    return gap_filled.select(
        *_GOODS_SERIES_KEYS,
        *year_and_quarter(),
        "total",
        rolling_total.alias("annual_total"),
    )


def trend_streaks(trade: DataFrame) -> DataFrame:
    """Find each partner's streaks of consecutive rising or falling quarters."""
    changes = quarterly_differences(trade).withColumn(
        "change", trend_label(col("diff"))
    )
    # Gaps and islands: the quarter number minus the row number per trend label is constant within a streak.
    streak_id = col("quarter_no") - row_number().over(
        quarterly_window("country_code", "change")
    )
    return (
        changes.withColumn("run", streak_id)
        .groupBy("country_code", "change", "run")
        .agg(
            F.min("quarter_no").alias("start"),
            count("*").alias("n_quarters"),
            F.sum("diff").alias("net_diff"),
        )
        .select(
            "country_code",
            *year_and_quarter("start", "from_"),
            "change",
            "n_quarters",
            "net_diff",
        )
    )


def seasonal_factors(trade: DataFrame) -> DataFrame:
    """Compute seasonal factors as each calendar quarter's mean ratio to the centred moving average of its series."""
    window = quarterly_window(*_ACCOUNT_SERIES_KEYS)
    is_contiguous = (
        lead("quarter_no", 2).over(window) - lag("quarter_no", 2).over(window) == 4
    )
    # Adding the centred five-quarter and three-quarter sums gives the weights 1, 2, 2, 2, 1.
    weighted_sum = F.sum("total").over(window.rowsBetween(-2, 2)) + F.sum("total").over(
        window.rowsBetween(-1, 1)
    )
    return (
        quarterly_totals(exports_and_imports(trade), *_ACCOUNT_SERIES_KEYS)
        .withColumn("weighted_sum", when(is_contiguous, weighted_sum))
        .where(col("weighted_sum") > 0)
        .groupBy(*_ACCOUNT_SERIES_KEYS, quarter_of(col("quarter_no")).alias("quarter"))
        .agg(
            count("*").alias("n_years"),
            avg(safe_divide(col("total") * 8, col("weighted_sum"))).alias("factor"),
        )
    )


def series_trend_fit(trade: DataFrame, min_quarters: int = 8) -> DataFrame:
    """Fit a least-squares line to quarterly exports per partner and goods code.

    The normal equations are summed as decimals to avoid catastrophic cancellation in the slope.
    """
    x = col("quarter_no").cast("decimal(5,0)")
    y = col("total")
    n = count("*").cast("decimal(5,0)")
    moments = (
        quarterly_totals(goods_exports(trade), *_GOODS_SERIES_KEYS)
        .groupBy(*_GOODS_SERIES_KEYS)
        .agg(
            count("*").alias("n_quarters"),
            safe_divide(
                n * F.sum(x * y) - F.sum(x) * F.sum(y),
                n * F.sum(x * x) - F.sum(x) * F.sum(x),
            ).alias("slope"),
            safe_divide(F.sum(y), n).alias("mean_total"),
            safe_divide(n * (F.max(x) + 1) - F.sum(x), n).alias("next_from_middle"),
            when(F.min(y) < F.max(y), safe_divide(var_pop(x), var_pop(y))).alias(
                "variance_ratio"
            ),
        )
    )
    slope = col("slope")
    return moments.where(col("n_quarters") >= min_quarters).select(
        *_GOODS_SERIES_KEYS,
        "n_quarters",
        "slope",
        (col("mean_total") + slope * col("next_from_middle")).alias("next_total"),
        (slope * slope * col("variance_ratio")).alias("r_squared"),
    )
