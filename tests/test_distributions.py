"""Test exact statistics against Python references and approximations against their error bounds."""

import bisect
import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    make_export_row,
    collect_sorted_rows,
    run_duckdb_sql,
)
from tradeloom.operators import distributions, sketches
from tradeloom.operators.sampling import stratified_sample
from tradeloom.queries import distributions as queries
from tradeloom.queries.common import TRADE_CTES, load_facts, load_trade


def generate_long_tailed_amounts(seed: int, n: int) -> list[Decimal]:
    rng = random.Random(seed)
    return [
        Decimal(int(rng.lognormvariate(6, 2) * rng.choice([1, 1, 1, -1]))) / 100
        for _ in range(n)
    ]


@pytest.mark.parametrize(
    "mean", ["1.10", "1234.56", "98765.43", "777777777.77", "-9999999999999990.00"]
)
def test_value_at_exactly_three_stddevs_is_not_an_outlier(trade_of, mean):
    def make_trade_df(n_at_mean, *extra_values):
        values = {
            code: [*pair, *[mean] * n_at_mean, *extra_values]
            for code, pair in extremes.items()
        }
        return trade_of(
            [
                make_export_row(202003, "CN", value, code)
                for code in values
                for value in values[code]
            ]
        )

    # With 17 values at the mean, both extremes lie exactly three sample standard deviations from it.
    extremes = {
        f"{cents:02}": [Decimal(mean) + Decimal(sign * cents) / 100 for sign in (-1, 1)]
        for cents in (1, 3, 7, 30)
    }
    assert distributions.export_outliers(make_trade_df(17)).isEmpty()
    assert (
        collect_sorted_rows(
            distributions.clipped_means(make_trade_df(17, -50_000)),
            "n_values",
            "n_kept",
        )
        == [(20, 19)] * 4
    )
    outliers_df = distributions.export_outliers(make_trade_df(18))
    assert collect_sorted_rows(outliers_df, "code", "value") == [
        (code, value) for code in extremes for value in extremes[code]
    ]


def test_clipped_means_match_python_reference(trade_of):
    samples = {
        "01": generate_long_tailed_amounts(1, 400),
        "02": [10**n for n in range(9)] + [1] * 30,
        "03": [7],
        "04": [5] * 20 + [999],
    }
    expected = []
    for code, values in samples.items():
        inliers = values
        for _ in range(5 if len(values) > 1 else 0):
            mean, threshold = float(statistics.mean(inliers)), 3 * float(
                statistics.stdev(inliers)
            )
            inliers = [
                value for value in inliers if abs(float(value) - mean) <= threshold
            ]
        expected.append(
            (
                code,
                len(values),
                float(statistics.mean(values)),
                len(inliers),
                float(statistics.mean(inliers)),
            )
        )
    trade_df = trade_of(
        [
            make_export_row(202003, "CN", value, code)
            for code, values in samples.items()
            for value in values
        ]
    )
    assert_same_rows(distributions.clipped_means(trade_df), expected)


@pytest.mark.parametrize(
    "values",
    [
        generate_long_tailed_amounts(2, 301),
        generate_long_tailed_amounts(3, 300),
        [1, 1000],
        [5],
        [10**6 + n for n in range(50)] + [0] * 25,
    ],
    ids=["odd", "even", "far apart", "single", "one band"],
)
def test_medians_and_ranks_are_exact(trade_of, values):
    trade_df = trade_of(
        [make_export_row(202003, f"P{n}", value) for n, value in enumerate(values)]
    )
    ranked_df = distributions.top_export_percentile(trade_df).select(
        "value", "n_peers", "median_value", "share_below"
    )
    share_below = {
        value: sum(other < value for other in values) / len(values) for value in values
    }
    median = Decimal(statistics.median(values))
    assert_same_rows(
        ranked_df,
        [(value, len(values), median, share_below[value]) for value in values],
    )


def test_approx_distinct_flows_are_within_five_percent(spark, larger_dir):
    exact_counts = run_duckdb_sql(
        larger_dir,
        f"""WITH {TRADE_CTES} SELECT account, year(time_ref) AS year, count(*), count(DISTINCT (country_code, code))
        FROM trade_dated WHERE account IN ('Exports', 'Imports') AND time_ref IS NOT NULL AND code IS NOT NULL
        GROUP BY GROUPING SETS ((account, year), (account))""",
    ).fetchall()
    estimates = {
        (row.account, row.year): row
        for row in queries.approx_distinct_flows(spark, larger_dir).collect()
    }
    assert len(estimates) == len(exact_counts)
    for account, year, n_rows, n_flows in exact_counts:
        assert estimates[account, year].n_rows == n_rows
        assert estimates[account, year].n_flows == pytest.approx(
            n_flows, rel=0.05, abs=2
        )


def test_merged_sketches_deduplicate_flows_across_loads(facts_of):
    first_df = sketches.flow_sketches(
        facts_of(
            [
                make_export_row(202003, "A", 1, "B1"),
                make_export_row(202003, "AB", 1, "1"),
            ]
        )
    )
    second_df = sketches.flow_sketches(
        facts_of(
            [
                make_export_row(202003, "A", None, "B1"),
                make_export_row(202103, "A", 1, "B1"),
            ]
        )
    )
    assert_same_rows(
        sketches.distinct_flows(first_df.union(second_df)),
        [("Exports", 2020, 3, 2), ("Exports", 2021, 1, 1), ("Exports", None, 4, 2)],
    )


def test_quantiles_are_input_values_within_rank_error(trade_of):
    samples = {
        "01": sorted(generate_long_tailed_amounts(4, 30_000)),
        "02": [Decimal("0.10")],
        "03": [1, 1, 1, 2],
    }
    trade_df = trade_of(
        [
            make_export_row(202003, "CN", value, code)
            for code, values in samples.items()
            for value in values
        ]
    )
    for row in sketches.value_quantiles(trade_df.repartition(16)).collect():
        values = [float(value) for value in samples.pop(row.code)]
        assert row.n_values == len(values)
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in values
            assert (
                bisect.bisect_left(values, row[name])
                <= (quantile + 0.001) * len(values) + 1
            )
            assert (
                bisect.bisect_right(values, row[name])
                >= (quantile - 0.001) * len(values) - 1
            )
    assert not samples


def test_sample_is_representative_and_capped_per_partner(spark, larger_dir):
    trade_df = load_trade(spark, larger_dir)
    population = defaultdict(list)
    sample = defaultdict(list)
    for rows, df in ((population, trade_df), (sample, stratified_sample(trade_df))):
        for row in df.collect():
            rows[row.country_code].append(row)
    assert max(map(len, population.values())) > 5000
    for country, rows in population.items():
        sampled_rows = sample[country]
        assert len(sampled_rows) == min(len(rows), 1000)
        assert {row.weight for row in sampled_rows} == {len(rows) / len(sampled_rows)}
        assert Counter(row[:-1] for row in sampled_rows) <= Counter(map(tuple, rows))
        for column in ("value", "time_ref"):
            population_values = sorted(
                row[column] for row in rows if row[column] is not None
            )
            sampled_values = sorted(
                row[column] for row in sampled_rows if row[column] is not None
            )
            for value in sampled_values:
                cdf_values = bisect.bisect(population_values, value) / len(
                    rows
                ), bisect.bisect(sampled_values, value) / len(sampled_rows)
                assert abs(cdf_values[0] - cdf_values[1]) <= 0.1


def test_sample_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    facts_df = load_facts(spark, awkward_dir)
    sample = collect_sorted_rows(stratified_sample(facts_df, size=25, buckets=8))
    assert (
        collect_sorted_rows(
            stratified_sample(
                facts_df.repartition(7).sortWithinPartitions("status"),
                size=25,
                buckets=8,
            )
        )
        == sample
    )
    assert (
        collect_sorted_rows(stratified_sample(facts_df, size=25, buckets=8, seed=1))
        != sample
    )


def test_duplicates_are_sampled_proportionally(trade_of):
    trade_df = trade_of(
        [make_export_row(202003, "CN", 0)] * 1000
        + [make_export_row(202003, "CN", value) for value in range(1, 2001)]
    )
    assert stratified_sample(trade_df, size=90).where("value = 0").count() == 30


def test_sampling_probability_is_uniform(spark):
    # Across 2,000 strata of the same ten rows (four are duplicates), each row is expected to be sampled 600 times.
    df = spark.range(20_000).selectExpr(
        "id div 10 AS stratum", "least(id % 10, 6) AS x"
    )
    sample_counts = dict(
        collect_sorted_rows(
            stratified_sample(df, "stratum", size=3).groupBy("x").count()
        )
    )
    assert sample_counts == pytest.approx(
        {**dict.fromkeys(range(6), 600), 6: 2400}, abs=90
    )


def test_frequent_flow_threshold_is_inclusive(trade_of):
    rows = [
        *[make_export_row(202003, "CN", None)] * 5,
        *[make_export_row(None, "AU", 1)] * 2,
        make_export_row(202003, "NA", 9),
    ]
    trade_df = trade_of([*rows, make_export_row(202003, "NA", 9, code=None)])
    assert collect_sorted_rows(sketches.frequent_flows(trade_df, 4)) == [
        ("AU", "Exports", "04", 2, 8),
        ("CN", "Exports", "04", 5, 8),
    ]
