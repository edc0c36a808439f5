"""Tests for quarterly time series and annual export baskets, using hand-calculated examples."""

import pytest

from tests.datasets import QUARTERS
from tests.support import assert_same_rows, make_export_row, collect_sorted_rows
from tradeloom.operators import baskets, series


@pytest.fixture
def series_of(trade_of):
    """Build one partner's exports for consecutive quarters from 2017; None produces a null value."""
    return lambda *values: trade_of(
        [
            make_export_row(period, "CN", value)
            for period, value in zip(QUARTERS, values)
        ]
    )


@pytest.fixture
def baskets_of(trade_of):
    """Build exports from a mapping of (year, partner, code) to value."""
    return lambda export_values: trade_of(
        [
            make_export_row(year * 100 + 3, partner, value, code)
            for (year, partner, code), value in export_values.items()
        ]
    )


def test_gaps_span_year_boundaries_and_exclude_zero_values(series_of):
    gaps_df = series.series_gaps(series_of(None, 1, 0, None, None, None, 5, None))
    assert collect_sorted_rows(gaps_df) == [("CN", "Exports", 2017, 4, 3)]


def test_year_on_year_compares_only_same_quarter(series_of):
    changes_df = series.year_on_year_change(series_of(-10, None, 0, 1, 5, 7, 3)).where(
        "year = 2018"
    )
    assert_same_rows(
        changes_df.select("quarter", "diff", "growth_pct"),
        [(1, 15, 150.0), (2, None, None), (3, 3, None)],
    )


def test_rolling_totals_fill_gaps_with_zero(series_of):
    rows = (
        series.rolling_annual_totals(series_of(1, None, None, 4, 8))
        .orderBy("year", "quarter")
        .collect()
    )
    assert [(row.total, row.annual_total) for row in rows] == [
        (1, None),
        (0, None),
        (0, None),
        (4, 5),
        (8, 12),
    ]


def test_missing_quarter_ends_streak(series_of):
    assert collect_sorted_rows(
        series.trend_streaks(series_of(1, 2, 4, 4, 3, None, 9, 8))
    ) == [
        ("CN", 2017, 2, "Increase", 2, 3),
        ("CN", 2017, 4, "Decrease", 2, -1),
        ("CN", 2018, 4, "Decrease", 1, -1),
    ]


def test_seasonal_factors_recover_pure_seasonality(series_of):
    factors_df = series.seasonal_factors(series_of(*[50, 100, 150, 100] * 3))
    assert collect_sorted_rows(factors_df, "quarter", "n_years", "factor") == [
        (1, 2, 0.5),
        (2, 2, 1.0),
        (3, 2, 1.5),
        (4, 2, 1.0),
    ]


def test_trend_fit_is_numerically_stable_for_small_slope_and_large_values(series_of):
    values = [f"{10**15}.{cents:02}" for cents in range(9)]
    values[4] = None
    fit = series.series_trend_fit(series_of(*values)).first()
    assert (fit.n_quarters, fit.slope) == (8, pytest.approx(0.01, rel=1e-12))


def test_constant_series_has_zero_slope_and_null_r_squared(series_of):
    assert collect_sorted_rows(series.series_trend_fit(series_of(*["0.10"] * 8))) == [
        ("CN", "04", 8, 0.0, 0.1, None)
    ]


def test_export_concentration_80_percent_threshold_is_inclusive(baskets_of):
    trade_df = baskets_of(
        {(2020, "CN", "01"): "0.70", **{(2020, "CN", code): "0.10" for code in "234"}}
    )
    assert_same_rows(
        baskets.export_concentration(trade_df), [("CN", 2020, 1, 4, 0.7, 0.52, 2)]
    )


def test_churn_includes_gap_years_and_excludes_future_years(baskets_of):
    export_keys = [
        (2018, "CN", "01"),
        (2018, "CN", "02"),
        (2020, "CN", "01"),
        (2021, "CN", "01"),
        (2021, "CN", "03"),
    ]
    assert collect_sorted_rows(
        baskets.export_churn(baskets_of(dict.fromkeys(export_keys, 1)))
    ) == [
        ("CN", 2018, 2, 0, 0, 0),
        ("CN", 2019, 0, 0, 0, 2),
        ("CN", 2020, 0, 1, 0, 0),
        ("CN", 2021, 1, 0, 1, 0),
    ]


def test_growth_contributions_sum_to_percentage_growth(baskets_of):
    trade_df = baskets_of(
        {
            (2020, "CN", "01"): 30,
            (2020, "CN", "02"): 20,
            (2021, "CN", "01"): 45,
            (2021, "CN", "03"): 15,
        }
    )
    assert collect_sorted_rows(
        baskets.growth_contribution(trade_df), "code", "points"
    ) == [("01", 30), ("02", -40), ("03", 30)]


def test_balanced_matrix_matches_actuals_under_biproportional_growth(baskets_of):
    base_values = {
        ("CN", "01"): 10,
        ("CN", "02"): 20,
        ("AU", "01"): 30,
        ("AU", "02"): 40,
    }
    growth_factors = {"CN": 2, "AU": 1, "01": 3, "02": 1}
    export_values = {(2020, *flow): value for flow, value in base_values.items()}
    for (partner, code), value in base_values.items():
        export_values[2021, partner, code] = (
            value * growth_factors[partner] * growth_factors[code]
        )
    matrix = collect_sorted_rows(
        baskets.balance_export_matrix(baskets_of(export_values)), "expected", "actual"
    )
    assert [expected for expected, _ in matrix] == pytest.approx([40, 40, 60, 90])
    assert [actual for _, actual in matrix] == [40, 40, 60, 90]
