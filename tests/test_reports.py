"""Tests for cleaning and the trend and deviation reports, using hand-calculated examples."""

import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit

from tests.datasets import EXAMPLE_FACTS, EXAMPLE_GOODS, write_dataset
from tests.support import (
    assert_same_rows,
    make_export_row,
    frame_of,
    collect_sorted_rows,
)
from tradeloom import schemas
from tradeloom.operators import exports, partners, presentation
from tradeloom.operators.cleaning import clean_goods, clean_trade
from tradeloom.operators.joins import BROADCAST_BYTES_SETTING, ROWS_PER_TASK_SETTING
from tradeloom.plans.reports import (
    DEVIATION_REPORT,
    TREND_REPORT,
    TrendChoice,
    report_builders,
)
from tradeloom.queries import steps
from tradeloom.queries.catalog import all_queries
from tradeloom.queries.common import load_goods, load_trade


@pytest.fixture
def trade(trade_of):
    return trade_of(EXAMPLE_FACTS)


@pytest.fixture
def goods(spark):
    return clean_goods(frame_of(spark, EXAMPLE_GOODS, schemas.GOODS_CLASSES))


def test_clean_trade_drops_only_total_rows_and_preserves_extra_columns(facts_of):
    cleaned_df = clean_trade(
        facts_of(EXAMPLE_FACTS).withColumn("port.name", lit("north"))
    )
    assert cleaned_df.columns == [*schemas.FACT_COLUMNS, "port.name"]
    assert cleaned_df.count() == 19
    assert (
        datetime.date(2021, 3, 30),
        "Exports",
        "04",
        "TO",
        "Goods",
        5,
        "F",
        "north",
    ) in collect_sorted_rows(cleaned_df)


def test_top_partners_by_value_and_by_count(trade):
    assert collect_sorted_rows(partners.top_partners(trade)) == [
        (1, "CN", 730),
        (2, "AU", 210),
    ]
    assert collect_sorted_rows(partners.top_partners(trade, by="n_rows")) == [
        (1, "AU", 7),
        (2, "CN", 5),
    ]


def test_top_partners_breaks_ties_by_code_and_ranks_nulls_last(trade_of):
    trade_df = trade_of(
        [
            make_export_row(202003, "AA", None),
            make_export_row(202003, "CC", -5),
            make_export_row(202003, "BB", -5),
        ]
    )
    assert collect_sorted_rows(
        partners.top_partners(trade_df, k=5), "pos", "country_code"
    ) == [(1, "BB"), (2, "CC"), (3, "AA")]


def test_trend_skips_periods_missing_for_either_partner(trade):
    assert collect_sorted_rows(partners.partner_trend(trade)) == [
        (2020, 6, 200, 60, 150, 60, 50, 0, "Increase", "Decrease"),
        (2020, 12, 300, 90, 200, 60, 100, 30, "Increase", "Increase"),
    ]


def test_trend_is_empty_for_single_partner(trade_of):
    assert partners.partner_trend(
        trade_of([make_export_row(202003, "CN", 1), make_export_row(202006, "CN", 2)])
    ).isEmpty()


def test_fanout_can_flip_trend_direction(trade):
    assert collect_sorted_rows(
        partners.partner_trend(trade, ("CN", "AU"), fanout=True)
    ) == [
        (2020, 6, 400, 60, 450, 120, -50, -60, "Decrease", "Decrease"),
        (2020, 12, 600, 90, 400, 60, 200, 30, "Increase", "Increase"),
    ]
    flipped_df = partners.fanout_distortion(trade).where("flips")
    assert collect_sorted_rows(flipped_df) == [
        ("CN", 2020, 6, 200, "Increase", 400, "Decrease", 2.0, True)
    ]


@pytest.mark.parametrize("pair", [("NA", "TO"), ("TO", "TO")])
def test_fanout_totals_match_per_period_cross_join_sums(spark, awkward_dir, pair):
    trade_df = load_trade(spark, awkward_dir)
    rows = [row for row in trade_df.collect() if row.time_ref]
    report_rows = collect_sorted_rows(
        partners.partner_trend(trade_df, pair, fanout=True),
        "year",
        "month",
        "total_a",
        "total_b",
    )
    assert len(report_rows) > 10
    for year, month, total_a, total_b in report_rows:
        period = datetime.date(year, month, 30)
        values_a, values_b = (
            [
                row.value or 0
                for row in rows
                if (row.time_ref, row.country_code) == (period, code)
            ]
            for code in pair
        )
        assert (total_a, total_b) == (
            sum(x for x in values_a for _ in values_b),
            sum(y for _ in values_a for y in values_b),
        )


def test_period_change_drops_rows_with_null_current_or_previous_total(trade_of):
    values_by_period = {202003: 1, 202006: None, 202009: 3, 202109: 2}
    changes_df = partners.period_change(
        trade_of(
            [
                make_export_row(period, "CN", value)
                for period, value in values_by_period.items()
            ]
        )
    )
    assert collect_sorted_rows(changes_df) == [("CN", 2021, 9, 2, 3, -1, "Decrease")]


def test_deviation_report(trade, goods):
    report_df = exports.with_deviation_pct(exports.top_export_deviation(trade, goods))
    assert_same_rows(
        report_df.select(
            "year",
            "country_code",
            "code",
            "goods_category",
            "mean_value",
            "deviation",
            "deviation_pct",
        ),
        [
            (2020, "AU", "2", "Meat", 35, 5, Decimal("14.29")),
            (
                2020,
                "AU",
                "44",
                "Wood",
                Decimal("42.5"),
                Decimal("-2.5"),
                Decimal("-5.88"),
            ),
            (2020, "CN", "4", "Dairy", 200, 0, 0),
            (
                2021,
                "NA",
                "44",
                "Wood",
                Decimal("42.5"),
                Decimal("-17.5"),
                Decimal("-41.18"),
            ),
            (
                2021,
                "TO",
                "04",
                "Dairy",
                Decimal("52.5"),
                Decimal("-47.5"),
                Decimal("-90.48"),
            ),
        ],
    )


def test_top_exports_preserve_extra_columns_and_use_them_in_deduplication(trade, goods):
    by_port_df = trade.withColumn(
        "port.name", explode(lit(["north", "south", "south"]))
    )
    report_df = exports.top_export_deviation(by_port_df, goods).where(
        "country_code = 'NA'"
    )
    assert collect_sorted_rows(report_df, "`port.name`", "value") == [
        ("north", 25),
        ("south", 25),
    ]
    assert exports.top_export_rows(by_port_df).columns == [*by_port_df.columns, "year"]


def assert_shared_reports_match_standalone(trade_df, goods_df, trend=TrendChoice()):
    builders = report_builders(trade_df, goods_df, trend, share_totals=True)
    standalone_reports = {
        TREND_REPORT: partners.partner_trend(trade_df, trend.partners, trend.fanout),
        DEVIATION_REPORT: exports.top_export_deviation(trade_df, goods_df),
    }
    for name, expected_df in standalone_reports.items():
        report_df = builders[name]()
        assert report_df.dtypes == expected_df.dtypes
        assert_same_rows(report_df, expected_df)


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "trend", [TrendChoice(), TrendChoice(("NA", "TO"), fanout=True)]
)
def test_shared_totals_match_standalone_on_nulls_duplicates_and_edge_cases(
    spark, request, folder, trend
):
    data_dir = request.getfixturevalue(folder)
    assert_shared_reports_match_standalone(
        load_trade(spark, data_dir), load_goods(spark, data_dir), trend
    )


def test_shared_totals_preserve_extra_columns_with_colliding_names(trade, goods):
    by_port_df = trade.withColumn(
        "port.name", explode(lit(["north", "south", "south", None]))
    )
    colliding_columns = {
        name: lit(name)
        for name in ("winner", "largest", "total", "n_values", "mean_value")
    }
    assert_shared_reports_match_standalone(
        by_port_df.withColumns(colliding_columns), goods
    )


def test_shared_totals_match_standalone_with_broadcast_disabled(
    trade, goods, configure
):
    configure(BROADCAST_BYTES_SETTING, 0)
    configure(ROWS_PER_TASK_SETTING, 2)
    assert_shared_reports_match_standalone(trade, goods)


def test_dropped_top_exports_include_reason(trade, goods):
    assert collect_sorted_rows(exports.find_dropped_top_exports(trade, goods)) == [
        ("JP", 2021, "96", 15, "label_taken"),
        ("US", 2020, "00", 70, "zero_code"),
    ]


def test_every_top_export_is_either_reported_or_listed_as_dropped(spark, awkward_dir):
    trade_df = load_trade(spark, awkward_dir)
    goods_df = load_goods(spark, awkward_dir)
    key_columns = ["country_code", "year", "code"]
    reported_df = (
        exports.top_export_deviation(trade_df, goods_df).select(key_columns).distinct()
    )
    dropped_df = exports.find_dropped_top_exports(trade_df, goods_df).select(
        key_columns
    )
    assert_same_rows(
        reported_df.union(dropped_df),
        exports.top_export_codes(trade_df).select(key_columns),
    )


def test_most_sold_goods_by_annual_sum_skips_undisclosed_goods(trade):
    most_sold = collect_sorted_rows(
        exports.most_sold_goods(exports.annual_export_sums(trade))
    )
    assert {("US", 2020, "2", 30), ("NA", 2021, "44", 50)} <= set(most_sold)


def test_max_amounts_preserve_decimal_precision(trade_of, goods):
    max_amount = Decimal("9999999999999999.99")
    trade_df = trade_of(
        [
            make_export_row(period, country, max_amount)
            for period in (202003, 202006)
            for country in ("CN", "AU")
        ]
        * 30
    )
    trend_df = partners.partner_trend(trade_df, ("CN", "AU"), fanout=True)
    assert collect_sorted_rows(trend_df, "total_a", "diff_a") == [(max_amount * 900, 0)]
    assert set(
        collect_sorted_rows(
            exports.top_export_deviation(trade_df, goods), "mean_value", "deviation"
        )
    ) == {(max_amount, 0)}


def test_format_measures_rounds_half_to_even(spark):
    expected = {
        "1234.50": "1,234",
        "1235.50": "1,236",
        "-0.40": "-0",
        "-1000000.51": "-1,000,001",
    }
    amounts_df = frame_of(
        spark, [(text, text) for text in expected], "text string, amount decimal(28,2)"
    )
    assert (
        dict(collect_sorted_rows(presentation.format_measures(amounts_df, ["amount"])))
        == expected
    )


@pytest.fixture
def example_dir(tmp_path):
    fact_rows = [
        *EXAMPLE_FACTS,
        make_export_row(202003, "AA", None),
        make_export_row(202003, "AB", 35),
    ]
    return write_dataset(
        tmp_path, {"trade_facts": fact_rows, "goods_classes": EXAMPLE_GOODS}
    )


def test_sort_queries_return_rows_in_order(spark, example_dir):
    countries_by_total_desc = [
        row.country_code for row in steps.sort_descending(spark, example_dir).collect()
    ]
    assert countries_by_total_desc == ["CN", "AU", "US", "NA", "AB", "JP", "TO", "AA"]
    period_rows = steps.sort_ascending(spark, example_dir).collect()
    assert [
        f"{row.country_code}{row.time_ref.month if row.time_ref else ''}"
        for row in period_rows
    ] == ("AA3 AB3 AU3 AU6 AU12 CN3 CN6 CN9 CN12 JP JP3 NA3 TO3 US3".split())


def test_join_back_group_max_preserves_duplicates(spark, example_dir):
    result_df = steps.join_back_group_max(spark, example_dir).where(
        "country_code IN ('NA', 'US')"
    )
    assert collect_sorted_rows(result_df, "country_code", "code", "value") == [
        ("NA", "44", 25),
        ("NA", "44", 25),
        ("US", "00", 70),
    ]


@pytest.mark.parametrize("name", ["top_export_deviation"])
def test_extra_fact_column_propagates_to_output_table(spark, example_dir, name):
    facts_table = pq.read_table(f"{example_dir}/trade_facts.parquet")
    pq.write_table(
        facts_table.append_column("mode", [["sea"] * len(facts_table)]),
        f"{example_dir}/trade_facts.parquet",
    )
    all_queries()[name].run(spark, example_dir, f"{example_dir}/output")
    assert set(
        collect_sorted_rows(spark.read.parquet(f"{example_dir}/output"), "mode")
    ) == {("sea",)}


def test_load_trade_raises_on_missing_required_column(spark, facts_of, tmp_path):
    facts_of([]).drop("value").write.parquet(str(tmp_path / "trade_facts.parquet"))
    with pytest.raises(ValueError, match="value"):
        load_trade(spark, str(tmp_path))
