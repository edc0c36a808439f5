"""Tests for quality checks, classifications and yearly summaries against hand-computed results."""

import datetime

import pytest
from pyspark.sql.functions import create_map, explode, lit

from tests.datasets import EXAMPLE_FACTS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_export_row,
    frame_of,
    collect_sorted_rows,
    collect_task_metrics,
    version,
)
from tradeloom import schemas
from tradeloom.operators import (
    classifications,
    drift,
    exports,
    presentation,
    quality,
    summaries,
)
from tradeloom.operators.cleaning import clean_goods
from tradeloom.queries.catalog import all_queries


def service(code, value, account="Exports") -> tuple:
    return (202003, account, code, "CN", "Services", value, "F")


@pytest.fixture
def goods(spark):
    rows = [
        (4, "dairy", 401, "Milk"),
        (4, "Dairy", 401, "Cream"),
        (4, None, 402, None),
        (4, None, 403, None),
    ]
    return clean_goods(
        frame_of(spark, [*rows, (5, None, 501, None)], schemas.GOODS_CLASSES)
    )


@pytest.fixture
def countries(spark):
    return frame_of(spark, [("CN", "First")], schemas.COUNTRY_CLASSES)


@pytest.fixture
def services(spark):
    return frame_of(
        spark,
        [("S1", "All"), ("S101", "Freight"), ("S1021", "Tours")],
        schemas.SERVICE_CLASSES,
    )


def test_cleaning_audit_accounts_for_all_dropped_rows(facts_of, trade_of):
    n_rows = dict(
        collect_sorted_rows(
            quality.cleaning_audit(facts_of(EXAMPLE_FACTS)), "check_name", "n_rows"
        )
    )
    assert (
        n_rows["all_rows"] - n_rows["null_country"] - n_rows["total_label"]
        == trade_of(EXAMPLE_FACTS).count()
    )
    assert (n_rows["undated"], n_rows["null_value"], n_rows["negative_value"]) == (
        1,
        1,
        0,
    )


def test_distinguishes_raw_duplicates_from_duplicates_created_by_cleaning(facts_of):
    rows = [
        *[make_export_row(202003, "AU", 1)] * 2,
        *[make_export_row(202003, "CN", 1)] * 2,
        make_export_row(20200315, "CN", 1, "0402"),
    ]
    assert collect_sorted_rows(
        quality.distinct_rows(facts_of(rows)), "country_code", "n_copies", "n_raw_forms"
    ) == [
        ("AU", 2, 1),
        ("CN", 3, 2),
    ]


@pytest.mark.parametrize("n_values", [2000, 8000])
def test_deduplication_bounds_rows_per_task_as_table_grows(
    spark, facts_of, configure, tmp_path, n_values
):
    configure("spark.tradeloom.distinct.rowsPerTask", 1000)
    rows = [
        make_export_row(202003, "CN", n, code)
        for n in range(n_values)
        for code in ("0401", "0401", "0402")
    ]
    duplicates = [make_export_row(None, "AU", None, None)] * 5000
    facts_of(
        [*rows, *duplicates, make_export_row(202002, "AU", None, None)]
    ).repartition(25).write.parquet(str(tmp_path / "facts"))
    configure("spark.sql.files.maxPartitionBytes", "1m")
    distinct_df = quality.distinct_rows(spark.read.parquet(str(tmp_path / "facts")))
    actual_rows = []

    def collect_results():
        actual_rows.extend(
            collect_sorted_rows(distinct_df, "value", "n_copies", "n_raw_forms")
        )

    assert (
        max(
            collect_task_metrics(
                spark, collect_results, tmp_path / "log", "Total Records Read"
            )
        )
        < 2000
    )
    assert actual_rows == [*[(n, 3, 2) for n in range(n_values)], (None, 5001, 2)]


@pytest.mark.parametrize("n_copies", [0, 3000])
def test_only_heavily_duplicated_rows_are_shuffled_twice(
    spark, facts_of, configure, tmp_path, n_copies
):
    configure(quality.ROWS_PER_TASK_SETTING, 1000)
    rows = [
        make_export_row(202003, "CN", n, code)
        for n in range(2000)
        for code in ("0401", "0402")
    ]
    duplicates = [make_export_row(None, "AU", None, None)] * n_copies
    facts_of([*rows, *duplicates]).repartition(4).write.parquet(str(tmp_path / "facts"))
    distinct_df = quality.distinct_rows(spark.read.parquet(str(tmp_path / "facts")))
    n_shuffled = sum(
        collect_task_metrics(
            spark, distinct_df.collect, tmp_path / "log", "Shuffle Records Written"
        )
    )
    assert len(rows) + n_copies <= n_shuffled < len(rows) + n_copies + 50


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("rows_per_task", [20, 500])
def test_partitioning_preserves_counts_for_nulls_duplicates_and_edge_cases(
    spark, request, configure, folder, rows_per_task
):
    configure(quality.ROWS_PER_TASK_SETTING, rows_per_task)
    data_dir = request.getfixturevalue(folder)
    query = all_queries()["distinct_rows"]
    assert_matches_sql(query.run(spark, data_dir), data_dir, query.sql)


def test_deduplication_key_includes_extra_columns_of_any_type(facts_of, configure):
    configure(quality.ROWS_PER_TASK_SETTING, 4)
    rows = [
        *[make_export_row(202003, "CN", 1)] * 5,
        make_export_row(20200315, "CN", 1, "0402"),
        make_export_row(202003, "AU", 1),
    ]
    extra_columns = {
        "port.name": explode(lit(["north", "south"])),
        "tags": create_map(lit("mode"), lit("sea")),
    }
    distinct_df = quality.distinct_rows(facts_of(rows).withColumns(extra_columns))
    assert collect_sorted_rows(
        distinct_df, "country_code", "`port.name`", "n_copies", "n_raw_forms"
    ) == [
        ("AU", "north", 1, 1),
        ("AU", "south", 1, 1),
        ("CN", "north", 6, 2),
        ("CN", "south", 6, 2),
    ]


def test_total_without_partner_rows_has_100_percent_gap(facts_of):
    rows = [
        make_export_row(202003, "TOT", 10),
        make_export_row(202003, "tot", 8),
        make_export_row(202003, None, 1),
        make_export_row(202006, "TOT", 5),
    ]
    assert collect_sorted_rows(
        quality.totals_reconciliation(facts_of(rows)),
        "time_ref",
        "partner_total",
        "gap_pct",
    ) == [
        (datetime.date(2020, 3, 30), 8, 20),
        (datetime.date(2020, 6, 30), 0, 100),
    ]


def test_label_joins_do_not_drop_or_duplicate_rows(
    trade_of, goods, countries, services
):
    trade_df = trade_of(
        [
            *[make_export_row(202003, "CN", 1)] * 2,
            make_export_row(202003, "XX", 1, "S1"),
            service("S1", 1),
            service("4", 1),
        ]
    )
    assert_same_rows(
        classifications.labelled_facts(trade_df, goods, countries, services).select(
            "country_label", "product_label"
        ),
        [
            ("First", "Dairy"),
            ("First", "Dairy"),
            (None, None),
            ("First", "All"),
            ("First", None),
        ],
    )


def test_unlabelled_chapter_is_not_reported_as_unmatched(
    trade_of, goods, countries, services
):
    trade_df = trade_of(
        [
            make_export_row(202003, "CN", 1, "0501"),
            make_export_row(202003, "XX", 2, "9901"),
            service(None, None),
        ]
    )
    assert_same_rows(
        classifications.find_unmatched_codes(trade_df, goods, countries, services),
        [("countries", "XX", 1, 2), ("goods", "99", 1, 2), ("services", None, 1, 0)],
    )


def test_heading_drilldown_merges_codes_with_and_without_leading_zero(facts_of, goods):
    facts_df = facts_of(
        [
            make_export_row(202003, "CN", 1, code)
            for code in ("0401", "401", "401", "0409", "04", " 401")
        ]
    )
    assert_same_rows(
        classifications.heading_drilldown(facts_df, goods),
        [(2020, 401, 4, "Cream", 3, 0.75), (2020, 409, 4, None, 1, 0.25)],
    )


def test_services_roll_up_across_skipped_levels_and_unlisted_codes(trade_of, services):
    trade_df = trade_of(
        [
            service("S1", 1),
            service("S1019", 10),
            service("S1021", 100),
            service("S", 1000),
        ]
    )
    assert_same_rows(
        classifications.service_rollup(trade_df, services).select(
            "code", "parent_code", "total", "own_total"
        ),
        [("S1", None, 111, 1), ("S101", "S1", 10, 0), ("S1021", "S1", 100, 100)],
    )


def test_tied_partners_share_rank_and_movement_is_null_after_missing_year(trade_of):
    totals = {
        (2018, "C"): 9,
        (2019, "A"): 1,
        (2019, "B"): 2,
        (2020, "A"): 2,
        (2020, "B"): 2,
        (2020, "C"): 1,
    }
    trade_df = trade_of(
        [
            make_export_row(year * 100 + 3, partner, value)
            for (year, partner), value in totals.items()
        ]
    )
    assert_same_rows(
        summaries.partner_rank_movement(trade_df)
        .where("year = 2020")
        .select("country_code", "pos", "places_gained"),
        [("A", 1, 1), ("B", 1, 0), ("C", 3, None)],
    )


def test_each_subtotal_level_counts_all_rows(trade_of):
    level_counts_df = (
        summaries.trade_subtotals(trade_of(EXAMPLE_FACTS))
        .groupBy("rolled_up")
        .sum("n_rows")
    )
    assert collect_sorted_rows(level_counts_df) == [(level, 19) for level in range(16)]


def test_two_way_trade_matches_only_within_same_chapter(trade_of):
    import_rows = [
        (202003, "Imports", code, "CN", "Goods", 20, "F")
        for code in ("401", "8703", "00")
    ]
    trade_df = trade_of([make_export_row(202003, "CN", 60), *import_rows])
    assert collect_sorted_rows(summaries.two_way_trade(trade_df)) == [
        ("CN", 2020, 100, 40, 0.4)
    ]


@pytest.mark.parametrize("code", ["040110", "40110", "04.01", "04", " 4"])
def test_two_way_trade_maps_codes_of_any_granularity_to_chapter(trade_of, code):
    trade_df = trade_of(
        [
            make_export_row(202003, "CN", 20, code),
            (202003, "Imports", "0401", "CN", "Goods", 20, "F"),
        ]
    )
    assert collect_sorted_rows(summaries.two_way_trade(trade_df)) == [
        ("CN", 2020, 40, 40, 1.0)
    ]


def test_trade_balance_splits_into_goods_and_services(spark, trade_of):
    rows = [
        make_export_row(202003, "CN", 100),
        service("S1", 7),
        service("S1", 30, "Imports"),
        service("S1", 9, "Re-exports"),
    ]
    rows += [
        (202003, "Imports", "04", "CN", None, 2, "F"),
        make_export_row(202103, "ZZ", -5),
        make_export_row(202103, "AU", None),
    ]
    countries_df = frame_of(spark, [("CN", "First")], schemas.COUNTRY_CLASSES)
    assert collect_sorted_rows(
        summaries.trade_balance(trade_of(rows), countries_df)
    ) == [
        ("CN", 2020, "First", 107, 32, 75, 100, -23),
        ("ZZ", 2021, None, -5, 0, -5, -5, 0),
    ]


def test_top_service_deviation_uses_per_account_mean(spark, trade_of):
    rows = [
        service("S1", 10),
        service("S1", 10),
        service("S2", 10),
        service("S2", 1),
        service("S1", 4, "Imports"),
    ]
    undated_row = (None, "Exports", "S1", "AU", "Services", 70, "F")
    services_df = frame_of(spark, [("S1", "Freight")], schemas.SERVICE_CLASSES)
    assert collect_sorted_rows(
        exports.top_service_deviation(trade_of([*rows, undated_row]), services_df)
    ) == [
        ("CN", "Exports", 2020, "S1", "Freight", 10, 30, -20),
        ("CN", "Imports", 2020, "S1", "Freight", 4, 4, 0),
        ("CN", "Exports", 2020, "S2", None, 10, 5.5, 4.5),
    ]


def test_profile_counts_nulls_separately_from_distinct_values(spark):
    df = frame_of(
        spark,
        [(1, "a"), (1, "A"), (None, "a "), (None, "a")],
        "number int, `odd.name` string",
    )
    expected = [(1, "number", "int", 4, 2, 1), (2, "odd.name", "string", 4, 0, 3)]
    assert collect_sorted_rows(presentation.profile_table(df)) == expected


@pytest.fixture
def feed(spark):
    """Revision feed: one record revised up twice, one withdrawn and reinstated lower, one withdrawn permanently."""
    histories = [
        [("2020-04", 10), ("2020-09", 12), ("2022-01", 15)],
        [("2020-05", 7), ("2021-05", None), ("2023-01", 4)],
        [("2021-01", 100), ("2022-06", None)],
    ]
    releases = [
        (record_id, *release)
        for record_id, history in enumerate(histories)
        for release in history
    ]
    versions = [
        version(
            n, record_id, f"{month}-01", value and make_export_row(202003, "CN", value)
        )
        for n, (record_id, month, value) in enumerate(releases)
    ]
    return frame_of(spark, versions * 2, schemas.REVISIONS)


def test_drift_is_exact_within_single_value_bucket(trade_of):
    values = {
        201903: [10**6, 10**6 + 1, 10**6 + 2, 10**6 + 9],
        202003: [10**6 + 3, 10**6 + 4],
        202103: [None, 10**6],
    }
    rows = [
        make_export_row(period, "CN", value, status=value and "F")
        for period in values
        for value in values[period]
    ]
    drift_df = drift.quarter_drift(trade_of([*rows, make_export_row(202006, "CN", 1)]))
    assert drift_df.count() == 12
    assert collect_sorted_rows(drift_df.where("distance > 0")) == [
        (2020, 1, "value", 2, 4, 0.75),
        (2021, 1, "status", 2, 2, 0.5),
        (2021, 1, "value", 2, 2, 1.0),
    ]
