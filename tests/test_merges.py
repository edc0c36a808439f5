"""Test that merging revisions and redeliveries gives the same result regardless of batching."""

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from tests.datasets import HEADER
from tests.support import (
    assert_same_rows,
    make_export_row,
    frame_of,
    count_materialised_rows,
    collect_sorted_rows,
    run_duckdb_sql,
    version,
)
from tradeloom import schemas
from tradeloom.operators.joins import BROADCAST_BYTES_SETTING
from tradeloom.plans import redeliveries
from tradeloom.plans.revisions import (
    MOST_SOLD_REPORT,
    RECENT_TABLE,
    BASE_TABLE,
    merge_revisions,
    publish_most_sold,
    revise_most_sold,
    read_current_records,
)
from tradeloom.queries.revisions import RECORDS_CTE
from tradeloom.sources.store import TableStore
from tradeloom.sources.tables import InputTableReader


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


@pytest.fixture
def feed_of(spark):
    return lambda *versions: frame_of(spark, versions, schemas.REVISIONS)


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_merge_revisions_is_order_independent_and_idempotent(
    spark, configure, awkward_dir, store, broadcast_bytes
):
    configure(BROADCAST_BYTES_SETTING, broadcast_bytes)
    revisions_df = InputTableReader(spark, awkward_dir).revisions()
    for years in ([2021], [2022], [2018, 2019], [2021]):
        merge_revisions(store, revisions_df.where(year("received_at").isin(years)))
    assert_same_rows(
        read_current_records(store),
        run_duckdb_sql(awkward_dir, f"WITH {RECORDS_CTE} FROM records").fetchall(),
    )


def test_only_newer_version_restores_deleted_record(store, feed_of):
    merge_revisions(store, feed_of(version(1, 7, "2020-02-01")))
    merge_revisions(
        store, feed_of(version(2, 7, "2020-01-01", make_export_row(201912, "CN", 1)))
    )
    assert collect_sorted_rows(read_current_records(store)) == []
    merge_revisions(
        store, feed_of(version(3, 7, "2020-02-01", make_export_row(201912, "CN", None)))
    )
    assert collect_sorted_rows(
        read_current_records(store), "record_id", "revision_id", "value"
    ) == [(7, 3, None)]


def test_merge_cost_scales_with_batch_size(spark, configure, store, feed_of, tmp_path):
    def make_batch(month, record_ids):
        return feed_of(
            *[
                version(
                    month * 10**6 + n,
                    n,
                    f"2020-0{month}-01",
                    make_export_row(201912, "CN", n),
                )
                for n in record_ids
            ]
        )

    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    merge_revisions(store, make_batch(2, range(30_000)))
    base_table = store.latest().tables[BASE_TABLE]
    updated_ids = range(0, 30_000, 150)
    assert len(store.read(base_table).inputFiles()) == 8

    assert (
        count_materialised_rows(
            spark,
            lambda: merge_revisions(store, make_batch(3, updated_ids)),
            tmp_path / "log",
        )
        < 3000
    )
    merged_tables = store.latest().tables
    assert (
        merged_tables[BASE_TABLE] == base_table
        and store.read(RECENT_TABLE).count() == 200
    )
    for replayed_or_stale_month in (3, 1):
        merge_revisions(store, make_batch(replayed_or_stale_month, updated_ids))
        assert store.latest().tables == merged_tables

    merge_revisions(store, make_batch(4, range(20_000)))
    assert store.read(RECENT_TABLE).isEmpty()
    monthly_counts_df = (
        read_current_records(store).groupBy(F.month("released_at")).count()
    )
    assert collect_sorted_rows(monthly_counts_df) == [(2, 9934), (3, 66), (4, 20_000)]


def test_revise_most_sold_merges_changes_into_report(store, facts_of, feed_of):
    publish_most_sold(
        store,
        facts_of(
            [make_export_row(202003, partner, 10) for partner in ("AU", "CN", "NA")]
        ),
    )
    new_revisions = [
        version(1, 1, "2021-01-01", make_export_row(202003, "CN", 11, "201")),
        version(2, 2, "2021-01-01", make_export_row(202003, "AU", 1)),
    ]
    assert_same_rows(
        revise_most_sold(store, feed_of(*new_revisions)).drop("year"),
        [
            ("AU", "04", "update", 10, 11),
            ("CN", "04", "delete", 10, None),
            ("CN", "2", "insert", None, 11),
        ],
    )
    assert collect_sorted_rows(store.read(MOST_SOLD_REPORT).drop("year")) == [
        ("AU", "04", 11),
        ("CN", "2", 11),
        ("NA", "04", 10),
    ]
    assert revise_most_sold(store, feed_of(*new_revisions)).isEmpty()
    revise_most_sold(store, feed_of(*new_revisions, version(3, 1, "2021-02-01")))
    assert ("CN", 2020, "04", 10) in collect_sorted_rows(store.read(MOST_SOLD_REPORT))


@pytest.mark.parametrize(
    "order", [[[1, 4], [2], [3, 5, 6], [2]], [[3, 5], [1, 2, 4, 6], [3, 5]]]
)
def test_latest_delivery_replaces_all_rows_for_its_file_name(spark, store, order):
    names_and_days = {
        1: ("a", 1),
        2: ("a", 2),
        3: ("a", 2),
        4: ("b", 1),
        5: ("b", 2),
        6: ("c", 1),
    }
    values_by_file = {
        1: [1, 1],
        2: [2],
        3: [3, 3, "n/a"],
        4: [4],
        5: [],
        6: [6],
        99: [99],
    }
    delivery_rows = [
        (file_id, name, f"2020-01-0{day}")
        for file_id, (name, day) in names_and_days.items()
    ]
    deliveries_df = frame_of(spark, delivery_rows, schemas.DELIVERIES)
    lines_by_file = {
        file_id: [
            HEADER,
            *[
                f"202003,Exports,0401,CN,Goods,{value},F"
                for value in values_by_file[file_id]
            ],
        ]
        for file_id in values_by_file
    }
    lines_df = frame_of(
        spark,
        [
            (file_id, *line)
            for file_id in lines_by_file
            for line in enumerate(lines_by_file[file_id], 1)
        ],
        schemas.DELIVERY_LINES,
    )
    for batch in order:
        redeliveries.load_deliveries(
            store, deliveries_df.where(col("file_id").isin(batch)), lines_df
        )
    assert collect_sorted_rows(redeliveries.delivery_status(store)) == [
        ("a", 3, 3, 2, 6),
        ("b", 5, 2, 0, 0),
        ("c", 6, 1, 1, 6),
    ]
    assert collect_sorted_rows(
        redeliveries.read_staged_rows(store), "file_id", "line_no"
    ) == [(3, 2), (3, 3), (6, 2)]


def test_staged_files_are_compacted_only_when_most_rows_are_superseded(spark, store):
    def load_delivery(file_id, name):
        lines = [
            (file_id, line_no, "202003,Exports,0401,CN,Goods,1,F")
            for line_no in range(1, 12)
        ]
        deliveries_df = frame_of(
            spark, [(file_id, name, "2020-01-01")], schemas.DELIVERIES
        )
        redeliveries.load_deliveries(
            store, deliveries_df, frame_of(spark, lines, schemas.DELIVERY_LINES)
        )
        return set(store.read(redeliveries.STAGED_TABLE).inputFiles())

    assert (
        load_delivery(1, "a")
        < load_delivery(2, "b")
        < load_delivery(3, "a")
        < load_delivery(4, "a")
        == load_delivery(4, "a")
    )
    load_delivery(5, "a")
    assert collect_sorted_rows(
        store.read(redeliveries.STAGED_TABLE).groupBy("file_id").count()
    ) == [(2, 10), (5, 10)]
