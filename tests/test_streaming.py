"""Tests that streaming jobs match their batch counterparts after every micro-batch, including replays."""

import datetime
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import substring_index

from tests.datasets import EXAMPLE_FACTS, EXAMPLE_GOODS, HEADER
from tests.support import (
    assert_same_rows,
    make_export_row,
    frame_of,
    collect_sorted_rows,
    version,
)
from tradeloom import schemas
from tradeloom.operators import exports, partners
from tradeloom.operators.cleaning import clean_goods, clean_trade
from tradeloom.streaming.inbox import arriving_facts, arriving_lines, arriving_revisions
from tradeloom.streaming.ingest import FileIngestJob
from tradeloom.streaming.job import StreamJob
from tradeloom.streaming.reports import PartnerTotalsJob, PartnerTrendJob, TopExportJob
from tradeloom.streaming.revisions import (
    DeviationAlertJob,
    ReleaseMonitorJob,
    RevisionTotalsJob,
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


@pytest.fixture
def home(tmp_path):
    return str(tmp_path / "home")


@pytest.fixture
def send_versions(spark, inbox):
    return lambda *revisions: frame_of(
        spark, revisions, schemas.REVISIONS
    ).write.parquet(inbox, mode="append")


def crash_and_resume(job: StreamJob, source) -> None:
    """Fail the job after it writes a micro-batch but before Spark commits the checkpoint, then restart it."""
    original_process = job.process

    def process_and_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(job, "process", process_and_fail)
        job.catch_up(source)
    job.catch_up(source)


def test_totals_and_trend_update_for_late_data_and_new_top_partners(
    spark, facts_of, trade_of, inbox, home
):
    new_top_partner_rows = [
        make_export_row(period, "NA", value)
        for period, value in [(202003, 1), (202009, 2), (None, 5000)]
    ]
    all_rows = []
    for rows, top_partners in [
        (EXAMPLE_FACTS, ("CN", "AU")),
        ([*new_top_partner_rows, make_export_row(202003, "CN", None)], ("NA", "CN")),
    ]:
        all_rows += rows
        facts_of(rows).write.parquet(inbox, mode="append")
        job = PartnerTrendJob(spark, home)
        crash_and_resume(job, arriving_facts(spark, inbox))
        assert_same_rows(job.totals(), partners.period_totals(trade_of(all_rows)))
        assert collect_sorted_rows(job.report()) == [
            (*row, *top_partners)
            for row in collect_sorted_rows(partners.partner_trend(trade_of(all_rows)))
        ]


@pytest.mark.parametrize(("state_partitions", "expected"), [(None, 11), (3, 3)])
def test_processing_time_trigger_and_restart_without_new_input(
    spark, configure, facts_of, trade_of, inbox, home, state_partitions, expected
):
    configure("spark.sql.shuffle.partitions", 11)
    facts_of(EXAMPLE_FACTS).repartition(3).write.parquet(inbox, mode="append")
    job = PartnerTotalsJob(spark, home, state_partitions)
    query = job.start(
        arriving_facts(spark, inbox, files_per_batch=1), every="100 milliseconds"
    )
    query.processAllAvailable()
    query.stop()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == expected
    assert spark.conf.get("spark.sql.shuffle.partitions") == "11"
    job.catch_up(arriving_facts(spark, inbox))
    assert job.store.latest().version == 3
    assert_same_rows(job.totals(), partners.period_totals(trade_of(EXAMPLE_FACTS)))


def test_top_exports_update_for_ties_new_maxima_and_changed_means(
    spark, facts_of, trade_of, inbox, home
):
    goods_df = clean_goods(frame_of(spark, EXAMPLE_GOODS, schemas.GOODS_CLASSES))
    duplicate_and_tied_rows = [
        make_export_row(202006, "CN", 200, "402"),
        make_export_row(202009, "CN", 200, "201"),
        make_export_row(202006, "US", 60, "201"),
    ]
    all_rows = []
    for rows in (
        EXAMPLE_FACTS,
        duplicate_and_tied_rows,
        [make_export_row(202003, "AU", 41, "00")],
    ):
        all_rows += rows
        facts_of(rows).write.parquet(inbox, mode="append")
        job = TopExportJob(spark, home, goods_df)
        crash_and_resume(job, arriving_facts(spark, inbox))
        assert_same_rows(
            job.report(), exports.top_export_deviation(trade_of(all_rows), goods_df)
        )
    assert collect_sorted_rows(
        job.report().where("year = 2020"), "country_code", "code"
    ) == [("CN", "2"), ("CN", "4")]


def test_files_are_ingested_exactly_once_regardless_of_modification_time(
    spark, tmp_path, inbox, home
):
    job = FileIngestJob(spark, home)
    # The malformed lines are synthetic test data.
    files = {
        "new.csv": "202003,Exports,0401,CN,Goods,1.50,F\r\n\n202003,Exp\n",
        "old.csv": "2020,,,NA,,,\n,,,TOT,,,\n",
    }
    for name, body in files.items():
        (tmp_path / "inbox" / name).write_bytes(f"\ufeff{HEADER}\n{body}".encode())
        if name == "old.csv":
            os.utime(tmp_path / "inbox" / name, (10**9, 10**9))
        crash_and_resume(job, arriving_lines(spark, inbox))
    summary_df = job.load_summary().withColumn(
        "file_path", substring_index("file_path", "/", -1)
    )
    assert collect_sorted_rows(summary_df) == [
        ("new.csv", 1, 2, 1.5),
        ("old.csv", 1, 0, 0),
    ]
    assert collect_sorted_rows(job.quarantine().drop("file_path")) == [
        (3, "", "shape"),
        (4, "202003,Exp", "shape"),
    ]


def test_file_backlog_is_fully_ingested_in_bounded_batches(
    spark, monkeypatch, tmp_path, inbox, home
):
    monkeypatch.setattr(
        "tradeloom.streaming.inbox.DELIVERIES_PER_BATCH", 2, raising=False
    )
    for n in range(5):
        (tmp_path / "inbox" / f"{n}.csv").write_text(
            f"{HEADER}\n202003,Exports,0401,CN,Goods,{n},F\n"
        )
    job = FileIngestJob(spark, home)
    job.catch_up(arriving_lines(spark, inbox))
    assert collect_sorted_rows(job.staged(), "value") == [(n,) for n in range(5)]
    assert len(list((tmp_path / "home").rglob("batch_id=*"))) == 3


def test_revision_totals_are_null_for_all_null_groups_and_omit_empty_groups(
    spark, send_versions, inbox, home
):
    job = RevisionTotalsJob(spark, home)
    send_versions(version(1, 1, "2020-01-01", make_export_row(None, "CN", 5)))
    send_versions(version(2, 2, "2020-01-01", make_export_row(None, "AU", 7)))
    job.catch_up(arriving_revisions(spark, inbox))
    send_versions(
        version(3, 1, "2020-02-01"),
        version(4, 2, "2020-02-01", make_export_row(None, "CN", None)),
    )
    job.catch_up(arriving_revisions(spark, inbox))
    assert collect_sorted_rows(job.totals()) == [("CN", None, 1, None)]


def test_hourly_release_counts_deduplicate_revisions_and_ignore_session_time_zone(
    spark, configure, send_versions, inbox, home
):
    # 02:00 on 8 March 2020 falls in this time zone's daylight saving gap.
    configure("spark.sql.session.timeZone", "America/New_York")
    fact = make_export_row(201912, "CN", 1)
    job = ReleaseMonitorJob(spark, home)
    on_time = version(1, 1, "2020-03-08 02:00:00", fact, "2020-03-09 02:00:00")
    late = version(2, 1, "2020-03-08 02:59:59", None, "2020-03-09 02:59:59.000001")
    early = version(3, 2, "2020-03-08 03:00:00", fact, "2020-03-08 02:59:59.5")
    for batch in ([on_time, on_time], [early], [late, on_time]):
        send_versions(*batch)
        crash_and_resume(job, arriving_revisions(spark, inbox))
    assert collect_sorted_rows(job.hours()) == [
        (datetime.datetime(2020, 3, 8, 2), 2, 1, 1, 86_400),
        (datetime.datetime(2020, 3, 8, 3), 1, 0, 0, -1),
    ]


def test_spike_alert_is_emitted_once_and_never_retracted(
    spark, trade_of, send_versions, inbox, home
):
    means_df = exports.code_means(
        trade_of(
            [
                make_export_row(202003, "CN", 2),
                make_export_row(202003, "CN", -2, "0201"),
            ]
        )
    )
    job = DeviationAlertJob(spark, home, means_df)
    spike = version(1, 1, "2020-01-01", make_export_row(None, "AU", 20))
    non_alerting_rows = [
        make_export_row(202003, "AU", "19.99"),
        make_export_row(202003, "TOT", 99),
        make_export_row(202003, "AU", 99, "0201"),
    ]
    later_revisions = [
        version(n, 1, "2020-02-01", fact)
        for n, fact in enumerate([*non_alerting_rows, None], 2)
    ]
    for batch in ([spike, spike], [spike, *later_revisions]):
        send_versions(*batch)
        crash_and_resume(job, arriving_revisions(spark, inbox))
    assert collect_sorted_rows(job.alerts()) == [(1, 1, "AU", "04", 20, 2, 18)]


def test_restarted_alert_job_reuses_original_baseline_means(
    spark, trade_of, send_versions, inbox, home
):
    DeviationAlertJob(
        spark, home, exports.code_means(trade_of([make_export_row(202003, "CN", 2)]))
    )
    restarted_job = DeviationAlertJob(
        spark, home, exports.code_means(trade_of([make_export_row(202003, "CN", 1000)]))
    )
    send_versions(version(1, 1, "2020-01-01", make_export_row(202003, "AU", 20)))
    restarted_job.catch_up(arriving_revisions(spark, inbox))
    assert collect_sorted_rows(restarted_job.alerts(), "revision_id", "mean_value") == [
        (1, 2)
    ]


def test_job_fails_when_store_is_ahead_of_stream(spark, send_versions, inbox, home):
    job = ReleaseMonitorJob(spark, home)
    job.store.commit(job.store.latest(), {}, position=5)
    send_versions(version(1, 1, "2020-01-01"))
    with pytest.raises(StreamingQueryException, match="ahead of the stream"):
        job.catch_up(arriving_revisions(spark, inbox))
