"""Tests for the full refresh, the staging jobs and the CLI that runs them."""

import shutil
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.datasets import EXAMPLE_FACTS, EXAMPLE_GOODS, HEADER
from tests.support import (
    assert_same_rows,
    make_export_row,
    frame_of,
    count_materialised_rows,
    collect_sorted_rows,
    collect_task_metrics,
)
from tradeloom import cli, schemas
from tradeloom.operators.cleaning import clean_trade
from tradeloom.operators.partners import partner_trend, period_totals
from tradeloom.plans import refresh, staging
from tradeloom.plans.reports import (
    FACTS_TABLE,
    GOODS_TABLE,
    PUBLISHED_TABLES,
    TrendChoice,
    cleaned_classifications,
)
from tradeloom.sources.csv import write_csv
from tradeloom.sources.tables import InputTableReader
from tradeloom.streaming.reports import PartnerTotalsJob, TopExportJob
from tradeloom.workspace import run_concurrently

EXAMPLE_TOTALS = [
    ("cleaned_data", 19, 1130),
    ("cleaned_goods", 6, None),
    ("cleaned_countries", 1, None),
    ("cleaned_services", 1, None),
    ("task1", 2, 650),
    ("task2", 5, -62.5),
]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    tables = {
        "facts": frame_of(spark, EXAMPLE_FACTS, schemas.FACTS),
        "goods": frame_of(spark, EXAMPLE_GOODS, schemas.GOODS_CLASSES).repartition(3),
        "countries": frame_of(spark, [("NA", "NA")], schemas.COUNTRY_CLASSES),
        "services": frame_of(spark, [("S12", "Services")], schemas.SERVICE_CLASSES),
    }
    for name, df in tables.items():
        write_csv(df, str(input_dir / name))
    return refresh.CsvInputs(**{name: str(input_dir / name) for name in tables})


def parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.snappy.parquet"))


def test_incomplete_run_is_not_visible_to_readers(spark, inputs, tmp_path):
    destination = refresh.AtomicDestination(spark, str(tmp_path))
    refresh.stage(spark, inputs, destination)
    with pytest.raises(RuntimeError, match="task1"):
        destination.publish()
    assert refresh.read_published_tables(spark, str(tmp_path)) == {}


def test_stale_run_does_not_overwrite_newer_run(spark, tmp_path):
    first_run, stale_run, latest_run = runs = [
        refresh.AtomicDestination(spark, str(tmp_path)) for _ in range(3)
    ]
    for run_index, run in enumerate(runs):
        for name in PUBLISHED_TABLES:
            run.write(name, spark.range(run_index, run_index + 1, numPartitions=1))
    assert first_run.publish()
    first_snapshot = refresh.read_published_tables(spark, str(tmp_path))
    assert latest_run.publish() and not stale_run.publish()
    assert [
        collect_sorted_rows(df)
        for df in refresh.read_published_tables(spark, str(tmp_path)).values()
    ] == [[(2,)]] * 6
    assert [collect_sorted_rows(df) for df in first_snapshot.values()] == [[(0,)]] * 6


def test_building_both_reports_scans_staged_facts_twice(
    spark, facts_of, inputs, tmp_path
):
    write_csv(
        facts_of([make_export_row(202003, "CN", n) for n in range(1000)]),
        str(tmp_path / "facts"),
    )
    custom_inputs = replace(inputs, facts=str(tmp_path / "facts"))
    output = str(tmp_path / "output")
    scan_counts = []
    refresh.stage(spark, custom_inputs, refresh.FolderDestination(output))
    # The first run builds both reports, the second skips both, and the third rebuilds only the trend.
    for run_index, trend in enumerate(
        [TrendChoice(), TrendChoice(), TrendChoice(("CN", "AU"))]
    ):
        run_refresh = partial(
            refresh.refresh, spark, custom_inputs, output, trend, only_changed=True
        )
        scan_counts.append(
            sum(
                collect_task_metrics(
                    spark, run_refresh, tmp_path / f"log{run_index}", "Records Read"
                )
            )
            // 1000
        )
    assert scan_counts == [2, 0, 1]


def test_each_classification_is_staged_unchanged_as_one_file(
    spark, awkward_dir, tmp_path
):
    reader = InputTableReader(spark, awkward_dir)
    tables = {
        str(tmp_path / name): getattr(reader, name)()
        for name in ("goods", "countries", "services")
    }
    for path, df in tables.items():
        write_csv(df.repartition(2), path, "\r\n")
    for _ in range(2):
        staged_tables = staging.stage_classifications(spark, *tables, str(tmp_path))
    for name, expected_df in cleaned_classifications(*tables.values()).items():
        assert_same_rows(staged_tables[name], expected_df)
        assert len(parquet_files(tmp_path / name)) == 1


def test_reload_year_overwrites_only_target_partition(facts_of, tmp_path):
    path = str(tmp_path)
    staging.stage_by_year(
        facts_of(
            [
                make_export_row(201903, "CN", 1),
                make_export_row(202003, "CN", 2),
                make_export_row(202002, "CN", 3),
            ]
        ),
        path,
    )
    other_partition_files = parquet_files(tmp_path) - parquet_files(
        tmp_path / "year=2020"
    )
    corrected_df = facts_of(
        [
            make_export_row(201903, "CN", 10),
            make_export_row(20200315, "CN", 20),
            make_export_row(202002, "CN", 30),
        ]
    )
    assert collect_sorted_rows(
        staging.reload_year(corrected_df, path, 2020), "year", "value"
    ) == [(2019, 1), (2020, 20), (None, 3)]
    assert collect_sorted_rows(
        staging.reload_year(facts_of([]), path, 2020), "year", "value"
    ) == [(2019, 1), (None, 3)]
    assert len(other_partition_files) == 2 and other_partition_files <= parquet_files(
        tmp_path
    )
    (tmp_path / "year=2019" / "raw.csv").touch()
    with pytest.raises(FileExistsError, match="raw.csv"):
        staging.reload_year(corrected_df, path, 2019)


def test_stage_by_year_and_reload_year_do_not_buffer_rows(spark, facts_of, tmp_path):
    facts_df = facts_of(
        [make_export_row(201903 + n % 2 * 100, "CN", n) for n in range(2000)]
    )
    path = str(tmp_path / "staged")
    for action in (
        partial(staging.stage_by_year, facts_df, path),
        partial(staging.reload_year, facts_df, path, 2020),
    ):
        assert (
            max(
                collect_task_metrics(
                    spark,
                    action,
                    tmp_path / action.func.__name__,
                    "Peak Execution Memory",
                )
            )
            == 0
        )
        assert_same_rows(spark.read.parquet(path).drop("year"), clean_trade(facts_df))


def test_stage_by_year_handles_more_partitions_than_concurrent_writers(
    facts_of, configure, tmp_path
):
    configure("spark.sql.maxConcurrentOutputFileWriters", 2)
    facts_df = facts_of(
        [make_export_row(201503 + n % 5 * 100, "CN", n) for n in range(50)]
    )
    staged_df = staging.stage_by_year(facts_df, str(tmp_path))
    assert collect_sorted_rows(staged_df, "value", "year") == [
        (n, 2015 + n % 5) for n in range(50)
    ]


def input_options(inputs: refresh.CsvInputs) -> list[str]:
    return [
        f"--{name}={path}" for name, path in vars(inputs).items() if name != "multiline"
    ]


def test_cli_refresh_reports_and_watch_end_to_end(
    spark, facts_of, inputs, tmp_path, capsys
):
    output, inbox, home = (str(tmp_path / name) for name in ("output", "inbox", "home"))
    with pytest.raises(SystemExit, match="complete refresh"):
        cli.main(["reports", "--refreshed", output])
    cli.main(["refresh", *input_options(inputs), "--output", output, "--isolated"])
    cli.main(["reports", "--refreshed", output])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|1|CN|730.00|" in stdout
    assert "|2020|6|200|60|150|60|50|0|Increase|Decrease|" in stdout
    assert "|2021|TO|5.00|52.50|Dairy|-47.50|" in stdout

    cli.main(["refresh", *input_options(inputs), "--output", output, "--isolated"])
    assert "true" not in capsys.readouterr().out
    cli.main(["expired", "--store", output, "--hours", "0"])
    assert capsys.readouterr().out == ""

    facts_of(EXAMPLE_FACTS).withColumn("mode", lit("sea")).write.parquet(inbox)
    options = [
        "--inbox",
        inbox,
        "--home",
        home,
        "--refreshed",
        output,
        "--further-columns",
        "mode string",
        "--once",
    ]
    cli.main(["watch", "top-exports", *options])
    tables = refresh.read_published_tables(spark, output)
    report_df = TopExportJob(spark, home, tables[GOODS_TABLE]).report()
    assert_same_rows(report_df.where("mode = 'sea'").drop("mode"), tables["task2"])


def test_cli_refresh_applies_trend_and_multiline_options(
    spark, facts_of, trade_of, inputs, tmp_path
):
    fact_rows = [*EXAMPLE_FACTS, make_export_row(202003, "AU", 1, status="two\nlines")]
    output = str(tmp_path / "output")
    write_csv(facts_of(fact_rows), str(tmp_path / "facts"))
    options = [
        *input_options(replace(inputs, facts=tmp_path / "facts")),
        "--multiline",
        "--only-changed",
    ]
    cli.main(
        ["refresh", *options, "--output", output, "--partners", "AU", "CN", "--fanout"]
    )
    tables = refresh.read_published_tables(spark, output)
    assert_same_rows(tables[FACTS_TABLE], trade_of(fact_rows))
    assert_same_rows(
        tables["task1"], partner_trend(trade_of(fact_rows), ("AU", "CN"), fanout=True)
    )


def test_cli_watch_reads_csv_facts(spark, trade_of, inputs, tmp_path):
    cli.main(
        [
            "watch",
            "partner-totals",
            "--csv",
            "--inbox",
            inputs.facts,
            "--home",
            str(tmp_path),
            "--once",
        ]
    )
    assert_same_rows(
        PartnerTotalsJob(spark, str(tmp_path)).totals(),
        period_totals(trade_of(EXAMPLE_FACTS)),
    )


def test_ingest_stages_quarantines_or_drops_each_line_in_single_write(
    spark, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    output = tmp_path / "output"
    inbox.mkdir()
    # The malformed line is synthetic test data.
    lines = [
        HEADER,
        "202003,Exports,0401,TOT,Goods,9,F",
        "202003,Exp",
        *["202003,Exports,0401,CN,Goods,1,F"] * 1000,
    ]
    (inbox / "a.csv").write_text("\n".join(lines))
    run_ingest = partial(cli.main, ["ingest", f"--inbox={inbox}", f"--output={output}"])
    monkeypatch.setattr(type(spark.range(0)), "persist", None)
    run_ingest()
    assert 1001 <= count_materialised_rows(spark, run_ingest, tmp_path / "log") < 1020
    ingested_df = spark.read.parquet(str(output))
    assert collect_sorted_rows(
        staging.read_staged_rows(ingested_df), "line_no", "code", "value"
    ) == [(n, "04", 1) for n in range(4, 1004)]
    assert collect_sorted_rows(staging.read_quarantined_lines(ingested_df)) == [
        (f"file:{inbox}/a.csv", 3, "202003,Exp", "shape")
    ]


def test_malformed_rows_are_repaired_or_quarantined_with_raw_fields(
    spark, facts_of, inputs, tmp_path
):
    rows = [
        (202003, "exports ", code, " na", "GOODS", 1, "F")
        for code in ("401", "04.01", "040110", "0", "0501")
    ]
    rows += [
        (202003, "Imports", "s12", "NA", "services", 2, None),
        (202002, "Ímports", "S12", "XX", "Other", 3, None),
    ]
    raw_tables = replace(
        inputs.read(spark), facts=facts_of(rows).withColumn("mode", lit("sea"))
    )
    staging.stage_repaired(raw_tables, str(tmp_path))
    staged_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/outcome={outcome}")
        for outcome in ("staged", "quarantined")
    )
    assert collect_sorted_rows(
        staged_df, "account", "code", "country_code", "product_type", "mode"
    ) == [
        *[("Exports", code, "NA", "Goods", "sea") for code in ("00", "04", "04", "04")],
        ("Imports", "S12", "NA", "Services", "sea"),
    ]
    assert_same_rows(
        quarantined_df.select(
            "reason", "code", "country_code", "raw.time_ref", "raw.account"
        ),
        [
            ("code", None, "NA", 202003, "exports "),
            ("time_ref", None, None, 202002, "Ímports"),
        ],
    )


def test_cli_query_prints_and_writes_result(spark, sample_dir, tmp_path, capsys):
    cli.main(["query", "top_partners", "--data", sample_dir, "--output", str(tmp_path)])
    assert "total_text" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path)).count() == 2
