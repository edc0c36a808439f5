"""Tests for versioned tables, batch logs and the shared workspace."""

from datetime import timedelta
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import collect_sorted_rows
from tradeloom import workspace
from tradeloom.sources.csv import write_csv
from tradeloom.sources.parquet import BatchLog, write_parquet
from tradeloom.sources.store import (
    PARTS_BETWEEN_COMPACTIONS,
    CommitConflict,
    StoredTable,
    TableStore,
)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "with space"))


def test_writes_are_visible_only_after_commit_and_snapshots_are_immutable(spark, store):
    initial_table = store.write(spark.range(2))
    with pytest.raises(KeyError):
        store.read("numbers")
    base_snapshot = store.commit(
        store.latest(), {"numbers": initial_table, "other": initial_table}
    )
    store.commit(
        base_snapshot, {"numbers": store.append(initial_table, spark.range(5, 6))}
    )
    assert collect_sorted_rows(store.read("numbers")) == [(0,), (1,), (5,)]
    assert (
        collect_sorted_rows(store.read("other"))
        == collect_sorted_rows(store.read(store.snapshot(1).tables["numbers"]))
        == [(0,), (1,)]
    )


def test_latest_returns_current_version_after_each_commit(store):
    for version in range(20):
        assert (store.latest().version, store.latest().position) == (
            version,
            version - 1,
        )
        store.commit(store.latest(), {}, position=version)


def test_exactly_one_concurrent_commit_succeeds(spark, store):
    def try_commit(base_snapshot, position):
        try:
            return store.commit(base_snapshot, {}, position).position
        except CommitConflict:
            return None

    for _ in range(5):
        results = workspace.run_concurrently(
            spark, {str(n): partial(try_commit, store.latest(), n) for n in range(8)}
        )
        assert [position for position in results.values() if position is not None] == [
            store.latest().position
        ]


def test_append_compacts_small_files(spark, store):
    table = StoredTable(spark.range(0).schema)
    n_appends = PARTS_BETWEEN_COMPACTIONS + 2
    for n in range(n_appends):
        table = store.append(table, spark.range(n, n + 1, numPartitions=1))
    assert collect_sorted_rows(store.read(table)) == [(n,) for n in range(n_appends)]
    assert len(store.read(table).inputFiles()) == 3


def test_only_superseded_and_orphaned_folders_expire(spark, store):
    superseded, orphaned, current = (store.write(spark.range(1)) for _ in range(3))
    for table in (superseded, current):
        store.commit(store.latest(), {"numbers": table})
    assert store.expired_folders(timedelta(hours=1)) == []
    expired = [Path(folder) for folder in store.expired_folders(timedelta(0))]
    assert {folder.name for folder in expired} == {*superseded.parts, *orphaned.parts}
    assert all(folder.exists() for folder in expired)


def test_write_parquet_refuses_to_overwrite_non_parquet_data(spark, tmp_path):
    (tmp_path / "facts.csv").write_text("time_ref\n")
    for invalid_path in (tmp_path, tmp_path / "facts.csv"):
        with pytest.raises(FileExistsError, match="facts.csv"):
            write_parquet(spark.range(1), str(invalid_path))
    assert (tmp_path / "facts.csv").read_text() == "time_ref\n"


@pytest.mark.parametrize(
    "name",
    ["year=2020/x.csv", "_notes.txt", ".git/config", "other-table/part-0.parquet"],
)
def test_overwrite_detects_unexpected_file_at_any_depth_among_many_part_files(
    spark, tmp_path, name
):
    for relative_path in [*[f"part-{n}.parquet" for n in range(300)], name]:
        (tmp_path / relative_path).parent.mkdir(exist_ok=True)
        (tmp_path / relative_path).touch()
    with pytest.raises(FileExistsError, match=name):
        write_parquet(spark.range(1), str(tmp_path))
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))


def test_write_parquet_overwrites_temporary_files_from_interrupted_write(
    spark, tmp_path
):
    (tmp_path / "_temporary/0/task_1/year=2020").mkdir(parents=True)
    (tmp_path / "_temporary/0/task_1/year=2020/part-0.snappy.parquet").touch()
    assert collect_sorted_rows(write_parquet(spark.range(1), str(tmp_path))) == [(0,)]


def test_batch_log_write_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), spark.range(0).schema)
    assert collect_sorted_rows(log.read()) == []
    for batch_id in (0, 1, 1):
        log.write(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted_rows(log.read()) == [(0,), (1,)]


def test_unique_paths_use_configured_checkpoint_dir():
    mock_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:/shared/application"
    )
    mock_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:/shared/"}, sparkContext=mock_context
    )
    assert workspace.generate_unique_path(mock_spark, "trial").startswith(
        "hdfs:/shared/trial-"
    )
    assert workspace.generate_unique_path(
        mock_spark, "trial"
    ) != workspace.generate_unique_path(mock_spark, "trial")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_spark)
