"""Full refresh: read four CSV inputs, clean and stage them, and publish both reports.

:func:`refresh` overwrites six plain Parquet folders and does not support concurrent runs. :func:`refresh_isolated`
does the same work but is safe with concurrent runs and readers.

After a table is written, a manifest of its input files and settings is saved in its folder. Overwriting the table
deletes the manifest first, so any existing manifest is valid, even after an interrupted run.
"""

import json
import logging
import re
import time
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tradeloom import schemas
from tradeloom.operators.cleaning import clean_goods, clean_trade
from tradeloom.plans.reports import (
    COUNTRIES_TABLE,
    DEVIATION_REPORT,
    FACTS_TABLE,
    GOODS_TABLE,
    PUBLISHED_TABLES,
    SERVICES_TABLE,
    TREND_REPORT,
    RawTables,
    TrendChoice,
    report_builders,
)
from tradeloom.sources.csv import read_csv
from tradeloom.sources.filesystem import SOURCES_FILE, Folder
from tradeloom.sources.parquet import write_parquet
from tradeloom.sources.store import CommitConflict, TableStore
from tradeloom.workspace import run_concurrently

log = logging.getLogger(__name__)

_INPUT_SCHEMAS = {
    "facts": schemas.FACTS,
    "goods": schemas.GOODS_CLASSES,
    "countries": schemas.COUNTRY_CLASSES,
    "services": schemas.SERVICE_CLASSES,
}
# Under an input folder, Spark's readers skip files and subfolders whose names start with "_" or ".".
_HIDDEN_PATH_PATTERN = re.compile(r"(?:[^/:]+/)*[_.]")


@dataclass(frozen=True)
class CsvInputs:
    """Paths of the four CSV inputs; each is a file or a folder of files.

    Set ``multiline`` if fields in the facts may contain line breaks. It is always enabled for the classifications.
    """

    facts: str
    goods: str
    countries: str
    services: str
    multiline: bool = False

    def open(self, spark: SparkSession, name: str) -> DataFrame:
        """Read one input with its declared schema."""
        return read_csv(
            spark,
            getattr(self, name),
            _INPUT_SCHEMAS[name],
            self.multiline or name != "facts",
        )

    def read(self, spark: SparkSession) -> RawTables:
        """Read all inputs."""
        return RawTables(
            **run_concurrently(
                spark,
                {name: partial(self.open, spark, name) for name in _INPUT_SCHEMAS},
            )
        )

    def describe(self, spark: SparkSession, name: str) -> dict:
        """Return a manifest of an input's current files, with their sizes and modification times."""
        path = getattr(self, name)
        files = sorted(
            file
            for file in Folder(spark, path).files()
            if not _HIDDEN_PATH_PATTERN.match(file.name)
        )
        return {
            "path": path,
            "files": files,
            "multiline": self.multiline or name != "facts",
        }


@dataclass(frozen=True)
class RefreshResult:
    """The stored ``tables`` after a run, and the names of those that were ``rewritten``."""

    tables: dict[str, DataFrame]
    rewritten: set[str]


class Destination(Protocol):
    """Storage interface for a run's output tables."""

    def folder_of(self, name: str) -> str | None:
        """Return a table's path, or None if the table is known not to exist."""

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""


@dataclass(frozen=True)
class FolderDestination:
    """A destination with one Snappy Parquet folder per table under ``output``."""

    output: str

    def folder_of(self, name: str) -> str:
        return f"{self.output}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        return write_parquet(df, self.folder_of(name))


def stage(
    spark: SparkSession,
    inputs: CsvInputs,
    destination: Destination,
    only_changed: bool = False,
) -> RefreshResult:
    """Stage the cleaned facts and the classifications, writing each classification as a single file."""
    read_input = partial(inputs.open, spark)
    builders = {
        FACTS_TABLE: lambda: clean_trade(read_input("facts")),
        GOODS_TABLE: lambda: clean_goods(read_input("goods")).coalesce(1),
        COUNTRIES_TABLE: lambda: read_input("countries").coalesce(1),
        SERVICES_TABLE: lambda: read_input("services").coalesce(1),
    }
    manifests = {
        table: inputs.describe(spark, name)
        for table, name in zip(builders, _INPUT_SCHEMAS)
    }
    return _refresh_tables(
        spark,
        destination,
        builders,
        manifests,
        _find_tables_to_refresh(spark, destination, manifests, only_changed),
    )


def stage_and_report(
    spark: SparkSession,
    inputs: CsvInputs,
    destination: Destination,
    trend: TrendChoice,
    only_changed: bool,
) -> RefreshResult:
    """Stage the inputs, then build and write the reports from the staged tables."""
    staged = stage(spark, inputs, destination, only_changed)
    facts, goods = (
        json.loads(_read_recorded_sources(spark, destination, name))
        for name in (FACTS_TABLE, GOODS_TABLE)
    )
    manifests = {
        TREND_REPORT: {"facts": facts, **asdict(trend)},
        DEVIATION_REPORT: {"facts": facts, "goods": goods},
    }
    tables_to_refresh = _find_tables_to_refresh(
        spark, destination, manifests, only_changed
    )
    refresh_both = tables_to_refresh == set(manifests)
    builders = report_builders(
        staged.tables[FACTS_TABLE],
        staged.tables[GOODS_TABLE],
        trend,
        share_totals=refresh_both,
    )
    reports = _refresh_tables(
        spark, destination, builders, manifests, tables_to_refresh
    )
    return RefreshResult(
        staged.tables | reports.tables, staged.rewritten | reports.rewritten
    )


def refresh(
    spark: SparkSession,
    inputs: CsvInputs,
    output: str,
    trend: TrendChoice = TrendChoice(),
    only_changed: bool = False,
) -> RefreshResult:
    """Overwrite all six tables under ``output`` or, with ``only_changed``, those whose inputs or settings changed.

    In either mode, rerunning recovers from an interrupted run.
    """
    return stage_and_report(
        spark, inputs, FolderDestination(output), trend, only_changed
    )


class AtomicDestination:
    """A destination that writes only new files, then replaces the published tables in one atomic commit.

    It is lock-free and safe to interrupt at any point. Readers always see the tables of one complete run,
    and a slow run never overwrites the output of one that started later.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._store = TableStore(spark, output)
        snapshot = self._store.latest()
        self._tables = dict(snapshot.tables)
        # Guard against clock skew: always order this run after every run that has already committed.
        self._started = max(time.time_ns(), snapshot.position + 1)

    def folder_of(self, name: str) -> str | None:
        return (
            self._store.folders_of(self._tables[name])[0]
            if name in self._tables
            else None
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        self._tables[name] = self._store.write(df)
        return self._store.read(self._tables[name])

    def publish(self) -> bool:
        """Commit this run's tables, making them visible to readers, unless a later run has already published."""
        if missing := set(PUBLISHED_TABLES) - set(self._tables):
            raise RuntimeError(f"cannot publish a run that lacks {sorted(missing)}")
        while (snapshot := self._store.latest()).position < self._started:
            try:
                self._store.commit(snapshot, self._tables, position=self._started)
                return True
            except CommitConflict:
                log.info(
                    "another run published to %s at the same moment; looking again",
                    self._store.root,
                )
        log.info(
            "a later run has published to %s; leaving its tables in place",
            self._store.root,
        )
        return False


def refresh_isolated(
    spark: SparkSession,
    inputs: CsvInputs,
    output: str,
    trend: TrendChoice = TrendChoice(),
) -> RefreshResult:
    """Refresh only stale tables through an :class:`AtomicDestination`, and return the latest published tables."""
    destination = AtomicDestination(spark, output)
    rewritten = stage_and_report(
        spark, inputs, destination, trend, only_changed=True
    ).rewritten
    destination.publish()
    return RefreshResult(read_published_tables(spark, output), rewritten)


def read_published_tables(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Read the latest :class:`AtomicDestination` commit under ``output``, falling back to plain Parquet folders."""
    store = TableStore(spark, output)
    folder = Folder(spark, output)
    if committed := store.latest().tables:
        return {name: store.read(committed[name]) for name in PUBLISHED_TABLES}
    return {
        name: spark.read.parquet(f"{output}/{name}")
        for name in PUBLISHED_TABLES
        if folder.exists(name)
    }


def _read_recorded_sources(
    spark: SparkSession, destination: Destination, name: str
) -> str | None:
    path = destination.folder_of(name)
    return (
        folder.read_text(SOURCES_FILE)
        if path and (folder := Folder(spark, path)).exists(SOURCES_FILE)
        else None
    )


def _find_tables_to_refresh(
    spark: SparkSession,
    destination: Destination,
    manifests: Mapping[str, dict],
    only_changed: bool,
) -> set[str]:
    read_manifest = partial(_read_recorded_sources, spark, destination)
    return {
        name
        for name in manifests
        if not only_changed or json.dumps(manifests[name]) != read_manifest(name)
    }


def _refresh_tables(
    spark: SparkSession,
    destination: Destination,
    builders: Mapping[str, Callable[[], DataFrame]],
    manifests: Mapping[str, dict],
    tables_to_refresh: set[str],
) -> RefreshResult:
    def refresh_if_needed(name: str) -> DataFrame:
        if name not in tables_to_refresh:
            return spark.read.parquet(destination.folder_of(name))
        stored = destination.write(name, builders[name]())
        Folder(spark, destination.folder_of(name)).write_text(
            SOURCES_FILE, json.dumps(manifests[name])
        )
        return stored

    return RefreshResult(
        run_concurrently(
            spark, {name: partial(refresh_if_needed, name) for name in builders}
        ),
        tables_to_refresh,
    )
