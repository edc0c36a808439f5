"""A Parquet table store with atomic multi-table commits.

Overwriting a Parquet directory deletes it first, so readers can see a partial table and a failed job
can lose data. This store only adds files. A versioned manifest lists each table's data directories,
and readers use the latest version::

    <root>/data/<seconds since the epoch>-<random>/*.parquet
    <root>/commits/<version>/manifest.json
"""

import json
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradeloom.sources.filesystem import Folder
from tradeloom.sources.parquet import create_empty_table, write_parquet

PARTS_BETWEEN_COMPACTIONS = 32
_SMALL_PART_BYTES = 64 * 1024 * 1024


class CommitConflict(RuntimeError):
    """Raised when another writer has committed since this commit's base snapshot."""


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and its ``parts``, the subdirectories of ``data`` that contain its rows."""

    schema: StructType
    parts: tuple[str, ...] = ()


@dataclass(frozen=True)
class Snapshot:
    """All tables as of one commit. ``position`` is the writer's input offset at that commit."""

    version: int = 0
    position: int = -1
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    committed_at: float = 0.0

    def table(self, name: str, schema: StructType) -> StoredTable:
        """Return a table, or an empty one with ``schema`` if it has never been written."""
        return self.tables.get(name, StoredTable(schema))


class TableStore:
    """A set of named tables under one directory, with atomic commits across all of them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._data = f"{self.root}/data"
        self._commits = Folder(spark, f"{self.root}/commits")

    def latest(self) -> Snapshot:
        """Return the latest snapshot, which is isolated from subsequent commits."""
        return self.snapshot(self._latest_version())

    def snapshot(self, version: int) -> Snapshot:
        """Return the snapshot at ``version``; version 0 is the empty store."""
        if version == 0:
            return Snapshot()
        manifest = json.loads(self._commits.read_text(_manifest_name(version)))
        tables = {
            name: StoredTable(
                StructType.fromJson(table["schema"]), tuple(table["parts"])
            )
            for name, table in manifest["tables"].items()
        }
        return Snapshot(version, manifest["position"], tables, manifest["committed_at"])

    def read(self, table: StoredTable | str) -> DataFrame:
        """Read a stored table. A table name is resolved against the latest snapshot."""
        if isinstance(table, str):
            tables = self.latest().tables
            if table not in tables:
                raise KeyError(
                    f"no table {table!r} has been committed under {self.root}"
                )
            table = tables[table]
        if not table.parts:
            return create_empty_table(self.spark, table.schema)
        return self.spark.read.schema(table.schema).parquet(*self.folders_of(table))

    def folders_of(self, table: StoredTable) -> list[str]:
        """Return the full paths of a table's parts."""
        return [f"{self._data}/{name}" for name in table.parts]

    def write(self, df: DataFrame) -> StoredTable:
        """Write ``df`` to a new part, which is not visible to readers until committed."""
        part_name = f"{int(time.time())}-{uuid.uuid4().hex}"
        return StoredTable(
            write_parquet(df, f"{self._data}/{part_name}").schema, (part_name,)
        )

    def append(self, table: StoredTable, rows: DataFrame | StoredTable) -> StoredTable:
        """Return ``table`` with ``rows`` appended, periodically compacting small parts to limit the file count."""
        parts = (
            *table.parts,
            *(rows if isinstance(rows, StoredTable) else self.write(rows)).parts,
        )
        if len(parts) % PARTS_BETWEEN_COMPACTIONS == 0:
            data_dir = Folder(self.spark, self._data)
            small_parts = {
                part for part in parts if data_dir.size_of(part) < _SMALL_PART_BYTES
            }
            if len(small_parts) > 1:
                compacted = self.write(
                    self.read(
                        StoredTable(table.schema, tuple(sorted(small_parts)))
                    ).hint("rebalance")
                )
                parts = (
                    *(part for part in parts if part not in small_parts),
                    *compacted.parts,
                )
        return StoredTable(table.schema, parts)

    def size_of(self, table: StoredTable) -> int:
        """Return a table's size in bytes."""
        return sum(map(Folder(self.spark, self._data).size_of, table.parts))

    def commit(
        self,
        base: Snapshot,
        tables: Mapping[str, StoredTable],
        position: int | None = None,
    ) -> Snapshot:
        """Commit ``tables`` atomically, preserving the other tables in ``base``.

        Raises :class:`CommitConflict` without committing if ``base`` is no longer the latest snapshot.
        """
        position = base.position if position is None else position
        snapshot = Snapshot(
            base.version + 1, position, {**base.tables, **tables}, time.time()
        )
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        manifest = json.dumps(
            {
                "id": staging_dir,
                "position": snapshot.position,
                "committed_at": snapshot.committed_at,
                "tables": {
                    name: {"schema": table.schema.jsonValue(), "parts": table.parts}
                    for name, table in snapshot.tables.items()
                },
            }
        )
        self._commits.write_text(_manifest_name(staging_dir), manifest)
        # Renaming onto a non-empty directory never replaces its manifest, so the first writer wins.
        self._commits.rename(staging_dir, str(snapshot.version))
        if self._commits.read_text(_manifest_name(snapshot.version)) != manifest:
            raise CommitConflict(
                f"version {snapshot.version} of {self.root} was committed by another writer"
            )
        return snapshot

    def expired_folders(self, retention: timedelta) -> list[str]:
        """List data directories that have been unreferenced for at least ``retention``, for manual cleanup.

        The store never deletes data. ``retention`` must exceed the duration of the longest read or write.
        """
        cutoff = time.time() - retention.total_seconds()
        referenced_parts: set[str] = set()
        for version in range(self._latest_version(), 0, -1):
            snapshot = self.snapshot(version)
            referenced_parts.update(
                part for table in snapshot.tables.values() for part in table.parts
            )
            if snapshot.committed_at <= cutoff:
                break
        unreferenced_parts = (
            set(Folder(self.spark, self._data).names()) - referenced_parts
        )
        creation_times = {name: name.partition("-")[0] for name in unreferenced_parts}
        return sorted(
            f"{self._data}/{name}"
            for name, ts in creation_times.items()
            if ts.isdigit() and int(ts) <= cutoff
        )

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, stride = 0, 1
        while self._commits.exists(_manifest_name(version + stride)):
            version, stride = version + stride, stride * 2
        while stride := stride // 2:
            if self._commits.exists(_manifest_name(version + stride)):
                version += stride
        return version


def _manifest_name(commit: int | str) -> str:
    return f"{commit}/manifest.json"
