"""Keep the staged facts consistent when files are redelivered or corrected.

Batches are append-only. A registry with one row per delivery, rather than per line, tracks which deliveries are
current, and superseded rows are filtered out on read. The table is compacted once superseded rows are the majority,
so the compaction cost is proportional to the rows loaded since the last compaction.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tradeloom.operators.deliveries import (
    clean_accepted_rows,
    latest_deliveries,
    parse_lines,
)
from tradeloom.operators.joins import Lookup, join_lookup
from tradeloom.sources.store import Snapshot, TableStore
from tradeloom.workspace import checkpoint

DELIVERIES_TABLE = "deliveries"
STAGED_TABLE = "staged"
# Row count and ``superseded`` flag for each delivery that has rows in the staged files.
HOLDINGS_TABLE = "holdings"


def load_deliveries(store: TableStore, deliveries: DataFrame, lines: DataFrame) -> None:
    """Load a batch of complete files. The latest delivery of a file name replaces all its rows, even if empty.

    Every delivery is recorded, so loads are idempotent and batches may arrive out of order. Only new
    deliveries that become the latest are parsed, and previously staged rows are read only for compaction.
    """
    snapshot = store.latest()
    registry = snapshot.table(DELIVERIES_TABLE, deliveries.schema)
    new_deliveries = checkpoint(
        deliveries.join(store.read(registry), "file_id", "left_anti")
    )
    if new_deliveries.isEmpty() and STAGED_TABLE in snapshot.tables:
        return
    registry = store.append(registry, new_deliveries)
    latest_files = latest_deliveries(store.read(registry)).select(
        "file_id", "file_name"
    )
    files_to_load = Lookup(latest_files.join(new_deliveries, "file_id", "left_semi"))
    batch_table = store.write(
        clean_accepted_rows(parse_lines(files_to_load.join(lines, ["file_id"])))
    )
    staged = store.append(snapshot.table(STAGED_TABLE, batch_table.schema), batch_table)

    counts = store.read(batch_table).groupBy("file_id").agg(count("*").alias("n_rows"))
    counts = counts.union(
        store.read(snapshot.table(HOLDINGS_TABLE, counts.schema)).select(counts.columns)
    )
    is_superseded = col("file_name").isNull().alias("superseded")
    file_stats = checkpoint(
        counts.join(latest_files, "file_id", "left").select(
            *counts.columns, is_superseded
        )
    )
    counts_by_superseded = dict(
        file_stats.groupBy("superseded").sum("n_rows").collect()
    )
    if counts_by_superseded.get(True, 0) > counts_by_superseded.get(False, 0):
        staged = store.write(_exclude_superseded(store.read(staged), file_stats))
        file_stats = file_stats.where(~col("superseded"))
    store.commit(
        snapshot,
        {
            DELIVERIES_TABLE: registry,
            STAGED_TABLE: staged,
            HOLDINGS_TABLE: store.write(file_stats),
        },
    )


def read_staged_rows(store: TableStore, snapshot: Snapshot | None = None) -> DataFrame:
    """Read the cleaned rows from the latest delivery of each file name, with their source file and line number."""
    tables = (snapshot or store.latest()).tables
    return _exclude_superseded(
        store.read(tables[STAGED_TABLE]), store.read(tables[HOLDINGS_TABLE])
    )


def delivery_status(store: TableStore) -> DataFrame:
    """Return the latest delivery, delivery count, staged row count and total value for each file name."""
    snapshot = store.latest()
    staged = read_staged_rows(store, snapshot)
    totals = staged.groupBy("file_name").agg(
        count("*").alias("n_rows"), F.sum("value").alias("total")
    )
    status = latest_deliveries(store.read(snapshot.tables[DELIVERIES_TABLE])).join(
        totals, "file_name", "left"
    )
    return status.fillna(0, ["n_rows", "total"])


def _exclude_superseded(staged: DataFrame, file_stats: DataFrame) -> DataFrame:
    return join_lookup(
        staged,
        file_stats.where("superseded").select("file_id"),
        ["file_id"],
        "left_anti",
    )
