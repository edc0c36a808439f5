"""Apply the revision feed to persisted tables in incremental batches.

Records use a merge-on-read layout. The base table has one row per record, sorted by id. Each batch appends only
changed versions to the recent table, which takes precedence on read. The two are compacted once the recent table
exceeds half the size of the base, so the cost is proportional to the data merged since the last compaction.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from tradeloom.operators.cleaning import clean_trade
from tradeloom.operators.exports import (
    PARTNER_YEAR_KEYS,
    annual_export_sums,
    most_sold_goods,
)
from tradeloom.operators.joins import Lookup, join_lookup
from tradeloom.operators.revisions import (
    current_records,
    deciding_versions,
    live,
    report_changes,
)
from tradeloom.operators.selections import all_not_null
from tradeloom.schemas import FACT_COLUMNS
from tradeloom.sources.store import Snapshot, StoredTable, TableStore
from tradeloom.workspace import checkpoint

BASE_TABLE = "records"
RECENT_TABLE = "recent_versions"
ANNUAL_SUMS_TABLE = "annual_sums"
MOST_SOLD_REPORT = "most_sold_goods"

_RECORD_COLUMNS = (
    "record_id",
    "revision_id",
    "released_at",
    *FACT_COLUMNS,
    "withdrawn",
)
_REPORT_KEY = (*PARTNER_YEAR_KEYS, "code")
_NUM_KEY_RANGES = 32


@dataclass(frozen=True)
class RecordChanges:
    """The latest version of each changed record ``before`` and ``after`` a batch is applied."""

    before: DataFrame
    after: DataFrame


def compute_record_changes(
    store: TableStore, snapshot: Snapshot, revisions: DataFrame
) -> RecordChanges:
    """Compute the changes that a batch makes to the stored records, ignoring duplicate and stale versions.

    A withdrawn record is kept as a tombstone so that a late-arriving older version cannot restore it.
    """
    incoming = Lookup(deciding_versions(revisions.select(*_RECORD_COLUMNS)))
    base, recent = (
        store.read(snapshot.table(name, incoming.frame.schema))
        for name in (BASE_TABLE, RECENT_TABLE)
    )
    candidates = base.union(recent).where(_key_range_filter(incoming.frame))
    existing = checkpoint(
        deciding_versions(incoming.join(candidates, ["record_id"], "left_semi"))
    )
    latest = deciding_versions(existing.union(incoming.frame))
    after = checkpoint(latest.join(existing, ["record_id", "revision_id"], "left_anti"))
    return RecordChanges(existing.join(after, "record_id", "left_semi"), after)


def write_versions(
    store: TableStore, snapshot: Snapshot, versions: DataFrame
) -> dict[str, StoredTable]:
    """Write the new versions from :func:`compute_record_changes` and return the tables to commit."""
    base, recent = (
        snapshot.table(name, versions.schema) for name in (BASE_TABLE, RECENT_TABLE)
    )
    if not versions.isEmpty():
        recent = store.append(recent, versions)
    if 2 * store.size_of(recent) > store.size_of(base):
        records = _apply_recent_versions(store.read(base), store.read(recent))
        base = store.write(records.orderBy("record_id"))
        recent = StoredTable(versions.schema)
    return {BASE_TABLE: base, RECENT_TABLE: recent}


def merge_revisions(store: TableStore, revisions: DataFrame) -> None:
    """Upsert and soft-delete records in one commit. Batches may be replayed or arrive out of order."""
    snapshot = store.latest()
    store.commit(
        snapshot,
        write_versions(
            store, snapshot, compute_record_changes(store, snapshot, revisions).after
        ),
    )


def read_current_records(store: TableStore) -> DataFrame:
    """Read the latest version of each record, excluding withdrawn records."""
    tables = store.latest().tables
    return live(
        _apply_recent_versions(
            store.read(tables[BASE_TABLE]), store.read(tables[RECENT_TABLE])
        )
    ).drop("withdrawn")


def publish_most_sold(store: TableStore, facts: DataFrame) -> None:
    """Publish the most-sold-goods report and store its annual sums so revisions don't need to rescan the facts."""
    snapshot = store.latest()
    sums = store.write(annual_export_sums(clean_trade(facts)))
    store.commit(
        snapshot,
        {
            ANNUAL_SUMS_TABLE: sums,
            MOST_SOLD_REPORT: store.write(most_sold_goods(store.read(sums))),
        },
    )


def revise_most_sold(store: TableStore, revisions: DataFrame) -> DataFrame:
    """Update the published report to reflect the facts plus the current records of the full revision feed.

    Only changed rows are merged into the report, and they are returned for downstream subscribers.
    """
    snapshot = store.latest()
    published = snapshot.tables[MOST_SOLD_REPORT]
    revised_sums = annual_export_sums(clean_trade(current_records(revisions)))
    all_sums = store.read(snapshot.tables[ANNUAL_SUMS_TABLE]).unionByName(revised_sums)
    report = most_sold_goods(
        all_sums.groupBy(*_REPORT_KEY).agg(F.sum("total").alias("total"))
    )
    changes = Lookup(
        report_changes(store.read(published), report.to(published.schema), _REPORT_KEY)
    )
    upserts = changes.frame.where(all_not_null("total_after")).select(
        *_REPORT_KEY, col("total_after").alias("total")
    )
    if not changes.is_empty:
        unchanged = changes.join(store.read(published), _REPORT_KEY, "left_anti")
        store.commit(
            snapshot, {MOST_SOLD_REPORT: store.write(unchanged.unionByName(upserts))}
        )
    return changes.frame


def _apply_recent_versions(base: DataFrame, recent: DataFrame) -> DataFrame:
    unchanged = join_lookup(
        base, recent.select("record_id").distinct(), ["record_id"], "left_anti"
    )
    return unchanged.union(deciding_versions(recent))


def _key_range_filter(incoming: DataFrame) -> Column:
    """Build range predicates covering a batch's ids, enabling Parquet data skipping on the sorted records."""
    key = col("record_id")
    min_id, max_id = incoming.agg(F.min(key), F.max(key)).first()
    if min_id is None:
        return lit(False)
    ranges = incoming.groupBy(
        floor(key / ((max_id - min_id) / _NUM_KEY_RANGES + 1))
    ).agg(F.min(key), F.max(key))
    return reduce(
        lambda acc, predicate: acc | predicate,
        (key.between(low, high) for _, low, high in ranges.collect()),
    )
