"""Streaming jobs that consume the revision feed.

The feed contains duplicate versions and some arrive years late, so no watermark would be safe. State
that must be retained indefinitely is kept in Parquet tables instead of the executors' state stores.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tradeloom.operators.cleaning import clean_trade
from tradeloom.operators.joins import Lookup
from tradeloom.operators.revisions import hourly_releases, live
from tradeloom.operators.selections import goods_exports
from tradeloom.plans.revisions import compute_record_changes, write_versions
from tradeloom.schemas import MONEY_TOTAL
from tradeloom.sources.store import Snapshot, StoredTable
from tradeloom.streaming.job import IncrementalJob
from tradeloom.workspace import checkpoint, run_concurrently


class RevisionTotalsJob(IncrementalJob):
    """Maintains partner totals per period, retracting the contributions of superseded or withdrawn versions."""

    def update(self, base: Snapshot, batch_df: DataFrame) -> Mapping[str, StoredTable]:
        changes = compute_record_changes(self.store, base, batch_df)
        deltas_df = _to_signed_deltas(changes.before, sign=-1).union(
            _to_signed_deltas(changes.after, sign=1)
        )
        totals_df = (
            self.with_stored(base, "totals", deltas_df)
            .groupBy("country_code", "time_ref")
            .agg(
                F.sum("n_records").alias("n_records"),
                F.sum("n_values").alias("n_values"),
                when(F.sum("n_values") > 0, F.sum("total").cast(MONEY_TOTAL)).alias(
                    "total"
                ),
            )
            .where(col("n_records") > 0)
        )
        return {
            "totals": self.store.write(totals_df),
            **write_versions(self.store, base, changes.after),
        }

    def totals(self) -> DataFrame:
        """Read the totals as of the last batch."""
        return self.store.read("totals").drop("n_values")


class ReleaseMonitorJob(IncrementalJob):
    """Tracks feed volume, withdrawals and delays per release hour, counting each version once."""

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return source_df.select(
            "revision_id", "released_at", "received_at", "withdrawn"
        )

    def update(self, base: Snapshot, batch_df: DataFrame) -> Mapping[str, StoredTable]:
        seen_ids = base.table("receipts", batch_df.select("revision_id").schema)
        new_revisions_df = checkpoint(
            _deduplicate_revisions(batch_df, self.store.read(seen_ids))
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("n_versions", "n_withdrawn", "n_late")
        ]
        hourly_metrics_df = (
            self.with_stored(base, "hours", hourly_releases(new_revisions_df))
            .groupBy("window_start")
            .agg(*sum_exprs, F.max("max_delay_seconds").alias("max_delay_seconds"))
        )
        writes = {
            "receipts": partial(
                self.store.append, seen_ids, new_revisions_df.select("revision_id")
            ),
            "hours": partial(self.store.write, hourly_metrics_df),
        }
        return run_concurrently(self.spark, writes)

    def hours(self) -> DataFrame:
        """Read the hourly metrics as of the last batch."""
        return self.store.read("hours")


class DeviationAlertJob(IncrementalJob):
    """Appends an alert for each incoming goods export worth at least ``factor`` times the mean for its code.

    ``means`` contains ``code`` and ``mean_value``. It is stored when ``home`` is first used and stays
    fixed across restarts, so all alerts in a table use the same baseline.
    """

    def __init__(
        self, spark: SparkSession, home: str, means: DataFrame, factor: int = 10
    ):
        super().__init__(spark, home)
        base = self.store.latest()
        if "means" not in base.tables:
            base = self.store.commit(
                base, {"means": self.store.write(means.where(col("mean_value") > 0))}
            )
        self._means = Lookup(self.store.read(base.tables["means"]))
        self._factor = factor

    def prepare(self, source_df: DataFrame) -> DataFrame:
        exports_df = goods_exports(clean_trade(live(source_df)))
        return exports_df.select(
            "revision_id", "record_id", "country_code", "code", "value"
        )

    def update(self, base: Snapshot, batch_df: DataFrame) -> Mapping[str, StoredTable]:
        value, mean = col("value"), col("mean_value")
        outliers_df = (
            self._means.join(batch_df, ["code"])
            .where(value >= mean * self._factor)
            .select(*batch_df.columns, mean, (value - mean).alias("deviation"))
        )
        alerts = base.table("alerts", outliers_df.schema)
        return {
            "alerts": self.store.append(
                alerts, _deduplicate_revisions(outliers_df, self.store.read(alerts))
            )
        }

    def alerts(self) -> DataFrame:
        """Read all alerts up to the last batch."""
        return self.store.read("alerts")


def _to_signed_deltas(versions_df: DataFrame, sign: int) -> DataFrame:
    """Convert versions to deltas against the totals. A negative ``sign`` produces retractions."""
    return clean_trade(live(versions_df)).select(
        "country_code",
        "time_ref",
        lit(sign).alias("n_records"),
        when(col("value").isNull(), 0).otherwise(sign).alias("n_values"),
        (col("value") * sign).alias("total"),
    )


def _deduplicate_revisions(versions_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return the distinct versions whose ``revision_id`` is not in ``seen_df``.

    The batch's IDs are broadcast to avoid shuffling ``seen_df``, which grows without bound. Filtering on
    their range lets Parquet skip data older than anything in the batch.
    """
    batch_lookup = Lookup(versions_df.distinct())
    min_id, max_id = batch_lookup.frame.agg(
        F.min("revision_id"), F.max("revision_id")
    ).first()
    in_range_df = seen_df.select("revision_id").where(
        col("revision_id").between(min_id, max_id)
    )
    return batch_lookup.frame.join(
        batch_lookup.join(in_range_df, ["revision_id"], "left_semi"),
        "revision_id",
        "left_anti",
    )
