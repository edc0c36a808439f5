"""Streaming jobs that maintain partner totals and the trend and top export reports from raw trade facts.

State has one row per partner and period, per top export, or per partner, year and good. It does not
grow with the number of facts, so no watermark is needed and late data can update any past period.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators.cleaning import clean_trade
from tradeloom.operators.exports import (
    PARTNER_YEAR_KEYS,
    deviation_report,
    export_summaries,
    merge_summaries,
    select_max_value_rows,
)
from tradeloom.operators.partners import period_totals, trend_from_totals
from tradeloom.operators.selections import goods_exports, with_year
from tradeloom.sources.store import Snapshot, StoredTable
from tradeloom.streaming.job import IncrementalJob, StreamJob
from tradeloom.workspace import checkpoint


class PartnerTotalsJob(StreamJob):
    """Maintains row counts and total value per partner and period.

    ``state_partitions`` defaults to the session's shuffle partition count. Each partition commits a
    state store in every batch, and Spark fixes the partition count when ``home`` is first used.
    """

    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, home: str, state_partitions: int | None = None
    ):
        super().__init__(spark, home)
        if state_partitions:
            self.settings = {"spark.sql.shuffle.partitions": state_partitions}

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return period_totals(clean_trade(source_df))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # In complete output mode every batch contains all totals, so replaying one is idempotent.
        self.store.commit(
            self.store.latest(),
            self.tables_from(self.store.write(batch_df)),
            position=batch_id,
        )

    def tables_from(self, totals: StoredTable) -> dict[str, StoredTable]:
        """Return the tables to commit for the new totals, keyed by name."""
        return {"totals": totals}

    def totals(self) -> DataFrame:
        """Read the totals as of the last batch."""
        return self.store.read("totals")


class PartnerTrendJob(PartnerTotalsJob):
    """Maintains partner totals and the trend report for the top two partners as of each batch."""

    def tables_from(self, totals: StoredTable) -> dict[str, StoredTable]:
        return {
            **super().tables_from(totals),
            "report": self.store.write(trend_from_totals(self.store.read(totals))),
        }

    def report(self) -> DataFrame:
        """Read the trend report as of the last batch."""
        return self.store.read("report")


class TopExportJob(IncrementalJob):
    """Maintains the top export report from stored top exports and running sums, without rescanning earlier input.

    ``goods`` is the cleaned goods classification. It is read once and stays fixed for the lifetime of the job.
    """

    def __init__(self, spark: SparkSession, home: str, goods: DataFrame):
        super().__init__(spark, home)
        self._goods = checkpoint(goods.select("code", "goods_category"))

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return with_year(goods_exports(clean_trade(source_df)))

    def update(self, base: Snapshot, batch_df: DataFrame) -> Mapping[str, StoredTable]:
        store = self.store
        sums = merge_summaries(
            self.with_stored(base, "sums", export_summaries(batch_df)),
            [*PARTNER_YEAR_KEYS, "code"],
        )
        sums = store.write(sums)
        # Also store top exports excluded from the report, in case the classification includes them after a restart.
        top_exports = store.write(
            select_max_value_rows(
                self.with_stored(base, "winners", batch_df), store.read(sums)
            )
        )
        report_df = deviation_report(
            store.read(top_exports), store.read(sums), self._goods
        )
        return {"sums": sums, "winners": top_exports, "report": store.write(report_df)}

    def report(self) -> DataFrame:
        """Read the top export report as of the last batch."""
        return self.store.read("report")
