"""Streaming ingestion of CSV deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tradeloom import schemas
from tradeloom.functions.money import sum_or_zero
from tradeloom.operators.deliveries import clean_or_reject_lines
from tradeloom.plans.staging import (
    read_quarantined_lines,
    read_staged_rows,
    with_outcome,
)
from tradeloom.sources.csv import add_line_numbers
from tradeloom.sources.parquet import BatchLog, get_concurrent_write_settings
from tradeloom.streaming.job import StreamJob

_LINEAGE_FIELDS = [
    StructField("file_path", StringType()),
    StructField("line_no", LongType()),
]
_QUARANTINE_FIELDS = [
    StructField(name, StringType()) for name in ("line_text", "reason", "outcome")
]
_INGESTED_SCHEMA = StructType(
    [*_LINEAGE_FIELDS, *schemas.CLEANED_FACTS, *_QUARANTINE_FIELDS]
)


class FileIngestJob(StreamJob):
    """Ingests each new file exactly once, staging cleaned rows and quarantining invalid lines.

    The source is :func:`tradeloom.streaming.inbox.arriving_lines`.
    """

    def __init__(self, spark: SparkSession, home: str):
        super().__init__(spark, home)
        self._log = BatchLog(
            spark, f"{self.home}/ingested", _INGESTED_SCHEMA, partition_by=["outcome"]
        )
        self.settings = get_concurrent_write_settings(spark)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._log.write(
            with_outcome(clean_or_reject_lines(add_line_numbers(batch_df))), batch_id
        )

    def staged(self) -> DataFrame:
        """Read the cleaned rows from all ingested files."""
        return read_staged_rows(self._log.read())

    def quarantine(self) -> DataFrame:
        """Read the rejected lines from all ingested files."""
        return read_quarantined_lines(self._log.read())

    def load_summary(self) -> DataFrame:
        """Return the ``n_staged`` and ``n_rejected`` row counts and the ``total`` staged value per file."""
        grouped_by_file = self._log.read().groupBy("file_path")
        return grouped_by_file.agg(
            count_if(col("reason").isNull()).alias("n_staged"),
            count("reason").alias("n_rejected"),
            sum_or_zero(col("value")).alias("total"),
        )

    def delivery_summary(self, deliveries_df: DataFrame, file_id: Column) -> DataFrame:
        """Return the load metrics for every registered delivery, with zeros for those with no lines.

        ``file_id`` is an expression that derives the delivery ID from ``file_path`` using the inbox's naming convention.
        """
        measures = ["n_staged", "n_rejected", "total"]
        sum_exprs = [F.sum(name).alias(name) for name in measures]
        summary_df = (
            self.load_summary().groupBy(file_id.alias("file_id")).agg(*sum_exprs)
        )
        return (
            deliveries_df.select("file_id")
            .join(summary_df, "file_id", "left")
            .fillna(0, measures)
        )
