"""Helpers for Parquet, the storage format for all staged tables and reports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tradeloom.sources.filesystem import Folder, check_overwritable

_MAX_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 32


def get_concurrent_write_settings(spark: SparkSession) -> dict[str, str | int]:
    """Return the setting that enables concurrent output writers for partitioned writes.

    Without it, each task buffers and sorts all its rows before writing. With it, a task writes directly to each
    partition directory and only sorts its remaining rows if it reaches the limit on open writers.
    """
    return {
        _MAX_CONCURRENT_WRITERS_SETTING: spark.conf.get(
            _MAX_CONCURRENT_WRITERS_SETTING, None
        )
        or _MAX_CONCURRENT_WRITERS
    }


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with Snappy Parquet and return a DataFrame backed by the new files.

    Paths containing anything other than a Parquet table are rejected, so a typo cannot cause data loss.
    """
    check_overwritable(df.sparkSession, path, "parquet")
    df.write.parquet(
        path,
        mode="overwrite",
        partitionBy=list(partition_by) or None,
        compression="snappy",
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_single_file(classification: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with a single Parquet file. Intended for lookup tables, not fact tables."""
    return write_parquet(classification.coalesce(1), path)


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a placeholder for a table with no files yet, using a plan the optimizer knows is empty."""
    return (
        spark.range(1)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


@dataclass(frozen=True)
class BatchLog:
    """An append-only Parquet table with one ``batch_id=`` partition per micro-batch.

    A batch replayed after a restart overwrites its own partition, giving exactly-once semantics.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to its partition."""
        write_parquet(
            df.select(self.schema.fieldNames()),
            f"{self.path}/batch_id={batch_id}",
            self.partition_by,
        )

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        if not Folder(self.spark, self.path).exists():
            return create_empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path).drop("batch_id")
