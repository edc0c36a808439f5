"""Streaming file sources. Files must be fully written before they appear in the input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tradeloom import schemas
from tradeloom.sources.csv import READ_OPTIONS, add_file_metadata

DELIVERIES_PER_BATCH = 10_000


def arriving_facts(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    schema: StructType = schemas.FACTS,
) -> DataFrame:
    """Stream raw trade facts from Parquet files. Extra columns pass through if ``schema`` declares them."""
    return _build_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)


def arriving_csv_facts(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    schema: StructType = schemas.FACTS,
    multiline: bool = False,
) -> DataFrame:
    """Stream raw trade facts from CSV files. A header mismatch or malformed line fails the query.

    Set ``multiline`` if fields may contain line breaks. This limits parallelism to one task per file.
    """
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(schema)
        .options(**READ_OPTIONS)
        .csv(folder, multiLine=multiline)
    )


def arriving_revisions(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the revision feed from Parquet files."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(schemas.REVISIONS)
        .parquet(folder)
    )


def arriving_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw lines from CSV deliveries so that malformed lines can be quarantined.

    The driver collects metadata for every file in a batch, and again on restart, so a backlog is processed in
    batches of ``files_per_batch`` (default ``DELIVERIES_PER_BATCH``).
    """
    return add_file_metadata(
        _build_stream_reader(spark, files_per_batch or DELIVERIES_PER_BATCH).text(
            folder, lineSep="\n"
        )
    )


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark silently skips files more than a week older than the newest file.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )
