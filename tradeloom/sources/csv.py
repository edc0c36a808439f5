"""Read and write RFC 4180 CSV files with a header row.

Strings are preserved exactly, including quotes, backslashes, line breaks and surrounding whitespace.
Only empty strings are read as null, so the country code ``NA`` is not treated as a missing value.
"""

import logging
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    raise_error,
    struct,
)
from pyspark.sql.types import StringType, StructField, StructType

from tradeloom.operators.joins import join_lookup
from tradeloom.sources.filesystem import check_overwritable

log = logging.getLogger(__name__)

MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = {
    **_DIALECT,
    "mode": "FAILFAST",
    # Validate each file's header against the schema instead of relying on column order.
    "enforceSchema": False,
    # Defaults to the NUL character, which would then be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, failing on type mismatches.

    Columns are matched to ``schema`` by name, ignoring order and case. Extra columns pass through as
    strings and missing columns are null. Without a schema, types are inferred, which turns ``0401`` into 401.

    Set ``multiline`` if fields may contain line breaks. Spark then reads each file in a single task;
    otherwise large files are split and read in parallel.
    """
    options = {**READ_OPTIONS, "multiLine": multiline}
    if schema is None:
        return spark.read.csv(path, inferSchema=True, **options)
    declared_fields = {field.name.lower(): field for field in schema}
    header = spark.read.csv(path, **_DIALECT).columns or schema.fieldNames()
    missing_columns = sorted(declared_fields.keys() - {name.lower() for name in header})
    if len(missing_columns) == len(declared_fields):
        raise ValueError(f"the header of {path} names none of {missing_columns}")
    if missing_columns:
        log.warning(
            "%s lacks the columns %s, which are read as null", path, missing_columns
        )
    fields = [
        declared_fields.get(name.lower(), StructField(name, StringType()))
        for name in header
    ]
    # Spark labels unnamed columns _c<index>, which would fail header validation.
    header_fields = [
        StructField(re.sub(r"^_c\d+$", "", field.name), field.dataType)
        for field in fields
    ]
    df = spark.read.csv(path, schema=StructType(header_fields), **options)
    extra_fields = [
        field for field in fields if field.name.lower() not in declared_fields
    ]
    return df.toDF(*[field.name for field in fields]).to(
        StructType([*schema, *extra_fields])
    )


def write_csv(df: DataFrame, path: str, line_sep: str = "\n") -> None:
    """Overwrite the table at ``path`` with CSV files that round-trip through :func:`read_csv`."""
    check_overwritable(df.sparkSession, path, "csv")
    df.write.csv(path, mode="overwrite", lineSep=line_sep, **_DIALECT)


def add_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file path and file block to each row of a batch or streaming text source."""
    return text_df.select(
        col("_metadata.file_path").alias("file_path"),
        struct("_metadata.file_block_start", "_metadata.file_block_length").alias(
            "block"
        ),
        col("value").alias("line_text"),
    )


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add ``line_no`` to a batch from :func:`add_file_metadata` without repartitioning by file.

    A task reads a block's lines in order, even on retry, so per-block line counts give the offset
    between row IDs and line numbers. ``lines_df`` is scanned twice. If the file splits differ
    between scans, the query fails rather than returning incorrect line numbers.
    """
    block_keys = ["file_path", "block"]
    indexed_df = lines_df.withColumn("row_id", monotonically_increasing_id())
    block_stats_df = indexed_df.groupBy(*block_keys).agg(
        count("*").alias("n_lines"), F.max("row_id").alias("last_id")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("block")
    )
    offsets_df = block_stats_df.select(
        *block_keys, (last_line_no - col("last_id")).alias("shift")
    )
    line_no = col("row_id") + coalesce(
        "shift", raise_error(f"files were split anew; set {MIN_PARTITIONS_SETTING}")
    )
    return join_lookup(indexed_df, offsets_df, block_keys, "left").select(
        "file_path", line_no.alias("line_no"), "line_text"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files as ``file_path``, ``line_no`` and ``line_text``, including blank and malformed lines."""
    return add_line_numbers(
        add_file_metadata(spark.read.text(path, lineSep="\n", recursiveFileLookup=True))
    )


def get_stable_split_settings(spark: SparkSession) -> dict[str, str | int]:
    """Return the setting that makes file splits independent of the number of active executors."""
    return {
        MIN_PARTITIONS_SETTING: spark.conf.get(MIN_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    }
