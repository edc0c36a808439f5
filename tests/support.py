"""Helpers for building small tables and comparing results."""

import datetime
import math
import re
from collections.abc import Callable, Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType, TimestampNTZType

from tradeloom import schemas

TABLE_SCHEMAS = {
    "trade_facts": schemas.FACTS,
    "trade_revisions": schemas.REVISIONS,
    "trade_files": schemas.DELIVERIES,
    "trade_file_lines": schemas.DELIVERY_LINES,
    "goods_classes": schemas.GOODS_CLASSES,
    "country_classes": schemas.COUNTRY_CLASSES,
    "service_classes": schemas.SERVICE_CLASSES,
}

_SQL_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "date": "DATE",
    "boolean": "BOOLEAN",
    "timestamp_ntz": "TIMESTAMP",
}


def arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Build an Arrow table, accepting numbers or strings for decimals and ISO strings for timestamps."""

    def coerce_value(value, data_type):
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(str(value))
        if isinstance(value, str) and isinstance(data_type, TimestampNTZType):
            return datetime.datetime.fromisoformat(value)
        return value

    records = [
        {
            field.name: coerce_value(value, field.dataType)
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame_of(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame with the same type coercion as :func:`arrow_table`."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def make_export_row(period, country, value, code="0401", status="F") -> tuple:
    """Build a raw fact row for goods exports."""
    return (period, "Exports", code, country, "Goods", value, status)


def version(revision_id, record_id, released_at, fact=None, received_at=None) -> tuple:
    """Build a revision feed row. Omitting ``fact`` creates a withdrawal (tombstone)."""
    return (
        revision_id,
        record_id,
        released_at,
        received_at or released_at,
        fact is None,
        *(fact or [None] * 7),
    )


def run_duckdb_sql(data_dir: str | Path, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect(config={"memory_limit": "6GB", "temp_directory": ""})
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    actual_rows, expected_rows = (
        (
            collect_sorted_rows(rows)
            if isinstance(rows, DataFrame)
            else sorted(map(tuple, rows), key=_row_sort_key)
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or (
            len(left) == len(right) and all(map(_values_match, left, right))
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that the result's column names, types and rows match a DuckDB query on ``data_dir``."""
    expected = run_duckdb_sql(data_dir, sql)
    assert [
        (name, _SQL_TYPES.get(data_type, data_type))
        for name, data_type in result.dtypes
    ] == list(zip(expected.columns, map(str, expected.types)))
    assert_same_rows(result, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_materialised_rows(
    spark: SparkSession, action: Callable[[], object], log_dir: Path
) -> int:
    """Count the rows that an action shuffles, writes or checkpoints.

    Uses a Spark event log written to ``log_dir``, which must not already exist.
    """
    log_dir.mkdir()
    jvm = spark._jvm
    sc = spark._jsc.sc()
    checkpoints = []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf
    )
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df: DataFrame) -> DataFrame:
        checkpoints.append(original_checkpoint(df))
        return checkpoints[-1]

    listener.start()
    sc.addSparkListener(listener)
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(df_class, "checkpoint", record_checkpoint)
            action()
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    records_written = re.findall(
        r'"(?:Shuffle )?Records Written":(\d+)', (log_dir / "events").read_text()
    )
    return sum(map(int, records_written)) + sum(df.count() for df in checkpoints)


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object], log_dir: Path, metric: str
) -> list[int]:
    """Return the value of ``metric`` for each task that an action runs.

    Uses a Spark event log written to ``log_dir``, which must not already exist.
    """
    count_materialised_rows(spark, action, log_dir)
    return [
        int(value)
        for value in re.findall(rf'"{metric}":(\d+)', (log_dir / "events").read_text())
    ]


def _values_match(one, other) -> bool:
    if one is not None and other is not None and float in (type(one), type(other)):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7)
    return one == other


def _row_sort_key(row: Sequence) -> tuple:
    exact_values = [
        (value is None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    rounded_floats = [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]
    return [value is None for value in row], exact_values, rounded_floats
