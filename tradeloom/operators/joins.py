"""Joins of a large, possibly skewed table to a lookup whose size is not known in advance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

from tradeloom.workspace import checkpoint

BROADCAST_BYTES_SETTING = "spark.tradeloom.join.broadcastBytes"
ROWS_PER_TASK_SETTING = "spark.tradeloom.join.rowsPerTask"

_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_DEFAULT_ROWS_PER_TASK = 1_000_000
_HASH_ENTRY_BYTES = 32
# The target rows per salt is at least the total row count divided by this, which caps the number of hot keys.
_MOST_HOT_KEYS = 10_000
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


class Lookup:
    """The smaller side of a join, checkpointed and with an estimated size in bytes.

    Within the broadcast threshold it is broadcast, and the large side is not shuffled.
    Above the threshold both sides are shuffled, with the large side's hot keys salted across multiple tasks.
    """

    def __init__(self, df: DataFrame):
        self.frame = checkpoint(df)
        row_bytes = (
            octet_length(to_json(struct("*"), {"ignoreNullFields": "false"}))
            + _HASH_ENTRY_BYTES
        )
        self.size_in_bytes: int = self.frame.agg(F.sum(row_bytes)).first()[0] or 0

    @property
    def is_empty(self) -> bool:
        """Whether the lookup has no rows."""
        return self.size_in_bytes == 0

    def join(self, rows: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join ``rows`` (the left side) to this lookup using the join keys in ``on``."""
        if how not in _JOIN_TYPES:
            raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
        conf = self.frame.sparkSession.conf
        if self.size_in_bytes <= int(
            conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
        ):
            return rows.join(broadcast(self.frame), list(on), how)
        rows_per_task = int(
            conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
        )
        return _salted_join(rows, self.frame, list(on), how, rows_per_task)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a single-use :class:`Lookup`."""
    return Lookup(lookup).join(rows, on, how)


def join_summary(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate whose size is expected to scale with the input.

    The aggregate is checkpointed first so that both sides of the join read directly from a shuffle. This is the only
    plan shape in which adaptive query execution (AQE) splits a hot key across multiple tasks.
    """
    return rows.join(checkpoint(summary), list(on), how)


def _salted_join(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str, rows_per_task: int
) -> DataFrame:
    """Join after salting the hot keys in ``rows`` and replicating their lookup rows for each salt value."""
    key_counts = checkpoint(rows.groupBy(*on).agg(count("*").alias("_rows")))
    rows_per_salt = max(
        rows_per_task, (key_counts.agg(F.sum("_rows")).first()[0] or 0) / _MOST_HOT_KEYS
    )
    hot_keys = key_counts.withColumn(
        "_parts", ceil(col("_rows") / rows_per_salt)
    ).where(col("_parts") > 1)
    # Struct comparison treats null fields as equal, so skewed null keys are salted too.
    hot_keys = broadcast(hot_keys.select(struct(*on).alias("_key"), "_parts"))
    n_salts = coalesce("_parts", lit(1))

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.withColumn("_key", struct(*on)).join(hot_keys, "_key", "left")

    # Salting by partition ID can separate even identical rows and, unlike a random salt, is stable across retries.
    salted = (
        with_salt_count(rows)
        .withColumn("_salt", pmod(spark_partition_id(), n_salts))
        .drop("_key", "_parts")
    )
    replicated = (
        with_salt_count(lookup)
        .withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
        .drop("_key", "_parts")
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")
