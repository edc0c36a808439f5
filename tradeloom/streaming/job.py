"""Base classes for streaming jobs, covering storage layout, trigger modes and exactly-once updates."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradeloom.sources.store import Snapshot, StoredTable, TableStore
from tradeloom.workspace import session_settings

DEFAULT_TRIGGER_INTERVAL = "1 minute"


class StreamJob(ABC):
    """A job that stores its checkpoint and tables under ``home``, on storage shared by all executors.

    A new instance with the same ``home`` resumes from the checkpoint.
    """

    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, home: str):
        self.spark = spark
        self.home = home.rstrip("/")
        self.store = TableStore(spark, f"{self.home}/tables")
        self.settings: Mapping[str, str | int] = {}

    def start(
        self, source_df: DataFrame, every: str | None = DEFAULT_TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``. With ``every=None``, process available input and stop."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = (
            self.prepare(source_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.home}/progress")
            .trigger(**trigger)
            .foreachBatch(self.process)
        )
        # A streaming query copies the session configuration when it starts.
        with session_settings(self.spark, self.settings):
            return writer.start()

    def catch_up(self, source_df: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(source_df, every=None).awaitTermination()

    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame. Filters applied here are pushed down to the file scan."""
        return source_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, since the last batch may be replayed after a restart."""


class IncrementalJob(StreamJob):
    """A job that incrementally merges each batch into its stored tables.

    The batch ID is committed atomically with the tables so that replayed batches can be detected.
    """

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        base = self.store.latest()
        if batch_id < base.position:
            raise RuntimeError(
                f"the tables under {self.home} are ahead of the stream's progress; use a new home"
            )
        if batch_id > base.position:
            self.store.commit(base, self.update(base, batch_df), position=batch_id)

    @abstractmethod
    def update(self, base: Snapshot, batch_df: DataFrame) -> Mapping[str, StoredTable]:
        """Apply ``batch_df`` to the ``base`` snapshot, then write and return the updated tables."""

    def with_stored(self, base: Snapshot, name: str, new_df: DataFrame) -> DataFrame:
        """Return the union of a table's stored rows and ``new_df``."""
        return self.store.read(base.table(name, new_df.schema)).unionByName(new_df)
