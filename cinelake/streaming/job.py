"""Base classes for streaming jobs: triggers, checkpoints and exactly-once commits to stored tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cinelake.operators.relational import last_per_key
from cinelake.schemas import LONG, record
from cinelake.sources.inputs import InputFolder
from cinelake.sources.store import Change, TableStore


def start_stream(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes new and updated rows to `on_batch`.

    Triggers at `interval` (e.g. `1 hour`) if given; otherwise processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.foreachBatch(on_batch).trigger(**trigger).start()


class StreamJob(ABC):
    """Streams files from `inbox` and incrementally updates `tables` under `root`.

    Spark marks a micro-batch complete only after the changes from `apply` are committed, so a failure
    in between replays it. The commit label includes the batch id, which makes replays idempotent.
    """

    name: str
    tables: dict[str, StructType]
    compact_after = 16

    def __init__(self, inbox: InputFolder, root: str):
        self.inbox = inbox
        self.store = TableStore(inbox.spark, root).create(self.tables)

    @abstractmethod
    def arrivals(self) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> list[Change]:
        """Write one micro-batch and return the changes to commit."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's committed output."""

    def compact(self) -> list[Change]:
        """Compact small folders from earlier micro-batches so file count scales with table size, not age."""
        return [
            self.store.merge_small_folders(table, self.compact_after)
            for table in self.tables
        ]

    def start(self, interval: str | None = None) -> StreamingQuery:
        return start_stream(
            self.arrivals(),
            self._commit_once,
            f"{self.store.root}/checkpoints/{self.name}",
            interval,
        )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start().awaitTermination()

    def _commit_once(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"{self.name}/{batch_id}"
        if self.store.has(label):
            # Stateful operators save their state only if their rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store.commit(label, [*self.apply(batch_df, batch_id), *self.compact()])


class StreamingAggregateJob(StreamJob):
    """Stores a streaming aggregate with the `figures` schema, one row per value of `keys`.

    Each micro-batch appends only the rows that changed, so its cost does not grow with the table.
    Reads return the latest row per key, and periodic compaction removes superseded rows.
    """

    keys: tuple[str, ...]
    figures: StructType

    @property
    def tables(self) -> dict[str, StructType]:
        return {self.name: record(self.figures, version=LONG)}

    def apply(self, batch_df: DataFrame, batch_id: int) -> list[Change]:
        return [
            self.store.append(
                self.name, batch_df.withColumn("version", F.lit(batch_id))
            )
        ]

    def compact(self) -> list[Change]:
        needs_compaction = len(self.store.folders(self.name)) >= self.compact_after
        return (
            [self.store.replace(self.name, self._newest())] if needs_compaction else []
        )

    def _newest(self) -> DataFrame:
        return last_per_key(self.store.read(self.name), self.keys, "version")

    def read(self) -> DataFrame:
        return self._newest().select(*self.figures.names)
