"""Write streams to tables, either once over the available data or continuously."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridtally.session import apply_defaults, checkpoint, overridden, stream_settings
from gridtally.sinks.table import (
    HashPartitioning,
    SourceOffset,
    TimePartitioning,
    Table,
)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that writes its micro-batches.

    After a failure, Spark replays the last batch with the same rows and batch ID. To keep writes idempotent,
    ``store`` receives a ``SourceOffset`` to pass to each target table, which skips already committed batches.
    The checkpoint and the target tables must be kept or deleted together.
    """

    name: str
    rows: DataFrame
    store: Callable[[DataFrame, SourceOffset], object]
    checkpoint_path: str
    output_mode: str = "append"

    def drain(self) -> None:
        """Process all data that arrived since the last run, then stop. Writes nothing if there is no new data."""
        self._start(availableNow=True).awaitTermination()

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Process micro-batches in the background until the returned query is stopped."""
        return self._start(processingTime=every)

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        spark = self.rows.sparkSession
        apply_defaults(spark)
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            self._store_batch
        )
        with overridden(spark, stream_settings(spark)):
            return (
                writer.option("checkpointLocation", self.checkpoint_path)
                .trigger(**trigger)
                .start()
            )

    def _store_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Stateful streams disable adaptive query execution, but writes rely on it to split large partitions.
        with overridden(batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            self.store(batch, SourceOffset(self.name, batch_id))


class StreamingTable(NamedTuple):
    """A table and the streaming job that maintains it."""

    table: Table
    job: StreamJob

    def catch_up(self) -> DataFrame:
        """Process all available data and return the table's contents."""
        self.job.drain()
        return self.table.read()


def create_upsert_table(
    aggregate: DataFrame,
    folder: str,
    schema: str,
    keys: Sequence[str],
    partitioning: TimePartitioning | HashPartitioning | None = None,
) -> StreamingTable:
    """Create a table that materializes a streaming aggregate by upserting each micro-batch's changed rows."""
    table = Table(aggregate.sparkSession, f"{folder}/table", schema, partitioning)
    write_batch = partial(upsert, table, keys)
    return StreamingTable(
        table,
        StreamJob("stream", aggregate, write_batch, f"{folder}/checkpoint", "update"),
    )


def upsert(
    table: Table, keys: Sequence[str], batch: DataFrame, mark: SourceOffset
) -> DataFrame:
    """Upsert a batch into ``table`` on ``keys`` and return the checkpointed batch for reuse."""
    # Evaluate the batch exactly once. The stream needs this to advance its state, even on a replay.
    updates = checkpoint(batch)
    table.upsert(updates, keys, mark)
    return updates
