"""Run streaming queries with a table store as the sink.

Corrections can arrive arbitrarily late, so no watermark could safely evict state. Jobs therefore keep their state in
the store's tables rather than on the executors. Each micro-batch commits state and result as one version, and applying
a batch is idempotent, so restarting from the checkpoint neither loses nor duplicates data.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from scorebox.operators.totals import union_tables
from scorebox.plans.upkeep import compact_batches
from scorebox.sources.store import Transaction, TableStore

BATCHES_PER_FOLD = 50


@dataclass(frozen=True)
class StreamJob:
    """A streaming source, its micro-batch handler, and the store and table that hold its result."""

    source: DataFrame
    store: TableStore
    apply_batch: Callable[[Transaction, DataFrame], object]
    result: str

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`, e.g. '1 minute'. If omitted, process available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.source.writeStream.foreachBatch(
            lambda batch_df, _: self.publish(batch_df)
        )
        return (
            writer.option("checkpointLocation", f"{self.store.root}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the result table."""
        self.start().awaitTermination()
        if self.result not in self.store.snapshot():
            self.publish(self.store.spark.createDataFrame([], self.source.schema))
        return self.store.table(self.result)

    def publish(self, batch_df: DataFrame) -> None:
        """Apply a micro-batch and commit it as a single store version."""
        with self.store.change() as txn:
            # A second job sharing this store would treat messages recorded by the first as duplicates.
            owner = txn.notes.setdefault("stream", self.result)
            if owner != self.result:
                raise ValueError(
                    f"{self.store.root} belongs to the stream that keeps {owner!r}"
                )
            self.apply_batch(txn, batch_df)
            if txn.version % BATCHES_PER_FOLD == 0:
                compact_batches(txn)


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union streams so they share one checkpoint. Each row is wrapped in a struct column named after its stream."""
    return union_tables(
        stream.select(struct("*").alias(name)) for name, stream in streams.items()
    )


def demultiplex_batch(batch_df: DataFrame, name: str) -> DataFrame:
    """Extract the rows of the named stream from a multiplexed micro-batch."""
    return batch_df.filter(col(name).isNotNull()).select(f"{name}.*")
