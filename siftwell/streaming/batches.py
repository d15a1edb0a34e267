"""Helpers for starting streaming queries and processing micro-batches."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from siftwell.sources.scratch import cached


def start_query(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval `every`, or an `availableNow` trigger if it is unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()


def await_all(queries: Collection[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls `handler` with each micro-batch and its ID.

    Each batch is cached so that the source is read only once.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            handler(batch, batch_id)

    return start_query(
        stream.writeStream.foreachBatch(process_batch), checkpoint, every
    )


def write_batch(df: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Write a batch's output to its own subfolder and read it back. A replay overwrites it."""
    path = f"{folder}/batch={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
