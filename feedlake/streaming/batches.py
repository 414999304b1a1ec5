"""Micro-batch stream processing with exactly-once table writes.

Spark replays the last batch after a restart. Each write is therefore tagged with the query ID and
batch number, so that tables can skip batches they have already committed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedlake.sources.table import BatchId, Table
from feedlake.sources.workspace import scratch_folder

BatchHandler = Callable[[DataFrame, BatchId], None]


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger settings for a streaming query."""

    checkpoint: str
    interval: str | None = None
    """Trigger interval, such as '5 minutes'. None processes all available data and then stops."""

    def apply_to(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure ``writer`` with this checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.option("checkpointLocation", self.checkpoint).trigger(**trigger)


def for_each_batch(
    stream_df: DataFrame, handler: BatchHandler, schedule: Schedule
) -> StreamingQuery:
    """Start a streaming query that calls ``handler`` with each micro-batch's new rows."""
    return _start_foreach_batch(stream_df.writeStream, handler, schedule)


def for_each_update(
    stream_df: DataFrame, handler: BatchHandler, schedule: Schedule
) -> StreamingQuery:
    """Start a streaming aggregation that calls ``handler`` with each batch's updated groups.

    Updates are first materialized in the shared work directory. This commits the new state exactly
    once, however often the handler reads them. It also lets the handler's joins run in the caller's
    session with adaptive query execution, which Spark disables in stateful streaming queries.
    """
    spark = stream_df.sparkSession

    def materialize_and_handle(updates_df: DataFrame, batch: BatchId) -> None:
        with scratch_folder(spark, "updates") as folder:
            updates_df.write.parquet(f"{folder}/rows")
            handler(
                spark.read.schema(updates_df.schema).parquet(f"{folder}/rows"), batch
            )

    return _start_foreach_batch(
        stream_df.writeStream.outputMode("update"), materialize_and_handle, schedule
    )


def _start_foreach_batch(
    writer: DataStreamWriter, handler: BatchHandler, schedule: Schedule
) -> StreamingQuery:
    def handle_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, BatchId(query_id or schedule.checkpoint, batch_number))

    return schedule.apply_to(writer.foreachBatch(handle_batch)).start()


def upsert(
    updates_df: DataFrame, table: Table, key_columns: Sequence[str], batch: BatchId
) -> None:
    """Upsert ``updates_df`` into a summary table, matching rows on ``key_columns``."""
    if table.exists():
        updates_df = updates_df.unionByName(
            table.read().join(updates_df, list(key_columns), "left_anti")
        )
    table.replace(updates_df, batch)


def append_new_keys(
    df: DataFrame,
    table: Table,
    key_columns: Sequence[str],
    batch: BatchId,
    *,
    narrow_by: Sequence[str],
) -> None:
    """Append one row for each key that is not already in the table.

    Rows are deduplicated against the table itself, so duplicates may arrive arbitrarily late.
    ``narrow_by`` lists date, timestamp or numeric columns that are constant for a given key. The
    scan is pruned to the partitions and row groups within the batch's range of these columns.
    """
    new_df = df.dropDuplicates(list(key_columns))
    if table.exists():
        range_exprs = (
            array(F.min(name), F.max(name)).alias(name) for name in narrow_by
        )
        (bounds,) = df.agg(*range_exprs).toArrow().to_pylist()
        existing_df = table.read()
        for name, (low, high) in bounds.items():
            existing_df = existing_df.where(col(name).between(low, high))
        new_df = new_df.join(existing_df, list(key_columns), "left_anti").select(
            *df.columns
        )
    table.append(new_df, batch)
