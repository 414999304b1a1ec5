"""Streaming deduplication, throttling and ingestion of bus messages and JSON records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions import times
from feedlake.functions.sql import identifier
from feedlake.functions.user_code import TextFunction
from feedlake.operators import json_rows, user_functions
from feedlake.operators.cdc import INGEST_DATE
from feedlake.operators.frames import with_columns
from feedlake.plans import evolving
from feedlake.plans.evolving import EvolutionRules
from feedlake.sources.table import BatchId, Table
from feedlake.streaming import batches
from feedlake.streaming.batches import Schedule


def deduplicate(
    df: DataFrame,
    key_columns: Sequence[str],
    time_column: str,
    table: Table,
    schedule: Schedule,
) -> StreamingQuery:
    """Append one row per key to a table, dropping duplicates no matter how late they arrive.

    All rows for a key must have the same timestamp, as message bus redeliveries do. Its UTC date is
    stored as ``_ingest_date``. Partition the table by that column so each micro-batch reads only
    the partitions for its own dates.
    """

    def append_batch(batch_df: DataFrame, batch: BatchId) -> None:
        batches.append_new_keys(
            batch_df, table, key_columns, batch, narrow_by=[INGEST_DATE, time_column]
        )

    dated_df = with_columns(df, {INGEST_DATE: times.utc_date(identifier(time_column))})
    return batches.for_each_batch(dated_df, append_batch, schedule)


def throttle_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    time_column: str,
    interval: str,
    table: Table,
    schedule: Schedule,
) -> StreamingQuery:
    """Keep one row per key in each tumbling window of ``interval``, adding ``interval_start``."""
    windowed_df = df.withColumn(
        "interval_start", window(time_column, interval)["start"]
    )
    return deduplicate(
        windowed_df, [*key_columns, "interval_start"], "interval_start", table, schedule
    )


def ingest_json(
    envelopes_df: DataFrame,
    table: Table,
    schedule: Schedule,
    *,
    function: TextFunction | None = None,
    rules: EvolutionRules = EvolutionRules(),
    dead_letter_table: Table | None = None,
) -> StreamingQuery:
    """Apply a user function to envelopes and append the results to a table with schema evolution.

    A record is dead-lettered if the function raises or the result is not a valid JSON row.
    """

    def append_batch(batch_df: DataFrame, batch: BatchId) -> None:
        parsed_df = json_rows.parse(user_functions.map_failsafe(batch_df, function))
        evolving.append_rows(parsed_df, table, rules, dead_letter_table, batch)

    return batches.for_each_batch(envelopes_df, append_batch, schedule)
