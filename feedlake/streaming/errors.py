"""Streaming error handling: publish failed records as messages and group them into incidents."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions import times
from feedlake.operators.frames import aggregate, with_columns
from feedlake.plans import errors
from feedlake.sources.table import BatchId, Table
from feedlake.streaming import batches
from feedlake.streaming.batches import Schedule

INCIDENT_GAP = datetime.timedelta(minutes=5)


def publish_text_failures(
    failures_df: DataFrame,
    sink: errors.MessageSink,
    quarantine_table: Table,
    counters_table: Table,
    schedule: Schedule,
) -> StreamingQuery:
    """Publish each micro-batch of failed text records to a sink and record the counts."""

    def publish_batch(batch_df: DataFrame, batch: BatchId) -> None:
        errors.publish_text_failures(
            batch_df, sink, quarantine_table, counters_table, batch
        )

    return batches.for_each_batch(failures_df, publish_batch, schedule)


def track_incidents(
    failures_df: DataFrame,
    slots_table: Table,
    schedule: Schedule,
    gap: datetime.timedelta = INCIDENT_GAP,
) -> StreamingQuery:
    """Aggregate failures per ``origin`` and upsert them into a table for :func:`read_incidents`.

    A session window would skew an entire outage onto one task. Failures are instead counted in
    tumbling windows (slots) of length ``gap``, so all failures in a slot belong to one incident.
    """
    gap_micros = gap // datetime.timedelta(microseconds=1)
    slot_stats_df = aggregate(
        with_columns(failures_df, {"slot": times.floor_time("event_time", gap_micros)}),
        ["origin", "slot"],
        {
            "first_at": "min(event_time)",
            "last_at": "max(event_time)",
            "quiet_after": f"timestamp_micros(unix_micros(max(event_time)) + {gap_micros}L)",
            "failures": "count(*)",
            "unexplained": "count_if(error_message IS NULL)",
        },
    )
    key_columns = ["origin", "slot"]
    return batches.for_each_update(
        slot_stats_df,
        lambda updates_df, batch: batches.upsert(
            updates_df, slots_table, key_columns, batch
        ),
        schedule,
    )


def read_incidents(slots_table: Table) -> DataFrame:
    """Sessionize failures by inactivity gap and return one row per incident.

    A late-arriving failure may merge two incidents. The window functions process one row per slot
    (288 per day by default), regardless of the number of failures.
    """
    window_spec = "OVER (PARTITION BY origin ORDER BY slot)"
    sessionized_df = (
        slots_table.read()
        .selectExpr("*", f"first_at > lag(quiet_after) {window_spec} AS follows_quiet")
        .selectExpr("*", f"count_if(follows_quiet) {window_spec} AS incident")
    )
    return aggregate(
        sessionized_df,
        ["origin", "incident"],
        {
            "first_at": "min(first_at)",
            "last_at": "max(last_at)",
            "failures": "sum(failures)",
            "unexplained": "sum(unexplained)",
        },
    ).drop("incident")
