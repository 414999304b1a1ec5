"""Envelopes carry a record's untouched input beside its working value and its first error.

A step that cannot handle a record sets ``error_message`` instead of raising, and later steps leave
that error alone. The sink then turns failed envelopes into dead letters, from which the record can
be replayed exactly as it arrived.
"""

from pyspark.sql import DataFrame

from feedlake.functions.sql import Sql
from feedlake.operators.frames import Split, with_columns

HAS_FAILED = "error_message IS NOT NULL"


def wrap(
    df: DataFrame, raw_payload: Sql, event_time: Sql, attributes: Sql = "NULL"
) -> DataFrame:
    """Add the envelope columns to rows whose ``raw_payload`` is a string or binary value.

    ``original_payload`` holds the unmodified input, and ``payload`` starts as its string form.
    ``event_time`` is the record's timestamp, and ``attributes`` is a map of bus message headers.
    """
    return with_columns(
        df,
        {
            "original_payload": raw_payload,
            "payload": f"string({raw_payload})",
            "event_time": event_time,
            "attributes": f"cast({attributes} AS MAP<STRING, STRING>)",
            "error_message": "string(NULL)",
            "stacktrace": "string(NULL)",
        },
    )


def mark_failed(envelopes_df: DataFrame, error: Sql) -> DataFrame:
    """Mark envelopes as failed where ``error`` is not NULL, preserving any existing error."""
    return with_columns(
        envelopes_df, {"error_message": f"coalesce(error_message, {error})"}
    )


def split(envelopes_df: DataFrame) -> Split:
    """Split envelopes into successes and failures, keeping the envelope columns in both."""
    return Split.where(envelopes_df, HAS_FAILED, "struct(*)")
