"""Convert failed envelopes to dead-letter rows, bus messages and log entries, and report on them."""

from pyspark.sql import DataFrame

from feedlake.functions import json_text, times
from feedlake.functions.sql import Sql, alias_columns, named_struct
from feedlake.operators.envelopes import HAS_FAILED
from feedlake.operators.frames import Split, aggregate, with_columns
from feedlake.operators.skew import join_lookup

LOG_ENTRY_SCHEMA = "message STRING, stacktrace STRING, data STRING"


def attribute_records(attributes: Sql) -> Sql:
    """Convert a map to ``key``/``value`` structs sorted by key. NULL becomes an empty array."""
    return f"coalesce(sort_array(map_entries({attributes})), array())"


def dead_letter(error: Sql = "error_message") -> Sql:
    """Build a dead letter from an envelope's original payload and event time (not failure time)."""
    return _build_dead_letter(
        error, "original_payload", "event_time", "attributes", "stacktrace"
    )


def record_letter(error: Sql) -> Sql:
    """Build a dead letter for a typed row, using its JSON in place of an original payload."""
    payload = json_text.to_json("struct(*)")
    null_attributes = "cast(NULL AS MAP<STRING, STRING>)"
    return _build_dead_letter(
        error, payload, "current_timestamp()", null_attributes, "string(NULL)"
    )


def _build_dead_letter(
    error: Sql, payload: Sql, timestamp: Sql, attributes: Sql, stacktrace: Sql
) -> Sql:
    return named_struct(
        {
            "timestamp": times.floor_to_millis(timestamp),
            "payloadString": f"make_valid_utf8(string({payload}))",
            "payloadBytes": f"binary({payload})",
            "attributes": attribute_records(attributes),
            "errorMessage": error,
            "stacktrace": stacktrace,
        }
    )


def to_rows(envelopes_df: DataFrame) -> DataFrame:
    """Convert each envelope to a dead-letter row."""
    return envelopes_df.selectExpr(f"{dead_letter()} AS letter").selectExpr("letter.*")


def to_lines(dead_letters_df: DataFrame) -> DataFrame:
    """Convert stored dead letters to ``line`` and ``received_at`` so a loader can replay them."""
    replayable_df = dead_letters_df.where("payloadBytes IS NOT NULL")
    return replayable_df.selectExpr(
        "string(payloadBytes) AS line", "timestamp AS received_at"
    )


def quarantine(envelopes_df: DataFrame) -> Split:
    """Split the input into valid envelopes and dead letters for the failed ones."""
    return Split.where(envelopes_df, HAS_FAILED, dead_letter())


def quarantine_records(df: DataFrame, error: Sql) -> Split:
    """Keep typed rows where ``error`` is NULL and dead-letter the rest as JSON."""
    return Split.where(df, f"{error} IS NOT NULL", record_letter(error))


def to_messages(envelopes_df: DataFrame) -> Split:
    """Convert envelopes to bus messages: the original bytes, with time and error as attributes.

    Messages require a body, so envelopes with no original payload are dead-lettered instead.
    """
    utc_time = times.to_utc_ntz(times.floor_to_millis("event_time"))
    attributes = f"""map_filter(
        map('timestamp', {times.format_timestamp_ntz(utc_time, separator=" ")}, 'errorMessage', error_message),
        (name, value) -> value IS NOT NULL)"""
    return Split.where(envelopes_df, "original_payload IS NULL", dead_letter()).select(
        "binary(original_payload) AS payload", f"{attributes} AS attributes"
    )


def log_entry(message: Sql, data: Sql, stacktrace: Sql = "string(NULL)") -> Sql:
    """Build an error-log entry from an error message and the data that caused it."""
    return named_struct({"message": message, "stacktrace": stacktrace, "data": data})


def to_log_lines(entries_df: DataFrame) -> DataFrame:
    """Serialize each log entry as a JSON ``line``. A missing stack trace is an explicit null."""
    line = json_text.to_json("struct(message, stacktrace, data)", keep_nulls=True)
    return entries_df.selectExpr(f"{line} AS line")


def from_log_lines(lines_df: DataFrame) -> DataFrame:
    """Parse error-log lines into entries, keeping the raw text in ``log_line``."""
    parsed_df = lines_df.selectExpr(
        f"from_json(line, '{LOG_ENTRY_SCHEMA}') AS entry", "line"
    )
    return parsed_df.selectExpr("entry.*", "line AS log_line")


def deduplicate_failures(envelopes_df: DataFrame) -> DataFrame:
    """Deduplicate failures, keeping the lowest ``envelope_id`` and a count of ``copies``.

    Duplicates share the same ``origin``, event time and original payload. ``failure_key`` is a
    hash of these three values and is stable across runs.
    """
    dedup_key = "struct(origin, unix_micros(event_time) AS at, binary(original_payload) AS input)"
    keyed_df = envelopes_df.selectExpr(
        f"sha2({json_text.to_json(dedup_key)}, 256) AS failure_key",
        "struct(*) AS envelope",
    )
    aggs = {"envelope": "min_by(envelope, envelope.envelope_id)", "copies": "count(*)"}
    return aggregate(keyed_df, ["failure_key"], aggs).select(
        "envelope.*", "failure_key", "copies"
    )


def rank_causes(envelopes_df: DataFrame) -> DataFrame:
    """Compute the count, share and rank of each failure cause per UTC day and ``origin``.

    The cause is the error message up to its first colon. Messages can have very high cardinality,
    so ranks are computed over distinct counts. A day with n failures has under sqrt(2n) of those.
    """
    group_keys = ["failure_date", "origin"]
    labelled_df = with_columns(
        envelopes_df,
        {
            "failure_date": times.utc_date("event_time"),
            "cause": "coalesce(substring_index(error_message, ':', 1), '(none)')",
        },
    )
    metrics = {
        "failures": "count(*)",
        "first_at": "min(event_time)",
        "last_at": "max(event_time)",
    }
    # Pack the metrics so both branches below read the same column and can share one scan.
    packed_df = aggregate(
        labelled_df,
        [*group_keys, "cause"],
        {"measures": f"array({named_struct(metrics)})"},
    )
    causes_df = packed_df.selectExpr(*group_keys, "cause", "inline(measures)")
    day_window = "PARTITION BY failure_date, origin"
    window_exprs = {
        "day_share": f"failures / sum(failures * tied) OVER ({day_window})",
        "cause_rank": f"int(sum(tied) OVER ({day_window} ORDER BY failures DESC) - tied + 1)",
    }
    counts_df = aggregate(causes_df, [*group_keys, "failures"], {"tied": "count(*)"})
    ranks_df = counts_df.selectExpr(
        *group_keys, "failures", *alias_columns(window_exprs)
    )
    return join_lookup(causes_df, ranks_df, [*group_keys, "failures"])
