"""Failure handling: error logs, dead-letter publishing, counters and replay."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, expr

from feedlake.functions.sql import case_when, literal
from feedlake.operators import dead_letters, json_rows
from feedlake.operators.frames import Split, aggregate, with_columns
from feedlake.plans import loading
from feedlake.session import run_concurrently
from feedlake.sources import text_files
from feedlake.sources.table import BatchId, Table
from feedlake.sources.workspace import materialize, scratch_folder

DUPLICATED_KEYS = "duplicated-keys"
FAILED_MESSAGES = "total-failed-messages"

MessageSink = Callable[[DataFrame, BatchId | None], None]
"""A sink for rows with ``payload`` and ``attributes`` columns, such as a table's ``append``."""


def write_error_log(entries: DataFrame, error_path: str, shards: int | None = 1) -> int:
    """Append entries to the log under ``error_path`` as JSON lines and return the entry count.

    Each run writes ``shards`` files to its own folder, or one file per task if None. The count is
    observed in the write tasks, where Spark counts a retried task only once.
    """
    lines = dead_letters.to_log_lines(entries)
    observation = Observation()
    observed_df = (lines.repartition(shards) if shards else lines).observe(
        observation, count("*")
    )
    text_files.write_lines(observed_df, "line", f"{error_path}/run-{uuid.uuid4().hex}")
    return sum(observation.get.values())


def read_error_log(spark: SparkSession, error_path: str) -> DataFrame:
    """Read the log entries from all runs under ``error_path``."""
    return dead_letters.from_log_lines(
        text_files.read_lines(spark, f"{error_path}/run-*")
    )


def record_counter(
    counters: Table,
    name: str,
    value: int,
    input_rows: int,
    batch: BatchId | None = None,
) -> None:
    """Append one run's counter value to the counters table."""
    counter_df = counters.spark.range(1, numPartitions=1).selectExpr(
        f"{literal(name)} AS counter_name",
        f"{value}L AS counter_value",
        f"{input_rows}L AS input_rows",
    )
    counters.append(counter_df, batch)


def counter_totals(counters: Table) -> DataFrame:
    """Sum each counter's value and input row count across all runs."""
    aggs = {name: f"sum({name})" for name in ("counter_value", "input_rows")}
    return aggregate(counters.read(), ["counter_name"], aggs)


def publish_text_failures(
    failures: DataFrame,
    sink: MessageSink,
    dead_letter_table: Table,
    counters: Table,
    batch: BatchId | None = None,
) -> None:
    """Publish the envelopes whose ``origin`` is 'text' as messages and record their count.

    Envelopes without an original payload have no message body and go to ``dead_letter_table``.
    The input is read once and counted while the messages are materialized.
    """
    if counters.version().has(batch):
        return
    spark = failures.sparkSession
    is_text = "origin = 'text'"
    observation = Observation()
    published_count = count_if(expr(f"{is_text} AND original_payload IS NOT NULL"))
    observed_df = failures.observe(
        observation, published_count.alias("value"), count("*").alias("input_rows")
    )
    with scratch_folder(spark, "publish") as folder:
        messages = Split(
            materialize(
                dead_letters.to_messages(observed_df.where(is_text)).rows, folder
            )
        )
        run_concurrently(
            spark,
            [
                lambda: sink(messages.good, batch),
                lambda: loading.append_dead_letters(
                    messages.failed, dead_letter_table, batch
                ),
            ],
        )
    record_counter(counters, FAILED_MESSAGES, **observation.get, batch=batch)


def replay(
    failures: DataFrame, recovered_table: Table, dead_letter_table: Table
) -> DataFrame:
    """Reparse each distinct failure's original payload and return it with an ``outcome`` column.

    Rows that now parse are appended to ``recovered_table``. The rest return to the dead-letter
    table with their ``failure_key`` as an attribute. Failures already in their target table are
    skipped, so a replay is idempotent and safe to interrupt.
    """
    deduplicated = dead_letters.deduplicate_failures(failures.drop("payload"))
    reparsed = json_rows.with_fields(deduplicated, "string(original_payload)")
    outcome = case_when(
        [("original_payload IS NULL", "'lost'"), ("fields IS NULL", "'failed_again'")],
        otherwise="'recovered'",
    )
    results = materialize(with_columns(reparsed, {"outcome": outcome}))

    def exclude_existing(df: DataFrame, table: Table, key_expr: str) -> DataFrame:
        if not table.exists():
            return df
        existing_keys = table.read().selectExpr(f"{key_expr} AS failure_key")
        return df.join(existing_keys, "failure_key", "left_anti")

    recovered_df = results.where("outcome = 'recovered'").select(
        "failure_key", "event_time", "fields"
    )
    key_attribute = (
        "get(filter(attributes, entry -> entry.key = 'failure_key'), 0).value"
    )
    attributes_with_key = """map_concat(
        map_filter(coalesce(attributes, map()), (name, value) -> name != 'failure_key'),
        map('failure_key', failure_key))"""
    unrecovered_df = exclude_existing(
        results.where("outcome != 'recovered'"), dead_letter_table, key_attribute
    )
    dead_letter_df = dead_letters.to_rows(
        with_columns(unrecovered_df, {"attributes": attributes_with_key})
    )
    run_concurrently(
        failures.sparkSession,
        [
            lambda: recovered_table.append(
                exclude_existing(recovered_df, recovered_table, "failure_key")
            ),
            lambda: loading.append_dead_letters(dead_letter_df, dead_letter_table),
        ],
    )
    return results
