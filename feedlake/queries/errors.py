"""Queries for storing, publishing, replaying and analysing upstream job failures."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.models import error_groups
from feedlake.operators import change_messages, dead_letters
from feedlake.plans import entities, errors, loading
from feedlake.plans.entities import EntityStore
from feedlake.queries import inputs
from feedlake.sources.workspace import new_work_folder
from feedlake.streaming.errors import publish_text_failures

_MESSAGE_COLUMNS = (
    "payload",
    "try_element_at(attributes, 'timestamp') AS timestamp_attribute",
    "try_element_at(attributes, 'errorMessage') AS error_attribute",
    "size(attributes) AS attribute_count",
)


def _read_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.wrap_failures(inputs.read(spark, data_dir, "failed_envelopes"))


def _stored(dead_letters_df: DataFrame) -> DataFrame:
    table = loading.dead_letter_table(
        inputs.new_table(dead_letters_df.sparkSession, "output")
    )
    loading.append_dead_letters(dead_letters_df, table)
    return table.read()


def _read_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    failures_df = _read_failures(spark, data_dir).dropna(
        subset=["error_message", "payload"]
    )
    return failures_df.selectExpr(
        "error_message AS message", "stacktrace", "payload AS data"
    )


def attributes_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each change message's attributes to an array of key-value records."""
    envelopes_df = change_messages.wrap(inputs.read(spark, data_dir, "change_messages"))
    records_expr = dead_letters.attribute_records("attributes")
    return envelopes_df.selectExpr("message_id", f"{records_expr} AS attributes")


def dead_letter_message_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dead-letter rows for failed bus messages, with their original bytes and attributes."""
    return dead_letters.to_rows(
        _read_failures(spark, data_dir).where("origin = 'message'")
    )


def dead_letter_string_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dead-letter rows for failed text records, with their original text."""
    return dead_letters.to_rows(
        _read_failures(spark, data_dir).where("origin = 'text'")
    )


def dead_letter_message_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the failed bus messages to a new dead-letter table."""
    return _stored(dead_letter_message_rows(spark, data_dir))


def dead_letter_string_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the failed text records to a new dead-letter table, named after the output table."""
    return _stored(dead_letter_string_rows(spark, data_dir))


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bus message for each failed text record that still has its original payload."""
    split = dead_letters.to_messages(
        _read_failures(spark, data_dir).where("origin = 'text'")
    )
    return split.good.selectExpr(*_MESSAGE_COLUMNS)


def dead_letter_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a stream of failed text records as messages, using a directory as the topic."""
    failures_df = inputs.wrap_failures(
        inputs.stream(spark, data_dir, "failed_envelopes")
    )
    topic_table = inputs.new_table(spark, "topic")
    counters_table = inputs.new_table(spark, "counters")
    quarantine_table = loading.dead_letter_table(topic_table)
    schedule = inputs.available_now_schedule(spark)
    publish_text_failures(
        failures_df, topic_table.append, quarantine_table, counters_table, schedule
    ).awaitTermination()
    return topic_table.read().selectExpr(*_MESSAGE_COLUMNS)


def error_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip failures that have an error message and payload through JSON log lines."""
    return dead_letters.from_log_lines(
        dead_letters.to_log_lines(_read_log_entries(spark, data_dir))
    )


def error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log failures with an error message and payload, one shard per task, and read them back."""
    entries_df = _read_log_entries(spark, data_dir)
    error_path = new_work_folder(spark, "errors")
    errors.write_error_log(entries_df, error_path, shards=None)
    return errors.read_error_log(spark, error_path)


def error_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import entities, publish dead letters and return the counter totals from both jobs."""
    counters_table = inputs.new_table(spark, "counters")
    topic_table = inputs.new_table(spark, "topic")
    store = EntityStore(inputs.new_table(spark, "entities"), counters=counters_table)
    entities.import_lines(
        store, inputs.read_repartitioned(spark, data_dir, "entity_lines")
    )
    quarantine_table = loading.dead_letter_table(topic_table)
    errors.publish_text_failures(
        _read_failures(spark, data_dir),
        topic_table.append,
        quarantine_table,
        counters_table,
    )
    return errors.counter_totals(counters_table)


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each distinct failure from its original payload and report the outcome."""
    recovered_table = inputs.new_table(spark, "recovered")
    failures_df = _read_failures(spark, data_dir)
    rejected_table = loading.dead_letter_table(recovered_table)
    return errors.replay(failures_df, recovered_table, rejected_table).selectExpr(
        "envelope_id",
        "origin",
        "copies",
        "outcome",
        "array_join(sort_array(map_keys(fields)), ',') AS field_names",
    )


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank failure causes for each day."""
    return dead_letters.rank_causes(_read_failures(spark, data_dir))


def learned_error_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each failure to a root-cause group, with its message template and throw site."""
    grouped_df = error_groups.group_failures(_read_failures(spark, data_dir))
    return grouped_df.select(
        "envelope_id", "group_id", "template", "thrown_at", "group_size"
    )
