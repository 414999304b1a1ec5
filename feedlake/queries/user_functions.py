"""Queries that apply the example UDFs in ``scripts/`` to feed lines and web beacons."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators import envelopes, user_functions
from feedlake.plans import loading
from feedlake.queries import inputs
from feedlake.sources.scripts import load_function

_ENVELOPE_COLUMNS = ("original_payload", "payload", "error_message", "stacktrace")


def failsafe_wrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap each beacon in an error-free envelope with its body as original and current payload."""
    wrapped_df = inputs.wrap_beacons(inputs.read(spark, data_dir, "web_beacons"))
    return wrapped_df.select("beacon_id", *_ENVELOPE_COLUMNS)


def udf_map_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each add-order line to a short summary and drop all other lines."""
    user_function = load_function(spark, inputs.SCRIPTS, "summarise_add")
    mapped_df = user_functions.map_text(
        inputs.read(spark, data_dir, "feed_lines"), "line", user_function
    )
    return mapped_df.select("line_id", "result_text")


def udf_map_failsafe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each beacon to its event and host, routing UDF failures to a separate table."""
    user_function = load_function(spark, inputs.SCRIPTS, "event_at_host")
    wrapped_df = inputs.wrap_beacons(
        inputs.read_repartitioned(spark, data_dir, "web_beacons")
    )
    mapped_df = user_functions.map_failsafe(wrapped_df, user_function).select(
        "beacon_id", *_ENVELOPE_COLUMNS
    )
    success_table = inputs.new_table(spark, "successes")
    failure_table = inputs.new_table(spark, "failures")
    loading.append_split(envelopes.split(mapped_df), success_table, failure_table)
    combined_df = success_table.read().union(failure_table.read())
    return combined_df.selectExpr(
        "beacon_id", f"{envelopes.HAS_FAILED} AS failed", *_ENVELOPE_COLUMNS
    )


def udf_flat_map_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat-map each beacon to one line per referenced symbol."""
    user_function = load_function(spark, inputs.SCRIPTS, "watched_symbols")
    beacons_df = inputs.read_repartitioned(spark, data_dir, "web_beacons")
    lines_df = user_functions.flat_map_text(beacons_df, "body", user_function)
    return lines_df.select("beacon_id", "line_number", "result_text")
