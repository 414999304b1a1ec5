"""Raw input tables for the built-in queries, as batch DataFrames, streams or text files."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from feedlake.functions.column_types import DECLARED_TYPE_KEY
from feedlake.operators import change_messages, envelopes, json_rows
from feedlake.sources import text_files
from feedlake.sources.file_streams import file_stream
from feedlake.sources.filesystem import packaged_file
from feedlake.sources.layout import BucketSpec
from feedlake.sources.parallelism import get_repartition_count
from feedlake.sources.table import Table
from feedlake.sources.workspace import new_work_folder
from feedlake.streaming.batches import Schedule

BUSINESS_DAY = datetime.date(2013, 4, 3)
"""The feed's trading date, and the last day of the week covered by the other tables."""

SCRIPTS = packaged_file("queries/scripts/*.py")
_MIN_JSON_BYTES_PER_TASK = 128 << 10

_POSITION_SCHEMA = """id BIGINT, account_id BIGINT, stock_symbol STRING, shares BIGINT, avg_price DOUBLE,
    status STRING, memo STRING, _metadata_timestamp TIMESTAMP_LTZ, _metadata_deleted BOOLEAN"""
SCHEMAS = {
    "feed_lines": """line_id BIGINT, file_name STRING, channel STRING, received_at TIMESTAMP_LTZ,
        line STRING""",
    "feed_codes": "code_set STRING, code STRING, description STRING",
    "change_messages": change_messages.MESSAGE_SCHEMA,
    "position_staging": f"change_id BIGINT, {_POSITION_SCHEMA}, _ingest_date DATE",
    "position_batch": f"change_id BIGINT, {_POSITION_SCHEMA}, _ingest_date DATE",
    "position_replica": _POSITION_SCHEMA,
    "position_snapshot": _POSITION_SCHEMA,
    "web_beacons": "beacon_id BIGINT, received_at TIMESTAMP_LTZ, body STRING",
    "entity_store": "namespace_id STRING, key_path STRING, properties STRING",
    "entity_lines": "line_id BIGINT, line STRING",
    "purge_lines": "line_id BIGINT, line STRING",
    "account_profiles": """account_id BIGINT, login STRING, display_name STRING, tier BIGINT,
        balance DOUBLE, active BOOLEAN, member_since TIMESTAMP_LTZ, opened_on DATE,
        reviewed_at TIMESTAMP_NTZ, notes STRING, photo BINARY, address STRING,
        credit_limit DECIMAL(12, 2)""",
    "failed_envelopes": """envelope_id BIGINT, event_time TIMESTAMP_LTZ, origin STRING,
        original_text STRING, original_bytes BINARY, attributes STRING, payload STRING,
        error_message STRING, stacktrace STRING""",
}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table as a file stream. Using a glob lets the path be a file or a directory."""
    return (
        file_stream(spark)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read`, but repartition so costly JSON work uses all cores, even for one file."""
    df = read(spark, data_dir, name)
    return _repartition_like(df, df)


def stream_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table as a stream, partitioned as in :func:`read_repartitioned`."""
    return _repartition_like(stream(spark, data_dir, name), read(spark, data_dir, name))


def _repartition_like(rows: DataFrame, reference_df: DataFrame) -> DataFrame:
    num_partitions = get_repartition_count(reference_df, _MIN_JSON_BYTES_PER_TASK)
    return rows.repartition(num_partitions) if num_partitions else rows


def write_as_text_files(
    spark: SparkSession, data_dir: str, name: str, column: str = "line"
) -> str:
    """Write a column's non-null values verbatim to text files and return their glob pattern."""
    output_dir = new_work_folder(spark, name)
    text_files.write_lines(
        read(spark, data_dir, name).dropna(subset=[column]), column, output_dir
    )
    return f"{output_dir}/part-*"


def new_table(
    spark: SparkSession,
    name: str,
    partition_by: str | None = None,
    buckets: BucketSpec | None = None,
) -> Table:
    """Return a handle to a new, unwritten table in its own work directory."""
    return Table(
        spark, f"{new_work_folder(spark, name)}/{name}", partition_by, buckets=buckets
    )


def available_now_schedule(spark: SparkSession) -> Schedule:
    """Return a schedule for a new stream that processes all available data and then stops."""
    return Schedule(new_work_folder(spark, "stream"))


def wrap_beacons(beacons_df: DataFrame) -> DataFrame:
    """Wrap web beacons in envelopes, with the ID as an attribute so dead letters retain it."""
    return envelopes.wrap(
        beacons_df, "body", "received_at", "map('beacon_id', string(beacon_id))"
    )


def wrap_failures(failures: DataFrame) -> DataFrame:
    """Convert stored failures to envelopes, selecting the original payload by ``origin``."""
    attributes_expr = "if(origin = 'message', attributes, NULL)"
    return json_rows.with_fields(
        failures, attributes_expr, name="attributes"
    ).selectExpr(
        "* EXCEPT (original_text, original_bytes)",
        "if(origin = 'message', original_bytes, binary(original_text)) AS original_payload",
    )


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the account table, tagging the JSON string column ``address`` as a RECORD."""
    profiles_df = read_repartitioned(spark, data_dir, "account_profiles")
    return profiles_df.withMetadata("address", {DECLARED_TYPE_KEY: "RECORD"})
