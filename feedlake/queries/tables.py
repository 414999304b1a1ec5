"""Queries that load JSON and typed records into tables with fixed or evolving schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from feedlake.functions import times
from feedlake.operators import (
    change_messages,
    conform,
    dead_letters,
    envelopes,
    evolution,
    json_rows,
)
from feedlake.operators.cdc import INGEST_DATE
from feedlake.operators.change_messages import SCHEMA_FIELD, TABLE_FIELD
from feedlake.operators.frames import aggregate, union_all
from feedlake.plans import evolving, loading
from feedlake.plans.evolving import EvolutionRules
from feedlake.plans.profiling import profile_columns
from feedlake.queries import inputs
from feedlake.sources.filesystem import packaged_file
from feedlake.sources.schema_file import read_schema
from feedlake.sources.table import Table
from feedlake.sources.warehouse import Warehouse
from feedlake.sources.workspace import new_work_folder

_SCHEMA_EVOLUTION_COLUMNS = (
    "column_name",
    "column_position",
    "column_type",
    "added_on",
    "filled_rows",
)
_BEACON_ROUTING_FIELDS = ("site", "event")
_BEACON_HINTS = {
    "sent_at": "TIMESTAMP",
    "signed_in": "BOOLEAN",
    "amount": "FLOAT64",
    "visitor_id": "INT64",
    "retired": "BOOLEAN",
}


def _read_parsed_beacons(spark: SparkSession, data_dir: str) -> DataFrame:
    beacons_df = inputs.read_repartitioned(spark, data_dir, "web_beacons")
    return json_rows.parse(inputs.wrap_beacons(beacons_df))


def _read_parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    messages_df = inputs.read_repartitioned(spark, data_dir, "change_messages")
    return json_rows.parse(change_messages.wrap(messages_df))


def json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load web beacon files into a typed table defined by a schema file."""
    input_path = inputs.write_as_text_files(spark, data_dir, "web_beacons", "body")
    table = inputs.new_table(spark, "beacons")
    loading.load_json(spark, input_path, packaged_file("schemas/beacon.json"), table)
    return table.read()


def json_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each parseable JSON beacon into one row per field, with the value as a string."""
    parsed_df = json_rows.with_fields(
        inputs.read_repartitioned(spark, data_dir, "web_beacons"), "body"
    )
    return parsed_df.selectExpr(
        "beacon_id", "explode(fields) AS (field_name, field_text)"
    )


def json_to_rows_failsafe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of each parsed message, and the raw payload and error of each failure."""
    parsed_df = _read_parsed_messages(spark, data_dir).select(
        "message_id", "fields", "original_payload", "error_message"
    )
    success_table = inputs.new_table(spark, "rows")
    failure_table = inputs.new_table(spark, "failures")
    loading.append_split(
        envelopes.split(parsed_df).select("message_id", "fields"),
        success_table,
        failure_table,
    )
    fields_df = success_table.read().selectExpr(
        "message_id", "explode(fields) AS (field_name, field_text)"
    )
    return union_all([fields_df, failure_table.read().drop("fields")])


def _load_holdings(rows: DataFrame, table: Table, *, replace: bool) -> None:
    schema = read_schema(rows.sparkSession, packaged_file("schemas/holding.json"))
    loading.load(
        conform.conform_to_schema(rows, schema), table, schema=schema, replace=replace
    )


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions that have all required fields, reordered and cast to match a schema file."""
    schema = read_schema(spark, packaged_file("schemas/holding.json"))
    return conform.conform_to_schema(
        inputs.read(spark, data_dir, "position_replica"), schema
    ).good


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load replica positions into a new table, then overwrite them with the change log rows."""
    table = inputs.new_table(spark, "holdings")
    for source_name in ("position_replica", "position_staging"):
        _load_holdings(inputs.read(spark, data_dir, source_name), table, replace=True)
    return table.read()


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load replica positions into a new table, then append the change log rows."""
    table = inputs.new_table(spark, "holdings")
    for source_name in ("position_replica", "position_staging"):
        _load_holdings(inputs.read(spark, data_dir, source_name), table, replace=False)
    return table.read()


def table_day_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw messages in two batches, split at noon, and summarise each daily partition."""
    messages_df = inputs.read(spark, data_dir, "change_messages")
    table = inputs.new_table(spark, "messages", partition_by=INGEST_DATE)
    is_before_noon = f"publish_time < TIMESTAMP_LTZ'{inputs.BUSINESS_DAY} 12:00:00Z'"
    loading.append_by_day(messages_df.where(is_before_noon), table, "publish_time")
    loading.append_by_day(
        messages_df.where(f"NOT {is_before_noon}"), table, "publish_time"
    )
    return aggregate(
        table.read().withColumnRenamed(INGEST_DATE, "ingest_date"),
        ["ingest_date"],
        {
            "row_count": "count(*)",
            "message_count": "count(DISTINCT message_id)",
            "payload_bytes": "sum(coalesce(length(payload), 0))",
            "first_published": "min(publish_time)",
            "last_published": "max(publish_time)",
        },
    )


def _route_beacons(
    spark: SparkSession, data_dir: str, fixed_dataset: str | None
) -> DataFrame:
    routed_df = json_rows.route(
        _read_parsed_beacons(spark, data_dir), *_BEACON_ROUTING_FIELDS, fixed_dataset
    )
    stripped_df = json_rows.with_remainder(routed_df, "payload", _BEACON_ROUTING_FIELDS)
    split_result = dead_letters.quarantine(stripped_df).select(
        "beacon_id",
        "dataset_name",
        "table_name",
        "array_join(sort_array(map_keys(fields)), ',') AS field_names",
        "remainder AS row_json",
    )
    table = inputs.new_table(spark, "routed")
    loading.load(split_result, table)
    return table.read()


def route_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route beacons to a dataset by site and a table by event, dropping both routing fields."""
    return _route_beacons(spark, data_dir, fixed_dataset=None)


def route_fixed_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route beacons to per-event tables in the 'web' dataset, regardless of site."""
    return _route_beacons(spark, data_dir, fixed_dataset="web")


def _append_routed(
    routed_df: DataFrame, rules: EvolutionRules
) -> dict[tuple[str, str], Table]:
    spark = routed_df.sparkSession
    warehouse = Warehouse(spark, new_work_folder(spark, "warehouse"))
    return evolving.append_routed(
        routed_df, warehouse, inputs.new_table(spark, "dead_letters"), rules
    )


def table_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out beacons to string-typed tables by site and event, then profile those tables."""
    routed_df = json_rows.route(
        _read_parsed_beacons(spark, data_dir), *_BEACON_ROUTING_FIELDS
    )
    profile_df = profile_columns(spark, _append_routed(routed_df, EvolutionRules()))
    return profile_df.drop("column_position", "column_type", "added_on")


def table_evolve_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append daily changes to one table per source and report each table's schema evolution."""
    routed_df = json_rows.route(
        _read_parsed_messages(spark, data_dir), SCHEMA_FIELD, TABLE_FIELD
    )
    tables = _append_routed(
        routed_df, EvolutionRules(evolution.CHANGE_LOG_HINTS, by_day=True)
    )
    return profile_columns(spark, tables).select(
        "dataset_name", "table_name", *_SCHEMA_EVOLUTION_COLUMNS
    )


def table_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append daily beacons to a two-column table and report its schema evolution."""
    table = inputs.new_table(spark, "beacons", partition_by=INGEST_DATE)
    table.create(
        StructType().add("event", StringType()).add("visitor_id", StringType())
    )
    evolving.append_rows(
        _read_parsed_beacons(spark, data_dir), table, EvolutionRules(_BEACON_HINTS)
    )
    return profile_columns(spark, {("web", "beacons"): table}).select(
        *_SCHEMA_EVOLUTION_COLUMNS
    )


def json_type_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a column type for each beacon field and count the rows that type would reject."""
    beacons_df = inputs.read_repartitioned(spark, data_dir, "web_beacons")
    return evolution.suggest_hints(json_rows.with_fields(beacons_df, "body"))


def table_evolve_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the typed change log to a positions table, adding the log's two extra columns."""
    table = inputs.new_table(spark, "positions")
    table.append(inputs.read(spark, data_dir, "position_replica"))
    changes_df = inputs.read(spark, data_dir, "position_staging")
    evolving.append_records(
        changes_df, table, hints={"change_id": "INT64", "shares": "STRING"}
    )
    return table.read()


def _read_beacons_with_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    beacons_df = json_rows.with_document(
        inputs.read_repartitioned(spark, data_dir, "web_beacons"), "body"
    )
    minute_expr = (
        f"{times.floor_time('received_at', times.MICROS_PER_MINUTE)} AS minute_start"
    )
    return beacons_df.where("document IS NOT NULL").selectExpr(
        "beacon_id", "body", minute_expr
    )


def combine_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine parseable beacons into one batch per minute for bulk delivery."""
    return json_rows.combine_lines(
        _read_beacons_with_minute(spark, data_dir), "body", ["minute_start"]
    )


def combine_json_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each minute's parseable beacons into size-limited batches, regardless of volume."""
    beacons_df = _read_beacons_with_minute(spark, data_dir)
    return json_rows.combine_in_parts(beacons_df, "body", "beacon_id", ["minute_start"])
