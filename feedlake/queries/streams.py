"""Streaming queries that each process all available data in a raw table and then stop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType

from feedlake.functions import entity_values
from feedlake.functions.sql import literal
from feedlake.operators import change_messages, entities, evolution, json_rows
from feedlake.operators.cdc import INGEST_DATE
from feedlake.operators.frames import union_all
from feedlake.plans import loading
from feedlake.plans.cdc import seed_replica
from feedlake.plans.entities import EntityStore
from feedlake.plans.evolving import EvolutionRules, read_fields
from feedlake.plans.feed import FeedLoadConfig
from feedlake.queries import inputs
from feedlake.queries.cdc import POSITION_BUCKETS, POSITION_RULES
from feedlake.queries.inputs import BUSINESS_DAY, available_now_schedule
from feedlake.sources import text_files
from feedlake.sources.layout import BucketSpec
from feedlake.sources.scripts import load_function
from feedlake.sources.warehouse import Warehouse
from feedlake.sources.workspace import new_work_folder
from feedlake.streaming import (
    archive,
    cdc,
    entity_sync,
    errors,
    feed,
    messages,
    publish,
)


def stream_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append feed files to the 24-column table as they arrive in a directory."""
    lines_df = text_files.stream_lines(
        spark, inputs.write_as_text_files(spark, data_dir, "feed_lines")
    )
    codes_df = inputs.read(spark, data_dir, "feed_codes")
    config = FeedLoadConfig(
        inputs.new_table(spark, "book"), BUSINESS_DAY, codes=codes_df
    )
    feed.load_feed(lines_df, config, available_now_schedule(spark)).awaitTermination()
    return config.table.read()


def stream_feed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, invalid and late lines per channel in 5-minute windows sliding by 1 minute."""
    lines_df = inputs.stream(spark, data_dir, "feed_lines")
    rates_table = inputs.new_table(spark, "rates")
    feed.monitor_channels(
        lines_df, rates_table, BUSINESS_DAY, available_now_schedule(spark)
    ).awaitTermination()
    return rates_table.read()


def stream_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current open orders from the streaming feed."""
    lines_df = inputs.stream(spark, data_dir, "feed_lines")
    orders_table = inputs.new_table(spark, "book")
    feed.track_open_orders(
        lines_df, orders_table, available_now_schedule(spark)
    ).awaitTermination()
    return feed.read_open_orders(orders_table)


def stream_quick_cancels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders that are deleted within one second of being added."""
    lines_df = inputs.stream(spark, data_dir, "feed_lines")
    table = inputs.new_table(spark, "cancels")
    feed.flag_quick_cancels(
        lines_df, table, available_now_schedule(spark)
    ).awaitTermination()
    return table.read()


def stream_windowed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed as text files in one-minute arrival windows and summarise each window."""
    lines_df = inputs.stream(spark, data_dir, "feed_lines")
    archive_dir = new_work_folder(spark, "archive")
    schedule = available_now_schedule(spark)
    archive.write_windowed_files(
        lines_df, archive_dir, schedule, shards=None
    ).awaitTermination()
    return archive.summarise_windows(archive.read_windowed_files(spark, archive_dir))


def stream_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest non-heartbeat beacons with schema evolution and return loaded and dead-letter rows."""
    beacons_df = inputs.wrap_beacons(
        inputs.stream_repartitioned(spark, data_dir, "web_beacons")
    )
    table = inputs.new_table(spark, "beacons")
    table.create(evolution.mark_metadata_columns(beacons_df.select("beacon_id").schema))
    messages.ingest_json(
        beacons_df,
        table,
        available_now_schedule(spark),
        function=load_function(spark, inputs.SCRIPTS, "drop_heartbeats"),
        rules=EvolutionRules(carried=["beacon_id"]),
    ).awaitTermination()
    fields_df = read_fields(table, ["beacon_id"], ["event", "visitor_id", "branch"])
    loaded_df = fields_df.selectExpr(
        "beacon_id", "'loaded' AS outcome", "* EXCEPT (beacon_id)"
    )
    dead_letters_df = loading.dead_letter_table(table).read()
    failed_df = dead_letters_df.selectExpr(
        "bigint(map_from_entries(attributes).beacon_id) AS beacon_id",
        "'dead_letter' AS outcome",
        "payloadString AS original_payload",
    )
    return union_all([loaded_df, failed_df])


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bus messages by ID, regardless of how often or how late they are redelivered."""
    deliveries_df = inputs.stream(spark, data_dir, "change_messages")
    table = inputs.new_table(spark, "messages", partition_by=INGEST_DATE)
    messages.deduplicate(
        deliveries_df,
        ["message_id"],
        "publish_time",
        table,
        available_now_schedule(spark),
    ).awaitTermination()
    attribute_count_expr = (
        "coalesce(array_size(map_keys(fields)), 0) AS attribute_count"
    )
    deduplicated_df = json_rows.with_fields(table.read(), "attributes")
    return deduplicated_df.selectExpr(
        "message_id", "publish_time", "payload", attribute_count_expr
    )


def stream_one_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle changes to one merge request per replica table per five-minute interval."""
    changes_df = change_messages.with_source(
        inputs.stream_repartitioned(spark, data_dir, "change_messages")
    )
    requests_df = changes_df.selectExpr(
        "concat(source_schema, '.', source_table) AS replica_table",
        "publish_time",
        "message_id",
    )
    table = inputs.new_table(spark, "merge_requests")
    messages.throttle_per_key(
        requests_df,
        ["replica_table"],
        "publish_time",
        "5 minutes",
        table,
        available_now_schedule(spark),
    ).awaitTermination()
    return table.read().select("replica_table", "interval_start", "message_id")


def stream_cdc_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the position CDC stream into a replica with one row per position."""
    replica = inputs.new_table(spark, "positions", buckets=POSITION_BUCKETS)
    dead_letter_table = inputs.new_table(spark, "dead_letters")
    seed_replica(
        inputs.read(spark, data_dir, "position_replica"),
        replica,
        POSITION_RULES,
        dead_letter_table,
    )
    cdc.merge_changes(
        inputs.stream(spark, data_dir, "position_staging"),
        inputs.new_table(spark, "position_log", partition_by=INGEST_DATE),
        replica,
        POSITION_RULES,
        available_now_schedule(spark),
        as_of=BUSINESS_DAY,
        dead_letter_table=dead_letter_table,
    ).awaitTermination()
    return replica.read()


def stream_cdc_replicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate each source table from raw CDC messages and return the rows of all replicas."""
    changes_df = change_messages.wrap(
        inputs.stream_repartitioned(spark, data_dir, "change_messages")
    )
    config = cdc.ReplicationConfig(
        Warehouse(spark, new_work_folder(spark, "warehouse")),
        inputs.new_table(spark, "dead_letters"),
        as_of=BUSINESS_DAY,
    )
    cdc.replicate(changes_df, config, available_now_schedule(spark)).awaitTermination()
    fields = ("account_id", "status", "amount", "margin_class")
    metadata_columns = (
        "source_schema",
        "source_table",
        "id",
        "changed_at",
        "deleted",
        "message_id",
    )
    return (
        cdc.read_replicas(config, fields)
        .toDF(*metadata_columns, *fields)
        .drop("deleted")
    )


def stream_entity_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the position CDC stream to the entity store, with one retail entity per position."""
    table = inputs.new_table(spark, "entities", buckets=BucketSpec(entities.KEY, 16))
    store = EntityStore(table, inputs.read(spark, data_dir, "entity_store"))
    columns = ("account_id", "stock_symbol", "shares", "avg_price", "status", "memo")
    entity_sync.sync(
        inputs.stream(spark, data_dir, "position_staging"),
        inputs.new_table(spark, "position_log"),
        store,
        entity_sync.EntityMapping("Position", "retail", columns, POSITION_RULES),
        available_now_schedule(spark),
    ).awaitTermination()
    output_columns = {
        "property_names": entities.PROPERTY_NAMES,
        "shares": entity_values.property_value("shares", LongType(), "integerValue"),
        "status": entity_values.property_value("status", StringType(), "stringValue"),
        "unindexed_count": entity_values.unindexed_count(),
    }
    return entities.flatten(entities.with_document(store.read()), output_columns)


def stream_publish_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish beacons as named files, with up to three shards per batch and two-hour window."""
    beacons_df = inputs.stream(spark, data_dir, "web_beacons").withColumnRenamed(
        "body", "line"
    )
    target = publish.PublishTarget(
        new_work_folder(spark, "published"), suffix=".json", max_shards=3, window="2h"
    )
    publish.publish_lines(
        beacons_df, target, available_now_schedule(spark)
    ).awaitTermination()
    timestamp_expr = f"substr(file_name, {len(target.prefix) + 1}, 15) || 'Z'"
    window_start_expr = f"to_timestamp_ltz({timestamp_expr}, {literal("yyyyMMdd'T'HHmmssX")}) AS window_start"
    return text_files.read_lines(spark, target.folder).selectExpr(
        "file_name", window_start_expr, "line"
    )


def stream_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise the failure stream into incidents using a five-minute inactivity gap."""
    failures_df = inputs.stream(spark, data_dir, "failed_envelopes")
    slots_table = inputs.new_table(spark, "failure_slots")
    errors.track_incidents(
        failures_df, slots_table, available_now_schedule(spark)
    ).awaitTermination()
    return errors.read_incidents(slots_table)
