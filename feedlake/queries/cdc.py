"""Queries for merging position CDC events into the replica and monitoring the change feed."""

import dataclasses
import datetime

from pyspark.sql import DataFrame, SparkSession

from feedlake.functions import json_text
from feedlake.functions.sql import is_in
from feedlake.functions.templates import fill_from_strings
from feedlake.operators import cdc, cdc_reports, change_messages, json_rows
from feedlake.operators.cdc import INGEST_DATE, MergeRules
from feedlake.plans.cdc import (
    append_to_staging,
    backfill,
    expire_staging,
    merge_batch,
    merge_into,
)
from feedlake.queries import inputs
from feedlake.queries.inputs import BUSINESS_DAY
from feedlake.sources.layout import BucketSpec

POSITION_RULES = MergeRules(keys=("id",), tie_breakers=("change_id",))
POSITION_BUCKETS = BucketSpec(POSITION_RULES.keys, 64)


def _read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read(spark, data_dir, "position_staging")


def _read_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read(spark, data_dir, "position_replica")


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_repartitioned(spark, data_dir, "change_messages")


def _run_merge(spark: SparkSession, data_dir: str, rules: MergeRules) -> DataFrame:
    table = inputs.new_table(spark, "positions")
    staging_df = _read_staging(spark, data_dir)
    replica_df = _read_replica(spark, data_dir)
    merge_into(table, staging_df, rules, BUSINESS_DAY, initial=replica_df)
    return table.read()


def cdc_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged changes within the retention window."""
    return cdc.filter_retained(
        _read_staging(spark, data_dir), POSITION_RULES, BUSINESS_DAY
    )


def cdc_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest retained change for each position."""
    return cdc.latest(cdc_retention(spark, data_dir), POSITION_RULES)


def cdc_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest retained change for each position into the replica table."""
    return _run_merge(spark, data_dir, POSITION_RULES)


def cdc_merge_listed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge only the share counts, keyed by account and symbol, with five-day retention."""
    keys = ("account_id", "stock_symbol")
    fields = (
        *keys,
        "shares",
        POSITION_RULES.time_column,
        POSITION_RULES.deleted_column,
    )
    rules = dataclasses.replace(
        POSITION_RULES, keys=keys, fields=fields, retention_days=5
    )
    return _run_merge(spark, data_dir, rules)


def cdc_merge_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a small incremental batch into the replica, rewriting only the affected buckets."""
    replica_table = inputs.new_table(spark, "positions", buckets=POSITION_BUCKETS)
    staging_table = inputs.new_table(spark, "position_log", partition_by=INGEST_DATE)
    staging_df = _read_staging(spark, data_dir)
    batch_df = inputs.read(spark, data_dir, "position_batch")
    append_to_staging(staging_table, staging_df, POSITION_RULES)
    merge_into(
        replica_table,
        staging_df,
        POSITION_RULES,
        BUSINESS_DAY,
        initial=_read_replica(spark, data_dir),
    )
    merge_batch(replica_table, staging_table, batch_df, POSITION_RULES, BUSINESS_DAY)
    merged_df = replica_table.read().selectExpr(
        "*", f"{POSITION_BUCKETS.of(batch_df.schema)} AS bucket"
    )
    is_affected = is_in("string(bucket)", sorted(replica_table.partitions_of(batch_df)))
    return merged_df.selectExpr("*", f"{is_affected} AS touched")


def cdc_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge and report the action it would take for each position."""
    replica_df = _read_replica(spark, data_dir)
    staging_df = _read_staging(spark, data_dir)
    return cdc_reports.merge_audit(replica_df, staging_df, POSITION_RULES, BUSINESS_DAY)


def cdc_replica_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the replica against a snapshot by position and column."""
    before_df = _read_replica(spark, data_dir)
    after_df = inputs.read(spark, data_dir, "position_snapshot")
    return cdc_reports.diff_snapshots(before_df, after_df, POSITION_RULES.keys)


def cdc_missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale positions that no future merge will correct."""
    replica_df = _read_replica(spark, data_dir)
    staging_df = _read_staging(spark, data_dir)
    return cdc_reports.find_missed_changes(
        replica_df, staging_df, POSITION_RULES, BUSINESS_DAY
    )


def cdc_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each position with its validity interval (SCD Type 2)."""
    columns = ["change_id", "shares", "avg_price", "status"]
    table = inputs.new_table(spark, "position_history")
    table.replace(
        cdc_reports.build_history(
            _read_staging(spark, data_dir), POSITION_RULES, columns
        )
    )
    return table.read()


def cdc_staging_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change log partitioned by ingest date, then drop expired partitions."""
    table = inputs.new_table(spark, "position_log", partition_by=INGEST_DATE)
    table.append(_read_staging(spark, data_dir))
    expire_staging(table, POSITION_RULES, BUSINESS_DAY)
    return table.read()


def cdc_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a week of missed merges into the replica, one day at a time."""
    table = inputs.new_table(spark, "positions")
    staging_df = _read_staging(spark, data_dir)
    replica_df = _read_replica(spark, data_dir)
    start_date = BUSINESS_DAY - datetime.timedelta(days=6)
    backfill(
        table, staging_df, start_date, BUSINESS_DAY, POSITION_RULES, initial=replica_df
    )
    return table.read()


def cdc_merge_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the staging table, replica table and merge fields for each message."""
    return change_messages.merge_requests(
        _read_messages(spark, data_dir),
        staging_template="{_metadata_schema}_staging.{_metadata_table}_log",
        replica_template="{_metadata_schema}.{_metadata_table}",
    )


def format_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a label template for each parseable message, substituting only string fields."""
    parsed_df = json_rows.with_document(
        _read_messages(spark, data_dir), "string(payload)"
    )
    template = "{_metadata_table}/{ID} is {status}"
    label = fill_from_strings(template, json_text.field_values("document"))
    return parsed_df.where("document IS NOT NULL").selectExpr(
        "message_id", f"{label} AS label"
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each source's fields were added, were removed or changed JSON type."""
    return change_messages.schema_drift(inputs.read(spark, data_dir, "change_messages"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: positions that account for at least 0.2% of all changes."""
    return cdc_reports.approx_hot_keys(_read_staging(spark, data_dir), "id")


def approx_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag from change to publication. The retention window must exceed it."""
    return change_messages.approx_replication_lag(_read_messages(spark, data_dir))
