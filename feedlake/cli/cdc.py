"""Change data capture (CDC) commands that keep replica tables up to date."""

import dataclasses

from pyspark.sql import SparkSession

from feedlake.cli import options
from feedlake.cli.options import ParsedArgs, command, optional, required
from feedlake.operators import change_messages
from feedlake.operators.cdc import MergeRules
from feedlake.plans.cdc import backfill, expire_staging, merge_into
from feedlake.sources.file_streams import file_stream
from feedlake.sources.layout import BucketSpec
from feedlake.sources.table import Table
from feedlake.sources.warehouse import Warehouse
from feedlake.streaming import cdc

_TEMPLATE_FIELDS = (
    "staging_dataset",
    "staging_table",
    "replica_dataset",
    "replica_table",
)
_RETENTION_OPTIONS = (
    optional(
        "--retention-days",
        "how many days back a merge reads",
        type=int,
        default=MergeRules.retention_days,
    ),
    optional(
        "--as-of",
        "the day that retention counts from; by default today",
        type=options.day,
    ),
)
_MERGE_RULE_OPTIONS = (
    optional("--keys", "the key columns", nargs="+", default=MergeRules.keys),
    optional("--time-column", "the time of a change", default=MergeRules.time_column),
    optional(
        "--deleted-column",
        "the delete flag of a change",
        default=MergeRules.deleted_column,
    ),
    *_RETENTION_OPTIONS,
)


def _build_merge_rules(given: ParsedArgs) -> MergeRules:
    field_names = (field.name for field in dataclasses.fields(MergeRules))
    return MergeRules(
        **{name: getattr(given, name) for name in field_names if name in given}
    )


@command(
    required("--staging", "the change log, with its column _ingest_date"),
    required("--replica", "the folder of the replica table"),
    optional("--initial", "the rows to start from if the replica does not exist yet"),
    optional(
        "--partition-by", "a key column, so that merges rewrite only changed partitions"
    ),
    optional(
        "--buckets",
        "the same, with this many partitions derived from the keys",
        type=int,
    ),
    *_MERGE_RULE_OPTIONS,
    optional(
        "--fields",
        "the columns to write; by default all that both tables have",
        nargs="+",
    ),
    optional(
        "--tie-breakers",
        "columns that order otherwise equal changes",
        nargs="+",
        default=(),
    ),
    optional(
        "--since", "replay one merge for each day from this one on", type=options.day
    ),
)
def merge(spark: SparkSession, given: ParsedArgs) -> None:
    """Merge the latest change per key within the retention window into a replica."""
    buckets = BucketSpec(given.keys, given.buckets) if given.buckets else None
    replica = Table(spark, given.replica, given.partition_by, buckets=buckets)
    staging_df = options.read_rows(spark, given.staging)
    initial_df = options.read_rows(spark, given.initial) if given.initial else None
    if given.since:
        backfill(
            replica,
            staging_df,
            given.since,
            given.as_of,
            _build_merge_rules(given),
            initial=initial_df,
        )
    else:
        merge_into(
            replica,
            staging_df,
            _build_merge_rules(given),
            given.as_of,
            initial=initial_df,
        )


@command(
    required("--staging", "the folder of a day-partitioned staging table"),
    *_RETENTION_OPTIONS,
)
def expire(spark: SparkSession, given: ParsedArgs) -> None:
    """Drop staging table partitions older than the retention window."""
    expire_staging(Table(spark, given.staging), _build_merge_rules(given), given.as_of)


@command(
    required("--input", "a folder that receives Parquet files of change messages"),
    required("--warehouse", "the folder for the staging tables and the replicas"),
    required("--dead-letters", "the dead-letter table"),
    options.CHECKPOINT,
    options.INTERVAL,
    *(
        optional(
            f"--{name.replace('_', '-')}",
            "a name template; by default %(default)s",
            default=getattr(cdc.ReplicationConfig, name),
        )
        for name in _TEMPLATE_FIELDS
    ),
    *_MERGE_RULE_OPTIONS,
    optional(
        "--key-type",
        "the type of the key fields",
        default=cdc.ReplicationConfig.key_type,
    ),
    optional(
        "--buckets",
        "buckets per replica",
        type=int,
        default=cdc.ReplicationConfig.bucket_count,
    ),
    *options.USER_FUNCTION,
)
def replicate(spark: SparkSession, given: ParsedArgs) -> None:
    """Replicate every source table from a single stream of change messages.

    Each message has a message_id, a publish_time, a JSON payload as bytes, and attributes as a
    JSON object.
    """
    config = cdc.ReplicationConfig(
        Warehouse(spark, given.warehouse),
        Table(spark, given.dead_letters),
        **{name: getattr(given, name) for name in _TEMPLATE_FIELDS},
        rules=_build_merge_rules(given),
        key_type=given.key_type,
        function=options.load_user_function(spark, given),
        as_of=given.as_of,
        bucket_count=given.buckets,
    )
    messages_df = (
        file_stream(spark).schema(change_messages.MESSAGE_SCHEMA).parquet(given.input)
    )
    cdc.replicate(
        change_messages.wrap(messages_df), config, options.build_schedule(given)
    ).awaitTermination()


COMMANDS = (merge, expire, replicate)
