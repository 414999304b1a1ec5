"""Maintain replica tables from a change data capture (CDC) stream.

Each batch is first appended to staging. Each affected replica is then merged once, using all
retained changes for the affected keys, so changes may arrive out of order. Replicas are bucketed
by key, and a batch rewrites only the affected buckets.
"""

import dataclasses
import datetime
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions import conversions
from feedlake.functions.column_types import field_name, to_spark_type
from feedlake.functions.sql import alias_columns, case_when, identifier, literal
from feedlake.functions.templates import fill_template
from feedlake.functions.user_code import TextFunction
from feedlake.operators import (
    cdc,
    dead_letters,
    envelopes,
    evolution,
    json_rows,
    user_functions,
)
from feedlake.operators.cdc import INGEST_DATE, MergeRules
from feedlake.operators.change_messages import SCHEMA_FIELD, TABLE_FIELD
from feedlake.operators.conform import missing_value_error
from feedlake.operators.envelopes import HAS_FAILED
from feedlake.operators.frames import with_columns
from feedlake.operators.skew import join_lookup
from feedlake.plans import evolving
from feedlake.plans.cdc import KEY_GROUP, merge_batch
from feedlake.session import run_concurrently
from feedlake.sources.layout import BUCKET_COLUMN, PACKED_COLUMN, BucketSpec
from feedlake.sources.table import BatchId, Table
from feedlake.sources.warehouse import (
    SLOT_COLUMN,
    TableName,
    Warehouse,
    read_tables,
    encode_table_id_sql,
)
from feedlake.streaming import batches
from feedlake.streaming.batches import Schedule

MESSAGE_ID = "_message_id"
_REPLICA_COLUMNS = ("_replica_dataset", "_replica_table")


def merge_changes(
    changes_df: DataFrame,
    staging: Table,
    replica: Table,
    rules: MergeRules,
    schedule: Schedule,
    *,
    as_of: datetime.date | None = None,
    dead_letter_table: Table | None = None,
) -> StreamingQuery:
    """Merge a stream of typed changes into an existing replica, ideally one with ``buckets``.

    Changes missing a key, timestamp or delete flag are dead-lettered: they cannot be applied in a
    deterministic order, so the result would depend on batch boundaries.
    """
    error_expr = missing_value_error(
        [*rules.keys, rules.time_column, rules.deleted_column]
    )

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        validated = dead_letters.quarantine_records(batch_df, error_expr)
        options = {"dead_letter_table": dead_letter_table, "batch": batch}
        merge_batch(replica, staging, validated, rules, as_of, **options)

    return batches.for_each_batch(changes_df, process_batch, schedule)


@dataclass(frozen=True)
class ReplicationConfig:
    """Destinations and settings for database replication. Name templates may use any field."""

    warehouse: Warehouse
    dead_letters: Table
    staging_dataset: str = "{_metadata_schema}_staging"
    staging_table: str = "{_metadata_table}_log"
    replica_dataset: str = "{_metadata_schema}"
    replica_table: str = "{_metadata_table}"
    rules: MergeRules = MergeRules()
    key_type: str = "INT64"
    function: TextFunction | None = None
    """Transforms or drops each payload before it is parsed."""
    as_of: datetime.date | None = None
    bucket_count: int = 16
    """Buckets per replica, fixed at creation. Aim for a few gigabytes in the largest bucket."""

    @property
    def buckets(self) -> BucketSpec:
        """The bucketing spec for each replica."""
        return BucketSpec(list(self.rules.keys), self.bucket_count)

    @property
    def staging(self) -> Warehouse:
        """The staging tables, stored separately from the replicas to avoid name collisions."""
        return Warehouse(self.warehouse.spark, f"{self.warehouse.root}/staging")

    @property
    def replicas(self) -> Warehouse:
        """The replica tables."""
        return Warehouse(self.warehouse.spark, f"{self.warehouse.root}/replicas")

    @property
    def merge_rules(self) -> MergeRules:
        """Merge rules with the source in the key, as several sources may share one target table."""
        keys = (*self.rules.keys, SCHEMA_FIELD, TABLE_FIELD)
        return dataclasses.replace(self.rules, keys=keys, tie_breakers=[MESSAGE_ID])

    @property
    def required_fields(self) -> StructType:
        """The fields required in every change record. They are the first columns of every table."""
        field_types = {
            SCHEMA_FIELD: StringType(),
            TABLE_FIELD: StringType(),
            **dict.fromkeys(self.rules.keys, to_spark_type(self.key_type)),
            self.rules.time_column: TimestampType(),
            self.rules.deleted_column: BooleanType(),
        }
        return StructType(
            [StructField(name, data_type) for name, data_type in field_types.items()]
        )

    @property
    def new_replica_schema(self) -> StructType:
        """The initial replica schema: the required fields plus each row's latest message ID."""
        metadata_fields = evolution.mark_metadata_columns(
            [StructField(MESSAGE_ID, LongType())]
        )
        return StructType([*self.required_fields, *metadata_fields])


def replicate(
    wrapped: DataFrame, job: ReplicationConfig, schedule: Schedule
) -> StreamingQuery:
    """Replicate each source table from a stream of JSON change envelopes with a ``message_id``.

    Tables are created as new sources appear, and their schemas evolve to include new fields. The
    schedule's trigger interval determines how often replicas are merged.
    """
    return batches.for_each_batch(wrapped, partial(_replicate_batch, job), schedule)


def read_replicas(job: ReplicationConfig, fields: Sequence[str]) -> DataFrame:
    """Read all replicas, returning their common base columns followed by ``fields`` as strings."""
    base_schema = job.new_replica_schema
    df = read_tables(job.warehouse.spark, job.replicas.tables(), base_schema)
    field_exprs = {
        name: f"try_element_at({PACKED_COLUMN}, {literal(name)})" for name in fields
    }
    return df.selectExpr(
        *map(identifier, base_schema.names), *alias_columns(field_exprs)
    )


def _replicate_batch(
    job: ReplicationConfig, arrived: DataFrame, batch: BatchId
) -> None:
    evolution_rules = evolving.EvolutionRules(
        first_columns=job.required_fields,
        carried=[MESSAGE_ID, *_REPLICA_COLUMNS, KEY_GROUP],
        by_day=True,
        order=[KEY_GROUP],
    )
    with evolving.spool(_route_changes(job, arrived), evolution_rules) as spooled:
        staging_tables = evolving.append_spool(
            spooled, job.staging, job.dead_letters, evolution_rules, batch
        )
        new_changes_df = cdc.filter_retained(
            spooled.rows.where(f"NOT {HAS_FAILED}"), job.rules, job.as_of
        )
        routes_df = new_changes_df.select(
            "dataset_name", "table_name", *_REPLICA_COLUMNS, KEY_GROUP
        ).distinct()
        staging_by_replica = defaultdict(dict)
        affected_buckets = defaultdict(set)
        for route in routes_df.collect():
            staging_by_replica[route[2:4]][route[:2]] = staging_tables[route[:2]]
            affected_buckets[route[2:4]].add(str(route[KEY_GROUP]))
        if affected_buckets:
            _merge_replicas(
                job, new_changes_df, staging_by_replica, affected_buckets, batch
            )


def _build_required_field_exprs(job: ReplicationConfig) -> dict[str, str]:
    return {
        column.name: conversions.convert(
            f"nullif({json_rows.field(column.name)}, '')", column.dataType
        )
        for column in job.required_fields
    }


def _route_changes(job: ReplicationConfig, arrived: DataFrame) -> DataFrame:
    """Parse changes, mark invalid ones as failed, and assign each a staging table and replica."""
    if job.function:
        arrived = user_functions.map_failsafe(arrived, job.function)
    error_expr = case_when(
        (f"{expr} IS NULL", literal(f"Missing or invalid value: {name}"))
        for name, expr in _build_required_field_exprs(job).items()
    )
    templates = (
        job.staging_dataset,
        job.staging_table,
        job.replica_dataset,
        job.replica_table,
    )
    name_exprs = (fill_template(template, json_rows.field) for template in templates)
    routing_columns = dict(
        zip(("dataset_name", "table_name", *_REPLICA_COLUMNS), name_exprs, strict=True)
    )
    validated_df = envelopes.mark_failed(json_rows.parse(arrived), error_expr)
    bucket_expr = job.buckets.of(
        job.required_fields, _build_required_field_exprs(job).get
    )
    return with_columns(
        validated_df,
        routing_columns | {MESSAGE_ID: "bigint(message_id)", KEY_GROUP: bucket_expr},
    )


def _merge_replicas(
    job: ReplicationConfig,
    new_changes_df: DataFrame,
    staging_by_replica: Mapping[TableName, Mapping[TableName, Table]],
    affected_buckets: Mapping[TableName, set[str]],
    batch: BatchId,
) -> None:
    """Merge staged changes into the affected buckets of all replicas in a single job."""
    spark = new_changes_df.sparkSession
    base_schema = job.new_replica_schema
    replicas = {
        name: job.replicas.table(*name, buckets=job.buckets)
        for name in affected_buckets
    }
    schemas = {
        name: _evolve_replica_schema(job, replicas[name], staging_by_replica[name])
        for name in affected_buckets
    }
    rules = dataclasses.replace(
        job.merge_rules, keys=[*job.merge_rules.keys, SLOT_COLUMN]
    )
    replica_id_column = {SLOT_COLUMN: encode_table_id_sql(*_REPLICA_COLUMNS)}

    staging_tables = {
        name: table
        for tables in staging_by_replica.values()
        for name, table in tables.items()
    }
    metadata_schema = new_changes_df.select(
        *_REPLICA_COLUMNS, KEY_GROUP, INGEST_DATE
    ).schema
    staged_df = read_tables(
        spark, staging_tables, StructType([*base_schema, *metadata_schema])
    )
    pruned_df = staged_df.where(
        col(KEY_GROUP).isin(sorted(map(int, set().union(*affected_buckets.values()))))
    )
    changes_df = with_columns(
        cdc.filter_retained(pruned_df, rules, job.as_of), replica_id_column
    ).drop(*metadata_schema.names)
    keys_df = with_columns(
        new_changes_df, _build_required_field_exprs(job) | replica_id_column
    ).select(*map(identifier, rules.keys))
    changes_df = join_lookup(changes_df, keys_df.distinct(), rules.keys, "left_semi")

    if any(replica.exists() for replica in replicas.values()):
        merged_df = cdc.apply_changes(
            read_tables(spark, replicas, base_schema, affected_buckets),
            changes_df,
            rules,
        )
    else:
        merged_df = cdc.latest(changes_df, rules).where(
            f"NOT {identifier(rules.deleted_column)}"
        )
    bucketed_df = with_columns(merged_df, {BUCKET_COLUMN: job.buckets.of(base_schema)})
    loads = job.replicas.write_together(bucketed_df, schemas, BUCKET_COLUMN)
    commit_tasks = (
        partial(
            replicas[name].commit, load, replace=affected_buckets[name], batch=batch
        )
        for name, load in loads.items()
    )
    run_concurrently(spark, commit_tasks)


def _evolve_replica_schema(
    job: ReplicationConfig, replica: Table, staging_tables: Mapping[TableName, Table]
) -> StructType:
    """Return the replica's schema, extended with any new fields from its staging tables."""
    version = replica.version()
    if version.buckets != job.buckets:
        raise ValueError(
            f"{replica.path} was created with {version.buckets}, not {job.buckets}"
        )
    field_names = {
        field_name(column)
        for table in staging_tables.values()
        for column in table.version().schema
    }
    current_schema = version.schema or job.new_replica_schema
    return evolution.extend_schema(current_schema, dict.fromkeys(field_names - {None}))
