"""Append schemaless rows with schema evolution, adding a column for each new field.

The input is parsed once and spooled to the shared work folder. Only table and field names are
collected to the driver. A second pass writes the rows to all destination tables in one job.
"""

import dataclasses
import datetime
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from feedlake.functions import conversions, times
from feedlake.functions.column_types import field_name
from feedlake.functions.sql import Sql, alias_columns, case_when, identifier, is_in
from feedlake.operators import conform, dead_letters, envelopes, evolution, json_rows
from feedlake.operators.cdc import INGEST_DATE
from feedlake.operators.envelopes import HAS_FAILED
from feedlake.operators.frames import aggregate, union_all, with_columns
from feedlake.plans import loading
from feedlake.session import run_concurrently
from feedlake.sources.layout import PACKED_COLUMN, PACKED_COLUMN_TYPE
from feedlake.sources.table import BatchId, StagedLoad, Table
from feedlake.sources.warehouse import (
    SLOT_COLUMN,
    TableName,
    Warehouse,
    encode_table_id,
    encode_table_id_sql,
)
from feedlake.sources.workspace import materialize, scratch_folder

PLAIN_COLUMNS = 500
"""String columns past this limit are packed into a map so one very wide row does not slow others."""

_DESTINATION_COLUMNS = ("dataset_name", "table_name")
_DEAD_LETTER_COLUMNS = (
    "original_payload",
    "event_time",
    "attributes",
    "error_message",
    "stacktrace",
)

FirstSeen = dict[str, datetime.date | None]


@dataclass(frozen=True)
class EvolutionRules:
    """Table layout and schema evolution settings."""

    hints: evolution.TypeHints = field(default_factory=dict)
    first_columns: Iterable[StructField] = ()
    """Initial columns of a new table."""
    carried: Sequence[str] = ()
    """Passthrough columns stored with each row, such as a message ID."""
    by_day: bool = False
    """Whether new tables are partitioned by ``_ingest_date``, the UTC date of ``event_time``."""
    order: Sequence[str] = ()
    """Passthrough columns to sort each file by."""


@dataclass(frozen=True)
class Spool:
    """Routed envelopes materialized in the shared work folder."""

    rows: DataFrame
    destinations: Mapping[TableName, FirstSeen]
    """First-seen date of each field, for every table that receives valid envelopes."""

    def grown_schema(
        self, name: TableName, table: Table, rules: EvolutionRules
    ) -> StructType:
        """Return a destination's schema extended with the new fields in its envelopes."""
        version = table.version()
        missing_columns = (
            column
            for column in _metadata_column_names(table, rules)
            if column not in version.schema.names
        )
        metadata_columns = evolution.mark_metadata_columns(
            self.rows.schema[column] for column in missing_columns
        )
        base_schema = StructType(
            [*(version.schema or rules.first_columns), *metadata_columns]
        )
        return evolution.extend_schema(
            base_schema, self.destinations[name], rules.hints
        )


def _metadata_column_names(table: Table, rules: EvolutionRules) -> list[str]:
    return [*rules.carried, *([INGEST_DATE] if table.version().partition_by else [])]


@contextmanager
def spool(routed: DataFrame, rules: EvolutionRules) -> Iterator[Spool]:
    """Materialize routed envelopes until the context exits, and collect their tables and fields."""
    df = routed.selectExpr(
        *_DESTINATION_COLUMNS,
        *_DEAD_LETTER_COLUMNS,
        *map(identifier, rules.carried),
        "fields",
        f"{times.utc_date('event_time')} AS {INGEST_DATE}",
        f"{encode_table_id_sql(*_DESTINATION_COLUMNS)} AS {SLOT_COLUMN}",
    )
    with scratch_folder(routed.sparkSession, "spool") as folder:
        materialized = materialize(df, folder)
        valid_df = materialized.where(f"NOT {HAS_FAILED}")
        exploded = valid_df.selectExpr("*", "explode_outer(map_keys(fields)) AS _field")
        first_seen = aggregate(
            exploded, [*_DESTINATION_COLUMNS, "_field"], {"day": f"min({INGEST_DATE})"}
        )
        destinations: dict[TableName, FirstSeen] = defaultdict(dict)
        for dataset, table, name, day in first_seen.collect():
            destinations[dataset, table].update({} if name is None else {name: day})
        yield Spool(materialized, destinations)


def append_spool(
    spooled: Spool,
    warehouse: Warehouse,
    dead_letter_table: Table,
    rules: EvolutionRules,
    batch: BatchId | None = None,
) -> dict[TableName, Table]:
    """Append each destination's rows to its table and return the tables by name.

    A row that fails type conversion becomes a dead letter, but its fields still extend the schema.
    No destination is committed until all rows and dead letters have been written.
    Fields are packed into a map column until compaction promotes them to top-level columns.
    """
    spark = warehouse.spark
    partition_by = INGEST_DATE if rules.by_day else None
    tables = {
        name: warehouse.table(*name, partition_by) for name in spooled.destinations
    }
    schemas = {}
    schemas_by_partitioning = defaultdict(dict)
    for name, table in tables.items():
        schemas[name] = spooled.grown_schema(name, table, rules)
        schemas_by_partitioning[table.version().partition_by][name] = schemas[name]
    validated = envelopes.mark_failed(spooled.rows, _schema_mismatch_error(schemas))
    dead_letter_df = dead_letters.to_rows(validated.where(HAS_FAILED))
    write_group = partial(
        _write_multi_table, validated.where(f"NOT {HAS_FAILED}"), warehouse, rules
    )
    write_dead_letters = partial(
        loading.append_dead_letters, dead_letter_df, dead_letter_table, batch
    )
    write_tasks = (
        partial(write_group, *group) for group in schemas_by_partitioning.items()
    )
    _, *write_results = run_concurrently(spark, [write_dead_letters, *write_tasks])
    staged_loads = (
        (tables[name], load)
        for result in write_results
        for name, load in result.items()
    )
    run_concurrently(
        spark,
        [partial(_commit_by_day, table, load, batch) for table, load in staged_loads],
    )
    return tables


def _schema_mismatch_error(schemas: Mapping[TableName, StructType]) -> Sql:
    """Build the schema validation error expression. Tables with equal constraints share a check."""
    table_ids_by_error = defaultdict(list)
    for name, schema in schemas.items():
        data_columns = (column for column in schema if field_name(column) is not None)
        constrained_columns = [
            column for column in data_columns if not conform.accepts_any_text(column)
        ]
        if constrained_columns:
            table_ids_by_error[conform.field_error(constrained_columns)].append(
                encode_table_id(*name)
            )
    return case_when(
        (is_in(SLOT_COLUMN, table_ids), error_expr)
        for error_expr, table_ids in table_ids_by_error.items()
    )


def _write_multi_table(
    good: DataFrame,
    warehouse: Warehouse,
    rules: EvolutionRules,
    partition_by: str | None,
    schemas: Mapping[TableName, StructType],
) -> dict[TableName, StagedLoad]:
    fields_per_table = [schema.fields for schema in schemas.values()]
    common_columns = [
        column
        for column in rules.first_columns
        if all(column in fields for fields in fields_per_table)
    ]
    column_exprs = {
        column.name: conversions.convert(
            json_rows.field(field_name(column)), column.dataType
        )
        for column in common_columns
    }
    passthrough = map(
        identifier, [SLOT_COLUMN, *rules.carried, *filter(None, [partition_by])]
    )
    df = good.where(is_in(SLOT_COLUMN, (encode_table_id(*name) for name in schemas)))
    packed_df = df.selectExpr(
        *passthrough,
        *alias_columns(
            column_exprs | {PACKED_COLUMN: _fields_excluding(common_columns)}
        ),
    )
    return warehouse.write_together(packed_df, schemas, partition_by, rules.order)


def _fields_excluding(columns: Iterable[StructField]) -> Sql:
    excluded_names = (name for name in map(field_name, columns) if name is not None)
    predicate = f"_text IS NOT NULL AND NOT {is_in('_name', excluded_names)}"
    return f"map_filter(fields, (_name, _text) -> {predicate})"


def _commit_by_day(table: Table, load: StagedLoad, batch: BatchId | None) -> None:
    """Commit a load one date partition at a time, oldest first, with the schema as of that date.

    A backlog thus produces the same table versions as daily runs would, from a single write.
    """
    version = table.version()
    partitions = table.partitions(load.folders) if version.partition_by else []
    if len(partitions) < 2:
        table.commit(load, batch=batch)
        return
    new_columns = load.schema.fields[len(version.schema) :]
    added_dates = [
        column.metadata.get(evolution.ADDED_ON, "") for column in new_columns
    ]
    for index, (day, folder) in enumerate(partitions):
        num_deferred_columns = (
            0
            if index == len(partitions) - 1
            else sum(added_on > day for added_on in added_dates)
        )
        table.commit(
            StagedLoad(
                [folder],
                load.schema[: len(load.schema) - num_deferred_columns],
                packed=load.packed,
            ),
            batch=batch and dataclasses.replace(batch, part=index),
        )


def append_routed(
    routed: DataFrame,
    warehouse: Warehouse,
    dead_letter_table: Table,
    rules: EvolutionRules = EvolutionRules(),
    batch: BatchId | None = None,
) -> dict[TableName, Table]:
    """Append routed envelopes to their destination tables. Columns without hints are strings."""
    with spool(routed, rules) as spooled:
        return append_spool(spooled, warehouse, dead_letter_table, rules, batch)


def append_rows(
    parsed: DataFrame,
    table: Table,
    rules: EvolutionRules = EvolutionRules(),
    dead_letter_table: Table | None = None,
    batch: BatchId | None = None,
) -> None:
    """Append parsed envelopes to one table, handling dead letters as in :func:`append_spool`."""
    dead_letter_table = dead_letter_table or loading.dead_letter_table(table)
    with spool(
        with_columns(parsed, dict.fromkeys(_DESTINATION_COLUMNS, "''")), rules
    ) as spooled:
        schemas = (
            spooled.grown_schema(name, table, rules) for name in spooled.destinations
        )
        staged_loads = [
            _write_single_table(spooled.rows, table, schema, rules)
            for schema in schemas
        ]
        conversion_failures = [
            load.failed for load in staged_loads if load.failed is not None
        ]
        dead_letter_df = union_all(
            [dead_letters.to_rows(spooled.rows.where(HAS_FAILED)), *conversion_failures]
        )
        loading.append_dead_letters(dead_letter_df, dead_letter_table, batch)
    for load in staged_loads:
        _commit_by_day(table, load, batch)


def _write_single_table(
    spooled_df: DataFrame, table: Table, schema: StructType, rules: EvolutionRules
) -> StagedLoad:
    valid_df = spooled_df.where(f"NOT {HAS_FAILED}")
    passthrough = _metadata_column_names(table, rules)
    overflow_columns = (
        column for column in schema[PLAIN_COLUMNS:] if field_name(column) is not None
    )
    packed_names = {
        column.name for column in overflow_columns if conform.accepts_any_text(column)
    }
    physical_schema = StructType(
        [column for column in schema if column.name not in packed_names]
    )
    if packed_names:
        valid_df = with_columns(
            valid_df, {PACKED_COLUMN: _fields_excluding(physical_schema)}
        )
        physical_schema = physical_schema.add(PACKED_COLUMN, PACKED_COLUMN_TYPE)
        passthrough = [*passthrough, PACKED_COLUMN]
    load = table.write(
        conform.conform_fields(valid_df, physical_schema, passthrough),
        schema,
        rules.order,
    )
    return dataclasses.replace(load, packed=packed_names)


def read_fields(
    table: Table, passthrough: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Read the given passthrough columns and fields from a table, matching field names exactly.

    A field that has no column yet is returned as a NULL string.
    """
    column_by_field = {
        field_name(column): column.name for column in table.version().schema
    }
    existing_exprs = {
        name: identifier(column_by_field[name])
        for name in fields
        if name in column_by_field
    }
    df = table.read({*passthrough, *map(column_by_field.get, fields)})
    field_exprs = dict.fromkeys(fields, "string(NULL)") | existing_exprs
    return df.selectExpr(*map(identifier, passthrough), *alias_columns(field_exprs))


def append_records(
    records: DataFrame, table: Table, hints: evolution.TypeHints | None = None
) -> None:
    """Append typed records. New columns use their hinted type or string, not the source type."""
    schema = evolution.extend_schema(
        table.version().schema, dict.fromkeys(records.columns), hints
    )
    loading.load(conform.conform_to_schema(records, schema), table, schema=schema)
