"""Sync an entity store from a stream of typed change data capture (CDC) records."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions import entity_values
from feedlake.functions.sql import Sql, identifier
from feedlake.operators import cdc, dead_letters, entities
from feedlake.operators.cdc import MergeRules
from feedlake.operators.conform import missing_value_error
from feedlake.operators.entities import STORE_COLUMNS
from feedlake.operators.entity_conversion import rows_to_entities
from feedlake.plans.cdc import append_to_staging, read_staging_for_keys
from feedlake.plans.entities import EntityStore
from feedlake.sources.table import BatchId, Table
from feedlake.sources.workspace import materialize, scratch_folder
from feedlake.streaming import batches
from feedlake.streaming.batches import Schedule


@dataclass(frozen=True)
class EntityMapping:
    """Mapping from CDC rows to entities. The single key column in ``rules`` is the entity name."""

    kind: str
    namespace: str
    properties: Sequence[str]
    rules: MergeRules

    def __post_init__(self) -> None:
        if len(self.rules.keys) != 1:
            raise ValueError("An entity is named by exactly one key column")

    def entities(self, rows: DataFrame) -> DataFrame:
        selected_df = rows.select(
            *map(identifier, [*self.rules.keys, *self.properties])
        )
        entities_df = rows_to_entities(
            selected_df, self.kind, *self.rules.keys, self.namespace
        )
        return entities_df.select(*STORE_COLUMNS)

    def error(self, changes: DataFrame) -> Sql:
        """Return a SQL expression for a change's first validation error, or NULL if it is valid."""
        (key,), schema = self.rules.keys, changes.schema
        errors = [
            missing_value_error(
                [key, self.rules.time_column, self.rules.deleted_column]
            ),
            entity_values.key_error(identifier(key), schema[key]),
            *(
                entity_values.property_error(identifier(name), schema[name])
                for name in self.properties
            ),
        ]
        return f"coalesce({', '.join(errors)})"


def sync(
    changes: DataFrame,
    staging: Table,
    store: EntityStore,
    mapping: EntityMapping,
    schedule: Schedule,
) -> StreamingQuery:
    """Start a streaming query that upserts or deletes entities using the latest change per key.

    Changes are retained in ``staging`` indefinitely so that a late-arriving change never recreates
    a deleted entity. Invalid changes go to the store's dead-letter table. If the store's table has
    ``buckets``, each micro-batch rewrites only the affected buckets.
    """
    rules = mapping.rules
    table = store.table
    error_expr = mapping.error(changes)
    if not table.exists():
        table.replace(store.read())

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if table.version().has(batch_id):
            return
        validated = dead_letters.quarantine_records(batch_df, error_expr)
        append_to_staging(
            staging,
            validated,
            rules,
            dead_letter_table=store.dead_letters,
            batch=batch_id,
        )
        with scratch_folder(batch_df.sparkSession, "sync") as temp_dir:
            latest_df = materialize(
                cdc.latest(
                    read_staging_for_keys(staging, validated.good, rules), rules
                ),
                temp_dir,
            )
            changed_df = mapping.entities(latest_df)
            upserts_df = mapping.entities(
                latest_df.where(f"NOT {identifier(rules.deleted_column)}")
            )
            partitions = (
                table.partitions_of(changed_df) if table.version().buckets else None
            )
            updated_df = entities.delete(
                table.read(partitions=partitions), changed_df
            ).union(upserts_df)
            table.commit(
                table.write(updated_df),
                replace=partitions is None or partitions,
                batch=batch_id,
            )

    return batches.for_each_batch(changes, process_batch, schedule)
