"""Jobs that load, update and export an entity store.

Each job updates the store in a single atomic commit, after writing its logs. An interrupted job
therefore loses no entities, and rerunning it produces the same store.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedlake.functions import json_text
from feedlake.functions.sql import Sql, literal
from feedlake.functions.user_code import TextFunction
from feedlake.operators import (
    dead_letters,
    entities,
    entity_conversion,
    entity_links,
    entity_shapes,
    envelopes,
    user_functions,
)
from feedlake.operators.entities import KEY, STORE_COLUMNS
from feedlake.plans import errors, loading
from feedlake.session import run_concurrently
from feedlake.sources import text_files
from feedlake.sources.table import Table
from feedlake.sources.workspace import materialize, materialize_counting, scratch_folder


@dataclass(frozen=True)
class EntityStore:
    """An entity table and the destinations where jobs report rejected records."""

    table: Table
    initial: DataFrame | None = None
    """Contents of the store until its table is first written. Empty by default."""
    error_path: str | None = None
    counters: Table | None = None

    def read(self) -> DataFrame:
        """Return the current entities."""
        if self.table.exists():
            return self.table.read()
        if self.initial is not None:
            return entities.normalise_store(self.initial)
        empty_df = self.table.spark.range(0)
        return empty_df.selectExpr(
            *(f"string(NULL) AS {name}" for name in STORE_COLUMNS)
        )

    @property
    def error_log(self) -> str:
        """The error log folder for rejected entities."""
        return self.error_path or f"{self.table.path}_errors"

    @property
    def dead_letters(self) -> Table:
        """The dead-letter table for input lines without a valid key."""
        return loading.dead_letter_table(self.table)


def query_to_entities(
    spark: SparkSession,
    query: str,
    kind: str,
    key_column: str,
    namespace: str,
    output: Table,
    error_path: str,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Write the results of a SQL query as entities and log rows that fail conversion.

    Returns the conversion result for each row, along with its ``keep`` columns.
    """
    converted = materialize(
        entity_conversion.rows_to_entities(
            spark.sql(query), kind, key_column, namespace, keep
        )
    )
    validated = entities.reject_missing_keys(converted)
    errors.write_error_log(validated.failed, error_path, shards=None)
    output.replace(validated.good.select(*STORE_COLUMNS))
    return converted


def upsert(store: EntityStore, updates: DataFrame) -> None:
    """Insert or replace entities. Those with missing or duplicate keys are logged and skipped."""
    with scratch_folder(updates.sparkSession, "upsert") as folder:
        materialized, counts = materialize_counting(
            updates.select(*STORE_COLUMNS), folder, total="true"
        )
        validated = entities.reject_missing_keys(materialized)
        errors.write_error_log(validated.failed, store.error_log, shards=None)
        _write_unique(store, validated.good, counts["total"], folder)


def import_lines(store: EntityStore, lines: DataFrame, *, strict: bool = False) -> None:
    """Import JSON lines as in :func:`upsert`, quarantining lines without a complete key.

    With ``strict``, a line that is not a valid JSON row fails the job before anything is written.
    """
    with scratch_folder(lines.sparkSession, "import") as folder:
        keyed_df, line_count = _parse_keyed_lines(store, lines, folder, strict=strict)
        _write_unique(store, keyed_df, line_count, folder)


def _parse_keyed_lines(
    store: EntityStore, lines: DataFrame, folder: str, *, strict: bool = False
) -> tuple[DataFrame, int]:
    """Parse lines once, quarantine key errors, and return the valid rows and total line count."""
    parsed, counts = materialize_counting(
        entities.clear_keyed_lines(entities.from_json_lines(lines)),
        folder,
        lines="true",
        unreadable=f"key_error = {literal(entities.UNREADABLE)}",
    )
    if strict and counts["unreadable"]:
        raise ValueError(
            f"{counts['unreadable']} of {counts['lines']} lines are no JSON rows"
        )
    received_at = (
        "received_at" if "received_at" in lines.columns else "current_timestamp()"
    )
    invalid_envelopes = envelopes.wrap(
        parsed.where("key_error IS NOT NULL"), "line", received_at
    )
    dead_letter_df = dead_letters.to_rows(
        envelopes.mark_failed(invalid_envelopes, "key_error")
    )
    loading.append_dead_letters(dead_letter_df, store.dead_letters)
    return parsed.where("key_error IS NULL"), counts["lines"]


def _write_unique(
    store: EntityStore, keyed_df: DataFrame, input_rows: int, folder: str
) -> None:
    validated = entities.reject_duplicate_keys(keyed_df, folder=folder)
    rejected_count, staged_load = run_concurrently(
        keyed_df.sparkSession,
        [
            lambda: errors.write_error_log(
                validated.failed, store.error_log, shards=None
            ),
            lambda: store.table.write(entities.upsert(store.read(), validated.good)),
        ],
    )
    store.table.commit(staged_load, replace=True)
    if store.counters:
        errors.record_counter(
            store.counters, errors.DUPLICATED_KEYS, rejected_count, input_rows
        )


def delete_listed(store: EntityStore, lines: DataFrame) -> None:
    """Delete the entities whose keys appear in JSON lines."""
    with scratch_folder(lines.sparkSession, "delete") as folder:
        keys, _ = _parse_keyed_lines(store, lines, folder)
        store.table.replace(entities.delete(store.read(), keys))


def delete_cascade(store: EntityStore, lines: DataFrame) -> DataFrame:
    """Delete the listed entities and their descendants, and return the deleted keys."""
    with scratch_folder(lines.sparkSession, "delete") as folder:
        keys, _ = _parse_keyed_lines(store, lines, folder)
        deleted_keys = materialize(entities.match_key_prefixes(store.read(), keys))
    store.table.replace(entities.delete(store.read(), deleted_keys))
    return deleted_keys


def export(
    entities_df: DataFrame,
    output_prefix: str,
    project: str,
    namespace: str,
    kind: str | None = None,
    where: Sql | None = None,
) -> None:
    """Write the selected entities of one namespace as JSON lines into a new folder."""
    selected = entities.select(entities_df, namespace, kind, where)
    text_files.write_lines(
        selected, entities.to_json_line(literal(project)), output_prefix
    )


def export_closure(
    entities_df: DataFrame, output_prefix: str, project: str, namespace: str
) -> DataFrame:
    """Export a namespace and its transitive dependencies, and return their keys with ``hops``."""
    closure = entity_links.dependency_closure(entities_df, namespace)
    selected = entities.with_document(entities_df.join(closure, list(KEY), "left_semi"))
    text_files.write_lines(
        selected, entities.to_json_line(literal(project)), output_prefix
    )
    return closure


def export_schema_census(
    entities_df: DataFrame, output_prefix: str, namespace: str, where: Sql | None = None
) -> None:
    """Write each distinct ``schema`` of the selected entities and its ``count`` as a JSON line."""
    schema_counts = entity_shapes.schema_census(
        entities.select(entities_df, namespace, where=where)
    )
    text_files.write_lines(
        schema_counts, json_text.to_json("struct(schema, count)"), output_prefix
    )


def migrate(
    store: EntityStore, namespace: str, transform: TextFunction, export_prefix: str
) -> None:
    """Migrate a namespace's entities by applying ``transform`` to their exported JSON lines.

    An entity is not migrated if the function returns nothing, a line without a valid key, or a key
    that it also assigns to another entity. Originals are deleted and replacements upserted in one
    atomic commit. Each run keeps its export in a folder under ``export_prefix``.
    """
    spark = store.table.spark
    export_folder = f"{export_prefix}/run-{uuid.uuid4().hex}"
    export(store.read(), export_folder, "", namespace)
    exported = entities.from_json_lines(text_files.read_lines(spark, export_folder))
    transformed = user_functions.map_text(exported, "line", transform).selectExpr(
        "struct(namespace_id, key_path) AS original",
        "result_text AS line",
        "received_at",
    )
    with scratch_folder(spark, "migrate") as folder:
        keyed_df, _ = _parse_keyed_lines(store, transformed, folder)
        validated = entities.reject_duplicate_keys(keyed_df, folder=folder)
        errors.write_error_log(validated.failed, store.error_log, shards=None)
        remaining = entities.delete(store.read(), validated.good.select("original.*"))
        store.table.replace(entities.upsert(remaining, validated.good))
