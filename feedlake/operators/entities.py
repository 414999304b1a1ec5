"""Parse and serialize entities (keyed, nested JSON documents), and apply changes to a store.

An entity is a row of ``namespace_id``, ``key_path`` and ``properties``, a JSON object of tagged
values. An entity without a key has a NULL ``key_path``. A *store* holds a single project's
entities, one per key, so joins against it ignore the project.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType

from feedlake.functions import entity_keys, entity_trees, json_scanner, json_text
from feedlake.functions.arrow import map_values
from feedlake.functions.sql import Sql, alias_columns, case_when, let, literal
from feedlake.operators import json_rows
from feedlake.operators.dead_letters import log_entry
from feedlake.operators.frames import Split, aggregate, compute_once, with_columns
from feedlake.operators.skew import join_lookup, flag_duplicate_keys

KEY = ("namespace_id", "key_path")
KEY_WITH_PROJECT = ("project_id", *KEY)
STORE_COLUMNS = (*KEY, "properties")
PATH_TEXT: Sql = entity_keys.path_text("key_path")
PROPERTY_NAMES: Sql = (
    f"coalesce(array_join({json_text.field_names('document')}, ','), '')"
)

# Rejection reasons. Error-log consumers match on these exact strings.
UNREADABLE = "unreadable"
NO_KEY = "Datastore Entity Without Key"
DUPLICATE_KEY = "Duplicate Datastore Key"


def normalise_store(df: DataFrame) -> DataFrame:
    """Normalize an externally written store's key paths to the format the operators expect."""
    key_path = entity_keys.normalize_key_path("key_path")
    return df.selectExpr("namespace_id", f"{key_path} AS key_path", "properties")


def with_document(entities_df: DataFrame) -> DataFrame:
    """Parse ``properties`` into ``document``, treating anything but a valid JSON row as empty."""
    parsed_df = json_rows.with_document(entities_df, "properties")
    return with_columns(
        parsed_df, {"properties": "if(document IS NULL, '{}', properties)"}
    )


def select(
    store_df: DataFrame,
    namespace: str | None = None,
    kind: str | None = None,
    where: Sql | None = None,
) -> DataFrame:
    """Return parsed entities filtered by namespace, kind and predicate. None disables a filter.

    ``where`` can read properties with :mod:`feedlake.functions.entity_values`.
    """
    if namespace is not None:
        store_df = store_df.where(f"namespace_id = {literal(namespace)}")
    if kind is not None:
        store_df = store_df.where(f"{entity_keys.kind('key_path')} = {literal(kind)}")
    parsed_df = with_document(store_df)
    return parsed_df.where(where) if where else parsed_df


def flatten(parsed_df: DataFrame, columns: Mapping[str, Sql]) -> DataFrame:
    """Flatten parsed entities to ``namespace_id``, ``path_text`` and the given columns."""
    return parsed_df.selectExpr(
        "namespace_id", f"{PATH_TEXT} AS path_text", *alias_columns(columns)
    )


def to_json_line(project: Sql = "''") -> Sql:
    """Serialize an entity as one line of compact JSON."""
    key = entity_keys.to_key_json(project, "namespace_id", "key_path")
    properties = json_text.compact("properties")
    return f"""concat(
        '{{', coalesce(concat('"key":', {key}, ','), ''), '"properties":', {properties}, '}}')"""


def from_json_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` into an entity with a ``project_id``, keeping the other columns.

    If a line has no complete key, its key columns are NULL and ``key_error`` holds the reason.
    """
    object_checks = {
        name: f"try_variant_get(_document, '$.{name}', 'MAP<STRING, VARIANT>') IS NOT NULL"
        for name in ("key", "properties")
    }
    is_object = case_when(
        (f"_name = '{name}'", check) for name, check in object_checks.items()
    )
    fields = json_text.field_texts("line", "_document")
    object_fields = f"if(_document IS NULL, NULL, map_filter({fields}, (_name, _json) -> {is_object}))"
    jvm_expr = let("_document", json_text.parse_row("line"), object_fields)
    parsed_df = json_rows.with_json_extract(
        lines_df, "fields", "line", jvm_expr, json_scanner.object_fields
    )
    keyed_df = compute_once(
        parsed_df, {"key": entity_keys.parse_key(json_rows.field("key"))}
    )
    errors = [("fields IS NULL", literal(UNREADABLE)), ("key IS NULL", literal(NO_KEY))]
    return keyed_df.selectExpr(
        "* EXCEPT (fields, key)",
        "key.*",
        f"coalesce({json_rows.field('properties')}, '{{}}') AS properties",
        f"{case_when(errors)} AS key_error",
    )


def clear_keyed_lines(entities_df: DataFrame) -> DataFrame:
    """Set the raw ``line`` to NULL for entities whose key was parsed successfully."""
    return with_columns(entities_df, {"line": "if(key_error IS NULL, NULL, line)"})


def reject_missing_keys(entities_df: DataFrame) -> Split:
    """Split the input into entities with a key and log entries for those without one."""
    return Split.where(
        entities_df, "key_path IS NULL", log_entry(literal(NO_KEY), to_json_line())
    )


def reject_duplicate_keys(
    entities_df: DataFrame, key_columns: Sequence[str] = KEY, folder: str | None = None
) -> Split:
    """Split the input into entities with a unique key and log entries for all duplicates.

    Every duplicate is rejected, even identical ones, because input order is arbitrary and cannot
    identify the intended record. The duplicate keys are written under ``folder``.
    """
    line = to_json_line("project_id" if "project_id" in key_columns else "''")
    entry = log_entry(literal(DUPLICATE_KEY), line)
    return Split.where(
        flag_duplicate_keys(entities_df, key_columns, folder), "_repeated", entry
    ).drop("_repeated")


def check_keys(entities_df: DataFrame, folder: str | None = None) -> Split:
    """Validate the full key, including the project, of entities parsed from JSON lines.

    An entity fails if its ``verdict`` is not 'ok'. Its failure record keeps all of its columns.
    """
    status = f"coalesce(key_error, if(_repeated, {literal(DUPLICATE_KEY)}, 'ok'))"
    validated_df = with_columns(
        flag_duplicate_keys(entities_df, KEY_WITH_PROJECT, folder), {"verdict": status}
    )
    return Split.where(
        validated_df.drop("_repeated", "key_error"), "verdict != 'ok'", "struct(*)"
    )


def delete(store_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the store without the given keys. Deletes do not cascade to children."""
    return join_lookup(
        store_df.select(*STORE_COLUMNS),
        keys_df.select(*KEY).distinct(),
        KEY,
        "left_anti",
    )


def upsert(store_df: DataFrame, entities_df: DataFrame) -> DataFrame:
    """Upsert entities into the store, fully replacing matches. Incoming keys must be unique."""
    unchanged_df = join_lookup(
        store_df.select(*STORE_COLUMNS), entities_df.select(*KEY), KEY, "left_anti"
    )
    return unchanged_df.union(entities_df.select(*STORE_COLUMNS))


def match_key_prefixes(store_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return stored keys at or below a given key, with the shortest match as ``listed_key_path``.

    Every prefix of a stored path is looked up, so intermediate ancestors need not exist.
    """
    prefix = entity_keys.to_key_path("slice(steps, 1, size(steps) - steps_below)")
    prefixes_df = (
        store_df.selectExpr(*KEY, f"{entity_keys.steps('key_path')} AS steps")
        .selectExpr("*", "explode(sequence(0, size(steps) - 1)) AS steps_below")
        .selectExpr(*KEY, "steps_below", f"{prefix} AS listed_key_path")
    )
    lookup_df = keys_df.selectExpr(
        "namespace_id", "key_path AS listed_key_path"
    ).distinct()
    matched_df = join_lookup(
        prefixes_df, lookup_df, ["namespace_id", "listed_key_path"], "left_semi"
    )
    shortest_prefix_aggs = {
        "listed_key_path": "max_by(listed_key_path, steps_below)",
        "steps_below": "max(steps_below)",
    }
    return aggregate(matched_df, KEY, shortest_prefix_aggs)


def preview_import(store_df: DataFrame, entities_df: DataFrame) -> DataFrame:
    """Dry-run an import, returning the ``outcome`` and property change counts for each key.

    Normalized values are compared on the JVM first. Only mismatches are rechecked in Python,
    because equal numbers can normalize differently, such as ``100`` and ``1e2``.
    """
    incoming_df = aggregate(
        entities_df.where("key_path IS NOT NULL"),
        KEY,
        {"line_count": "count(*)", "offered": "any_value(properties)"},
    )
    joined_df = incoming_df.join(
        store_df.selectExpr("*", "true AS is_stored"), list(KEY), "left"
    )
    for name, source_column in (("old", "properties"), ("new", "offered")):
        text = f"if(line_count = 1 AND is_stored, coalesce({source_column}, ''), NULL)"
        values = json_text.field_values(json_text.parse_row(text))
        normalized = f"transform_values({values}, (name, v) -> to_json(v))"
        joined_df = json_rows.with_json_extract(
            joined_df, name, text, normalized, json_scanner.field_json
        )
        joined_df = with_columns(
            joined_df, {name: f"if({text} IS NULL, NULL, coalesce({name}, map()))"}
        )
    mismatches = """filter(
        map_values(map_zip_with(old, new, (name, was, now) -> array(was, now))),
        pair -> pair[0] != pair[1])"""
    diff_df = with_columns(
        joined_df,
        {
            "added_properties": "array_size(array_except(map_keys(new), map_keys(old)))",
            "removed_properties": "array_size(array_except(map_keys(old), map_keys(new)))",
        },
    ).withColumn(
        "changed_properties",
        map_values(entity_trees.count_unequal, mismatches, IntegerType()),
    )
    change_columns = ("added_properties", "removed_properties", "changed_properties")
    outcome = case_when(
        [
            ("line_count > 1", "'rejected'"),
            ("is_stored IS NULL", "'new'"),
            (f"{' + '.join(change_columns)} = 0", "'unchanged'"),
        ],
        otherwise="'changed'",
    )
    return diff_df.selectExpr(
        *KEY, "line_count", f"{outcome} AS outcome", *change_columns
    )
