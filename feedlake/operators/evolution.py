"""Additive schema evolution.

Existing columns never change position or type. A new column takes its type from a hint and
defaults to STRING. Types are never inferred, since future values may not fit the inferred type.
"""

import datetime
import itertools
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from feedlake.functions import conversions
from feedlake.functions.column_types import SOURCE_FIELD_KEY, field_name, to_spark_type
from feedlake.functions.sql import case_when
from feedlake.operators.frames import aggregate

ADDED_ON = "added_on"
"""Column metadata key for the date of the first row that contained the source field."""

TypeHints = Mapping[str, str]
"""Warehouse types to use if the fields are added as columns."""

# The metadata that a change-data-capture reader adds to each row.
CHANGE_LOG_HINTS: TypeHints = {
    "_metadata_timestamp": "TIMESTAMP",
    "_metadata_deleted": "BOOLEAN",
}

# Names reserved for the tables' internal directories, packed columns and failed rows.
_RESERVED_NAMES = ("_load", "_status", "_slot", "_bucket", "_fields", "_failure")


def extend_schema(
    schema: StructType,
    first_seen: Mapping[str, datetime.date | None],
    hints: TypeHints | None = None,
) -> StructType:
    """Return ``schema`` with a column for each new field, ordered by first-seen date, then name.

    Field names are case-sensitive, but Spark column names are not. On a name collision, the column
    gets a numeric suffix, such as ``amount_2``, and keeps the original field name in its metadata.
    """
    columns = list(schema)
    used_names = {_fold_case(name) for name in (*schema.names, *_RESERVED_NAMES, "")}
    new_fields = first_seen.keys() - set(map(field_name, schema))
    for name in sorted(
        new_fields, key=lambda name: (first_seen[name] or datetime.date.max, name)
    ):
        base_name = name.replace("${", "$_{")  # Prevent Spark variable substitution.
        candidates = itertools.chain(
            [base_name], (f"{base_name}_{n}" for n in itertools.count(2))
        )
        column_name = next(
            candidate
            for candidate in candidates
            if _fold_case(candidate) not in used_names
        )
        used_names.add(_fold_case(column_name))
        added_on = first_seen[name]
        metadata = {SOURCE_FIELD_KEY: name} | (
            {ADDED_ON: added_on.isoformat()} if added_on else {}
        )
        data_type = to_spark_type((hints or {}).get(name, "STRING"))
        columns.append(StructField(column_name, data_type, metadata=metadata))
    return StructType(columns)


def _fold_case(name: str) -> str:
    return name.upper().casefold()


def mark_metadata_columns(columns: Iterable[StructField]) -> StructType:
    """Mark columns as row metadata with no source field, such as a message ID."""
    return StructType(
        [
            StructField(col.name, col.dataType, metadata={SOURCE_FIELD_KEY: None})
            for col in columns
        ]
    )


def suggest_hints(parsed_df: DataFrame, min_percent: int = 95) -> DataFrame:
    """Suggest the narrowest type that fits at least ``min_percent`` of each field's non-null values.

    Use this when writing type hints or a schema file by hand. ``rejected_rows`` is the number of
    ``filled_rows`` that would be dead-lettered under the ``suggested_type``. Fields that are always
    null get no suggestion.
    """
    candidates = ("BOOLEAN", "INT64", "FLOAT64", "TIMESTAMP", "STRING")
    valid_counts = {
        name: f"count({conversions.convert('text', to_spark_type(name))})"
        for name in candidates
    }
    values_df = parsed_df.selectExpr("explode(fields) AS (field_name, text)")
    counts_df = aggregate(
        values_df, ["field_name"], {"filled_rows": "count(text)"} | valid_counts
    )
    suggestion = case_when(
        (
            f"`{name}` > 0 AND 100 * `{name}` >= {min_percent} * filled_rows",
            f"struct('{name}' AS suggested_type, filled_rows - `{name}` AS rejected_rows)",
        )
        for name in candidates
    )
    return counts_df.selectExpr("*", f"{suggestion} AS best").select(
        "field_name", "filled_rows", "best.*"
    )
