"""Parse JSON text into schemaless rows, route them to tables, and concatenate them into batches.

A parsed row has a ``fields`` map from names to string values. Values stay untyped until a table
schema is applied, so a quoted ``"12"`` can load as an integer.
"""

from collections.abc import Callable, Collection, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from feedlake.functions import json_scanner, json_text
from feedlake.functions.arrow import map_non_null
from feedlake.functions.sql import Sql, case_when, identifier, is_in, literal
from feedlake.operators import envelopes
from feedlake.operators.frames import aggregate, compute_once, with_columns
from feedlake.operators.skew import join_lookup

PART_BYTES = 32 << 20
INVALID_ROW_PREFIX = "Failed to serialize json to table row: "


def field(name: str) -> Sql:
    """Extract a parsed row's field as a string, or NULL if it is missing or null."""
    return f"try_element_at(fields, {literal(name)})"


def with_json_extract(
    df: DataFrame,
    name: str,
    text: Sql,
    jvm_expr: Sql,
    python_fallback: Callable[[str], Any],
) -> DataFrame:
    """Add a column extracted from the JSON in ``text``, regardless of its depth or size.

    ``jvm_expr`` handles nearly all rows. Only JSON that may exceed Spark's limits falls back to
    Python.
    """
    extracted = compute_once(df, {"_reading": jvm_expr})
    fallback_input = f"if(_reading IS NULL AND {json_text.may_exceed_spark_limits(text)}, {text}, NULL)"
    return_type = extracted.schema["_reading"].dataType
    fallback_result = map_non_null(
        python_fallback, fallback_input, return_type, json_scanner.InvalidJsonRowError
    )
    return extracted.withColumn(name, coalesce("_reading", fallback_result)).drop(
        "_reading"
    )


def with_document(df: DataFrame, text: Sql) -> DataFrame:
    """Add the variant column ``document``, which is NULL if ``text`` is not a valid JSON row.

    Use it for path lookups. Operations that need every nesting level must read the raw text.
    """
    return with_json_extract(
        df, "document", text, json_text.parse_row(text), json_scanner.document
    )


def with_fields(df: DataFrame, text: Sql, name: str = "fields") -> DataFrame:
    """Add the map column ``fields``, which is NULL if ``text`` is not a valid JSON row."""
    return with_json_extract(
        df, name, text, json_text.field_texts(text), json_scanner.field_texts
    )


def with_field_types(df: DataFrame, json_row: Sql) -> DataFrame:
    """Add ``field_types``, a map from each field of a JSON row to its JSON type."""
    jvm_expr = json_text.field_types(json_row)
    return with_json_extract(
        df, "field_types", json_row, jvm_expr, json_scanner.field_types
    )


def with_remainder(
    df: DataFrame, json_row: Sql, excluded: Collection[str]
) -> DataFrame:
    """Add ``remainder``: the JSON text without the ``excluded`` fields, otherwise unchanged."""
    python_fallback = partial(json_scanner.without_fields, names=excluded)
    return with_json_extract(
        df,
        "remainder",
        json_row,
        json_text.drop_fields(json_row, excluded),
        python_fallback,
    )


def _invalid_row_error(text: Sql) -> Sql:
    return (
        f"concat({literal(INVALID_ROW_PREFIX)}, coalesce(make_valid_utf8({text}), ''))"
    )


def parse(envelope_df: DataFrame) -> DataFrame:
    """Parse each envelope's payload, marking invalid JSON rows as failed."""
    parsed = with_fields(envelope_df, "payload")
    return envelopes.mark_failed(
        parsed, f"if(fields IS NULL, {_invalid_row_error('payload')}, NULL)"
    )


def parse_or_raise(df: DataFrame, text: Sql) -> DataFrame:
    """Parse ``text``, failing the job if it is not a valid JSON row."""
    raise_expr = f"raise_error({_invalid_row_error(text)})"
    return with_fields(df, text).where(f"if(fields IS NULL, {raise_expr}, true)")


def route(
    parsed: DataFrame,
    dataset_field: str,
    table_field: str,
    fixed_dataset: str | None = None,
) -> DataFrame:
    """Move each envelope's routing fields into ``dataset_name`` and ``table_name``.

    ``fixed_dataset`` overrides the dataset field, which is still removed. Envelopes without a
    destination are marked as failed.
    """
    is_routing_field = is_in("name", [dataset_field, table_field])
    routed = with_columns(
        parsed,
        {
            "dataset_name": (
                literal(fixed_dataset) if fixed_dataset else field(dataset_field)
            ),
            "table_name": field(table_field),
            "fields": f"map_filter(fields, (name, text) -> NOT {is_routing_field})",
        },
    )
    error_cases = [
        (f"coalesce({column}, '') = ''", literal(f"No destination: {name}"))
        for column, name in (
            ("dataset_name", dataset_field),
            ("table_name", table_field),
        )
    ]
    return envelopes.mark_failed(routed, case_when(error_cases))


def combine_lines(df: DataFrame, line: Sql, keys: Sequence[str] = ()) -> DataFrame:
    """Concatenate each group's lines with commas, in no particular order, omitting empty groups.

    Each group is collected into one value in one task. Use :func:`combine_in_parts` if groups can
    be large.
    """
    lines = with_columns(df, {"_line": line}).where("_line IS NOT NULL")
    batch_aggs = {
        "line_count": "count(*)",
        "combined": "array_join(collect_list(_line), ',')",
    }
    batches = aggregate(lines, keys, batch_aggs).where("line_count > 0")
    return batches.selectExpr("*", "bigint(octet_length(combined)) AS combined_bytes")


def combine_in_parts(
    df: DataFrame,
    line: Sql,
    row_id: Sql,
    keys: Sequence[str] = (),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Apply :func:`combine_lines`, splitting each group by size into parts numbered by ``part``.

    Lines are distributed by a hash of ``row_id``, so each part is roughly ``part_bytes``, even if
    all lines are identical. ``df`` is scanned twice.
    """
    group_key = f"struct({', '.join(map(identifier, keys)) or 0})"
    lines = with_columns(df, {"_line": line, "_group": group_key})
    part_count_agg = {"_parts": f"ceil(sum(octet_length(_line) + 1) / {part_bytes})"}
    large_groups = aggregate(lines, ["_group"], part_count_agg).where("_parts > 1")
    part_column = {"part": f"int(pmod(xxhash64({row_id}), coalesce(_parts, 1)))"}
    salted = with_columns(join_lookup(lines, large_groups, ["_group"]), part_column)
    return combine_lines(salted, "_line", [*keys, "part"])
