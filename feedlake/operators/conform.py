"""Conform rows to a target schema's column names, order, types and nullability.

A row is rejected at the first column that violates a NOT NULL constraint or fails type conversion.
"""

from collections.abc import Callable, Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NullType, StringType, StructField, StructType

from feedlake.functions import conversions
from feedlake.functions.column_types import field_name, get_warehouse_type
from feedlake.functions.sql import (
    Sql,
    alias_columns,
    case_when,
    identifier,
    let,
    literal,
)
from feedlake.operators import json_rows
from feedlake.operators.dead_letters import dead_letter, record_letter
from feedlake.operators.frames import FAILURE, Split, compute_once

SourceColumns = Mapping[str, tuple[Sql, DataType]]
"""The source expression and source type of each target column. Unmapped columns are NULL."""


def conform_to_schema(df: DataFrame, schema: StructType) -> Split:
    """Conform typed rows to ``schema``. Invalid rows are dead-lettered as JSON."""
    return _conform(
        df, schema, _typed_sources(df, schema), "string(NULL)", record_letter
    )


def conform_columns(df: DataFrame, schema: StructType) -> Split:
    """Conform envelopes whose values are in typed columns alongside the envelope columns."""
    return _conform(
        df, schema, _typed_sources(df, schema), "error_message", dead_letter
    )


def conform_fields(
    df: DataFrame, schema: StructType, passthrough: Collection[str] = ()
) -> Split:
    """Conform envelopes whose values are strings in the ``fields`` map.

    The ``passthrough`` columns, such as the arrival date, are read from top-level columns instead.
    """
    sources = {name: (identifier(name), schema[name].dataType) for name in passthrough}
    field_columns = [
        col
        for col in schema
        if col.name not in passthrough and field_name(col) is not None
    ]
    sources |= {
        col.name: (f"_texts[{i}]", StringType()) for i, col in enumerate(field_columns)
    }
    # Extract all fields in one loop. Per-column lookups generate more code than the JVM compiles.
    names = ", ".join(literal(field_name(col)) for col in field_columns)
    values = f"transform(cast(array({names}) AS ARRAY<STRING>), _n -> try_element_at(fields, _n))"
    extracted_df = compute_once(df, {"_texts": values})
    return _conform(extracted_df, schema, sources, "error_message", dead_letter)


def accepts_any_text(column: StructField) -> bool:
    """Return whether the column is a nullable string, which can never fail validation."""
    return column.nullable and column.dataType == StringType()


def field_error(columns: Iterable[StructField]) -> Sql:
    """Return the first error from validating the ``fields`` map against ``columns``, or NULL."""
    return case_when(
        check
        for col in columns
        for check in _validation_checks(
            col, json_rows.field(field_name(col)), StringType()
        )
    )


def _validation_checks(
    column: StructField, source: Sql, source_type: DataType
) -> list[tuple[Sql, Sql]]:
    checks = [] if column.nullable else [_not_null_check(source, column.name)]
    if (
        converted := conversions.change_type(source, source_type, column.dataType)
    ) != source:
        message = literal(f"Not a valid {get_warehouse_type(column)}: {column.name}")
        checks.append((f"{source} IS NOT NULL AND {converted} IS NULL", message))
    return checks


def missing_value_error(columns: Iterable[str]) -> Sql:
    """Return the error for the first NULL column in ``columns``, or NULL if there is none."""
    return case_when(_not_null_check(identifier(name), name) for name in columns)


def _not_null_check(value: Sql, name: str) -> tuple[Sql, Sql]:
    return f"{value} IS NULL", literal(f"Missing value: {name}")


def _typed_sources(df: DataFrame, schema: StructType) -> SourceColumns:
    available = {col.name: (identifier(col.name), col.dataType) for col in df.schema}
    return {
        col.name: available[field_name(col)]
        for col in schema
        if field_name(col) in available
    }


def _conform(
    df: DataFrame,
    schema: StructType,
    sources: SourceColumns,
    upstream_error: Sql,
    build_dead_letter: Callable[[Sql], Sql],
) -> Split:
    values, checks = {}, []
    for column in schema:
        source, source_type = sources.get(column.name, ("NULL", NullType()))
        values[column.name] = conversions.change_type(
            source, source_type, column.dataType
        )
        checks += _validation_checks(column, source, source_type)
    error = f"coalesce({upstream_error}, {case_when(checks)})"
    failure = let(
        "_error", error, f"if(_error IS NULL, NULL, {build_dead_letter('_error')})"
    )
    return Split(df.selectExpr(*alias_columns(values | {FAILURE: failure})))
