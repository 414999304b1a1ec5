"""Convert typed table rows to entities, and check for conversion errors in advance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedlake.functions import entity_keys, entity_values, json_text
from feedlake.functions.sql import alias_columns, identifier, literal, named_struct
from feedlake.operators.frames import aggregate

# Maps each value tag to its column name and SQL type in the typed_properties output.
_VALUE_COLUMNS = {
    "stringValue": ("string_value", "STRING"),
    "integerValue": ("integer_value", "BIGINT"),
    "doubleValue": ("double_value", "DOUBLE"),
    "booleanValue": ("boolean_value", "BOOLEAN"),
    "timestampValue": ("timestamp_millis", "BIGINT"),
}


def rows_to_entities(
    df: DataFrame,
    kind: str,
    key_column: str,
    namespace: str = "",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert each row to an entity keyed by ``key_column``, with the other columns as properties.

    If a row fails conversion, ``cause`` holds the error for its first invalid column. The row
    becomes a keyless entity whose properties hold the cause and the row, for the error log. If
    ``key_column`` does not exist, no entity has a key. ``unindexed_count`` counts the strings too
    long to index, and ``keep`` lists columns to pass through.
    """
    key_path = "string(NULL)"
    errors = []
    values = {}
    unindexed_flags = ["0"]
    for column in df.schema:
        col_ref = f"record.{identifier(column.name)}"
        if column.name == key_column:
            errors.append(entity_values.key_error(col_ref, column))
            path_element = named_struct(
                {
                    "kind": literal(kind),
                    "name": entity_values.to_key_name(col_ref, column),
                }
            )
            key_path = entity_keys.to_key_path(f"array({path_element})")
        else:
            errors.append(entity_values.property_error(col_ref, column))
            values[column.name] = entity_values.to_value(col_ref, column)
            unindexed_flags.append(f"int({entity_values.is_too_long(col_ref, column)})")

    row_json = json_text.to_json("record", keep_nulls=True)
    error_properties = {
        "cause": named_struct({"stringValue": "cause"}),
        "row": named_struct(
            {"stringValue": row_json, entity_values.EXCLUDE_FROM_INDEXES: "true"}
        ),
    }
    entity_exprs = {
        "namespace_id": (literal(namespace), "NULL"),
        "key_path": (key_path, "NULL"),
        "properties": (
            json_text.to_json(named_struct(values)),
            json_text.to_json(named_struct(error_properties)),
        ),
        "unindexed_count": (" + ".join(unindexed_flags), "NULL"),
    }
    validated_df = df.selectExpr("struct(*) AS record").selectExpr(
        "record", f"coalesce({', '.join(errors)}) AS cause"
    )
    columns = {
        name: f"if(cause IS NULL, {valid}, {invalid})"
        for name, (valid, invalid) in entity_exprs.items()
    }
    passthrough = [f"record.{identifier(name)}" for name in keep]
    return validated_df.selectExpr(*passthrough, *alias_columns(columns), "cause")


def typed_properties(df: DataFrame, id_column: str) -> DataFrame:
    """Unpivot all columns but ``id_column`` into rows of tag, typed value and conversion error."""
    structs = []
    for column in df.schema:
        if column.name == id_column:
            continue
        col_ref = identifier(column.name)
        tag, content = entity_values.to_tagged_content(col_ref, column)
        property_fields = {
            "property": literal(column.name),
            "tag": f"if({col_ref} IS NULL, 'nullValue', {literal(tag) if tag else 'NULL'})",
            **{
                name: f"cast({content if value_tag == tag else 'NULL'} AS {sql_type})"
                for value_tag, (name, sql_type) in _VALUE_COLUMNS.items()
            },
            "unindexed": entity_values.is_too_long(col_ref, column),
            "error": entity_values.property_error(col_ref, column),
        }
        structs.append(named_struct(property_fields))
    return df.selectExpr(identifier(id_column), f"inline(array({', '.join(structs)}))")


def profile_key_candidates(df: DataFrame) -> DataFrame:
    """Count each column's values by key validation result: 'ok' or the rejection reason."""
    statuses = {
        column.name: f"coalesce({entity_values.key_error(identifier(column.name), column)}, 'ok')"
        for column in df.schema
    }
    pairs = ", ".join(f"{literal(name)}, {status}" for name, status in statuses.items())
    unpivoted_df = df.selectExpr(
        f"stack({len(statuses)}, {pairs}) AS (column_name, verdict)"
    )
    return aggregate(
        unpivoted_df, ["column_name", "verdict"], {"row_count": "count(*)"}
    )
