"""Entity property values: JSON objects with a single type tag, such as ``{"integerValue": "7"}``.

The first half of this module encodes typed columns as tagged values. The second half decodes them
from the variant column ``document``, which holds an entity's parsed properties.
"""

from collections.abc import Sequence

from pyspark.sql.types import DataType, StructField

from feedlake.functions import conversions, times
from feedlake.functions.column_types import get_warehouse_type
from feedlake.functions.sql import Sql, case_when, let, literal, named_struct

MAX_INDEXED_BYTES = 1500
EXCLUDE_FROM_INDEXES = "excludeFromIndexes"

# Type tag for each warehouse type supported as an entity property or key name.
TAGS_BY_TYPE = {
    "STRING": "stringValue",
    "INT64": "integerValue",
    "FLOAT64": "doubleValue",
    "BOOLEAN": "booleanValue",
    "TIMESTAMP": "timestampValue",
    "DATE": "stringValue",
    "TIME": "stringValue",
    "DATETIME": "stringValue",
}

# Validation error messages. Consumers of the error logs match on these exact strings.
NULL_KEY_ERROR = "Column [{name}] with NULL value cannot be set as Entity name."
KEY_TOO_LONG_ERROR = (
    "Column [{name}] exceeding {limit} bytes cannot be set as Entity name."
)
UNSUPPORTED_KEY_ERROR = "Column [{name}] of type {type} cannot be set as Entity name."
UNSUPPORTED_PROPERTY_ERROR = "Column [{name}] of type [{type}] not supported."


def _format_error(template: str, field: StructField) -> Sql:
    params = {
        "name": field.name,
        "type": get_warehouse_type(field),
        "limit": MAX_INDEXED_BYTES,
    }
    return literal(template.format(**params))


def is_too_long(value: Sql, field: StructField) -> Sql:
    """Check whether a value is a string that exceeds the index size limit."""
    if get_warehouse_type(field) != "STRING":
        return "false"
    return f"(octet_length({value}) > {MAX_INDEXED_BYTES}) IS TRUE"


def key_error(value: Sql, field: StructField) -> Sql:
    """Return the validation error for an entity key name, or NULL if the value is valid."""
    is_supported = get_warehouse_type(field) in TAGS_BY_TYPE
    return case_when(
        [
            (f"{value} IS NULL", _format_error(NULL_KEY_ERROR, field)),
            (is_too_long(value, field), _format_error(KEY_TOO_LONG_ERROR, field)),
        ],
        otherwise=(
            "NULL" if is_supported else _format_error(UNSUPPORTED_KEY_ERROR, field)
        ),
    )


def property_error(value: Sql, field: StructField) -> Sql:
    """Return the validation error for a property, or NULL if valid. NULLs of any type are valid."""
    if get_warehouse_type(field) in TAGS_BY_TYPE:
        return "string(NULL)"
    return (
        f"if({value} IS NULL, NULL, {_format_error(UNSUPPORTED_PROPERTY_ERROR, field)})"
    )


def to_key_name(value: Sql, field: StructField) -> Sql:
    """Convert a value to an entity key name. Timestamps become epoch microseconds."""
    if get_warehouse_type(field) == "TIMESTAMP":
        return f"string(unix_micros({value}))"
    return conversions.to_text(value, field.dataType)


def to_tagged_content(value: Sql, field: StructField) -> tuple[str | None, Sql]:
    """Return the type tag and content for a value. Timestamps are truncated to milliseconds."""
    tag = TAGS_BY_TYPE.get(get_warehouse_type(field))
    content_by_tag = {
        "stringValue": conversions.to_text(value, field.dataType),
        "integerValue": f"bigint({value})",
        "doubleValue": f"double({value})",
        "booleanValue": value,
        "timestampValue": f"(unix_micros({value}) DIV 1000)",
    }
    return tag, content_by_tag.get(tag, "NULL")


def to_value(value: Sql, field: StructField) -> Sql:
    """Build a struct that serializes to the tagged JSON value when NULL fields are omitted.

    Oversized strings are excluded from indexes rather than truncated.
    """
    tag, content = to_tagged_content(value, field)
    if tag == "integerValue":
        content = f"string({content})"
    elif tag == "timestampValue":
        formatted = times.format_timestamp_ntz(
            times.to_utc_ntz(f"timestamp_millis({content})"), digits=3
        )
        content = f"replace({formatted}, '.000', '') || 'Z'"
    return named_struct(
        {
            "nullValue": f"if({value} IS NULL, parse_json('null'), NULL)",
            **({tag: content} if tag else {}),
            EXCLUDE_FROM_INDEXES: f"if({is_too_long(value, field)}, true, NULL)",
        }
    )


def _get_member(value: Sql, name: str) -> Sql:
    return f"try_element_at(try_cast({value} AS MAP<STRING, VARIANT>), {literal(name)})"


def _unwrap_tagged_value(value: Sql, tags: Sequence[str]) -> Sql:
    """Return a value's content if its only key, ignoring the index flag, is one of ``tags``."""
    keys = f"array_remove(map_keys(_value), '{EXCLUDE_FROM_INDEXES}')"
    content = case_when(
        (f"{keys} = array({literal(tag)})", f"try_element_at(_value, {literal(tag)})")
        for tag in tags
    )
    return let("_value", f"try_cast({value} AS MAP<STRING, VARIANT>)", content)


def property_content(path: str | Sequence[str], *tags: str) -> Sql:
    """Return a property's content as a variant, or NULL if it is missing or has none of ``tags``.

    ``path`` is a property name, or a sequence of names for a property in a nested entity.
    """
    *parents, name = [path] if isinstance(path, str) else path
    properties = "document"
    for parent in parents:
        properties = _get_member(
            _unwrap_tagged_value(_get_member(properties, parent), ["entityValue"]),
            "properties",
        )
    return _unwrap_tagged_value(_get_member(properties, name), tags)


def property_value(path: str | Sequence[str], data_type: DataType, *tags: str) -> Sql:
    """Convert :func:`property_content` to ``data_type``, returning NULL if conversion fails."""
    # Cast decimals to double first: decimal 7.0 renders as 7 and would be accepted as an integer.
    string_expr = """if(
        startswith(schema_of_variant(_held), 'DECIMAL'), string(double(_held)), string(_held))"""
    content_text = let("_held", property_content(path, *tags), string_expr)
    return let("_text", content_text, conversions.convert("_text", data_type))


def array_length(path: str | Sequence[str]) -> Sql:
    """Return the length of an array property, or NULL if it is not an array."""
    elements = "try_variant_get(_array, '$.values', 'array<variant>')"
    length = f"if(_array IS NULL, NULL, coalesce(array_size({elements}), 0))"
    return let("_array", property_content(path, "arrayValue"), length)


def unindexed_count() -> Sql:
    """Count the top-level properties that are excluded from indexes."""
    is_excluded = f"to_json({_get_member('_property', EXCLUDE_FROM_INDEXES)}) = 'true'"
    values = "map_values(cast(document AS MAP<STRING, VARIANT>))"
    return f"coalesce(array_size(filter({values}, _property -> {is_excluded})), 0)"
