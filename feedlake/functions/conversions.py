"""Strict conversions from strings. Each returns NULL for invalid input.

Spark's built-in casts are lenient: they trim padding and accept ``NaN``, ``1f``, ``yes`` or a bare
year. To quarantine bad values, a loader must validate the format before casting.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from feedlake.functions import json_text, times
from feedlake.functions.sql import Sql, let, literal, matches, named_struct, type_name

# Accepted string formats for each type.
INTEGER = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
TIME_PATTERN = r"\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
ZONE_OFFSET_PATTERN = r"(?:Z|[+-]\d{2}:\d{2})"


def _cast_if_matches(text: Sql, pattern: str, sql_type: str) -> Sql:
    return f"if({matches(text, pattern)}, try_cast({text} AS {sql_type}), NULL)"


def to_bigint(text: Sql) -> Sql:
    """Parse an optional sign followed by ASCII digits as a 64-bit integer."""
    return _cast_if_matches(text, INTEGER, "BIGINT")


def to_double(text: Sql) -> Sql:
    """Parse a decimal number as a finite double."""
    is_finite = (
        f"abs({_cast_if_matches(text, DECIMAL_PATTERN, 'DOUBLE')}) < double('Infinity')"
    )
    return f"if({is_finite}, try_cast({text} AS DOUBLE), NULL)"


def to_boolean(text: Sql) -> Sql:
    """Parse exactly ``true`` or ``false`` as a boolean."""
    return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"


def to_timestamp(text: Sql) -> Sql:
    """Parse an ISO 8601 timestamp with seconds, up to six fractional digits and a zone offset."""
    return _cast_if_matches(
        text, f"{DATE}T{TIME_PATTERN}{ZONE_OFFSET_PATTERN}", "TIMESTAMP_LTZ"
    )


def convert(text: Sql, data_type: DataType) -> Sql:
    """Parse ``text`` as ``data_type``, which can be any supported table column type."""
    match data_type:
        case StringType():
            return text
        case LongType() | IntegerType():
            return _cast_if_matches(text, INTEGER, data_type.simpleString())
        case DoubleType():
            return to_double(text)
        case DecimalType():
            return _cast_if_matches(text, DECIMAL_PATTERN, data_type.simpleString())
        case BooleanType():
            return to_boolean(text)
        case TimestampType():
            return to_timestamp(text)
        case TimestampNTZType():
            return _cast_if_matches(
                text, f"{DATE}(?:[T ]{TIME_PATTERN})?", "TIMESTAMP_NTZ"
            )
        case DateType():
            return _cast_if_matches(text, DATE, "DATE")
        case BinaryType():
            return f"try_to_binary({text}, 'base64')"
        case StructType():
            return _to_struct(text, data_type)
        case ArrayType():
            return _to_array(text, data_type.elementType)
    raise ValueError(f"Text cannot be converted to {data_type.simpleString()}")


def _to_struct(text: Sql, schema: StructType) -> Sql:
    """Parse a JSON object. Return NULL if any field is invalid or a required field is missing."""
    values, checks = {}, ["_fields IS NOT NULL"]
    for field in schema:
        field_text = f"try_element_at(_fields, {literal(field.name)})"
        values[field.name] = convert(field_text, field.dataType)
        is_allowed_null = f"{field_text} IS NULL" if field.nullable else "false"
        checks.append(f"({is_allowed_null} OR {values[field.name]} IS NOT NULL)")
    validated = f"if({' AND '.join(checks)}, {named_struct(values)}, NULL)"
    return let("_fields", json_text.field_texts(text), validated)


def _to_array(text: Sql, element_type: DataType) -> Sql:
    """Parse a JSON array. Return NULL if any element is invalid."""
    element = convert("_item", element_type)
    all_valid = f"forall(_items, _item -> {element} IS NOT NULL)"
    validated = f"if({all_valid}, transform(_items, _item -> {element}), NULL)"
    return let("_items", f"from_json({text}, 'array<string>')", validated)


def to_text(value: Sql, data_type: DataType) -> Sql:
    """Serialize a typed value to a string that :func:`convert` can parse."""
    match data_type:
        case TimestampType():
            return f"concat({times.format_timestamp_ntz(times.to_utc_ntz(value))}, 'Z')"
        case TimestampNTZType():
            return times.format_timestamp_ntz(value)
        case BinaryType():
            return f"replace(base64({value}), '\\r\\n', '')"
        case StructType() | ArrayType() | MapType():
            return json_text.to_json(value)
    return f"string({value})"


def change_type(value: Sql, source_type: DataType, target_type: DataType) -> Sql:
    """Cast a value to ``target_type``, returning NULL if that type cannot represent it.

    Dates and timestamps without a time zone are treated as UTC.
    """
    if type_name(source_type) == type_name(target_type):
        return value
    converted = f"try_cast({value} AS {type_name(target_type)})"
    match source_type, target_type:
        case StringType(), _:
            return convert(value, target_type)
        case _, StringType():
            return to_text(value, source_type)
        case FractionalType(), IntegralType():
            return f"if({converted} = {value}, {converted}, NULL)"
        case TimestampType(), TimestampNTZType() | DateType():
            return f"cast({times.to_utc_ntz(value)} AS {type_name(target_type)})"
        case TimestampNTZType() | DateType(), TimestampType():
            return f"try_cast(string(cast({value} AS TIMESTAMP_NTZ)) || 'Z' AS TIMESTAMP_LTZ)"
    return converted


def to_single_precision(text: Sql) -> Sql:
    """Round a decimal string to a 32-bit float and return it as a double, or NULL on overflow.

    The result is the float's shortest decimal representation: ``12.34`` stays 12.34, whereas
    widening the float would give 12.34000015258789, and ``156789.1234`` becomes 156789.12. Numbers
    of up to seven characters without an exponent always round-trip through a float, so they skip
    the search for the shortest representation.
    """
    float_value = f"try_cast({text} AS FLOAT)"
    return f"""CASE
        WHEN octet_length({text}) <= 7 AND NOT contains(lower({text}), 'e')
            THEN try_cast({text} AS DOUBLE)
        WHEN abs({float_value}) < float('Infinity') THEN {_shortest_decimal(float_value)}
    END"""


def _shortest_decimal(float_value: Sql) -> Sql:
    """Round to the fewest significant digits (six to nine) that round-trip to the same float.

    Casting to a string is not enough: before version 19, Java sometimes prints an extra digit.
    """
    magnitude = f"int(floor(log10(abs({float_value}))))"
    digits = f"rint(if(shift >= 0, {float_value} * pow(10, shift), {float_value} / pow(10, -shift)))"
    candidates = f"""transform(
        sequence(5 - {magnitude}, 8 - {magnitude}),
        shift -> concat(bigint({digits}), 'e', -shift))"""
    shortest = (
        f"get(filter({candidates}, candidate -> float(candidate) = {float_value}), 0)"
    )
    return f"coalesce(double({shortest}), double({float_value}))"
