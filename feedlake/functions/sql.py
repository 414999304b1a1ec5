"""Helpers for quoting and building Spark SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql.types import ArrayType, DataType, StructType

Sql = str
"""A Spark SQL expression string."""


def literal(text: str) -> Sql:
    """Quote a string literal. ``$`` is escaped because Spark expands ``${...}`` before parsing."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def identifier(name: str) -> Sql:
    """Quote a top-level column name, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def type_name(data_type: DataType) -> Sql:
    """Return the DDL type string for use in ``CAST``. Nested values are always nullable."""
    match data_type:
        case StructType():
            fields = (
                f"{identifier(field.name)}: {type_name(field.dataType)}"
                for field in data_type
            )
            return f"STRUCT<{', '.join(fields)}>"
        case ArrayType():
            return f"ARRAY<{type_name(data_type.elementType)}>"
    return data_type.simpleString()


def matches(text: Sql, pattern: str) -> Sql:
    """Check whether ``text`` fully matches a Java regular expression."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def is_in(text: Sql, values: Iterable[str]) -> Sql:
    """Check whether ``text`` equals one of ``values``."""
    in_list = ", ".join(map(literal, values))
    return f"({text} IN ({in_list}))" if in_list else "false"


def case_when(cases: Iterable[tuple[Sql, Sql]], otherwise: Sql = "NULL") -> Sql:
    """Build a ``CASE`` expression from ``(condition, value)`` pairs, evaluated in order."""
    branches = " ".join(f"WHEN {condition} THEN {value}" for condition, value in cases)
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def named_struct(fields: Mapping[str, Sql]) -> Sql:
    """Build a struct with the given fields."""
    pairs = ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
    return f"named_struct({pairs})"


def alias_columns(columns: Mapping[str, Sql]) -> list[Sql]:
    """Return one ``value AS name`` expression per column, for use with ``selectExpr``."""
    return [f"{value} AS {identifier(name)}" for name, value in columns.items()]


def floor_div(dividend: Sql, divisor: int) -> Sql:
    """Divide integers, rounding toward negative infinity."""
    return f"((({dividend}) - pmod({dividend}, {divisor}L)) DIV {divisor}L)"


def let(name: str, value: Sql, body: Sql) -> Sql:
    """Bind ``value`` to ``name`` within ``body``, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
