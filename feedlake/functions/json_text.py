"""Strict, schemaless JSON parsing in Spark SQL.

A *JSON row* is valid UTF-8 containing exactly one strict JSON object, with no duplicate keys at any
level. A field's *text* is NULL for a JSON null, the decoded value for a string, and the raw JSON
otherwise: ``1.50`` keeps its trailing zero, and a nested object keeps its key order and whitespace.

These expressions run on the JVM and return either an exact result or NULL. Spark's parser rejects
very deep or very long JSON, so :mod:`feedlake.operators.json_rows` falls back to a scanner when the
result is NULL and :func:`may_exceed_spark_limits` is true.
"""

from collections.abc import Iterable
from functools import reduce

from feedlake.functions.sql import Sql, is_in, let, literal

_MAX_PATTERN_DEPTH = 100
_MIN_PARSER_LIMIT = 1000

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Java regular expressions do not support recursion, so unroll the pattern to a fixed depth.
_NESTED_PATTERN = reduce(
    lambda inner, _: rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING_PATTERN}|{inner})*+[\]}}]',
    range(_MAX_PATTERN_DEPTH),
    "(?!)",
)
_MEMBER_PATTERN = rf"\G\s*+[{{,]\s*+({_STRING_PATTERN}\s*+:\s*+({_STRING_PATTERN}|[\w.+-]++|{_NESTED_PATTERN}))"
_STRING_OR_WHITESPACE_PATTERN = rf"({_STRING_PATTERN})|\s++"
_NEXT_SCALAR_PATTERN = (
    rf'\G((?:[^"0-9-]++|{_STRING_PATTERN}:)*+)(?:{_STRING_PATTERN}|[\w.+-]++)'
)


def parse_row(text: Sql) -> Sql:
    """Parse a JSON row into a variant (its *document*), returning NULL for invalid input.

    The parser ignores trailing content after the first value. To detect it, the text is wrapped in
    an array with its hash as a sentinel, which is the second element only if nothing trails the row.
    """
    object_start_pattern = literal(r"\A\s++\{")
    is_object = f"(startswith({text}, '{{') OR {text} RLIKE {object_start_pattern})"
    wrapped = f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"
    unwrapped = f"""if(
        try_variant_get(_wrapped, '$[1]', 'bigint') = xxhash64({text}),
        variant_get(_wrapped, '$[0]'),
        NULL)"""
    return f"if({is_object} AND is_valid_utf8({text}), {let('_wrapped', wrapped, unwrapped)}, NULL)"


def may_exceed_depth(text: Sql, depth: int) -> Sql:
    """Cheaply check for nesting deeper than ``depth``, with no false negatives."""
    open_bracket_count = (
        f"octet_length({text}) - octet_length(replace(replace({text}, '['), '{{'))"
    )
    return f"(octet_length({text}) > {2 * depth} AND {open_bracket_count} > {depth})"


def may_exceed_spark_limits(text: Sql) -> Sql:
    """Check whether ``text`` could be a valid JSON row too long or deep for these expressions."""
    is_long = f"octet_length({text}) > {_MIN_PARSER_LIMIT}"
    return f"(({is_long} OR {may_exceed_depth(text, _MAX_PATTERN_DEPTH)}) AND is_valid_utf8({text}))"


def _extract_members(row: Sql, group: int, expected_count: Sql) -> Sql:
    """Extract raw members (group 1) or their values (group 2). Return NULL if any is too deep."""
    matches = f"regexp_extract_all({row}, {literal(_MEMBER_PATTERN)}, {group})"
    return let("_found", matches, f"if(size(_found) = {expected_count}, _found, NULL)")


def field_values(document: Sql) -> Sql:
    """Return a map of a document's field names to their variant values."""
    return f"cast({document} AS MAP<STRING, VARIANT>)"


def field_names(document: Sql) -> Sql:
    """Return a document's sorted field names, including those with null values."""
    return f"sort_array(map_keys({field_values(document)}))"


def field_texts(text: Sql, document: Sql | None = None) -> Sql:
    """Parse a JSON row into a map of field name to text, returning NULL for invalid input.

    ``from_json`` is lenient and reformats values. Neither matters for input that round-trips
    through Spark unchanged, as nearly all machine-generated JSON does. Only the remaining rows are
    validated by the strict parser and have their raw values extracted from the text. Pass an
    already parsed ``document`` to avoid repeating that validation.
    """
    is_strict = f"{document or parse_row(text)} IS NOT NULL"
    round_trips = f"get_json_object({text}, '$') = {text}"
    has_unique_keys = f"""if(
        contains(substr({text}, 2), '{{'),
        {is_strict},
        size(array_distinct(map_keys(_parsed))) = size(_parsed))"""
    raw_values = f"""zip_with(
        map_values(_parsed),
        {_extract_members(text, 2, "size(_parsed)")},
        (_read, _raw) -> if(_read IS NOT NULL AND NOT startswith(_raw, '"'), _raw, _read))"""
    validated = f"""CASE
        WHEN {round_trips} THEN if({has_unique_keys}, _parsed, NULL)
        WHEN {is_strict} THEN map_from_arrays(map_keys(_parsed), {raw_values})
    END"""
    return let("_parsed", f"from_json({text}, 'MAP<STRING, STRING>')", validated)


def drop_fields(row: Sql, names: Iterable[str]) -> Sql:
    """Drop the named fields from a JSON row, preserving the remaining fields verbatim."""
    remaining_members = f"""zip_with(
        _names,
        {_extract_members(row, 1, "size(_names)")},
        (_name, _written) -> if({is_in("_name", names)}, NULL, _written))"""
    return let(
        "_names",
        f"json_object_keys({row})",
        f"concat('{{', array_join({remaining_members}, ','), '}}')",
    )


def field_types(row: Sql) -> Sql:
    """Map each field of a JSON row to its type: string, number, boolean, null, object or array."""
    json_type = """CASE left(_written, 1)
        WHEN '"' THEN 'string'
        WHEN '{' THEN 'object'
        WHEN '[' THEN 'array'
        WHEN 'n' THEN 'null'
        WHEN 't' THEN 'boolean'
        WHEN 'f' THEN 'boolean'
        ELSE 'number'
    END"""
    types = f"transform({_extract_members(row, 2, 'size(_names)')}, _written -> {json_type})"
    return let(
        "_names", f"json_object_keys({row})", f"map_from_arrays(_names, {types})"
    )


def string_content(value: Sql) -> Sql:
    """Return a variant's string value, or NULL if it is not a JSON string."""
    return f"if(schema_of_variant({value}) = 'STRING', cast({value} AS STRING), NULL)"


def quote(text: Sql) -> Sql:
    """Encode ``text`` as a JSON string, escaping only what JSON requires."""
    return f"btrim(to_json(array({text})), '[]')"


def to_json(value: Sql, *, keep_nulls: bool = False) -> Sql:
    """Serialize a struct or array to compact JSON, independent of session defaults."""
    options = {
        "ignoreNullFields": str(not keep_nulls).lower(),
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    pairs = ", ".join(
        f"{literal(key)}, {literal(setting)}" for key, setting in options.items()
    )
    return f"to_json({value}, map({pairs}))"


def compact(text: Sql) -> Sql:
    """Minify valid JSON to a single line by removing whitespace between tokens."""
    whitespace_pattern = literal(r'[\t\r\n]|\A | \z|[\[\]{}:,"] | [\[\]{}:,"]')
    minified = f"regexp_replace({text}, {literal(_STRING_OR_WHITESPACE_PATTERN)}, '$1')"
    return f"if({text} RLIKE {whitespace_pattern}, {minified}, {text})"


def structure_signature(document: Sql) -> Sql:
    """Serialize a document with sorted keys, replacing string and number values with ``""``.

    Documents with the same structure have the same signature, regardless of those values.
    """
    return f"""regexp_replace(to_json({document}), {literal(_NEXT_SCALAR_PATTERN)}, '$1""')"""
