"""Fallback parser for JSON rows that exceed the depth or length limits of Spark's parser.

The scanner uses an explicit stack, so it has no limit on nesting depth or on the length of keys,
strings and numbers. It matches the semantics of :mod:`feedlake.functions.json_text` and is only
used for rows that module cannot handle.
"""

import json
import re
from collections.abc import Collection
from decimal import Decimal
from typing import Any, NamedTuple

from pyspark.sql.variant_utils import VariantBuilder

from feedlake.functions.arrow import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_DOCUMENT_DEPTH = 600
"""Maximum nesting depth retained by :func:`document`, as Spark traverses variants recursively."""

_TOKEN_PATTERN = re.compile(
    r"""[ \t\r\n]*+ (
        "(?: [^"\\\x00-\x1f]++ | \\["\\/bfnrt] | \\u[0-9a-fA-F]{4} )*+"
        | -?(?:0|[1-9][0-9]*+) (?:\.[0-9]++)? (?:[eE][+-]?[0-9]++)?
        | true | false | null | [][{}:,] )""",
    re.VERBOSE,
)
_JSON_LITERALS = {"true": True, "false": False, "null": None}
_TYPES_BY_FIRST_CHAR = {
    '"': "string",
    "{": "object",
    "[": "array",
    "n": "null",
    "t": "boolean",
    "f": "boolean",
}


class InvalidJsonRowError(ValueError):
    """The text is not exactly one strict JSON object without repeated names."""


class Number(NamedTuple):
    """A JSON number stored as its source text."""

    spelling: str


class Member(NamedTuple):
    """A top-level field: its name, raw JSON value and full ``"name": value`` source text."""

    name: str
    value: str
    whole: str


class _Scanner:
    def __init__(self, text: str) -> None:
        self.text, self.start, self.end = text, 0, 0

    def take(self, allowed_chars: str) -> str:
        """Consume and return the next token, which must start with one of ``allowed_chars``."""
        token_match = _TOKEN_PATTERN.match(self.text, self.end)
        if not token_match or token_match[1][0] not in allowed_chars:
            raise InvalidJsonRowError(f"Not a JSON row at character {self.end}")
        self.start, self.end = token_match.span(1)
        return token_match[1]


def scan(text: str) -> tuple[dict, list[Member]]:
    """Parse a JSON row into a nested dict and its top-level members. Raise on invalid input."""
    scanner, row, members = _Scanner(text), {}, []
    scanner.take("{")
    stack = [row]
    value_start_chars = '"{[tfn-0123456789'
    while stack:
        container = stack[-1]
        start_chars, end_char = (
            ('"', "}") if isinstance(container, dict) else (value_start_chars, "]")
        )
        token = scanner.take(("," if container else start_chars) + end_char)
        if token == end_char:
            stack.pop()
        else:
            token = scanner.take(start_chars) if container else token
            key = None
            if end_char == "}":
                key, key_start = json.loads(token), scanner.start
                if key in container:
                    raise InvalidJsonRowError(
                        f"A name repeats at character {key_start}"
                    )
                scanner.take(":")
                token = scanner.take(value_start_chars)
            if container is row:
                field_name, field_start, value_start = key, key_start, scanner.start
            value = _value(token)
            if key is None:
                container.append(value)
            else:
                container[key] = value
            if token in ("{", "["):
                stack.append(value)
        if len(stack) == 1:
            raw_texts = (
                text[start : scanner.end] for start in (value_start, field_start)
            )
            members.append(Member(replace_lone_surrogates(field_name), *raw_texts))
    if text[scanner.end :].strip(" \t\r\n"):
        raise InvalidJsonRowError(f"More follows the row at character {scanner.end}")
    return row, members


def _value(token: str) -> Any:
    if token[0] in '"{[':
        return {} if token == "{" else [] if token == "[" else json.loads(token)
    return _JSON_LITERALS[token] if token in _JSON_LITERALS else Number(token)


def replace_lone_surrogates(text: str) -> str:
    """Replace each lone surrogate with a question mark, matching JVM behavior."""
    return text.encode(errors="replace").decode()


def parse(text: str) -> Any:
    """Parse any valid JSON into Python values, representing numbers as :class:`Number`."""
    try:
        return json.loads(text, parse_int=Number, parse_float=Number)
    except RecursionError:
        return scan(f'{{"":{text}}}')[0][""]


def values_equal(left: Any, right: Any) -> bool:
    """Check two parsed values for deep equality, comparing numbers numerically."""
    stack = [(left, right)]
    while stack:
        match stack.pop():
            case dict() as lhs, dict() as rhs if lhs.keys() == rhs.keys():
                stack += [(lhs[key], rhs[key]) for key in lhs]
            case list() as lhs, list() as rhs if len(lhs) == len(rhs):
                stack += zip(lhs, rhs, strict=True)
            case Number(lhs), Number(rhs):
                if lhs != rhs and Decimal(lhs) != Decimal(rhs):
                    return False
            case lhs, rhs if isinstance(lhs, dict | list) or lhs != rhs:
                return False
    return True


def shallow_json(value: Any, depth: int = MAX_DOCUMENT_DEPTH) -> str:
    """Serialize to JSON, with nesting beyond ``depth`` as null and very long numbers as doubles."""
    if isinstance(value, Number):
        is_short = len(value.spelling) <= 40
        return (
            value.spelling
            if is_short
            else f"{float(value.spelling):.17e}".replace("inf", "1e999")
        )
    if not isinstance(value, dict | list):
        return json.dumps(
            replace_lone_surrogates(value) if isinstance(value, str) else value
        )
    if not depth:
        return "null"
    if isinstance(value, list):
        return f"[{','.join([shallow_json(element, depth - 1) for element in value])}]"
    pairs = [
        f"{shallow_json(key)}:{shallow_json(value[key], depth - 1)}" for key in value
    ]
    return f"{{{','.join(pairs)}}}"


def document(text: str) -> dict[str, bytes]:
    """Encode a JSON row as variant value and metadata buffers, for key and value lookups."""
    builder = VariantBuilder(size_limit=2**31 - 1)
    value, metadata = builder.build(shallow_json(scan(text)[0]))
    return {"value": bytes(value), "metadata": bytes(metadata)}


def field_json(text: str) -> list[tuple[str, str]]:
    """Return the name and raw JSON of each top-level field."""
    return [(member.name, member.value) for member in scan(text)[1]]


def object_fields(text: str) -> list[tuple[str, str]]:
    """Return the name and raw JSON of each top-level field whose value is an object."""
    return [(name, raw) for name, raw in field_json(text) if raw[0] == "{"]


def field_texts(text: str) -> list[tuple[str, str | None]]:
    """Return each field's name and text: the decoded string, None for null, or else raw JSON."""
    return [
        (
            name,
            (
                replace_lone_surrogates(json.loads(raw))
                if raw[0] == '"'
                else None if raw == "null" else raw
            ),
        )
        for name, raw in field_json(text)
    ]


def field_types(text: str) -> list[tuple[str, str]]:
    """Return the name and JSON type of each top-level field."""
    return [
        (name, _TYPES_BY_FIRST_CHAR.get(raw[0], "number"))
        for name, raw in field_json(text)
    ]


def without_fields(text: str, names: Collection[str]) -> str:
    """Return the JSON row with the named top-level fields removed."""
    return f"{{{','.join(member.whole for member in scan(text)[1] if member.name not in names)}}}"
