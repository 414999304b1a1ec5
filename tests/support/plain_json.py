"""Pure-Python reference implementations of JSON parsing, field extraction and type conversion."""

import datetime
import json
import math
import re
from decimal import Decimal

_NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)", re.ASCII
)
EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)


class JsonNumber:
    """A JSON number that preserves its original literal and compares by numeric value."""

    def __init__(self, literal):
        self.spelling = literal

    def __eq__(self, other):
        return isinstance(other, JsonNumber) and Decimal(self.spelling) == Decimal(
            other.spelling
        )

    def __hash__(self):
        return hash(Decimal(self.spelling))

    def __repr__(self):
        return self.spelling


def _reject_duplicate_keys(pairs):
    if len(dict(pairs)) < len(pairs):
        raise ValueError("repeated name")
    return dict(pairs)


def _reject_constant(constant):
    raise ValueError(constant)


_DECODER = json.JSONDecoder(
    object_pairs_hook=_reject_duplicate_keys,
    parse_constant=_reject_constant,
    parse_int=JsonNumber,
    parse_float=JsonNumber,
)


def _as_text(raw_json):
    return raw_json.decode() if isinstance(raw_json, bytes) else raw_json or ""


def parse_row(raw_json):
    """Parse a JSON row into a dictionary, or return None if it is not a valid JSON object."""
    try:
        parsed = _DECODER.decode(_as_text(raw_json))
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def parse_string_fields(raw_json):
    """Return a JSON row's fields as strings, preserving nulls, or None if the row is invalid."""
    if parse_row(raw_json) is None:
        return None
    remaining, fields = _as_text(raw_json).strip(), {}
    for _ in parse_row(raw_json):
        remaining = remaining[1:].lstrip()
        name, end = _DECODER.raw_decode(remaining)
        remaining = remaining[end:].lstrip()[1:].lstrip()
        value, end = _DECODER.raw_decode(remaining)
        fields[name] = value if isinstance(value, str | None) else remaining[:end]
        remaining = remaining[end:].lstrip()
    return fields


def scalar_text(value):
    if isinstance(value, bool):
        return str(value).lower()
    return value if isinstance(value, str | None) else repr(value)


def convert(text, column_type):
    """Cast a string to a warehouse column type, or return None if the cast fails."""
    if text is None or column_type == "STRING":
        return text
    if column_type == "INT64":
        is_valid_int64 = (
            re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        )
        return int(text) if is_valid_int64 else None
    if column_type == "FLOAT64":
        return (
            float(text)
            if _NUMBER_PATTERN.fullmatch(text) and math.isfinite(float(text))
            else None
        )
    if column_type == "BOOLEAN":
        return {"true": True, "false": False}.get(text)
    try:
        return (
            datetime.datetime.fromisoformat(text)
            if _TIMESTAMP_PATTERN.fullmatch(text)
            else None
        )
    except ValueError:
        return None


def to_epoch_micros(timestamp):
    return (timestamp - EPOCH) // datetime.timedelta(microseconds=1)


def names(fields):
    return ",".join(sorted(fields))
