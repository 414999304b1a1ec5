"""Example UDFs for web beacons. Like all user scripts, they need only the standard library."""

import json
import re

_SEPARATOR = re.compile(r"\s*[{:,]\s*")


def _reject_duplicate_keys(pairs):
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("repeated name")
    return members


def _reject_constant(constant):
    raise ValueError(f"{constant} is not JSON")


_DECODER = json.JSONDecoder(
    object_pairs_hook=_reject_duplicate_keys, parse_constant=_reject_constant
)


def _parse_json_object(body):
    """Parse the body into a dict, or return None if it is not a single strict JSON object."""
    try:
        parsed = _DECODER.decode(body or "")
    except (ValueError, RecursionError):
        return None
    return parsed if isinstance(parsed, dict) else None


def _text(body, record, field_name):
    """Return a field's string value, None if null or missing, or raw JSON for other types."""
    if isinstance(record.get(field_name), str | None):
        return record.get(field_name)
    end = 0
    while True:
        key, end = _DECODER.raw_decode(body, _SEPARATOR.match(body, end).end())
        start = _SEPARATOR.match(body, end).end()
        _, end = _DECODER.raw_decode(body, start)
        if key == field_name:
            return body[start:end]


def event_at_host(body):
    """Return ``event@hostname``, or None for a heartbeat. Raise if the body has no event."""
    record = _parse_json_object(body)
    if record is None:
        raise ValueError("not a row")
    event = _text(body, record, "event")
    if not event:
        raise ValueError("no event")
    return (
        None
        if event == "heartbeat"
        else f"{event}@{_text(body, record, 'hostname') or ''}"
    )


def watched_symbols(body):
    """Yield each string in the body's ``symbols`` array."""
    symbols = (_parse_json_object(body) or {}).get("symbols")
    if isinstance(symbols, list):
        yield from (symbol for symbol in symbols if isinstance(symbol, str))


def drop_heartbeats(body):
    """Return the body unchanged, or None for a heartbeat."""
    return None if body is None or '"event":"heartbeat"' in body else body
