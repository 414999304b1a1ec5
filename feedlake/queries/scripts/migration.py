"""Example user-defined function for migrating exported entities.

It edits the raw JSON text instead of fully parsing it, so values at any nesting depth are preserved
exactly as written.
"""

import json
import re

_JSON_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[][{}:,]')


def _parse_members(text):
    """Map each top-level member name to its raw JSON. Return an empty dict for non-objects."""
    members, depth, start, name = {}, 0, 1, None
    for token in _JSON_TOKEN_PATTERN.finditer(text) if text.startswith("{") else ():
        if depth == 1 and token[0] == ":":
            name = json.loads(text[start : token.start()])
            start = token.end()
        elif depth == 1 and token[0] in (",", "}") and name is not None:
            members[name], start = text[start : token.start()].strip(), token.end()
        depth += (token[0] in ("{", "[")) - (token[0] in ("}", "]"))
    return members


def _serialize_object(members):
    return (
        "{"
        + ",".join(f"{json.dumps(name)}:{value}" for name, value in members.items())
        + "}"
    )


def move_to_retail(line):
    """Move an entity to the 'retail' namespace and drop its tags. Return None if it is inactive."""
    entity = _parse_members(line)
    key = _parse_members(entity["key"])
    properties = _parse_members(entity["properties"])
    active = _parse_members(properties.get("active", ""))
    active.pop("excludeFromIndexes", None)
    if active == {"booleanValue": "false"}:
        return None
    key["partitionId"] = _serialize_object(
        _parse_members(key.get("partitionId", "")) | {"namespaceId": '"retail"'}
    )
    properties.pop("tags", None)
    return _serialize_object(
        {"key": _serialize_object(key), "properties": _serialize_object(properties)}
    )
