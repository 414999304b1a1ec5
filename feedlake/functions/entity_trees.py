"""Traversals of an entity's nested properties, for which Spark has no recursive expression.

These run in Python, so operators call them as rarely as possible: once per distinct structure, or
only for values that a JVM-side check could not resolve. All traversals are iterative, so entities
can be nested to any depth.
"""

import json
import re
from collections import Counter
from collections.abc import Iterator
from typing import Any

from feedlake.functions.arrow import register_pickle_by_value
from feedlake.functions.entity_values import EXCLUDE_FROM_INDEXES
from feedlake.functions.json_scanner import (
    replace_lone_surrogates,
    values_equal,
    parse,
    shallow_json,
)

register_pickle_by_value(__name__)

# Valid type tags for a property value.
VALUE_TAGS = """nullValue booleanValue integerValue doubleValue timestampValue keyValue stringValue
    blobValue geoPointValue entityValue arrayValue""".split()
NO_TAG = "none"
_TYPE_NAMES = {tag: re.sub("(?=[A-Z])", "_", tag).upper() for tag in VALUE_TAGS}
_TYPE_NAMES[NO_TAG] = "VALUETYPE_NOT_SET"


def _get_tag(value: Any) -> str:
    names = (
        [name for name in value if name != EXCLUDE_FROM_INDEXES]
        if isinstance(value, dict)
        else []
    )
    return names[0] if len(names) == 1 and names[0] in VALUE_TAGS else NO_TAG


def _get_container_items(container: Any, name: str, expected_type: type) -> Any:
    """Return an entity's properties or an array's values, empty if missing or of the wrong type."""
    items = container.get(name) if isinstance(container, dict) else None
    return items if isinstance(items, expected_type) else expected_type()


def _walk_properties(properties: str) -> Iterator[tuple[str, str, Any]]:
    """Yield the path, type tag and parsed JSON of every value, including containers."""
    stack = list(parse(properties).items())
    while stack:
        path, value = stack.pop()
        tag = _get_tag(value)
        yield path, tag, value
        if tag == "entityValue":
            children = _get_container_items(value[tag], "properties", dict)
            stack += [(f"{path}.{name}", child) for name, child in children.items()]
        elif tag == "arrayValue":
            stack += [
                (f"{path}[]", element)
                for element in _get_container_items(value[tag], "values", list)
            ]


def _children(value: Any) -> dict[str | int, Any]:
    """Return children keyed by sorted name (entities) or index (arrays). Other types have none."""
    tag = _get_tag(value)
    if tag == "entityValue":
        children = _get_container_items(value[tag], "properties", dict)
        return {name: children[name] for name in sorted(children)}
    return (
        dict(enumerate(_get_container_items(value[tag], "values", list)))
        if tag == "arrayValue"
        else {}
    )


def _infer_shape(tag: str, child_schemas: dict[str | int, str]) -> str:
    """Build a value's schema string from the schemas of its :func:`_children`."""
    if tag == "entityValue":
        pairs = (
            f"{json.dumps(name, ensure_ascii=False)}:{schema}"
            for name, schema in child_schemas.items()
        )
        return "{" + ",".join(pairs) + "}"
    if tag == "arrayValue":
        schemas = set(child_schemas.values())
        # Sort entities first, then scalars, then arrays.
        return (
            "["
            + ",".join(sorted(schemas, key=lambda text: ('{"['.index(text[0]), text)))
            + "]"
        )
    return f'"{_TYPE_NAMES[tag]}"'


def signature(properties: str) -> str:
    """Return a canonical schema signature by replacing each value with its type and sorting."""
    stack = [{"entityValue": {"properties": parse(properties)}}]
    visited = []
    while stack:
        children = _children(value := stack.pop())
        visited.append((_get_tag(value), list(children)))
        stack += reversed(children.values())
    # Reversed pre-order visits each value right after its children, with the first child last.
    schemas = []
    for tag, names in reversed(visited):
        schemas.append(_infer_shape(tag, {name: schemas.pop() for name in names}))
    return replace_lone_surrogates(schemas.pop())


def value_counts(properties: str) -> list[tuple[str, str, int, int]]:
    """Count an entity's total and unindexed values for each path and type tag."""
    total_counts: Counter[tuple[str, str]] = Counter()
    unindexed_counts: Counter[tuple[str, str]] = Counter()
    for path, tag, value in _walk_properties(properties):
        total_counts[path, tag] += 1
        unindexed_counts[path, tag] += (
            isinstance(value, dict) and value.get(EXCLUDE_FROM_INDEXES) is True
        )
    return [(*key, count, unindexed_counts[key]) for key, count in total_counts.items()]


def key_values(properties: str) -> list[str]:
    """Return the JSON of every entity key in the properties, at any depth."""
    keys = (
        value[tag]
        for _, tag, value in _walk_properties(properties)
        if tag == "keyValue"
    )
    return list(map(shallow_json, keys))


def count_unequal(pairs: list[list[str]] | None) -> int | None:
    """Count the pairs of JSON strings that differ after parsing. Numbers are compared by value."""
    if pairs is None:
        return None
    return sum(not values_equal(*map(parse, pair)) for pair in pairs)
