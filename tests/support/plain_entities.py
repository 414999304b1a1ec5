"""Pure-Python reference implementations that compute the expected results of the entity queries.

Each public function is named after a query and takes a function that reads a raw table. A key is a
namespace paired with a tuple of ``(kind, "id" or "name", identifier)`` path elements.
"""

import datetime
import json
import math
import re
from collections import Counter

from tests.support.plain_json import (
    EPOCH,
    JsonNumber,
    convert,
    to_epoch_micros,
    names,
    parse_row,
    scalar_text,
)
from tests.support.plain_tables import group_by

_VALUE_TYPES = "null boolean integer double timestamp string blob geoPoint key entity array".split()
_UNSUPPORTED_COLUMN_TYPES = {
    "photo": "BYTES",
    "address": "RECORD",
    "credit_limit": "NUMERIC",
}
_NO_KEY = "Datastore Entity Without Key"
_DUPLICATE = "Duplicate Datastore Key"


def _parse_key(key):
    """Parse a JSON key into ``(project, key)``, or return ``(None, None)`` if it is invalid."""
    if not (
        isinstance(key, dict) and isinstance(key.get("path"), list) and key["path"]
    ):
        return None, None
    elements = []
    for element in key["path"]:
        if (
            not isinstance(element, dict)
            or "kind" not in element
            or ("id" in element) == ("name" in element)
        ):
            return None, None
        if "name" in element:
            elements.append((element["kind"], "name", element["name"]))
        elif (numeric_id := convert(scalar_text(element["id"]), "INT64")) is not None:
            elements.append((element["kind"], "id", str(numeric_id)))
        else:
            return None, None
    partition = key.get("partitionId") or {}
    return partition.get("projectId", ""), (
        partition.get("namespaceId", ""),
        tuple(elements),
    )


def _read_store(read_table):
    return {
        (
            row["namespace_id"],
            _parse_key({"path": json.loads(row["key_path"])})[1][1],
        ): (parse_row(row["properties"]) or {})
        for row in read_table("entity_store")
    }


def _lines(read_table, table="entity_lines"):
    for line in read_table(table):
        entity = parse_row(line["line"])
        project, key = _parse_key((entity or {}).get("key"))
        values = (entity or {}).get("properties")
        values = values if isinstance(values, dict) else {}
        yield line | {
            "entity": entity,
            "project": project,
            "key": key,
            "values": values,
        }


def _group_lines_by_key(read_table, table="entity_lines"):
    return group_by(
        (line for line in _lines(read_table, table) if line["key"]),
        lambda line: line["key"],
    )


def _format_path(key):
    return "/".join(
        kind + {"id": "#", "name": "="}[id_type] + identifier
        for kind, id_type, identifier in key[1]
    )


def _key_columns(key):
    return {"namespace_id": key and key[0], "path_text": key and _format_path(key)}


def _build_key_path(key):
    return [{"kind": kind, id_type: identifier} for kind, id_type, identifier in key[1]]


def _to_compact_json(value):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _build_entity(project, key, values):
    partition = {"projectId": project, "namespaceId": key[0]}
    non_empty_fields = {name: value for name, value in partition.items() if value}
    return {
        "key": {"partitionId": non_empty_fields, "path": _build_key_path(key)},
        "properties": values,
    }


def _get_value_type(value):
    members = set(value) - {"excludeFromIndexes"} if isinstance(value, dict) else None
    return next(
        (f"{tag}Value" for tag in _VALUE_TYPES if members == {f"{tag}Value"}), "none"
    )


def _held(values, name, *tags):
    tag = _get_value_type(values.get(name))
    return values[name][tag] if tag in tags else None


def _get_typed_property(values, name, column_type, *tags):
    return convert(scalar_text(_held(values, name, *tags)), column_type)


def _walk_value(path, value):
    yield path, value
    if _get_value_type(value) == "entityValue":
        for name, child in value["entityValue"].get("properties", {}).items():
            yield from _walk_value(f"{path}.{name}", child)
    if _get_value_type(value) == "arrayValue":
        for child in value["arrayValue"].get("values", []):
            yield from _walk_value(f"{path}[]", child)


def _flatten_properties(values):
    return [
        entry for name, value in values.items() for entry in _walk_value(name, value)
    ]


def _links(key, values):
    if len(key[1]) > 1:
        yield "parent", (key[0], key[1][:-1])
    for _, value in _flatten_properties(values):
        if _get_value_type(value) == "keyValue" and (
            target := _parse_key(value["keyValue"])[1]
        ):
            yield "reference", target


def _exceeds_index_limit(cell):
    return isinstance(cell, str) and len(cell.encode()) > 1500


def _check_key_value(name, cell):
    if cell is None:
        return f"Column [{name}] with NULL value cannot be set as Entity name."
    if name in _UNSUPPORTED_COLUMN_TYPES:
        return f"Column [{name}] of type {_UNSUPPORTED_COLUMN_TYPES[name]} cannot be set as Entity name."
    if _exceeds_index_limit(cell):
        return f"Column [{name}] exceeding 1500 bytes cannot be set as Entity name."
    return "ok"


def _convert_cell(name, cell):
    """Convert a column value to a ``(type tag, converted value, error)`` tuple."""
    if cell is None:
        return "nullValue", None, None
    if name in _UNSUPPORTED_COLUMN_TYPES:
        return (
            None,
            None,
            f"Column [{name}] of type [{_UNSUPPORTED_COLUMN_TYPES[name]}] not supported.",
        )
    if name == "member_since":
        return (
            "timestampValue",
            abs(to_epoch_micros(cell)) // 1000 * (1 if cell > EPOCH else -1),
            None,
        )
    if name == "reviewed_at":
        return "stringValue", cell.isoformat(timespec="microseconds"), None
    if name == "opened_on":
        return "stringValue", cell.isoformat(), None
    tags = {
        str: "stringValue",
        int: "integerValue",
        float: "doubleValue",
        bool: "booleanValue",
    }
    return tags[type(cell)], cell, None


def _to_entity_value(name, cell):
    tag, value, _ = _convert_cell(name, cell)
    if tag == "integerValue":
        value = str(value)
    elif tag == "doubleValue":
        value = JsonNumber(repr(value)) if math.isfinite(value) else json.dumps(value)
    elif tag == "timestampValue":
        timestamp = EPOCH.replace(tzinfo=None) + datetime.timedelta(milliseconds=value)
        value = (
            timestamp.isoformat(timespec="milliseconds" if value % 1000 else "seconds")
            + "Z"
        )
    return {tag: value} | (
        {"excludeFromIndexes": True} if _exceeds_index_limit(value) else {}
    )


def _convert_accounts(read_table):
    """Yield ``(account, key, properties, error)`` for each account. The key is None on error."""
    for account in read_table("account_profiles"):
        key_status = _check_key_value("login", account["login"])
        column_errors = [_convert_cell(name, cell)[2] for name, cell in account.items()]
        error = (
            next(filter(None, column_errors), None)
            if key_status == "ok"
            else key_status
        )
        key = None if error else ("retail", (("Account", "name", account["login"]),))
        values = {
            name: _to_entity_value(name, cell)
            for name, cell in account.items()
            if name != "login"
        }
        yield account, key, values, error


def typed_properties(read_table):
    columns_by_tag = {
        f"{tag}Value": f"{tag}_value"
        for tag in ("string", "integer", "double", "boolean")
    }
    columns_by_tag["timestampValue"] = "timestamp_millis"
    for account in read_table("account_profiles"):
        for name, cell in list(account.items())[1:]:
            tag, value, error = _convert_cell(name, cell)
            yield {
                "account_id": account["account_id"],
                "property": name,
                "tag": tag,
                **{
                    column: value if column_tag == tag else None
                    for column_tag, column in columns_by_tag.items()
                },
                "unindexed": _exceeds_index_limit(value),
                "error": error,
            }


def validate_key(read_table):
    cells = (
        cell for account in read_table("account_profiles") for cell in account.items()
    )
    for (name, key_status), count in Counter(
        (n, _check_key_value(n, cell)) for n, cell in cells
    ).items():
        yield {"column_name": name, "verdict": key_status, "row_count": count}


def rows_to_entities(read_table):
    for account, key, values, error in _convert_accounts(read_table):
        yield {
            "account_id": account["account_id"],
            "path_text": key and _format_path(key),
            "entity_json": key and _build_entity("", key, values),
            "unindexed_count": key and sum(map(_exceeds_index_limit, account.values())),
            "cause": error,
        }


def query_to_entities(read_table):
    return rows_to_entities(
        lambda table: [row for row in read_table(table) if row["active"] is not False]
    )


def reject_missing_keys(read_table):
    for account, key, _, _ in _convert_accounts(read_table):
        yield {
            "account_id": account["account_id"],
            "error": None if key else _NO_KEY,
        } | _key_columns(key)


def reject_duplicate_keys(read_table):
    for key, lines in _group_lines_by_key(read_table).items():
        error = _DUPLICATE if len(lines) > 1 else None
        yield from (
            {"line_id": line["line_id"], "error": error} | _key_columns(key)
            for line in lines
        )


def json_to_entities(read_table):
    for key, lines in _group_lines_by_key(read_table).items():
        key_fields = {
            "namespace_id": key[0],
            "key_path": _to_compact_json(_build_key_path(key)),
        }
        yield from (
            key_fields | {"line_id": line["line_id"], "properties": line["values"]}
            for line in lines
        )


def json_to_keys(read_table):
    for key, lines in _group_lines_by_key(read_table, "purge_lines").items():
        key_fields = {
            "namespace_id": key[0],
            "key_path": _to_compact_json(_build_key_path(key)),
        }
        yield from (
            key_fields | {"line_id": line["line_id"], "project_id": line["project"]}
            for line in lines
        )


def entities_to_json(read_table):
    for key, values in _read_store(read_table).items():
        yield _key_columns(key) | {
            "entity_json": _build_entity("ledger-prod", key, values)
        }


def entity_key_check(read_table):
    key_counts = Counter((line["project"], line["key"]) for line in _lines(read_table))
    for line in _lines(read_table):
        key_status = (
            _DUPLICATE if key_counts[line["project"], line["key"]] > 1 else "ok"
        )
        if not line["key"]:
            key_status = "unreadable" if line["entity"] is None else _NO_KEY
        id_fields = {"line_id": line["line_id"], "project_id": line["project"]}
        yield id_fields | _key_columns(line["key"]) | {"verdict": key_status}


def _summarise_entity(key, values):
    return _key_columns(key) | {"property_names": names(values)}


def _created_column(values):
    return {
        "created": _get_typed_property(values, "created", "STRING", "timestampValue")
    }


def entity_upsert(read_table):
    accounts_by_key = group_by(
        _convert_accounts(read_table), lambda account: account[1]
    )
    upserts = {
        key: accounts[0][2]
        for key, accounts in accounts_by_key.items()
        if key and len(accounts) == 1
    }
    for key, values in (_read_store(read_table) | upserts).items():
        yield _summarise_entity(key, values) | {
            "display_name": _get_typed_property(
                values, "display_name", "STRING", "stringValue"
            ),
            "account_id": _get_typed_property(
                values, "account_id", "INT64", "integerValue"
            ),
        }


def entity_import(read_table):
    upserts = {
        key: lines[0]["values"]
        for key, lines in _group_lines_by_key(read_table).items()
        if len(lines) == 1
    }
    for key, values in (_read_store(read_table) | upserts).items():
        yield _summarise_entity(key, values) | _created_column(values) | {
            "properties": values
        }


def entity_import_preview(read_table):
    store = _read_store(read_table)
    for key, lines in _group_lines_by_key(read_table).items():
        old, new, counts = store.get(key), lines[0]["values"], [None] * 3
        outcome = "rejected" if len(lines) > 1 else "new"
        if len(lines) == 1 and old is not None:
            changed_count = sum(
                old[name] != new[name] for name in old.keys() & new.keys()
            )
            counts = [
                len(new.keys() - old.keys()),
                len(old.keys() - new.keys()),
                changed_count,
            ]
            outcome = "changed" if any(counts) else "unchanged"
        columns = ("added_properties", "removed_properties", "changed_properties")
        changes = dict(zip(columns, counts, strict=True))
        yield _key_columns(key) | {
            "line_count": len(lines),
            "outcome": outcome,
        } | changes


def entity_delete(read_table):
    purge_keys = _group_lines_by_key(read_table, "purge_lines")
    return [
        _summarise_entity(key, values)
        for key, values in _read_store(read_table).items()
        if key not in purge_keys
    ]


def entity_delete_cascade(read_table):
    purge_keys = _group_lines_by_key(read_table, "purge_lines")
    for key in _read_store(read_table):
        prefixes = [(key[0], key[1][:length]) for length in range(1, len(key[1]) + 1)]
        if matched_prefix := next(
            (prefix for prefix in prefixes if prefix in purge_keys), None
        ):
            relative_depth = len(key[1]) - len(matched_prefix[1])
            yield _key_columns(key) | {
                "listed_path": _format_path(matched_prefix),
                "steps_below": relative_depth,
            }


def entity_migrate(read_table):
    store = _read_store(read_table)
    for key, values in list(store.items()):
        if key[0] == "" and _held(values, "active", "booleanValue") is not False:
            store["retail", key[1]] = {
                n: v for n, v in store.pop(key).items() if n != "tags"
            }
    return [
        _summarise_entity(key, values) | _created_column(values)
        for key, values in store.items()
    ]


def stream_entity_sync(read_table):
    def sort_key(change):
        return (
            change["_metadata_timestamp"],
            not change["_metadata_deleted"],
            change["change_id"],
        )

    required_columns = ("id", "_metadata_timestamp", "_metadata_deleted")
    store = _read_store(read_table)
    valid_changes = (
        row
        for row in read_table("position_staging")
        if None not in map(row.get, required_columns)
    )
    for change in sorted(valid_changes, key=sort_key):
        key = ("retail", (("Position", "name", str(change["id"])),))
        columns = "account_id stock_symbol shares avg_price status memo".split()
        store[key] = {name: _to_entity_value(name, change[name]) for name in columns}
        if change["_metadata_deleted"]:
            del store[key]
    for key, values in store.items():
        unindexed_flags = [
            value.get("excludeFromIndexes")
            for value in values.values()
            if isinstance(value, dict)
        ]
        yield _summarise_entity(key, values) | {
            "shares": _get_typed_property(values, "shares", "INT64", "integerValue"),
            "status": _get_typed_property(values, "status", "STRING", "stringValue"),
            "unindexed_count": sum(flag is True for flag in unindexed_flags),
        }


def entity_export(read_table):
    for key, values in _read_store(read_table).items():
        shares = _get_typed_property(values, "shares", "INT64", "integerValue")
        if key[0] == "retail" and key[1][-1][0] == "Holding" and (shares or 0) >= 1000:
            entity = _build_entity("ledger-prod", key, values)
            yield {
                "path_text": _format_path(key),
                "shares": shares,
                "property_names": names(values),
                "key_json": _to_compact_json(entity["key"]),
                "entity_json": entity,
            }


def entity_export_closure(read_table):
    store = _read_store(read_table)
    hops = {key: 0 for key in store if key[0] == "pro"}
    queue = list(hops)
    for key in queue:
        for _, target in _links(key, store[key]):
            if target in store and target not in hops:
                hops[target] = hops[key] + 1
                queue.append(target)
    return [_key_columns(key) | {"hops": count} for key, count in hops.items()]


def entities_to_table(read_table):
    for key, values in _read_store(read_table).items():
        home = (_held(values, "home", "entityValue") or {}).get("properties", {})
        tags = _held(values, "tags", "arrayValue")
        if key[1][-1][0] == "Account":
            yield _key_columns(key) | {
                "display_name": _get_typed_property(
                    values, "display_name", "STRING", "stringValue"
                ),
                "active": _get_typed_property(
                    values, "active", "BOOLEAN", "booleanValue"
                ),
                "tier": _get_typed_property(
                    values, "tier", "INT64", "integerValue", "stringValue"
                ),
                "balance": _get_typed_property(
                    values, "balance", "FLOAT64", "doubleValue", "integerValue"
                ),
                "created": _get_typed_property(
                    values, "created", "TIMESTAMP", "timestampValue"
                ),
                "town": _get_typed_property(home, "town", "STRING", "stringValue"),
                "tag_count": None if tags is None else len(tags.get("values", [])),
            }


def _build_schema_signature(values):
    return (
        "{"
        + ",".join(
            f"{_to_compact_json(n)}:{_build_type_signature(values[n])}"
            for n in sorted(values)
        )
        + "}"
    )


def _build_type_signature(value):
    tag = _get_value_type(value)
    if tag == "entityValue":
        return _build_schema_signature(value[tag].get("properties", {}))
    if tag == "arrayValue":
        type_order = {"entityValue": 0, "arrayValue": 2}
        elements = value[tag].get("values", [])
        signatures = {
            (type_order.get(_get_value_type(child), 1), _build_type_signature(child))
            for child in elements
        }
        return "[" + ",".join(signature for _, signature in sorted(signatures)) + "]"
    type_name = "_".join(re.findall("[A-Z]?[a-z]+", tag)).upper()
    return '"VALUETYPE_NOT_SET"' if tag == "none" else f'"{type_name}"'


def schema_signature(read_table):
    return [
        _key_columns(key) | {"schema": _build_schema_signature(values)}
        for key, values in _read_store(read_table).items()
    ]


def schema_census(read_table):
    counts = Counter(
        _build_schema_signature(v)
        for key, v in _read_store(read_table).items()
        if key[0] == "retail"
    )
    return [{"schema": schema, "count": count} for schema, count in counts.items()]


def entity_property_profile(read_table):
    entries = [
        (key, *entry)
        for key, values in _read_store(read_table).items()
        for entry in _flatten_properties(values)
    ]
    groups = group_by(
        entries, lambda entry: (entry[0][1][-1][0], entry[1], _get_value_type(entry[2]))
    )
    for (kind, path, tag), group in groups.items():
        objects = [value for _, _, value in group if isinstance(value, dict)]
        yield {
            "entity_kind": kind,
            "property_path": path,
            "tag": tag,
            "value_count": len(group),
            "entity_count": len({key for key, _, _ in group}),
            "unindexed_count": sum(
                value.get("excludeFromIndexes") is True for value in objects
            ),
        }


def entity_broken_links(read_table):
    store = _read_store(read_table)
    for key, values in store.items():
        for (link_type, target), count in Counter(_links(key, values)).items():
            if target not in store:
                yield _key_columns(key) | {
                    "link_type": link_type,
                    "target_namespace": target[0],
                    "target_path": _format_path(target),
                    "link_count": count,
                }


def entity_reference_roots(read_table):
    store = _read_store(read_table)
    referrers = {
        key: _parse_key(_held(v, "referred_by", "keyValue"))[1]
        for key, v in store.items()
    }
    for key in (key for key in store if key[1][-1][0] == "Account"):
        visited, root = set(), key
        while root and referrers[root] in store:
            visited.add(root)
            root = None if referrers[root] in visited else referrers[root]
        yield _key_columns(key) | {
            "root_namespace": root and root[0],
            "root_path": root and _format_path(root),
            "hops": root and len(visited),
            "endless": root is None,
        }


def error_counters(read_table):
    failures = read_table("failed_envelopes")
    duplicate_count = sum(
        len(lines)
        for lines in _group_lines_by_key(read_table).values()
        if len(lines) > 1
    )
    published_count = sum(
        f["origin"] == "text" and f["original_text"] is not None for f in failures
    )
    counters = [
        ("duplicated-keys", duplicate_count, len(read_table("entity_lines"))),
        ("total-failed-messages", published_count, len(failures)),
    ]
    columns = ("counter_name", "counter_value", "input_rows")
    return [dict(zip(columns, counter, strict=True)) for counter in counters]
