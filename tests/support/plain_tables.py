"""Pure-Python reference implementations of the JSON, CDC and error-handling queries.

Each reference function is named after its query and takes a function that reads a raw table.
"""

import datetime
import re
from collections import defaultdict

import xxhash

from tests.support import plain_json
from tests.support.plain_json import convert, names, parse_row, parse_string_fields

_SOURCE_FIELDS = ("_metadata_schema", "_metadata_table")
_LAST_DAY = datetime.date(2013, 4, 3)
_EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def _read_parsed_beacons(read):
    parsed = (
        beacon | {"fields": parse_string_fields(beacon["body"])}
        for beacon in read("web_beacons")
    )
    return [beacon for beacon in parsed if beacon["fields"] is not None]


def read_messages_with_source(read, *, once=False):
    """Yield messages that have a source schema and table, along with their parsed fields.

    If ``once`` is set, deduplicate by message ID first.
    """
    messages = read("change_messages")
    for message in (
        {row["message_id"]: row for row in messages}.values() if once else messages
    ):
        fields = parse_string_fields(message["payload"]) or {}
        if all(source := tuple(map(fields.get, _SOURCE_FIELDS))):
            yield message | {"fields": fields, "source": source}


def _drop_fields(fields, excluded):
    return {name: text for name, text in fields.items() if name not in excluded}


def _all_fields_convertible(fields, types):
    non_null_fields = {
        name: text
        for name, text in fields.items()
        if name in types and text is not None
    }
    return all(
        convert(text, types[name]) is not None for name, text in non_null_fields.items()
    )


def json_type_hints(read):
    field_items = (
        item
        for beacon in _read_parsed_beacons(read)
        for item in beacon["fields"].items()
    )
    for name, group in group_by(field_items, lambda item: item[0]).items():
        non_null_values = [text for _, text in group if text is not None]
        suggestion = {"suggested_type": None, "rejected_rows": None}
        for column_type in ("STRING", "TIMESTAMP", "FLOAT64", "INT64", "BOOLEAN"):
            rejected_count = sum(
                convert(text, column_type) is None for text in non_null_values
            )
            if non_null_values and 20 * rejected_count <= len(non_null_values):
                suggestion = {
                    "suggested_type": column_type,
                    "rejected_rows": rejected_count,
                }
        yield {"field_name": name, "filled_rows": len(non_null_values)} | suggestion


def json_load(read):
    types = {
        "event": "STRING",
        "visitor_id": "INT64",
        "sent_at": "TIMESTAMP",
        "amount": "FLOAT64",
        "signed_in": "BOOLEAN",
        "hostname": "STRING",
        "campaign": "STRING",
    }
    for beacon in _read_parsed_beacons(read):
        row = {
            name: convert(beacon["fields"].get(name), dtype)
            for name, dtype in types.items()
        }
        if _all_fields_convertible(beacon["fields"], types) and None not in (
            row["event"],
            row["visitor_id"],
        ):
            yield row


def json_to_rows(read):
    for beacon in _read_parsed_beacons(read):
        for name, text in beacon["fields"].items():
            yield {
                "beacon_id": beacon["beacon_id"],
                "field_name": name,
                "field_text": text,
            }


def json_to_rows_failsafe(read):
    for message in read("change_messages"):
        base_row = dict.fromkeys(
            ["field_name", "field_text", "original_payload", "error_message"]
        )
        base_row["message_id"], payload = message["message_id"], message["payload"]
        if parse_string_fields(payload) is None:
            payload_text = (payload or b"").decode(errors="replace")
            error = f"Failed to serialize json to table row: {payload_text}"
            yield base_row | {"original_payload": payload, "error_message": error}
        for name, text in (parse_string_fields(payload) or {}).items():
            yield base_row | {"field_name": name, "field_text": text}


def _route_beacons(read, fixed_dataset):
    for beacon in _read_parsed_beacons(read):
        dataset = fixed_dataset or beacon["fields"].get("site")
        if dataset and beacon["fields"].get("event"):
            data_fields = _drop_fields(parse_row(beacon["body"]), ["site", "event"])
            yield {
                "beacon_id": beacon["beacon_id"],
                "dataset_name": dataset,
                "table_name": beacon["fields"]["event"],
                "field_names": names(data_fields),
                "row_json": data_fields,
            }


def route_destination(read):
    return _route_beacons(read, None)


def route_fixed_dataset(read):
    return _route_beacons(read, "web")


def table_fanout(read):
    rows = [beacon["fields"] for beacon in _read_parsed_beacons(read)]
    for (site, event), table_rows in group_by(
        rows, lambda r: (r.get("site"), r.get("event"))
    ).items():
        for name in (
            set().union(*table_rows) - {"site", "event"} if site and event else ()
        ):
            non_null_values = [
                fields[name] for fields in table_rows if fields.get(name) is not None
            ]
            yield {
                "dataset_name": site,
                "table_name": event,
                "column_name": name,
                "table_rows": len(table_rows),
                "filled_rows": len(non_null_values),
                "min_text": min(non_null_values, default=None),
                "max_text": max(non_null_values, default=None),
            }


def _summarise_schema_evolution(timestamped_rows, hints, first_columns=()):
    types, added_on, loaded_rows = dict.fromkeys(first_columns, "STRING"), {}, []
    for day, batch in sorted(
        group_by(timestamped_rows, lambda row: row[0].date()).items()
    ):
        for name in sorted(
            {name for _, fields in batch for name in fields} - types.keys()
        ):
            types[name], added_on[name] = hints.get(name, "STRING"), day
        loaded_rows += [
            fields for _, fields in batch if _all_fields_convertible(fields, types)
        ]
    for position, name in enumerate(types, start=1):
        yield {
            "column_name": name,
            "column_position": position,
            "column_type": types[name],
            "added_on": added_on.get(name),
            "filled_rows": sum(fields.get(name) is not None for fields in loaded_rows),
        }


def table_evolve(read):
    hints = {"sent_at": "TIMESTAMP", "signed_in": "BOOLEAN", "amount": "FLOAT64"}
    rows = [
        (beacon["received_at"], beacon["fields"])
        for beacon in _read_parsed_beacons(read)
    ]
    return _summarise_schema_evolution(
        rows, hints | {"retired": "BOOLEAN"}, ["event", "visitor_id"]
    )


def table_evolve_many(read):
    hints = {"_metadata_timestamp": "TIMESTAMP", "_metadata_deleted": "BOOLEAN"}
    for (dataset, table), messages in group_by(
        read_messages_with_source(read), lambda m: m["source"]
    ).items():
        rows = [
            (message["publish_time"], _drop_fields(message["fields"], _SOURCE_FIELDS))
            for message in messages
        ]
        for column in _summarise_schema_evolution(rows, hints):
            yield column | {"dataset_name": dataset, "table_name": table}


def combine_json_lines(read):
    by_minute = group_by(
        _read_parsed_beacons(read),
        lambda b: b["received_at"].replace(second=0, microsecond=0),
    )
    for minute, beacons in by_minute.items():
        combined = ",".join(beacon["body"] for beacon in beacons)
        yield {
            "minute_start": minute,
            "line_count": len(beacons),
            "combined": combined,
            "combined_bytes": len(combined.encode()),
        }


def combine_json_parts(read):
    for row in combine_json_lines(read):
        assert (
            row["combined_bytes"] < 32 << 20
        ), "A minute this large has more than one part"
        yield row | {"part": 0}


def _assign_file(beacon):
    """Assign one of three shards using Spark's signed ``xxhash64`` of the body and timestamp."""
    micros = (beacon["received_at"] - _EPOCH) // datetime.timedelta(microseconds=1)
    seed = xxhash.xxh64_intdigest(beacon["body"].encode(), 42)
    digest = xxhash.xxh64_digest(micros.to_bytes(8, "little", signed=True), seed)
    return int.from_bytes(digest, signed=True) % 3


def stream_publish_files(read):
    def get_window_start(beacon):
        received_at = beacon["received_at"]
        return received_at - (received_at - _EPOCH) % datetime.timedelta(hours=2)

    beacons = [beacon for beacon in read("web_beacons") if beacon["body"] is not None]
    for start, window_beacons in group_by(beacons, get_window_start).items():
        shards = group_by(window_beacons, _assign_file)
        for shard_index, key in enumerate(sorted(shards)):
            file_name = f"output{start:%Y%m%dT%H%M%S}-0-{shard_index:02}-of-{len(shards):02}.json"
            for beacon in shards[key]:
                yield {
                    "file_name": file_name,
                    "window_start": start,
                    "line": beacon["body"],
                }


def _render_template(template, members):
    def resolve_placeholder(placeholder):
        value = members.get(placeholder[1])
        return value if isinstance(value, str) else placeholder[0]

    return re.sub(r"\{(\w+)\}", resolve_placeholder, template)


def cdc_merge_requests(read):
    for message in read("change_messages"):
        if (members := parse_row(message["payload"])) is not None:
            yield {
                "message_id": message["message_id"],
                "staging_table": _render_template(
                    "{_metadata_schema}_staging.{_metadata_table}_log", members
                ),
                "replica_table": _render_template(
                    "{_metadata_schema}.{_metadata_table}", members
                ),
                "all_fields": names(members),
                "key_fields": "ID",
                "timestamp_field": "_metadata_timestamp",
                "deleted_field": "_metadata_deleted",
            }


def format_template(read):
    for message in read("change_messages"):
        if (members := parse_row(message["payload"])) is not None:
            label = _render_template("{_metadata_table}/{ID} is {status}", members)
            yield {"message_id": message["message_id"], "label": label}


def schema_drift_report(read):
    type_names = {
        str: "string",
        plain_json.JsonNumber: "number",
        bool: "boolean",
        dict: "object",
    }
    type_names |= {list: "array", type(None): "null"}
    occurrences = defaultdict(lambda: defaultdict(list))
    for message in read_messages_with_source(read, once=True):
        for name, value in _drop_fields(
            parse_row(message["payload"]), _SOURCE_FIELDS
        ).items():
            occurrences[*message["source"], name][type_names[type(value)]].append(
                message["publish_time"]
            )
    for (schema, table, name), by_type in occurrences.items():
        for json_type, publish_times in by_type.items():
            yield {
                "source_schema": schema,
                "source_table": table,
                "field_name": name,
                "json_type": json_type,
                "message_count": len(publish_times),
                "first_seen": min(publish_times),
                "last_seen": max(publish_times),
                "mixed_types": len(by_type.keys() - {"null"}) > 1,
            }


def cdc_daily_backfill(read):
    def get_sort_key(change):
        timestamp = change["_metadata_timestamp"]
        flag_priority = {None: 2, False: 1, True: 0}[change["_metadata_deleted"]]
        return (
            timestamp is not None,
            timestamp or plain_json.EPOCH,
            flag_priority,
            change["change_id"],
        )

    replica, staging = read("position_replica"), read("position_staging")
    for day in (_LAST_DAY - datetime.timedelta(days=age) for age in range(6, -1, -1)):
        retained = [
            c
            for c in staging
            if 0 <= (day - (c["_ingest_date"] or _LAST_DAY)).days <= 3
        ]
        latest_by_key = {
            key: _drop_fields(
                max(changes, key=get_sort_key), ["change_id", "_ingest_date"]
            )
            for key, changes in group_by(retained, lambda change: change["id"]).items()
        }
        existing_keys = {target_row["id"] for target_row in replica} - {None}
        merged = [
            source_row
            for key, source_row in latest_by_key.items()
            if key not in existing_keys and source_row["_metadata_deleted"] is False
        ]
        for target_row in replica:
            source_row = (
                latest_by_key.get(target_row["id"])
                if target_row["id"] is not None
                else None
            )
            timestamps = (
                target_row["_metadata_timestamp"],
                source_row and source_row["_metadata_timestamp"],
            )
            if None in timestamps or timestamps[0] > timestamps[1]:
                merged.append(target_row)
            elif not source_row["_metadata_deleted"]:
                merged.append(source_row)
        replica = merged
    return replica


def stream_cdc_replicate(read):
    changes_by_key = defaultdict(list)
    for message in read_messages_with_source(read, once=True):
        fields = message["fields"]
        key = convert(fields.get("ID"), "INT64")
        changed_at = convert(fields.get("_metadata_timestamp"), "TIMESTAMP")
        deleted = convert(fields.get("_metadata_deleted"), "BOOLEAN")
        is_retained = message["publish_time"].date() >= datetime.date(2013, 3, 31)
        if None not in (key, changed_at, deleted) and is_retained:
            change = (changed_at, not deleted, message["message_id"], fields)
            changes_by_key[*message["source"], key].append(change)
    for (schema, table, key), changes in changes_by_key.items():
        changed_at, is_upsert, message_id, fields = max(changes)
        data_fields = {
            n: fields.get(n) for n in ("account_id", "status", "amount", "margin_class")
        }
        key_fields = {"source_schema": schema, "source_table": table, "id": key}
        if is_upsert:
            yield key_fields | {
                "changed_at": changed_at,
                "message_id": message_id,
            } | data_fields


def stream_dedup_messages(read):
    for message in {row["message_id"]: row for row in read("change_messages")}.values():
        count = len(parse_row(message["attributes"]) or {})
        yield _drop_fields(message, ["attributes"]) | {"attribute_count": count}


def stream_json_ingest(read):
    for beacon in read("web_beacons"):
        body, fields = beacon["body"], parse_string_fields(beacon["body"])
        if body and '"event":"heartbeat"' not in body:
            yield {
                "beacon_id": beacon["beacon_id"],
                "outcome": "dead_letter" if fields is None else "loaded",
                **{
                    name: (fields or {}).get(name)
                    for name in ("event", "visitor_id", "branch")
                },
                "original_payload": body if fields is None else None,
            }


def stream_error_bursts(read):
    incidents = []
    for failure in sorted(
        read("failed_envelopes"), key=lambda f: (f["origin"], f["event_time"])
    ):
        origin = failure["origin"]
        event_time = failure["event_time"]
        previous = incidents[-1] if incidents else {"origin": None}
        if previous["origin"] != origin or event_time - previous[
            "last_at"
        ] > datetime.timedelta(minutes=5):
            incidents.append(
                {
                    "origin": origin,
                    "first_at": event_time,
                    "failures": 0,
                    "unexplained": 0,
                }
            )
        incidents[-1]["last_at"] = event_time
        incidents[-1]["failures"] += 1
        incidents[-1]["unexplained"] += failure["error_message"] is None
    return incidents


def failsafe_wrap(read):
    for beacon in read("web_beacons"):
        yield {
            "beacon_id": beacon["beacon_id"],
            "original_payload": beacon["body"],
            "payload": beacon["body"],
            "error_message": None,
            "stacktrace": None,
        }


def udf_map_failsafe(read):
    for envelope in failsafe_wrap(read):
        fields = parse_string_fields(envelope["payload"])
        if not (fields or {}).get("event"):
            error = "not a row" if fields is None else "no event"
            yield envelope | {
                "failed": True,
                "error_message": error,
                "stacktrace": True,
            }
        elif fields["event"] != "heartbeat":
            result = f"{fields['event']}@{fields.get('hostname') or ''}"
            yield envelope | {"failed": False, "payload": result}


def udf_flat_map_text(read):
    for beacon in _read_parsed_beacons(read):
        symbols = parse_row(beacon["body"]).get("symbols")
        strings = (
            [s for s in symbols if isinstance(s, str)]
            if isinstance(symbols, list)
            else []
        )
        for line_number, text in enumerate(strings, start=1):
            yield {
                "beacon_id": beacon["beacon_id"],
                "line_number": line_number,
                "result_text": text,
            }


def _to_attribute_records(attributes):
    return [
        {"key": key, "value": text}
        for key, text in sorted((parse_string_fields(attributes) or {}).items())
    ]


def attributes_to_records(read):
    for message in read("change_messages"):
        records = _to_attribute_records(message["attributes"])
        yield {"message_id": message["message_id"], "attributes": records}


def _get_original_payload(failure):
    if failure["origin"] == "message":
        return failure["original_bytes"]
    return (
        None if failure["original_text"] is None else failure["original_text"].encode()
    )


def _build_dead_letters(read, origin):
    for failure in read("failed_envelopes"):
        event_time = failure["event_time"]
        payload = _get_original_payload(failure)
        attributes = failure["attributes"] if origin == "message" else None
        if failure["origin"] == origin:
            yield {
                "timestamp": event_time.replace(
                    microsecond=event_time.microsecond // 1000 * 1000
                ),
                "payloadString": (
                    None if payload is None else payload.decode(errors="replace")
                ),
                "payloadBytes": payload,
                "attributes": _to_attribute_records(attributes),
                "errorMessage": failure["error_message"],
                "stacktrace": failure["stacktrace"],
            }


def dead_letter_message_table(read):
    return _build_dead_letters(read, "message")


def dead_letter_string_table(read):
    return _build_dead_letters(read, "text")


def error_log(read):
    for failure in read("failed_envelopes"):
        message = failure["error_message"]
        data = failure["payload"]
        if message is not None and data is not None:
            entry = {
                "message": message,
                "stacktrace": failure["stacktrace"],
                "data": data,
            }
            yield entry | {"log_line": entry}


dead_letter_message_rows = dead_letter_message_table
dead_letter_string_rows = dead_letter_string_table
error_records = error_log


def dead_letter_replay(read):
    groups = group_by(
        read("failed_envelopes"),
        lambda f: (f["origin"], f["event_time"], _get_original_payload(f)),
    )
    for (origin, _, payload), failures in groups.items():
        members = parse_row(payload)
        outcome = "failed_again" if members is None else "recovered"
        yield {
            "envelope_id": min(failure["envelope_id"] for failure in failures),
            "origin": origin,
            "copies": len(failures),
            "outcome": "lost" if payload is None else outcome,
            "field_names": None if members is None else names(members),
        }
