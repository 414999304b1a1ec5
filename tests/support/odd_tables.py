"""Small raw tables of edge-case rows. All data is synthetic, and much is deliberately malformed."""

import datetime
import itertools
import json
import random
from decimal import Decimal

import pyarrow.parquet as pq

from feedlake.queries import inputs
from tests.support.build import MIDNIGHT, make_arrow_table

EDGE_CASE_FEED_LINES = [
    "",
    " ",
    "A",
    "V",
    ",,,",
    "# capture resumed",
    "É,1,2",
    "a,1,1001,P,B,100,ACME,12.34,34200,123,L,AANON",
    "AX,7,1002,P,B,1,ACME,1,1,1,L,AANON,extra,more,and,more",
    " A,8,1003,P,B,1,ACME,1,1,1,L,AANON",
    "\tM ,9,1003,50,12.35,34201,5,ACME,N,E,A+MPID,S",
    "M ,9,1003,50,12.35,34201,5,ACME,N,E,A+MPID,S",
    " A,10,x,P,B,1,ACME,1,1,1,L,AANON",
    "A,+011,-0004,,b,+1,,156789.1234,1,1,é,AANON,,,",
    "A,12,1004,P,B,100,ACME,12.34,34200,123,L,",
    "A,12,1004,P,B,100,ACME,12.34,34200,123,L,,x",
    "A,13,1005,P,B, 100,ACME,12.34,34200,123,L,AANON",
    "A,13,1005,P,B,100 ,ACME,12.34,34200,123,L,AANON",
    "A,13,1005,P,B,１００,ACME,12.34,34200,123,L,AANON",
    "A,14,1006,P,B,2147483648,ACME,1,1,1,L,AANON",
    "A,15,1006,P,B,2147483647,HUGE,1,2147483647,2147483647,L,AANON",
    "A,16,1007,P,B,100,EARLY,1,-61,-1,L,AANON",
    "A,9223372036854775807,9223372036854775807,P,S,5,WIDE,33554432,34200,0,L,AANON",
    "A,9223372036854775808,1,P,S,5,WIDE,1,34200,0,L,AANON",
    "D,17,1001,noon,0,ACME,P,L,AANON,B",
    "D,18,1001,34200.0,0,ACME,P,L,AANON,B",
    "V,19,,34204,0,s,L,ACME",
    "V,20,21,x,0,S,L,ACME",
    *(
        f"A,{21 + i},{2000 + i},P,B,100,PRICE,{price},34300,{i},L,AANON"
        for i, price in enumerate(
            "NaN|Infinity|1e39|3.4e38|1e-50|1f|0x10|.|1.2.3|-|.5|5.|+2.5| 7.25 |\t7|1e2|-0||0.1e-6"
            "|16777217|1234567|0.30000001".split("|")
        )
    ),
    *(
        f"I,{50 + i},ACME,12.5,900,-300,34203,{i},-100,M,{time},P,B"
        for i, time in enumerate(
            "930|0930|30||09:30|2359|2400|960|9:30|+930|abc|٠٩٣٠".split("|")
        )
    ),
]

EDGE_CASE_JSON = [
    None,
    "",
    "{}",
    " {} ",
    "null",
    "7",
    '"text"',
    '[{"event":"a"}]',
    "{'event':'a'}",
    "{'event':'a','hostname':'b'}",
    '{"event":"a",}',
    '{"event":"a"',
    '{"event":"a"}}',
    '{"event":"a"}]',
    '{"event":"a"} trailing',
    '{"event":"a"},{"event":"b"}',
    '{"event":"a","event":"a"}',
    '{"event":"a","inner":{"x":1,"\\u0078":2}}',
    '{"event":"a","amount":NaN}',
    '{"event":"a","amount":01}',
    '{"event":"tab\there"}',
]

_EDGE_CASE_MEMBERS = [
    '"amount":1.50',
    '"amount":1e3',
    '"amount":-0',
    '"amount":0.0000001',
    '"amount":1e999',
    '"amount":"12.5"',
    '"amount":" 1"',
    '"amount":true',
    '"amount":123456789012345678901234567890123456789012',
    '"Amount":"other case","amount":2',
    '"signed_in":"true"',
    '"signed_in":"TRUE"',
    '"sent_at":"2013-03-31T01:30:00.123456+01:00"',
    '"sent_at":"2013-02-30T00:00:00Z"',
    '"sent_at":"2013-03-31 01:30:00Z"',
    '"symbols" : [ "a" , "" , 1 , null , ["b"] , "a" , "\\u00e9" ]',
    '"symbols":"a"',
    '"ticket.form":{"z": 1.0, "a": {"]": "}\\""}}',
    '"":"no name"',
    '"`tick` ${env:HOME}":"${env:HOME}"',
    '"_status":"s","_load":"l","_failure":"f","_ingest_date":"i","_message_id":"m"',
    '"payload":"p","fields":"f","error_message":"e","beacon_id":"b","change":"c","stored":"s"',
    '"hostname":7.0',
    '"hostname":" padded "',
    '"branch":null',
    '"Branch":"upper"',
    '"status":"{_metadata_table}"',
    '"🙂":1,"\\uffee":2',
    '"margin_class":"line\\nbreak"',
]


def _random_timestamp(chance):
    return MIDNIGHT + datetime.timedelta(
        days=-chance.randrange(7),
        hours=chance.choice([0, 0, 1, 23]),
        minutes=chance.choice([0, 0, 5, 10, 16, 59]),
        microseconds=chance.choice([0, 0, 1, 179575, 999999]),
    )


def _make_feed_lines(chance):
    lines = list(EDGE_CASE_FEED_LINES)
    for _ in range(900):
        symbol = chance.choice(["HOT", "HOT", "HOT", "ACME", "acme", "ACME "])
        seconds = chance.choice(
            [30000, 34259, 34260, 34261, 43199, 43200, 46800, 57599, 57600]
        )
        seconds += chance.choice([0, 0, 0, 60, 1800])
        time = f"{seconds},{chance.choice([0, 0, 1, 500, 999, 1000])}"
        seq_num = chance.randrange(60, 700)
        order_id = chance.choice([1, chance.randrange(60)])
        shares = chance.choice([0, 100, 100, 250, 500])
        price = chance.choice([0, *range(8, 16)])
        side = chance.choice("BBSSb")
        quote_id = chance.choice(["AANON", "A+MPID"])
        lines_by_type = {
            "A": f"A,{seq_num},{order_id},P,{side},{shares},{symbol},{price}.10,{time},L,{quote_id}",
            "M": f"M,{seq_num},{order_id},{shares},{price}.1,{time},{symbol},N,O,{quote_id},{side}",
            "D": f"D,{seq_num},{order_id},{time},{symbol},,L,{quote_id},{side}",
            "I": f"I,{seq_num},{symbol},{price},{shares},-{seq_num},{time},5,{side},1600,P,L",
            "V": f"V,{seq_num},{seq_num + 1},{time},{chance.choice('SZZZ')},L,{symbol}",
        }
        lines += [lines_by_type[chance.choice("AAAAAAAMMMDDDDIIV")]] * chance.choice(
            [1, 1, 1, 2]
        )
    chance.shuffle(lines)
    for line_id, line in enumerate(lines):
        offset = datetime.timedelta(
            seconds=34261, microseconds=chance.choice([0, 1, 59_000_000])
        )
        yield line_id, f"file{chance.randrange(2)}", f"c{line_id % 2}", MIDNIGHT + offset, line


def _make_feed_codes(_):
    code_sets = {
        "message_type": "A M D I V",
        "exchange_code": "N P",
        "buy_sell_indicator": "B S",
        "system_code": "L O W",
        "quote_id": "AANON A+MPID",
        "auction_type": "M C",
        "event_code": "S",
    }
    for code_set, codes in code_sets.items():
        yield from (
            (code_set, code, f"{code}'s ${{name}} \\") for code in codes.split()
        )


def _random_json_object(chance, member_groups):
    """Build a JSON object from one random member of each group, omitting empty members."""
    return "{" + ",".join(filter(None, map(chance.choice, member_groups))) + "}"


def _make_web_beacons(chance):
    member_groups = [
        ['"site":"portal"'] * 8 + ['"site":"../Portal"', '"site":""', ""],
        ['"event":"view"'] * 6
        + [
            '"event":"heartbeat"',
            '"event":"View"',
            '"event":404',
            '"event":4.0',
            '"event":""',
            "",
        ],
        ['"visitor_id":7'] * 6
        + ['"visitor_id":"+8"', '"visitor_id":9.0', '"visitor_id":null', ""],
    ]
    bodies = [
        _random_json_object(chance, [*member_groups, [member]])
        for member in _EDGE_CASE_MEMBERS * 5
    ]
    bodies += [
        *EDGE_CASE_JSON,
        '{"site":"bare","event":"' + "long/" * 80 + '"}',
        bodies[0],
    ]
    return [
        (beacon_id, _random_timestamp(chance), body)
        for beacon_id, body in enumerate(bodies)
    ]


_ATTRIBUTES = [None, "{}", "broken", '{"b":"2","a":null,"C":1.50}', '{"a":"1","a":"1"}']


def _make_change_messages(chance):
    def make_members(name, *values):
        return [f'"{name}":{value}' for value in values]

    timestamps = [f'"2013-04-0{day}T00:00:00Z"' for day in (1, 2, 3)] * 3
    member_groups = [
        make_members(
            "_metadata_schema", *['"crm"'] * 12, '"crm_staging"', '""', "null"
        ),
        make_members("_metadata_table", '"007"', '"007"', '"7"', "7", '"7_log"') * 3
        + [""],
        make_members("ID", *range(1, 25), '"1"', '"+2"', "1.0", '"x"'),
        make_members(
            "_metadata_timestamp", *timestamps, '"2013-04-03T02:00:00+02:00"', '"soon"'
        ),
        make_members(
            "_metadata_deleted", *["false"] * 8, "true", "true", '"false"', "null", "0"
        ),
        ["", *_EDGE_CASE_MEMBERS, '"id":"lower case"', '"account_id":5'],
    ]
    payloads = [_random_json_object(chance, member_groups).encode() for _ in range(350)]
    payloads += [text and text.encode() for text in EDGE_CASE_JSON if text != ""]
    payloads += [b"", b'{"remark":"caf\xff"}', b"\xe2\x82 \xed\xa0\x80"]
    rows = [
        (message_id, _random_timestamp(chance), payload, chance.choice(_ATTRIBUTES))
        for message_id, payload in enumerate(payloads)
    ]
    return chance.sample(rows + rows[::4], len(rows) + len(rows[::4]))


def _random_position(chance):
    return (
        chance.choice([None, 1, 1, *[chance.randrange(90)] * 6]),
        chance.choice([None, *range(8)]),
        chance.choice([None, "A", "a", "B", ""]),
        chance.choice([None, chance.randrange(1000)]),
        chance.choice([None, float("nan"), chance.random()]),
        chance.choice([None, "", "open"]),
        chance.choice([None, "memo"]),
        chance.choice(
            [None, *(MIDNIGHT - datetime.timedelta(seconds=40 * n) for n in range(7))]
        ),
        chance.choice([None, True, False, False]),
    )


def _make_position_staging(chance):
    dates = [
        None,
        *(
            MIDNIGHT.date() - datetime.timedelta(days=days_ago)
            for days_ago in range(-1, 11)
        ),
    ]
    return [
        (change_id, *_random_position(chance), chance.choice(dates))
        for change_id in range(400)
    ]


def _make_position_batch(chance):
    return [
        (1000 + change_id, *rest)
        for change_id, *rest in _make_position_staging(chance)[:60]
    ]


def _make_position_replica(chance):
    rows = [_random_position(chance) for _ in range(90)]
    return rows + rows[:5]


def _make_position_snapshot(chance):
    replica_rows = _make_position_replica(random.Random("position_replica"))[3:70]
    return replica_rows + [_random_position(chance) for _ in range(20)]


_NAMESPACES = ["retail", "", "pro"]


def _make_account_path_element(name):
    return {"kind": "Account", "name": str(name)}


def _make_key(namespace, *path, project="ledger"):
    return {
        "partitionId": {"projectId": project, "namespaceId": namespace},
        "path": list(path),
    }


def _value(chance, max_depth):
    if max_depth and chance.random() < 0.25:
        return {
            "arrayValue": {"values": [_value(chance, max_depth - 1) for _ in range(3)]}
        }
    if max_depth and chance.random() < 0.25:
        return {
            "entityValue": {"properties": _random_properties(chance, max_depth - 1)}
        }
    return chance.choice(
        [
            {"stringValue": 'say "hi": [1, 2] \\ é'},
            {"stringValue": "12", "excludeFromIndexes": True},
            {
                "integerValue": chance.choice(
                    ["999", "1000", "9007199254740993", "x", 1200, 1200.0]
                )
            },
            {"doubleValue": chance.choice([100.0, 1e-9, -2.5, 1e30, "NaN"])},
            {"booleanValue": chance.random() < 0.5},
            {
                "timestampValue": chance.choice(
                    ["2012-01-17T18:39:00.5+01:00", "yesterday"]
                )
            },
            {"nullValue": None},
            {"blobValue": "AAE="},
            {"geoPointValue": {"latitude": 1.5, "longitude": -2}},
            {
                "keyValue": _make_key(
                    chance.choice(_NAMESPACES),
                    _make_account_path_element(chance.randrange(45)),
                )
            },
            {"keyValue": {"path": [{"kind": "Note", "id": 7}]}},
            {"keyValue": {"path": [{"kind": "Account"}]}},
            {"entityValue": {}},
            {"arrayValue": {}},
            {"stringValue": "two", "integerValue": "2000"},
            {"excludeFromIndexes": True},
            {},
            5,
        ]
    )


def _random_properties(chance, max_depth=2):
    names = "display_name active tier balance created home town tags shares Shares a.b keyValue"
    sampled_names = chance.sample(
        [*names.split(), 'quo"te', "🙂", "￮"], chance.randrange(7)
    )
    return {name: _value(chance, max_depth) for name in sampled_names}


def _make_entity_keys():
    portfolio = {"kind": "Portfolio", "id": "9007199254740993"}
    holding = {"kind": "Holding"}
    paths = [[_make_account_path_element(i)] for i in range(30)]
    paths += [[_make_account_path_element(i), portfolio] for i in range(25, 35)]
    paths += [
        [_make_account_path_element(i), portfolio, holding | {"name": 'X/"é"'}]
        for i in range(20, 60)
    ]
    paths += [
        [{"kind": "Note", "id": "7"}],
        [{"kind": "Note", "name": "7"}],
        [_make_account_path_element("")],
    ]
    return list(itertools.product(_NAMESPACES, paths))


def _make_entity_store(chance):
    nested_value = {"stringValue": "bottom"}
    for _ in range(60):
        nested_value = {
            "entityValue": {
                "properties": {"in": {"arrayValue": {"values": [nested_value]}}}
            }
        }
    entities = [
        (*key, _random_properties(chance))
        for key in _make_entity_keys()
        if chance.random() < 0.8
    ]
    referrals = {f"chain{i}": f"chain{i + 1}" for i in range(37)}
    referrals |= {
        "ring1": "ring2",
        "ring2": "ring3",
        "ring3": "ring1",
        "in": "ring1",
        "me": "me",
    }
    for name, referrer in referrals.items():
        properties = {
            "referred_by": {
                "keyValue": _make_key("retail", _make_account_path_element(referrer))
            }
        }
        entities.append(
            (
                "pro" if name in ("chain0", "in") else "retail",
                [_make_account_path_element(name)],
                properties,
            )
        )
    entities.append(
        ("retail", [_make_account_path_element("deep")], {"deep": nested_value})
    )
    rows = [
        (
            namespace,
            json.dumps(path, separators=(",", ":")),
            json.dumps(values, indent=indent),
        )
        for (namespace, path, values), indent in zip(
            entities, itertools.cycle([None, None, 1])
        )
    ]
    for namespace, (i, edge_case_json) in itertools.product(
        ["", "retail"], enumerate(EDGE_CASE_JSON[1:])
    ):
        rows.append((namespace, f'[{{"kind":"Account","id":"{i}"}}]', edge_case_json))
    return rows


def _make_key_lines(chance, keys):
    lines = []
    for namespace, path in keys:
        int_id_path = [
            element | {"id": int(element["id"])} if "id" in element else element
            for element in path
        ]
        key = _make_key(
            namespace,
            *chance.choice([path, int_id_path]),
            project=chance.choice(["a", "b"]),
        )
        entity = {"key": key if namespace else {"path": key["path"]}}
        entity["properties"] = chance.choice(
            [_random_properties(chance)] * 5 + [None, "{}", [1]]
        )
        lines.append(json.dumps(entity, ensure_ascii=chance.random() < 0.5))
    invalid_keys = [
        None,
        "text",
        json.dumps({"path": [_make_account_path_element(1)]}),
        [{"path": [_make_account_path_element(1)]}],
        {"path": []},
        {"path": _make_account_path_element(1)},
        {"path": [_make_account_path_element(1), 5]},
        {"path": [_make_account_path_element(1), None]},
        {"path": [{"name": "1"}]},
        {"path": [{"kind": "Note", "id": "7", "name": "7"}]},
        {"path": [{"kind": "Note", "id": 7.0}]},
        {"path": [{"kind": "Note", "id": "9223372036854775808"}]},
        {"Path": [_make_account_path_element(1)]},
    ]
    lines += [json.dumps({"key": key}) for key in invalid_keys] + EDGE_CASE_JSON[1:]
    lines.append('{"key":{"partitionId":null,"path":[{"kind":"Account","id":"+003"}]}}')
    return lines


def _make_entity_lines(chance):
    keys = chance.choices(_make_entity_keys(), k=120) + _make_entity_keys()[:1] * 40
    lines = _make_key_lines(chance, keys)
    for namespace, key_path, properties_json in _make_entity_store(
        random.Random("entity_store")
    )[:240:3]:
        key_json = json.dumps(_make_key(namespace, *json.loads(key_path)))
        reserialized = (
            json.dumps(json.loads(properties_json), sort_keys=True)
            if len(properties_json) > 60
            else "{}"
        )
        lines.append(
            f'{{"properties": {reserialized.replace("100.0", "1e2")}, "key": {key_json}}}'
        )
    return list(enumerate(lines))


def _make_purge_lines(chance):
    return list(
        enumerate(_make_key_lines(chance, chance.choices(_make_entity_keys(), k=70)))
    )


def _make_account_profiles(chance):
    def mostly_null(value):
        return value if chance.random() < 0.08 else None

    logins = [None, "", " 1", "é" * 750, "é" * 751, 'quo"te', *map(str, range(40))]
    pre_epoch_timestamp = datetime.datetime(
        1969, 12, 31, 23, 59, 58, 999500, tzinfo=datetime.UTC
    )
    dst_gap_datetime = datetime.datetime(2013, 3, 10, 2, 30)
    rows = [
        (
            account_id,
            login,
            chance.choice([None, "", "Ann \\ 🙂"]),
            chance.choice([None, -(2**63), 3]),
            chance.choice([None, 1.5, float("nan"), float("-inf"), 1e300]),
            chance.choice([None, True, True, False]),
            chance.choice(
                [None, pre_epoch_timestamp, MIDNIGHT, _random_timestamp(chance)]
            ),
            chance.choice([None, datetime.date(1969, 1, 2)]),
            chance.choice(
                [None, dst_gap_datetime, dst_gap_datetime.replace(microsecond=250000)]
            ),
            chance.choice([None, "é" * 750, "é" * 750 + "!"]),
            mostly_null(b"\xff"),
            mostly_null('{"town":"Oslo"}'),
            mostly_null(Decimal("1.50")),
        )
        for account_id, login in enumerate(logins + chance.choices(logins, k=15))
    ]
    return rows + rows[-3:]


def _make_failed_envelopes(chance):
    errors = [
        None,
        "",
        ":",
        "(none)",
        "Quota used up",
        'Lookup failed:\n"x" \\  ',
        "Locked: a",
    ]
    texts = [*EDGE_CASE_JSON, '{"b":1,"a":null}', '{"b":1,"a":null}']
    rows = [
        (
            _random_timestamp(chance),
            chance.choice(["text", "text", "message", "message", "Text"]),
            chance.choice(texts),
            chance.choice([None, b"", b'{"z":1}', b'{"z":"\xff"}', b"\xf0\x9f"]),
            chance.choice([*_ATTRIBUTES, '{"failure_key":"taken"}']),
            chance.choice([None, "", " working\r\nvalue "]),
            chance.choice(errors),
            chance.choice([None, "", "StepError: failed\n\tat step.one(step:3)"]),
        )
        for _ in range(200)
    ]
    return [(envelope_id, *row) for envelope_id, row in enumerate(rows + rows[::5])]


_BUILDERS = {
    "feed_lines": _make_feed_lines,
    "feed_codes": _make_feed_codes,
    "change_messages": _make_change_messages,
    "position_staging": _make_position_staging,
    "position_batch": _make_position_batch,
    "position_replica": _make_position_replica,
    "position_snapshot": _make_position_snapshot,
    "web_beacons": _make_web_beacons,
    "entity_store": _make_entity_store,
    "entity_lines": _make_entity_lines,
    "purge_lines": _make_purge_lines,
    "account_profiles": _make_account_profiles,
    "failed_envelopes": _make_failed_envelopes,
}


def write_tables(folder, *, empty=False, seed=""):
    """Write each raw table to ``folder`` as Parquet, with edge-case rows unless ``empty`` is set."""
    for name, build_rows in _BUILDERS.items():
        rows = [] if empty else build_rows(random.Random(name + seed))
        pq.write_table(
            make_arrow_table(inputs.SCHEMAS[name], rows), f"{folder}/{name}.parquet"
        )
    return str(folder)
