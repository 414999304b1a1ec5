"""Tests that very long, wide or deeply nested records are processed in linear time without truncation."""

import json

import pyarrow.parquet as pq
import pytest

from feedlake.functions import entity_trees, json_text
from feedlake.models import error_groups
from feedlake.operators import entities, entity_links, entity_shapes, feed, json_rows
from feedlake.plans import entities as jobs
from feedlake.queries import inputs
from feedlake.queries.catalog import QUERIES
from feedlake.sources import file_streams
from feedlake.sources.scripts import load_function
from feedlake.sources.table import Table
from tests.support import plain_json
from tests.support.build import make_arrow_table, make_timestamp, make_df, lines
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    collect_tuples,
    collect_values,
)
from tests.support.expected import expected_rows

KEY = {"path": [{"kind": "Note", "id": "7"}]}
LARGE_COUNT = 200_000


def test_long_feed_lines(spark):
    zeros = "0" * LARGE_COUNT
    symbol = "S" * LARGE_COUNT
    texts = [
        f"A,{zeros}1,2,P,B,3,{symbol},{zeros}4.5{zeros},6,7,L,Q" + ",x" * LARGE_COUNT,
        f"A,1,2,P,B,3,{symbol},{zeros}.{zeros}x,6,7,L,Q",
        "A" + "," * LARGE_COUNT,
    ]
    validated_df = feed.check_lines(lines(spark, texts))
    assert collect_values(validated_df, "fault") == [
        "bad_number",
        "too_few_fields",
        None,
    ]
    decoded = collect_tuples(
        validated_df.where("fault IS NULL"), "sequence_number", "stock_symbol", "price"
    )
    assert decoded == [(1, symbol, 4.5)]


def test_long_and_wide_json(spark):
    row = {"escapes": '"\\' * LARGE_COUNT, "list": [[1.0, "]"]] * LARGE_COUNT}
    text = json.dumps(row | {f"field {i}": i for i in range(LARGE_COUNT // 10)})
    (fields,) = collect_values(
        json_rows.with_fields(lines(spark, [text]), "line"), "fields"
    )
    expected = json.loads(text)
    assert dict(fields) == {name: json.dumps(expected[name]) for name in expected} | {
        "escapes": row["escapes"]
    }
    (remainder,) = collect_values(
        lines(spark, [text]), json_text.drop_fields("line", ["field 0"])
    )
    assert json.loads(remainder) | {"field 0": 0} == expected


def test_long_and_deeply_nested_entities(spark):
    nested_value = {"keyValue": {"path": [{"kind": "Note", "id": "8"}]}}
    for _ in range(300):
        nested_value = {"entityValue": {"properties": {"in": nested_value}}}
    large_array = {
        "arrayValue": {
            "values": [{"stringValue": 'a "b"'}, {"booleanValue": True}] * 20_000
        }
    }
    properties = {
        "wide": large_array,
        "deep": nested_value,
        "long": {"stringValue": " \\" * LARGE_COUNT},
    }
    line = json.dumps({"key": KEY, "properties": properties})
    store_df = entities.from_json_lines(lines(spark, [line]))
    parsed_df = entities.select(store_df.select(*entities.STORE_COLUMNS))
    (exported,) = collect_values(parsed_df, entities.to_json_line())
    assert plain_json.parse_row(exported)["properties"] == properties
    signature = entity_trees.signature(json.dumps(properties))
    assert collect_tuples(entity_shapes.schema_census(parsed_df)) == [(signature, 1)]
    assert collect_values(entity_links.find_broken_links(store_df), "link_type") == [
        "reference"
    ]


def test_fields_exceeding_parser_limits_are_preserved_verbatim(spark):
    oversized_fields = [
        *(("deep", "[" * depth + "]" * depth) for depth in (101, 5000)),
        ("number", "1" * 5000),
        ("n" * 50_001, "true"),
        ("long", f'["{"x" * 20_000_001}"]'),
    ]
    common_fields = {
        "price": "1.50",
        "count": "1e2",
        "inner": '{"a": 0.12345678901234567890123}',
    }
    rows = [{name: value} | common_fields for name, value in oversized_fields]
    texts = [
        "{" + ",".join(f'"{name}":{row[name]}' for name in row) + "}" for row in rows
    ]
    malformed = [texts[1][:-1], texts[1] + "x", texts[1].replace("price", "deep")]
    parsed = collect_dicts(
        json_rows.with_fields(lines(spark, texts + malformed), "line").drop("line")
    )
    assert [row["fields"] and dict(row["fields"]) for row in parsed] == [
        *rows,
        None,
        None,
        None,
    ]


def test_import_migration_and_reports_handle_deeply_nested_entities(spark, tmp_path):
    def make_nested_json(depth, price="1.50"):
        link = '{"keyValue":{"path":[{"kind":"Note","id":"99"}]}}'
        nested_value = (
            '{"entityValue":{"properties":{"in":' * depth + link + "}}}" * depth
        )
        return f'{{"deep":{nested_value},"price":{{"doubleValue":{price}}}}}'

    def make_entity_lines(*properties):
        keys = (
            json.dumps({"path": [{"kind": "Note", "id": n}]})
            for n in range(len(properties))
        )
        return lines(
            spark, map('{{"key":{},"properties":{}}}'.format, keys, properties)
        )

    depths = (340, 2000)
    store = jobs.EntityStore(Table(spark, str(tmp_path / "store")))
    jobs.import_lines(store, make_entity_lines(*map(make_nested_json, depths)))
    transform = load_function(spark, inputs.SCRIPTS, "move_to_retail")
    jobs.migrate(store, "", transform, str(tmp_path / "export"))
    migrated_df = entities.select(store.read(), "retail")
    assert set(collect_tuples(migrated_df, "properties", entities.PROPERTY_NAMES)) == {
        (make_nested_json(depth), "deep,price") for depth in depths
    }
    assert store.read().count() == 2 and store.dead_letters.read().isEmpty()
    signatures = ('{"in":' * depth + '"KEY_VALUE"' + "}" * depth for depth in depths)
    expected = {
        (f'{{"deep":{signature},"price":"DOUBLE_VALUE"}}', 1)
        for signature in signatures
    }
    assert set(collect_tuples(entity_shapes.schema_census(migrated_df))) == expected
    assert collect_values(
        entity_shapes.property_profile(migrated_df), "sum(value_count)"
    ) == [2344]
    assert (
        collect_values(entity_links.find_broken_links(store.read()), "link_type")
        == ["reference"] * 2
    )
    incoming_df = entities.from_json_lines(
        make_entity_lines(make_nested_json(340, "15e-1"), make_nested_json(2001))
    )
    preview = entities.preview_import(
        store.read(), incoming_df.replace("", "retail", "namespace_id")
    )
    assert collect_tuples(preview, "outcome", "changed_properties") == [
        ("changed", 1),
        ("unchanged", 0),
    ]


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Write beacons and change messages as two files each; the first has a row with 10,001 generated fields."""
    data_dir = tmp_path_factory.mktemp("wide")
    for file_index, field_count in enumerate([10_001, 1]):
        fields = {f"f{i}": i for i in range(field_count)} | {
            "site": "web",
            "event": "view",
        }
        fields |= {
            "ID": file_index,
            "_metadata_schema": "crm",
            "_metadata_table": "people",
        }
        fields |= {
            "_metadata_timestamp": "2013-04-03T00:00:00Z",
            "_metadata_deleted": False,
        }
        text = json.dumps(fields | {"status": "open", "visitor_id": f"v{file_index}"})
        rows = {"web_beacons": (text,), "change_messages": (text.encode(), None)}
        for name, row in rows.items():
            (data_dir / f"{name}.parquet").mkdir(exist_ok=True)
            table = make_arrow_table(
                inputs.SCHEMAS[name], [(file_index, make_timestamp(), *row)]
            )
            pq.write_table(table, data_dir / f"{name}.parquet/{file_index}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    "table_fanout table_evolve table_evolve_many stream_json_ingest stream_cdc_replicate".split(),
)
def test_loads_row_with_ten_thousand_fields(spark, monkeypatch, wide_dir, query):
    monkeypatch.setattr(file_streams, "BATCH_BYTES_PER_CORE", 1)
    assert_same_rows(
        collect_dicts(QUERIES[query](spark, wide_dir)), expected_rows(query, wide_dir)
    )


def test_long_error_messages(spark):
    # Synthetic message with many unclosed quotes.
    failure = ("Lookup failed: " + '"a ' * (LARGE_COUNT // 4), None)
    failures = make_df(spark, "error_message STRING, stacktrace STRING", [failure] * 2)
    assert collect_values(error_groups.group_failures(failures), "group_size") == [2, 2]
