"""Tests for the jobs that modify an entity store, including error logging and idempotency."""

import datetime
import json
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from feedlake.operators import entities
from feedlake.operators.entity_conversion import rows_to_entities
from feedlake.plans import entities as jobs
from feedlake.plans import errors
from feedlake.plans.entities import EntityStore
from feedlake.queries import inputs
from feedlake.sources.table import Table
from feedlake.sources.workspace import shared_folder
from tests.support import plain_json
from tests.support.build import make_timestamp, make_df, lines
from tests.support.compare import collect_dicts, collect_tuples, collect_values


def make_entity_line(name, namespace="", project="one", **string_properties):
    partition = {"projectId": project, "namespaceId": namespace}
    key = {"partitionId": partition, "path": [{"kind": "Account", "name": name}]}
    properties = {
        property_name: {"stringValue": value}
        for property_name, value in string_properties.items()
    }
    return json.dumps({"key": key, "properties": properties})


@pytest.fixture
def store(spark, tmp_path):
    counters = Table(spark, str(tmp_path / "counters"))
    lines_df = lines(
        spark, [make_entity_line("ann", old="1"), make_entity_line("bob", old="1")]
    )
    initial_df = entities.from_json_lines(lines_df).select(*entities.STORE_COLUMNS)
    return EntityStore(
        Table(spark, str(tmp_path / "store")), initial_df, counters=counters
    )


def collect_entities(store):
    parsed_df = entities.with_document(store.read())
    return collect_tuples(
        parsed_df, "namespace_id", entities.PATH_TEXT, entities.PROPERTY_NAMES
    )


def test_import_replaces_whole_entities_and_rejects_all_rows_with_duplicate_keys(
    spark, store
):
    input_lines = [
        make_entity_line("ann", new="2"),
        make_entity_line("bob"),
        make_entity_line("bob", project="two"),
        "{}",
        "{cut",
    ]
    jobs.import_lines(store, lines(spark, input_lines))
    expected = [("", "Account=ann", "new"), ("", "Account=bob", "old")]
    assert collect_entities(store) == expected
    error_log_df = errors.read_error_log(spark, store.error_log)
    assert collect_values(error_log_df, "message") == [entities.DUPLICATE_KEY] * 2
    assert collect_tuples(
        store.dead_letters.read(), "payloadString", "errorMessage"
    ) == [
        ("{cut", entities.UNREADABLE),
        ("{}", entities.NO_KEY),
    ]
    assert collect_tuples(errors.counter_totals(store.counters)) == [
        ("duplicated-keys", 2, 5)
    ]
    jobs.import_lines(store, lines(spark, input_lines))
    assert collect_entities(store) == expected


def test_import_cleans_up_temp_directories(spark, store):
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    dirs_before = set(shared_dir.glob("feedlake/*"))
    jobs.import_lines(
        store,
        lines(
            spark,
            [make_entity_line("cy"), make_entity_line("bob"), make_entity_line("bob")],
        ),
    )
    assert set(shared_dir.glob("feedlake/*")) == dirs_before


def test_export_closure_includes_referenced_entities(spark, tmp_path):
    referencing_entity = json.loads(make_entity_line("cy", "pro"))
    referencing_entity["properties"]["by"] = {
        "keyValue": json.loads(make_entity_line("ann", "retail"))["key"]
    }
    input_lines = [
        json.dumps(referencing_entity),
        make_entity_line("ann", "retail", town="x"),
        make_entity_line("bob", "retail"),
    ]
    entities_df = entities.from_json_lines(lines(spark, input_lines)).select(
        *entities.STORE_COLUMNS
    )
    jobs.export_closure(entities_df, str(tmp_path / "export"), "one", "pro")
    exported_lines = collect_values(spark.read.text(str(tmp_path / "export")), "value")
    assert list(map(json.loads, exported_lines)) == list(
        map(json.loads, input_lines[:2])
    )


def test_strict_import_fails_before_writing(spark, store):
    with pytest.raises(ValueError, match="1 of 2 lines"):
        jobs.import_lines(
            store, lines(spark, [make_entity_line("cy"), "{cut"]), strict=True
        )
    assert not store.table.exists() and not store.dead_letters.exists()


def test_unconvertible_row_is_logged_with_cause(spark, store):
    input_df = make_df(
        spark, "login STRING, tags ARRAY<INT>", [("ann", None), ("cy", [1])]
    )
    jobs.upsert(store, rows_to_entities(input_df, "Account", "login"))
    assert collect_entities(store) == [
        ("", "Account=ann", "tags"),
        ("", "Account=bob", "old"),
    ]
    (entry,) = collect_dicts(errors.read_error_log(spark, store.error_log))
    error_details = json.loads(entry["data"])["properties"]
    assert entry["message"] == entities.NO_KEY
    assert (
        error_details["cause"]["stringValue"]
        == "Column [tags] of type [ARRAY] not supported."
    )
    assert json.loads(error_details["row"]["stringValue"]) == {
        "login": "cy",
        "tags": [1],
    }


def test_scalar_columns_can_be_entity_keys(spark):
    schema = "moment TIMESTAMP_LTZ, day DATE, number INT"
    input_df = make_df(
        spark,
        schema,
        [(make_timestamp(days=-15_798, seconds=1.5), datetime.date(2013, 4, 3), 7)],
    )
    key_paths = [
        collect_values(
            rows_to_entities(input_df.select(key_column), "K", key_column),
            entities.PATH_TEXT,
        )
        for key_column in input_df.columns
    ]
    assert key_paths == [["K=1500000"], ["K=2013-04-03"], ["K=7"]]
    assert collect_values(
        rows_to_entities(input_df.select("day"), "K", "day"), "properties"
    ) == ["{}"]


def test_missing_key_column_produces_null_key(spark):
    entities_df = rows_to_entities(
        make_df(spark, "age INT", [(7,)]), "Account", "login"
    )
    (entity,) = collect_tuples(entities_df, "key_path", "properties")
    assert entity == (None, '{"age":{"integerValue":"7"}}')


def test_delete_is_idempotent(spark, store):
    for _ in range(2):
        jobs.delete_listed(
            store,
            lines(
                spark,
                [
                    make_entity_line("ann", project="two"),
                    make_entity_line("bob", "other"),
                ],
            ),
        )
        assert collect_entities(store) == [("", "Account=bob", "old")]


def test_migration_does_not_lose_entities(tmp_path, store):
    def migrate_ann_only(entity_json):
        return (
            entity_json.replace("{}", '{"namespaceId":"new"}', 1)
            if "ann" in entity_json
            else None
        )

    before = collect_entities(store)
    duplicate_key_line = make_entity_line("same", "new")
    export_dir = str(tmp_path / "exports")
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        jobs.migrate(store, "", lambda _: 1 / 0, export_dir)
    jobs.migrate(store, "", lambda _: duplicate_key_line, export_dir)
    assert collect_entities(store) == before
    for _ in range(2):
        jobs.migrate(store, "", migrate_ann_only, export_dir)
        assert collect_entities(store) == [
            ("", "Account=bob", "old"),
            ("new", "Account=ann", "old"),
        ]


def test_export_import_round_trip_preserves_entities(spark, data_dir):
    entities_df = entities.select(
        entities.normalise_store(inputs.read(spark, data_dir, "entity_store"))
    )
    exported_df = entities_df.selectExpr(f"{entities.to_json_line()} AS line")
    before, after = (
        {
            (namespace, path): plain_json.parse_row(properties)
            for namespace, path, properties in rows
        }
        for rows in (
            collect_tuples(df, *entities.STORE_COLUMNS)
            for df in (entities_df, entities.from_json_lines(exported_df))
        )
    )
    assert after == before
    assert not any("\n" in line for line in collect_values(exported_df, "line"))
