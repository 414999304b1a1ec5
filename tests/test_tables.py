"""Tests for atomic and idempotent table writes, schema enforcement and schema evolution."""

import datetime
import json
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import LongType, StructType

from feedlake.operators import conform, json_rows
from feedlake.operators.cdc import INGEST_DATE
from feedlake.plans import evolving, loading
from feedlake.plans.evolving import EvolutionRules
from feedlake.sources.schema_file import read_schema
from feedlake.sources.table import BatchId, Table
from feedlake.sources.warehouse import Warehouse
from tests.support.build import (
    DAY,
    make_timestamp,
    make_df,
    explain_plan,
    make_envelopes,
    write_text,
)
from tests.support.compare import collect_dicts, collect_tuples, collect_values


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture
def daily(spark, tmp_path):
    return Table(spark, str(tmp_path / "daily"), partition_by=INGEST_DATE)


def schema_file(folder, *columns):
    return write_text(folder / "schema.json", [json.dumps({"fields": columns})])


def test_replace_accepts_query_on_same_table(spark, table):
    table.append(spark.range(3))
    table.replace(table.read().where("id > 0"))
    assert collect_values(Table(spark, table.path).read(), "id") == [1, 2]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(spark.range(1))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id")
        )
    assert collect_values(table.read(), "id") == [0]


def test_append_is_idempotent_per_writer_and_batch(spark, table):
    for batch in (
        BatchId("a", 0),
        BatchId("a", 0),
        BatchId("b", 0),
        BatchId("a", 1),
        BatchId("a", 0),
    ):
        Table(spark, table.path).append(spark.range(1), batch)
    assert table.read().count() == 3


def test_append_rejects_schema_mismatch(spark, table):
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="would change the columns"):
        table.append(spark.range(1).selectExpr("string(id) AS id"))


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(spark, table):
    for i in range(3):
        table.append(spark.range(i, i + 1), BatchId("stream", i))
    table.compact()
    table.append(spark.range(9), BatchId("stream", 2))
    assert collect_values(table.read(), "id") == [0, 1, 2]
    assert (len(table.read().inputFiles()), len(table.unused_folders())) == (1, 3)


def test_date_filter_prunes_partitions(spark, daily):
    for timestamps in (
        [make_timestamp(-1), make_timestamp(0)],
        [make_timestamp(86_399)],
    ):
        df = make_df(spark, "sent TIMESTAMP_LTZ", [(ts,) for ts in timestamps])
        loading.append_by_day(df, daily, "sent")
    filtered_df = daily.read().where(f"{INGEST_DATE} = DATE'{DAY}'")
    assert filtered_df.count() == 2
    assert f"PartitionFilters: [isnotnull({INGEST_DATE}" in explain_plan(
        filtered_df, "formatted"
    )


def test_load_json_casts_to_schema_and_rejects_invalid_records(spark, tmp_path, table):
    nested_field = {"name": "n", "type": "INTEGER", "mode": "REQUIRED"}
    types = {
        "day": "DATE",
        "clock": "DATETIME",
        "raw": "BYTES",
        "sum": "NUMERIC",
        "on": "BOOL",
    }
    schema_path = schema_file(
        tmp_path,
        *({"name": name, "type": column_type} for name, column_type in types.items()),
        {
            "name": "parts",
            "type": "RECORD",
            "mode": "REPEATED",
            "fields": [nested_field],
        },
    )
    valid_row = {
        "day": "2013-04-03",
        "clock": "2013-03-10 02:30:00",
        "raw": "AAE=",
        "sum": 0.1,
    }
    valid_row |= {"on": "true", "parts": [{"n": "1"}, {"n": 2}], "ignored": 1}
    invalid_rows = [
        {"day": "2013-4-3"},
        {"parts": [{}]},
        {"parts": [{"n": 1.5}]},
        {"parts": 1},
        [valid_row],
    ]
    input_path = write_text(
        tmp_path / "rows.json", map(json.dumps, [valid_row, *invalid_rows])
    )
    loading.load_json(spark, input_path, schema_path, table)
    expected_datetime = datetime.datetime(2013, 3, 10, 2, 30)
    assert collect_tuples(table.read()) == [
        (DAY, expected_datetime, b"\0\1", Decimal("0.1"), True, [{"n": 1}, {"n": 2}])
    ]
    rejected = collect_values(loading.dead_letter_table(table).read(), "payloadString")
    assert sorted(rejected) == sorted(map(json.dumps, invalid_rows))
    with pytest.raises(PySparkException, match="Rejected input"):
        loading.load_json(spark, input_path, schema_path, table, strict=True)


@pytest.mark.parametrize(
    "column", [{"type": "MONEY"}, {"type": "STRING", "mode": "SOMETIMES"}]
)
def test_read_schema_rejects_unknown_type_or_mode(spark, tmp_path, column):
    with pytest.raises(ValueError, match="MONEY|SOMETIMES"):
        read_schema(spark, schema_file(tmp_path, {"name": "a"} | column))


def test_conform_rejects_lossy_casts_and_missing_required_values(spark):
    df = make_df(spark, "n DOUBLE, note STRING", [(2.0, "a"), (2.5, "b"), (None, "c")])
    conformed = conform.conform_to_schema(df, StructType().add("n", LongType(), False))
    assert collect_tuples(conformed.good) == [(2,)]
    assert collect_tuples(conformed.failed, "errorMessage", "payloadString") == [
        ("Missing value: n", '{"note":"c"}'),
        ("Not a valid INT64: n", '{"n":2.5,"note":"b"}'),
    ]


def test_schema_evolution_only_adds_columns(spark, table):
    def append_json(type_hints, *payloads):
        evolving.append_rows(
            json_rows.parse(make_envelopes(spark, payloads)),
            table,
            EvolutionRules(type_hints),
        )

    append_json({"unseen": "INT64"}, '{"x":1}')
    append_json(
        {"x": "INT64", "a": "INT64"},
        '{"x":"two","X":"upper","a":3}',
        '{"a":"no","b":4}',
        "{",
    )
    assert collect_dicts(table.read().orderBy("x")) == [
        {"x": "1", "X_2": None, "a": None, "b": None},
        {"x": "two", "X_2": "upper", "a": 3, "b": None},
    ]
    dead_letter_df = loading.dead_letter_table(table).read()
    assert collect_values(dead_letter_df, "payloadString") == ['{"a":"no","b":4}', "{"]


def test_backfill_commits_one_version_per_day(spark, daily):
    older_df = make_envelopes(spark, ['{"z":1}'], make_timestamp(days=-1))
    newer_df = make_envelopes(spark, ['{"a":2}'])
    evolving.append_rows(json_rows.parse(newer_df.union(older_df)), daily)
    assert daily.version().number == 2
    assert daily.read().columns == [INGEST_DATE, "z", "a"]
    assert collect_tuples(daily.read(), "z", "a") == [("1", None), (None, "2")]


def test_append_rows_supports_wide_tables(spark, table):
    row = {f"field{i:03d}": str(i) for i in range(evolving.PLAIN_COLUMNS + 20)}
    evolving.append_rows(
        json_rows.parse(make_envelopes(spark, [json.dumps(row)])), table
    )
    assert collect_dicts(table.read()) == [row]


def test_each_destination_table_has_its_own_schema(spark, tmp_path, table):
    table_names = ["view", "View", "007", "7", "../up", "a=b/c"]
    rows = [{"ds": "shop", "to": name, f"of {name}": "1"} for name in table_names] + [
        {"to": "view"}
    ]
    routed = json_rows.route(
        json_rows.parse(make_envelopes(spark, map(json.dumps, rows))), "ds", "to"
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    evolving.append_routed(routed, warehouse, table)
    actual = {
        name: collect_dicts(target.read())
        for name, target in warehouse.tables().items()
    }
    assert actual == {("shop", name): [{f"of {name}": "1"}] for name in table_names}
    assert collect_values(table.read(), "errorMessage") == ["No destination: ds"]


def append_routed_rows(
    spark, warehouse, dead_letter_table, rows, rules=EvolutionRules()
):
    parsed = json_rows.parse(make_envelopes(spark, map(json.dumps, rows)))
    routed = json_rows.route(parsed, "site", "to", fixed_dataset="web")
    return evolving.append_routed(routed, warehouse, dead_letter_table, rules)


def test_spark_job_count_is_independent_of_destination_count(spark, tmp_path, table):
    sc, job_counts = spark.sparkContext, []
    for num_tables in (10, 500):
        warehouse = Warehouse(spark, str(tmp_path / str(num_tables)))
        rows = [{"to": f"t{i}", f"own{i}": i} for i in range(num_tables)]
        sc.setLocalProperty("spark.jobGroup.id", warehouse.root)
        append_routed_rows(spark, warehouse, table, rows)
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert collect_dicts(warehouse.table("web", "t7").read()) == [{"own7": "7"}]
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(warehouse.root)))
    assert 0 < job_counts[0] == job_counts[1] < 10


def test_packed_and_compacted_loads_read_as_one_typed_table(spark, tmp_path, table):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    rules = EvolutionRules({"n": "INT64"})
    (clicks,) = append_routed_rows(
        spark, warehouse, table, [{"to": "clicks", "n": "1"}], rules
    ).values()
    clicks.compact()
    assert not clicks.version().packed and len(warehouse.unused_folders()) == 1
    append_routed_rows(
        spark,
        warehouse,
        table,
        [{"to": "clicks", "n": n, "a": "x"} for n in (2, "two")],
    )
    assert collect_tuples(clicks.read(), "n", "a") == [(1, None), (2, "x")]
    assert collect_values(table.read(), "errorMessage") == ["Not a valid INT64: n"]
