"""Tests for decoding and loading the order book feed, using synthetic valid and malformed lines."""

import dataclasses
import datetime
import gzip
import json
import random
import re

import numpy as np
import pytest
from pyspark.errors import PySparkException

from feedlake.functions import conversions
from feedlake.operators import conform, dead_letters, feed
from feedlake.operators.codes import MAX_INLINE_CODES, describe_codes
from feedlake.plans import day_close, loading
from feedlake.plans.feed import FeedLoadConfig, export_json, load_files, write_routes
from feedlake.queries import equivalent_sql, inputs
from feedlake.queries.feed import feed_to_json
from feedlake.sources import text_files
from feedlake.sources.parallelism import repartition_scan
from feedlake.sources.schema_file import FEED_SCHEMA_FILE, read_schema
from feedlake.sources.table import Table
from tests.support.build import DAY, make_df, lines, explain_plan, write_text
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_tuples,
    collect_values,
)

ADD_LINE = "A,1,1001,P,B,100,ACME,12.34,34200,123,L,AANON"
MODIFY_LINE = "M,2,1001,50,12.35,34201,5,ACME,N,E,A+MPID,S"
DELETE_LINE = "D,3,1001,34202,0,ACME,B,O,AWXYZ,B"
IMBALANCE_LINE = "I,4,ACME,12.5,900,-300,34203,7,-100,M,930,P,B"
SYSTEM_EVENT_LINE = "V,9,10,34204,0,S,L,ACME"
CODE_SCHEMA = "code_set STRING, code STRING, description STRING"


@pytest.fixture
def job(spark, tmp_path):
    return FeedLoadConfig(Table(spark, str(tmp_path / "book")), DAY, describe=False)


def test_decodes_each_message_type_with_its_layout(spark):
    decoded = feed.decode(
        lines(spark, [ADD_LINE, MODIFY_LINE, DELETE_LINE, IMBALANCE_LINE])
    )
    records = feed.to_records(decoded, None, DAY)
    columns = (
        "kind",
        "order_reference_number",
        "shares",
        "price",
        "total_imbalance",
        "quote_id",
    )
    assert collect_tuples(records, *columns, "auction_time") == [
        ("A", 1001, 100, 12.34, 0.0, "AANON", None),
        ("D", 1001, 0, 0.0, 0.0, "AWXYZ", None),
        ("I", None, 900, 12.5, -300.0, None, datetime.datetime(2013, 4, 3, 9, 30)),
        ("M", 1001, 50, 12.35, 0.0, "A+MPID", None),
    ]


def test_check_lines_reports_first_validation_error(spark):
    expected_errors = {
        "AX,7,1002,P,B,1,ACME,1,1,1,L,AANON,extra": None,
        "A,+7,-0002,P,B,1,ACME, 1e2 ,1,1,L,,extra": None,
        "I,6,ACME,12.5,900,0,34203,7,0,H,09:30,P,L": None,
        "": "empty",
        " A,7,1002,P,B,1,ACME,1,1,1,L,AANON": "other_kind",
        "A,11,1004,P,B,100,ACME,12.34,34200,123,L,": "too_few_fields",
        "A,x,1004": "too_few_fields",
        "A,12,1005,P,B, 100,ACME,12.34,34200,123,L,AANON": "bad_number",
        "A,13,1006,P,B,2147483648,ACME,1,1,1,L,AANON": "bad_number",
        "A,13,1006,P,B,1,ACME,-1e39,1,1,L,AANON": "bad_number",
        "I,15,ACME,NaN,900,0,34203,7,0,C,2400,P,L": "bad_number",
        "I,15,ACME,12.5,900,0,34203,7,0,C,2400,P,L": "bad_auction_time",
    }
    assert (
        dict(
            collect_tuples(
                feed.check_lines(lines(spark, expected_errors)), "line", "fault"
            )
        )
        == expected_errors
    )


def test_price_matches_shortest_float32_decimal(spark):
    rng = random.Random(1)
    texts = [
        f"{rng.uniform(0, 10 ** rng.randrange(11)):.{n % 7}f}" for n in range(20_000)
    ]
    texts += [f"{rng.uniform(-9, 9):.8f}e{rng.randrange(-37, 38)}" for _ in range(5000)]
    prices = collect_tuples(
        lines(spark, texts), "line", conversions.to_single_precision("line")
    )
    assert [pair for pair in prices if pair[1] != float(str(np.float32(pair[0])))] == []


def test_decode_accepts_layout_override(spark):
    layout = (
        "message_type stock_symbol event_code sequence_number seconds millis".split()
    )
    input_df = lines(spark, ["V,ACME,S,9,60,5", SYSTEM_EVENT_LINE])
    events = feed.decode_valid_lines(input_df, "V", layouts={"V": layout})
    assert collect_tuples(events, "stock_symbol", "event_code", "time_ms") == [
        ("ACME", "S", 60_005)
    ]


@pytest.mark.parametrize("unused_codes", [0, MAX_INLINE_CODES])
def test_inline_and_join_code_lookups_match(spark, unused_codes):
    code_rows = [
        ("side", "B", "Buy"),
        ("side", "B", "Buy"),
        ("side", "", "None"),
        ("venue", "S", "X"),
    ]
    code_rows += [("side", f"code {i}", "Unused") for i in range(unused_codes)]
    input_df = lines(spark, ["B", "b", "", "S", None])
    enriched_df = describe_codes(
        input_df, make_df(spark, CODE_SCHEMA, code_rows), {"side": "line"}
    )
    assert collect_values(enriched_df, "side_descr") == [
        "Buy",
        "None",
        None,
        None,
        None,
    ]
    assert ("Join" in explain_plan(enriched_df)) == bool(unused_codes)


def test_load_overwrites_table_and_quarantines_invalid_lines(spark, tmp_path, job):
    load_files(spark, write_text(tmp_path / "old.csv", [IMBALANCE_LINE]), job)
    write_text(
        tmp_path / "new-1.csv", [ADD_LINE, "", SYSTEM_EVENT_LINE, "V,cut", "X,unknown"]
    )
    write_text(tmp_path / "new-2.csv", [ADD_LINE, DELETE_LINE, "M,cut"])
    load_files(spark, str(tmp_path / "new-*.csv"), job)
    assert collect_values(job.table.read(), "message_type") == ["A", "A", "D"]
    dead_letter_df = loading.dead_letter_table(job.table).read()
    assert collect_tuples(
        dead_letter_df, "payloadString", "errorMessage", "attributes.value"
    ) == [
        ("", "empty", ["new-1.csv"]),
        ("M,cut", "too_few_fields", ["new-2.csv"]),
    ]


@pytest.mark.parametrize("bad_line", ["", "M,cut"])
def test_failed_strict_load_leaves_table_unchanged(spark, tmp_path, job, bad_line):
    strict_config = dataclasses.replace(job, strict=True)
    load_files(spark, write_text(tmp_path / "old.csv", [IMBALANCE_LINE]), strict_config)
    with pytest.raises(PySparkException, match="Rejected input"):
        load_files(
            spark, write_text(tmp_path / "new.csv", [ADD_LINE, bad_line]), strict_config
        )
    assert collect_values(job.table.read(), "message_type") == ["I"]
    load_files(spark, write_text(tmp_path / "repaired.csv", [ADD_LINE]), strict_config)
    assert collect_values(job.table.read(), "message_type") == ["A"]


def test_schema_file_defines_names_types_and_required_columns(spark, tmp_path, job):
    columns = [
        {"name": "order_reference_number", "type": "STRING", "mode": "REQUIRED"},
        {"name": "date", "type": "TIMESTAMP"},
        {"name": "shares", "type": "FLOAT"},
        {"name": "desk", "type": "INTEGER"},
    ]
    schema_file = write_text(
        tmp_path / "schema.json", [json.dumps({"Any Name": columns})]
    )
    config = dataclasses.replace(job, schema_file=schema_file)
    load_files(
        spark, write_text(tmp_path / "feed.csv", [ADD_LINE, IMBALANCE_LINE]), config
    )
    midnight = datetime.datetime(2013, 4, 3, tzinfo=datetime.UTC)
    assert collect_tuples(job.table.read()) == [("1001", midnight, 100.0, None)]
    dead_letter_df = loading.dead_letter_table(job.table).read()
    assert collect_values(dead_letter_df, "errorMessage") == [
        "Missing value: order_reference_number"
    ]


def test_route_partitions_are_independently_readable(spark, tmp_path):
    table = write_routes(
        lines(spark, [ADD_LINE, "AX", DELETE_LINE, "", " A"]), str(tmp_path / "routes")
    )
    partition_dirs = dict(table.partitions(table.version().folders))
    assert partition_dirs.keys() == {"add", "delete"}
    assert collect_values(
        spark.read.parquet(f"{table.path}/{partition_dirs['add']}"), "line"
    ) == [ADD_LINE, "AX"]
    assert collect_values(loading.dead_letter_table(table).read(), "errorMessage") == [
        "empty"
    ]


def test_load_plan_scans_and_splits_lines_once(spark, tmp_path):
    decoded = feed.decode(
        text_files.read_lines(spark, write_text(tmp_path / "feed.csv", [ADD_LINE]))
    )
    schema = read_schema(spark, FEED_SCHEMA_FILE)
    conformed_df = conform.conform_columns(
        feed.to_records(decoded, None, DAY), schema
    ).rows
    for df in (conformed_df, dead_letters.quarantine(decoded).failed):
        plan = explain_plan(df)
        assert (plan.count("FileScan"), plan.count("split(")) == (1, 1)
        assert not re.search("Exchange|Python", plan)
        method_sizes = re.findall(
            r"maxMethodCodeSize:(-?\d+)", explain_plan(df, "codegen")
        )
        assert all(0 < int(size) < 8000 for size in method_sizes)


def test_report_scan_prunes_unused_columns(spark, sample_dir):
    symbols = feed.decode_valid_lines(
        inputs.read(spark, sample_dir, "feed_lines")
    ).select("stock_symbol")
    assert "ReadSchema: struct<line:string>" in explain_plan(symbols, "formatted")


def test_repartition_scan_shuffles_only_unsplittable_input(spark, tmp_path):
    (tmp_path / "feed.csv.gz").write_bytes(
        gzip.compress(f"{ADD_LINE}\n".encode() * 1000)
    )
    gzip_df = text_files.read_lines(spark, str(tmp_path / "feed.csv.gz"))
    cores = spark.sparkContext.defaultParallelism
    assert repartition_scan(gzip_df, 1).rdd.getNumPartitions() == (
        cores if cores > 2 else 1
    )
    assert repartition_scan(gzip_df, 1).count() == 1000
    for i in range(cores):
        write_text(tmp_path / "parts" / f"{i}.csv", [ADD_LINE])
    multi_file_df = text_files.read_lines(spark, str(tmp_path / "parts"))
    assert repartition_scan(multi_file_df, 1) is multi_file_df


def test_exported_json_matches_loaded_records(spark, data_dir):
    column_names = read_schema(spark, FEED_SCHEMA_FILE).names
    actual = []
    parsers = dict.fromkeys(("sequence_number", "order_reference_number"), int)
    parsers |= dict.fromkeys(("date", "auction_time"), datetime.datetime.fromisoformat)
    for row in collect_dicts(feed_to_json(spark, data_dir)):
        record = json.loads(row["json_line"])
        assert None not in record.values() and row["field_names"] == ",".join(
            sorted(record)
        )
        assert (row["sequence_text"], row["date_text"]) == (
            record["sequence_number"],
            "2013-04-03",
        )
        assert row["auction_text"] == record.get("auction_time")
        assert re.fullmatch(
            r"(2013-04-03T\d\d:\d\d:00\.000)?", row["auction_text"] or ""
        )
        parsed_fields = {
            name: parse(record[name])
            for name, parse in parsers.items()
            if name in record
        }
        actual.append(dict.fromkeys(column_names) | record | parsed_fields)
    assert_same_rows(actual, run_sql(equivalent_sql("feed_load"), data_dir))


def test_json_export_writes_one_line_per_record(spark, tmp_path):
    records = feed.to_records(
        feed.decode_valid_lines(lines(spark, [ADD_LINE, "A,cut", DELETE_LINE])),
        None,
        DAY,
    )
    export_json(records, str(tmp_path / "json"))
    exported = [
        json.loads(line)
        for line in collect_values(spark.read.text(f"{tmp_path}/json"), "value")
    ]
    actual = [
        (row["message_type"], row["sequence_number"], row["price"]) for row in exported
    ]
    assert actual == [("A", "1", 12.34), ("D", "3", 0.0)]


def test_close_day_requires_codes_for_descriptions_and_is_idempotent(spark, tmp_path):
    files = write_text(
        tmp_path / "feed.csv", [ADD_LINE, MODIFY_LINE, IMBALANCE_LINE, "A,cut", ""]
    )
    with pytest.raises(ValueError, match="decline descriptions"):
        day_close.close_day(spark, files, str(tmp_path / "day"), DAY, None)
    for _ in range(2):
        day_tables = day_close.close_day(
            spark, files, str(tmp_path / "day"), DAY, None, describe=False
        )
    (summary,) = collect_tuples(day_close.summarise(day_tables))
    assert summary == ("ACME", 3, 1, 1, 1, 1, 50, [], 12.34, 12.34, None)
    assert loading.dead_letter_table(day_tables.feed).read().count() == 2
