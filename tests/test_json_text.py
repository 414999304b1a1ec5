"""Tests for JSON parsing, field extraction and conversion, using synthetic valid and malformed input."""

import json
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import VariantType

from feedlake.functions import conversions, json_scanner, json_text
from feedlake.functions.arrow import map_non_null
from feedlake.functions.column_types import to_spark_type
from feedlake.functions.sql import literal
from feedlake.operators import json_rows
from feedlake.queries.tables import combine_json_parts
from tests.support import plain_json
from tests.support.build import lines
from tests.support.compare import collect_dicts, collect_tuples, collect_values
from tests.support.expected import expected_rows
from tests.support.odd_tables import EDGE_CASE_JSON

SCALARS = r"""0 -0 7 1.5 1.50 1.0 1e3 1.0E10 1e999 0.1234567890123456789 98765432109876543210 true
    false null "" "a" "é" "\u00e9" "🙂" "\"" "\\" "\/" "{" "]," "null" "1.50" "a\nb" """.split()
FIELD_NAMES = [
    '"a"',
    '"A"',
    '"b"',
    '"c"',
    '"d"',
    '"e"',
    '"\\u0061"',
    '""',
    '"a.b"',
    '"{"',
    '"\\""',
]


def _value(rng, whitespace, depth):
    kind = rng.choice(["scalar"] * 5 + ["array", "object"]) if depth else "scalar"
    if kind == "array":
        elements = (_value(rng, whitespace, depth - 1) for _ in range(rng.randrange(3)))
        return f"[{whitespace}{','.join(elements)}]"
    return (
        _random_json_object(rng, whitespace, depth - 1)
        if kind == "object"
        else rng.choice(SCALARS)
    )


def _random_json_object(rng, whitespace, depth):
    names = rng.choices(FIELD_NAMES, k=rng.randrange(4))
    members = (f"{name}{whitespace}:{_value(rng, whitespace, depth)}" for name in names)
    return f"{whitespace}{{{f',{whitespace}'.join(members)}{whitespace}}}"


def _corrupt_text(rng, text):
    offset = rng.randrange(len(text) + 1)
    return (
        text[:offset]
        + rng.choice(["", *"{}[],:\"' 0"])
        + text[offset + rng.randrange(2) :]
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    documents = [
        _random_json_object(rng, rng.choice(["", "", " ", "\n\t"]), 3)
        for _ in range(3000)
    ]
    return [
        *documents,
        *(_corrupt_text(rng, text) for text in documents),
        *EDGE_CASE_JSON,
    ]


def test_extracted_fields_match_reference_parser(spark, texts):
    for row in collect_dicts(json_rows.with_fields(lines(spark, texts), "line")):
        fields = None if row["fields"] is None else dict(row["fields"])
        assert fields == plain_json.parse_string_fields(row["line"]), row["line"]


def test_python_scanner_matches_jvm_parser(spark, texts):
    def try_parse(parse, text):
        try:
            return parse(text)
        except json_scanner.InvalidJsonRowError:
            return None

    for text in filter(None, texts):
        fields = try_parse(json_scanner.field_texts, text)
        assert (
            fields if fields is None else dict(fields)
        ) == plain_json.parse_string_fields(text), text
    jvm_df = lines(spark, texts).selectExpr(
        "line", f"{json_text.parse_row('line')} AS parsed"
    )
    scanner_col = map_non_null(
        json_scanner.document, "line", VariantType(), json_scanner.InvalidJsonRowError
    )
    comparison_df = jvm_df.withColumn("scanned", scanner_col)
    for text, *documents in collect_tuples(
        comparison_df, "line", "to_json(parsed)", "to_json(scanned)"
    ):
        jvm_result, scanner_result = (
            document and json.loads(document) for document in documents
        )
        assert jvm_result == scanner_result, text


def test_field_types_and_remainder_match_reference_parser(spark, texts):
    nested_texts = [
        f'{{"b":1.50,"c":{"[" * n + "]" * n},"a":2,"d":"text"}}'
        for n in (100, 105, 1100)
    ]
    type_names = {
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
        type(None): "null",
    }
    parsed_df = json_rows.with_fields(lines(spark, [*texts, *nested_texts]), "line")
    typed_df = json_rows.with_field_types(parsed_df.where("fields IS NOT NULL"), "line")
    result_df = json_rows.with_remainder(typed_df, "line", ["a", '"'])
    actual = collect_tuples(result_df, "line", "field_types", "remainder")
    assert len(actual) == len(nested_texts) + sum(
        plain_json.parse_row(text) is not None for text in texts
    )
    for text, types, remainder in actual:
        row = plain_json.parse_row(text)
        assert dict(types) == {
            name: type_names.get(type(row[name]), "number") for name in row
        }
        assert plain_json.parse_row(remainder) == {
            name: row[name] for name in row.keys() - {"a", '"'}
        }


@pytest.mark.parametrize("column_type", ["INT64", "FLOAT64", "BOOLEAN", "TIMESTAMP"])
def test_conversions_are_strict(spark, column_type):
    texts = """12|+012|-0| 12|12 |12\n|1.7|1.|.5|1e3|1e999|NaN|Infinity|1d|0x1F|１２||true|TRUE|t
        |9223372036854775807|9223372036854775808|-9223372036854775808|2013|2013-04-03
        |2013-04-03T01:02:03Z|2013-04-03T01:02:03.123456-03:30|2013-04-03T01:02:03.1234567Z
        |2013-04-03T01:02:03|2013-02-29T01:02:03Z|2013-04-03T24:00:00Z|0001-01-02T00:00:00Z"""
    input_df = lines(spark, [None, *texts.replace("\n        ", "").split("|")])
    converted = collect_tuples(
        input_df, "line", conversions.convert("line", to_spark_type(column_type))
    )
    assert converted == [
        (text, plain_json.convert(text, column_type)) for text, _ in converted
    ]


def test_strict_parsing_raises_even_if_no_field_is_used(spark):
    assert json_rows.parse_or_raise(lines(spark, ['{"a":1}']), "line").count() == 1
    with pytest.raises(
        PySparkException, match="Failed to serialize json to table row: {bad"
    ):
        json_rows.parse_or_raise(lines(spark, ['{"a":1}', "{bad"]), "line").count()


def test_sql_literal_round_trips_special_characters(spark):
    texts = [
        "",
        "'",
        "\\",
        "\\'",
        "${env:HOME}",
        "\\u0041",
        "a\nb",
        "%_",
        "🙂",
        "`",
        "\x00",
    ]
    assert collect_values(
        spark.range(1), f"array({', '.join(map(literal, texts))})"
    ) == [texts]


def test_combine_lines_concatenates_into_one_row(spark):
    input_df = spark.range(12, numPartitions=1).selectExpr(
        "to_json(map('a', 1)) AS line"
    )
    (result,) = collect_dicts(json_rows.combine_lines(input_df, "line"))
    assert json.loads(f"[{result['combined']}]") == [{"a": 1}] * 12
    assert collect_dicts(json_rows.combine_lines(lines(spark, []), "line")) == []


def test_combine_in_parts_splits_hot_key_without_loss_or_duplicates(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id", "nullif(id % 100 * sign(id % 3), 0) AS minute"
    )
    parts = collect_dicts(
        json_rows.combine_in_parts(skewed_df, "string(id)", "id", ["minute"], 500)
    )
    hot_key_parts = [part for part in parts if part["minute"] is None]
    assert len(hot_key_parts) >= 9 and len(parts) == len(hot_key_parts) + 99
    assert max(part["combined_bytes"] for part in parts) < 700
    assert sorted(json.loads(f"[{','.join(part['combined'] for part in parts)}]")) == [
        *range(3000)
    ]


def test_low_volume_minutes_produce_one_part_each(spark, odd_dir):
    columns = ("minute_start", "line_count", "combined_bytes")
    expected = [
        (*map(row.get, columns), 0)
        for row in expected_rows("combine_json_lines", odd_dir)
    ]
    actual = collect_tuples(combine_json_parts(spark, odd_dir), *columns, "part")
    assert sorted(actual) == sorted(expected)
