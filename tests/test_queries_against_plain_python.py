"""Tests that queries with no SQL equivalent match brute-force Python reference implementations."""

import pytest
from tests.support import plain_json
from tests.support.compare import assert_same_rows
from tests.support.expected import REFERENCE_IMPLEMENTATIONS, expected_rows

JSON_COLUMNS = ("row_json", "entity_json", "properties", "log_line")


def parse_json_columns(row):
    """Parse JSON columns so comparisons ignore whitespace, escaping and key order."""
    return row | {
        name: plain_json.parse_row(row[name]) for name in JSON_COLUMNS if row.get(name)
    }


def with_lines_in_order(row):
    lines = plain_json.parse_row(f'{{"lines":[{row["combined"]}]}}')["lines"]
    return row | {"combined": (sorted(map(repr, lines)), sorted(row["combined"]))}


@pytest.mark.parametrize("name", sorted(REFERENCE_IMPLEMENTATIONS))
def test_query_matches_reference_implementation(results, data_dir, name):
    actual = [parse_json_columns(row) for row in results(name, data_dir)]
    expected = expected_rows(name, data_dir)
    if name in ("combine_json_lines", "combine_json_parts"):
        actual, expected = map(with_lines_in_order, actual), map(
            with_lines_in_order, expected
        )
    if name == "udf_map_failsafe":
        actual = [row | {"stacktrace": row["stacktrace"] and True} for row in actual]
    assert_same_rows(actual, expected)
