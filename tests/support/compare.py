"""Helpers for comparing results as multisets of rows, ignoring row order."""

import datetime
import math
from collections import Counter
from importlib import resources

import duckdb
import pyarrow.parquet as pq

from feedlake.queries import inputs
from feedlake.queries.catalog import QUERIES

_SQL_FILES = resources.files("feedlake.queries") / "sql"
QUERIES_WITH_SQL = sorted(
    name for name in QUERIES if (_SQL_FILES / f"{name}.sql").is_file()
)


def collect_dicts(df):
    """Collect rows as dictionaries, with timestamps in UTC and maps as lists of key-value pairs."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect rows as tuples sorted by ``repr``, optionally selecting only ``columns``."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted((tuple(row.values()) for row in collect_dicts(selected_df)), key=repr)


def collect_values(df, column):
    """Collect the values of a single column, sorted by ``repr``."""
    return [value for (value,) in collect_tuples(df, column)]


def stored_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in inputs.SCHEMAS:
            conn.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return conn.sql(sql).to_arrow_table().to_pylist()


def _normalize_value(value):
    if isinstance(value, bool):
        return ("flag", value)
    if isinstance(value, float):
        return "nan" if math.isnan(value) else value
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC)
    if isinstance(value, dict):
        return tuple(
            sorted((key, _normalize_value(item)) for key, item in value.items())
        )
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def _nearly_equal(left, right):
    """Return whether two rows match, tolerating floating-point error from summation order."""
    return len(left) == len(right) and all(
        (left_name, a) == (right_name, b)
        or (
            isinstance(a, float)
            and isinstance(b, float)
            and math.isclose(a, b, rel_tol=1e-12)
        )
        for (left_name, a), (right_name, b) in zip(left, right, strict=True)
    )


def assert_same_rows(actual, expected):
    actual, expected = (
        Counter(map(_normalize_value, rows)) for rows in (actual, expected)
    )
    unexpected = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    for row in unexpected:
        approx_match = next(
            (candidate for candidate in missing if _nearly_equal(row, candidate)), None
        )
        nearest = approx_match or max(
            missing, key=lambda candidate: len(set(row) & set(candidate)), default=()
        )
        assert approx_match, (
            f"{len(unexpected)} rows are unexpected, such as {dict(row)}; "
            f"the nearest expected row has {dict(set(nearest) - set(row))}"
        )
        missing.remove(approx_match)
    assert not missing, f"{len(missing)} rows are missing, such as {dict(missing[0])}"
