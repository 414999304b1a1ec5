"""Helpers for building small test inputs and inspecting query plans."""

import contextlib
import datetime
import io

import pyarrow as pa
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from feedlake.operators import envelopes

DAY = datetime.date(2013, 4, 3)
MIDNIGHT = datetime.datetime(2013, 4, 3, tzinfo=datetime.UTC)


def make_timestamp(seconds=0, *, days=0):
    """Return a timestamp at the given offset from the start of ``DAY`` (UTC)."""
    return MIDNIGHT + datetime.timedelta(days=days, seconds=seconds)


def make_arrow_table(schema_ddl, rows):
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, schema_ddl, rows):
    """Create a DataFrame from a DDL schema string and row tuples."""
    return spark.createDataFrame(
        make_arrow_table(schema_ddl, rows), StructType.fromDDL(schema_ddl)
    )


def lines(spark, texts, received_at=MIDNIGHT):
    """Create a DataFrame of numbered lines that mimics raw source output."""
    rows = [(line_id, text, received_at) for line_id, text in enumerate(texts)]
    return make_df(
        spark, "line_id BIGINT, line STRING, received_at TIMESTAMP_LTZ", rows
    )


def make_envelopes(spark, texts, received_at=MIDNIGHT):
    """Create a DataFrame with each line wrapped in a new envelope."""
    return envelopes.wrap(lines(spark, texts, received_at), "line", "received_at")


def write_text(path, texts):
    """Write lines to a text file and return its path as a string."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in texts), encoding="utf-8")
    return str(path)


def explain_plan(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@contextlib.contextmanager
def settings(spark, changed):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
