"""Helpers for adding result columns to DataFrames with arbitrary column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct

from feedlake.functions.sql import identifier
from feedlake.operators.skew import join_lookup


def quoted_col(name: str) -> Column:
    """Reference a top-level column whose name may contain dots or backticks."""
    return col(identifier(name))


def sanitized_text(name: str) -> Column:
    """Cast a column to string, replacing NULL with "" and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(quoted_col(name).cast("string"), lit("")))


def unused_column_name(df: DataFrame) -> str:
    """Return a name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = "_spare"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any with the same names."""
    temp_name = unused_column_name(df)
    packed_df = df.withColumn(temp_name, struct_col)
    fields = packed_df.schema[temp_name].dataType.names
    return packed_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def with_lookup(df: DataFrame, join_key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df`` on its ``key`` and add its other columns, NULL where unmatched.

    Handles skewed keys. For a null-safe join, wrap the key in a struct on both sides.
    """
    lookup_cols = [name for name in lookup_df.columns if name != "key"]
    packed_df = df.select(join_key.alias("key"), struct("*").alias("row"))
    input_cols = (
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in lookup_cols
    )
    return join_lookup(packed_df, lookup_df, ["key"]).select(*input_cols, *lookup_cols)
