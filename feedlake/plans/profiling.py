"""Compute column statistics by scanning stored tables."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedlake.functions.column_types import field_name, get_warehouse_type
from feedlake.operators.evolution import ADDED_ON
from feedlake.operators.frames import aggregate
from feedlake.sources.layout import PACKED_COLUMN, pack_columns
from feedlake.sources.table import Table
from feedlake.sources.warehouse import (
    SLOT_COLUMN,
    TableName,
    read_tables,
    encode_table_id,
)

_COLUMN_LIST_SCHEMA = pa.schema(
    {
        SLOT_COLUMN: pa.string(),
        "field": pa.string(),
        "dataset_name": pa.string(),
        "table_name": pa.string(),
        "column_name": pa.string(),
        "column_position": pa.int32(),
        "column_type": pa.string(),
        "added_on": pa.string(),
    }
)


def profile_columns(
    spark: SparkSession,
    tables: Mapping[TableName, Table],
    initial_columns: StructType | None = None,
) -> DataFrame:
    """Return one profile row per data column in ``tables``, keyed by dataset and table name.

    Each row has the column's position, type and date added, the table's row count, the non-null
    count, and the minimum and maximum string values. A single aggregation covers all tables.
    If the tables were written together, pass the rules' ``first_columns`` as ``initial_columns``.
    """
    metadata_rows = []
    for name, table in tables.items():
        data_columns = (
            column
            for column in table.version().schema
            if field_name(column) is not None
        )
        for position, column in enumerate(data_columns, start=1):
            field = field_name(column)
            added_on = column.metadata.get(ADDED_ON)
            values = (
                encode_table_id(*name),
                field,
                *name,
                field,
                position,
                get_warehouse_type(column),
                added_on,
            )
            metadata_rows.append(
                dict(zip(_COLUMN_LIST_SCHEMA.names, values, strict=True))
            )
    metadata_df = spark.createDataFrame(
        pa.Table.from_pylist(metadata_rows, _COLUMN_LIST_SCHEMA)
    )

    unpacked_schema = initial_columns or StructType()
    field_map = (
        f"map_concat({pack_columns(unpacked_schema)}, {PACKED_COLUMN})"
        if unpacked_schema
        else PACKED_COLUMN
    )
    exploded = read_tables(spark, tables, unpacked_schema).selectExpr(
        SLOT_COLUMN, f"posexplode_outer({field_map}) AS (place, field, text)"
    )
    aggs = {
        "first_cells": "count_if(coalesce(place, 0) = 0)",
        "filled_rows": "count(text)",
        "min_text": "min(text)",
        "max_text": "max(text)",
    }
    stats_df = aggregate(exploded, ["field", SLOT_COLUMN], aggs).join(
        metadata_df, ["field", SLOT_COLUMN], "full"
    )
    row_count_expr = (
        f"coalesce(sum(first_cells) OVER (PARTITION BY {SLOT_COLUMN}), 0) AS table_rows"
    )
    profile_df = stats_df.selectExpr("*", row_count_expr).where(
        "column_position IS NOT NULL"
    )
    return profile_df.selectExpr(
        *_COLUMN_LIST_SCHEMA.names[2:-1],
        "date(added_on) AS added_on",
        "table_rows",
        "coalesce(filled_rows, 0) AS filled_rows",
        "min_text",
        "max_text",
    )
