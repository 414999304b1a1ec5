"""Read JSON schema files that list each column's ``name``, ``type`` and optional ``mode``."""

import json
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType, StructField, StructType

from feedlake.functions.column_types import to_spark_type
from feedlake.sources.filesystem import FileSystem, packaged_file

FEED_SCHEMA_FILE = packaged_file("schemas/feed.json")
DEAD_LETTER_SCHEMA_FILE = packaged_file("schemas/dead_letter.json")


def read_schema(spark: SparkSession, path: str) -> StructType:
    """Read a schema file containing a column list, at top level or as a JSON object's only list.

    RECORD columns define nested ``fields``. REPEATED columns become arrays, and REQUIRED columns
    are marked non-nullable, which the loaders enforce.
    """
    content = json.loads(FileSystem(spark).read_text(path))
    candidates = content.values() if isinstance(content, dict) else [content]
    column_lists = [
        candidate for candidate in candidates if isinstance(candidate, list)
    ]
    if len(column_lists) != 1:
        raise ValueError(f"{path} must hold exactly one list of columns")
    return _build_struct_type(column_lists[0])


def _build_struct_type(columns: list[dict[str, Any]]) -> StructType:
    return StructType([_build_struct_field(column) for column in columns])


def _build_struct_field(column: dict[str, Any]) -> StructField:
    mode = column.get("mode", "NULLABLE").upper()
    if mode not in ("NULLABLE", "REQUIRED", "REPEATED"):
        raise ValueError(f"Column {column['name']} has the unknown mode {mode}")
    is_struct = column["type"].upper() in ("RECORD", "STRUCT")
    data_type = (
        _build_struct_type(column["fields"])
        if is_struct
        else to_spark_type(column["type"])
    )
    if mode == "REPEATED":
        data_type = ArrayType(data_type)
    return StructField(column["name"], data_type, nullable=mode != "REQUIRED")
