"""A collection of tables under one root directory, addressed by dataset and table name.

Multiple tables can be written in a single job and read in a single scan. These shared loads are
stored alongside the tables, with one subdirectory per table that its version files reference::

    <root>/_shared/_load=<id>/_slot=<table name hash>/[<partition>/]part-*.parquet
"""

import hashlib
import re
import uuid
from collections.abc import Container, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from feedlake.functions.column_types import field_name
from feedlake.functions.sql import Sql, identifier, literal
from feedlake.operators.frames import union_all
from feedlake.session import run_concurrently
from feedlake.sources.filesystem import FileSystem
from feedlake.sources.layout import (
    PACKED_COLUMN,
    PACKED_COLUMN_TYPE,
    BucketSpec,
    pack_columns,
)
from feedlake.sources.table import StagedLoad, Table, scan

SLOT_COLUMN = "_slot"
_SHARED_FOLDER = "_shared"
_SAFE_NAME_PATTERN = re.compile(r"[a-z0-9][a-z0-9_-]{0,63}")

TableName = tuple[str, str]


def encode_table_id(dataset: str, table: str) -> str:
    """Return the hashed ID that identifies a table's rows in a shared load."""
    return (
        "x"
        + hashlib.sha256(f"{len(dataset)}:{dataset}{table}".encode()).hexdigest()[:32]
    )


def encode_table_id_sql(dataset: Sql, table: Sql) -> Sql:
    """Build the SQL equivalent of :func:`encode_table_id` for names stored in columns."""
    return f"'x' || left(sha2(concat(length({dataset}), ':', {dataset}, {table}), 256), 32)"


class Warehouse:
    """Tables at ``<root>/<dataset>/<table>``. Names come from the data and are matched exactly."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def table(
        self,
        dataset: str,
        name: str,
        partition_by: str | None = None,
        buckets: BucketSpec | None = None,
    ) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        path = f"{self.root}/{_folder_name(dataset)}/{_folder_name(name)}"
        return Table(self.spark, path, partition_by, [dataset, name], buckets)

    def tables(self) -> dict[TableName, Table]:
        """Return all existing tables, keyed by dataset and table name."""
        fs = FileSystem(self.spark)
        candidates = (
            Table(self.spark, f"{self.root}/{dataset}/{name}")
            for dataset in fs.names(self.root)
            if dataset != _SHARED_FOLDER
            for name in fs.names(f"{self.root}/{dataset}")
        )
        return {
            tuple(table.version().name): table for table in candidates if table.exists()
        }

    def write_together(
        self,
        df: DataFrame,
        schemas: Mapping[TableName, StructType],
        partition_by: str | None,
        order: Sequence[str] = (),
    ) -> dict[TableName, StagedLoad]:
        """Write multiple tables in one job and return a staged load to commit for each.

        ``df`` must have ``_slot``, the columns common to all tables, and all other fields in the
        packed map column. Adaptive query execution splits large tables across tasks as needed.
        """
        load_folder = f"{_SHARED_FOLDER}/_load=x{uuid.uuid4().hex}"
        partition_columns = (
            [SLOT_COLUMN, partition_by] if partition_by else [SLOT_COLUMN]
        )
        sorted_df = df.hint("rebalance", *partition_columns).sortWithinPartitions(
            *partition_columns, *order
        )
        sorted_df.write.partitionBy(partition_columns).parquet(
            f"{self.root}/{load_folder}"
        )
        written_names = set(FileSystem(self.spark).names(f"{self.root}/{load_folder}"))
        physical_columns = set(df.columns)
        loads = {}
        for name, schema in schemas.items():
            folders = [
                f"../../{load_folder}/{subfolder}"
                for subfolder in {f"{SLOT_COLUMN}={encode_table_id(*name)}"}
                & written_names
            ]
            data_columns = {
                column.name for column in schema if field_name(column) is not None
            }
            loads[name] = StagedLoad(
                folders, schema, packed=data_columns - physical_columns
            )
        return loads

    def unused_folders(self) -> list[str]:
        """List shared load directories no longer referenced by any table, for external cleanup."""
        folders = (
            folder
            for table in self.tables().values()
            for folder in table.version().folders
        )
        referenced_segments = {
            segment for folder in folders for segment in folder.split("/")
        }
        load_names = FileSystem(self.spark).names(f"{self.root}/{_SHARED_FOLDER}")
        return [
            f"{self.root}/{_SHARED_FOLDER}/{name}"
            for name in load_names
            if name not in referenced_segments
        ]


def read_tables(
    spark: SparkSession,
    tables: Mapping[TableName, Table],
    plain: StructType,
    partitions: Mapping[TableName, Container[str | None]] | None = None,
) -> DataFrame:
    """Read multiple tables in the shared load layout, optionally limited to some partitions.

    ``plain`` is the schema of the columns that shared loads store outside the packed map column.
    All shared loads are read in one scan. A table needs a separate scan only if it has its own data
    files, for example after compaction.
    """
    shared_schema = (
        StructType([*plain])
        .add(PACKED_COLUMN, PACKED_COLUMN_TYPE)
        .add(SLOT_COLUMN, StringType())
    )
    shared_folders, read_tasks = [], []
    for name, table in tables.items():
        table_folders = []
        for folder in table.locations(partitions and partitions[name]):
            (shared_folders if f"/{SLOT_COLUMN}=" in folder else table_folders).append(
                folder
            )
        if table_folders:
            read_tasks.append(
                partial(
                    _read_packed_rows,
                    table,
                    table_folders,
                    plain,
                    encode_table_id(*name),
                )
            )
    return union_all(
        [
            scan(spark, shared_folders, shared_schema),
            *run_concurrently(spark, read_tasks),
        ]
    )


def _read_packed_rows(
    table: Table, folders: list[str], plain: StructType, slot: str
) -> DataFrame:
    stored_schema = table.version().stored_schema
    excluded_columns = {*plain.names, PACKED_COLUMN}
    pack_expr = pack_columns(
        column
        for column in stored_schema
        if column.name not in excluded_columns and field_name(column) is not None
    )
    if PACKED_COLUMN in stored_schema.names:
        pack_expr = f"map_concat({pack_expr}, coalesce({PACKED_COLUMN}, map()))"
    select_exprs = (
        *map(identifier, plain.names),
        f"{pack_expr} AS {PACKED_COLUMN}",
        f"{literal(slot)} AS {SLOT_COLUMN}",
    )
    return table.read_stored(folders).selectExpr(*select_exprs)


def _folder_name(name: str) -> str:
    """Return ``name`` if it is filesystem-safe, otherwise a sanitized prefix plus a hash."""
    if _SAFE_NAME_PATTERN.fullmatch(name):
        return name
    prefix = "_".join(_SAFE_NAME_PATTERN.findall(name.lower()))[:32] or "table"
    return f"{prefix}.{hashlib.sha256(name.encode()).hexdigest()[:32]}"
