"""Versioned Parquet tables with atomic commits and idempotent batch writes.

Spark's overwrite mode empties a directory before writing, and its append mode duplicates rows when
a micro-batch is replayed. Here every write goes to a new directory, and becomes visible only when
a small version file listing the table's directories is committed::

    <table>/data/_load=<id>/_status=loaded/[<partition column>=<value>/]part-*.parquet
    <table>/versions/0000000007.json

Files are never overwritten or deleted, so a job can safely read the table it is replacing. Each
table supports only one writer at a time.
"""

import dataclasses
import json
import logging
import posixpath
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Container, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from feedlake.functions.sql import Sql, alias_columns, identifier
from feedlake.operators.frames import FAILURE, Split, union_all, with_columns
from feedlake.sources.filesystem import FileSystem
from feedlake.sources.layout import (
    BUCKET_COLUMN,
    PACKED_COLUMN,
    PACKED_COLUMN_TYPE,
    BucketSpec,
    unpack_column,
)

_log = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class BatchId:
    """Idempotency key that lets a table skip a write replayed after a restart.

    Each writer's batches must arrive ordered by ``number``, then by ``part``.
    """

    writer: str
    number: int
    part: int = 0


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a table snapshot. Version 0 means the table does not exist yet."""

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    partition_by: str | None = None
    name: Sequence[str] = ()
    folders: Sequence[str] = ()
    batches: dict[str, list[int]] = field(default_factory=dict)
    buckets: BucketSpec | None = None
    packed: dict[str, bool] = field(default_factory=dict)
    """Columns stored in the packed map column: True if packed in all files, False if only some."""

    @property
    def stored_schema(self) -> StructType:
        """The physical schema of the data files and their partition directories."""
        unpacked_schema = StructType(
            [column for column in self.schema if not self.packed.get(column.name)]
        )
        return (
            unpacked_schema.add(PACKED_COLUMN, PACKED_COLUMN_TYPE)
            if self.packed
            else unpacked_schema
        )

    def has(self, batch: BatchId | None) -> bool:
        """Return whether ``batch`` has already been committed."""
        if batch is None:
            return False
        return self.batches.get(batch.writer, []) >= [batch.number, batch.part]


@dataclass(frozen=True)
class StagedLoad:
    """Data that has been written for a table but not yet committed."""

    folders: Sequence[str]
    schema: StructType
    failed: DataFrame | None = None
    packed: Collection[str] = frozenset()


class Table:
    """A versioned Parquet table, created on first write with ``partition_by`` and ``name``.

    Partition values become directory names, so they should be dates, integers or simple strings.
    With ``buckets``, partitions are derived from the key columns instead and hidden from readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        name: Sequence[str] = (),
        buckets: BucketSpec | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = FileSystem(spark)
        partition_by = BUCKET_COLUMN if buckets else partition_by
        self._seen = TableVersion(partition_by=partition_by, name=name, buckets=buckets)

    def _version_file(self, version_number: int) -> str:
        return f"{self.path}/versions/{version_number:010d}.json"

    def version(self) -> TableVersion:
        """Return the latest version, using exponential search to avoid listing the full history."""
        version_number, step = self._seen.number, 1
        while step:
            if self._files.exists(self._version_file(version_number + step)):
                version_number = version_number + step
                step = step * 2
            else:
                step //= 2
        if version_number > self._seen.number:
            metadata = json.loads(
                self._files.read_text(self._version_file(version_number))
            )
            metadata["schema"] = StructType.fromJson(metadata["schema"])
            metadata["buckets"] = metadata.get("buckets") and BucketSpec(
                *metadata["buckets"]
            )
            self._seen = TableVersion(**metadata)
        return self._seen

    def exists(self) -> bool:
        """Return whether the table has a committed version, even an empty one."""
        return self.version().number > 0

    def read(
        self,
        columns: Container[str] | None = None,
        partitions: Container[str | None] | None = None,
    ) -> DataFrame:
        """Read the current version, optionally limited to the given columns and partitions.

        Rows written before a column was added have NULL in that column.
        """
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"There is no table at {self.path}")

        def build_column_expr(column: StructField) -> Sql:
            column_ref = identifier(column.name)
            if column.name not in version.packed:
                return column_ref
            unpack_expr = unpack_column(column)
            return (
                unpack_expr
                if version.packed[column.name]
                else f"coalesce({column_ref}, {unpack_expr})"
            )

        df = self.read_stored(self.locations(partitions))
        selected_columns = [
            column
            for column in version.schema
            if columns is None or column.name in columns
        ]
        if df.columns == [column.name for column in selected_columns]:
            return df
        return df.selectExpr(
            *alias_columns(
                {column.name: build_column_expr(column) for column in selected_columns}
            )
        )

    def read_stored(self, folders: Sequence[str]) -> DataFrame:
        """Read the given :meth:`locations` without unpacking packed columns."""
        version = self.version()
        if version.partition_by:
            return scan(self.spark, folders, version.stored_schema)
        return self.spark.read.schema(version.stored_schema).parquet(*folders)

    def locations(self, partitions: Container[str | None] | None = None) -> list[str]:
        """Return the current data directories, optionally limited to the given partitions."""
        folders = self.version().folders
        if partitions is not None:
            folders = self._folders_without(lambda value: value not in partitions)
        scheme, separator, path = self.path.rpartition("://")
        return [
            scheme + separator + posixpath.normpath(f"{path}/{folder}")
            for folder in folders
        ]

    def partitions_of(self, df: DataFrame) -> set[str | None]:
        """Return the values of the partitions that ``df`` would be written to."""
        version = self.version()
        bucket_expr = version.buckets.of(version.schema) if version.buckets else None
        values_df = df.selectExpr(
            f"string({bucket_expr or identifier(version.partition_by)})"
        )
        return {value for (value,) in values_df.distinct().collect()}

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.commit(StagedLoad([], schema))

    def append(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Append ``df``, which must start with the table's columns and may add new ones."""
        if not self.version().has(batch):
            self.commit(self.write(df), batch=batch)

    def replace(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Replace the table's data and schema."""
        if not self.version().has(batch):
            self.commit(self.write(df), replace=True, batch=batch)

    def write(
        self,
        data: DataFrame | Split,
        schema: StructType | None = None,
        order: Sequence[str] = (),
    ) -> StagedLoad:
        """Stage data for a later :meth:`commit`, quarantining failed rows in the same pass.

        Each file is sorted by the columns in ``order``.
        """
        load_folder = f"data/_load=x{uuid.uuid4().hex}"
        valid_folder = f"{load_folder}/_status=loaded"
        if isinstance(data, DataFrame):
            self._write_files(data, valid_folder, [], order)
            return StagedLoad([valid_folder], data.schema if schema is None else schema)

        tagged_df = data.rows.selectExpr(
            "*", f"if({FAILURE} IS NULL, 'loaded', 'failed') AS _status"
        )
        self._write_files(tagged_df, load_folder, ["_status"], order)
        written_names = self._files.names(f"{self.path}/{load_folder}")
        failed_df = None
        if "_status=failed" in written_names:
            _log.info("Some rows for %s were rejected", self.path)
            reader = self.spark.read.schema(StructType([tagged_df.schema[FAILURE]]))
            failed_df = reader.parquet(
                f"{self.path}/{load_folder}/_status=failed"
            ).selectExpr(f"{FAILURE}.*")
        folders = [valid_folder] if "_status=loaded" in written_names else []
        return StagedLoad(
            folders, data.good.schema if schema is None else schema, failed_df
        )

    def _write_files(
        self,
        df: DataFrame,
        folder: str,
        partition_columns: list[str],
        order: Sequence[str],
    ) -> None:
        version = self.version()
        partition_columns = (
            [*partition_columns, version.partition_by]
            if version.partition_by
            else partition_columns
        )
        if version.buckets:
            # Without rebalancing, every task would write a small file to every bucket.
            df = with_columns(df, {BUCKET_COLUMN: version.buckets.of(df.schema)})
            df = df.hint("rebalance", BUCKET_COLUMN)
        if order:
            df = df.sortWithinPartitions(*map(identifier, [*partition_columns, *order]))
        df.write.partitionBy(partition_columns).parquet(f"{self.path}/{folder}")

    def commit(
        self,
        load: StagedLoad,
        *,
        replace: bool | Container[str | None] = False,
        batch: BatchId | None = None,
    ) -> None:
        """Atomically commit a staged load, appending to or replacing the current data.

        Pass partition values as ``replace`` to overwrite only those partitions.
        """
        if isinstance(replace, bool):
            self._commit(load, None if replace else self.version().folders, batch)
        else:
            self._commit(
                load, self._folders_without(lambda value: value in replace), batch
            )

    def _commit(
        self,
        load: StagedLoad,
        retained_folders: Sequence[str] | None,
        batch: BatchId | None = None,
    ) -> None:
        """Commit ``load`` alongside ``retained_folders``. None replaces both data and schema."""
        current = self.version()
        if current.has(batch):
            return
        if retained_folders is not None and _get_column_signatures(load.schema)[
            : len(current.schema)
        ] != _get_column_signatures(current.schema):
            raise ValueError(
                f"Rows of {load.schema.simpleString()} would change the columns of {self.path}, "
                f"{current.schema.simpleString()}"
            )
        packed = dict.fromkeys(load.packed, True)
        if retained_folders:
            physical_columns = set(current.stored_schema.names)
            packed = {name: not load.folders for name in current.packed} | packed
            packed = {
                name: in_all_files and name not in physical_columns
                for name, in_all_files in packed.items()
            }
        new_version = dataclasses.replace(
            current,
            number=current.number + 1,
            schema=load.schema,
            folders=[*(retained_folders or ()), *load.folders],
            batches=current.batches
            | ({batch.writer: [batch.number, batch.part]} if batch else {}),
            packed={name: packed[name] for name in load.schema.names if name in packed},
        )
        version_json = json.dumps(
            vars(new_version) | {"schema": new_version.schema.jsonValue()}
        )
        self._files.create_text(self._version_file(new_version.number), version_json)
        self._seen = new_version
        _log.info(
            "%s is at version %d, with %d columns",
            self.path,
            new_version.number,
            len(new_version.schema),
        )

    def partitions(self, folders: Sequence[str]) -> list[tuple[str | None, str]]:
        """List (value, directory) for each partition in ``folders``, sorted by value, NULL last."""
        prefix = f"{self.version().partition_by}="
        partition_folders = []
        for folder in folders:
            if prefix in folder:
                partition_folders.append(folder)
            else:
                names = self._files.names(f"{self.path}/{folder}")
                partition_folders += [
                    f"{folder}/{name}" for name in names if name.startswith(prefix)
                ]
        sorted_partitions = sorted(
            (folder.rpartition(prefix)[2], folder) for folder in partition_folders
        )
        return [
            (None if value == _NULL_PARTITION else value, path)
            for value, path in sorted_partitions
        ]

    def _folders_without(
        self, should_exclude: Callable[[str | None], bool]
    ) -> list[str]:
        version = self.version()
        if not version.partition_by:
            raise ValueError(f"{self.path} is not partitioned")
        partitions = self.partitions(version.folders)
        retained_folders = [
            folder for value, folder in partitions if not should_exclude(value)
        ]
        return (
            retained_folders
            if len(retained_folders) < len(partitions)
            else list(version.folders)
        )

    def drop_partitions(self, should_drop: Callable[[str | None], bool]) -> None:
        """Drop partitions whose string value satisfies ``should_drop``, without rewriting data."""
        version = self.version()
        retained_folders = self._folders_without(should_drop)
        if retained_folders != list(version.folders):
            self._commit(StagedLoad([], version.schema), retained_folders)

    def replace_partitions(
        self,
        partition_values: Container[str | None],
        df: DataFrame,
        batch: BatchId | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, retaining all other partitions."""
        if not self.version().has(batch):
            self.commit(
                self.write(df, self.version().schema),
                replace=partition_values,
                batch=batch,
            )

    def clear(self) -> None:
        """Truncate the table if it exists, preserving its schema."""
        if self.exists():
            self._commit(StagedLoad([], self.version().schema), [])

    def compact(self) -> None:
        """Compact small files into larger ones, unpacking all packed columns."""
        version = self.version()
        partition_columns = [version.partition_by] if version.partition_by else []
        df = (
            self.read()
            if version.buckets
            else self.read().hint("rebalance", *partition_columns)
        )
        self.commit(self.write(df, version.schema), replace=True)

    def unused_folders(self) -> list[str]:
        """List directories not referenced by the current version, for external cleanup."""
        referenced = set(self.version().folders)
        ancestors = {
            folder.rsplit("/", levels)[0] for folder in referenced for levels in (1, 2)
        }
        unused, pending = [], ["data"]
        while pending:
            parent = pending.pop()
            for name in self._files.names(f"{self.path}/{parent}"):
                folder = f"{parent}/{name}"
                if "=" in name and folder not in referenced:
                    (pending if folder in ancestors else unused).append(folder)
        return sorted(f"{self.path}/{folder}" for folder in unused)


def scan(spark: SparkSession, folders: Sequence[str], schema: StructType) -> DataFrame:
    """Read the given load directories, deriving partition column values from their paths."""
    folders_by_base_path = defaultdict(list)
    for folder in folders:
        folders_by_base_path[folder.rpartition("/_load=")[0]].append(folder)
    dfs = [
        spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        for base_path, paths in folders_by_base_path.items()
    ]
    df = union_all(dfs or [spark.read.schema(schema).parquet()])
    return df.drop(*set(df.columns) - set(schema.names))


def _get_column_signatures(schema: StructType) -> list[str]:
    return [column.simpleString() for column in schema]
