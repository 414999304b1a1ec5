"""Physical table layout: bucketing and packed columns.

A *bucket* is a partition derived from a row's key, so updating a few keys rewrites only a few
files. *Packed* columns are stored as strings in a shared map column. Tables with different logical
schemas then share one physical schema, so a single job can write them all, and each row uses
storage only for its populated fields.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql.types import IntegralType, MapType, StringType, StructField, StructType

from feedlake.functions import conversions
from feedlake.functions.column_types import field_name
from feedlake.functions.sql import Sql, identifier, let, literal

BUCKET_COLUMN = "_bucket"
PACKED_COLUMN = "_fields"
PACKED_COLUMN_TYPE = MapType(StringType(), StringType())


class BucketSpec(NamedTuple):
    """Specification for distributing rows across ``count`` buckets by their key columns."""

    keys: Sequence[str]
    count: int = 64

    def of(
        self, schema: StructType, resolve_column: Callable[[str], Sql] = identifier
    ) -> Sql:
        """Build the SQL expression for a row's bucket ID.

        The ID is the key itself (for a single integer key) or the hash of the keys, modulo
        ``count``. Rows with a NULL in any key column go to bucket -1. ``schema`` provides the
        table's stored column types.
        """
        key_types = [schema[key].dataType for key in self.keys]
        key_exprs = [
            f"cast({resolve_column(key)} AS {data_type.simpleString()})"
            for key, data_type in zip(self.keys, key_types, strict=True)
        ]
        is_single_integer_key = len(key_exprs) == 1 and isinstance(
            key_types[0], IntegralType
        )
        bucket_key_expr = (
            key_exprs[0]
            if is_single_integer_key
            else f"xxhash64({', '.join(key_exprs)})"
        )
        keys_not_null = " AND ".join(
            f"{key_expr} IS NOT NULL" for key_expr in key_exprs
        )
        return f"if({keys_not_null}, int(pmod({bucket_key_expr}, {self.count})), -1)"


def unpack_column(column: StructField) -> Sql:
    """Build SQL that extracts a column from the packed map and converts it to its declared type."""
    text_expr = f"try_element_at({PACKED_COLUMN}, {literal(field_name(column))})"
    if column.dataType == StringType():
        return text_expr
    return let("_text", text_expr, conversions.convert("_text", column.dataType))


def pack_columns(columns: Iterable[StructField]) -> Sql:
    """Build SQL that packs the columns into a string map, omitting NULL values."""
    entry_exprs = (
        f"{literal(field_name(column))}, {conversions.to_text(identifier(column.name), column.dataType)}"
        for column in columns
    )
    map_expr = f"cast(map({', '.join(entry_exprs)}) AS MAP<STRING, STRING>)"
    return f"map_filter({map_expr}, (_name, _text) -> _text IS NOT NULL)"
