"""Helpers for applying small Python functions to column values with Arrow UDFs."""

import sys
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from feedlake.functions.sql import Sql


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def map_values(
    function: Callable[[Any], Any], value: Sql, return_type: DataType
) -> Column:
    """Apply ``function`` to each ``value`` with an Arrow UDF.

    The UDF is marked non-deterministic so that filtering on its result does not evaluate it again.
    """
    arrow_type = to_arrow_type(return_type)

    def map_batch(batch: pa.Array) -> pa.Array:
        return pa.array([function(item) for item in batch.to_pylist()], arrow_type)

    return arrow_udf(map_batch, return_type).asNondeterministic()(expr(value))


def map_non_null(
    function: Callable[[Any], Any],
    value: Sql,
    return_type: DataType,
    error_type: type[Exception],
) -> Column:
    """Like :func:`map_values`, but for mostly NULL columns, where it adds very little overhead.

    Returns NULL if the input is NULL or ``function`` raises ``error_type``.
    """
    arrow_type = to_arrow_type(return_type)

    def try_apply(item: Any) -> Any:
        try:
            return None if item is None else function(item)
        except error_type:
            return None

    def map_sparse_batch(batch: pa.Array) -> pa.Array:
        if batch.null_count == len(batch):
            return pa.array([None] * len(batch), arrow_type)
        return pa.array(
            map(try_apply, batch.to_numpy(zero_copy_only=False)), arrow_type
        )

    return arrow_udf(map_sparse_batch, return_type).asNondeterministic()(expr(value))
