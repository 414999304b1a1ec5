"""Joins and ordered lookups that stay parallel under key skew.

A window partitioned by key sends all of that key's rows to one task. The lookups here split each
key's timeline into buckets, process the buckets in parallel, and pass at most two rows per bucket
to a second window over the whole key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from feedlake.functions.sql import Sql, floor_div, identifier
from feedlake.operators.frames import aggregate, union_all, with_columns
from feedlake.sources.workspace import materialize


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` that has one row per key.

    Adaptive query execution broadcasts the lookup if it is small at runtime, and otherwise splits
    the skewed partitions of ``df``. It can only split a join that reads two shuffles directly,
    which is not the case when the lookup was just aggregated by the same keys. Also joining on a
    hash of the keys forces a separate shuffle for the lookup, and lets both sides sort by a number
    rather than by long strings with common prefixes. Keys containing a NULL never match.
    """
    key_hash = f"xxhash64({', '.join(map(identifier, keys))})"
    keys_not_null = " AND ".join(f"{identifier(name)} IS NOT NULL" for name in keys)
    left = with_columns(df, {"_hash": f"if({keys_not_null}, {key_hash}, NULL)"})
    key_aliases = {name: f"_lookup_{i}" for i, name in enumerate(keys)}
    right = with_columns(lookup, {"_lookup_hash": key_hash}).withColumnsRenamed(
        key_aliases
    )
    # With "=", Catalyst would infer a filter on the lookup, preventing reuse of its shuffle.
    key_conditions = (
        f"{identifier(name)} <=> {alias}" for name, alias in key_aliases.items()
    )
    joined = left.join(
        right, expr(" AND ".join(["_hash = _lookup_hash", *key_conditions])), how
    )
    return joined.drop("_hash", "_lookup_hash", *key_aliases.values())


def flag_duplicate_keys(
    df: DataFrame, keys: Sequence[str], folder: str | None = None
) -> DataFrame:
    """Add ``_repeated``, which is true for rows with a duplicate key and NULL otherwise.

    Duplicate keys are found by aggregation and materialized under ``folder`` before being joined
    back. Spark then knows their size and avoids shuffling ``df`` when there are few of them.
    """
    key_flags = aggregate(df, keys, {"_repeated": "count(*) > 1"})
    return join_lookup(df, materialize(key_flags.where("_repeated"), folder), keys)


def with_next(
    df: DataFrame, keys: Sequence[str], position: Sql, value: Sql, *, bucket_width: int
) -> DataFrame:
    """Add ``next``: the lead of ``value`` per key, ordered by ``position``. NULL in the last row.

    ``position`` must be an integer that is unique within a key, so a bucket never has more than
    ``bucket_width`` rows. ``value`` must not be NULL.
    """
    key_columns = ", ".join(map(identifier, keys))
    bucket_window = f"OVER (PARTITION BY _bucket, {key_columns} ORDER BY {position})"
    bucketed = with_columns(
        df, {"_bucket": floor_div(position, bucket_width)}
    ).selectExpr(
        "*",
        f"lead({value}) {bucket_window} AS next",
        f"row_number() {bucket_window} = 1 AS _first",
    )
    is_boundary = "_first OR next IS NULL"
    cross_bucket_lead = (
        f"lead({value}) OVER (PARTITION BY {key_columns} ORDER BY {position})"
    )
    boundary_rows = with_columns(
        bucketed.where(is_boundary), {"next": f"coalesce(next, {cross_bucket_lead})"}
    )
    return (
        bucketed.where(f"NOT ({is_boundary})")
        .unionByName(boundary_rows)
        .drop("_bucket", "_first")
    )


def values_as_of(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value: Sql,
    asks: Sql,
    *,
    bucket_width: int,
) -> DataFrame:
    """Return the latest ``value`` per key as of each time at which a row matches ``asks``.

    ``time_column`` must be an integer column. NULL values are ignored, and ties on time resolve to
    the maximum value. The result has the keys, the time and ``latest``. Pass it to
    :func:`join_lookup` for an as-of join with unbounded lookback.
    """
    key_columns = ", ".join(map(identifier, keys))
    time_expr = identifier(time_column)
    ticks = with_columns(
        aggregate(
            df,
            [time_column, *keys],
            {"asks": f"max({asks})", "latest": f"max({value})"},
        ),
        {"_bucket": floor_div(time_expr, bucket_width)},
    )
    closing_value = f"max_by(latest, if(latest IS NULL, NULL, {time_expr}))"
    prior_buckets_window = f"""OVER (
        PARTITION BY {key_columns} ORDER BY _bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    # Seed each bucket with its opening value as an extra row, whose NULL time sorts first.
    seed_rows = (
        aggregate(
            ticks, ["_bucket", *keys], {"closing": closing_value, "asked": "max(asks)"}
        )
        .selectExpr("*", f"last(closing, true) {prior_buckets_window} AS latest")
        .where("asked")
    )
    running_window = f"OVER (PARTITION BY _bucket, {key_columns} ORDER BY {time_expr} ROWS UNBOUNDED PRECEDING)"
    forward_filled = with_columns(
        union_all([ticks, seed_rows]),
        {"latest": f"last(latest, true) {running_window}"},
    )
    return forward_filled.where("asks").selectExpr(
        *map(identifier, keys), time_expr, "latest"
    )
