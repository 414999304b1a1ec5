"""Reports on a typed change log: merge audits, diffs, missed changes, history and hot keys."""

import dataclasses
import datetime
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedlake.functions.sql import case_when, identifier, literal
from feedlake.functions.times import MICROS_PER_MINUTE
from feedlake.operators import cdc
from feedlake.operators.cdc import MergeRules
from feedlake.operators.frames import aggregate, union_all, with_columns
from feedlake.operators.skew import join_lookup, with_next


def _select_merge_columns(
    staging: DataFrame, rules: MergeRules, *extra_columns: str
) -> DataFrame:
    names = (
        *rules.keys,
        rules.time_column,
        rules.deleted_column,
        *rules.tie_breakers,
        *extra_columns,
    )
    return staging.selectExpr(*map(identifier, dict.fromkeys(names)))


def _change_columns(*names: str) -> list[str]:
    return [f"change.{identifier(name)}" for name in names]


def merge_audit(
    replica: DataFrame,
    staging: DataFrame,
    rules: MergeRules,
    as_of: datetime.date | None = None,
) -> DataFrame:
    """Report the ``action`` a merge would take for each key and the number of affected rows."""
    changes = _select_merge_columns(cdc.filter_retained(staging, rules, as_of), rules)
    latest_changes = cdc.latest_by_key(
        changes, rules, also={"retained_changes": "count(*)"}
    )
    target = replica.selectExpr(*map(identifier, (*rules.keys, rules.time_column)))
    group_columns = ("change", "retained_changes")
    matches = join_lookup(target, latest_changes, rules.keys, "inner").selectExpr(
        *group_columns, f"{rules.change_applies} AS applies"
    )
    match_counts = aggregate(
        union_all([latest_changes.select(*group_columns), matches]),
        group_columns,
        {"replica_rows": "count(applies)", "affected_rows": "count_if(applies)"},
    )
    action = case_when(
        [
            ("affected_rows > 0", f"if({rules.change_deletes}, 'delete', 'update')"),
            ("replica_rows > 0", "'stale'"),
            (f"{rules.change_deletes} IS FALSE", "'insert'"),
        ],
        otherwise="'ignore'",
    )
    id_columns = _change_columns(*rules.tie_breakers, *rules.keys)
    return match_counts.selectExpr(
        *id_columns, "* EXCEPT (change)", f"{action} AS action"
    )


def find_missed_changes(
    replica: DataFrame,
    staging: DataFrame,
    rules: MergeRules,
    as_of: datetime.date | None = None,
) -> DataFrame:
    """Find keys whose latest change left the retention window without being merged."""
    changes = _select_merge_columns(staging, rules, cdc.INGEST_DATE).dropna(
        subset=list(rules.keys)
    )
    expired = cdc.latest_by_key(changes, rules).where(
        f"change.{cdc.INGEST_DATE} < DATE'{rules.first_retained_day(as_of)}'"
        f" AND {rules.change_time} IS NOT NULL"
    )
    max_timestamp = f"max({identifier(rules.time_column)})"
    replica_times = aggregate(
        replica, rules.keys, {"replica_at": max_timestamp, "found": "true"}
    )
    problem = case_when(
        [
            (f"found IS NULL AND {rules.change_deletes} IS FALSE", "'missing_row'"),
            (
                f"replica_at < {rules.change_time}",
                f"if({rules.change_deletes}, 'missed_delete', 'missed_update')",
            ),
        ]
    )
    classified = expired.join(replica_times, list(rules.keys), "left").selectExpr(
        *_change_columns(*rules.keys, *rules.tie_breakers),
        f"{rules.change_time} AS changed_at",
        "replica_at",
        f"{problem} AS problem",
    )
    return classified.where("problem IS NOT NULL")


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ between two snapshots, or a replica and its source.

    ``action`` is 'inserted', 'deleted' or 'updated', and an update lists its ``changed_columns``.
    Keys may be NULL or duplicated: column and row hashes are added for one side and subtracted for
    the other, so no join is needed and only keys and sums are shuffled. If rows with the same key
    have only swapped values, the key is reported as updated with no changed columns.
    """
    value_columns = [name for name in before.columns if name not in keys]
    hashes = (
        f"array({', '.join(f'xxhash64({identifier(name)})' for name in value_columns)})"
    )
    signed_hashes = [
        df.selectExpr(
            *map(identifier, keys), f"{hashes} AS _hashes", f"{sign}BD AS _sign"
        )
        for df, sign in ((before, -1), (after, 1))
    ]
    diff_exprs = (
        f"if(sum(_sign * _hashes[{index}]) != 0, {literal(name)}, NULL)"
        for index, name in enumerate(value_columns)
    )
    measures = {
        "rows_before": "count_if(_sign < 0)",
        "rows_after": "count_if(_sign > 0)",
        "changed_columns": f"concat_ws(',', array({', '.join(diff_exprs)}))",
        "_rows_differ": "sum(_sign * xxhash64(_hashes)) != 0",
    }
    compared = aggregate(union_all(signed_hashes), keys, measures)
    action = case_when(
        [("rows_before = 0", "'inserted'"), ("rows_after = 0", "'deleted'")],
        otherwise="'updated'",
    )
    return with_columns(
        compared.where("rows_before != rows_after OR _rows_differ").drop(
            "_rows_differ"
        ),
        {
            "changed_columns": f"if({action} = 'updated', changed_columns, NULL)",
            "action": action,
        },
    )


def build_history(
    staging: DataFrame, rules: MergeRules, columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of ``columns``, each version valid until the key's next change.

    A delete closes a version without opening a new one. Changes with a NULL key or timestamp are
    dropped.
    """
    version_key = [*rules.keys, rules.time_column]
    changes = _select_merge_columns(staging, rules, *columns).dropna(subset=version_key)
    deduplicated = cdc.latest_by_key(
        changes, dataclasses.replace(rules, keys=version_key)
    )
    versions = with_next(
        deduplicated,
        rules.keys,
        position=f"unix_micros({identifier(rules.time_column)})",
        value=f"struct({rules.change_time} AS at, {rules.change_deletes} AS deletes)",
        bucket_width=MICROS_PER_MINUTE,
    )
    return versions.where(f"{rules.change_deletes} IS NOT TRUE").selectExpr(
        *map(identifier, rules.keys),
        f"{rules.change_time} AS valid_from",
        "next.at AS valid_to",
        "next.deletes IS TRUE AS ended_by_delete",
        *_change_columns(*columns),
    )


def approx_hot_keys(staging: DataFrame, key: str, support: float = 0.002) -> DataFrame:
    """Return all keys with at least a ``support`` fraction of changes, and none below half of that.

    A fixed-size frequent-items sketch is merged across tasks, which avoids shuffling by key. It is
    sized for an error well under a quarter of ``support``, and the cutoff lies between the bounds.
    """
    num_candidates = math.ceil(2 / support)
    sketch = f"approx_top_k({identifier(key)}, {num_candidates}, {10 * num_candidates})"
    summary = staging.where(f"{identifier(key)} IS NOT NULL").selectExpr(
        f"{sketch} AS top", "count(*) AS total_changes"
    )
    estimates = summary.selectExpr(
        f"inline(top) AS ({identifier(key)}, change_estimate)", "total_changes"
    )
    return estimates.where(f"change_estimate >= {0.75 * support!r}D * total_changes")
