"""Change data capture: merge a change log (*staging*) into a target table (*replica*).

A merge always reads the full staging retention window, not just new changes. The replica stores no
tombstones, so only the retained delete prevents an older, late-arriving update from reinserting a
deleted row.
"""

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedlake.functions.sql import Sql, alias_columns, identifier, type_name
from feedlake.functions.times import utc_today
from feedlake.operators.frames import aggregate
from feedlake.operators.skew import join_lookup

INGEST_DATE = "_ingest_date"


@dataclass(frozen=True)
class MergeRules:
    """Configuration for matching, ordering and retaining changes."""

    keys: Sequence[str] = ("ID",)
    fields: Sequence[str] | None = None
    """Columns written by a merge. Defaults to all columns common to staging and the replica."""
    time_column: str = "_metadata_timestamp"
    deleted_column: str = "_metadata_deleted"
    tie_breakers: Sequence[str] = ()
    """Columns that break ties on timestamp and delete flag. The highest value takes precedence."""
    retention_days: int = 3

    def first_retained_day(self, as_of: datetime.date | None) -> datetime.date:
        """Return the oldest ingestion date retained on ``as_of`` (default: today in UTC)."""
        return (as_of or utc_today()) - datetime.timedelta(days=self.retention_days)

    @property
    def change_time(self) -> Sql:
        """SQL for the timestamp of the ``change`` struct."""
        return f"change.{identifier(self.time_column)}"

    @property
    def change_deletes(self) -> Sql:
        """SQL for the delete flag of the ``change`` struct: true, false or NULL."""
        return f"change.{identifier(self.deleted_column)}"

    @property
    def change_applies(self) -> Sql:
        """SQL predicate: ``change`` is at least as recent as the joined replica row. Never NULL."""
        return f"({identifier(self.time_column)} <= {self.change_time}) IS TRUE"


def filter_retained(
    staging: DataFrame, rules: MergeRules, as_of: datetime.date | None
) -> DataFrame:
    """Keep changes that are within the retention window or have no ingestion date yet."""
    cutoff_date = rules.first_retained_day(as_of)
    return staging.where(
        f"{INGEST_DATE} >= DATE'{cutoff_date}' OR {INGEST_DATE} IS NULL"
    )


def latest_by_key(
    changes: DataFrame, rules: MergeRules, also: Mapping[str, Sql] | None = None
) -> DataFrame:
    """Return the key columns and each key's latest change as a ``change`` struct.

    Changes are ordered by timestamp, with NULL lowest. Ties prefer a NULL delete flag, then false,
    then true. Aggregating instead of ranking lets Spark reduce hot keys before the shuffle.
    """
    flag_rank = f"coalesce(-int({identifier(rules.deleted_column)}), 1)"
    sort_keys = [
        identifier(rules.time_column),
        flag_rank,
        *map(identifier, rules.tie_breakers),
    ]
    latest_agg = {"change": f"max_by(struct(*), struct({', '.join(sort_keys)}))"}
    return aggregate(changes, rules.keys, latest_agg | dict(also or {}))


def latest(changes: DataFrame, rules: MergeRules) -> DataFrame:
    """Return all columns of the latest change for each key, including deletes."""
    return latest_by_key(changes, rules).select("change.*")


def apply_changes(
    replica: DataFrame, changes: DataFrame, rules: MergeRules
) -> DataFrame:
    """Return the replica with each key's latest change applied as an upsert or delete.

    A change at least as recent as the matching row deletes it if the delete flag is true, and
    updates it otherwise. An unmatched change is inserted if its delete flag is false. Keys
    containing NULL never match.

    Uses a left join and an anti-join instead of a full outer join, which Spark can neither
    broadcast when there are few changes nor split when a key is skewed.
    """
    write_columns = rules.fields or [
        name for name in replica.columns if name in changes.columns
    ]
    if missing := set(write_columns) - set(replica.columns):
        raise ValueError(f"The replica has no column {', '.join(sorted(missing))}")
    required = {
        *rules.keys,
        *write_columns,
        rules.time_column,
        rules.deleted_column,
        *rules.tie_breakers,
    }
    latest_changes = latest_by_key(
        changes.selectExpr(*map(identifier, sorted(required))), rules
    )

    keys = [identifier(key) for key in rules.keys]
    target = replica.selectExpr(
        *{*keys, identifier(rules.time_column)}, "struct(*) AS stored"
    )
    update_exprs, insert_exprs = {}, {}
    for column in replica.schema:
        old, new = (
            f"{side}.{identifier(column.name)}" for side in ("stored", "change")
        )
        is_written = column.name in write_columns
        new = f"cast({new if is_written else 'NULL'} AS {type_name(column.dataType)})"
        update_exprs[column.name] = (
            f"if({rules.change_applies}, {new}, {old})" if is_written else old
        )
        insert_exprs[column.name] = new

    remaining = join_lookup(target, latest_changes, rules.keys).where(
        f"NOT ({rules.change_applies} AND {rules.change_deletes} IS TRUE)"
    )
    existing_keys = replica.selectExpr(*keys).distinct()
    inserts = latest_changes.where(f"{rules.change_deletes} IS FALSE").join(
        existing_keys, list(rules.keys), "left_anti"
    )
    return remaining.selectExpr(*alias_columns(update_exprs)).union(
        inserts.selectExpr(*alias_columns(insert_exprs))
    )


def merge(
    replica: DataFrame,
    staging: DataFrame,
    rules: MergeRules = MergeRules(),
    as_of: datetime.date | None = None,
) -> DataFrame:
    """Return the replica after merging the changes retained on ``as_of``.

    The merge is idempotent, except that rows with NULL keys are inserted again on each run.
    """
    return apply_changes(replica, filter_retained(staging, rules, as_of), rules)
