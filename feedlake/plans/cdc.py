"""Merge CDC changes into a replica table and manage staging table retention."""

import dataclasses
import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feedlake.functions.sql import identifier
from feedlake.functions.times import utc_today
from feedlake.operators import cdc, dead_letters
from feedlake.operators.cdc import INGEST_DATE, MergeRules
from feedlake.operators.conform import missing_value_error
from feedlake.operators.frames import Split, union_all, with_columns
from feedlake.operators.skew import join_lookup, flag_duplicate_keys
from feedlake.plans import loading
from feedlake.sources.layout import BucketSpec
from feedlake.sources.table import BatchId, Table
from feedlake.sources.workspace import scratch_folder

KEY_GROUP = "_key_group"
"""Sort column for staging files, which speeds up lookups of a small set of keys."""
_NUM_KEY_GROUPS = 1024


def merge_into(
    replica: Table,
    staging: DataFrame,
    rules: MergeRules = MergeRules(),
    as_of: datetime.date | None = None,
    *,
    initial: DataFrame | None = None,
    news: DataFrame | None = None,
    batch: BatchId | None = None,
) -> None:
    """Merge the retained changes into a replica. Readers see the old rows until the commit.

    ``initial`` is the merge base if the replica does not exist yet, which avoids an upfront copy.
    If the replica is bucketed by its keys or partitioned by one of them, only affected partitions
    are read and rewritten. Pass the changed keys as ``news`` to avoid a scan.
    """
    changes = cdc.filter_retained(staging, rules, as_of)
    version = replica.version()
    partition_keys = version.buckets.keys if version.buckets else [version.partition_by]
    if version.number and set(partition_keys) <= set(rules.keys):
        if affected_partitions := replica.partitions_of(
            changes if news is None else news
        ):
            merged = cdc.apply_changes(
                replica.read(partitions=affected_partitions), changes, rules
            )
            replica.replace_partitions(
                affected_partitions, _repartition_for_write(merged, replica), batch
            )
    else:
        base_df = replica.read() if initial is None or version.number else initial
        replica.replace(
            _repartition_for_write(cdc.apply_changes(base_df, changes, rules), replica),
            batch,
        )


def _repartition_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Rebalance by partition column so each task does not write a small file to every partition."""
    partition_column = table.version().partition_by
    return (
        df.hint("rebalance", identifier(partition_column))
        if partition_column in df.columns
        else df
    )


def append_to_staging(
    staging: Table,
    changes: DataFrame | Split,
    rules: MergeRules,
    *,
    dead_letter_table: Table | None = None,
    batch: BatchId | None = None,
) -> None:
    """Append changes with their ``_key_group``. Failed rows go to the dead-letter table."""
    if staging.version().has(batch):
        return
    is_split = isinstance(changes, Split)
    df = changes.rows if is_split else changes
    with_key_group = with_columns(
        df, {KEY_GROUP: BucketSpec(rules.keys, _NUM_KEY_GROUPS).of(df.schema)}
    )
    staged_load = staging.write(
        Split(with_key_group) if is_split else with_key_group, order=[KEY_GROUP]
    )
    if is_split:
        dead_letter_target = dead_letter_table or loading.dead_letter_table(staging)
        loading.append_dead_letters(staged_load.failed, dead_letter_target, batch)
    staging.commit(staged_load, batch=batch)


def read_staging_for_keys(
    staging: Table, news: DataFrame, rules: MergeRules
) -> DataFrame:
    """Return all staged changes for the keys in ``news``, using null-safe key matching.

    Only pages containing those key groups are read, so a small batch skips most of a large log.
    """
    staged = staging.read()
    key_groups_df = news.selectExpr(
        BucketSpec(rules.keys, _NUM_KEY_GROUPS).of(staged.schema)
    ).distinct()
    key_groups = sorted(group_id for (group_id,) in key_groups_df.collect())
    if len(key_groups) < _NUM_KEY_GROUPS / 2:
        staged = staged.where(col(KEY_GROUP).isin(key_groups) | col(KEY_GROUP).isNull())
    join_key = {"_key": f"struct({', '.join(map(identifier, rules.keys))})"}
    lookup_keys = with_columns(news, join_key).select("_key").distinct()
    matched = join_lookup(
        with_columns(staged, join_key), lookup_keys, ["_key"], "left_semi"
    )
    return matched.drop("_key", KEY_GROUP)


def merge_batch(
    replica: Table,
    staging: Table,
    incoming: DataFrame | Split,
    rules: MergeRules = MergeRules(),
    as_of: datetime.date | None = None,
    *,
    dead_letter_table: Table | None = None,
    batch: BatchId | None = None,
) -> None:
    """Append a batch of changes to staging and merge the affected keys into a replica.

    Each key takes its latest retained change, so an older update never restores a deleted row.
    If all tie-breakers are equal, the incoming change takes precedence over a staged one.
    """
    if replica.version().has(batch):
        return
    append_to_staging(
        staging, incoming, rules, dead_letter_table=dead_letter_table, batch=batch
    )
    new_changes = incoming.good if isinstance(incoming, Split) else incoming
    changes = union_all(
        [
            read_staging_for_keys(staging, new_changes, rules),
            new_changes.withColumn("_is_new", lit(True)),
        ]
    )
    batch_rules = dataclasses.replace(
        rules, tie_breakers=[*rules.tie_breakers, "_is_new"]
    )
    merge_into(replica, changes, batch_rules, as_of, news=new_changes, batch=batch)


def backfill(
    replica: Table,
    staging: DataFrame,
    start_date: datetime.date,
    end_date: datetime.date | None = None,
    rules: MergeRules = MergeRules(),
    *,
    initial: DataFrame | None = None,
) -> None:
    """Replay daily merges through ``end_date`` or today, each with the changes ingested by then.

    Changes with a NULL ingestion date count as the newest and apply only on the last day. Each day
    is committed with its own batch ID, so a rerun resumes from the first uncommitted day.
    """
    end_date = end_date or utc_today()
    for ordinal in range(start_date.toordinal(), end_date.toordinal() + 1):
        day = datetime.date.fromordinal(ordinal)
        batch = BatchId(f"backfill from {start_date}", ordinal)
        if replica.version().has(batch):
            continue
        ingest_filter = f"coalesce({INGEST_DATE}, DATE'{end_date}') <= DATE'{day}'"
        merge_into(
            replica,
            staging.where(ingest_filter),
            rules,
            day,
            initial=initial,
            batch=batch,
        )


def expire_staging(
    staging: Table, rules: MergeRules = MergeRules(), as_of: datetime.date | None = None
) -> None:
    """Drop partitions older than the retention window from a date-partitioned staging table."""
    cutoff_date = rules.first_retained_day(as_of).isoformat()
    staging.drop_partitions(lambda day: day is not None and day < cutoff_date)


def seed_replica(
    df: DataFrame,
    replica: Table,
    rules: MergeRules,
    dead_letter_table: Table | None = None,
) -> None:
    """Initialise a replica with one row per key, quarantining rows with NULL or duplicate keys.

    Does nothing if the replica already exists.
    """
    if replica.exists():
        return
    error_expr = f"coalesce({missing_value_error(rules.keys)}, if(_repeated, 'Repeated key', NULL))"
    with scratch_folder(df.sparkSession, "seed") as folder:
        validated = dead_letters.quarantine_records(
            flag_duplicate_keys(df, rules.keys, folder), error_expr
        )
        loading.load(
            validated.drop("_repeated"), replica, dead_letters=dead_letter_table
        )
