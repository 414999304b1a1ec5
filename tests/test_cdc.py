"""Tests for merging a CDC log into a replica, on DataFrames and persisted tables."""

import dataclasses
import datetime

import pytest
from pyspark.errors import PySparkException

from feedlake.operators import cdc, cdc_reports
from feedlake.operators.cdc import INGEST_DATE, MergeRules
from feedlake.plans import loading
from feedlake.plans.cdc import (
    backfill,
    expire_staging,
    merge_batch,
    merge_into,
    seed_replica,
    read_staging_for_keys,
)
from feedlake.sources.layout import BucketSpec
from feedlake.sources.table import Table
from tests.support.build import DAY, make_timestamp, make_df, explain_plan
from tests.support.compare import collect_tuples, collect_values

ROW_SCHEMA = "ID BIGINT, val STRING, _metadata_timestamp TIMESTAMP_LTZ, _metadata_deleted BOOLEAN"
STORED_AT = 10


def change(value, seconds, deleted=False, age=0):
    ingest_date = None if age is None else DAY - datetime.timedelta(days=age)
    return (
        value,
        None if seconds is None else make_timestamp(seconds),
        deleted,
        ingest_date,
    )


# Each case is (key exists in the replica, staged changes, expected value after the merge).
CASES = {
    "the newest wins": (True, [change("b", 20), change("c", 30)], "c"),
    "delete": (True, [change("b", 20, True)], None),
    "a stale change is ignored": (True, [change("b", 5, True)], "stored"),
    "an equal time applies": (True, [change("b", STORED_AT)], "b"),
    "an update beats a delete in a tie": (
        True,
        [change("b", 20, True), change("c", 20)],
        "c",
    ),
    "insert": (False, [change("b", 20)], "b"),
    "delete of a missing key": (False, [change("b", 20, True)], None),
    "no flag does not insert": (False, [change("b", 20, None)], None),
    "no flag does update": (True, [change("b", 20, None)], "b"),
    "no time does not update": (True, [change("b", None)], "stored"),
    "outside retention": (True, [change("b", 20, age=4)], "stored"),
    "on the last retained day": (True, [change("b", 20, age=3)], "b"),
    "not ingested yet": (True, [change("b", 20, age=None)], "b"),
    "an expired change hides nothing": (
        True,
        [change("b", 30, age=4), change("c", 20)],
        "c",
    ),
    "untouched": (True, [], "stored"),
}
EXPECTED = {key: value for key, (*_, value) in enumerate(CASES.values()) if value}


@pytest.fixture
def rows(spark):
    existing_keys = [
        key for key, (in_replica, *_) in enumerate(CASES.values()) if in_replica
    ]
    return make_df(
        spark,
        ROW_SCHEMA,
        [(key, "stored", make_timestamp(STORED_AT), False) for key in existing_keys],
    )


@pytest.fixture
def staging(spark):
    changes = [
        (key, *record) for key, case in enumerate(CASES.values()) for record in case[1]
    ]
    return make_df(spark, f"{ROW_SCHEMA}, {INGEST_DATE} DATE", changes)


@pytest.fixture
def replica(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "replica"))
    table.replace(rows)
    return table


def collect_values_by_id(df):
    return dict(collect_tuples(df, "ID", "val"))


def inject_read_failure(staging_df, ingest_date):
    """Return the change log with ``val`` set to raise when read for rows from ``ingest_date``."""
    failing_expr = (
        f"if({INGEST_DATE} = DATE'{ingest_date}', raise_error('stopped'), val) AS val"
    )
    return staging_df.repartition(1).selectExpr("* EXCEPT (val)", failing_expr)


def test_merge_applies_latest_retained_change_per_key(rows, staging):
    merged_df = cdc.merge(rows, staging, as_of=DAY)
    assert collect_values_by_id(merged_df) == EXPECTED
    assert collect_tuples(cdc.merge(merged_df, staging, as_of=DAY)) == collect_tuples(
        merged_df
    )


def test_merge_rejects_column_missing_from_replica(rows, staging):
    with pytest.raises(ValueError, match="no column price"):
        cdc.merge(rows, staging, MergeRules(fields=["ID", "price"]), DAY)


def test_failed_merge_leaves_replica_unchanged(replica, rows, staging):
    with pytest.raises(PySparkException, match="stopped"):
        merge_into(replica, inject_read_failure(staging, DAY), as_of=DAY)
    assert collect_values_by_id(replica.read()) == collect_values_by_id(rows)
    merge_into(replica, staging, as_of=DAY)
    assert collect_values_by_id(replica.read()) == EXPECTED


def test_merge_rewrites_only_changed_partitions(spark, tmp_path, rows, staging):
    # The unchanged key has its own partition, and the first key has a null partition value.
    select_exprs = ("*", "if(ID = 0, NULL, ID DIV 7) AS id_range")
    table = Table(spark, str(tmp_path / "ranges"), partition_by="id_range")
    table.replace(rows.selectExpr(*select_exprs))
    files_before = set(table.read().inputFiles())
    rules = MergeRules(keys=["id_range", "ID"])
    merge_into(table, staging.selectExpr(*select_exprs), rules, DAY)
    expected_df = cdc.merge(
        rows.selectExpr(*select_exprs), staging.selectExpr(*select_exprs), rules, DAY
    )
    assert collect_tuples(table.read()) == collect_tuples(expected_df)
    unchanged_files = files_before & set(table.read().inputFiles())
    assert unchanged_files and unchanged_files == {
        path for path in files_before if "id_range=2" in path
    }


def test_single_key_batch_rewrites_one_bucket_and_prunes_staging(
    spark, tmp_path, rows, staging
):
    table = Table(spark, str(tmp_path / "buckets"), buckets=BucketSpec(["ID"], 4))
    staging_table = Table(spark, str(tmp_path / "log"), partition_by=INGEST_DATE)
    table.replace(rows)
    merge_batch(table, staging_table, staging, as_of=DAY)
    files_before = set(table.read().inputFiles())
    deleted_key = list(CASES).index("delete")
    late_df = make_df(
        spark, f"{ROW_SCHEMA}, {INGEST_DATE} DATE", [(deleted_key, *change("late", 15))]
    )
    merge_batch(Table(spark, table.path), staging_table, late_df, as_of=DAY)
    assert (
        collect_values_by_id(table.read()) == EXPECTED
        and table.read().columns == rows.columns
    )
    replaced_files = files_before - set(table.read().inputFiles())
    assert (
        replaced_files
        == {path for path in files_before if f"_bucket={deleted_key}/" in path}
        < files_before
    )
    plan = explain_plan(
        read_staging_for_keys(staging_table, late_df, MergeRules()), "formatted"
    )
    assert f"EqualTo(_key_group,{deleted_key})" in plan


def test_snapshot_diff_detects_values_swapped_between_rows_with_same_key(spark):
    before_df, after_df = (
        make_df(
            spark,
            "id INT, n INT, status STRING",
            [(1, 10, first_status), (1, 20, second_status), (2, 5, "")],
        )
        for first_status, second_status in (("open", "closed"), ("closed", "open"))
    )
    assert collect_tuples(cdc_reports.diff_snapshots(before_df, after_df, ["id"])) == [
        (1, 2, 2, "", "updated")
    ]


def test_backfill_resumes_from_first_incomplete_day(replica, staging):
    start_date = DAY - datetime.timedelta(days=2)
    with pytest.raises(PySparkException, match="stopped"):
        backfill(replica, inject_read_failure(staging, DAY), start_date, DAY)
    assert replica.version().number == 1 + 2
    backfill(replica, staging, start_date, DAY)
    assert replica.version().number == 1 + 3
    backfilled_cases = ("outside retention", "an expired change hides nothing")
    backfilled_values = {list(CASES).index(name): "b" for name in backfilled_cases}
    assert collect_values_by_id(replica.read()) == EXPECTED | backfilled_values


def test_expiry_drops_only_changes_outside_retention(spark, tmp_path, rows, staging):
    staging_table = Table(spark, str(tmp_path / "log"), partition_by=INGEST_DATE)
    staging_table.append(staging)
    retained_df = cdc.filter_retained(staging_table.read(), MergeRules(), DAY)
    assert f"PartitionFilters: [(({INGEST_DATE}" in explain_plan(
        retained_df, "formatted"
    )
    expire_staging(staging_table, as_of=DAY)
    expire_staging(staging_table, as_of=DAY)
    assert staging_table.version().number == 2
    assert collect_tuples(staging_table.read()) == collect_tuples(retained_df)
    assert (
        collect_values_by_id(cdc.merge(rows, staging_table.read(), as_of=DAY))
        == EXPECTED
    )


def test_merge_supports_arbitrary_column_names(rows, staging):
    column_mapping = {"ID": "the key", "val": "change", "_metadata_timestamp": "a.time"}
    rules = dataclasses.replace(MergeRules(), keys=["the key"], time_column="a.time")
    renamed_dfs = (df.withColumnsRenamed(column_mapping) for df in (rows, staging))
    assert (
        dict(collect_tuples(cdc.merge(*renamed_dfs, rules, DAY), "`the key`", "change"))
        == EXPECTED
    )


def test_seeding_quarantines_null_and_duplicate_keys(spark, tmp_path):
    table = Table(spark, str(tmp_path / "seeded"))
    seed_df = make_df(
        spark,
        ROW_SCHEMA,
        [(key, "a", make_timestamp(), False) for key in (1, 2, 2, None)],
    )
    seed_replica(seed_df, table, MergeRules())
    assert collect_values(table.read(), "ID") == [1]
    errors = collect_values(loading.dead_letter_table(table).read(), "errorMessage")
    assert errors == ["Missing value: ID", "Repeated key", "Repeated key"]
