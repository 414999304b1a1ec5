"""Tests that inspect the reports' executed physical plans for operations that are costly at scale."""

import re

import pytest

from feedlake.operators import cdc, entities
from feedlake.queries import inputs
from feedlake.queries.catalog import QUERIES
from feedlake.queries.cdc import POSITION_RULES
from tests.support.build import DAY, explain_plan, settings

# Number of raw table scans per report. Document the reason for any additional scan.
EXPECTED_SCAN_COUNTS = {
    "feed_code_usage": 2,  # Scans the feed and the code lookup table.
    "feed_load_reconcile": 1,
    "feed_sequence_gaps": 1,
    "feed_activity_rollup": 1,
    "feed_peak_rates": 1,
    "order_lifecycles": 1,
    "book_open_orders": 1,
    "book_depth": 1,
    "book_best_quotes": 1,
    "auction_final_imbalance": 1,
    "auction_price_vs_orders": 2,  # Rescans the imbalances, excluding the orders.
    "symbol_minute_bars": 1,
    "approx_distinct_orders": 1,
    "approx_lifetime_quantiles": 1,
    "approx_hot_keys": 1,
    "approx_replication_lag": 1,
    "cdc_latest": 1,
    "cdc_merge_audit": 2,  # Scans the change log and the replica.
    "cdc_missed_changes": 2,  # Scans the change log and the replica.
    "schema_drift_report": 1,
    "dead_letter_summary": 1,
}


def executed_plan(spark, df):
    """Execute the DataFrame with automatic broadcast joins disabled and return its final plan."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        df.toArrow()
        return explain_plan(df).partition("== Initial Plan ==")[0]


@pytest.mark.parametrize("query", EXPECTED_SCAN_COUNTS)
def test_report_has_expected_scan_count_and_runs_on_jvm(spark, sample_dir, query):
    plan = executed_plan(spark, QUERIES[query](spark, sample_dir))
    assert plan.count("FileScan") == EXPECTED_SCAN_COUNTS[query]
    assert not re.search("Broadcast|Cartesian", plan)
    # The only Python UDF allowed is the fallback for JSON that Spark's parser cannot handle.
    assert set(re.findall(r"Python\W*(\w*)", plan)) <= {"settle_rare_values"}


def test_merge_scans_retained_change_log_once(spark, sample_dir):
    replica = inputs.read(spark, sample_dir, "position_replica")
    staging = inputs.read(spark, sample_dir, "position_staging")
    merged = cdc.merge(replica, staging, POSITION_RULES, DAY)
    assert executed_plan(spark, merged).count("FileScan parquet [change_id") == 1
    assert "PushedFilters: [Or(GreaterThanOrEqual(_ingest_date" in explain_plan(
        merged, "formatted"
    )


def test_namespace_filter_is_pushed_down(spark, sample_dir):
    store_df = entities.normalise_store(inputs.read(spark, sample_dir, "entity_store"))
    assert "EqualTo(namespace_id,retail)" in explain_plan(
        entities.select(store_df, "retail"), "formatted"
    )
