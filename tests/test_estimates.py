"""Tests that approximate aggregations stay within their documented error bounds."""

import bisect
import math
from collections import Counter, defaultdict

import pytest

from feedlake.operators import activity, cdc_reports, orders
from feedlake.queries import cdc, equivalent_sql, market
from tests.support import plain_json
from tests.support.compare import collect_dicts, run_sql, stored_rows, collect_tuples


def read_valid_messages(data_dir, kinds):
    messages = run_sql(
        f"WITH\n{equivalent_sql('parsed_feed')} SELECT * FROM messages", data_dir
    )
    return [message for message in messages if message["kind"] in kinds]


def assert_rank_within(estimate, values, quantile, tolerance):
    sorted_values = sorted(values)
    lower_rank = bisect.bisect_left(sorted_values, estimate)
    upper_rank = bisect.bisect_right(sorted_values, estimate)
    assert lower_rank < upper_rank
    assert upper_rank >= (quantile - tolerance) * len(sorted_values) and lower_rank <= (
        quantile + tolerance
    ) * len(sorted_values)


def test_distinct_orders(spark, data_dir):
    order_ids = defaultdict(list)
    for message in read_valid_messages(data_dir, "AMD"):
        for hour in (message["time_ms"] // 3_600_000, None):
            order_ids[message["stock_symbol"], hour].append(
                message["order_reference_number"]
            )
    estimates = collect_tuples(market.approx_distinct_orders(spark, data_dir))
    assert len(estimates) == len(order_ids)
    for symbol, hour, line_count, estimate in estimates:
        assert line_count == len(order_ids[symbol, hour])
        assert estimate == pytest.approx(
            len(set(order_ids[symbol, hour])), rel=0.05, abs=2
        )


def test_lifetime_quantiles(spark, data_dir):
    first_seen_by_order = defaultdict(lambda: {"A": math.inf, "D": math.inf})
    lifetimes = defaultdict(list)
    for message in read_valid_messages(data_dir, "AD"):
        first_seen = first_seen_by_order[
            message["stock_symbol"], message["order_reference_number"]
        ]
        first_seen[message["kind"]] = min(
            first_seen[message["kind"]], message["time_ms"]
        )
    for (symbol, _), first_seen in first_seen_by_order.items():
        if first_seen["A"] <= first_seen["D"] < math.inf:
            lifetimes[symbol].append(first_seen["D"] - first_seen["A"])
    estimates = collect_tuples(market.approx_lifetime_quantiles(spark, data_dir))
    assert len(estimates) == len(lifetimes)
    for symbol, order_count, *quantile_estimates in estimates:
        assert order_count == len(lifetimes[symbol])
        for estimate, quantile in zip(
            quantile_estimates, (0.5, 0.9, 0.99), strict=True
        ):
            assert_rank_within(estimate, lifetimes[symbol], quantile, 0.005)


def test_order_estimates_when_cardinality_exceeds_sketch_capacity(spark):
    add_expr = "format_string('A,1,%d,P,B,1,HOT,1,0,0,L,Q', id)"
    delete_expr = "format_string('D,1,%d,0,%d,HOT,P,L,Q,B', id, id)"
    lines_df = spark.range(100_000).selectExpr(
        f"explode(array({add_expr}, {delete_expr})) AS line"
    )
    for estimate in collect_dicts(activity.approx_distinct_orders(lines_df)):
        assert estimate["order_estimate"] == pytest.approx(100_000, rel=0.05)
    duplicated_df = lines_df.union(lines_df).repartition(5)
    single_partition_df, shuffled_df = map(
        activity.approx_distinct_orders, (lines_df.coalesce(1), duplicated_df)
    )
    assert collect_tuples(single_partition_df, "order_estimate") == collect_tuples(
        shuffled_df, "order_estimate"
    )
    ((_, _, *quantile_estimates),) = collect_tuples(
        orders.approx_lifetime_quantiles(lines_df)
    )
    assert quantile_estimates == pytest.approx([50_000, 90_000, 99_000], abs=500)


def assert_hot_keys(actual_rows, exact_counts):
    total = exact_counts.total()
    estimates = {row["id"]: row["change_estimate"] for row in actual_rows}
    assert {
        key for key in exact_counts if exact_counts[key] >= 0.002 * total
    } <= estimates.keys()
    assert all(exact_counts[key] >= 0.001 * total for key in estimates)
    assert all(
        abs(estimates[key] - exact_counts[key]) <= 0.001 * total for key in estimates
    )
    assert all(row["total_changes"] == total for row in actual_rows)


def test_hot_keys(spark, data_dir):
    keys = [
        row["id"]
        for row in stored_rows(data_dir, "position_staging")
        if row["id"] is not None
    ]
    assert_hot_keys(collect_dicts(cdc.approx_hot_keys(spark, data_dir)), Counter(keys))


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 500 < 20 THEN id % 500 WHEN id % 1100 = 99 THEN -1 ELSE id END AS id"
    changes_df = spark.range(400_000).selectExpr(key_expr)
    exact_counts = Counter(changes_df.toArrow()["id"].to_pylist())
    assert_hot_keys(
        collect_dicts(cdc_reports.approx_hot_keys(changes_df, "id")), exact_counts
    )


def test_replication_lag(spark, data_dir):
    lags = defaultdict(dict)
    for message in stored_rows(data_dir, "change_messages"):
        fields = plain_json.parse_string_fields(message["payload"]) or {}
        changed_at = plain_json.convert(fields.get("_metadata_timestamp"), "TIMESTAMP")
        source = (fields.get("_metadata_schema"), fields.get("_metadata_table"))
        if changed_at and all(source):
            lag = plain_json.to_epoch_micros(
                message["publish_time"]
            ) - plain_json.to_epoch_micros(changed_at)
            lags[*source, message["publish_time"].date()][message["message_id"]] = lag
    estimates = collect_tuples(cdc.approx_replication_lag(spark, data_dir))
    assert len(estimates) == len(lags)
    for *group_key, message_count, max_lag, median_lag, p95_lag in estimates:
        exact_lags = lags[tuple(group_key)].values()
        assert (message_count, max_lag) == (len(exact_lags), max(exact_lags))
        assert_rank_within(median_lag, exact_lags, 0.5, 0.01)
        assert_rank_within(p95_lag, exact_lags, 0.95, 0.01)
