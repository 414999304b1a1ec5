"""Tests for the ML models, using held-out orders, simple baselines and injected patterns."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from feedlake.models import error_groups, feed_anomalies, symbol_groups
from feedlake.operators import orders
from feedlake.queries import errors, inputs, market
from tests.support.build import make_df, lines
from tests.support.compare import (
    collect_dicts,
    stored_rows,
    collect_tuples,
    collect_values,
)

AFTERNOON_MS = 13 * 3_600_000


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_quick_cancel_label_uses_first_add(spark):
    def make_add_line(order_id, millis):
        return f"A,1,{order_id},P,B,100,ACME,1,0,{millis},L,Q"

    def make_delete_line(order_id, millis):
        return f"D,1,{order_id},0,{millis},ACME,P,L,Q,B"

    texts = [
        make_add_line(1, 5),
        make_delete_line(1, 4),
        make_delete_line(1, 1005),
        make_add_line(2, 5),
        make_add_line(2, 9),
        make_delete_line(2, 1006),
    ]
    labelled_df = orders.adds_with_outcome(
        lines(spark, [*texts, make_add_line(3, 5), make_delete_line(4, 5)])
    )
    labels = collect_tuples(labelled_df, "order_reference_number", "quick_cancel")
    assert labels == [(1, True), (2, False), (3, False)]


def test_quick_cancel_model_meets_baseline_auc_on_holdout(spark, large_sample_dir):
    # A session that has observed a metric cannot be serialised, so scoring must not depend on it.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    scored = market.learned_quick_cancel(spark, large_sample_dir).toArrow().to_pandas()
    feed_lines = inputs.read(spark, large_sample_dir, "feed_lines")
    adds = orders.adds_with_outcome(feed_lines).toArrow().to_pandas()
    adds["alike"] = adds.quote_id + (adds.shares == 100).astype(str)
    train = adds[adds.time_ms < AFTERNOON_MS]
    holdout = adds[adds.time_ms >= AFTERNOON_MS]
    cancel_rates = train.groupby("alike").quick_cancel.mean()
    baseline_scores = holdout.alike.map(cancel_rates).fillna(train.quick_cancel.mean())
    assert len(scored) == len(holdout)
    model_auc = area_under_curve(scored.score, scored.quick_cancel)
    assert model_auc >= area_under_curve(baseline_scores, holdout.quick_cancel) - 0.01
    assert scored.score.mean() == pytest.approx(scored.quick_cancel.mean(), abs=0.03)


def test_symbol_clusters_have_lower_inertia_than_single_feature_quartiles(
    spark, large_sample_dir
):
    symbols = (
        market.learned_symbol_groups(spark, large_sample_dir).toArrow().to_pandas()
    )
    symbols = symbols.sort_values(
        ["modifies_per_add", "stock_symbol"], ignore_index=True
    )
    features = symbols[list(symbol_groups.FEATURE_COLUMNS)]
    scaled = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(cluster_ids):
        return (
            ((scaled - scaled.groupby(cluster_ids).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert compute_inertia(symbols.group_id) < compute_inertia(
        4 * symbols.index // len(symbols)
    )
    centroids = scaled.groupby(symbols.group_id).mean()
    distances = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (centroids.index[distances.argmin(axis=1)] == symbols.group_id).all()


def test_symbols_with_identical_features_share_one_cluster(spark):
    schema = ", ".join(f"{name} DOUBLE" for name in symbol_groups.FEATURE_COLUMNS)
    clustered_df = symbol_groups.cluster_symbols(
        make_df(spark, schema, [(0.1, 0.7, 0.3)] * 7)
    )
    assert collect_values(clustered_df, "group_id") == [0] * 7


def flagged_minutes(spark, injected_anomalies, minutes):
    """Return anomalies for 12 synthetic symbols averaging 60 lines per minute, all tripled at minute 620."""
    rng, texts = random.Random(3), []
    for symbol in (f"S{i}" for i in range(12)):
        for minute in minutes:
            baseline_count = round(rng.gauss(60, 7)) * (3 if minute == 620 else 1)
            count, add_ratio = injected_anomalies.get(
                (symbol, minute), (baseline_count, 0.5)
            )
            add_line = f"A,1,1,P,B,1,{symbol},1,{minute * 60},0,L,Q"
            delete_line = f"D,1,1,{minute * 60},0,{symbol},P,L,Q,B"
            texts += rng.choices(
                [add_line, delete_line], [add_ratio, 1 - add_ratio], k=count
            )
    return feed_anomalies.score_minutes(lines(spark, texts)).where(
        "anomaly IS NOT NULL"
    )


def test_flags_long_incidents_but_not_adjacent_normal_minutes(spark):
    incidents = enumerate(itertools.product([26, 30, 60], [0, 600]))
    injected_anomalies = {
        (f"S{i}", minute): (count, 0.5)
        for i, (duration, count) in incidents
        for minute in range(630 + 30 * i, 630 + 30 * i + duration)
    }
    flagged_df = flagged_minutes(spark, injected_anomalies, range(600, 860))
    expected = [
        (*key, "burst" if count else "lull")
        for key, (count, _) in injected_anomalies.items()
    ]
    assert (
        collect_tuples(flagged_df, "stock_symbol", "minute_of_day", "anomaly")
        == expected
    )


def test_flags_injected_anomalies_but_not_market_wide_spike(spark):
    injected_anomalies = {
        ("S0", 605): (240, 0.5),
        ("S1", 610): (0, 0.5),
        ("S2", 615): (60, 0.0),
    }
    flagged_df = flagged_minutes(spark, injected_anomalies, range(600, 630))
    assert collect_tuples(flagged_df, "stock_symbol", "minute_of_day", "anomaly") == [
        ("S0", 605, "burst"),
        ("S1", 610, "lull"),
        ("S2", 615, "mix"),
    ]


def test_groups_failures_by_message_template(spark):
    # The messages and stack trace are synthetic.
    names = "orders fees trades people desks loans cards notes".split()
    messages = [f"Table is locked: {name}" for name in names] * 3
    messages += [
        f"Timeout after {n} ms calling '{name} service'" for n, name in enumerate(names)
    ]
    messages += ["Write quota used up", "Write access denied", None] * 5
    rows = [(message, None) for message in messages]
    rows.append((None, "LockError: Table is locked: rates\n\tat step.one(step:3)"))
    failures = make_df(spark, "error_message STRING, stacktrace STRING", rows)
    grouped_df = error_groups.group_failures(failures)
    assert dict(collect_tuples(grouped_df, "template", "group_size")) == {
        "Table is locked: <*>": 25,
        "Timeout after <*> ms calling <*>": 8,
        "Write quota used up": 5,
        "Write access denied": 5,
        "(none)": 5,
    }


def test_same_message_from_different_functions_is_grouped_separately(spark):
    # The stack traces are synthetic.
    make_jvm_trace = (
        "Error: failed\n\tat {}(Step.java:{})\n\tat main.run(Main.java:1)".format
    )
    python_trace = 'Traceback:\n  File "/a/job.py", line 1, in run\n  File "/b/io.py", line 9, in read\n'
    traces = [
        make_jvm_trace("db.read", 3),
        make_jvm_trace("db.read", 4),
        make_jvm_trace("net.send", 3),
        python_trace,
        None,
    ]
    failures = make_df(
        spark, "error_message STRING, stacktrace STRING", [("x", t) for t in traces]
    )
    grouped_df = error_groups.group_failures(failures)
    sizes = dict(collect_tuples(grouped_df, "thrown_at", "group_size"))
    assert sizes == {"db.read": 3, "net.send": 1, "io.py:read": 1}
    assert len(set(collect_values(grouped_df, "group_id"))) == 3


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_models_handle_edge_case_and_empty_inputs(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    assert all(
        0 < p < 1
        for p in collect_values(market.learned_quick_cancel(spark, data_dir), "score")
    )
    assert set(
        collect_values(market.learned_symbol_groups(spark, data_dir), "group_id")
    ) <= {0, 1, 2, 3}
    for row in collect_dicts(market.learned_feed_anomalies(spark, data_dir)):
        assert np.isfinite([row["rate_score"], row["mix_score"]]).all()
    expected_ids = [
        row["envelope_id"] for row in stored_rows(data_dir, "failed_envelopes")
    ]
    grouped_df = errors.learned_error_groups(spark, data_dir)
    assert sorted(collect_values(grouped_df, "envelope_id")) == expected_ids
