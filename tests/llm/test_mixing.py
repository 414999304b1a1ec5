import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col

from feedlake.llm import mixing, queries
from tests.llm import support
from tests.support.build import make_df
from tests.support.compare import collect_dicts, stored_rows, collect_tuples

DOCUMENT_SCHEMA = "doc_id BIGINT, source STRING, words BIGINT"
WEIGHTS = {"hot": 1, "tiny": 5, "Ä": 2, "a": 1, None: 2, "blank": 3, "absent": 9}
BUDGETS = (0.0, 0.25, 1.0, 9.0)


def reference_targets(sizes, weights, budget):
    """Allocate the budget by weight, cap each source at 3x its size and redistribute the excess."""
    targets, remaining_budget = dict.fromkeys(sizes, 0.0), budget * sum(sizes.values())
    uncapped = {source for source in sizes if weights.get(source)}
    while uncapped:
        budget_per_weight = remaining_budget / sum(
            weights[source] for source in uncapped
        )
        targets |= {
            source: min(budget_per_weight * weights[source], 3 * sizes[source])
            for source in uncapped
        }
        capped = {
            source
            for source in uncapped
            if budget_per_weight * weights[source] > 3 * sizes[source]
        }
        uncapped = uncapped - capped if capped else set()
        remaining_budget -= sum(targets[source] for source in capped)
    return targets


def assert_on_target(rows, weights, budget):
    """Check (source, size, source size, target, sampled size) rows against the reference targets."""
    rows_by_source = defaultdict(list)
    for source, *metrics in rows:
        rows_by_source[source].append(metrics)
    sizes = {
        source: sum(size for size, *_ in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes, weights, budget).items():
        doc_sizes, source_sizes, targets, sampled_sizes = zip(
            *rows_by_source[source], strict=True
        )
        assert set(source_sizes) == {sizes[source]}
        assert list(set(targets)) == pytest.approx([target])
        assert abs(sum(sampled_sizes) - target) <= max(doc_sizes) / 2 + 1e-6
        assert all(
            0 <= sampled_size <= 3 * size
            for sampled_size, size in zip(sampled_sizes, doc_sizes, strict=True)
        )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    doc_counts = {
        "hot": 20_000,
        "tiny": 3,
        "Ä": 900,
        "a": 15_000,
        None: 9000,
        "unlisted": 50,
    }
    sources = Counter(doc_counts).elements()
    rows = [
        (doc_id, source, rng.randrange(200)) for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (-1, "blank", 0),
        (-2, "blank", None),
        (None, "a", 5),
        (-3, "a", 5),
        (-3, "a", 5),
    ]
    return support.add_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows + edge_cases)
    )


@pytest.fixture(scope="module")
def plan(docs):
    return mixing.plan_mix(
        mixing.compute_doc_sizes(docs, col("words")), WEIGHTS, budgets=BUDGETS
    )


@pytest.mark.parametrize("budget", BUDGETS)
def test_each_source_is_within_half_a_document_of_target(docs, plan, budget):
    copy_counts_df = mixing.with_copy_counts(docs.fillna(0, ["words"]), plan, budget)
    rows = collect_tuples(
        copy_counts_df, "source", "words", "source_size", "target", "words * copies"
    )
    assert_on_target(rows, WEIGHTS, budget)


def test_mixes_are_nested_preserve_columns_and_ignore_partitioning(docs, plan):
    small_mix, large_mix = (
        collect_dicts(mixing.apply_mix(docs, plan, budget)) for budget in (0.25, 1.0)
    )
    copy_counts = [
        Counter(row["doc_id"] for row in rows) for rows in (small_mix, large_mix)
    ]
    assert copy_counts[0] < copy_counts[1] and list(small_mix[0]) == docs.columns
    support.assert_conflicting_columns_preserved(small_mix)
    repartitioned_plan = mixing.plan_mix(
        mixing.compute_doc_sizes(docs.repartition(5), col("words")), WEIGHTS
    )
    assert collect_tuples(repartitioned_plan) == collect_tuples(
        plan.where("budget = 1")
    )


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "src10", "src2", "é", "￿", "😀", None]
    sizes_df = make_df(
        spark, "source STRING", [(source,) for source in sources[::-1] * 2]
    )
    expected = dict(zip(sources, cycle([5.0, 2.0, 1.0])))
    assert (
        dict(collect_tuples(mixing.assign_round_robin_weights(sizes_df, (5, 2, 1))))
        == expected
    )


def test_word_count_handles_edge_case_texts(spark):
    word_counts_df = support.make_documents_df(
        spark, support.make_edge_case_documents()
    ).withColumn("n", mixing.word_count())
    assert all(
        n == len(support.split_words(text))
        for text, n in collect_tuples(word_counts_df, "text", "n")
    )


def test_empty_input_returns_empty_mix(spark):
    docs_df = make_df(spark, DOCUMENT_SCHEMA, [])
    sizes_df = mixing.compute_doc_sizes(docs_df, col("words"))
    assert mixing.apply_mix(
        docs_df,
        mixing.plan_mix(sizes_df, mixing.assign_round_robin_weights(sizes_df, [1])),
    ).isEmpty()


def test_query_meets_source_targets(spark, sample_dir):
    docs_by_id = {row["doc_id"]: row for row in stored_rows(sample_dir, "documents")}
    rows = collect_tuples(queries.source_mix(spark, sample_dir))
    doc_sizes = {
        doc_id: len(support.split_words(doc["text"]))
        for doc_id, doc in docs_by_id.items()
    }
    assert sorted(row[:2] for row in rows) == sorted(doc_sizes.items())
    weights = dict(
        zip(sorted({doc["source"] for doc in docs_by_id.values()}), cycle([5, 2, 1]))
    )
    assert_on_target(
        [(docs_by_id[doc_id]["source"], *metrics) for doc_id, *metrics in rows],
        weights,
        1,
    )
