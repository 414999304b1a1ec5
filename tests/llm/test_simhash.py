import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from feedlake.llm import pigeonhole, queries, simhash
from feedlake.sources.workspace import materialize
from tests.llm import support
from tests.support.build import make_df
from tests.support.compare import collect_dicts, stored_rows, collect_tuples


def reference_fingerprint(text, width=3):
    words = support.split_words(text, lower=True)
    starts = range(max(len(words) - width + 1, bool(words)))
    shingles = (" ".join(words[start : start + width]).encode() for start in starts)
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    bit_columns = zip(*(f"{shingle_hash:064b}" for shingle_hash in hashes), strict=True)
    return int(
        "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns) or "0", 2
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(enumerate(fingerprints), 2)
    return [(i, j) for (i, a), (j, b) in pairs if (a ^ b).bit_count() <= max_distance]


def reference_groups(rows, width=3, max_distance=2):
    fingerprints = [reference_fingerprint(text, width) for _, text in rows]
    groups = support.find_connected_components(
        len(rows), find_near_duplicate_pairs(fingerprints, max_distance)
    )
    group_ids = (
        support.min_id(rows[member][0] for member in group) for group in groups
    )
    return sorted(
        zip((doc_id for doc_id, _ in rows), fingerprints, group_ids, strict=True),
        key=repr,
    )


def make_corpus():
    base_words = support.generate_text(1, 900).split()
    variants = [
        " ".join([*base_words[:i], "changed", *base_words[i + 1 :]])
        for i in range(0, 900, 15)
    ]
    duplicates = [
        support.generate_text(2, 80).upper().replace("É", "é").replace("Ü", "ü")
    ] * 40
    texts = [
        *variants,
        *duplicates,
        support.generate_text(2, 80),
        *(support.generate_text(n, 50) for n in range(3, 7)),
    ]
    return [*support.make_edge_case_documents(), *enumerate(texts, start=100)]


def make_skewed_fingerprints():
    """Return random fingerprints, their near neighbours, and a cluster varying in only ten bits."""
    rng = random.Random(3)
    uniform = [rng.getrandbits(64) for _ in range(200)]
    neighbours = [
        value ^ sum(1 << b for b in rng.sample(range(64), 1 + value % 4))
        for value in uniform
    ]
    varying_bits = rng.sample(range(64), 10)
    cluster = [
        uniform[0] ^ sum(1 << b for b in varying_bits if rng.random() < 0.5)
        for _ in range(200)
    ]
    return sorted({*uniform, *neighbours, *cluster, 0, 2**64 - 1})


def test_groups_match_brute_force_reference(spark):
    groups_df = simhash.near_duplicates(
        support.make_documents_df(spark, make_corpus(), clashing=True)
    )
    unsigned_rows = [
        (doc_id, fingerprint % 2**64, group)
        for doc_id, fingerprint, group in collect_tuples(groups_df)
    ]
    assert sorted(unsigned_rows, key=repr) == reference_groups(make_corpus())
    assert (
        len({fingerprint for _, fingerprint, group in unsigned_rows if group == 100})
        > 5
    )


def test_query_matches_brute_force_reference(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in stored_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in reference_groups(rows)
    ]
    assert sorted(collect_tuples(queries.simhash_groups(spark, sample_dir))) == sorted(
        expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    docs = support.make_documents_df(spark, make_corpus(), clashing=True)
    deduplicated_df = simhash.drop_near_duplicates(
        docs, shingle_words=5, max_distance=3
    )
    fingerprints = [reference_fingerprint(text, 5) for _, text in make_corpus()]
    groups = set(
        map(
            frozenset,
            support.find_connected_components(
                len(fingerprints), find_near_duplicate_pairs(fingerprints, 3)
            ),
        )
    )
    expected = [
        support.min_id(make_corpus()[member][0] for member in group) for group in groups
    ]
    rows = collect_dicts(deduplicated_df)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row["doc_id"] for row in rows), key=repr) == sorted(
        expected, key=repr
    )
    support.assert_conflicting_columns_preserved(rows)


def test_empty_input_returns_empty_result(spark):
    assert simhash.drop_near_duplicates(support.make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("distance", "parts", "max_bucket"),
    [(2, 3, 1000), (2, 2, 4), (3, 2, 4), (0, None, 4)],
)
def test_spanning_edges_are_valid_and_preserve_components(
    spark, tmp_path, distance, parts, max_bucket
):
    fingerprints = make_skewed_fingerprints()
    signed_values = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = materialize(
        make_df(spark, "fingerprint BIGINT", [(value,) for value in signed_values])
    )
    edges_df = pigeonhole.find_spanning_edges(
        fingerprints_df, distance, str(tmp_path), parts=parts, max_bucket=max_bucket
    )
    edges = {
        tuple(sorted(map(signed_values.index, edge)))
        for edge in collect_tuples(edges_df)
    }
    reference_edges = find_near_duplicate_pairs(fingerprints, distance)
    assert edges <= set(reference_edges)
    assert support.find_connected_components(
        len(fingerprints), edges
    ) == support.find_connected_components(len(fingerprints), reference_edges)
    assert max_bucket < 1000 or edges == set(reference_edges)


def test_threshold_allocation_has_minimum_cost():
    costs = np.random.default_rng(0).random((4, 4, 50)).cumsum(axis=1)
    allocations = pigeonhole.allocate_thresholds(costs)
    splits = [split for split in product(range(4), repeat=4) if sum(split) == 3]
    for query, allocation in enumerate(allocations.T):
        assert tuple(allocation) == min(
            splits, key=lambda split: costs[range(4), split, query].sum()
        )


def test_search_plan_groups_correlated_bits_into_a_skipped_partition(spark):
    correlated_mask = sum(1 << bit for bit in range(0, 63, 3))
    fingerprint_expr = f"(xxhash64(id) & ~{correlated_mask}L) | ({correlated_mask}L * (id % 2)) AS fingerprint"
    fingerprints_df = spark.range(4000).selectExpr(fingerprint_expr)
    plan = pigeonhole.plan_search(fingerprints_df, 2)
    thresholds = plan.thresholds(
        fingerprints_df.toArrow()["fingerprint"].to_numpy().view(np.uint64)
    )
    assert set(plan.partitions[0]) == set(range(0, 63, 3))
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 0).all()


def test_larger_corpus_uses_wider_partitions():
    assert [
        pigeonhole.choose_partition_count(count, 2) for count in (10**5, 10**10)
    ] == [3, 2]
