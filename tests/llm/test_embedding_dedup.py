import math

import numpy as np
import pytest

from feedlake.llm import embedding_dedup, queries
from tests.llm import support
from tests.support.build import make_df
from tests.support.compare import stored_rows, collect_tuples

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def make_vectors():
    """Return unrelated vectors, a near-threshold cluster, a chain, duplicates and invalid vectors."""
    rng = np.random.default_rng(0)
    unrelated = rng.standard_normal((120, 16))
    axes = np.eye(16)
    cluster = axes[0] + 0.04 * rng.standard_normal((120, 16))
    chain = [
        math.cos(0.15 * n) * axes[1] + math.sin(0.15 * n) * axes[2] for n in range(15)
    ]
    valid_vectors = [*unrelated, *cluster, *chain, *[cluster[0]] * 30, 7 * unrelated[0]]
    unit_vector = axes[3].tolist()
    return [
        *(
            (100 + index, vector.tolist(), 0)
            for index, vector in enumerate(valid_vectors)
        ),
        (1, cluster[0].tolist(), 1),
        *((2, invalid, 0) for invalid in (None, [], [0.0] * 16, [0.0] * 16)),
        *(
            (3, [invalid, *unit_vector[1:]], 0)
            for invalid in (None, None, math.nan, math.inf, math.inf)
        ),
        *((vec_id, unit_vector, None) for vec_id in (4, 5)),
        *((vec_id, unit_vector, 2) for vec_id in (None, 6, 6, 7)),
        *(
            (8 + index, [scale, scale], 2)
            for index, scale in enumerate([1e300, 1e-300])
        ),
    ]


def reference_groups(rows):
    def normalize(vector, label):
        is_valid = label is not None and vector and None not in vector and any(vector)
        if is_valid and all(map(math.isfinite, vector)):
            return (label, len(vector)), np.array(vector) / math.hypot(*vector)

    normalized = [
        (index, *entry)
        for index, (_, *fields) in enumerate(rows)
        if (entry := normalize(*fields))
    ]
    edges = [
        (i, j)
        for i, key_a, a in normalized
        for j, key_b, b in normalized
        if i != j and key_a == key_b and a @ b >= 0.98
    ]
    degrees = np.bincount([i for i, _ in edges], minlength=len(rows)).tolist()
    groups = support.find_connected_components(len(rows), edges)
    group_ids = [
        support.min_id(rows[member][0] for member in group) for group in groups
    ]
    annotated_rows = zip(rows, degrees, group_ids, strict=True)
    return sorted(
        (
            (row[0], degree, group_id, row[0] == group_id)
            for row, degree, group_id in annotated_rows
        ),
        key=repr,
    )


@pytest.mark.parametrize("tile_rows", [16, 512])
def test_degrees_and_groups_match_brute_force(spark, tile_rows):
    vectors_df = support.add_conflicting_columns(
        make_df(spark, VECTOR_SCHEMA, make_vectors())
    )
    result_df = embedding_dedup.find_near_duplicates(
        vectors_df, within="label", recall=1 - 1e-7, tile_rows=tile_rows
    )
    assert collect_tuples(result_df) == reference_groups(make_vectors())


def test_lsh_meets_target_recall_at_similarity_threshold():
    rng = np.random.default_rng(1)
    anchors, orthogonal = np.linalg.qr(rng.standard_normal((4000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    neighbours = 0.98 * anchors + math.sqrt(1 - 0.98**2) * orthogonal
    for num_vectors, recall in ((1000, 0.9), (10**9, 0.9), (10**9, 0.9999)):
        lsh = embedding_dedup.Hyperplanes.for_recall(num_vectors, 0.98, recall)
        left, right = (
            lsh.signatures(vectors, lsh.planes(64)) for vectors in (anchors, neighbours)
        )
        assert (left == right).any(axis=1).mean() >= recall - 0.1 * (1 - recall) - 0.001


def test_query_matches_brute_force(spark, sample_dir):
    rows = [tuple(row.values()) for row in stored_rows(sample_dir, "embeddings")]
    assert collect_tuples(
        queries.embedding_groups(spark, sample_dir)
    ) == reference_groups(rows)


def test_empty_input_returns_no_groups(spark):
    assert embedding_dedup.find_near_duplicates(
        make_df(spark, VECTOR_SCHEMA, [])
    ).isEmpty()
