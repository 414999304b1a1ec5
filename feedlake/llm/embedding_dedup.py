"""Deduplicate embeddings with random-hyperplane LSH, cosine similarity and connected components.

Exact duplicates are collapsed first. The remaining vectors are hashed to one bucket per hash table,
and only those that share a bucket are shuffled for exact comparison. Large buckets are split into
tiles that are compared pairwise. Tasks return neighbour counts and a spanning forest instead of
the pairs themselves. Each pair is counted exactly once, in the first table where it collides.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit

from feedlake.llm.batches import counts_to_offsets
from feedlake.llm.columns import quoted_col
from feedlake.llm.components import connected_components, find_local_roots
from feedlake.operators.frames import aggregate
from feedlake.operators.skew import join_lookup
from feedlake.sources.workspace import materialize, scratch_folder

TILE_ROWS = 512
_BUCKET_KEYS = ["space", "table", "signature"]
_VALID_VECTOR_FILTER = """vector IS NOT NULL AND group IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> coalesce(abs(x) < double('inf'), false))"""


@dataclass(frozen=True)
class Hyperplanes:
    """LSH tables that each hash a vector to the signs of ``bits`` random projections."""

    tables: int
    bits: int
    seed: int = 0

    @classmethod
    def for_recall(
        cls, num_vectors: int, threshold: float, recall: float
    ) -> "Hyperplanes":
        """Size the tables so that a pair at ``threshold`` collides with probability ``recall``.

        More similar pairs are more likely to collide. Buckets outnumber ``num_vectors`` 16 to 1 so
        that most vectors have no collisions, unless that would drop per-table recall below 5%.
        """
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1)")
        bit_match_prob = min(1 - math.acos(threshold) / math.pi, 1 - 1e-9)
        bits = min(
            num_vectors.bit_length() + 4, int(math.log(0.05, bit_match_prob)), 62
        )
        return cls(math.ceil(math.log(1 - recall, 1 - bit_match_prob**bits)), bits)

    def planes(self, dimension: int) -> np.ndarray:
        shape = (dimension, self.tables * self.bits)
        return np.random.default_rng(self.seed).standard_normal(shape)

    def signatures(self, unit_vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        """Return a matrix whose [i, t] entry is the bucket of vector i in table t."""
        signs = (unit_vectors @ planes > 0).reshape(
            len(unit_vectors), self.tables, self.bits
        )
        packed_bytes = np.zeros((len(unit_vectors), self.tables, 8), np.uint8)
        packed_bytes[:, :, : -(-self.bits // 8)] = np.packbits(
            signs, axis=2, bitorder="little"
        )
        return packed_bytes.view("<i8")[:, :, 0]


def find_near_duplicates(
    vectors_df: DataFrame,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    threshold: float = 0.98,
    recall: float = 0.9999,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return one row per vector with ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors match if their double-precision cosine similarity is at least ``threshold``. There
    are no false positives, and each match is found with probability at least ``recall``.
    ``n_links`` counts a vector's direct matches, ``component_id`` is the minimum id in its
    connected component, and ``kept`` is true for rows with that id.

    Vectors are compared only if they have the same dimension and the same value in the ``within``
    column. A vector matches nothing if it is NULL, zero or empty, contains a NULL or non-finite
    value, or has NULL in ``within``. Rows with duplicate or NULL ids are processed normally, and
    ``component_id`` is NULL only if the component has no other id. Empty input returns no rows.
    Other columns are not read.
    """
    group_col = quoted_col(within) if within else lit(0)
    input_df = vectors_df.select(
        quoted_col(vec_id), group_col, quoted_col(vector)
    ).toDF("vec_id", "group", "vector")
    hash_expr = (
        "struct(xxhash64(group, vector) AS low, xxhash64(1, group, vector) AS high)"
    )
    keyed_df = input_df.selectExpr(
        "*", f"if({_VALID_VECTOR_FILTER}, {hash_expr}, NULL) AS content"
    )
    with scratch_folder(vectors_df.sparkSession, "embeddings") as folder:
        agg_exprs = {"copies": "count(*)", "first_id": "min(vec_id)"}
        distinct_df = aggregate(
            keyed_df.dropna(subset="content"), ["content", "group", "vector"], agg_exprs
        )
        space_expr = "struct(group, size(vector) AS dimension) AS space"
        indexed_df = distinct_df.selectExpr(
            "*", space_expr, "monotonically_increasing_id() AS node"
        )
        nodes_df = materialize(indexed_df.drop("group"), folder)
        (max_group_size,) = (
            nodes_df.groupBy("space").count().agg(F.max("count")).first()
        )
        lsh = Hyperplanes.for_recall(max_group_size or 0, threshold, recall)
        tile_pairs_df = _build_tile_pairs(nodes_df, lsh, tile_rows, folder)
        matches_df = materialize(
            _verify_candidates(tile_pairs_df, lsh, threshold), folder
        )
        components_df = materialize(_assign_components(nodes_df, matches_df, folder))
    # Salt invalid vectors with non-matching join keys so that they do not form a hot key.
    salted_key_expr = "coalesce(content, struct(xxhash64(vec_id) AS low, bigint(NULL) AS high)) AS content"
    labelled_df = join_lookup(
        keyed_df.selectExpr("vec_id", salted_key_expr), components_df, ["content"]
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    return labelled_df.selectExpr("*", "vec_id <=> component_id AS kept")


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension, rescaling first to avoid overflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values / np.sqrt(np.einsum("ij,ij->i", values, values))[:, None]


def _build_tile_pairs(
    nodes_df: DataFrame, lsh: Hyperplanes, tile_rows: int, folder: str
) -> DataFrame:
    """Collect the ``members`` of every tile pair in each shared bucket, including self-pairs."""

    def compute_signatures(vectors: pa.Array) -> pa.Array:
        dimensions = vectors.value_lengths().to_numpy()
        signatures = np.zeros((len(vectors), lsh.tables), np.int64)
        for dimension in np.unique(dimensions):
            planes = lsh.planes(dimension)
            indices = np.flatnonzero(dimensions == dimension)
            for chunk in np.array_split(indices, -(-len(indices) // TILE_ROWS)):
                signatures[chunk] = lsh.signatures(
                    _normalize_vectors(vectors.take(chunk)), planes
                )
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * lsh.tables
        return pa.ListArray.from_arrays(offsets, signatures.ravel())

    signatures_col = arrow_udf(compute_signatures, "ARRAY<BIGINT>")("vector").alias(
        "signatures"
    )
    entries_df = materialize(
        nodes_df.select("node", "space", signatures_col), folder
    ).selectExpr("node", "space", "posexplode(signatures) AS (table, signature)")
    shared_buckets_df = aggregate(entries_df, _BUCKET_KEYS, {"size": "count(*)"}).where(
        "size > 1"
    )
    bucket_expr = f"struct(table, signature, int(ceil(size / {tile_rows})) AS tiles)"
    node_buckets_df = aggregate(
        join_lookup(entries_df, shared_buckets_df, _BUCKET_KEYS, "inner"),
        ["node"],
        {"seats": f"collect_list({bucket_expr})"},
    )
    replicated_df = (
        nodes_df.join(node_buckets_df, "node")
        .selectExpr("node", "space", "copies", "vector", "inline(seats)")
        .selectExpr("*", "int(pmod(xxhash64(node), tiles)) AS tile")
        .selectExpr("*", "explode(sequence(0, tiles - 1)) AS other")
        .selectExpr("*", "least(tile, other) AS low", "greatest(tile, other) AS high")
    )
    pair_keys = [*_BUCKET_KEYS, "low", "high"]
    members_expr = "collect_list(struct(node, copies, tile = low AS left, tile = high AS right, vector))"
    tile_pairs_df = aggregate(
        replicated_df.repartition(*pair_keys), pair_keys, {"members": members_expr}
    )
    return tile_pairs_df.select("table", "members")


def _verify_candidates(
    tile_pairs_df: DataFrame, lsh: Hyperplanes, threshold: float
) -> DataFrame:
    """Return each matched ``node`` per tile pair, its new ``neighbours`` count and local ``root``."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_planes = cache(lsh.planes)
        for batch in batches:
            *scalar_fields, vectors = batch["members"].flatten().flatten()
            nodes, copies, is_left, is_right = (
                field.to_numpy(zero_copy_only=False) for field in scalar_fields
            )
            bounds = pairwise(
                counts_to_offsets(batch["members"].value_lengths().to_numpy()).tolist()
            )
            results = [np.empty((3, 0), np.int64)]
            for table, member_slice in zip(
                batch["table"].to_pylist(), starmap(slice, bounds), strict=True
            ):
                unit_vectors = _normalize_vectors(vectors[member_slice])
                left, right = _find_similar_pairs(
                    unit_vectors,
                    is_left[member_slice],
                    is_right[member_slice],
                    threshold,
                )
                if not len(left):
                    continue
                for prev_signatures in lsh.signatures(
                    unit_vectors, get_planes(unit_vectors.shape[1])
                ).T[:table]:
                    is_new = prev_signatures[left] != prev_signatures[right]
                    left, right = left[is_new], right[is_new]
                neighbour_counts = np.zeros(len(unit_vectors), np.int64)
                np.add.at(
                    neighbour_counts,
                    np.r_[left, right],
                    copies[member_slice][np.r_[right, left]],
                )
                roots = nodes[member_slice][
                    find_local_roots(len(unit_vectors), left, right)
                ]
                results.append(
                    np.array([nodes[member_slice], neighbour_counts, roots])[
                        :, neighbour_counts > 0
                    ]
                )
            yield pa.record_batch(
                list(np.hstack(results)), ["node", "neighbours", "root"]
            )

    return tile_pairs_df.mapInArrow(
        compare_tiles, "node BIGINT, neighbours BIGINT, root BIGINT"
    )


def _find_similar_pairs(
    unit_vectors: np.ndarray,
    is_left: np.ndarray,
    is_right: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching pairs across two tiles, or within a self-paired tile."""
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(is_right)
    is_similar = unit_vectors[left] @ unit_vectors[right].T >= threshold
    rows, columns = np.nonzero(
        np.triu(is_similar, 1)
        if len(left) + len(right) > len(unit_vectors)
        else is_similar
    )
    return left[rows], right[columns]


def _assign_components(
    nodes_df: DataFrame, matches_df: DataFrame, folder: str
) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each matched vector, keyed by ``content``."""
    roots_df = connected_components(
        matches_df.selectExpr("node AS source", "root AS target"), folder
    )
    degrees_df = aggregate(
        matches_df, ["node"], {"neighbours": "sum(neighbours)"}
    ).join(roots_df, "node")
    members_df = materialize(
        nodes_df.join(degrees_df, "node", "left")
        .selectExpr(
            "content",
            "first_id",
            "copies - 1 + coalesce(neighbours, 0) AS n_links",
            "coalesce(root, node) AS root",
        )
        .where("n_links > 0"),
        folder,
    )
    component_ids_df = aggregate(
        members_df, ["root"], {"component_id": "min(first_id)"}
    )
    return join_lookup(members_df, component_ids_df, ["root"]).select(
        "content", "n_links", "component_id"
    )
