"""A Hamming-distance self-join of 64-bit fingerprints using the general pigeonhole principle.

Split the bits into m partitions, and assign each a threshold of at least -1 so that they sum to
``distance - m + 1``. Two fingerprints within ``distance`` are then within the threshold in at least
one partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Any such allocation
finds every neighbour, so each fingerprint uses the one with the fewest estimated candidates.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, split

from feedlake.operators.frames import aggregate
from feedlake.operators.skew import join_lookup
from feedlake.sources.workspace import materialize, materialize_counting

FINGERPRINT_BITS = 64
MAX_BUCKET_SIZE = 32
"""Larger buckets skip pairwise comparison and are connected through shared neighbours instead."""
_SEGMENT_BITS = 11
_BUCKET_KEYS = ["part", "signature"]


def find_spanning_edges(
    prints: DataFrame,
    distance: int,
    folder: str,
    *,
    parts: int | None = None,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (``source``, ``target``) connecting all fingerprints within ``distance`` bits.

    ``prints`` is a materialized table of distinct ``fingerprint`` values. Every edge is a true
    match. Every matching pair gets an edge, unless both are in a bucket larger than ``max_bucket``,
    in which case a path connects them. The work per fingerprint therefore stays bounded under skew.
    """
    plan = plan_search(prints, distance, parts)
    schema = "fingerprint BIGINT, part INT, signature BIGINT, indexed BOOLEAN, probes BOOLEAN"
    entries = materialize(
        prints.select("fingerprint").mapInArrow(plan.entries, schema), folder
    )
    bucket_sizes = aggregate(
        entries.where("indexed"), _BUCKET_KEYS, {"size": "count(*)"}
    )
    hot_buckets, counts = materialize_counting(
        bucket_sizes.where(f"size > {max_bucket}"), folder, all="true"
    )
    if not counts["all"]:
        return _probe_and_verify(entries, distance)
    hot_fingerprints = (
        join_lookup(entries, hot_buckets, _BUCKET_KEYS, "left_semi")
        .select("fingerprint")
        .distinct()
    )
    regular_entries = join_lookup(entries, hot_buckets, _BUCKET_KEYS, "left_anti")
    return _probe_and_verify(regular_entries, distance).union(
        _meet_in_the_middle(hot_fingerprints, distance)
    )


def _probe_and_verify(entries: DataFrame, distance: int) -> DataFrame:
    probes = entries.where("probes").selectExpr(*_BUCKET_KEYS, "fingerprint AS source")
    index = entries.where("indexed").selectExpr(*_BUCKET_KEYS, "fingerprint AS target")
    is_match = f"source > target AND bit_count(source ^ target) <= {distance}"
    return probes.join(index, _BUCKET_KEYS).where(is_match).select("source", "target")


def _meet_in_the_middle(prints: DataFrame, distance: int) -> DataFrame:
    """Link each fingerprint to the smallest one near each midpoint within half the distance of it.

    Any matching pair shares such a midpoint, and a fingerprint near that midpoint matches both. The
    fingerprints per midpoint are bounded by the midpoints per fingerprint: 65 at a distance of two.
    """
    masks = ",".join(
        map(
            str,
            bit_flip_masks(FINGERPRINT_BITS, distance - distance // 2).view(np.int64),
        )
    )
    mask = explode(split(lit(masks), ",").cast("array<bigint>")).alias("mask")
    candidate_expr = f"if(bit_count(mask) <= {distance // 2}, fingerprint, NULL)"
    target_expr = (
        f"min({candidate_expr}) OVER (PARTITION BY fingerprint ^ mask) AS target"
    )
    edges = prints.select("fingerprint", mask).selectExpr(
        "fingerprint AS source", target_expr
    )
    return edges.where("source != target")


def bit_flip_masks(width: int, radius: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``radius`` bits set, starting with zero."""
    bit_subsets = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_subsets], np.uint64)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, count) for count in range(radius + 1))


def _project_bits(prints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Extract the given bits from each fingerprint and pack them into the low-order bits."""
    projected = np.zeros_like(prints)
    for position, bit in enumerate(bits):
        projected |= ((prints >> np.uint64(bit)) & np.uint64(1)) << np.uint64(position)
    return projected


def _split_segments(bits: tuple[int, ...]) -> list[tuple[int, ...]]:
    return [
        bits[start : start + _SEGMENT_BITS]
        for start in range(0, len(bits), _SEGMENT_BITS)
    ]


@dataclass(frozen=True)
class SearchPlan:
    """The bit partitioning and the statistics used to choose thresholds.

    Its size depends only on the distance: a few hundred kilobytes at a distance of two.
    """

    distance: int
    count: int
    partitions: list[tuple[int, ...]]
    shares: dict[tuple[int, ...], np.ndarray]
    """Per segment, entry [d, v] is the fraction of fingerprints at distance d from value v."""

    def costs(self, prints: np.ndarray, bits: tuple[int, ...]) -> np.ndarray:
        """Estimate probes plus candidates. Entry [t + 1, i] is for fingerprint i at threshold t."""
        distance_counts = np.zeros((self.distance + 1, len(prints)))
        distance_counts[0] = self.count
        for segment in _split_segments(bits):
            segment_probs = self.shares[segment][:, _project_bits(prints, segment)]
            distance_counts = np.array(
                [
                    (distance_counts[: d + 1] * segment_probs[d::-1]).sum(axis=0)
                    for d in range(len(distance_counts))
                ]
            )
        probes = [
            [float(_hamming_ball_size(len(bits), radius))]
            for radius in range(len(distance_counts))
        ]
        return np.vstack(
            [np.zeros(len(prints)), distance_counts.cumsum(axis=0) + probes]
        )

    def thresholds(self, prints: np.ndarray) -> np.ndarray:
        """Return thresholds indexed by [partition, fingerprint]. A value of -1 skips probing."""
        return (
            allocate_thresholds(
                np.array([self.costs(prints, bits) for bits in self.partitions])
            )
            - 1
        )

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each fingerprint's index bucket and probe buckets for every partition."""
        for batch in batches:
            prints = batch["fingerprint"].to_numpy().view(np.uint64)
            for part, thresholds in enumerate(self.thresholds(prints)):
                bits = self.partitions[part]
                for threshold in np.unique(thresholds):
                    selected = prints[thresholds == threshold]
                    masks = bit_flip_masks(len(bits), max(threshold, 0))
                    signatures = (
                        _project_bits(selected, bits)[:, None] ^ masks
                    ).ravel()
                    yield pa.record_batch(
                        {
                            "fingerprint": np.repeat(selected, len(masks)).view(
                                np.int64
                            ),
                            "part": np.full(len(signatures), part, np.int32),
                            "signature": signatures.view(np.int64),
                            "indexed": np.tile(masks == 0, len(selected)),
                            "probes": np.full(len(signatures), threshold >= 0),
                        }
                    )


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Allocate a threshold budget across partitions at minimum cost, using dynamic programming.

    ``costs[p, u, i]`` is the cost for query i of allocating u units to partition p, and the largest
    u is the budget. Entry [p, i] of the result is the units allocated to partition p for query i.
    """
    budget = costs.shape[1] - 1
    queries = np.arange(costs.shape[2])
    min_costs, choices = costs[0], []
    for partition_costs in costs[1:]:
        options = [
            partition_costs[: units + 1] + min_costs[units::-1]
            for units in range(budget + 1)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(len(queries), budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, queries])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)])


def plan_search(
    prints: DataFrame, distance: int, parts: int | None = None
) -> SearchPlan:
    """Partition the bits and build value histograms, in two aggregations over all fingerprints."""
    if not 0 <= distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits")
    cooccurrence = _sum_counters(
        prints, _count_bit_pairs, (FINGERPRINT_BITS + 1) ** 2
    ).reshape(FINGERPRINT_BITS + 1, -1)
    count = int(cooccurrence[FINGERPRINT_BITS, FINGERPRINT_BITS])
    partitions = partition_bits(
        cooccurrence / max(count, 1), parts or choose_partition_count(count, distance)
    )
    segments = [segment for bits in partitions for segment in _split_segments(bits)]
    values = np.arange(1 << _SEGMENT_BITS, dtype=np.uint64)

    def count_values(batch: np.ndarray) -> np.ndarray:
        projections = (
            _project_bits(batch, segment).view(np.int64) for segment in segments
        )
        return np.concatenate(
            [np.bincount(projected, minlength=len(values)) for projected in projections]
        )

    histograms = _sum_counters(prints, count_values, len(segments) * len(values)) / max(
        count, 1
    )
    distance_probs = {
        segment: np.zeros((distance + 1, len(values))) for segment in segments
    }
    for segment, histogram in zip(
        segments, histograms.reshape(len(segments), -1), strict=True
    ):
        for mask in bit_flip_masks(len(segment), distance):
            distance_probs[segment][int(mask).bit_count()] += histogram[values ^ mask]
    return SearchPlan(distance, count, partitions, distance_probs)


def choose_partition_count(count: int, distance: int) -> int:
    """Return the lowest-cost partition count for ``count`` uniformly distributed fingerprints.

    Fewer, wider partitions need more probes but produce fewer false positives, so a larger corpus
    uses fewer partitions.
    """

    def estimate_cost(parts: int) -> float:
        width = FINGERPRINT_BITS // parts
        allocations = ((distance + 1 + part) // parts for part in range(parts))
        return parts + sum(
            _hamming_ball_size(width, units - 1) for units in allocations
        ) * (1 + count / 2**width)

    return min(range(1, distance + 2), key=estimate_cost)


def partition_bits(cooccurrence: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Build equal-width partitions by greedily grouping the most correlated unassigned bits.

    ``cooccurrence[a, b]`` is the fraction of fingerprints with both bits set. Grouping correlated
    bits confines the skew to a few partitions, which threshold allocation can then avoid.
    """
    mean = np.diag(cooccurrence)[:FINGERPRINT_BITS]
    std = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    correlation = np.abs(
        cooccurrence[:FINGERPRINT_BITS, :FINGERPRINT_BITS] - np.outer(mean, mean)
    ) / np.outer(std, std)
    np.fill_diagonal(correlation, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for part in range(parts):
        bits = []
        scores = correlation[:, unassigned].max(axis=1)
        for _ in range((FINGERPRINT_BITS + part) // parts):
            bits.append(unassigned.pop(int(scores[unassigned].argmax())))
            scores = correlation[:, bits].sum(axis=1)
        partitions.append(tuple(bits))
    return partitions


def _count_bit_pairs(prints: np.ndarray) -> np.ndarray:
    """Count how often each pair of bits is set. A constant 65th bit provides the row count."""
    bits = np.ones((len(prints), FINGERPRINT_BITS + 1))
    bits[:, :FINGERPRINT_BITS] = (
        prints[:, None] >> np.arange(FINGERPRINT_BITS, dtype=np.uint64)
    ) & np.uint64(1)
    return (bits.T @ bits).astype(np.int64).ravel()


def _sum_counters(
    prints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count_fn`` to every batch of fingerprints and sum the fixed-size count arrays."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += count_fn(batch["fingerprint"].to_numpy().view(np.uint64))
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "n": counts[counts != 0]}
        )

    partial_counts = prints.select("fingerprint").mapInArrow(
        count_partition, "cell BIGINT, n BIGINT"
    )
    cell_counts = aggregate(partial_counts, ["cell"], {"n": "sum(n)"}).toArrow()
    totals = np.zeros(size, np.int64)
    totals[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    return totals
