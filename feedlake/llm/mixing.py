"""Mix sources to target weights using hash-threshold sampling, without sorting the documents.

Documents are sampled deterministically by the hash of their id. If a source's target is 2.4 times
its size, every document is included twice, and a third time if its hash is below the threshold that
covers 0.4 of the source's size. The threshold is found from histograms of size by hash bucket,
refining only the boundary bucket. Increasing the budget only raises thresholds, so the mix for a
smaller budget is a subset of the mix for a larger one.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from feedlake.llm.batches import as_list, map_texts, counts_to_offsets
from feedlake.llm.columns import (
    quoted_col,
    unused_column_name,
    with_struct_fields,
    with_lookup,
)
from feedlake.operators.frames import aggregate, with_columns
from feedlake.operators.skew import join_lookup
from feedlake.sources.workspace import materialize, materialize_counting, scratch_folder

MAX_REPEATS = 3
HASH_BITS = 60
BUCKET_BITS = 12
_CUTOFF_COLUMNS = ("key", "budget", "source_size", "target", "passes")


def word_count(text: str = "text") -> Column:
    """Count the words in a text column, splitting on ASCII whitespace. NULL counts as zero."""
    return map_texts(
        _count_words, coalesce(quoted_col(text).cast("binary"), lit(b"")), "BIGINT"
    )


def _count_words(texts: pa.Array) -> pa.Array:
    encoded_texts = as_list(texts)
    buffer = np.frombuffer(b" ".join([b"", *encoded_texts]), np.uint8)
    is_whitespace = (buffer == 0x20) | ((buffer >= 0x09) & (buffer <= 0x0D))
    word_starts = np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:])
    return pa.array(
        np.diff(
            np.searchsorted(
                word_starts,
                counts_to_offsets([len(text) + 1 for text in encoded_texts]),
            )
        )
    )


def compute_doc_sizes(
    docs: DataFrame, size: Column, *, doc_id: str = "doc_id", source: str = "source"
) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size`` so that planning does not rescan the text.

    NULL and negative sizes are treated as zero.
    """
    doc_sizes = docs.select(quoted_col(doc_id), quoted_col(source), size).toDF(
        "doc_id", "source", "size"
    )
    return materialize(with_columns(doc_sizes, {"size": "greatest(bigint(size), 0L)"}))


def assign_round_robin_weights(
    doc_sizes: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign ``weights`` to sources round-robin, in code point order with NULL last."""
    sort_order = col("source").asc_nulls_last()
    sources = materialize(
        doc_sizes.select("source")
        .distinct()
        .repartitionByRange(sort_order)
        .selectExpr("source", "spark_partition_id() AS part")
    )
    partition_offsets = aggregate(sources, ["part"], {"n": "count(*)"}).selectExpr(
        "part", "sum(n) OVER (ORDER BY part) - n AS earlier"
    )
    rank = expr(
        "earlier + row_number() OVER (PARTITION BY part ORDER BY source NULLS LAST) - 1"
    )
    weight = lit([float(weight) for weight in weights])[
        (rank % len(weights)).cast("INT")
    ]
    return sources.join(partition_offsets, "part").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    *,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Compute per-source sampling cutoffs for each budget, given as a fraction of the corpus size.

    ``doc_sizes`` comes from :func:`compute_doc_sizes`, and ``weights`` has a ``weight`` per
    ``source``. The budget is allocated in proportion to weight. Each source is capped at
    ``max_repeats`` times its size, and any excess is redistributed to the others. NULL is treated
    as a regular source, and sources without a positive weight contribute nothing. Each source's
    sampled size is within half a document of its target, where documents with the same id, or a
    NULL id, count as one document.

    Returns one row per source and ``budget``, with ``source_size``, ``target``, the number of full
    ``passes`` and the hash ``threshold`` of the final partial pass. Empty input returns no rows.
    """
    if not budgets or min(budgets) < 0 or max_repeats < 1:
        raise ValueError("A mix needs budgets of zero or more, and at least one repeat")
    spark = doc_sizes.sparkSession
    if isinstance(weights, Mapping):
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weights = spark.createDataFrame(weight_rows, "source STRING, weight DOUBLE")
    sizes_and_weights = doc_sizes.select("source", "size").unionByName(
        weights.select("source", "weight"), True
    )
    agg_exprs = {
        "source_size": "sum(size)",
        "weight": "greatest(double(max(weight)), 0D)",
    }
    with scratch_folder(spark, "mix") as folder:
        sources = aggregate(sizes_and_weights, ["source"], agg_exprs).where(
            "source_size IS NOT NULL"
        )
        sources = materialize(sources.withColumn("key", _source_key("source")), folder)
        targets = (
            _compute_targets(sources, float(budget), max_repeats)
            for budget in set(budgets)
        )
        return materialize(
            _find_thresholds(doc_sizes, reduce(DataFrame.union, targets), folder)
        )


def _source_key(source: str) -> Column:
    return struct(quoted_col(source).alias("source"))


def _sampling_hash(doc_id: str) -> Column:
    """Hash the document id for sampling, salted to be independent of other hash-based samples."""
    return shiftrightunsigned(xxhash64(lit("mix"), quoted_col(doc_id)), 64 - HASH_BITS)


def _compute_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Compute target sizes, raising the size per unit weight until uncapped sources fill the budget."""
    cap_expr = f"{max_repeats}D * source_size"
    scale = 0.0
    while True:
        is_capped = f"{cap_expr} <= {scale!r}D * weight"
        remaining_budget = (
            f"{budget!r}D * sum(source_size) - sum(if({is_capped}, {cap_expr}, 0D))"
        )
        scale_expr = f"try_divide({remaining_budget}, sum(if({is_capped}, 0D, weight)))"
        (next_scale,) = sources.selectExpr(scale_expr).first()
        if (
            next_scale is None
            or next_scale <= scale
            or math.isclose(next_scale, scale, rel_tol=1e-13)
        ):
            break
        scale = next_scale
    targets = sources.selectExpr(
        "*", f"least({cap_expr}, {scale!r}D * weight) AS target"
    )
    passes_expr = "int(coalesce(floor(try_divide(target, source_size)), 0))"
    return with_columns(
        targets, {"budget": f"{budget!r}D", "passes": passes_expr}
    ).select(*_CUTOFF_COLUMNS)


def _find_thresholds(
    doc_sizes: DataFrame, targets: DataFrame, folder: str
) -> DataFrame:
    """Find each cutoff's hash threshold, resolving ``BUCKET_BITS`` bits per iteration.

    An unresolved cutoff tracks the hash ``prefix`` of its boundary bucket and the size still needed
    from that bucket (``wants``). A cutoff is resolved once its ``threshold`` is not NULL.
    """
    docs = doc_sizes.select(
        _source_key("source").alias("key"),
        _sampling_hash("doc_id").alias("hash"),
        "size",
    )
    remainder_expr = "target - passes * source_size"
    cutoffs = targets.selectExpr(
        "*",
        "0L AS prefix",
        f"{remainder_expr} AS wants",
        f"if({remainder_expr} > 0, NULL, 0L) AS threshold",
    )
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        refined = _refine_cutoffs(
            docs.where("size > 0"), cutoffs.where("threshold IS NULL"), shift
        )
        cutoffs = cutoffs.where("threshold IS NOT NULL").unionByName(refined)
        cutoffs, counts = materialize_counting(
            cutoffs, folder, open="threshold IS NULL"
        )
        if not counts["open"]:
            break
    return cutoffs.select("key.source", *_CUTOFF_COLUMNS[1:], "threshold")


def _refine_cutoffs(docs: DataFrame, cutoffs: DataFrame, shift: int) -> DataFrame:
    """Split each cutoff's boundary bucket and select the sub-bucket that contains the cutoff."""
    bucketed_docs = docs.selectExpr(
        "*",
        f"shiftright(hash, {shift + BUCKET_BITS}) AS prefix",
        f"shiftright(hash, {shift}) AS bucket",
    )
    if shift + BUCKET_BITS < HASH_BITS:
        bucketed_docs = join_lookup(
            bucketed_docs,
            cutoffs.select("key", "prefix"),
            ["key", "prefix"],
            "left_semi",
        )
    agg_exprs = {"size": "sum(size)", "low": "min(hash)", "high": "max(hash)"}
    histogram = aggregate(
        bucketed_docs, ["key", "prefix", "bucket"], agg_exprs
    ).selectExpr(
        "*",
        "sum(size) OVER (PARTITION BY key, prefix ORDER BY bucket) - size AS before",
    )
    boundary_buckets = cutoffs.join(histogram, ["key", "prefix"]).where(
        "before < wants AND wants <= before + size"
    )
    return boundary_buckets.selectExpr(
        *_CUTOFF_COLUMNS,
        "bucket AS prefix",
        "wants - before AS wants",
        "if(low = high, low + if(2 * (wants - before) >= size, 1, 0), NULL) AS threshold",
    )


def with_copy_counts(
    docs: DataFrame,
    plan: DataFrame,
    budget: float = 1.0,
    *,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the number of times a document is in the mix.

    Sources missing from the plan get zero copies and NULL for ``source_size`` and ``target``.
    """
    temp_col = unused_column_name(docs)
    cutoffs = plan.where(col("budget") == budget).select(
        _source_key("source").alias("key"), struct("*").alias(temp_col)
    )
    cutoff = col(temp_col)
    copies = cutoff["passes"] + (_sampling_hash(doc_id) < cutoff["threshold"]).cast(
        "INT"
    )
    new_fields = struct(
        cutoff["source_size"].alias("source_size"),
        cutoff["target"].alias("target"),
        coalesce(copies, lit(0)).alias("copies"),
    )
    return with_struct_fields(
        with_lookup(docs, _source_key(source), cutoffs), new_fields
    ).drop(temp_col)


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    budget: float = 1.0,
    *,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Repeat or drop each row according to its planned copy count, leaving columns unchanged."""
    packed_docs = docs.select(quoted_col(doc_id), quoted_col(source), struct("*"))
    docs_with_copies = with_copy_counts(
        packed_docs.toDF("doc_id", "source", "row"), plan, budget
    )
    return docs_with_copies.selectExpr(
        "row", "explode(array_repeat(0, copies))"
    ).select("row.*")
