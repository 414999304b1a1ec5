"""Near-duplicate detection by Hamming distance between SimHash fingerprints."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from feedlake.llm.batches import as_list, map_texts
from feedlake.llm.columns import quoted_col, unused_column_name, sanitized_text
from feedlake.llm.components import connected_components
from feedlake.llm.pigeonhole import find_spanning_edges
from feedlake.operators.frames import aggregate
from feedlake.operators.skew import join_lookup
from feedlake.sources.workspace import materialize, scratch_folder

_SEED = 42
_VOTE_BATCH_SIZE = 0xFFFF


def fingerprint(text: str = "text", shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a BIGINT.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each shingle of
    ``shingle_words`` words, including repeats, is hashed with XXH64, and a bit is set if it is set
    in more than half of the hashes. A shorter text forms a single shingle. NULL texts and texts
    without words have fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    fingerprint_fn = partial(_compute_fingerprints, width=shingle_words)
    return map_texts(fingerprint_fn, sanitized_text(text).cast("binary"), "BIGINT")


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(as_list(texts)):
        words = text.lower().split()
        shifted = (
            islice(words, start, None) for start in range(min(width, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        votes = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
            hash_bytes = hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8)
            votes += (
                np.unpackbits(hash_bytes, bitorder="little")
                .reshape(-1, 64)
                .sum(0, np.uint16)
            )
        majority_bits[row] = 2 * votes > len(hashes)
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def near_duplicates(
    docs_df: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is labelled with its minimum id. No link is missed: identical fingerprints are deduplicated
    first, and the search over the rest is exact. Texts without words share fingerprint zero and
    therefore one component. Rows with duplicate or NULL ids are treated as regular documents;
    ``component_id`` is NULL only if all ids in the component are NULL. Empty input returns no rows,
    and other columns are not read.
    """
    id_col = quoted_col(doc_id).alias("doc_id")
    fingerprints_df = materialize(
        docs_df.select(id_col, fingerprint(text, shingle_words).alias("fingerprint"))
    )
    components_df = _find_duplicate_components(fingerprints_df, max_distance)
    return join_lookup(fingerprints_df, components_df, ["fingerprint"]).selectExpr(
        "doc_id", "fingerprint", "coalesce(component_id, doc_id) AS component_id"
    )


def _find_duplicate_components(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Map each ``fingerprint`` in a multi-document component to its ``component_id``."""
    with scratch_folder(fingerprints_df.sparkSession, "simhash") as folder:
        agg_exprs = {"first_id": "min(doc_id)", "copies": "count(*)"}
        distinct_df = materialize(
            aggregate(fingerprints_df, ["fingerprint"], agg_exprs), folder
        )
        roots_df = connected_components(
            find_spanning_edges(distinct_df, max_distance, folder), folder
        )
        members_df = materialize(
            distinct_df.join(
                roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
            )
            .where("root IS NOT NULL OR copies > 1")
            .selectExpr(
                "fingerprint", "first_id", "coalesce(root, fingerprint) AS root"
            ),
            folder,
        )
        component_ids_df = aggregate(
            members_df, ["root"], {"component_id": "min(first_id)"}
        )
        labelled_df = join_lookup(members_df, component_ids_df, ["root"])
        return materialize(labelled_df.select("fingerprint", "component_id"))


def drop_near_duplicates(
    docs_df: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicates` component, preserving all columns.

    The row with the smallest id is kept, with NULLs sorted last and ties broken by text hash. Among
    rows with the same id and text, an arbitrary one is kept.
    """
    key_col = unused_column_name(docs_df)
    dedup_key = struct(
        quoted_col(doc_id).isNull().alias("unnamed"),
        quoted_col(doc_id).alias("id"),
        xxhash64(quoted_col(text)).alias("digest"),
    )
    keyed_df = docs_df.withColumn(key_col, dedup_key)
    components_df = near_duplicates(
        keyed_df,
        doc_id=key_col,
        text=text,
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    duplicates_df = components_df.where("doc_id != component_id").select(
        col("doc_id").alias(key_col)
    )
    return (
        keyed_df.dropDuplicates([key_col])
        .join(duplicates_df.distinct(), key_col, "left_anti")
        .drop(key_col)
    )
