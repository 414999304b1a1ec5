"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Every n-gram in the training texts is counted, without pruning, and keyed by a 64-bit hash. The hash
partitions the n-grams into shards of bounded size, and each shard builds its own part of the
filter. A shard also stores its exact unigram counts, which provide a baseline for the model.

A small model is broadcast, so scoring needs no shuffle. A larger model stays sharded, and lookup
requests for each block of texts are shuffled to the shards. Both strategies tokenize each text only
once and produce the same scores.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, struct
from pyspark.sql.types import ArrayType, StructType

from feedlake.llm import log_bloom
from feedlake.llm.batches import (
    Words,
    as_list,
    blocks,
    map_texts,
    mix64,
    counts_to_offsets,
)
from feedlake.llm.columns import quoted_col, sanitized_text, with_struct_fields
from feedlake.llm.log_bloom import Quantiser
from feedlake.sources.parallelism import MAX_TASKS, estimate_task_count
from feedlake.sources.workspace import new_work_folder

MAX_BROADCAST_BYTES = 256 << 20
TEXT_BYTES_PER_SHARD = 16 << 20
BLOCK_BYTES = 8 << 20
_BLOCKS_PER_FILE = 2
_STORED_BYTES_PER_TASK = 16 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_END_TOKEN_KEY = np.uint64(0x2545F4914F6CDD1D)
_SCORES_SCHEMA = "n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE"
_KEYS_SCHEMA = "shard BIGINT, words BINARY, phrases BINARY"
_TOKEN_DTYPES = {"words": np.uint64, "codes": np.int32, "lengths": np.int64}
_LOOKUP_RESULT_DTYPES = {
    "counts": np.int64,
    "word_levels": np.uint8,
    "phrase_levels": np.uint8,
}


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters.

    The probability of a word given a context h is ``w * c(h, word) / c(h)`` plus ``1 - w`` times
    its probability given the next shorter context, where
    ``w = max_weight * c(h) / (c(h) + context_prior)``. The base case is the unigram probability
    with add-one smoothing.
    """

    order: int = 2
    quantiser: Quantiser = Quantiser()
    bits_per_entry: float = 10.0
    max_weight: float = 0.5
    context_prior: float = 20.0

    def __post_init__(self) -> None:
        if self.order < 1 or not 0 <= self.max_weight < 1 or self.context_prior <= 0:
            raise ValueError(
                "A model needs an order of 1 or more, and room for unseen n-grams"
            )


@dataclass(frozen=True)
class Model:
    """A trained model: its materialized ``shards`` and summary statistics."""

    settings: ModelConfig
    shards: DataFrame
    shard_count: int
    tokens: int
    vocabulary: int
    size_bytes: int


def _tokenize(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the sorted distinct token keys, each token's index into them, and tokens per text."""
    tokenized = Words.of(pc.ascii_lower(texts))
    words, inverse = np.unique(
        np.append(tokenized.distinct_hashes(), _END_TOKEN_KEY), return_inverse=True
    )
    codes = np.insert(
        tokenized.codes, np.cumsum(tokenized.counts), len(tokenized.distinct)
    )
    return {
        "words": words,
        "codes": inverse.astype(np.int32)[codes],
        "lengths": tokenized.counts + 1,
    }


class _NGrams:
    """N-grams for a batch of texts. Each text has an end token that is also its start token."""

    def __init__(
        self, order: int, words: np.ndarray, codes: np.ndarray, lengths: np.ndarray
    ) -> None:
        self.words = words
        self.codes = codes
        self.lengths = lengths
        tokens = words[codes]
        self.starts = counts_to_offsets(self.lengths)[:-1]
        self.places = np.arange(len(tokens)) - np.repeat(self.starts, self.lengths)
        self.keys = [tokens]
        """``keys[n - 1]`` holds the key of the n-gram ending at each token."""
        for _ in range(1, order):
            self.keys.append(mix64(mix64(np.roll(self.keys[-1], 1)) + tokens))

    def whole(self, length: int) -> np.ndarray:
        """Return a mask of the n-grams of this length that do not cross a text boundary."""
        return self.places >= length - 2

    def phrases(self) -> np.ndarray:
        """Return the keys of all phrases (n-grams within one text, n >= 2), lowest order first."""
        keys_by_order = (
            keys[self.whole(n)] for n, keys in enumerate(self.keys[1:], start=2)
        )
        return np.concatenate([np.empty(0, np.uint64), *keys_by_order])


def _shard_bounds(sorted_keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Range-partition sorted keys, returning each shard's start offset and the final end offset."""
    shard_ids = ((sorted_keys >> np.uint64(32)) * np.uint64(shard_count)) >> np.uint64(
        32
    )
    return np.searchsorted(shard_ids.view(np.int64), np.arange(shard_count + 1))


def _pack_ranges(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each range of ``values`` into one element of a binary array."""
    buffers = map(pa.py_buffer, [(bounds * values.itemsize).astype(np.int32), values])
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, *buffers])


def _unpack_column(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(as_list(column)), kind)


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Serialize all first bytes, then all second bytes, etc., so small integers compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_byte_planes(planes: bytes, kind: type) -> np.ndarray:
    byte_matrix = np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.stack(byte_matrix, axis=1).view(kind).ravel()


def _materialize(rows: DataFrame, **options: int) -> DataFrame:
    """Write rows to a new work folder, clean up their shuffle files, and read the rows back.

    Spark would otherwise keep the shuffle files until a garbage collection, and each step's files
    are larger than the input texts.
    """
    spark = rows.sparkSession
    path = new_work_folder(spark, "ngrams")
    previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        rows.write.options(**options).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
    return spark.read.schema(rows.schema).parquet(path)


def _split_by_shard(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """Return one row per non-empty shard."""
    rows = pa.record_batch({"shard": np.arange(len(columns["words"])), **columns})
    sizes = pc.add(pc.binary_length(rows["words"]), pc.binary_length(rows["phrases"]))
    return rows.filter(pc.greater(sizes, 0))


def train(
    docs: DataFrame, settings: ModelConfig = ModelConfig(), *, text: str = "text"
) -> Model:
    """Count the n-grams in the full text of every document and store them in a Bloom filter.

    Texts are lowercased (A-Z only) and split on ASCII whitespace. A NULL or empty text is a single
    end token, and duplicate rows are counted each time. Counts are pre-aggregated per block, so a
    frequent word costs no more to shuffle than a rare one. An empty table produces an empty model.
    Only the text column is read.
    """
    texts = docs.select(sanitized_text(text).alias("text"))
    (text_bytes,) = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    shard_count = 1 + text_bytes * max(settings.order - 1, 1) // TEXT_BYTES_PER_SHARD
    partial_counts = texts.mapInArrow(
        partial(_count_ngrams, settings.order, shard_count),
        f"{_KEYS_SCHEMA}, word_counts BINARY, phrase_counts BINARY",
    )

    def build_shard(counts: pa.Table) -> pa.Table:
        return _build_shard(settings, counts)

    partitioned = partial_counts.repartitionById(
        min(shard_count, MAX_TASKS), col("shard").cast("INT")
    )
    shards = partitioned.groupBy(col("shard").cast("INT")).applyInArrow(
        build_shard,
        "shard BIGINT, filter BINARY, words BINARY, counts BINARY, tokens BIGINT",
    )
    totals = Observation()
    metrics = (
        "tokens",
        "length(words) DIV 8",
        "length(filter) + length(words) + length(counts)",
    )
    sums = (
        expr(f"coalesce(sum({metric}), 0) AS total{n}")
        for n, metric in enumerate(metrics)
    )
    stored_shards = _materialize(shards.observe(totals, *sums))
    return Model(
        settings,
        stored_shards,
        shard_count,
        *(totals.get[f"total{n}"] for n in range(3)),
    )


def _count_ngrams(
    order: int, shard_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, BLOCK_BYTES):
        ngrams = _NGrams(order, **_tokenize(block["text"].combine_chunks()))
        key_cols = {}
        count_cols = {}
        counts_by_kind = {
            "word": (ngrams.words, np.bincount(ngrams.codes)),
            "phrase": np.unique(ngrams.phrases(), return_counts=True),
        }
        for kind, (keys, counts) in counts_by_kind.items():
            bounds = _shard_bounds(keys, shard_count)
            key_cols[f"{kind}s"] = _pack_ranges(keys, bounds)
            count_cols[f"{kind}_counts"] = _pack_ranges(
                counts.astype(np.uint32), bounds
            )
        yield _split_by_shard(key_cols | count_cols)


def _build_shard(settings: ModelConfig, partial_counts: pa.Table) -> pa.Table:
    def merge_counts(kind: str) -> tuple[np.ndarray, np.ndarray]:
        keys, inverse = np.unique(
            _unpack_column(partial_counts[f"{kind}s"], np.uint64), return_inverse=True
        )
        counts = np.bincount(
            inverse, _unpack_column(partial_counts[f"{kind}_counts"], np.uint32)
        )
        return keys, counts.astype(np.int64)

    (words, word_counts), (phrases, phrase_counts) = merge_counts("word"), merge_counts(
        "phrase"
    )
    levels = settings.quantiser.levels(np.concatenate([word_counts, phrase_counts]))
    bits = log_bloom.build(
        np.concatenate([words, phrases]), levels, settings.bits_per_entry
    )
    downcast_counts = word_counts.astype(np.min_scalar_type(word_counts.max(initial=0)))
    arrays = {"filter": bits, "words": words, "counts": downcast_counts}
    serialized = {name: [array.tobytes()] for name, array in arrays.items()}
    return pa.table(
        {
            "shard": partial_counts["shard"][:1],
            **serialized,
            "tokens": [word_counts.sum()],
        }
    )


LookupResult = tuple[np.ndarray, np.ndarray, np.ndarray]
"""Exact word counts, followed by the Bloom filter levels of the words and of the phrases."""


def _lookup_keys(
    shards: Sequence[dict | None], words: np.ndarray, phrases: np.ndarray, highest: int
) -> LookupResult:
    """Look up sorted keys in all shards, or unsorted keys in one. Missing shards count as empty."""
    shards = [shard or {"filter": bytes(8), "words": b""} for shard in shards]
    counts = np.zeros(len(words), np.int64)
    bounds = _shard_bounds(words, len(shards))
    for shard, (start, stop) in zip(shards, pairwise(bounds), strict=True):
        shard_keys = np.frombuffer(shard["words"], np.uint64)
        query_keys = words[start:stop]
        if len(shard_keys):
            indices = np.minimum(
                np.searchsorted(shard_keys, query_keys), len(shard_keys) - 1
            )
            stored_counts = np.frombuffer(
                shard["counts"], f"u{len(shard['counts']) // len(shard_keys)}"
            )
            counts[start:stop] = np.where(
                shard_keys[indices] == query_keys, stored_counts[indices], 0
            )
    filters = [np.frombuffer(shard["filter"], np.uint64) for shard in shards]
    return (
        counts,
        log_bloom.probe_all(filters, words, bounds, highest),
        log_bloom.probe_all(
            filters, phrases, _shard_bounds(phrases, len(shards)), highest
        ),
    )


@dataclass(frozen=True)
class _Scorer:
    """The model state that a scoring task needs, excluding the shards."""

    settings: ModelConfig
    shard_count: int
    tokens: int
    vocabulary: int

    @property
    def highest_level(self) -> int:
        return int(self.settings.quantiser.levels(np.array([self.tokens]))[0])

    def scores(
        self, ngrams: _NGrams, lookup: Callable[..., LookupResult]
    ) -> pa.StructArray:
        """Score texts.

        ``lookup`` returns the :data:`LookupResult` for sorted, distinct word and phrase keys.
        """
        settings = self.settings
        word_indices = ngrams.codes
        total = self.tokens + self.vocabulary
        phrases, phrase_indices = np.unique(ngrams.phrases(), return_inverse=True)
        counts, word_levels, phrase_levels = lookup(ngrams.words, phrases)
        unigram_probs = np.minimum(
            (settings.quantiser.expected(word_levels) + 1) / (total + 1), 1.0
        )
        levels = word_levels[word_indices]
        probs = unigram_probs[word_indices]
        for length in range(2, settings.order + 1):
            valid_mask = ngrams.whole(length)
            current_indices, phrase_indices = np.split(
                phrase_indices, [valid_mask.sum()]
            )
            context_levels = np.roll(levels, 1) * valid_mask
            # An n-gram cannot be more frequent than its sub-n-grams, so capping its level at
            # theirs removes most false positives.
            levels = np.minimum(levels, context_levels)
            levels[valid_mask] = np.minimum(
                levels[valid_mask], phrase_levels[current_indices]
            )
            context_counts = settings.quantiser.expected(context_levels)
            weight_per_count = settings.max_weight / (
                context_counts + settings.context_prior
            )
            probs += weight_per_count * (
                settings.quantiser.expected(levels) - context_counts * probs
            )
        per_token = {
            "n_known": (counts > 0).astype(np.int64)[word_indices],
            "base_score": np.log10((counts + 1) / (total + 1))[word_indices],
            "score": np.log10(probs),
        }
        sums = {
            name: np.add.reduceat(values, ngrams.starts)
            for name, values in per_token.items()
        }
        return pa.record_batch({"n_tokens": ngrams.lengths, **sums}).to_struct_array()

    def scores_nearby(
        self, shards: Sequence[Broadcast | None], texts: pa.Array
    ) -> pa.StructArray:
        """Score texts against broadcast shards."""
        local_shards = [shard and shard.value for shard in shards]
        ngrams = _NGrams(self.settings.order, **_tokenize(texts))
        return self.scores(
            ngrams, partial(_lookup_keys, local_shards, highest=self.highest_level)
        )


def score(
    docs: DataFrame,
    model: Model,
    *,
    text: str = "text",
    keep_text: bool = True,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score``, computed over each full text.

    ``score`` is the model's log10 probability of the tokens, including the end token.
    ``base_score`` is the same under exact unigram counts with add-one smoothing, and ``n_known``
    counts the tokens seen in training. A NULL or empty text is a single end token. Rows are scored
    independently, including duplicates, and an empty table returns no rows. If ``keep_text`` is
    false, the text column is dropped, which avoids materializing and shuffling it when the model is
    too large to broadcast.
    """
    scorer = _Scorer(model.settings, model.shard_count, model.tokens, model.vocabulary)
    if model.size_bytes > max_broadcast_bytes:
        return _score_with_shuffle(docs, model.shards, scorer, text, keep_text)
    sc = docs.sparkSession.sparkContext
    shards = [None] * model.shard_count
    for shard in model.shards.toLocalIterator(prefetchPartitions=True):
        shards[shard.shard] = sc.broadcast(shard.asDict())
    scores = map_texts(
        partial(scorer.scores_nearby, shards), sanitized_text(text), _SCORES_SCHEMA
    )
    scored = with_struct_fields(docs, scores)
    return scored if keep_text else scored.drop(text)


def _score_with_shuffle(
    docs: DataFrame, shards: DataFrame, scorer: _Scorer, text: str, keep_text: bool
) -> DataFrame:
    """Score by shuffling each block's distinct keys to their shards and joining the results back."""
    scores_schema = StructType.fromDDL(_SCORES_SCHEMA)
    excluded_cols = (
        scores_schema.names if keep_text else [*scores_schema.names, text.lower()]
    )
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in excluded_cols
    ]
    aliased_cols = (
        quoted_col(name).alias(f"c{i}") for i, name in enumerate(passthrough_cols)
    )
    # The literal keeps the struct non-empty, as Arrow cannot infer the length of an empty struct.
    rows = docs.select(
        struct(lit(0), *aliased_cols).alias("row"),
        sanitized_text(text).alias("text"),
        monotonically_increasing_id().alias("block"),
    )
    row_field = rows.schema.toNullable()["row"]
    block_schema = StructType.fromDDL(
        f"block BIGINT, {_binary_columns_ddl(_TOKEN_DTYPES)}"
    )
    block_schema.add("rows", ArrayType(row_field.dataType))
    stored_blocks = _materialize(
        rows.mapInArrow(_pack_blocks, block_schema), maxRecordsPerFile=_BLOCKS_PER_FILE
    )

    requests = stored_blocks.drop("rows").mapInArrow(
        partial(_build_lookup_requests, scorer), f"{_KEYS_SCHEMA}, block BIGINT"
    )
    colocated = shards.unionByName(requests, allowMissingColumns=True).repartitionById(
        min(scorer.shard_count, MAX_TASKS), col("shard").cast("INT")
    )
    responses = colocated.sortWithinPartitions(
        "shard", col("block").asc_nulls_first()
    ).mapInArrow(
        partial(_serve_lookup_requests, scorer.highest_level),
        f"block BIGINT, shard BIGINT, {_binary_columns_ddl(_LOOKUP_RESULT_DTYPES)}",
    )

    def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        block_responses = block_responses.sort_by("shard")
        lookup_result = tuple(
            _unpack_column(block_responses[name], dtype)
            for name, dtype in _LOOKUP_RESULT_DTYPES.items()
        )
        scores = scorer.scores(
            _unpack_ngrams(block, scorer.settings.order), lambda *_: lookup_result
        )
        return pa.table({"row": pc.list_flatten(block["rows"]), "scores": scores})

    task_count = estimate_task_count(stored_blocks, _STORED_BYTES_PER_TASK)
    grouped_blocks, grouped_responses = (
        df.repartition(task_count, "block").groupBy("block")
        for df in (stored_blocks, _materialize(responses))
    )
    scored = grouped_blocks.cogroup(grouped_responses).applyInArrow(
        score_block, StructType([row_field]).add("scores", scores_schema)
    )
    restored_cols = (
        col(f"row.c{i}").alias(name) for i, name in enumerate(passthrough_cols)
    )
    return scored.select(*restored_cols, "scores.*")


def _binary_columns_ddl(dtypes: dict[str, type]) -> str:
    return ", ".join(f"{name} BINARY" for name in dtypes)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of texts, with its id, serialized tokens and original ``rows``."""
    for block in blocks(batches, BLOCK_BYTES):
        tokens = _tokenize(block["text"].combine_chunks())
        planes = {name: [_to_byte_planes(tokens[name])] for name in _TOKEN_DTYPES}
        rows = pa.ListArray.from_arrays([0, len(block)], block["row"].combine_chunks())
        yield pa.record_batch(
            {"block": [block["block"][0].as_py()], **planes, "rows": rows}
        )


def _unpack_ngrams(block: pa.Table | pa.RecordBatch, order: int) -> _NGrams:
    """Build the n-grams from one row produced by :func:`_pack_blocks`."""
    dtypes = _TOKEN_DTYPES.items()
    return _NGrams(
        order,
        *(_from_byte_planes(block[name][0].as_py(), dtype) for name, dtype in dtypes),
    )


def _build_lookup_requests(
    scorer: _Scorer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct keys of each stored block, as one request row per shard."""
    for block in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        ngrams = _unpack_ngrams(block, scorer.settings.order)
        # return_counts=True makes NumPy sort instead of hash. Hashing is ten times slower.
        key_cols = {
            "words": ngrams.words,
            "phrases": np.unique(ngrams.phrases(), return_counts=True)[0],
        }
        get_bounds = partial(_shard_bounds, shard_count=scorer.shard_count)
        requests = _split_by_shard(
            {
                name: _pack_ranges(keys, get_bounds(keys))
                for name, keys in key_cols.items()
            }
        )
        yield requests.append_column(
            "block", pa.repeat(block["block"][0], len(requests))
        )


def _serve_lookup_requests(
    highest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serve lookup requests a batch at a time. Each shard's data row must precede its requests.

    Every block queries every shard, so per-row overhead would grow quadratically with corpus size.
    """
    shard_cache = {}
    for batch in batches:
        bounds = np.flatnonzero(
            np.diff(batch["shard"].to_numpy(), prepend=-1, append=-1)
        )
        for start, stop in pairwise(bounds):
            requests = batch[start:stop]
            if not requests["block"][0].is_valid:
                (shard,), requests = requests[:1].to_pylist(), requests[1:]
                shard_cache = {shard["shard"]: shard}
            if not len(requests):
                continue
            key_cols = requests["words"], requests["phrases"]
            keys = (_unpack_column(column, np.uint64) for column in key_cols)
            result = _lookup_keys(
                [shard_cache.get(requests["shard"][0].as_py())], *keys, highest
            )
            word_offsets, phrase_offsets = (
                counts_to_offsets(pc.binary_length(column).to_numpy() // 8)
                for column in key_cols
            )
            result_cols = map(
                _pack_ranges, result, (word_offsets, word_offsets, phrase_offsets)
            )
            yield pa.record_batch(
                [requests["block"], requests["shard"], *result_cols],
                names=["block", "shard", *_LOOKUP_RESULT_DTYPES],
            )
