"""ORC storage for tokenized documents, sorted by document id.

ORC stores token ids and list lengths with integer run-length encoding. Each stripe has a row index
and a Bloom filter on ``doc_id``. Spark reads stripes in parallel and prunes the files, stripes and
row groups that cannot contain a requested id.

A store is a folder containing ``tokens``, with one file per shard, and a small shard ``manifest``.
The manifest is written last, so its presence marks the store as complete.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from feedlake.llm.batches import (
    Words,
    as_list,
    blocks,
    assign_word_indices,
    counts_to_offsets,
    slice_by_bytes,
)
from feedlake.llm.columns import quoted_col, sanitized_text
from feedlake.operators.frames import aggregate
from feedlake.sources.parallelism import estimate_task_count

_TOKENS_SCHEMA = (
    "doc_id BIGINT, shard INT, position BIGINT, n_tokens BIGINT, ids ARRAY<INT>"
)
_MANIFEST_SCHEMA = "shard INT, first_id BIGINT, last_id BIGINT, docs BIGINT, tokens BIGINT, start BIGINT"
_BLOCK_BYTES = 6 << 20
_WORD_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 256
_SEPARATOR = "\x01"


@dataclass(frozen=True)
class Encoder:
    """A JSON-serialized ``tokenizers`` tokenizer and its end-of-document token id."""

    definition: str
    end_id: int
    by_word: bool = False
    """Whether to encode each distinct word in a shard only once, which is several times faster.

    Requires a tokenizer that discards whitespace and encodes each word independently. This is
    validated against a sample text.
    """

    def __post_init__(self) -> None:
        if self.by_word:
            sample_text = f" It's  two\twords,\n\n12 {_SEPARATOR} Ünïcode. "
            text_tokens, *word_tokens = _encode_each(
                self.tokenizer(), [sample_text, *sample_text.split()]
            ).to_pylist()
            if text_tokens != list(chain.from_iterable(word_tokens)):
                raise ValueError(
                    "This tokenizer encodes white space, so it cannot work by word"
                )

    def tokenizer(self) -> Tokenizer:
        """Build the tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


@dataclass(frozen=True)
class StoreLayout:
    """Shard, stripe and index sizing for a token store."""

    shard_bytes: int = 256 << 20
    """Approximate bytes of stored input per output file."""
    stripe_bytes: int = 32 << 20
    index_stride: int = 1000
    """Rows per row index entry and per Bloom filter. The default is ORC's minimum."""
    false_positive_rate: float = 0.01

    def options(self) -> dict[str, str]:
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.index_stride),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.false_positive_rate),
            # Each row holds a full document, so the writer must check memory usage frequently.
            "orc.row.batch.size": "128",
            "orc.rows.between.memory.checks": "128",
        }


class TokenStore:
    """Reads and writes a tokenized corpus under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.tokens_folder = f"{folder}/tokens"
        self.manifest_folder = f"{folder}/manifest"

    def write(
        self,
        docs_df: DataFrame,
        encoder: Encoder,
        layout: StoreLayout = StoreLayout(),
        *,
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> None:
        """Tokenize each full text, append the end token, and write in ascending document id order.

        A NULL or empty text produces only the end token. NULL ids sort first. Rows with duplicate
        ids are all stored, ordered by text hash. Empty input creates an empty store, and other
        columns are not read. Fails if the store already exists.
        """
        texts_df = docs_df.select(
            quoted_col(doc_id).cast("BIGINT"), sanitized_text(text)
        ).toDF("doc_id", "text")
        sort_keys = ("doc_id", xxhash64("text"))
        sharded_df = texts_df.repartitionByRange(
            estimate_task_count(docs_df, layout.shard_bytes), *sort_keys
        )
        sorted_df = sharded_df.sortWithinPartitions(*sort_keys).withColumn(
            "shard", spark_partition_id()
        )
        encoded_df = sorted_df.mapInArrow(
            partial(_encode_shard, encoder), _TOKENS_SCHEMA
        )
        encoded_df.write.options(**layout.options()).orc(self.tokens_folder)
        agg_exprs = {
            "first_id": "min(doc_id)",
            "last_id": "max(doc_id)",
            "docs": "count(*)",
            "tokens": "sum(n_tokens)",
        }
        start_expr = "sum(tokens) OVER (ORDER BY shard) - tokens AS start"
        manifest_df = aggregate(self._stored(), ["shard"], agg_exprs).selectExpr(
            "*", start_expr
        )
        manifest_df.write.orc(self.manifest_folder)

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).orc(self.tokens_folder)

    def manifest(self) -> DataFrame:
        """Return each ``shard`` with its id range, totals and global ``start`` token offset."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).orc(self.manifest_folder)

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``.

        Filters on ``doc_id`` are pushed down to the ORC indexes. The join broadcasts two numbers
        per shard, and :func:`estimate_task_count` bounds the number of shards.
        """
        shard_offsets_df = broadcast(self.manifest().select("shard", "start"))
        joined_df = self._stored().join(shard_offsets_df, "shard")
        return joined_df.selectExpr(
            "doc_id", "start + position AS start", "n_tokens", "ids"
        )

    def lookup(self, doc_ids: Iterable[int]) -> DataFrame:
        """Return the rows for ``doc_ids``, scanning only the row groups that may contain them."""
        return self.read().where(col("doc_id").isin(list(doc_ids)))


def _encode_shard(
    encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer, position = encoder.tokenizer(), 0
    encode = (
        _CachingWordEncoder(tokenizer)
        if encoder.by_word
        else partial(_encode_by_text, tokenizer)
    )
    for block in blocks(batches, _BLOCK_BYTES):
        (batch,) = block.combine_chunks().to_batches()
        for span, offsets, ids in encode(batch["text"]):
            terminated_ids = np.insert(ids, offsets[1:], encoder.end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][span],
                    "shard": batch["shard"][span],
                    "position": position + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(
                        pa.array(offsets, pa.int32()), terminated_ids
                    ),
                }
            )
            position += len(terminated_ids)


EncodedSlices = Iterator[tuple[slice, np.ndarray, np.ndarray]]
"""Tuples of (row slice, per-text token offsets, flattened token ids)."""


def _encode_by_text(tokenizer: Tokenizer, texts: pa.Array) -> EncodedSlices:
    for span in slice_by_bytes(texts):
        encoded = _encode_each(tokenizer, as_list(texts[span]))
        yield span, encoded.offsets.to_numpy(), encoded.values.to_numpy()


class _CachingWordEncoder:
    """Encodes texts word by word, keeping each word's token ids in a size-limited cache."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> EncodedSlices:
        words = Words.of(texts)
        ids = self._ids_of(words.distinct)
        word_offsets = counts_to_offsets(words.counts)
        for span in slice_by_bytes(texts):
            bounds = word_offsets[span.start : span.stop + 1]
            encoded = ids.take(words.codes[bounds[0] : bounds[-1]])
            yield span, encoded.offsets.to_numpy()[
                bounds - bounds[0]
            ], encoded.values.to_numpy()

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        indices, uncached_words = assign_word_indices(self._words, distinct_words)
        word_batches = batched(as_list(uncached_words), _WORDS_PER_CALL)
        ids = pa.concat_arrays(
            [
                self._ids,
                *(_encode_concatenated(self._tokenizer, b) for b in word_batches),
            ]
        )
        if self._words.nbytes + uncached_words.nbytes + ids.nbytes <= _WORD_CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(indices)


def _encode_each(tokenizer: Tokenizer, texts: Iterable[str]) -> pa.ListArray:
    """Return each text's token ids. One call per text limits the tokenizer to the task's core."""
    ids = (tokenizer.encode(text, add_special_tokens=False).ids for text in texts)
    return pa.array(ids, pa.list_(pa.int32()))


def _encode_concatenated(tokenizer: Tokenizer, words: tuple[str, ...]) -> pa.ListArray:
    """Encode all words in one call, then split the token ids on the separator after each word."""
    line = "".join(f"{word} {_SEPARATOR} " for word in words)
    ids, separator_ids = (
        encoded.values.to_numpy()
        for encoded in _encode_each(tokenizer, [line, _SEPARATOR])
    )
    word_ends = (
        np.flatnonzero(ids == separator_ids[0]) if len(separator_ids) == 1 else ()
    )
    if len(word_ends) != len(words):
        return _encode_each(tokenizer, words)
    offsets = np.concatenate([[0], word_ends - np.arange(len(word_ends))])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), np.delete(ids, word_ends)
    )
