"""Executor-side helpers for processing Arrow text batches in chunks of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 << 20
_BYTES_PER_ROW = 16


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return contiguous row slices of ``texts``, each at most ``target_bytes`` plus one row."""
    slice_ids = np.cumsum(_estimate_row_bytes(texts)) // target_bytes
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(bounds))


def blocks(batches: Iterable[pa.RecordBatch], target_bytes: int) -> Iterator[pa.Table]:
    """Rebatch a task's rows, in order, into tables with about ``target_bytes`` of ``text``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for span in slice_by_bytes(batch["text"], min(target_bytes, SLICE_BYTES)):
            buffer.append(batch[span])
            buffered_bytes += _estimate_row_bytes(batch["text"][span]).sum()
            if buffered_bytes >= target_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield pa.Table.from_batches(buffer)


def map_texts(
    function: Callable[[pa.Array], pa.Array], text_col: Column, return_type: str
) -> Column:
    """Apply ``function`` as an Arrow UDF to slices of a text column, which must have no NULLs.

    The UDF is marked non-deterministic so that filtering on its result does not re-evaluate it.
    """

    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[span]) for span in slice_by_bytes(texts)]
        )

    return arrow_udf(map_slices, return_type).asNondeterministic()(text_col)


def as_list(texts: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def counts_to_offsets(counts: Iterable[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def assign_word_indices(
    vocabulary: pa.Array, distinct_words: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return each word's vocabulary index and the new words, which are indexed after known ones."""
    # Arrow hashes the second argument on every call, so pass the smaller array: the block's words.
    block_indices = pc.index_in(vocabulary, distinct_words).fill_null(-1).to_numpy()
    vocab_indices = np.full(len(distinct_words), -1)
    vocab_indices[block_indices[block_indices >= 0]] = np.flatnonzero(
        block_indices >= 0
    )
    new_words = distinct_words.filter(vocab_indices < 0)
    vocab_indices[vocab_indices < 0] = len(vocabulary) + np.arange(len(new_words))
    return vocab_indices, new_words


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, tokenized on ASCII whitespace."""

    distinct: pa.Array
    codes: np.ndarray
    """Index into ``distinct`` for each word, in input order."""
    rows: np.ndarray
    """Source row index for each word."""
    counts: np.ndarray
    """Word count for each text."""

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = (
            tokens if is_word.all() else tokens.filter(is_word)
        ).dictionary_encode()
        row_indices = np.arange(len(texts), dtype=np.int32)
        rows = np.repeat(row_indices, token_lists.value_lengths().to_numpy())[is_word]
        counts = np.bincount(rows, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), rows, counts)

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in ``distinct``."""
        word_bytes = as_list(self.distinct.cast(pa.binary()))
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in input order."""
        return self.distinct_hashes()[self.codes]
