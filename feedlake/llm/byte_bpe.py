"""Byte-level BPE tokenizer that runs merging and decoding as Spark higher-order functions.

Each task pre-tokenizes a block of texts and dictionary-encodes the words in Python, because Spark
SQL has no dictionary encoder. Spark applies the merges once per distinct word and substitutes the
results into the texts. Blocks are independent, so texts are never shuffled and no word becomes a
hot key. The most frequent words in a sample are encoded up front and broadcast to avoid merging
them again in most blocks. A run of these words then reaches Spark as a single array of token ids.
"""

import base64
import heapq
import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_position,
    array_remove,
    array_repeat,
    bitwise_not,
    call_function,
    coalesce,
    col,
    desc,
    flatten,
    from_json,
    get,
    inline,
    length,
    lit,
    shiftleft,
    shiftright,
    struct,
    transform,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from feedlake.llm.batches import as_list, blocks, assign_word_indices, counts_to_offsets
from feedlake.llm.columns import quoted_col, sanitized_text
from feedlake.sources.filesystem import FileSystem
from feedlake.sources.parallelism import estimate_input_bytes
from feedlake.sources.workspace import materialize, scratch_folder

# Pre-tokenization pattern for GPT-2-style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BLOCK_BYTES = 4 << 20
SAMPLE_BYTES = 64 << 20
MAX_COMMON_WORDS = 1_000_000
MAX_COMMON_WORD_BYTES = 24
"""Together with ``MAX_COMMON_WORDS``, caps the broadcast size at 128 MB."""
MAX_FOLDED_WORD_BYTES = 256
"""Merging in Spark is quadratic in word length, so longer words are merged with a heap."""
_ID_BITS, _PLACE_AT, _RANK_AT = 18, 36, 45
MAX_IDS = (1 << _ID_BITS) - 2
_RIGHT_ID_MASK = (1 << _ID_BITS) - 1
_LEFT_ID_MASK = _RIGHT_ID_MASK << _ID_BITS
_POSITION_MASK = (1 << _RANK_AT) - (1 << _PLACE_AT)
_NO_RANK = (MAX_IDS + 1) << _RANK_AT
_ID_LIST_TYPE = pa.list_(pa.int32())
# Possible first bytes of a UTF-8 encoded whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
_ASCII_LETTERS = [*range(0x41, 0x5B), *range(0x61, 0x7B)]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's tokens and their merge ranks, which also serve as token ids."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for every single byte"
            )
        if self.size > MAX_IDS:
            raise ValueError(f"A vocabulary may have at most {MAX_IDS} ids")

    @cached_property
    def size(self) -> int:
        """The highest id plus one. Also used as the word-boundary sentinel, which never merges."""
        return max(self.ranks.values()) + 1


def load_vocabulary(
    spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
    lines = map(str.split, FileSystem(spark).read_text(path).strip().splitlines())
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace the ``text`` column with token ``ids``, matching tiktoken without special tokens.

    When two pairs have the same rank, the left one merges first. NULL or empty text produces no
    ids. Every row is encoded in full, including duplicates, and empty input returns no rows. Other
    columns are preserved, except an existing ``ids`` column.
    """
    other_names = [
        name for name in docs.columns if name.lower() not in (text.lower(), "ids")
    ]
    passthrough_cols = (
        quoted_col(name).alias(f"c{i}") for i, name in enumerate(other_names)
    )
    # The literal keeps the struct non-empty; Arrow cannot determine the length of an empty one.
    packed_df = docs.select(
        struct(lit(0), *passthrough_cols).alias("row"),
        sanitized_text(text).alias("text"),
    )
    schema = StructType.fromDDL(
        "texts ARRAY<ARRAY<ARRAY<INT>>>, words ARRAY<ARRAY<BIGINT>>"
    )
    schema.add("rows", ArrayType(packed_df.schema["row"].dataType))
    merged_words = _merge_words(col("words"), vocabulary)
    common = _broadcast_common_words(
        docs.select(quoted_col(text).alias("text")),
        vocabulary,
        block_bytes,
        merged_words,
    )
    blocks_df = packed_df.mapInArrow(
        partial(_pretokenize_blocks, vocabulary, block_bytes, common),
        schema.toNullable(),
    )

    def assemble_documents(merged_ids: Column) -> Column:
        def build_document(row: Column, parts: Column) -> Column:
            return struct(
                row.alias("row"), _fill_placeholders(parts, merged_ids).alias("parts")
            )

        return zip_with("rows", "texts", build_document)

    documents_df = blocks_df.select(inline(_let(merged_words, assemble_documents)))
    restored_cols = (col(f"row.c{i}").alias(name) for i, name in enumerate(other_names))
    # Flatten outside the lambda so that Spark uses codegen and avoids boxing the ids.
    return documents_df.select(*restored_cols, flatten("parts").alias("ids"))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. NULL or unknown ids become U+FFFD."""
    base64_tokens = [None] * vocabulary.size
    for token, rank in vocabulary.ranks.items():
        base64_tokens[rank] = base64.b64encode(token).decode()
    lookup = from_json(lit(json.dumps(base64_tokens)), "ARRAY<BINARY>")
    # Only strings concatenate in linear time in Spark. The casts preserve even invalid UTF-8.
    tokens = transform(ids, lambda token_id: get(lookup, token_id)).cast(
        "ARRAY<STRING>"
    )
    return array_join(tokens, "", "�").cast("BINARY")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and apply ``body``. The empty aggregate duplicates neither."""
    return aggregate(F.array().cast("ARRAY<INT>"), value, lambda acc, _: acc, body)


def _if(condition: Column, then: Column, otherwise: Column) -> Column:
    """Build a SQL ``if`` expression, which Spark's interpreter evaluates faster than ``when``."""
    return call_function("if", condition, then, otherwise)


def _fill_placeholders(parts: Column, merged_ids: Column) -> Column:
    """Replace each placeholder ``[~n]`` in ``parts`` with the ids of the n-th merged word."""
    return transform(
        parts, lambda part: _if(part[0] < 0, merged_ids[bitwise_not(part[0])], part)
    )


def _build_rank_map(vocabulary: Vocabulary, slots: int) -> Column:
    """Build a hash table from mergeable token pairs to ranks, as a literal array of small maps.

    Spark map lookups are linear scans, so one large map would be too slow. Each key is two ids
    packed as in :func:`_merge_pairs`. A token's bytes merge in the same order in any word, so only
    one pair can produce it. Omitting the other pairs shrinks the plan sent to every task.
    """
    ranks = vocabulary.ranks
    buckets = [{} for _ in range(slots)]
    for token, rank in ranks.items():
        if len(parts := _merge_with_heap(token, ranks, fewest=2)) == 2:
            pair_key = parts[0] << _ID_BITS | parts[1]
            buckets[pair_key % slots][pair_key] = rank
    buckets_json = lit(
        json.dumps([bucket or None for bucket in buckets], separators=(",", ":"))
    )
    return from_json(buckets_json, "ARRAY<MAP<STRING, BIGINT>>").cast(
        "ARRAY<MAP<BIGINT, BIGINT>>"
    )


def _merge_words(words: Column, vocabulary: Vocabulary) -> Column:
    slots = vocabulary.size // 4 | 1
    rank_map = _build_rank_map(vocabulary, slots)

    def add_rank(pair: Column) -> Column:
        pair_key = pair.bitwiseAND(_LEFT_ID_MASK | _RIGHT_ID_MASK)
        rank = shiftleft(rank_map[pair_key % slots][pair_key], _RANK_AT)
        return pair.bitwiseOR(coalesce(rank, lit(_NO_RANK)))

    return transform(
        words, lambda pairs: _merge_pairs(pairs, vocabulary.size, add_rank)
    )


def _merge_pairs(
    word: Column, sentinel: int, add_rank: Callable[[Column], Column]
) -> Column:
    """Merge the lowest-ranked pair until no merges remain. ``word`` has a sentinel at each end.

    The state is one integer per adjacent pair, packing its rank, original position and two ids.
    The minimum is therefore the next merge, and each step re-ranks only the two pairs next to it.
    """

    def apply_merge(
        pairs: Column, best_pair: Column, best_index: Column, prev_index: Column
    ) -> Column:
        merged_id = shiftright(best_pair, _RANK_AT)

        def update_pair(pair: Column, index: Column) -> Column:
            left = pair.bitwiseAND(_POSITION_MASK | _LEFT_ID_MASK).bitwiseOR(merged_id)
            right = pair.bitwiseAND(_POSITION_MASK | _RIGHT_ID_MASK).bitwiseOR(
                shiftleft(merged_id, _ID_BITS)
            )
            new_pair = _let(_if(index < best_index, left, right), add_rank)
            return _if(
                index < prev_index, pair, _if(index > best_index, pair, new_pair)
            )

        return transform(array_remove(pairs, best_pair), update_pair)

    def merge_next(pairs: Column, _: Column) -> Column:
        def merge_if_ranked(best_pair: Column) -> Column:
            def merge_at(best_index: Column) -> Column:
                return _let(
                    best_index - 1,
                    lambda prev_index: apply_merge(
                        pairs, best_pair, best_index, prev_index
                    ),
                )

            best_index = array_position(pairs, best_pair).cast("INT") - 1
            return _if(best_pair < _NO_RANK, _let(best_index, merge_at), pairs)

        return _let(array_min(pairs), merge_if_ranked)

    def extract_ids(pairs: Column) -> Column:
        right_ids = transform(
            pairs, lambda pair: pair.bitwiseAND(_RIGHT_ID_MASK).cast("INT")
        )
        return array_remove(right_ids, sentinel)

    return aggregate(
        array_repeat(lit(0), F.size(word) - 2), word, merge_next, extract_ids
    )


def _broadcast_common_words(
    texts: DataFrame, vocabulary: Vocabulary, block_bytes: int, merged_words: Column
) -> Broadcast | None:
    """Broadcast the most frequent short words in a sample, along with their token ids.

    Return None if the input has too few blocks to benefit.
    """
    input_bytes = estimate_input_bytes(texts)
    sc = texts.sparkSession.sparkContext
    if input_bytes < 8 * block_bytes:
        return None

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, block_bytes):
            words, word_indices = _dictionary_encode_words(
                block["text"], vocabulary.pattern
            )
            yield pa.record_batch(
                {"text": words, "times": np.bincount(word_indices.values.to_numpy())}
            )

    def prepare_word_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, block_bytes // 4):
            word_bytes = block["text"].combine_chunks()
            parts, word_states = _init_word_states(as_list(word_bytes), vocabulary)
            yield _to_single_row_batch(
                spellings=word_bytes, parts=parts, words=word_states
            )

    sample_df = texts.sample(min(SAMPLE_BYTES / input_bytes, 0.25), seed=0)
    sanitized_df = sample_df.select(sanitized_text("text").alias("text"))
    block_counts_df = sanitized_df.mapInArrow(count_words, "text BINARY, times BIGINT")
    short_words_df = block_counts_df.where(length("text") <= MAX_COMMON_WORD_BYTES)
    word_counts_df = short_words_df.groupBy("text").agg(F.sum("times").alias("times"))
    # Break frequency ties by length, since shorter words are more likely to recur.
    top_words_df = word_counts_df.orderBy(desc("times"), length("text")).limit(
        MAX_COMMON_WORDS
    )
    common_words_df = top_words_df.select("text").repartition(sc.defaultParallelism)
    schema = (
        "spellings ARRAY<BINARY>, parts ARRAY<ARRAY<INT>>, words ARRAY<ARRAY<BIGINT>>"
    )
    ids_col = _let(
        merged_words, lambda merged_ids: _fill_placeholders(col("parts"), merged_ids)
    ).alias("ids")
    with scratch_folder(texts.sparkSession, "words") as folder:
        # Materialize first, or Spark would re-plan the rank map after each shuffle in the job.
        blocks_df = materialize(common_words_df, folder).mapInArrow(
            prepare_word_blocks, schema
        )
        word_bytes, ids = map(
            pc.list_flatten, blocks_df.select("spellings", ids_col).toArrow()
        )
    return sc.broadcast((word_bytes, ids.cast(_ID_LIST_TYPE).chunks))


def _pretokenize_blocks(
    vocabulary: Vocabulary,
    block_bytes: int,
    common: Broadcast | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block: segmented ``texts``, distinct ``words`` to merge, and ``rows``."""
    common_words, common_ids = (
        common.value if common else (pa.array([], pa.binary()), [])
    )
    for block in blocks(batches, block_bytes):
        distinct_words, word_indices = _dictionary_encode_words(
            block["text"], vocabulary.pattern
        )
        lookup_indices, new_words = assign_word_indices(common_words, distinct_words)
        new_ids, word_states = _init_word_states(as_list(new_words), vocabulary)
        texts = _split_at_placeholders(
            word_indices, pa.concat_arrays([*common_ids, new_ids]).take(lookup_indices)
        )
        yield _to_single_row_batch(
            texts=texts, words=word_states, rows=block["row"].combine_chunks()
        )


def _split_at_placeholders(
    word_indices: pa.ListArray, ids_by_word: pa.ListArray
) -> pa.ListArray:
    """Map word indices to token ids and split each text into placeholders and runs of final ids."""
    token_ids = ids_by_word.take(word_indices.values)
    text_offsets = token_ids.offsets.take(word_indices.offsets).to_numpy()
    placeholder_indices = np.flatnonzero(token_ids.values.to_numpy() < 0)
    is_boundary = np.zeros(len(token_ids.values) + 1, bool)
    is_boundary[
        np.concatenate([text_offsets, placeholder_indices, placeholder_indices + 1])
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    return _build_list_array(
        np.diff(np.searchsorted(boundaries, text_offsets)),
        _build_list_array(np.diff(boundaries), token_ids.values),
    )


def _to_single_row_batch(**columns: pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: _build_list_array([len(array)], array)
            for name, array in columns.items()
        }
    )


def _dictionary_encode_words(
    texts: pa.ChunkedArray, pattern: str
) -> tuple[pa.Array, pa.ListArray]:
    """Return a dictionary of distinct words and each text as a list of indices into it."""
    runs, run_offsets = _split_into_runs(texts.combine_chunks(), pattern)
    words_by_run = _find_words(runs.dictionary, pattern)
    words = words_by_run.flatten().dictionary_encode()
    word_indices = pa.ListArray.from_arrays(words_by_run.offsets, words.indices).take(
        runs.indices
    )
    text_offsets = word_indices.offsets.take(run_offsets)
    return words.dictionary, pa.ListArray.from_arrays(text_offsets, word_indices.values)


def _find_words(runs: pa.Array, pattern: str) -> pa.ListArray:
    """Return the pattern matches in each run.

    With the default pattern, a run of letters with an optional leading space is a single word.
    """
    is_word = np.zeros(len(runs), bool)
    if pattern == SPLIT_PATTERN:
        is_word = pc.match_substring_regex(runs, r"^ ?\pL+$").to_numpy(
            zero_copy_only=False
        )
    single_words = _build_list_array(
        np.ones(is_word.sum(), np.int64), runs.filter(is_word).cast(pa.binary())
    )
    matches = map(regex.compile(pattern).findall, as_list(runs.filter(~is_word)))
    return _interleave(is_word, single_words, pa.array(matches, single_words.type))


def _split_into_runs(
    texts: pa.Array, pattern: str
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into independently matchable runs. Return the runs and per-text run offsets.

    The default pattern always starts a word at a space followed by non-whitespace, and at a period
    or comma after a letter. Splitting there means each distinct run is matched only once. With any
    other pattern, texts are left whole.
    """
    text_bytes = np.frombuffer(b"".join(as_list(texts.cast(pa.binary()))), np.uint8)
    text_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[text_offsets] = True
    if pattern == SPLIT_PATTERN:
        # Skip a space that ends a text, because the following byte belongs to the next text.
        spaces = np.flatnonzero((text_bytes[:-1] == ord(" ")) & ~is_boundary[1:-1])
        is_boundary[
            spaces[~np.isin(text_bytes[spaces + 1], _WHITESPACE_LEAD_BYTES)]
        ] = True
        before_punct = np.flatnonzero(
            (text_bytes[1:] == ord(".")) | (text_bytes[1:] == ord(","))
        )
        is_boundary[
            before_punct[np.isin(text_bytes[before_punct], _ASCII_LETTERS)] + 1
        ] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    runs = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(text_bytes)
    )
    return runs.dictionary_encode(), np.searchsorted(boundaries, text_offsets)


def _build_list_array(
    lengths: np.ndarray | list[int], values: pa.Array | np.ndarray
) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(lengths), pa.int32()), values
    )


def _interleave(mask: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Take the next element from ``first`` where ``mask`` is true, otherwise from ``second``."""
    indices = np.where(mask, np.cumsum(mask), len(first) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([first, second]).take(indices)


def _init_word_states(
    words: list[bytes], vocabulary: Vocabulary
) -> tuple[pa.Array, pa.Array]:
    """Return each word's token ids and the initial states of the words Spark still has to merge.

    The n-th word that still needs merging gets the placeholder ``[~n]`` instead of final ids.
    """
    ranks = vocabulary.ranks
    is_final = np.array(
        [word in ranks or len(word) > MAX_FOLDED_WORD_BYTES for word in words], bool
    )
    final_ids = (
        [ranks[word]] if word in ranks else _merge_with_heap(word, ranks)
        for word in compress(words, is_final)
    )
    pairs = _build_byte_pairs(list(compress(words, ~is_final)), vocabulary)
    placeholders = _build_list_array(
        np.ones(len(pairs), np.int64), ~np.arange(len(pairs), dtype=np.int32)
    )
    return (
        _interleave(is_final, pa.array(final_ids, _ID_LIST_TYPE), placeholders),
        pairs,
    )


def _build_byte_pairs(words: list[bytes], vocabulary: Vocabulary) -> pa.Array:
    """Pack each word's sentinel-padded byte pairs as the initial state for :func:`_merge_pairs`."""
    ranks, sentinel = vocabulary.ranks, 256
    ids = np.array(
        [*(ranks[bytes([byte])] for byte in range(sentinel)), vocabulary.size], np.int64
    )
    pair_ranks = np.full((sentinel + 1, sentinel + 1), _NO_RANK)
    for token, rank in ranks.items():
        if len(token) == 2:
            pair_ranks[token[0], token[1]] = rank << _RANK_AT
    pairs = pair_ranks | ids[:, None] << _ID_BITS | ids
    lengths = np.fromiter(map(len, words), np.int64)
    word_bytes = np.frombuffer(b"".join(words), np.uint8).astype(np.int16)
    offsets = counts_to_offsets(lengths)
    left_bytes = np.insert(word_bytes, offsets[:-1], sentinel)
    right_bytes = np.insert(word_bytes, offsets[1:], sentinel)
    positions = np.arange(len(left_bytes)) - np.repeat(
        counts_to_offsets(lengths + 1)[:-1], lengths + 1
    )
    return _build_list_array(
        lengths + 1, pairs[left_bytes, right_bytes] | positions << _PLACE_AT
    )


def _merge_with_heap(
    word: bytes, ranks: Mapping[bytes, int], fewest: int = 1
) -> list[int]:
    """Merge like :func:`_merge_pairs` in O(n log n), stopping early at ``fewest`` tokens."""
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(boundary: int) -> None:
        if boundary in start_by_end and boundary in end_by_start:
            rank = ranks.get(word[start_by_end[boundary] : end_by_start[boundary]])
            if rank is not None:
                heapq.heappush(
                    heap,
                    (rank, start_by_end[boundary], boundary, end_by_start[boundary]),
                )

    for boundary in range(1, len(word)):
        push_candidate(boundary)
    while heap and len(end_by_start) > fewest:
        _, start, boundary, end = heapq.heappop(heap)
        if start_by_end.get(boundary) == start and end_by_start.get(boundary) == end:
            del start_by_end[boundary], end_by_start[boundary]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
