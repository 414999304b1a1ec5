import hashlib
import random

import pyarrow as pa
import pytest
import regex
import tiktoken

from feedlake.llm import byte_bpe, queries
from feedlake.sources.workspace import materialize
from tests.llm import support
from tests.support.build import make_df, explain_plan
from tests.support.compare import (
    collect_dicts,
    stored_rows,
    collect_tuples,
    collect_values,
)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return queries.load_byte_vocabulary(spark)


def make_tiktoken_encoder(vocabulary):
    ranks = dict(vocabulary.ranks)
    options = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


def assert_round_trip(docs_df, vocabulary, **options):
    encoded_df = byte_bpe.encode(
        docs_df.selectExpr("*", "text AS original"), vocabulary, **options
    )
    rows = collect_dicts(
        encoded_df.withColumn("decoded", byte_bpe.decode("ids", vocabulary))
    )
    encode = make_tiktoken_encoder(vocabulary)
    assert len(rows) == docs_df.count()
    for row in rows:
        assert row["ids"] == encode(row["original"] or "")
        assert row["decoded"] == (row["original"] or "").encode()
    return rows


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = random.Random(0)
    alphabet = "ab e\n\t'st1²٣é́  \x85\x1f.!<|>привет漢字😀﻿"
    random_texts = ["".join(rng.choices(alphabet, k=200)) for _ in range(40)]
    repeated_chars = [char * n for char in "a! 1" for n in (2, 3, 255, 256, 257)]
    long_words = [
        "".join(rng.choices("etaoinshr", k=n)) for n in (255, 256, 257, 20_000)
    ]
    texts = [*random_texts, *repeated_chars, *long_words, "<|endoftext|> I'll we'VE"]
    docs_df = support.make_documents_df(
        spark, [*support.make_edge_case_documents(), *enumerate(texts)], clashing=True
    )
    rows = assert_round_trip(materialize(docs_df), vocabulary, block_bytes=10_000)
    support.assert_conflicting_columns_preserved(rows, replaced=["ids"])


def test_tie_breaking_and_shuffled_ranks_match_tiktoken(spark):
    rng = random.Random(1)
    tokens = {
        "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(30)
    }
    ranked_tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        sorted(tokens), len(tokens)
    )
    vocabulary = byte_bpe.Vocabulary(
        {token: 2 * rank for rank, token in enumerate(ranked_tokens)}
    )
    texts = ["".join(rng.choices("ab", k=1 + n % 300)) for n in range(0, 3000, 7)]
    assert_round_trip(
        support.make_documents_df(spark, list(enumerate(texts))), vocabulary
    )
    ids_df = make_df(spark, "ids ARRAY<INT>", [([194, 1, None, -1, 10**6],), (None,)])
    decoded_df = ids_df.select(byte_bpe.decode("ids", vocabulary).alias("bytes"))
    assert collect_values(decoded_df, "bytes") == [None, "a����".encode()]


def test_encode_uses_aggregate_without_shuffle_and_handles_empty_input(spark):
    vocabulary = byte_bpe.Vocabulary({bytes([byte]): byte for byte in range(256)})
    encoded_df = byte_bpe.encode(
        support.make_documents_df(spark, [(1, "ab")]).select("text"), vocabulary
    )
    assert "aggregate(" in explain_plan(encoded_df) and "Exchange" not in explain_plan(
        encoded_df
    )
    assert collect_tuples(encoded_df) == [([97, 98],)]
    assert byte_bpe.encode(support.make_documents_df(spark, []), vocabulary).isEmpty()


def test_broadcasts_most_frequent_words_when_over_limit(spark, vocabulary, monkeypatch):
    frequent_words = [f" zq{letter}xj" for letter in "abcdefghij"]
    texts = [
        "".join(frequent_words * 20) + " " + support.generate_text(n, 100)
        for n in range(100)
    ]
    docs_df = materialize(support.make_documents_df(spark, list(enumerate(texts))))
    broadcast_values = []
    original_broadcast = spark.sparkContext.broadcast

    def spy_broadcast(value):
        broadcast_values.append(value)
        return original_broadcast(value)

    monkeypatch.setattr(byte_bpe, "MAX_COMMON_WORDS", len(frequent_words))
    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    assert_round_trip(docs_df, vocabulary, block_bytes=2_000)
    broadcast_words, _ = broadcast_values[0]
    assert sorted(broadcast_words.to_pylist()) == [
        word.encode() for word in frequent_words
    ]


def test_consecutive_words_needing_no_merges_form_one_segment(vocabulary):
    in_vocab_text = " the of and" * 500
    batch = pa.record_batch(
        {"row": [{"id": 1}], "text": [f"{in_vocab_text} zqxjkv{in_vocab_text} zqxjkv"]}
    )
    (block,) = byte_bpe._pretokenize_blocks(
        vocabulary, byte_bpe.BLOCK_BYTES, None, iter([batch])
    )
    (row,) = block.to_pylist()
    segment_ids = make_tiktoken_encoder(vocabulary)(in_vocab_text)
    assert (
        row["texts"] == [[segment_ids, [~0], segment_ids, [~0]]]
        and len(row["words"]) == 1
    )


def test_dictionary_encoded_words_match_regex_split():
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("asZé».,.,'  \n1п漢\u0301", k=n % 40)) for n in range(4000)
    ]
    words, word_indices = byte_bpe._dictionary_encode_words(
        pa.chunked_array([texts]), byte_bpe.SPLIT_PATTERN
    )
    dictionary = words.cast(pa.string()).to_pylist()
    actual = [
        [dictionary[index] for index in indices] for indices in word_indices.to_pylist()
    ]
    assert actual == [regex.findall(byte_bpe.SPLIT_PATTERN, text) for text in texts]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        byte_bpe.Vocabulary({b"a": 0})


def test_query_digests_match_tiktoken(spark, sample_dir, vocabulary):
    encode = make_tiktoken_encoder(vocabulary)
    expected = []
    for doc in stored_rows(sample_dir, "documents"):
        ids = encode(doc["text"] or "")
        texts = (",".join(map(str, ids)), doc["text"] or "")
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((doc["doc_id"], len(ids), *digests))
    assert sorted(
        collect_tuples(queries.byte_bpe_round_trip(spark, sample_dir))
    ) == sorted(expected)
