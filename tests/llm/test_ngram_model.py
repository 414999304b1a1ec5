import math
import zlib
from collections import Counter
from types import SimpleNamespace
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from feedlake.llm import log_bloom, ngram_model, queries
from feedlake.llm.log_bloom import Quantiser
from tests.llm import support
from tests.support.build import explain_plan
from tests.support.compare import assert_same_rows, collect_dicts, stored_rows

END_TOKEN = " "


def tokenize(text):
    return [*support.split_words(text, lower=True), END_TOKEN]


def count_ngrams(texts, order):
    counts = Counter()
    for text in texts:
        tokens = (END_TOKEN, *tokenize(text))
        for stop in range(2, len(tokens) + 1):
            counts.update(
                tokens[start:stop] for start in range(max(stop - order, 0), stop)
            )
    return counts


class ReferenceModel:
    """Reference n-gram model backed by a dictionary instead of a Bloom filter."""

    def __init__(self, texts, config):
        self.settings = config
        self.counts = count_ngrams(texts, config.order)
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.total = sum(unigram_counts) + len(unigram_counts) + 1
        levels = config.quantiser.levels(np.array(list(self.counts.values())))
        self.rounded = dict(
            zip(self.counts, config.quantiser.expected(levels), strict=True)
        )

    def base(self, text):
        counts = [self.counts[token,] for token in tokenize(text)]
        score = sum(math.log10((count + 1) / self.total) for count in counts)
        return len(counts), sum(map(bool, counts)), pytest.approx(score)

    def score(self, text):
        tokens, log_prob = (END_TOKEN, *tokenize(text)), 0
        for stop in range(2, len(tokens) + 1):
            prob = (self.rounded.get(tokens[stop - 1 : stop], 0) + 1) / self.total
            for start in reversed(range(max(stop - self.settings.order, 0), stop - 1)):
                if context_count := self.rounded.get(tokens[start : stop - 1], 0):
                    confidence = context_count / (
                        context_count + self.settings.context_prior
                    )
                    ngram_prob = self.rounded.get(tokens[start:stop], 0) / context_count
                    prob += self.settings.max_weight * confidence * (ngram_prob - prob)
            log_prob += math.log10(prob)
        return log_prob


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    levels = Quantiser().levels(rng.zipf(1.8, len(keys)))
    bloom_filter = log_bloom.build(keys, levels, 10)
    errors = log_bloom.probe(bloom_filter, keys, 64).astype(int) - levels
    assert (
        errors.min() == 0 and (errors > 0).mean() < 0.03 and (errors > 1).mean() < 0.002
    )
    assert (log_bloom.probe(bloom_filter, absent_keys, 64) > 0).mean() < 0.03


@pytest.mark.parametrize("base", [1.2, 2, 5])
def test_quantisation_error_is_bounded_by_sqrt_of_base(base):
    counts = np.array([*range(1, 2000), 10**12, 2**62])
    ratios = Quantiser(base).expected(Quantiser(base).levels(counts)) / counts
    assert base**-0.5 <= ratios.min() * 1.0001 and ratios.max() <= base**0.5 * 1.0001


@pytest.mark.parametrize("order", [1, 3])
def test_broadcast_and_sharded_scores_match_reference(spark, monkeypatch, order):
    monkeypatch.setattr(ngram_model, "TEXT_BYTES_PER_SHARD", 100_000)
    monkeypatch.setattr(ngram_model, "BLOCK_BYTES", 2_000)
    config = ngram_model.ModelConfig(order, bits_per_entry=300)
    train_rows = support.make_edge_case_documents()
    model = ngram_model.train(
        support.make_documents_df(spark, train_rows, clashing=True), config
    )
    reference = ReferenceModel([text for _, text in train_rows], config)
    unseen_rows = [
        (n, support.generate_text(n, 90) + " unheard") for n in range(20, 40)
    ]
    docs = support.make_documents_df(spark, [*train_rows, *unseen_rows], clashing=True)
    rows = collect_dicts(ngram_model.score(docs, model))
    assert (
        model.shard_count > 3
        and model.tokens == reference.tokens
        and len(rows) == docs.count()
    )
    for row in rows:
        assert (row["n_tokens"], row["n_known"], row["base_score"]) == reference.base(
            row["text"]
        )
        assert row["score"] == pytest.approx(reference.score(row["text"]), rel=1e-4)
    support.assert_conflicting_columns_preserved(rows, replaced=["score"])
    assert "Exchange" not in explain_plan(ngram_model.score(docs, model))
    assert_same_rows(
        collect_dicts(ngram_model.score(docs, model, max_broadcast_bytes=0)), rows
    )


def test_probe_pass_count_is_independent_of_shard_count():
    saturated_shard = SimpleNamespace(value={"filter": b"\xff" * 8, "words": b""})

    def count_passes(shard_count):
        scorer = ngram_model._Scorer(ngram_model.ModelConfig(), shard_count, 1000, 100)
        with mock.patch.object(
            log_bloom, "_slots", wraps=log_bloom._slots
        ) as slots_spy:
            scorer.scores_nearby(
                [saturated_shard] * shard_count,
                pa.array([support.generate_text(0, 2000)]),
            )
        return slots_spy.call_count

    assert count_passes(100) == count_passes(1)


def test_shard_lookup_pass_count_is_independent_of_block_count():
    shard = {
        "shard": 0,
        "block": None,
        "filter": b"\xff" * 8,
        "words": b"",
        "phrases": None,
    }

    def count_passes(block_count):
        request = {"shard": 0, "words": bytes(8), "phrases": bytes(16)}
        rows = [shard, *(request | {"block": block} for block in range(block_count))]
        with mock.patch.object(
            log_bloom, "_slots", wraps=log_bloom._slots
        ) as slots_spy:
            (responses,) = ngram_model._serve_lookup_requests(
                3, iter([pa.RecordBatch.from_pylist(rows)])
            )
        assert responses["phrase_levels"].to_pylist() == [bytes([3, 3])] * block_count
        return slots_spy.call_count

    assert count_passes(100) == count_passes(1)


def test_sharded_scoring_does_not_shuffle_dropped_text_column(spark):
    docs = support.make_documents_df(spark, support.make_edge_case_documents())
    model = ngram_model.train(docs)
    scored_df = ngram_model.score(docs, model, keep_text=False, max_broadcast_bytes=0)
    scans = [
        line
        for line in explain_plan(scored_df, "formatted").splitlines()
        if "ReadSchema" in line
    ]
    assert scans and not any("string" in line for line in scans)
    expected = collect_dicts(ngram_model.score(docs, model).drop("text"))
    assert_same_rows(collect_dicts(scored_df), expected)
    assert_same_rows(
        collect_dicts(ngram_model.score(docs, model, keep_text=False)), expected
    )


def test_held_out_text_scores_higher_than_reversed_text(spark):
    def make_sentence(n):
        return f"the {n % 7}th cat sat on the {n % 11}th mat and then it slept"

    model = ngram_model.train(
        support.make_documents_df(spark, [(n, make_sentence(n)) for n in range(60)])
    )
    texts = [make_sentence(70), " ".join(reversed(make_sentence(70).split()))]
    scored_df = ngram_model.score(
        support.make_documents_df(spark, list(enumerate(texts))), model
    )
    original_row, reversed_row = sorted(
        collect_dicts(scored_df), key=lambda row: row["doc_id"]
    )
    assert original_row["base_score"] == pytest.approx(reversed_row["base_score"])
    assert (
        reversed_row["score"] < original_row["base_score"] < original_row["score"] - 5
    )


@pytest.mark.parametrize("limit", [-1, 1000])
def test_model_trained_on_empty_corpus_has_no_known_tokens(spark, limit):
    empty_df = support.make_documents_df(spark, [])
    model = ngram_model.train(empty_df)
    docs = support.make_documents_df(spark, [(1, "a b")])
    (row,) = collect_dicts(ngram_model.score(docs, model, max_broadcast_bytes=limit))
    assert (row["n_tokens"], row["n_known"], row["base_score"], row["score"]) == (
        3,
        0,
        0,
        0,
    )
    assert ngram_model.score(empty_df, model, max_broadcast_bytes=limit).isEmpty()


def test_query_excludes_held_out_documents_from_training(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in stored_rows(sample_dir, "documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceModel(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids],
        ngram_model.ModelConfig(),
    )
    rows = collect_dicts(queries.language_model_scores(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        text = texts[row["doc_id"]]
        assert (row["held_out"], row["train_tokens"]) == (
            row["doc_id"] in held_out_ids,
            reference.tokens,
        )
        assert (row["n_tokens"], row["n_known"], row["base_score"]) == reference.base(
            text
        )
    held_out_rows = [row for row in rows if row["held_out"]]
    expected_score = sum(reference.score(texts[row["doc_id"]]) for row in held_out_rows)
    assert sum(row["score"] for row in held_out_rows) == pytest.approx(
        expected_score, rel=0.01
    )
    assert expected_score > sum(row["base_score"] for row in held_out_rows)
