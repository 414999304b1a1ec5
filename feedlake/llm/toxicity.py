"""Lexicon-based toxicity scoring with fuzzy matching and quotation detection.

A Levenshtein automaton finds exact and misspelled matches of lexicon terms. The surrounding words
and quotation marks determine the probability that each match is quoted. A logistic model converts
the weighted sums of unquoted, targeted (second-person) and quoted matches into a score.
"""

import math
import sys
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, greatest, xxhash64

from feedlake.llm.batches import (
    SLICE_BYTES,
    Words,
    as_list,
    blocks,
    map_texts,
    mix64,
    counts_to_offsets,
)
from feedlake.llm.columns import quoted_col, sanitized_text
from feedlake.llm.levenshtein import LexiconAutomaton
from feedlake.operators.frames import aggregate
from feedlake.sources.workspace import materialize, materialize_counting, scratch_folder

MAX_EXAMPLES = 30_000
MAX_TERMS = 2_000
THRESHOLD = 0.3
QUOTE_WINDOW = 25
CUE_WINDOW = 5

# Cue words for reported speech and second-person address, in English, German, French and
# Spanish.
REPORTED_SPEECH_WORDS = (
    """said says wrote writes called calls quoted quote quotes tweeted shouted
    reported word words term slur insult sagte sagt schrieb nannte zitat wort begriff disait écrit
    traité citation mot terme dijo escribió llamó cita palabra término""".split()
)
SECOND_PERSON_WORDS = (
    "you your yourself dich dir dein deine toi vous tu tú eres usted".split()
)

_QUOTATION_MARKS = [ord(mark) for mark in "\"'‘’‚“”„«»‹›「」"]
_MASKING_MARKS = [ord(mark) for mark in "@$*!#"]
# Log-odds weights for a match being quoted: intercept, inside quotes, after a reported-speech cue.
_QUOTATION_LOGIT_WEIGHTS = (-3.5, 5.0, 3.5)
# Default feature weights, also used as the prior during training.
_PRIOR_WEIGHTS = (-4.0, 7.0, 3.0, -0.5, 0.0)
_PRIOR_STRENGTH = 2.0
_USUAL_WORDS = 200
_EXPECTED_TERMS = 50
_TERM_PRECISIONS = (0.6, 0.8, 0.99)
_MISSPELLING_WEIGHT = 0.8
_NUM_MINHASHES = 3
_SHINGLE_WORDS = 5


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class _Tokenizer:
    """Splits texts into lowercase alphanumeric words and locates quotation marks."""

    @cached_property
    def _is_letter(self) -> np.ndarray:
        table = np.zeros(sys.maxunicode + 1, bool)
        all_chars = (
            np.arange(len(table), dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        for match in regex.finditer(r"[\p{L}\p{M}\p{N}]+", all_chars):
            table[match.start() : match.end()] = True
        return table

    def read(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """Return the words, each quotation mark's word offset, and a mask of opening quotes."""
        lowered = as_list(pc.utf8_lower(texts))
        codepoints = np.frombuffer(
            " ".join(["", *lowered, ""]).encode("utf-32-le"), np.uint32
        )
        in_word = self._is_letter[codepoints]
        symbol_indices = np.flatnonzero(~in_word & (codepoints != ord(" ")))
        is_infix = in_word[symbol_indices - 1] & in_word[symbol_indices + 1]
        in_word[
            symbol_indices[
                is_infix & np.isin(codepoints[symbol_indices], _MASKING_MARKS)
            ]
        ] = True
        cleaned = (
            np.where(in_word, codepoints, np.uint32(ord(" ")))
            .tobytes()
            .decode("utf-32-le")
        )
        bounds = counts_to_offsets([len(text) + 1 for text in lowered]).tolist()
        cleaned_texts = (
            cleaned[start:stop] for start, stop in zip(bounds, bounds[1:], strict=False)
        )
        quote_indices = symbol_indices[
            ~is_infix & np.isin(codepoints[symbol_indices], _QUOTATION_MARKS)
        ]
        is_opening = ~in_word[quote_indices - 1] & (
            in_word[quote_indices + 1] | (codepoints[quote_indices] == ord("«"))
        )
        quote_offsets = np.searchsorted(
            np.flatnonzero(in_word[1:] & ~in_word[:-1]), quote_indices
        )
        return Words.of(pa.array(cleaned_texts, pa.string())), quote_offsets, is_opening


@dataclass(frozen=True)
class Model:
    """A lexicon and the logistic weights that convert its matches into a score.

    ``Model({"term": 1.0})`` uses the default weights and needs no training.
    """

    terms: Mapping[str, float]
    """Maps each lowercase term to the confidence that it is abusive."""
    ordinary: frozenset[str] = frozenset()
    """Allowlist of benign words that would otherwise match as misspelled terms."""
    weights: Sequence[float] = _PRIOR_WEIGHTS

    @cached_property
    def _reader(self) -> _Tokenizer:
        return _Tokenizer()

    @cached_property
    def automaton(self) -> LexiconAutomaton:
        return LexiconAutomaton(list(self.terms))

    @cached_property
    def _lookalikes(self) -> Counter[int]:
        return Counter(self.automaton.match(list(self.ordinary))[0].tolist())

    def _hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and weights of the words that match the lexicon.

        Fuzzy matches are down-weighted as possible false positives, which are more likely in long
        texts and for terms that resemble many benign words. Digits and symbols inside a word are
        treated as deliberate obfuscation and are not down-weighted.
        """
        distinct_words = as_list(words.distinct)
        term_ids, edit_distances = self.automaton.match(distinct_words)
        confidence, (match_weights, lookalike_counts) = list(
            self.terms.values()
        ), np.zeros((2, len(distinct_words)))
        for i in np.flatnonzero(term_ids >= 0).tolist():
            word, term_id = distinct_words[i], term_ids[i]
            if edit_distances[i] and word in self.ordinary:
                continue
            match_weights[i] = confidence[term_id]
            if edit_distances[i] and word.isalpha():
                match_weights[i] *= _MISSPELLING_WEIGHT ** edit_distances[i]
                lookalike_counts[i] = self._lookalikes[term_id]
        matches = np.flatnonzero((match_weights > 0)[words.codes])
        codes = words.codes[matches]
        length_factor = 1 + words.counts[words.rows[matches]] / _USUAL_WORDS
        return matches, match_weights[codes] / (
            1 + lookalike_counts[codes] * length_factor
        )

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return per-text features: intercept, unquoted/targeted/quoted matches, unquoted density."""
        words, quote_offsets, is_opening = self._reader.read(texts)
        matches, match_weights = self._hits(words)
        rows = words.rows[matches]
        word_offsets = counts_to_offsets(words.counts)
        first_word = word_offsets[rows]
        last_word = word_offsets[rows + 1] - 1

        def has_nearby_cue(cue_words: list[str], before: int, after: int) -> np.ndarray:
            is_cue = pc.is_in(words.distinct, pa.array(cue_words)).to_numpy(
                zero_copy_only=False
            )
            window = (matches + np.arange(-before, after + 1)[:, None]).clip(
                first_word, last_word
            )
            return is_cue[words.codes[window]].any(axis=0)

        # Add sentinels at infinity for matches with no quotation mark on one side.
        quote_offsets = np.r_[-np.inf, quote_offsets, np.inf]
        is_opening = np.r_[False, is_opening, True]
        next_quote = np.searchsorted(quote_offsets, matches, side="right")
        in_quotes = is_opening[next_quote - 1] & (
            quote_offsets[next_quote - 1]
            >= np.maximum(first_word, matches - QUOTE_WINDOW)
        )
        in_quotes &= ~is_opening[next_quote] & (
            quote_offsets[next_quote]
            <= np.minimum(last_word, matches + QUOTE_WINDOW) + 1
        )
        quote_features = [
            np.ones(len(matches)),
            in_quotes,
            has_nearby_cue(REPORTED_SPEECH_WORDS, CUE_WINDOW, 0),
        ]
        p_quoted = _sigmoid(np.dot(_QUOTATION_LOGIT_WEIGHTS, quote_features))
        p_targeted = (1 - p_quoted) * has_nearby_cue(SECOND_PERSON_WORDS, CUE_WINDOW, 2)
        sums = [
            np.bincount(rows, match_weights * p, len(texts))
            for p in (1 - p_quoted, p_targeted, p_quoted)
        ]
        density = sums[0] * _USUAL_WORDS / np.maximum(words.counts, _USUAL_WORDS)
        return np.column_stack([np.ones(len(texts)), *np.log1p([*sums, density])])

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(_sigmoid((self.evidence(texts) * self.weights).sum(axis=1)))


def score(docs_df: DataFrame, model: Model, *, text: str = "text") -> DataFrame:
    """Add a ``score`` column between 0 and 1, computed solely from each row's full text.

    NULL and empty texts get the same low score as any text without matches. Duplicate rows get
    equal scores, empty input returns no rows, and no shuffle is required.
    """
    return docs_df.withColumn(
        "score", map_texts(model.scores, sanitized_text(text), "DOUBLE")
    )


def drop_toxic(
    docs_df: DataFrame,
    model: Model,
    *,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep the rows whose :func:`score` is below ``threshold``, leaving their columns unchanged."""
    return docs_df.where(
        map_texts(model.scores, sanitized_text(text), "DOUBLE") < threshold
    )


def train(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    text: str = "text",
    seed_terms: Iterable[str] = (),
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> Model:
    """Learn a lexicon and weights from the documents in ``labels_df`` (``doc_id``, ``toxic``).

    At most ``max_examples`` labelled ids are sampled by hash, and at most ``max_terms`` terms are
    learned in addition to ``seed_terms``. NULL ids and labels are ignored. An id with multiple
    labels is toxic if any label is, and an id with multiple texts uses the lexicographic maximum.
    If either class is missing, the model has only the seed terms and the default weights.
    """
    seed_lexicon = dict.fromkeys(sorted(term.lower() for term in seed_terms), 1.0)
    with scratch_folder(docs_df.sparkSession, "toxicity") as folder:
        sample_df = materialize(
            _sample_labelled_texts(docs_df, labels_df, text, max_examples), folder
        )
        examples_df, class_counts = materialize_counting(
            _drop_near_duplicates(sample_df), folder, toxic="toxic", clean="NOT toxic"
        )
        if not (class_counts["toxic"] and class_counts["clean"]):
            return Model(seed_lexicon)
        partial_counts_df = examples_df.mapInArrow(
            _count_words, "word STRING, toxic BIGINT, clean BIGINT"
        )
        word_counts_df = aggregate(
            partial_counts_df, ["word"], {"toxic": "sum(toxic)", "clean": "sum(clean)"}
        )
        vocabulary_df = materialize(word_counts_df, folder)
        terms = _learn_terms(vocabulary_df, max_terms) | seed_lexicon
        model = Model(terms, _lookalikes(vocabulary_df, Model(terms)))
        return replace(model, weights=_fit_weights(examples_df, model))


def _sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, text: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` labelled texts, broadcasting their ids to avoid shuffling the rest."""
    valid_labels_df = labels_df.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels_df = aggregate(
        valid_labels_df, ["doc_id"], {"toxic": "max(int(toxic)) > 0"}
    )
    sampled_labels_df = doc_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    texts_df = docs_df.select(quoted_col("doc_id"), sanitized_text(text).alias("text"))
    num_tasks = docs_df.sparkSession.sparkContext.defaultParallelism
    labelled_df = texts_df.join(broadcast(sampled_labels_df), "doc_id").repartition(
        num_tasks, "doc_id"
    )
    return aggregate(labelled_df, ["doc_id", "toxic"], {"text": "max(text)"})


def _drop_near_duplicates(sample_df: DataFrame) -> DataFrame:
    """Drop near-duplicates so rare words in a widely copied toxic text are not learned as abusive.

    Texts are near-duplicates if they share a label and any MinHash value over five-word shingles.
    """

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        shingles = hashes = words.hashes()
        positions = np.arange(len(hashes)) - counts_to_offsets(words.counts)[words.rows]
        for _ in range(1, _SHINGLE_WORDS):
            shingles = hashes + mix64(np.roll(shingles, 1)) * (positions > 0)
        is_complete = (
            positions + 1 >= np.minimum(words.counts, _SHINGLE_WORDS)[words.rows]
        )
        signatures = np.full((_NUM_MINHASHES, len(texts)), np.iinfo(np.int64).max)
        for minhashes in signatures:
            shingles = mix64(shingles)
            np.minimum.at(
                minhashes, words.rows[is_complete], shingles[is_complete].view(np.int64)
            )
        return pa.array(signatures.T.tolist(), pa.list_(pa.int64()))

    hashed_df = sample_df.withColumn(
        "hashes", map_texts(compute_minhashes, col("text"), "ARRAY<BIGINT>")
    )
    exploded_df = hashed_df.selectExpr(
        "doc_id", "toxic", "posexplode(hashes) AS (kind, hash)"
    )
    min_ids_df = aggregate(
        exploded_df, ["hash", "kind", "toxic"], {"doc_id": "min(doc_id)"}
    )
    canonical_ids_df = aggregate(min_ids_df, ["doc_id"], {"n": "count(*)"}).where(
        f"n = {_NUM_MINHASHES}"
    )
    return sample_df.join(broadcast(canonical_ids_df), "doc_id", "left_semi").select(
        "text", "toxic"
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency in the toxic and clean texts of each block."""
    tokenizer = _Tokenizer()
    for block in blocks(batches, 2 * SLICE_BYTES):
        words, _, _ = tokenizer.read(block["text"].combine_chunks())
        pairs, _ = np.unique(
            words.codes.astype(np.int64) << 32 | words.rows, return_counts=True
        )
        is_toxic, vocab_size = block["toxic"].to_numpy()[pairs & 0xFFFFFFFF], len(
            words.distinct
        )
        counts = [
            np.bincount(pairs[mask] >> 32, minlength=vocab_size)
            for mask in (is_toxic, ~is_toxic)
        ]
        yield pa.record_batch([words.distinct, *counts], ["word", "toxic", "clean"])


def _learn_terms(vocabulary_df: DataFrame, limit: int) -> dict[str, float]:
    """Return likely abusive terms, weighted by posterior probability and smoothed precision.

    Assumes abusive terms occur mostly in toxic texts, while other words do so at the base rate.
    """
    vocab_size, base_rate = vocabulary_df.selectExpr(
        "count(*)", "sum(toxic) / sum(toxic + clean)"
    ).first()
    if not vocab_size or not 0 < base_rate < 1:
        return {}
    rates = (base_rate + (1 - base_rate) * precision for precision in _TERM_PRECISIONS)
    log_ratios = (
        (math.log(rate / base_rate), math.log((1 - rate) / (1 - base_rate)))
        for rate in rates
    )
    llr_exprs = (
        col("toxic") * toxic_llr + col("clean") * clean_llr
        for toxic_llr, clean_llr in log_ratios
    )
    log_odds = math.log(min(_EXPECTED_TERMS / vocab_size, 0.01)) + greatest(*llr_exprs)
    candidates_df = vocabulary_df.withColumn("odds", log_odds).where(
        "toxic > 1 AND odds > -2"
    )
    return {
        row.word: float(_sigmoid(row.odds)) * row.toxic / (row.toxic + row.clean + 1)
        for row in candidates_df.orderBy(desc("odds"), "word").limit(limit).collect()
    }


def _lookalikes(vocabulary_df: DataFrame, model: Model) -> frozenset[str]:
    """Find mostly benign words in the sample that the automaton matches as misspelled terms."""

    def is_fuzzy_match(words: pa.Array) -> pa.Array:
        return pa.array(model.automaton.match(as_list(words))[1] > 0)

    benign_df = vocabulary_df.where("2 * clean >= toxic")
    lookalikes_df = benign_df.where(
        map_texts(is_fuzzy_match, col("word"), "BOOLEAN")
    ).select("word")
    return frozenset(row.word for row in lookalikes_df.collect())


def _fit_weights(examples_df: DataFrame, model: Model) -> list[float]:
    """Fit a logistic regression, initialized at and L2-regularized toward the default weights."""

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(model.evidence(texts).round(3).tolist(), pa.list_(pa.float64()))

    features_df = examples_df.withColumn(
        "x", map_texts(extract_features, col("text"), "ARRAY<DOUBLE>")
    )
    grouped_rows = sorted(
        aggregate(features_df, ["x", "toxic"], {"n": "count(*)"}).collect()
    )
    features, labels, counts = map(np.array, zip(*grouped_rows, strict=True))
    prior = np.array(_PRIOR_WEIGHTS)
    weights = prior.copy()
    for _ in range(100):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + _PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        weights -= step / max(1.0, np.abs(step).max())
    return weights.tolist()
