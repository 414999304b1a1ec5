"""Rule-based quality filtering as a short-circuit cascade.

A document is rejected at the first rule it fails, so rule order affects the cost but never whether
the document is kept. Rules are ordered by rejections per second, measured on a sample.
"""

import re
import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, struct

from feedlake.llm.batches import as_list, map_texts
from feedlake.llm.columns import quoted_col, sanitized_text, with_struct_fields
from feedlake.sources.parallelism import estimate_input_bytes

WINDOW_WORDS = 8
SAMPLE_BYTES = 4 << 20
_WHITESPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_LETTER_PATTERN = re.compile(r"[^\W\d_]")


class TextMetrics:
    """Lazily computed metrics of a single text, used by the quality rules.

    Words are split on ASCII whitespace, and lines are split on line feeds.
    """

    def __init__(self, text: bytes) -> None:
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def word_counts(self) -> Counter[bytes]:
        return Counter(self.words)

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Total number of code points in all words."""
        return len(self.text.translate(None, _WHITESPACE + _UTF8_CONTINUATIONS))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, _SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a repeated 8-gram, including its first occurrence."""
        windows = list(
            zip(*(self.words[start:] for start in range(WINDOW_WORDS)), strict=False)
        )
        if len(set(windows)) == len(windows):
            return 0
        window_counts = Counter(windows)
        starts = np.flatnonzero([window_counts[window] > 1 for window in windows])
        return WINDOW_WORDS + int(np.minimum(np.diff(starts), WINDOW_WORDS).sum())

    @property
    def n_echoes(self) -> int:
        """Number of words that repeat the immediately preceding word."""
        return sum(map(eq, self.words, self.words[1:]))

    @property
    def n_upper_words(self) -> int:
        """Number of all-caps words (at least one of A-Z and none of a-z)."""
        return sum(map(bytes.isupper, self.words))

    @property
    def n_letterless_words(self) -> int:
        """Number of words with no letters in any script."""
        candidates = (word for word in self.word_counts if not word.islower())
        return sum(
            self.word_counts[word]
            for word in candidates
            if not _LETTER_PATTERN.search(word.decode())
        )

    @property
    def top_word_count(self) -> int:
        return max(self.word_counts.values(), default=0)


@dataclass(frozen=True)
class Rule:
    """A named predicate that is true for documents that should be rejected."""

    name: str
    rejects: Callable[[TextMetrics], bool]


MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
RULES = (
    Rule("too_short", lambda m: m.n_words < MIN_WORDS),
    Rule(
        "repeated_passages",
        lambda m: 100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words,
    ),
    Rule("repeated_lines", lambda m: m.n_dup_lines > 0.5 * len(m.lines)),
    Rule("symbols", lambda m: m.n_symbols > 0.1 * m.n_words + 2),
    Rule(
        "word_length", lambda m: not 2.5 * m.n_words <= m.word_chars <= 15 * m.n_words
    ),
    Rule("echoes", lambda m: m.n_echoes > 0.3 * m.n_words),
    Rule("shouting", lambda m: m.n_upper_words > 0.6 * m.n_words),
    Rule("few_letters", lambda m: m.n_letterless_words > 0.35 * m.n_words),
    Rule("dominant_word", lambda m: m.top_word_count > 0.4 * m.n_words),
)
"""Default quality rules for prose in any language with space-delimited words."""


@dataclass(frozen=True)
class RuleProfile:
    """Rule timings and rejection counts measured on a sample."""

    seconds: Mapping[str, float]
    """Run time of each rule, measured in isolation."""
    outcomes: Mapping[frozenset[str], int]
    """Number of documents for each exact set of failed rules."""

    def order(self, rules: Sequence[Rule]) -> list[Rule]:
        """Order rules greedily by rejections per second among documents that pass earlier rules.

        Counting only the remaining documents keeps redundant rules from ranking early. Ties are
        broken by lower cost, then by input order.
        """
        pending_rules, remaining_outcomes, ordered = (
            list(rules),
            dict(self.outcomes),
            [],
        )

        def get_priority(rule: Rule) -> tuple[float, float]:
            cost = max(self.seconds.get(rule.name, 0.0), 1e-9)
            return (
                sum(
                    n for failed, n in remaining_outcomes.items() if rule.name in failed
                )
                / cost,
                -cost,
            )

        while pending_rules:
            best = max(pending_rules, key=get_priority)
            pending_rules.remove(best)
            ordered.append(best)
            remaining_outcomes = {
                failed: n
                for failed, n in remaining_outcomes.items()
                if best.name not in failed
            }
        return ordered


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    text: str = "text",
    sample_bytes: int = SAMPLE_BYTES,
) -> RuleProfile:
    """Time every rule on a random sample of about ``sample_bytes`` of the stored documents.

    One row is collected to the driver for each combination of failed rules.
    """
    names = [rule.name for rule in rules]
    if len(set(names)) < len(names):
        raise ValueError("Rules need different names")

    def profile_document(document: bytes) -> dict[str, list]:
        failed_rules, seconds = [], []
        for rule in rules:
            start_time = time.thread_time()
            if rule.rejects(TextMetrics(document)):
                failed_rules.append(rule.name)
            seconds.append(time.thread_time() - start_time)
        return {"broken": failed_rules, "seconds": seconds}

    def profile_batch(texts: pa.Array) -> pa.Array:
        fields = {"broken": pa.list_(pa.string()), "seconds": pa.list_(pa.float64())}
        return pa.array(map(profile_document, as_list(texts)), pa.struct(fields))

    sample = docs.sample(
        min(1.0, sample_bytes / max(estimate_input_bytes(docs), 1)), seed=0
    )
    schema = "broken ARRAY<STRING>, seconds ARRAY<DOUBLE>"
    profiled = sample.select(
        map_texts(profile_batch, sanitized_text(text).cast("binary"), schema).alias(
            "trial"
        )
    )
    timings = array(*(F.sum(col("trial.seconds")[i]) for i in range(len(rules))))
    stats = (
        profiled.groupBy("trial.broken")
        .agg(count("*").alias("n"), timings.alias("s"))
        .collect()
    )
    return RuleProfile(
        {name: sum(row.s[i] for row in stats) for i, name in enumerate(names)},
        {frozenset(row.broken): row.n for row in stats},
    )


def apply_cascade(
    docs: DataFrame,
    rules: Sequence[Rule],
    *,
    text: str = "text",
    report: Sequence[str] = (),
) -> DataFrame:
    """Add a ``kept`` flag and ``rejected_by``, the name of the first rule that the text fails.

    Later rules are skipped. ``report`` lists the :class:`TextMetrics` counts to add as columns for
    every document, whether or not a rule used them.
    """

    def evaluate_document(document: bytes) -> tuple:
        metrics = TextMetrics(document)
        rejected_by = next((rule.name for rule in rules if rule.rejects(metrics)), None)
        return (
            *(getattr(metrics, name) for name in report),
            rejected_by is None,
            rejected_by,
        )

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        status_fields = {"kept": pa.bool_(), "rejected_by": pa.string()}
        fields = dict.fromkeys(report, pa.int64()) | status_fields
        return pa.array(map(evaluate_document, as_list(texts)), pa.struct(fields))

    schema = (
        "".join(f"{name} BIGINT, " for name in report)
        + "kept BOOLEAN, rejected_by STRING"
    )
    return with_struct_fields(
        docs, map_texts(evaluate_batch, sanitized_text(text).cast("binary"), schema)
    )


def check_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    text: str = "text",
    report: Sequence[str] = (),
    sample_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Order the rules by profiling a sample, then run :func:`apply_cascade` on every full text.

    No documents are shuffled, and rows are evaluated independently, including duplicates. A NULL or
    empty text has no words, so the default rules reject it. An empty table returns no rows.
    ``kept`` is deterministic, while ``rejected_by`` depends on the measured rule order.
    """
    profile = profile_rules(docs, rules, text=text, sample_bytes=sample_bytes)
    return apply_cascade(docs, profile.order(rules), text=text, report=report)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, *, text: str = "text"
) -> DataFrame:
    """Return the rows that pass :func:`check_quality`, with their columns unchanged."""
    packed = docs.select(quoted_col(text).alias("text"), struct("*").alias("row"))
    return check_quality(packed, rules).where("kept").select("row.*")
