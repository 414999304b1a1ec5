from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedlake.llm import quality, queries
from feedlake.llm.quality import Rule
from tests.llm import support
from tests.support.build import explain_plan
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    stored_rows,
    collect_tuples,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CLEAN_TEXT = support.generate_text(1, 100)
# Synthetic low-quality texts, one per rule.
LOW_QUALITY_TEXTS = {
    "too_short": support.generate_text(2, 19),
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "repeated_lines": "\n".join([CLEAN_TEXT, *"a b a a b b a".split()]),
    "symbols": CLEAN_TEXT.replace(" ", "### ", 10),
    "word_length": " ".join(word * 9 for word in CLEAN_TEXT.split()),
    "echoes": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": " ".join(
        f"{word} {100 + n}" for n, word in enumerate(CLEAN_TEXT.split())
    ),
    "dominant_word": CLEAN_TEXT.replace(" ", " buy "),
}


def reference_counts(text):
    words = support.split_words(text)
    lines = [line for line in (text or "").split("\n") if support.split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return dict(zip(COUNT_COLUMNS, counts, strict=True))


@given(
    st.lists(st.sampled_from(["a ", "b ", "é#", "\n", "\r", "\x1c", " ", "a b a b a "]))
)
def test_text_metrics_match_reference(fragments):
    metrics = quality.TextMetrics("".join(fragments).encode())
    assert {name: getattr(metrics, name) for name in COUNT_COLUMNS} == reference_counts(
        "".join(fragments)
    )


def test_computes_metrics_for_edge_cases_and_preserves_columns(spark):
    docs = support.make_documents_df(
        spark, support.make_edge_case_documents(), clashing=True
    )
    checked_df = quality.check_quality(docs, report=COUNT_COLUMNS)
    rows = collect_dicts(checked_df)
    assert "Exchange" not in explain_plan(checked_df)
    assert len(rows) == len(support.make_edge_case_documents())
    for row in rows:
        assert {name: row[name] for name in COUNT_COLUMNS} == reference_counts(
            row["text"]
        )
        assert row["kept"] == (row["n_words"] >= 20) == (row["rejected_by"] is None)
    support.assert_conflicting_columns_preserved(rows, replaced=["kept"])
    filtered_rows = collect_dicts(quality.drop_low_quality(docs))
    assert len(filtered_rows) == sum(row["kept"] for row in rows)
    support.assert_conflicting_columns_preserved(filtered_rows)


@pytest.mark.parametrize("rule", quality.RULES, ids=lambda rule: rule.name)
def test_each_rule_rejects_low_quality_text_and_accepts_clean_text(rule):
    assert rule.rejects(quality.TextMetrics(LOW_QUALITY_TEXTS[rule.name].encode()))
    assert not rule.rejects(quality.TextMetrics(CLEAN_TEXT.encode()))


def test_filter_result_is_independent_of_rule_order(spark):
    docs = support.make_documents_df(
        spark, list(enumerate([CLEAN_TEXT, *LOW_QUALITY_TEXTS.values()]))
    )
    for rules in (quality.RULES, quality.RULES[::-1]):
        assert collect_tuples(
            quality.apply_cascade(docs, rules).where("kept"), "doc_id"
        ) == [(0,)]


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [
        Rule("empty", lambda m: not m.n_words),
        Rule("divides", lambda m: 1 / m.n_words > 1),
    ]
    checked_df = quality.apply_cascade(
        support.make_documents_df(spark, [(1, ""), (2, "a")]), rules
    )
    assert collect_tuples(checked_df, "doc_id", "rejected_by") == [
        (1, "empty"),
        (2, None),
    ]


def test_rules_are_ordered_by_marginal_rejections_per_second(spark):
    def make_delayed_predicate(iterations, predicate):
        return lambda m: sum(range(iterations)) >= 0 and predicate(m.n_words)

    rules = [
        Rule("idle", make_delayed_predicate(30_000, lambda n: False)),
        Rule("slow", make_delayed_predicate(100_000, lambda n: n > 20)),
        Rule("repeats_quick", make_delayed_predicate(10_000, lambda n: n <= 10)),
        Rule("quick", make_delayed_predicate(0, lambda n: n <= 10)),
    ]
    docs = support.make_documents_df(spark, [(n, "word " * n) for n in range(1, 51)])
    profile = quality.profile_rules(docs, rules)
    assert sorted(profile.outcomes.values()) == [10, 10, 30]
    assert [rule.name for rule in profile.order(rules)][:2] == ["quick", "slow"]


def test_empty_input_returns_empty_result(spark):
    assert quality.check_quality(support.make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_counts_and_labels(spark, sample_dir):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.quality_verdicts(spark, sample_dir))
    }
    expected = []
    for doc in stored_rows(sample_dir, "documents"):
        counts = reference_counts(doc["text"])
        base_failed = (
            counts["n_words"] < 20
            or 100 * counts["n_repeat_words"] > 30 * counts["n_words"]
        )
        is_kept = rows_by_id[doc["doc_id"]]["kept"] and not base_failed
        expected.append(
            {
                "doc_id": doc["doc_id"],
                **counts,
                "base_failed": base_failed,
                "kept": is_kept,
            }
        )
    assert_same_rows(rows_by_id.values(), expected)
    labelled_rows = [
        (rows_by_id[label["doc_id"]], label["quality"])
        for label in stored_rows(sample_dir, "labels")
    ]
    matches = [
        row["kept"] == label for row, label in labelled_rows if not row["base_failed"]
    ]
    assert sum(matches) >= 0.99 * len(matches)
