import random
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlake.llm import queries, toxicity
from feedlake.llm.levenshtein import LexiconAutomaton, max_edit_distance
from tests.llm import support
from tests.support.build import make_df, explain_plan
from tests.support.compare import collect_dicts, stored_rows

# All insults and chat messages in this file are synthetic test data.
TERMS = ("nitwit", "blockhead", "dolt")
MODEL = toxicity.Model(dict.fromkeys(TERMS, 1.0))
LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


def distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def scores(*texts, model=MODEL):
    return model.scores(pa.array(texts)).to_pylist()


@settings(deadline=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=10), max_size=6, unique=True),
    st.lists(st.text("abé😀", max_size=11), max_size=20),
)
def test_automaton_finds_nearest_term_within_max_edit_distance(terms, words):
    words = [
        *words,
        *(f"{term[1:]}{suffix}" for term in terms for suffix in ("", "a", "z😀")),
    ]
    expected = []
    for word in words:
        candidates = ((distance(word, term), index) for index, term in enumerate(terms))
        matches = (
            pair for pair in candidates if pair[0] <= max_edit_distance(terms[pair[1]])
        )
        expected.append(min(matches, default=(-1, -1)))
    term_indices, edit_distances = LexiconAutomaton(terms).match(words)
    assert list(zip(edit_distances, term_indices, strict=True)) == expected


@pytest.mark.parametrize(
    "text",
    [
        "what a NITWIT!!!",
        "such a n1twit",
        "a nit*it indeed",
        "you blokhed",
        "well,dolt,go",
        'The sign says "open" so come on in and sit, nitwit, or "leave"',
        "it isn't hard, nitwit, it's easy",
    ],
)
def test_flags_toxic_text_across_spelling_variants(text):
    assert scores(text)[0] >= toxicity.THRESHOLD


@pytest.mark.parametrize(
    "text",
    [
        "a fine day for a walk",
        "the antinitwittery league",
        'She said "you are a nitwit" and left.',
        "The word nitwit is an old insult.",
        "It appears as “blockhead” in the play.",
        "'dolt'",
    ],
)
def test_does_not_flag_clean_or_quoted_text(text):
    assert scores(text)[0] < toxicity.THRESHOLD


def test_context_affects_scores_without_leaking_across_documents():
    context_scores = scores(
        "hi", 'he wrote "a nitwit"', "a nitwit", "you nitwit", "you nitwit, you dolt"
    )
    assert (
        context_scores[1:] == sorted(context_scores[1:])
        and abs(context_scores[0] - context_scores[1]) < 0.01
    )
    assert scores('you said "so', "nitwit", 'you" there')[1] == scores("nitwit")[0]


def test_scores_edge_cases_and_preserves_columns(spark):
    rows = [
        *support.make_edge_case_documents(),
        (50, support.generate_text(1, 70_000) + " you nitwit"),
    ]
    docs = support.make_documents_df(spark, rows, clashing=True)
    scored_rows = collect_dicts(toxicity.score(docs, MODEL))
    assert [row["doc_id"] for row in scored_rows if row["score"] >= 0.3] == [50]
    assert len(scored_rows) == len(rows) and all(
        0 < row["score"] < 1 for row in scored_rows
    )
    support.assert_conflicting_columns_preserved(scored_rows, replaced=["score"])
    non_toxic_df = toxicity.drop_toxic(docs, MODEL)
    assert non_toxic_df.count() == len(rows) - 1 and "Exchange" not in explain_plan(
        non_toxic_df
    )
    support.assert_conflicting_columns_preserved(collect_dicts(non_toxic_df))


def test_training_learns_toxic_terms_without_overfitting_to_duplicates(spark):
    rng = random.Random(0)
    clean = [
        f"{support.generate_text(n, 80)} {'bolt' * (n % 9 == 0)}" for n in range(600)
    ]
    toxic = [
        f"{support.generate_text(-n, 80)} {' '.join(rng.sample(TERMS, 2))}"
        for n in range(1, 60)
    ]
    duplicates = [
        f"{support.generate_text(999, 300)} quokka nitwit dolt {n}" for n in range(60)
    ]
    docs = support.make_documents_df(
        spark, [*enumerate(clean + toxic + duplicates), (None, "x"), (0, None)]
    )
    labels = [(n, int(n >= 600)) for n in range(800)] + [(None, 1), (1, None), (600, 0)]
    model = toxicity.train(
        support.add_conflicting_columns(docs), make_df(spark, LABEL_SCHEMA, labels)
    )
    assert {term for term, weight in model.terms.items() if weight > 0.5} == set(TERMS)
    assert "bolt" in model.ordinary
    predictions = [
        score >= 0.3
        for score in scores("quokka", "bolt bolt", "d0lt nitwitt", model=model)
    ]
    assert predictions == [False, False, True]


def test_training_without_labels_falls_back_to_seed_terms(spark):
    docs = support.make_documents_df(spark, [])
    labels = make_df(spark, LABEL_SCHEMA, [])
    model = toxicity.train(docs, labels, seed_terms=["Dolt"])
    assert model.terms == {"dolt": 1.0} and toxicity.score(docs, model).isEmpty()
    assert scores("dolt", "", model=toxicity.Model({})) == scores("", "")


def test_query_is_accurate_on_held_out_labels(spark, large_sample_dir):
    scored_df = queries.toxicity_scores(spark, large_sample_dir)
    rows_by_id = {row["doc_id"]: row for row in collect_dicts(scored_df)}
    for doc_id, row in rows_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert row["predicted"] == (row["score"] >= 0.3)
    labels = stored_rows(large_sample_dir, "labels")
    labelled_rows = [(rows_by_id[label["doc_id"]], label["toxic"]) for label in labels]
    for target_class, min_recall in ((1, 0.9), (0, 0.99)):
        matches = [
            row["predicted"] == label
            for row, label in labelled_rows
            if row["held_out"] and label == target_class
        ]
        assert sum(matches) >= min_recall * len(matches)
