import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedlake.llm import crf, html_extraction, queries
from feedlake.llm.html_blocks import extract_leaf_blocks
from feedlake.llm.html_labels import SyntheticPage
from tests.llm import support
from tests.support.build import make_df, explain_plan
from tests.support.compare import collect_dicts, stored_rows, collect_tuples

# Synthetic pages with layouts not found in the sample data. Each has ARTICLE as its main content.
TITLE, FIRST, SECOND = ARTICLE = (
    support.generate_text(1, 6),
    support.generate_text(2, 70),
    support.generate_text(3, 45),
)
NOISE = support.generate_text(4, 40)
MENU = '<ul><li><a href="/">Home</a><li><a href="/a">About</a></ul>'
PAGE_LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{MENU}</header><main><article><header><h1>{TITLE}</h1>
        </header><p>{FIRST}<aside>{NOISE}</aside><p>{SECOND}<footer>Posted in News</footer>
        <section id="comments"><h3>Replies</h3><article><p>{NOISE}</p></article></section>
        </article></main><form><p>{NOISE}</p><button>Go</button></form><footer>{NOISE}</footer>""",
    "classes": f"""<body class="has-sidebar"><div id="cookieConsent"><p>{NOISE}</p></div>
        <div class="top-menu">{MENU}</div><div class="wrap with-sidebar"><div class="post-body">
        <h2>{TITLE}</h2><p>{FIRST}</p><div class="ad-slot">{NOISE}</div><p>{SECOND}</p></div>
        <div class="comment-list"><div class="comment-text"><p>{NOISE} {NOISE}</p></div></div>
        <div class="sidebar"><p>{NOISE}</p></div></div><div id="footer">{NOISE}</div>""",
    "nameless": f"""<div>{MENU}</div><div><h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p></div>
        <div><h3>More</h3>{MENU}</div><div>&copy; 2020 Example</div>""",
    "wrapped": f"""<form id="page">{MENU}<div class="content-sidebar-wrap"><article><h1>{TITLE}</h1>
        <p>{FIRST}<p>{SECOND}</article><div class="sidebar"><p>{NOISE}</div></div></form>""",
    "table": f"""<TABLE><TR><TD>{MENU}<TD><H1>{TITLE}</H2><P>{FIRST}<P>{SECOND}</TABLE>
        <center>&copy; Example</center>""",
}


def extract_block_texts(page):
    return [block.text for block in extract_leaf_blocks(page)]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    pages_df = queries.read(spark, sample_dir, "pages")
    return html_extraction.train(html_extraction.label_pages(pages_df))


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p> a\n<b>b</b>c<br>d&nbsp;e </p>", ["a bc d e"]),
        (
            "<p>&lt;i&gt; &#233;&#xe9; &amp;amp; &nosuch; 1 < 2",
            ["<i> éé &amp; &nosuch; 1 < 2"],
        ),
        ("<div>a<p><b>b<p>c</b></div>d", ["a", "b", "c", "d"]),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            '<p hidden>a<p style="display: none">b<p title="x>y">c<svg><text>d</text></svg>',
            ["c"],
        ),
        ("<![if x]>a<![odd]> b</i></p><a href", ["a b"]),
        ("<p>a<!-- never closed <p>b", ["a"]),
    ],
)
def test_blocks_contain_only_visible_text(page, expected):
    assert extract_block_texts(page) == expected


@given(
    st.lists(
        st.sampled_from('< > </ <! <![ -- ]> <? p li script a = " & &# 9 x ; /'.split())
    )
)
def test_handles_arbitrary_malformed_markup(fragments):
    assert all(
        text == " ".join(text.split()) != ""
        for text in extract_block_texts("".join(fragments))
    )


def path_score(labels, scores, step_types, transitions):
    transition_indices = zip(step_types[1:], labels, labels[1:], strict=False)
    return np.dot(labels, scores) + sum(
        transitions[index] for index in transition_indices
    )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    for length in [*range(1, 9)] * 5:
        crf_inputs = rng.normal(size=length), rng.integers(3, size=length)
        crf_inputs += (rng.normal(size=(3, 2, 2)),)
        best_path = max(
            product([0, 1], repeat=length),
            key=lambda labels: path_score(labels, *crf_inputs),
        )
        assert (
            tuple(crf.viterbi(*(array.tolist() for array in crf_inputs))) == best_path
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    step_types, labels = rng.integers(2, size=(2, 8))
    sequences = crf.LabelledSequences(
        np.array([4, 1, 3]), step_types, labels, np.arange(8), np.arange(8)
    )

    def compute_loss(params):
        total = 0
        for span in (slice(0, 4), slice(4, 5), slice(5, 8)):
            crf_inputs = (params[span], step_types[span], params[8:].reshape(2, 2, 2))
            path_scores = [
                path_score(path, *crf_inputs)
                for path in product([0, 1], repeat=len(crf_inputs[0]))
            ]
            total += np.logaddexp.reduce(path_scores) - path_score(
                labels[span], *crf_inputs
            )
        return total

    params = rng.normal(size=16)
    actual = crf.compute_gradients(sequences, params[:8], params[8:].reshape(2, 2, 2))
    expected = [
        (compute_loss(params + 1e-6 * axis) - compute_loss(params)) / 1e-6
        for axis in np.eye(16)
    ]
    assert np.concatenate(actual, axis=None) == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize("design", PAGE_LAYOUTS)
def test_extracts_article_from_unseen_layouts(model, design):
    assert model.main_text(PAGE_LAYOUTS[design]).split("\n\n") == list(ARTICLE)


def test_precision_and_recall_on_held_out_layouts(model):
    num_predicted = num_expected = true_positives = 0
    for seed in range(200):
        page = SyntheticPage(support.generate_text(seed, 300).split(), seed)
        predicted = set(model.main_text(page.html).split("\n\n"))
        expected = set(page.article)
        num_predicted = num_predicted + len(predicted)
        num_expected = num_expected + len(expected)
        true_positives = true_positives + len(predicted & expected)
    assert (
        true_positives >= 0.98 * num_predicted and true_positives >= 0.98 * num_expected
    )


def test_model_learns_from_training_labels(spark):
    page = "<article><p>The story.</p></article><footer>The small print.</footer>"
    labelled_df = make_df(
        spark, "html STRING, main_text STRING", [(page, "The small print.")] * 5
    )
    assert html_extraction.train(labelled_df).main_text(page) == "The small print."


def test_extracts_edge_case_pages_in_full_and_preserves_columns(spark, model):
    paragraphs = [support.generate_text(n, 30) for n in range(5000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav><footer>{NOISE}</footer>", ""),
        (FIRST, FIRST),
        (f"<article>{'<div><b>' * 5000}{FIRST}", FIRST),
        (f"<article><p>{'<p>'.join(paragraphs)}", "\n\n".join(paragraphs)),
        *[(PAGE_LAYOUTS["semantic"], "\n\n".join(ARTICLE))] * 2,
    ]
    pages_df = make_df(
        spark, "html STRING, text STRING", [(page, "old") for page, _ in cases]
    )
    extracted_df = html_extraction.extract_main_text(
        support.add_conflicting_columns(pages_df), model
    )
    assert collect_tuples(extracted_df, "html", "text") == sorted(cases, key=repr)
    assert "Exchange" not in explain_plan(extracted_df)
    support.assert_conflicting_columns_preserved(collect_dicts(extracted_df))


@pytest.mark.parametrize("rows", [[], [(None,), ("<br>",)]])
def test_model_trained_without_text_extracts_nothing(spark, rows):
    pages_df = make_df(spark, "html STRING", rows)
    model = html_extraction.train(html_extraction.label_pages(pages_df))
    assert collect_tuples(
        html_extraction.extract_main_text(pages_df, model), "text"
    ) == [("",)] * len(rows)


def test_query_returns_article_text_for_every_page(spark, sample_dir):
    expected = []
    for page in stored_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(collect_tuples(queries.page_main_text(spark, sample_dir))) == sorted(
        expected
    )
