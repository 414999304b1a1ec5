"""Small test corpora and pure-Python reference implementations of the operators."""

import random
import re

from tests.support.build import make_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "_spare key row hash score kept ids size copies fingerprint block shard a.b".split()
)
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ün".split()


def generate_text(seed, num_words):
    """Generate synthetic text of ``num_words`` words with a skewed word frequency distribution."""
    rng = random.Random(seed)
    syllable_counts = rng.choices([1, 2, 3, 4], [3, 3, 2, 1], k=num_words)
    words = ["".join(rng.choices(_SYLLABLES, k=count)) for count in syllable_counts]
    return " ".join(word + "." * (rng.random() < 0.08) for word in words)


def make_edge_case_documents():
    """Return (id, text) rows with NULLs, blanks, special characters, long text, ties and duplicates."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "one"),
        (5, "Two WORDS"),
        (6, "ÄÖÜ İstanbul no break\x1cfile \x00 nul 😀 漢字かな \x01 it's 1,234"),
        (7, generate_text(7, 70_000)),
        (8, "x" * 50_000),
        (9, generate_text(9, 60)),
        (9, generate_text(9, 60)),
        (9, generate_text(10, 60)),
        (None, generate_text(11, 40)),
        (-(2**63), "  leading and trailing  \n\nlines\nlines\nlines\r\n"),
    ]


def make_documents_df(spark, rows, clashing=False):
    """Create a DataFrame of ``doc_id`` and ``text``.

    If ``clashing`` is set, add the conflicting columns, each with its own name as its value.
    """
    docs_df = make_df(spark, "doc_id BIGINT, text STRING", rows)
    return add_conflicting_columns(docs_df) if clashing else docs_df


def add_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(rows, replaced=()):
    assert rows
    for row in rows:
        assert all(
            row[name] == name for name in CONFLICTING_COLUMNS if name not in replaced
        )


def split_words(text, lower=False):
    """Split text on ASCII whitespace. If ``lower`` is set, lowercase A-Z only."""
    return WORD_PATTERN.findall(
        (text or "").encode().lower().decode() if lower else text or ""
    )


def find_connected_components(num_nodes, edges):
    """Return the set of reachable nodes for each node in ``range(num_nodes)``."""
    components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            for member in components[right]:
                components[member] = components[left]
    return components


def min_id(ids):
    return min((row_id for row_id in ids if row_id is not None), default=None)
