"""Extract the main text of web pages by labelling blocks with a conditional random field (CRF)."""

import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from feedlake.llm import crf
from feedlake.llm.batches import as_list, map_texts, slice_by_bytes
from feedlake.llm.columns import sanitized_text
from feedlake.llm.html_blocks import NUM_TRANSITION_TYPES, Block, extract_leaf_blocks
from feedlake.llm.html_labels import SyntheticPage, extract_marked_article
from feedlake.llm.sampling import hash_sample

SAMPLE_PAGES = 300
NUM_SYNTHETIC_PAGES = 1200
MAX_SEQUENCES = 4000
BLOCKS_PER_SEQUENCE = 64
"""Pages are split into training sequences of at most this many blocks."""
_SEPARATOR = "\n\n"


@dataclass(frozen=True)
class BlockModel:
    """A fitted CRF. The feature vocabulary is bounded, so it has at most a few thousand weights."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[Sequence[float]]]

    def main_text(self, html: str) -> str:
        """Return the text of the blocks selected by Viterbi decoding, separated by blank lines."""
        blocks = extract_leaf_blocks(html)
        scores = [
            sum(map(self.weights.get, block.features, repeat(0.0))) for block in blocks
        ]
        labels = crf.viterbi(scores, [block.step for block in blocks], self.transitions)
        return _SEPARATOR.join(block.text for block in compress(blocks, labels))


def extract_main_text(
    pages: DataFrame, model: BlockModel, *, html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the article of each full HTML page, with boilerplate removed.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with two newlines. Malformed markup is parsed on a best-effort basis. NULL or
    empty pages, and pages without an article, yield an empty string. Rows are processed
    independently, with no deduplication or shuffle. Empty input returns no rows.
    """

    def extract_batch(documents: pa.Array) -> pa.Array:
        return pa.array(map(model.main_text, as_list(documents)), pa.string())

    return pages.withColumn(
        "text", map_texts(extract_batch, sanitized_text(html), "STRING")
    )


def label_pages(
    pages: DataFrame,
    *,
    html: str = "html",
    sample_pages: int = SAMPLE_PAGES,
    num_synthetic_pages: int = NUM_SYNTHETIC_PAGES,
) -> DataFrame:
    """Build training data (``html``, ``main_text``) from at most ``sample_pages`` unlabelled pages.

    The result contains the sampled pages whose markup identifies the article, plus about
    ``num_synthetic_pages`` pages generated from the sample's words. It can be unioned with
    manually labelled pages.
    """
    non_empty_pages = pages.select(sanitized_text(html).alias("html")).where(
        "html != ''"
    )
    sample, sample_count = hash_sample(non_empty_pages, xxhash64("html"), sample_pages)
    variants_per_page = -(-num_synthetic_pages // max(sample_count, 1))

    def generate_examples(page: str) -> Iterator[dict[str, str]]:
        blocks = extract_leaf_blocks(page)
        if article := extract_marked_article(blocks):
            yield {"html": page, "main_text": _SEPARATOR.join(article)}
        words = [w for block in blocks for w in block.text.split()]
        seed = zlib.crc32(page.encode())
        for variant in range(variants_per_page if words else 0):
            synthetic_page = SyntheticPage(words, seed * variants_per_page + variant)
            yield {
                "html": synthetic_page.html,
                "main_text": _SEPARATOR.join(synthetic_page.article),
            }

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"html": pa.string(), "main_text": pa.string()})
        for batch in batches:
            for page in as_list(batch["html"]):
                yield pa.RecordBatch.from_pylist(list(generate_examples(page)), schema)

    return sample.mapInArrow(label_batches, "html STRING, main_text STRING")


def train(
    labelled_pages: DataFrame, *, max_sequences: int = MAX_SEQUENCES
) -> BlockModel:
    """Fit the model on pages with ``html`` and ``main_text`` (blocks separated by blank lines).

    Feature sequences are built on the executors. At most ``max_sequences`` are sampled by hash and
    collected to the driver for fitting. With no training sequences, the model rejects every block.
    """
    pages = labelled_pages.select(
        sanitized_text("html").alias("html"),
        sanitized_text("main_text").alias("main_text"),
    )
    schema = "features ARRAY<ARRAY<STRING>>, steps ARRAY<BIGINT>, labels ARRAY<BIGINT>"
    sequences_df = pages.mapInArrow(_build_sequences, schema).orderBy(
        xxhash64("features", "steps", "labels")
    )
    features, steps, labels = (
        column.combine_chunks()
        for column in sequences_df.limit(max_sequences).toArrow()
    )
    encoded_features = features.flatten().flatten().dictionary_encode()
    feature_counts = features.flatten().value_lengths().to_numpy()
    sequences = crf.LabelledSequences(
        lengths=labels.value_lengths().to_numpy(),
        steps=steps.flatten().to_numpy(),
        labels=labels.flatten().to_numpy(),
        positions=np.repeat(np.arange(len(feature_counts)), feature_counts),
        features=encoded_features.indices.to_numpy().astype(np.int64),
    )
    weights, transitions = crf.fit(
        sequences, len(encoded_features.dictionary), NUM_TRANSITION_TYPES
    )
    feature_weights = dict(
        zip(as_list(encoded_features.dictionary), weights.tolist(), strict=True)
    )
    return BlockModel(feature_weights, transitions.tolist())


def _build_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["html"]):
            rows = []
            for page in batch[row_slice].to_pylist():
                blocks = extract_leaf_blocks(page["html"])
                labelled_blocks = zip(
                    blocks, _align_labels(blocks, page["main_text"]), strict=True
                )
                for sequence in batched(labelled_blocks, BLOCKS_PER_SEQUENCE):
                    rows.append(
                        {
                            "features": [
                                sorted(block.features) for block, _ in sequence
                            ],
                            "steps": [block.step for block, _ in sequence],
                            "labels": [label for _, label in sequence],
                        }
                    )
            if rows:
                yield pa.RecordBatch.from_pylist(rows)


def _align_labels(blocks: Sequence[Block], main_text: str) -> list[int]:
    """Label blocks that match ``main_text`` in order as 1, skipping paragraphs not on the page."""
    block_texts = {block.text for block in blocks}
    paragraphs = (
        " ".join(paragraph.split()) for paragraph in main_text.split(_SEPARATOR)
    )
    pending = [paragraph for paragraph in paragraphs if paragraph in block_texts][::-1]
    labels = []
    for block in blocks:
        labels.append(int(bool(pending) and block.text == pending[-1]))
        if labels[-1]:
            pending.pop()
    return labels
