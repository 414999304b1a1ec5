import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from feedlake.llm import queries
from feedlake.sources.workspace import materialize
from tests.llm import support
from tests.support.build import make_df
from tests.support.compare import collect_dicts, stored_rows

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    docs, id_counts_by_stage = queries.read(spark, sample_dir, "documents"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, sample_dir))
        id_counts_by_stage[name] = Counter(
            row["doc_id"] for row in collect_dicts(docs.select("doc_id"))
        )
    non_toxic, high_quality, deduplicated, mixed, encoded = id_counts_by_stage.values()
    texts = {row["doc_id"]: row["text"] for row in stored_rows(sample_dir, "documents")}
    labels = stored_rows(sample_dir, "labels")
    toxic_ids = {row["doc_id"] for row in labels if row["toxic"]}
    low_quality_ids = {row["doc_id"] for row in labels if not row["quality"]}
    clean_ids = {row["doc_id"] for row in labels} - toxic_ids - low_quality_ids

    assert (
        non_toxic > high_quality > deduplicated
        and set(mixed) < set(deduplicated)
        and encoded == mixed
    )
    assert len(toxic_ids & set(non_toxic)) < 0.4 * len(
        toxic_ids
    ) and not low_quality_ids & set(high_quality)
    assert len(clean_ids & set(high_quality)) > 0.9 * len(clean_ids)
    assert len({texts[doc_id] for doc_id in deduplicated}) == len(deduplicated)
    assert max(mixed.values()) == 3
    word_counts = [
        sum(len(texts[doc_id].split()) for doc_id in ids.elements())
        for ids in (deduplicated, mixed)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.05)
    for row in collect_dicts(docs):
        assert (
            row["decoded_sha256"]
            == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()
        )
        assert row["n_tokens"] == len(row["ids"]) > 0


@pytest.mark.parametrize(
    ("rows", "survivors"),
    [([], []), (support.make_edge_case_documents(), [7, 9, 9, None])],
)
def test_pipeline_handles_edge_case_and_empty_corpora(spark, tmp_path, rows, survivors):
    docs = make_df(spark, DOCUMENT_SCHEMA, [(*row, None, None, None) for row in rows])
    support.add_conflicting_columns(docs).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_df(spark, "doc_id BIGINT, toxic INT", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    result = collect_dicts(corpus_pipeline.run(spark, str(tmp_path)))
    assert sorted((row["doc_id"] for row in result), key=repr) == survivors
    if result:
        support.assert_conflicting_columns_preserved(result, replaced=["ids"])
