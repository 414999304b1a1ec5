import os
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from feedlake.llm import queries
from feedlake.llm.token_store import Encoder, StoreLayout, TokenStore
from tests.llm import support
from tests.support.build import settings
from tests.support.compare import collect_dicts, stored_rows, collect_tuples


def definition(filename="word_bpe_49k.json"):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


def reference_token_ids(texts, filename="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_str(definition(filename))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def count_scanned_rows(df):
    df.toArrow()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_cases_round_trip_in_order_with_reference_token_ids(
    spark, tmp_path, name, by_word
):
    special_text = "ΟΔΟΣ é ́x a<|endoftext|>b   \x01\x01 x\x01"
    rows = [*support.make_edge_case_documents(), (20, special_text)]
    store = TokenStore(spark, str(tmp_path))
    docs = support.make_documents_df(spark, rows[::-1], clashing=True)
    store.write(
        docs, Encoder(definition(name), 1, by_word), StoreLayout(shard_bytes=100)
    )
    actual = sorted(collect_dicts(store.read()), key=lambda row: row["start"])
    expected_ids = reference_token_ids([text for _, text in rows], name)
    expected = [
        (doc_id, ids) for (doc_id, _), ids in zip(rows, expected_ids, strict=True)
    ]
    assert collect_tuples(store.read(), "doc_id", "ids") == sorted(expected, key=repr)
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row["doc_id"] for row in actual] == [None, *non_null_doc_ids]
    offsets = accumulate((len(row["ids"]) for row in actual[:-1]), initial=0)
    assert [row["start"] for row in actual] == list(offsets)
    assert store.manifest().count() > 1


def test_orc_stripes_are_read_in_parallel_and_pruned(spark, tmp_path):
    docs = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    store = TokenStore(spark, str(tmp_path))
    store.write(
        docs,
        Encoder(definition(), 1, by_word=True),
        StoreLayout(stripe_bytes=256 << 10),
    )
    (path,) = (tmp_path / "tokens").glob("*.orc")
    orc_file = orc.ORCFile(path)
    assert (orc_file.file_version, orc_file.row_index_stride) == (
        "0.12",
        1000,
    ) and orc_file.nstripes > 2
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        tokens_df = spark.read.orc(store.tokens_folder)
        assert (
            tokens_df.selectExpr("spark_partition_id()", "ids")
            .groupBy(1)
            .count()
            .count()
            > 2
        )
    assert 0 < count_scanned_rows(tokens_df.where("doc_id = 20000")) <= 1024
    # An odd ID is within a row group's min/max range, so only a Bloom filter can prune the group.
    assert count_scanned_rows(tokens_df.where("doc_id = 20001")) == 0
    assert collect_tuples(store.lookup([4, 5]), "doc_id") == [(4,)]


def test_empty_input_creates_empty_store_that_rejects_overwrite(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    encoder = Encoder(definition(), 1)
    store.write(support.make_documents_df(spark, []), encoder)
    assert store.read().isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(support.make_documents_df(spark, [(1, "a")]), encoder)


def test_by_word_mode_rejects_tokenizer_that_encodes_spaces():
    with pytest.raises(ValueError, match="cannot work by word"):
        Encoder(definition("byte_bpe_50k.json"), 1, by_word=True)


def test_query_checksums_match_reference_tokenizer(spark, sample_dir):
    docs = sorted(
        (row["doc_id"], row["text"]) for row in stored_rows(sample_dir, "documents")
    )
    expected, offset = [], 0
    for (doc_id, _), ids in zip(
        docs, reference_token_ids(text for _, text in docs), strict=True
    ):
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    assert (
        sorted(collect_tuples(queries.token_store_round_trip(spark, sample_dir)))
        == expected
    )
