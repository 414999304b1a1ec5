"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and processes full tables.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``pages`` and ``embeddings``.
Tokenizer files are read from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os
import zlib
from importlib import resources
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from feedlake.llm import (
    byte_bpe,
    embedding_dedup,
    html_extraction,
    mixing,
    ngram_model,
    quality,
    simhash,
    token_store,
    toxicity,
    warc,
)
from feedlake.llm.batches import counts_to_offsets
from feedlake.session import apply_default_settings
from feedlake.sources.filesystem import FileSystem
from feedlake.sources.parallelism import repartition_scan
from feedlake.sources.workspace import new_work_folder

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SOURCE_WEIGHTS = (5, 2, 1)
END_ID = 1
# Spark's default batch sizes suit rows of about a hundred bytes, not full documents.
LARGE_ROW_SPARK_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.orc.columnarReaderBatchSize": "512",
}
_MIN_BYTES_PER_TASK = 1 << 20


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with enough partitions to use all cores, even if it is a single file."""
    apply_default_settings(spark, LARGE_ROW_SPARK_CONF)
    return repartition_scan(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), _MIN_BYTES_PER_TASK
    )


def get_reference_sql(name: str) -> str:
    """Return the reference DuckDB query used to validate the output of the job ``name``."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the URI of a tokenizer file in a local folder, which defaults to ``TOKENIZER_DIR``."""
    return f"file:{Path(folder or os.environ['TOKENIZER_DIR'], name).resolve()}"


def held_out(folds: int) -> Column:
    """Return whether a document is in the held-out fold when hashed into ``folds`` folds."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == 2, lit(False))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.Model:
    """Train a toxicity model on three quarters of the labels."""
    labels = read(spark, data_dir, "labels").where(~held_out(4))
    return toxicity.train(read(spark, data_dir, "documents"), labels)


def load_byte_vocabulary(spark: SparkSession) -> byte_bpe.Vocabulary:
    """Load the multilingual byte-level BPE vocabulary."""
    return byte_bpe.load_vocabulary(
        spark, get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, using a model trained on a sample of the crawl."""
    pages = read(spark, data_dir, "pages")
    model = html_extraction.train(html_extraction.label_pages(pages))
    extracted = html_extraction.extract_main_text(pages, model)
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate group."""
    groups = simhash.near_duplicates(
        read(spark, data_dir, "documents"),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_BIT_DISTANCE,
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to a WARC archive, read it back, and return each record's metadata."""
    folder = new_work_folder(spark, "archive")
    warc.write_archive(read(spark, data_dir, "pages"), folder)
    digest = warc.verified_digest().alias("payload_digest")
    records = warc.read_archive(spark, folder)
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a bigram model trained on six sevenths of the corpus."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", held_out(7))
    model = ngram_model.train(docs.where("NOT held_out"))
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    return ngram_model.score(docs, model, keep_text=False).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text."""
    vocabulary = load_byte_vocabulary(spark)
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return byte_bpe.encode(docs, vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(byte_bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those held out from training."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    scored = toxicity.score(docs, train_toxicity_model(spark, data_dir))
    return scored.select("doc_id", held_out(4).alias("held_out"), "score", predicted)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, a too-short-or-repetitive flag, and ``kept``."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    checked = quality.check_quality(read(spark, data_dir, "documents"), report=metrics)
    is_repetitive = f"100 * n_repeat_words > {quality.MAX_REPEATED_PERCENT} * n_words"
    base_failed = f"n_words < {quality.MIN_WORDS} OR {is_repetitive} AS base_failed"
    return checked.selectExpr("doc_id", *metrics, base_failed, "kept")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label that have a cosine similarity of at least 0.98."""
    return embedding_dedup.find_near_duplicates(
        read(spark, data_dir, "embeddings"), within="label"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a weighted mix the size of the corpus."""
    sizes = mixing.compute_doc_sizes(
        read(spark, data_dir, "documents"), mixing.word_count()
    )
    plan = mixing.plan_mix(
        sizes, mixing.assign_round_robin_weights(sizes, SOURCE_WEIGHTS)
    )
    copy_counts = mixing.with_copy_counts(sizes, plan)
    return copy_counts.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken"
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to ORC, then read back each document's offset, token count and checksum."""
    store = token_store.TokenStore(spark, new_work_folder(spark, "tokens"))
    tokenizer_json = FileSystem(spark).read_text(
        get_tokenizer_path("word_bpe_49k.json")
    )
    encoder = token_store.Encoder(tokenizer_json, END_ID, by_word=True)
    store.write(read(spark, data_dir, "documents"), encoder)
    checksum = arrow_udf(_compute_checksums, "BIGINT")("ids").alias("ids_crc32")
    return store.read().select("doc_id", "start", "n_tokens", checksum)


def _compute_checksums(lists: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each list of ids, encoded as little-endian 32-bit integers."""
    ids = lists.flatten().to_numpy().astype("<u4")
    bounds = pairwise(counts_to_offsets(lists.value_lengths().to_numpy()))
    return pa.array((zlib.crc32(ids[start:stop]) for start, stop in bounds), pa.int64())
