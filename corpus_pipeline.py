"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is materialized as Parquet and
read back as the next stage's ``docs``, so losing an executor recomputes at most the current stage.
``sf_dir`` contains the ``documents`` and ``labels`` tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from feedlake.llm import byte_bpe, mixing, quality, queries, simhash, toxicity
from feedlake.sources.workspace import materialize, scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule. NULL and empty texts count as too short."""
    return quality.drop_low_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group, even if its row is repeated."""
    return simhash.drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, preserving the total word count.

    A row appears at most three times.
    """
    sizes = mixing.compute_doc_sizes(docs, mixing.word_count())
    plan = mixing.plan_mix(
        sizes, mixing.assign_round_robin_weights(sizes, queries.SOURCE_WEIGHTS)
    )
    return mixing.apply_mix(docs, plan)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with token ``ids``, ``n_tokens`` and ``decoded_sha256``.

    ``decoded_sha256`` is the digest of the decoded ids, so it matches the digest of the original
    text. NULL text is treated as empty.
    """
    vocabulary = queries.load_byte_vocabulary(spark)
    digest = sha2(byte_bpe.decode("ids", vocabulary), 256)
    encoded_df = byte_bpe.encode(docs, vocabulary)
    return encoded_df.withColumns(
        {"n_tokens": size("ids").cast("bigint"), "decoded_sha256": digest}
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Only the final stage's output is retained."""
    docs = queries.read(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_folder(spark, "corpus") as scratch_dir:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
        return materialize(final_stage(spark, docs, sf_dir))
