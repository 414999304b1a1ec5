"""Deterministic, size-limited samples for fitting models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedlake.llm.columns import unused_column_name
from feedlake.sources.workspace import materialize


def hash_sample(
    df: DataFrame, key: Column, limit: int, folder: str | None = None
) -> tuple[DataFrame, int]:
    """Return one row for each of the ``limit`` smallest ``key`` hashes, and the sample size.

    The cutoff is computed from the hashes alone, so only sampled rows are shuffled. The sample is
    materialized, under ``folder`` if given, in enough files for all cores to process in parallel.
    """
    hash_col = unused_column_name(df)
    hashed_df = df.withColumn(hash_col, key)
    smallest_hashes_df = (
        hashed_df.select(hash_col).distinct().orderBy(hash_col).limit(limit)
    )
    cutoff, count = smallest_hashes_df.agg(F.max(hash_col), F.count("*")).first()
    num_tasks = max(
        1, min(df.sparkSession.sparkContext.defaultParallelism, count // 32)
    )
    sample_df = hashed_df.where(col(hash_col) <= lit(cutoff)).dropDuplicates([hash_col])
    return (
        materialize(
            sample_df.repartition(num_tasks, F.hash(hash_col)).drop(hash_col), folder
        ),
        count,
    )
