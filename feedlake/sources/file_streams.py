"""Streaming reader for files arriving in a directory."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

BATCH_BYTES_PER_CORE = 1 << 30
# By default Spark skips files over a week older than the newest, which can drop copied backfills.
_MAX_FILE_AGE = "3650000d"


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of modification time.

    A backlog is processed in micro-batches of at most ``files_per_batch`` files. If that is unset,
    each micro-batch has a byte limit proportional to the number of cores.
    """
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    num_cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * num_cores)
