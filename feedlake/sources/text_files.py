"""Read and write line-delimited text files with no header."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.functions.sql import Sql
from feedlake.sources.file_streams import file_stream
from feedlake.sources.parallelism import repartition_scan

_LINE_COLUMNS = (
    "value AS line",
    "_metadata.file_name",
    "_metadata.file_modification_time AS received_at",
)
_MIN_BYTES_PER_TASK = 4 << 20


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read each ``line`` of the files matching ``pattern``, along with its ``file_name``.

    ``received_at`` is the file's modification time.
    """
    return repartition_scan(
        spark.read.text(pattern).selectExpr(*_LINE_COLUMNS), _MIN_BYTES_PER_TASK
    )


def stream_lines(
    spark: SparkSession, pattern: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files as they arrive, with the same schema as :func:`read_lines`."""
    return file_stream(spark, files_per_batch).text(pattern).selectExpr(*_LINE_COLUMNS)


def write_lines(
    df: DataFrame, line_expr: Sql, folder: str, *, shards: int | None = None
) -> None:
    """Write one line per row to a new directory, as one file per task or ``shards`` files."""
    lines_df = df.selectExpr(f"{line_expr} AS value")
    (lines_df.repartition(shards) if shards else lines_df).write.text(folder)
