"""Archive a text stream to files partitioned by time window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from feedlake.functions import times
from feedlake.functions.sql import Sql, alias_columns, literal
from feedlake.operators.frames import aggregate
from feedlake.streaming.batches import Schedule

_TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]X"


def _format_timestamp(timestamp: Sql) -> Sql:
    return f"translate(string({times.to_utc_ntz(timestamp)}), ' -:', 'T') || 'Z'"


def write_windowed_files(
    lines_df: DataFrame,
    folder: str,
    schedule: Schedule,
    *,
    window: str = "1 minute",
    shards: int | None = 1,
) -> StreamingQuery:
    """Write each ``line`` to ``<folder>/window=<start>_<end>/`` based on its ``received_at``.

    Each batch appends at most ``shards`` files per window, so late data still lands in the correct
    window. Each shard is written by one task. With None, the file count scales with data volume.
    """
    window_name_expr = f"{_format_timestamp('window.start')} || '_' || {_format_timestamp('window.end')}"
    windowed_df = lines_df.withColumn("window", F.window("received_at", window))
    if shards:
        num_partitions = max(
            shards, int(lines_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        partition_id_expr = f"int(pmod(hash(window) + pmod(xxhash64(line, received_at), {shards}), {num_partitions}))"
        repartitioned_df = windowed_df.repartitionById(
            num_partitions, expr(partition_id_expr)
        )
    else:
        repartitioned_df = windowed_df.hint("rebalance", "window")
    output_df = repartitioned_df.selectExpr("line", f"{window_name_expr} AS window")
    return schedule.apply_to(
        output_df.writeStream.format("text").partitionBy("window")
    ).start(folder)


def read_windowed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``line`` written by a committed batch, along with its ``window`` name."""
    archive_df = spark.read.text(folder)
    window_expr = (
        "window" if "window" in archive_df.columns else "string(NULL) AS window"
    )
    return archive_df.selectExpr(window_expr, "value AS line")


def summarise_windows(archive_df: DataFrame) -> DataFrame:
    """Compute each window's bounds, size and min/max line for reconciliation with the source."""
    agg_exprs = {
        "line_count": "count(*)",
        "line_bytes": "sum(octet_length(line))",
        "min_line": "min(line)",
        "max_line": "max(line)",
    }
    bound_exprs = {
        name: f"to_timestamp_ltz(split_part(window, '_', {part}), {literal(_TIMESTAMP_FORMAT)})"
        for part, name in enumerate(("window_start", "window_end"), start=1)
    }
    return aggregate(archive_df, ["window"], agg_exprs).selectExpr(
        *alias_columns(bound_exprs), *agg_exprs
    )
