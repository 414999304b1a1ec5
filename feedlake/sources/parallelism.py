"""Helpers for increasing parallelism when the input has too few splits.

A gzip file or Parquet row group is read by a single task, and parsing a line costs far more than
reading it, so repartitioning such inputs is worth the shuffle. Inputs that already have enough
splits, as large ones do, are not repartitioned.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

MAX_TASKS = 1 << 20
_ROWS_PER_CHUNK = 1024
_MIN_BYTES_PER_CORE = 1 << 20


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total stored size of the inputs to ``df``, counting unknown sizes as zero.

    Sums the plan's leaf nodes because Spark's whole-plan estimate multiplies join input sizes.
    """
    unknown_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return sum(size for size in sizes if size < unknown_size)


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate a task count that targets ``bytes_per_task`` while using the available cores."""
    input_bytes = estimate_input_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    min_tasks = min(num_cores, -(-input_bytes // _MIN_BYTES_PER_CORE)) or num_cores
    return min(max(min_tasks, -(-input_bytes // bytes_per_task)), MAX_TASKS)


def get_repartition_count(scan_df: DataFrame, min_bytes_per_task: int) -> int | None:
    """Return a scan's target partition count, or None if it already has at least half as many."""
    input_bytes = estimate_input_bytes(scan_df)
    num_partitions = min(
        input_bytes // min_bytes_per_task,
        scan_df.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        num_partitions
        if num_partitions > 2 and num_partitions > 2 * scan_df.rdd.getNumPartitions()
        else None
    )


def repartition_scan(scan_df: DataFrame, min_bytes_per_task: int) -> DataFrame:
    """Repartition a file scan, if needed, so that parsing can use all cores.

    Rows are distributed in chunks by position, which is deterministic across retries. A plain
    ``repartition`` would make the single reader task sort its entire file first.
    """
    num_partitions = get_repartition_count(scan_df, min_bytes_per_task)
    if not num_partitions:
        return scan_df
    chunk_id_expr = f"monotonically_increasing_id() DIV {_ROWS_PER_CHUNK}"
    return scan_df.repartitionById(
        num_partitions, expr(f"int({chunk_id_expr} % {num_partitions})")
    )
