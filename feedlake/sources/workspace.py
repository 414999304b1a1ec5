"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing here lives only on an executor, so losing one never loses a finished step.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from feedlake.functions.sql import Sql, alias_columns


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedlake-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/feedlake/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(
    spark: SparkSession, purpose: str, inside: str | None = None
) -> Iterator[str]:
    """Create a temporary directory and delete it when the context exits.

    It is created under the shared directory by default. Pass ``inside`` to create it as a hidden
    subdirectory of the destination that its files will be moved to.
    """
    path = (
        f"{inside}/_{purpose}-{uuid.uuid4().hex}"
        if inside
        else new_work_folder(spark, purpose)
    )
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write rows under ``folder`` or a new work directory and reload them to truncate lineage."""
    spark = rows.sparkSession
    path = (
        f"{folder}/{uuid.uuid4().hex}" if folder else new_work_folder(spark, "result")
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_counting(
    rows: DataFrame, folder: str | None = None, **conditions: Sql
) -> tuple[DataFrame, dict[str, int]]:
    """Run :func:`materialize` and count the rows matching each condition during the write."""
    observation = Observation()
    count_exprs = {
        name: f"count_if({condition})" for name, condition in conditions.items()
    }
    materialized_df = materialize(
        rows.observe(observation, *map(expr, alias_columns(count_exprs))), folder
    )
    return materialized_df, observation.get
