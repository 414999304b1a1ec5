"""Test that intermediate results use shared storage and each job cleans up only its own data."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from feedlake.sources import workspace


def make_stub_session(master, checkpoint_dir):
    """Return a mock SparkSession with the settings used to resolve the shared folder."""
    spark = Mock()
    spark.conf.get = {"spark.checkpoint.dir": checkpoint_dir}.get
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir_without_changing_it():
    spark = make_stub_session("yarn", "hdfs:///work/")
    assert workspace.new_work_folder(spark, "spool").startswith(
        "hdfs:///work/feedlake/spool-"
    )
    spark.sparkContext.setCheckpointDir.assert_not_called()


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="Set spark.checkpoint.dir"):
        workspace.shared_folder(make_stub_session("yarn", None))


def test_scratch_folder_cleanup_on_error_preserves_other_folders(spark):
    retained_df = workspace.materialize(spark.range(3))
    with pytest.raises(KeyError), workspace.scratch_folder(
        spark, "test"
    ) as scratch_dir:
        assert workspace.materialize(spark.range(5), scratch_dir).count() == 5
        raise KeyError
    assert not Path(scratch_dir.removeprefix("file:")).exists()
    assert retained_df.count() == 3
