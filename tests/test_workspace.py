from unittest.mock import Mock

import pytest

from cardloom.workspace import new_scratch_path, get_checkpoint_dir, run_concurrently


def session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.applicationId = "app-1"
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_paths_use_the_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared")
    assert new_scratch_path(spark, "x").startswith("hdfs:///shared/cardloom/app-1/x-")
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_a_local_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session(master, None))


def test_local_session_defaults_to_a_temporary_checkpoint_dir():
    spark = session("local[2]", None)
    checkpoint_dir = get_checkpoint_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_run_concurrently_preserves_result_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
