from unittest.mock import Mock

import pytest

from fenceline.session import ensure_checkpoint_dir, storage_memory


def create_session(master, checkpoint_dir):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = create_session("yarn", "hdfs:///shared/")
    assert ensure_checkpoint_dir(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(create_session(master, None))


def test_local_mode_falls_back_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert ensure_checkpoint_dir(create_session("local[8]", None)).startswith(
        str(tmp_path)
    )


@pytest.mark.parametrize(
    ("sizes", "expected"), [([7], 7), ([1, 5, 5, 5], 15), ([5, 90, 5], 10)]
)
def test_storage_memory_counts_only_executors(sizes, expected):
    spark = Mock()
    executor_infos = [
        Mock(totalOnHeapStorageMemory=Mock(return_value=size)) for size in sizes
    ]
    spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos.return_value = (
        executor_infos
    )
    assert storage_memory(spark) == expected


def test_storage_memory_exceeds_half_of_4gb_heap(spark):
    assert 2 * 2**30 < storage_memory(spark) < 4 * 2**30
