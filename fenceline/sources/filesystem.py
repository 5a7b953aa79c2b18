"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark supports."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

# Paths created by this application. The library never deletes any other path.
_own_paths: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in name order."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in name order that matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def list_hidden_files(spark: SparkSession, folder: str, suffix: str) -> dict[str, str]:
    """Map path to URI for the files that Spark treats as hidden in a folder and its ``key=value`` partitions."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)

    def glob(pattern: str) -> list:
        return fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(pattern)) or []

    matches, level_pattern = [], hadoop_path.toString()
    if level_pattern.endswith(suffix):
        matches += [
            status
            for status in glob(level_pattern)
            if status.getPath().getName()[0] in "_."
        ]
    while len(glob(level_pattern)):
        matches += glob(f"{level_pattern}/[_.]*{suffix}")
        level_pattern += "/*=*"
    return {
        status.getPath().toString(): status.getPath().toUri().toString()
        for status in matches
        if status.isFile()
    }


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_input_files(scan: DataFrame) -> int:
    return len(scan._jdf.inputFiles())


def list_input_files(scan: DataFrame) -> DataFrame:
    """Return the ``file_path`` of each input file of a scan, without copying the listing into Python."""
    spark = scan.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    paths_dataset = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).toDF("file_path")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new text file atomically, so readers never see a partial write."""
    fs, temp_path = _get_fs_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    publish(spark, temp_path.toString(), path)


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staged file ``draft`` to its final ``path``, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        spark._jvm.org.apache.hadoop.fs.Path(draft), hadoop_path
    ):
        raise FileExistsError(f"{path} was created by another writer.")
    _own_paths.add(fs.makeQualified(hadoop_path).toString())


def register_owned_path(spark: SparkSession, path: str) -> None:
    """Register ``path`` as owned by this application before it is created. Raise if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already.")
    _own_paths.add(fs.makeQualified(hadoop_path).toString())


def is_owned_path(spark: SparkSession, path: str) -> bool:
    return qualify_path(spark, path) in _own_paths


def remove_if_owned(spark: SparkSession, path: str) -> None:
    """Delete a file or folder only if this application created it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if (qualified_path := fs.makeQualified(hadoop_path).toString()) in _own_paths:
        fs.delete(hadoop_path, True)
        _own_paths.discard(qualified_path)


def create_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted when the application exits. Raise if the path already exists."""
    register_owned_path(spark, path)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
