"""Listing and removing folders in whatever file system a path names."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, sorted."""
    fs, path = _file_system(spark, pattern)
    return sorted(str(s.getPath()) for s in fs.globStatus(path) or [])


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder with all it holds; callers pass only folders they made themselves."""
    fs, hadoop_path = _file_system(spark, path)
    fs.delete(hadoop_path, True)
