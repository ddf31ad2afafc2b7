"""Listing folders, writing single small files and removing work tables on the cluster's storage."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession


def _on_storage(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """The Hadoop file system that holds ``path``, and the path as it names it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly in ``folder``, sorted."""
    fs, path = _on_storage(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Write one line of text as a single file, replacing an earlier one."""
    fs, target = _on_storage(spark, path)
    stream = fs.create(target, True)
    try:
        stream.write(bytearray(line + "\n", "utf-8"))
    finally:
        stream.close()


def remove_work_table(spark: SparkSession, path: str) -> None:
    """Delete a table that the caller itself wrote to a fresh path of the shared work folder."""
    fs, target = _on_storage(spark, path)
    fs.delete(target, True)
