"""Folder utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted subfolder names in ``folder``, or an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    statuses = file_system.listStatus(path) if file_system.exists(path) else []
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def move_into(spark: SparkSession, source: str, folder: str) -> None:
    """Move ``source`` into ``folder`` on the same file system, creating ``folder`` if needed."""
    file_system, path = resolve_hadoop_path(spark, source)
    _, target = resolve_hadoop_path(spark, f"{folder}/{path.getName()}")
    if not (
        file_system.mkdirs(target.getParent()) and file_system.rename(path, target)
    ):
        raise OSError(f"Could not move {source} into {folder}")
