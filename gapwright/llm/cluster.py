"""Cluster utilities for shipping code to executors and limiting shuffle disk usage."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import gapwright
from gapwright.sources.folders import resolve_hadoop_path
from gapwright.sources.scratch import ScratchSpace, new_scratch_path

_ARCHIVE_NAME = "gapwright-code.zip"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on Python workers, even if it is not installed. Idempotent."""
    sc = spark.sparkContext
    with _ship_lock:
        if any(path.endswith(_ARCHIVE_NAME) for path in sc.listFiles):
            return
        package_dir = Path(gapwright.__file__).parent
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        file_system, path = resolve_hadoop_path(
            spark, f"{new_scratch_path(spark, 'code')}/{_ARCHIVE_NAME}"
        )
        stream = file_system.create(path)
        stream.write(zip_buffer.getvalue())
        stream.close()
        file_system.deleteOnExit(path.getParent())
        sc.addPyFile(file_system.makeQualified(path).toString())


def materialize(df: DataFrame, scratch: ScratchSpace | None = None) -> DataFrame:
    """Write ``df`` to shared scratch storage and eagerly clean up its upstream shuffle files.

    Spark otherwise retains shuffle files until garbage collection runs, so a job with several large
    steps needs enough disk for all of them at once. Without ``scratch``, the data is retained until
    the application ends.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return (scratch or ScratchSpace(df.sparkSession)).keep(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
