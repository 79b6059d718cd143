"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from gapwright.sources.folders import resolve_hadoop_path


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="gapwright-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/gapwright-{label}-{uuid.uuid4().hex}"


class ScratchSpace:
    """A private temporary folder for intermediate results.

    It is deleted at the end of a ``with`` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")
        self._file_system, self._own_path = resolve_hadoop_path(spark, self._folder)
        self._file_system.mkdirs(self._own_path)
        self._file_system.deleteOnExit(self._own_path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._file_system.cancelDeleteOnExit(self._own_path)
        self._file_system.delete(self._own_path, True)

    def new_path(self) -> str:
        """Return a unique path whose files are deleted along with this folder."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and truncate their lineage.

        Unlike a checkpoint, a Parquet copy supports column pruning and has accurate size
        statistics, so Spark broadcasts it in a join exactly when it is small enough.
        """
        path = self.new_path()
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with ``ScratchSpace.keep`` for the lifetime of the application."""
    return ScratchSpace(rows.sparkSession).keep(rows)


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging folder for files to be moved into ``parent``, and delete it on exit."""
    folder = f"{parent}/draft-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)
