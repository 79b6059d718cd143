"""Read input tables, each stored as ``<folder>/<name>.parquet``, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapwright.schemas import INPUT_SCHEMAS
from gapwright.sources.folders import exists


def has_input(spark: SparkSession, folder: str, name: str) -> bool:
    return exists(spark, f"{folder}/{name}.parquet")


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table stored as a single file or a folder of files."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def write_input(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as an input table and read it back. The table must not already exist."""
    df.write.parquet(f"{folder}/{name}.parquet")
    return read_input(df.sparkSession, folder, name)


def read_input_stream(
    spark: SparkSession,
    landing_folder: str,
    name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files arriving under ``landing_folder`` with the schema of input table ``name``.

    ``maxFileAge`` is increased because, by default, Spark silently skips files more than a week
    older than the newest one.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    reader = reader.options(recursiveFileLookup=True, maxFileAge="36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_folder)
