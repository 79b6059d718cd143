"""Run queries stored in ``.sql`` files."""

from __future__ import annotations

from collections.abc import Mapping
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession


def run_sql_file(
    spark: SparkSession,
    file: Traversable,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run the single statement in ``file`` with ``tables`` as temp views and named parameters."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(file.read_text(encoding="utf-8"), args=dict(parameters or {}))
