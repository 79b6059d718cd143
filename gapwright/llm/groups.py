"""Skew-resistant group and running aggregates that avoid sending a whole group to one task."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from gapwright.session import get_task_slots


def join_group_summary(
    df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    *aggregates: Column,
    finish: Callable[[DataFrame], DataFrame] = lambda groups: groups,
) -> DataFrame:
    """Aggregate ``df`` by ``keys``, apply ``finish`` to the groups, and join them back to ``df``.

    ``finish`` may add columns or filter out groups, which also drops their rows. The join is salted
    on ``salt_columns``. Each group is replicated only to the salt values present in its rows, so hot
    keys are spread across all tasks while rare keys are not replicated. ``df`` is read twice and
    should be materialized or cheap to recompute.
    """
    salt = pmod(xxhash64(*salt_columns), lit(get_task_slots(df.sparkSession)))
    salted = df.withColumn("salt", salt.cast("int"))
    groups = finish(
        salted.groupBy(*keys).agg(collect_set("salt").alias("salt"), *aggregates)
    )
    replicated_groups = groups.withColumn("salt", explode("salt"))
    return salted.join(replicated_groups.hint("merge"), [*keys, "salt"]).drop("salt")


def hash_range_bucket(hash_column: str, spark: SparkSession) -> Column:
    """Map a 64-bit hash to order-preserving range buckets, roughly twenty per task slot."""
    return shiftright(hash_column, 60 - get_task_slots(spark).bit_length())


def with_running_aggregate(
    df: DataFrame,
    output_column: str,
    aggregate: Callable[[Column], Column],
    value: Column,
    *,
    order: Sequence[str],
    block: Column,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the running ``F.sum`` or ``F.max`` of a non-negative ``value``, partitioned by ``keys``.

    ``block`` must be non-decreasing in ``order``. Each block is scanned independently and then
    combined with the aggregate of the preceding blocks, so a window partition holds either one
    block or one row per block.
    """
    combine = {F.sum: operator.add, F.max: greatest}[aggregate]
    df = df.withColumn("block", block)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_prefixes = (
        df.groupBy(*keys, "block")
        .agg(aggregate(value).alias("carried"))
        .withColumn(
            "carried",
            coalesce(aggregate(col("carried")).over(preceding_window), lit(0)),
        )
    )
    block_window = Window.partitionBy(*keys, "block").orderBy(*order)
    running_value = aggregate(value).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.join(block_prefixes.hint("merge"), [*keys, "block"])
        .withColumn(output_column, combine(col("carried"), running_value))
        .drop("block", "carried")
    )
