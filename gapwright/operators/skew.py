"""Skew-aware joins and ordered scans for keys that may hold a large share of all rows.

Hot keys are detected by sampling. The sample only affects the query plan: every row is processed,
and the result is the same whichever keys are detected.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from gapwright.session import get_task_slots
from gapwright.sources.scratch import materialize

# A single task processes a group below this size quickly, regardless of its share of the rows.
MIN_HOT_ROWS = 50_000
_SAMPLED_PER_HOT_KEY = 100
# Row limit for broadcasting a table with a few narrow columns: about 50 MB in memory.
MAX_BROADCAST_ROWS = 500_000


class Sequencer(Protocol):
    def __call__(
        self, rows: DataFrame, keys: list[str], order: list[str], carry: list[str]
    ) -> DataFrame:
        """Add row numbers and lag/lead values per group. Only exact duplicates may tie on ``order``.

        Adds a 1-based ``position`` and the structs ``previous`` and ``following``, which hold the
        ``carry`` columns of the adjacent rows and are null at the group boundaries.
        """


def fits_broadcast(rows: DataFrame) -> bool:
    """Check if narrow ``rows`` can be broadcast. They should be materialized or cheap to count."""
    return rows.count() <= MAX_BROADCAST_ROWS


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side of the next join on ``rows`` is broadcast.

    Spark estimates the size of exploded rows from their source, so it may broadcast millions.
    """
    return rows.hint("merge")


def find_hot_keys(rows: DataFrame, keys: list[str]) -> Column | None:
    """Return a predicate for keys with more rows than a task's fair share, or None if none exist.

    There cannot be more hot keys than tasks, which bounds the data collected to the driver.
    """
    task_slots = get_task_slots(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_PER_HOT_KEY / MIN_HOT_ROWS)
    key_hash = xxhash64(*keys)
    sample_counts = (
        rows.select(key_hash.alias("key"))
        .sample(fraction, seed=0)
        .rollup("key")
        .count()
    )
    large_groups = sample_counts.filter(col("count") >= MIN_HOT_ROWS * fraction)
    group_sizes = dict(large_groups.orderBy(desc("count")).take(task_slots + 1))
    fair_share = group_sizes.pop(None, 0) / task_slots
    hot_hashes = [key for key, size in group_sizes.items() if size > fair_share]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def find_hot_keys_from_counts(key_counts: DataFrame, keys: list[str]) -> Column | None:
    """Like ``find_hot_keys``, but use materialized per-key ``rows`` counts instead of a sample."""
    key_hash = xxhash64(*keys)
    largest_groups = (
        key_counts.filter(col("rows") >= MIN_HOT_ROWS)
        .orderBy(desc("rows"))
        .select(key_hash)
    )
    hot_hashes = [
        key for (key,) in largest_groups.take(get_task_slots(key_counts.sparkSession))
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def preaggregate_hot_keys(
    rows: DataFrame,
    keys: list[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
    group_sizes: list[int],
) -> DataFrame:
    """Pre-aggregate hot keys with ``aggregate_fn`` before a shuffle that has no map-side combine.

    ``group_sizes`` are row counts by one of the key columns. If none of those groups is hot, no key
    can be, so no rows need to be read. Returns ``rows`` itself if there are no hot keys.
    """
    hot_threshold = max(
        MIN_HOT_ROWS, sum(group_sizes) / get_task_slots(rows.sparkSession)
    )
    candidate_rows = (
        rows if max(group_sizes, default=0) >= hot_threshold else rows.limit(0)
    )
    is_hot = find_hot_keys(candidate_rows, keys)
    return (
        rows
        if is_hot is None
        else rows.filter(~is_hot).unionByName(aggregate_fn(rows.filter(is_hot)))
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str, spread_by: str
) -> DataFrame:
    """Inner or left join ``rows`` to a ``lookup`` that has few rows per key, salting hot keys.

    Rows with a hot key are salted by a hash of their ``spread_by`` column. Only the lookup rows of
    hot keys are replicated across the salt values.
    """
    return salted_join_on_hot_keys(
        find_hot_keys(rows, keys), rows, lookup, keys, how, spread_by
    )


def salted_join_on_hot_keys(
    is_hot: Column | None,
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    spread_by: str,
) -> DataFrame:
    """Like ``salted_join``, but with a precomputed hot key predicate."""
    if is_hot is None:
        return rows.join(lookup, keys, how)
    num_salts = when(is_hot, get_task_slots(rows.sparkSession)).otherwise(1)
    salted_rows = rows.withColumn(
        "salt", pmod(xxhash64(spread_by), num_salts).cast("int")
    )
    replicated_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*keys, "salt"], how).drop("salt")


def scan_groups(
    rows: DataFrame,
    keys: list[str],
    scan_fn: Callable[[DataFrame, Sequencer], DataFrame],
) -> DataFrame:
    """Apply ``scan_fn`` to the groups of ``keys``, passing the sequencer suited to their size.

    ``scan_fn`` must be insensitive to exact duplicate rows. No ordering can distinguish them, so
    hot groups are deduplicated.
    """
    is_hot = find_hot_keys(rows, keys)
    if is_hot is None:
        return scan_fn(rows, sequence_in_one_task)
    non_hot_result = scan_fn(rows.filter(~is_hot), sequence_in_one_task)
    return non_hot_result.unionByName(
        scan_fn(rows.filter(is_hot).distinct(), sequence_in_slices)
    )


def sequence_in_one_task(
    rows: DataFrame, keys: list[str], order: list[str], carry: list[str]
) -> DataFrame:
    """Implement ``Sequencer`` with a single window, for groups that are not skewed."""
    group_window = Window.partitionBy(keys).orderBy(order)
    return rows.withColumns(
        {
            "position": row_number().over(group_window).cast("bigint"),
            "previous": lag(struct(*carry)).over(group_window),
            "following": lead(struct(*carry)).over(group_window),
        }
    )


def sequence_in_slices(
    rows: DataFrame, keys: list[str], order: list[str], carry: list[str]
) -> DataFrame:
    """Implement ``Sequencer`` for groups of any size.

    Range partitioning splits the groups into ordered slices, each sequenced independently. One
    summary row per slice then supplies its row offset and the adjacent rows across its boundaries.
    The slices are materialized because range boundaries are sampled and may change if recomputed.
    """
    sliced_rows = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "slice_no", spark_partition_id()
        )
    ).withColumn("slice", struct(struct(*keys).alias("key"), "slice_no"))
    slice_window = Window.partitionBy("slice.key").orderBy("slice.slice_no")
    boundaries = (
        sliced_rows.groupBy("slice")
        .agg(
            count("*").alias("size"),
            min_by(struct(*carry), struct(*order)).alias("head"),
            max_by(struct(*carry), struct(*order)).alias("tail"),
        )
        .select(
            "slice",
            (F.sum("size").over(slice_window) - col("size")).alias("rows_before"),
            lag("tail").over(slice_window).alias("row_before"),
            lead("head").over(slice_window).alias("row_after"),
        )
    )
    return sequence_in_one_task(
        sliced_rows.join(boundaries, "slice"), ["slice"], order, carry
    ).select(
        *rows.columns,
        (col("rows_before") + col("position")).alias("position"),
        coalesce("previous", "row_before").alias("previous"),
        coalesce("following", "row_after").alias("following"),
    )


def repartition_scan(rows: DataFrame) -> DataFrame:
    """Repartition expensive-to-process rows if their scan has fewer partitions than cluster cores."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores) if rows.rdd.getNumPartitions() < num_cores else rows
    )
