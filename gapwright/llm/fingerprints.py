"""Bottom-k sketches: the ``k`` smallest hashes of a text's distinct word shingles.

The smallest hashes of a set form a uniform, deterministic sample of it. Sketches of subsets can
therefore be merged into the sketch of their union, and two sketches can estimate the overlap of
their sets (Broder, "On the resemblance and containment of documents", 1997). The standard error is
at most ``0.5 / sqrt(k)``, and sets with fewer than ``k`` shingles are represented exactly.

A sketch is an ascending array of longs. Functions that take sketches must be passed the same ``k``
that was used to build them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    lit,
    row_number,
    sort_array,
    try_divide,
    when,
)

from gapwright.llm.arrays import lengths_to_offsets, iter_slices
from gapwright.llm.cluster import ship_package
from gapwright.llm.words import WordBatch

SKETCH_SIZE = 128


def sketch_documents(
    documents: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = 5
) -> DataFrame:
    """Add a ``sketch`` of each full ``text`` and its estimated distinct count, ``n_shingles``.

    A text with fewer than ``shingle_words`` words counts as one shingle. A text that is null or has
    no words gets an empty sketch. Rows are sketched independently, so IDs and duplicates do not
    affect the result.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    ship_package(documents.sparkSession)

    @arrow_udf("array<long>")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_sketches(texts[row_slice], k, shingle_words)
                for row_slice in iter_slices(texts)
            ]
        )

    sketched = documents.withColumn("sketch", sketch_udf("text"))
    return sketched.withColumn(
        "n_shingles", estimate_distinct_shingles(col("sketch"), k)
    )


def _compute_sketches(texts: pa.Array, k: int, shingle_words: int) -> pa.ListArray:
    hashes, counts = WordBatch(texts).shingle_hashes(shingle_words, seed=0)
    sketches = []
    for doc_hashes in np.split(hashes.view(np.int64), lengths_to_offsets(counts)[1:-1]):
        doc_hashes.sort()
        sketches.append(
            np.delete(doc_hashes, np.flatnonzero(doc_hashes[1:] == doc_hashes[:-1]))[:k]
        )
    offsets = lengths_to_offsets(np.array([len(sketch) for sketch in sketches]))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), np.concatenate(sketches))


def merge(one: Column, other: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return F.slice(sort_array(array_union(one, other)), 1, k)


def merge_sketches(
    sketches: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge sketches into one ``sketch`` per ``keys`` group, such as a book's pages or a source.

    The result equals the sketch of the concatenated text if the chunks overlap by one word less
    than a shingle. Spark also pushes the limit below the final shuffle, so each task sends at most
    ``k`` hashes per group.
    """
    rank_window = Window.partitionBy(*keys).orderBy(col("sketch").asc_nulls_last())
    hashes = sketches.select(*keys, explode_outer("sketch").alias("sketch")).distinct()
    return (
        hashes.withColumn("sketch_rank", row_number().over(rank_window))
        .filter(col("sketch_rank") <= k)
        .groupBy(*keys)
        .agg(sort_array(collect_list("sketch")).alias("sketch"))
    )


def estimate_distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the exact count below ``k``, otherwise the unbiased k-minimum-values estimate."""
    normalized_kth_hash = get(sketch, k - 1).cast("double") / 2.0**64 + 0.5
    return coalesce((k - 1) / normalized_kth_hash, array_size(sketch))


def resemblance(one: Column, other: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Two empty sets have similarity 1."""
    sample = merge(one, other, k)
    return _share(array_intersect(sample, array_intersect(one, other)), sample, 1.0)


def containment(part: Column, whole: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of the shingles of ``part`` that are in ``whole``; 1 if ``part`` is empty.

    When ``whole`` is a full sketch, only hashes up to its maximum can be tested for membership. The
    result is null if ``part`` is so much smaller than ``whole`` that it has no hashes in that range.
    """
    sample = when(array_size(whole) < k, part).otherwise(
        F.filter(part, lambda value: value <= get(whole, k - 1))
    )
    return _share(
        array_intersect(sample, whole), sample, when(array_size(part) == 0, 1.0)
    )


def _share(matches: Column, sample: Column, default: Column | float) -> Column:
    fraction = try_divide(array_size(matches), array_size(sample))
    return coalesce(fraction, lit(default))
