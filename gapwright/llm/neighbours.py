"""Approximate nearest neighbour search using multi-index hashing of learned binary codes.

Vectors are encoded as 64-bit codes using a rotation learned by iterative quantization (Gong and
Lazebnik, 2011). Each code is split into four substrings, each with its own hash table. Two codes
within Hamming distance ``r`` differ by at most ``r // 4`` bits in some substring, so probing the
tables to that distance retrieves every code within the radius (Norouzi, Punjani and Fleet, 2012).
Candidates are then reranked by exact cosine similarity.

The index is hash-partitioned into shards of bounded size, and every query block is searched against
every shard. Identical vectors are therefore spread across shards, so bucket sizes need no cap.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from math import acos, ceil, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from gapwright.llm.arrays import lengths_to_offsets, ranges
from gapwright.llm.cluster import ship_package, materialize
from gapwright.session import get_task_slots

_BITS, _TABLES, _BUCKETS = 64, 4, 1 << 16
_ROTATION_ROUNDS = 30


@dataclass(frozen=True)
class SearchConfig:
    """Search radius and partition size settings.

    Unless ``radius`` is set, each query's radius is the expected Hamming distance at the angle of
    its current k-th neighbour, plus ``margin`` standard deviations. The rotation is fitted on at
    most ``fit_rows`` vectors; all vectors are indexed.
    """

    margin: float = 2.0
    radius: int | None = None
    fit_rows: int = 10_000
    shard_rows: int = 32_768
    block_queries: int = 16_384

    def radius_for(self, cosine: float) -> int:
        if self.radius is not None:
            return min(self.radius, _BITS)
        p_flip = acos(max(-1.0, min(1.0, cosine))) / pi
        return min(
            ceil(_BITS * p_flip + self.margin * sqrt(_BITS * p_flip * (1 - p_flip))),
            _BITS,
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    Both inputs must have ``vec_id`` and ``embedding`` columns. The output has ``query_id``,
    ``rank``, ``vec_id`` and ``score``, the double-precision cosine similarity of the original
    vectors. Ties are broken by the smaller id. A query never matches a row with its own id, and
    matches all other rows if there are at most ``k``.

    Rows with a null id are dropped, as are vectors that are null, all zero, contain a null or
    non-finite component, or differ from the most common dimension in ``vectors``. Duplicate ids are
    deduplicated, keeping the highest score. The result is empty if either input is empty.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = materialize(_filter_valid_vectors(vectors))
    dimension_counts = vectors.groupBy(size("embedding").alias("length")).count()
    dimension, num_vectors = dimension_counts.orderBy(
        desc("count"), "length"
    ).first() or (1, 0)
    dim_matches = size("embedding") == dimension
    vectors = vectors.filter(dim_matches)
    queries = materialize(_filter_valid_vectors(queries).filter(dim_matches))
    rotation = fit_rotation(
        _sample_vectors(vectors, num_vectors, search.fit_rows, dimension)
    )

    def search_shard(index_table: pa.Table, query_table: pa.Table) -> pa.Table:
        ids = index_table["vec_id"].to_numpy()
        query_ids = query_table["vec_id"].to_numpy()
        shard = _Shard(ids, _to_normalized_matrix(index_table, dimension), rotation)
        matches = [
            {"query_id": query_id, "vec_id": vec_id, "score": score}
            for query_id, query in zip(
                query_ids, _to_normalized_matrix(query_table, dimension), strict=True
            )
            for vec_id, score in shard.nearest(query_id, query, k, search)
        ]
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )
        return pa.Table.from_pylist(matches, schema)

    num_shards = num_vectors // search.shard_rows + 1
    num_blocks = queries.count() // search.block_queries + 1
    index_side = vectors.select(
        "*",
        _hash_bucket(num_shards).alias("shard"),
        _explode_buckets(num_blocks).alias("block"),
    )
    query_side = queries.select(
        "*",
        _explode_buckets(num_shards).alias("shard"),
        _hash_bucket(num_blocks).alias("block"),
    )
    # This stage is CPU-heavy for its input size, so set the partition count explicitly.
    index_side, query_side = (
        df.repartition(get_task_slots(spark), "shard", "block").groupBy(
            "shard", "block"
        )
        for df in (index_side, query_side)
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        index_side.cogroup(query_side)
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vec_id = col("vec_id").cast("long").alias("vec_id")
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_nonzero = exists("embedding", lambda x: x != 0)
    return (
        df.select(vec_id, "embedding")
        .dropna()
        .filter(is_finite & is_nonzero)
        .distinct()
    )


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id", "embedding"), lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))


def _sample_vectors(
    vectors: DataFrame, num_vectors: int, sample_size: int, dimension: int
) -> np.ndarray:
    downsampled_df = vectors.filter(
        _hash_bucket(max(1, num_vectors // sample_size)) == 0
    )
    sample_df = downsampled_df.orderBy(xxhash64("embedding", "vec_id")).limit(
        sample_size
    )
    return _to_normalized_matrix(sample_df.toArrow(), dimension)


def _to_normalized_matrix(table: pa.Table, dimension: int) -> np.ndarray:
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    matrix = components.astype(np.float64).reshape(-1, dimension)
    # Scaling by a power of two is exact and prevents overflow or underflow when computing the norm.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def fit_rotation(sample: np.ndarray, rounds: int = _ROTATION_ROUNDS) -> np.ndarray:
    """Fit an orthogonal map to 64 dimensions that minimizes quantization error on ``sample``."""
    target = np.random.default_rng(0).normal(size=(sample.shape[1], _BITS))
    for _ in range(rounds + 1):
        u, _, vh = np.linalg.svd(target, full_matrices=False)
        rotation = u @ vh
        # Regularize towards the previous rotation to fix directions the sample does not span.
        target = sample.T @ np.sign(sample @ rotation) + 1e-6 * rotation
    return rotation


def compute_binary_codes(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return np.packbits(vectors @ rotation > 0, axis=-1).view(np.uint64)[..., 0]


@cache
def _bit_flip_masks(bits: int) -> np.ndarray:
    """Return all XOR masks that flip exactly ``bits`` bits of a substring."""
    return np.flatnonzero(np.bitwise_count(np.arange(_BUCKETS)) == bits)


class MultiIndex:
    """One hash table per code substring, mapping substring values to row indices."""

    def __init__(self, codes: np.ndarray) -> None:
        substrings = [
            self._substring(codes, table).astype(np.uint16) for table in range(_TABLES)
        ]
        self._rows = [np.argsort(values, kind="stable") for values in substrings]
        self._sizes = [np.bincount(values, minlength=_BUCKETS) for values in substrings]
        self._starts = [lengths_to_offsets(sizes) for sizes in self._sizes]

    def probe(self, code: np.uint64, step: int) -> np.ndarray:
        """Return one step's candidate rows. Steps 0 to ``r`` cover all codes within ``r`` bits."""
        bits, table = divmod(step, _TABLES)
        buckets = _bit_flip_masks(bits) ^ int(self._substring(code, table))
        return self._rows[table][
            ranges(self._starts[table][buckets], self._sizes[table][buckets])
        ]

    @staticmethod
    def _substring(codes: np.ndarray, table: int) -> np.ndarray:
        return (codes >> (table * _BITS // _TABLES)) % _BUCKETS


class _Shard:
    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._rotation = rotation
        self._codes = compute_binary_codes(vectors, rotation)
        self._index = MultiIndex(self._codes)

    def nearest(
        self, query_id: int, query: np.ndarray, k: int, search: SearchConfig
    ) -> list[tuple[int, float]]:
        """Return the top ``k`` matches, probing and reranking until the search radius is covered.

        The radius shrinks as closer neighbours are found.
        """
        code = compute_binary_codes(query, self._rotation)
        unseen = np.ones(len(self._ids), bool)
        top_k: list[tuple[int, float]] = []
        step, kth_score = 0, -np.inf
        while step <= (radius := search.radius_for(kth_score)):
            rows = self._index.probe(code, step)
            rows = rows[np.bitwise_count(self._codes[rows] ^ code) <= radius]
            rows = rows[unseen[rows] & (self._ids[rows] != query_id)]
            unseen[rows] = False
            # Unlike matmul, einsum sums every row in the same order, so identical rows tie exactly.
            scores = np.einsum("ij,j->i", self._vectors[rows], query)
            if (qualifies := scores >= kth_score).any():
                top_k = _merge_top_k(
                    top_k, self._ids[rows[qualifies]], scores[qualifies], k
                )
                kth_score = top_k[-1][1] if len(top_k) == k else kth_score
            step += 1
        return top_k


def _merge_top_k(
    top_k: list[tuple[int, float]], ids: np.ndarray, scores: np.ndarray, k: int
) -> list[tuple[int, float]]:
    """Merge new candidates into ``top_k`` and return the ``k`` highest-scoring distinct ids."""
    if top_k:
        ids, scores = map(np.append, (ids, scores), zip(*top_k, strict=True))
    score_by_id: dict[int, float] = {}
    for i in np.lexsort((ids, -scores)):
        score_by_id.setdefault(int(ids[i]), float(scores[i]))
        if len(score_by_id) == k:
            break
    return list(score_by_id.items())
