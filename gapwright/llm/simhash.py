"""Near-duplicate detection using SimHash fingerprints and exact, tiled Hamming distance search.

Distinct fingerprints are bucketed into tiles by population count (popcount). The Hamming distance
between two fingerprints is at least the difference of their popcounts, so only tiles whose
popcounts are within the radius are paired. Each pair is compared exhaustively by XOR and popcount.

This comparison is quadratic, so a large corpus is first partitioned into shards. It is sharded
several times, each time with a different bit mask, so that any two fingerprints within the radius
share at least one shard. Sharding does not change which fingerprints are connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
)

from gapwright.llm.arrays import lengths_to_parent_indices, iter_slices
from gapwright.llm.cluster import ship_package, materialize
from gapwright.llm.documents import DOCUMENT_KEY, restore_with_results, add_document_key
from gapwright.llm.groups import join_group_summary
from gapwright.llm.words import WordBatch
from gapwright.operators.graphs import connected_components
from gapwright.session import get_task_slots

_BITS = 64
_COMPARISON_BATCH_SIZE = 1 << 16


def simhash_fingerprints(
    documents: DataFrame, shingle_words: int = 4, seed: int = 42
) -> DataFrame:
    """Add a 64-bit ``fingerprint`` column: the bitwise majority of the text's shingle hashes.

    ASCII letters are lowercased, and every occurrence of a repeated shingle is counted. A text with
    fewer than ``shingle_words`` words is treated as a single shingle. Null texts and texts without
    words get a fingerprint of zero.
    """
    ship_package(documents.sparkSession)

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        chunks = [
            _compute_simhash(texts[rows], shingle_words, seed)
            for rows in iter_slices(texts)
        ]
        return pa.array(np.concatenate(chunks))

    return documents.withColumn("fingerprint", fingerprint("text"))


def simhash_groups(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4, **tiling_options: int
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``is_first`` for each
    row. Fingerprints within Hamming distance ``radius`` are connected. ``component_id`` is the
    smallest id in the connected component, and ``is_first`` marks its representative document.
    ``tiling_options`` is passed to ``find_fingerprint_edges``.

    Texts without words are grouped like any others. Null ids sort last, so ``component_id`` is null
    only when every id in the group is null. Duplicate rows all get the same result.
    """
    fingerprints = simhash_fingerprints(add_document_key(documents), shingle_words)
    members = materialize(fingerprints.select(*DOCUMENT_KEY, "fingerprint"))
    edges = materialize(find_fingerprint_edges(members, radius, **tiling_options))
    roots = connected_components(edges, "one", "other").withColumnRenamed(
        "node", "fingerprint"
    )
    with_root = join_group_summary(
        members,
        ["fingerprint"],
        DOCUMENT_KEY,
        finish=lambda groups: groups.join(roots, "fingerprint", "left"),
    )
    with_root = materialize(
        with_root.withColumn("root", coalesce("root", "fingerprint"))
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
    with_first = join_group_summary(
        with_root, ["root"], DOCUMENT_KEY, F.min(sort_key).alias("first")
    )
    return with_first.select(
        *DOCUMENT_KEY,
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one unmodified row per ``simhash_groups`` group: the one with the smallest id."""
    # A struct join key is null-safe, and lets the deduplication and the join share one shuffle.
    join_key = struct(*DOCUMENT_KEY).alias("key")
    representatives = simhash_groups(documents, shingle_words, radius).filter(
        "is_first"
    )
    representatives = materialize(representatives.select(join_key).distinct())
    unique_docs = (
        add_document_key(documents)
        .select(join_key, "text", "row")
        .dropDuplicates(["key"])
    )
    return restore_with_results(
        unique_docs.join(representatives.hint("merge"), "key", "left_semi")
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, radius: int, tile_size: int = 8192, shard_size: int = 65536
) -> DataFrame:
    """Return edges ``(one, other)`` that connect fingerprints within Hamming distance ``radius``.

    The edges have the same connected components as the full set of matching pairs. Each tile pair
    emits only a spanning forest, so a dense cluster of near-duplicates yields no more edges than it
    has members in those tiles. ``fingerprints`` is read more than once and should be materialized.
    """
    if not 0 <= radius < _BITS:
        raise ValueError(f"radius must lie between 0 and {_BITS - 1}")
    ship_package(fingerprints.sparkSession)
    distinct_fingerprints = fingerprints.select("fingerprint").distinct()
    masks = _shard_masks(radius, distinct_fingerprints.count(), shard_size)
    tiles = materialize(_build_tiles(distinct_fingerprints, masks, tile_size))
    popcount = col("ones")
    tile_key = ["mask", "shard", "ones", "part"]
    probe_tiles = (
        tiles.select(
            "mask",
            "shard",
            explode(sequence(popcount, popcount + radius)).alias("ones"),
            struct("ones", "part", "members").alias("visitor"),
        )
        .join(tiles.select(tile_key), tile_key[:-1])
        .filter((col("visitor.ones") < popcount) | (col("visitor.part") <= col("part")))
    )
    # This stage is CPU-bound on little data, so set the partition count explicitly, not by size.
    num_partitions = get_task_slots(fingerprints.sparkSession)
    base_tiles = tiles.repartition(num_partitions, *tile_key).hint("merge")
    tile_pairs = probe_tiles.repartition(num_partitions, *tile_key).join(
        base_tiles, tile_key
    )
    return tile_pairs.select(
        "members", col("visitor.members").alias("visitors")
    ).mapInArrow(partial(_compare_tiles, radius), "one long, other long")


def _compute_simhash(texts: pa.Array, shingle_words: int, seed: int) -> np.ndarray:
    hashes, shingle_counts = WordBatch(pc.ascii_lower(texts)).shingle_hashes(
        shingle_words, seed
    )
    byte_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bin_offsets = lengths_to_parent_indices(shingle_counts) * 256
    bit_counts = []
    for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T:
        histograms = np.bincount(
            bin_offsets + byte, minlength=256 * len(shingle_counts)
        )
        bit_counts.append(histograms.reshape(-1, 256) @ byte_bits)
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _shard_masks(radius: int, fingerprints: int, shard_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one.

    By the pigeonhole principle, at least ``k`` of ``radius + k`` disjoint bit blocks are identical,
    so there is one mask per combination of ``k`` blocks. Selects the plan with the fewest estimated
    comparisons, which for small inputs is a single zero mask (no sharding).
    """
    target_bits = (fingerprints // shard_size).bit_length()
    best_cost, best_masks = 1.0, [0]
    for k in count(1):
        num_blocks = radius + k
        block_width = min((_BITS - 1) // num_blocks, -(-target_bits // k))
        if not block_width:
            return best_masks
        if (
            cost := comb(num_blocks, k) / 2 ** min(target_bits, block_width * k)
        ) < best_cost:
            block_masks = [
                (2**block_width - 1) << (block * block_width)
                for block in range(num_blocks)
            ]
            best_cost = cost
            best_masks = [sum(subset) for subset in combinations(block_masks, k)]


def _build_tiles(
    distinct_fingerprints: DataFrame, masks: list[int], tile_size: int
) -> DataFrame:
    """Group fingerprints by shard and popcount into arrays of up to roughly ``tile_size``."""
    fingerprint = col("fingerprint")
    bucket_key = ["mask", "shard", "ones"]
    bucketed = distinct_fingerprints.withColumn(
        "mask", explode(lit(masks).cast("array<long>"))
    ).withColumns(
        {"shard": fingerprint.bitwiseAND(col("mask")), "ones": bit_count(fingerprint)}
    )
    num_tiles = ceil(F.count("*") / tile_size).alias("parts")
    return (
        join_group_summary(bucketed, bucket_key, ["fingerprint"], num_tiles)
        .groupBy(*bucket_key, pmod(F.hash(fingerprint), "parts").alias("part"))
        .agg(sort_array(collect_list(fingerprint)).alias("members"))
    )


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            _build_spanning_forest(
                base_tile.values.to_numpy(), probe_tile.values.to_numpy(), radius
            )
            for base_tile, probe_tile in zip(
                batch["members"], batch["visitors"], strict=True
            )
        ]
        yield pa.record_batch(list(np.hstack(edges)), ["one", "other"])


def _build_spanning_forest(
    base_tile: np.ndarray, probe_tile: np.ndarray, radius: int
) -> np.ndarray:
    """Return a tile pair's spanning forest as two rows: non-root fingerprints and their roots."""
    nodes = np.concatenate([base_tile, probe_tile])
    bits = nodes.view(np.uint64)
    roots = np.arange(len(nodes))
    chunk_size = max(1, _COMPARISON_BATCH_SIZE // len(base_tile))
    for start in range(len(base_tile), len(nodes), chunk_size):
        distances = np.bitwise_count(
            bits[start : start + chunk_size, None] ^ bits[: len(base_tile)]
        )
        if distances.min() <= radius:
            probe_idx, base_idx = np.divmod(
                np.flatnonzero(distances <= radius), len(base_tile)
            )
            is_distinct = distances[probe_idx, base_idx] > 0
            roots = _union_trees(
                roots, base_idx[is_distinct], start + probe_idx[is_distinct]
            )
    has_edge = nodes != nodes[roots]
    return np.stack([nodes[has_edge], nodes[roots[has_edge]]])


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the trees of each node pair. Paths must be fully compressed on entry, and remain so."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
