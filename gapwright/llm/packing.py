"""Pack documents into full training sequences with balanced compute cost.

With cross-document attention masked, a piece of n tokens adds ``linear * n + quadratic * n**2`` to
the cost of its sequence, and the most expensive sequence bounds each training step. Pieces are
therefore assigned greedily, longest first, to the lowest-cost sequence with enough free capacity.

Documents are hash-partitioned into pools of a few megabytes, which are packed independently. Each
pool is a random sample of the corpus, so the cost per sequence is nearly equal across pools.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from gapwright.llm.arrays import build_binary_array, lengths_to_offsets
from gapwright.llm.cluster import ship_package, materialize
from gapwright.llm.tokenizing import cached_encoder, read_definition
from gapwright.session import get_task_slots

_PIECES_SCHEMA = """
    doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    sequence_cost double, ids binary"""
# Per-row overhead added to the text size, so that empty documents also count towards pool size.
_ROW_BYTES = 64


@dataclass(frozen=True)
class AttentionCost:
    """Compute cost of a piece as a function of its length n.

    The defaults assume model width d = 1024 and ``24 * d**2 * n + 4 * d * n**2`` FLOPs per layer.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 1024)

    def __call__(self, length: int | np.ndarray) -> float | np.ndarray:
        return self.linear * length + self.quadratic * length * length


class Piece(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    cost: AttentionCost = AttentionCost(),
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and pack into sequences of up to ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, the piece's ``start`` and ``length`` within the
    document's ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, the
    ``sequence_cost``, and the token ``ids`` as little-endian 32-bit integers. Every token belongs
    to exactly one piece, and total padding per pool is less than one sequence. Sequence ids are
    unique but not consecutive. They are independent of input partitioning unless the duplicates of
    a single row exceed ``pool_bytes``.

    Null or empty text yields only ``end_id``. Long documents are split, never truncated. Each row
    is a separate document, even with a null or duplicate id. Length ties are broken by smaller id.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    ship_package(documents.sparkSession)
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(
        read_definition(tokenizer_path)
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids, offsets = cached_encoder(tokenizer_bc.value).encode(pool["text"], end_id)
        token_counts = np.diff(offsets)
        pieces = sorted(pack_balanced(token_counts.tolist(), capacity, cost))
        doc_idx, start, length, sequence, offset = np.array(pieces).T
        return pa.table(
            {
                "doc_id": pool["doc_id"].take(doc_idx),
                "start": start,
                "length": length,
                "doc_tokens": token_counts[doc_idx],
                "sequence_id": (pool["pool"][0].as_py() << 32) + sequence,
                "offset": offset,
                "sequence_cost": np.bincount(sequence, cost(length))[sequence],
                "ids": build_binary_array(
                    np.asarray(ids, "<u4"), lengths_to_offsets(length)
                ).cast(pa.binary()),
            }
        )

    text_df = documents.select(col("doc_id").cast("long").alias("doc_id"), "text")
    pooled_df = _assign_pools(text_df, pool_bytes).repartitionById(
        get_task_slots(documents.sparkSession), "pool"
    )
    return pooled_df.groupBy("pool").applyInArrow(pack_pool, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with its padded ``ids`` and the start ``offsets`` of its pieces.

    A sequence is padded to ``capacity`` unless its length, ``n_tokens``, is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    padding = unhex(
        repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    unpadded_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    ids = concat(unpadded_ids, padding)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        ids.alias("ids"),
    )


def _assign_pools(df: DataFrame, pool_bytes: int) -> DataFrame:
    """Add a ``pool`` column by content hash, deriving the number of pools from the total size.

    If the duplicates of a single row would exceed ``pool_bytes``, hash the row position instead.
    That assignment is materialized because a retried task may read its rows in a different order.
    """
    content_hash = xxhash64("doc_id", "text")
    row_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_BYTES
    by_content = df.select(
        content_hash.alias("content"), row_bytes.alias("size")
    ).groupBy("content")
    content_stats = by_content.agg(
        F.sum("size").alias("size"), F.count("*").alias("copies")
    )
    is_hot_key = (col("size") > pool_bytes) & (col("copies") > 1)
    total_bytes, is_skewed = content_stats.agg(
        F.sum("size"), bool_or(is_hot_key)
    ).first()
    partition_key = (
        xxhash64(monotonically_increasing_id()) if is_skewed else content_hash
    )
    pooled_df = df.withColumn(
        "pool", pmod(partition_key, (total_bytes or 0) // pool_bytes + 1).cast("int")
    )
    return materialize(pooled_df) if is_skewed else pooled_df


def pack_balanced(
    token_counts: list[int], capacity: int, cost: AttentionCost
) -> list[Piece]:
    """Pack documents with the given token counts into the minimum number of sequences.

    Full chunks of ``capacity`` tokens are split off first, each into its own sequence. A remainder
    is split further only when it does not fit in any sequence.
    """
    remainders = [length % capacity for length in token_counts]
    packer = _SequencePacker(-(-sum(remainders) // capacity), capacity, cost)
    full_chunks = (
        (doc_idx, start)
        for doc_idx, length in enumerate(token_counts)
        for start in range(0, length - capacity + 1, capacity)
    )
    pieces = [
        Piece(*chunk, capacity, sequence, 0)
        for sequence, chunk in enumerate(full_chunks, packer.count)
    ]
    for doc_idx in sorted(range(len(token_counts)), key=lambda i: -remainders[i]):
        remaining = remainders[doc_idx]
        while remaining:
            length, sequence, offset = packer.place(remaining)
            pieces.append(
                Piece(
                    doc_idx, token_counts[doc_idx] - remaining, length, sequence, offset
                )
            )
            remaining -= length
    return pieces


class _SequencePacker:
    """Greedy bin packer that tracks open sequences in two min-heaps.

    ``_by_cost`` holds sequences that may fit the next piece, ordered by cost. ``_by_room`` holds
    those that were too full for an earlier piece, ordered by tokens used.
    """

    def __init__(self, count: int, capacity: int, cost: AttentionCost) -> None:
        self.count = count
        self._capacity = capacity
        self._cost = cost
        self._by_cost = [(0.0, sequence, 0) for sequence in range(count)]
        self._by_room: list[tuple[int, int, float]] = []

    def place(self, length: int) -> tuple[int, int, int]:
        """Add up to ``length`` tokens to one sequence. Return (tokens placed, sequence, offset)."""
        max_used = self._capacity - length
        while self._by_room and self._by_room[0][0] <= max_used:
            heapq.heappush(self._by_cost, heapq.heappop(self._by_room)[::-1])
        while self._by_cost and self._by_cost[0][2] > max_used:
            heapq.heappush(self._by_room, heapq.heappop(self._by_cost)[::-1])
        if self._by_cost:
            total_cost, sequence, used = heapq.heappop(self._by_cost)
        else:
            used, sequence, total_cost = heapq.heappop(self._by_room)
            length = self._capacity - used
        if used + length < self._capacity:
            heapq.heappush(
                self._by_cost,
                (total_cost + self._cost(length), sequence, used + length),
            )
        return length, sequence, used
