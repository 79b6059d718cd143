"""An adaptive context-mixing range coder for blocks of token ids.

A block is split into lanes of consecutive ids. Each lane has its own arithmetic coder, and the
lanes advance in lockstep, with one vectorized NumPy step per position. They share one model, which
is reset for every block and adapts to the ids coded so far, so blocks can be decoded independently.

Block layout (little-endian): the magic bytes ``GWRC``; the CRC-32 of the rest of the block; the id
count, lane count and vocabulary size; the CRC-32 of the ids as 32-bit integers; the number of
32-bit code words in each lane; the code words, in lane order.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from gapwright.llm.arrays import lengths_to_offsets, ranges

_MAGIC = b"GWRC"
_HEADER = struct.Struct("<4I")
_MIN_LANE_IDS, _MAX_LANES = 512, 4096
_MAX_VOCABULARY = 1 << 20
_PAIR_BITS = 17
_WORD = 1 << 32

# Confidence increases on a hit and decreases on a miss. A miss at 0 replaces the prediction.
_LEVELS = 8
_MAX_ODDS = 255


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class _MixtureModel:
    """A mixture of three predictors, represented as integer frequencies.

    The order-0 model distributes a fixed frequency mass over all ids in proportion to their counts.
    The order-1 and order-2 models each predict the next id, from the previous one and two ids
    respectively. The mixer boosts the frequencies of the two predicted ids based on the observed
    hit rate of predictions with the same confidence.
    """

    def __init__(self, vocabulary: int, num_lanes: int) -> None:
        self.mass = 8 * max(vocabulary, 1 << 10)
        self._vocabulary = vocabulary
        self._counts = np.zeros(vocabulary, np.int64)
        self._predictions = np.zeros(vocabulary + (1 << _PAIR_BITS), np.int32)
        self._outcomes = np.ones((2 * _LEVELS**2, 4), np.int64)
        self._contexts = np.repeat([[0], [vocabulary]], num_lanes, axis=1)
        self._previous = np.zeros(num_lanes, np.int32)
        self._recent_ids: list[np.ndarray] = []
        self._recent_outcomes: list[np.ndarray] = []
        self._steps = 0
        self._rebuild_tables()

    def predict(self) -> np.ndarray:
        """Look up the predictions for each lane's context and return its total frequency."""
        entries = self._predictions.take(self._contexts)
        self._guess, self._confidence = entries >> 3, entries & (_LEVELS - 1)
        orders_agree = self._guess[0] == self._guess[1]
        self._situation = (
            self._confidence[0] * _LEVELS + self._confidence[1]
        ) * 2 + orders_agree
        self._boost = self._boosts.take(self._situation, axis=1)
        return self._boost[0] + self._boost[1] + self.mass

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each lane's target cumulative frequency."""
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(self._vocabulary, dtype=np.int32), self._widths
            )
        starts = self._starts.take(self._guess)
        is_swapped = self._guess[1] < self._guess[0]
        starts[0] += self._boost[1] * is_swapped
        starts[1] += self._boost[0] * ~is_swapped
        boost_below = np.minimum(np.maximum(targets - starts, 0), self._boost)
        return self._id_at.take(targets - boost_below[0] - boost_below[1])

    def accept(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's interval, and update the model with the ids."""
        is_hit = self._guess == ids
        boost_below = self._boost * (self._guess < ids)
        hit_boost = self._boost * is_hit
        indices = ids.astype(np.intp)
        start = self._starts.take(indices) + boost_below[0] + boost_below[1]
        width = self._widths.take(indices) + hit_boost[0] + hit_boost[1]
        self._learn(ids, is_hit)
        return start.astype(np.uint64), width.astype(np.uint64)

    def _learn(self, ids: np.ndarray, is_hit: np.ndarray) -> None:
        is_hit = is_hit.view(np.int8)
        confidence = np.minimum(self._confidence + (3 * is_hit - 1), _LEVELS - 1)
        entries = (self._guess << 3) + confidence
        self._predictions.put(
            self._contexts, entries + (confidence < 0) * ((ids << 3) - entries)
        )
        pair_hashes = ((self._previous << 16) + ids).view(np.uint32) * np.uint32(
            0x9E3779B1
        )
        self._contexts[0], self._contexts[1] = (
            ids,
            (pair_hashes >> (32 - _PAIR_BITS)) + self._vocabulary,
        )
        self._previous = ids
        self._recent_ids.append(ids)
        self._recent_outcomes.append(self._situation * 4 + (is_hit[0] + 2 * is_hit[1]))
        self._steps += 1
        if 2 * len(self._recent_ids) >= self._steps:
            self._count_recent()
            self._rebuild_tables()

    def _count_recent(self) -> None:
        for counts, recent in (
            (self._counts, self._recent_ids),
            (self._outcomes.ravel(), self._recent_outcomes),
        ):
            counts += np.bincount(np.concatenate(recent), minlength=len(counts))
            recent.clear()

    def _rebuild_tables(self) -> None:
        """Rebuild the frequency tables from the counts. Called each time the step count doubles."""
        weights = 64 * self._counts + 1
        widths = 1 + weights * (self.mass - self._vocabulary) // weights.sum()
        widths[widths.argmax()] += self.mass - widths.sum()
        self._widths, self._starts = widths.astype(np.int32), lengths_to_offsets(
            widths
        ).astype(np.int32)
        self._id_at = None
        misses, order1_hits, order2_hits, both_hits = self._outcomes.T
        boosts = np.stack([order1_hits, order2_hits + both_hits]) * self.mass // misses
        self._boosts = np.minimum(boosts, min(_MAX_ODDS * self.mass, 1 << 29)).astype(
            np.int32
        )


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """Compress token ids in the range ``[0, vocabulary)`` into a block."""
    if not 0 < vocabulary <= _MAX_VOCABULARY:
        raise ValueError(f"The vocabulary must have 1 to {_MAX_VOCABULARY} entries")
    if len(ids) and not 0 <= ids.min() <= ids.max() < vocabulary:
        raise ValueError("An id lies outside the vocabulary")
    num_lanes = min(max(len(ids) // _MIN_LANE_IDS, 1), _MAX_LANES)
    ids_by_step = (
        np.pad(ids.astype(np.int32), (0, -len(ids) % num_lanes))
        .reshape(num_lanes, -1)
        .T.copy()
    )
    model = _MixtureModel(vocabulary, num_lanes)
    low, range_size = np.zeros(num_lanes, np.uint64), np.full(
        num_lanes, _WORD**2 - 1, np.uint64
    )
    carry = np.zeros(num_lanes, bool)
    lane_starts = np.arange(num_lanes) * (len(ids_by_step) + 2)
    cursor, words = lane_starts.copy(), np.zeros(
        num_lanes * (len(ids_by_step) + 2), np.uint64
    )

    def renormalize(lanes: np.ndarray) -> None:
        write_pos = cursor.take(lanes)
        lane_low = low.take(lanes)
        words[write_pos] = (lane_low >> 32) + (
            carry.take(lanes).astype(np.uint64) << 32
        )
        cursor[lanes], low[lanes], carry[lanes] = write_pos + 1, lane_low << 32, False
        range_size[lanes] = range_size.take(lanes) << 32

    for step_ids in ids_by_step:
        scale = range_size // model.predict().astype(np.uint64)
        start, width = model.accept(step_ids)
        start *= scale
        low += start
        carry |= low < start
        np.multiply(scale, width, out=range_size)
        renormalize(np.flatnonzero(range_size < _WORD))
    for _ in range(2):
        renormalize(np.arange(num_lanes))

    words = words[ranges(lane_starts, cursor - lane_starts)]
    while len(overflowed := np.flatnonzero(words >= _WORD)):
        words[overflowed] -= _WORD
        words[overflowed - 1] += 1
    header = _HEADER.pack(
        len(ids), num_lanes, vocabulary, zlib.crc32(ids.astype("<u4"))
    )
    body = (
        header
        + (cursor - lane_starts).astype("<u4").tobytes()
        + words.astype("<u4").tobytes()
    )
    return _MAGIC + zlib.crc32(body).to_bytes(4, "little") + body


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block and return its token ids as unsigned 32-bit integers."""
    body = memoryview(block)[8:]
    if len(body) < _HEADER.size or block[:8] != _MAGIC + zlib.crc32(body).to_bytes(
        4, "little"
    ):
        raise CorruptBlockError(
            "The bytes of a token block do not match their checksum"
        )
    num_ids, num_lanes, vocabulary, checksum = _HEADER.unpack_from(body)
    lane_sizes, words = np.split(
        np.frombuffer(body, "<u4", offset=_HEADER.size), [num_lanes]
    )
    model = _MixtureModel(vocabulary, num_lanes)
    cursor = lengths_to_offsets(lane_sizes)[:-1] + 2
    code = (words[cursor - 2].astype(np.uint64) << 32) + words[cursor - 1]
    range_size = np.full(num_lanes, _WORD**2 - 1, np.uint64)
    ids_by_step = np.empty((-(-num_ids // num_lanes), num_lanes), np.int32)
    for step_ids in ids_by_step:
        scale = range_size // model.predict().astype(np.uint64)
        step_ids[:] = model.find((code // scale).astype(np.int32))
        start, width = model.accept(step_ids)
        code -= scale * start
        range_size = scale * width
        refill_lanes = np.flatnonzero(range_size < _WORD)
        read_pos = cursor.take(refill_lanes)
        code[refill_lanes] = (code.take(refill_lanes) << 32) + words.take(read_pos)
        cursor[refill_lanes], range_size[refill_lanes] = (
            read_pos + 1,
            range_size.take(refill_lanes) << 32,
        )
    ids = ids_by_step.T.astype("<u4", order="C").ravel()[:num_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError(
            "The decoded ids of a token block do not match their checksum"
        )
    return ids
