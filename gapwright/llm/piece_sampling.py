"""Sample distinct SentencePiece segmentations of each text, and decode them.

Uses the Gumbel-top-k trick: adding Gumbel noise to every segmentation's log-probability and keeping
the ``k`` largest samples without replacement. The noise is generated top-down (Maddison, Tarlow and
Minka, "A* Sampling", 2014): a priority queue holds disjoint sets of segmentations, each keyed by
its maximum perturbed score, with the lattice's exact backward scores as the heuristic. The best set
is split until it yields a segmentation. The (k+1)-th score is the threshold used to compute each
sample's inclusion probability (Kool, van Hoof and Welling, "Stochastic Beams", 2019).
"""

from __future__ import annotations

import heapq
import math
import random
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from gapwright.llm.arrays import (
    to_binary_array,
    build_binary_array,
    flatten_bytes,
    ranges,
    split_batches,
)
from gapwright.llm.cluster import ship_package
from gapwright.llm.piece_lattice import NO_PIECE, Lattice, PieceVocabulary

_SAMPLES = """
    doc_id long, sample_rank int, ids array<int>, log_probability double, log_inclusion double,
    round_trip boolean"""
_LONG_WORD_BYTES = 64


def sample_segmentations(
    documents: DataFrame,
    model_path: str,
    samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample ``samples`` distinct segmentations of each full text, or all of them if fewer exist.

    A segmentation's probability is proportional to the product of its piece probabilities raised to
    the power ``alpha``. Returns ``doc_id``, ``sample_rank`` (1-based), ``ids``,
    ``log_probability``, ``log_inclusion`` and ``round_trip``, which is true if the ids decode back
    to the text. Weighting samples by ``exp(log_probability - log_inclusion)`` gives an unbiased
    estimate of an expectation.

    Sampling is deterministic given ``seed``, ``doc_id`` and ``text``, so task retries and duplicate
    rows produce the same samples. A null id is treated like any other key. Null or empty text has a
    single segmentation with no ids. Runtime is linear in text and word length.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("samples must be at least 1, and alpha at least 0")
    ship_package(documents.sparkSession)
    vocabulary_bc = documents.sparkSession.sparkContext.broadcast(
        PieceVocabulary(model_path)
    )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield from sample_batch(batch, vocabulary_bc.value, samples, alpha)

    doc_id = col("doc_id").cast("long")
    key = xxhash64(lit(seed).cast("long"), doc_id)
    keyed_df = documents.select(doc_id.alias("doc_id"), key.alias("key"), "text")
    return keyed_df.mapInArrow(sample_partition, _SAMPLES)


def decode_segmentations(segmentations: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column. Nulls stay null and invalid UTF-8 becomes U+FFFD."""
    ship_package(segmentations.sparkSession)
    vocabulary_bc = segmentations.sparkSession.sparkContext.broadcast(
        PieceVocabulary(model_path)
    )

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        raw_texts = vocabulary_bc.value.decode(ids)
        texts = [
            None if text is None else text.decode(errors="replace")
            for text in raw_texts
        ]
        return pa.array(texts, pa.string())

    return segmentations.withColumn("text", decode("ids"))


def sample_batch(
    batch: pa.RecordBatch, vocabulary: PieceVocabulary, samples: int, alpha: float
) -> Iterator[pa.RecordBatch]:
    """Sample all texts in a batch together, yielding one record batch per sample rank."""
    batch_lattice = _BatchLattice(batch["text"], vocabulary, alpha)
    keys = batch["key"].to_numpy().view(np.uint64).tolist()
    queues = [_BranchQueue(batch_lattice, row, key) for row, key in enumerate(keys)]
    rows, branches, results = (
        list(range(len(batch))),
        [queue.root() for queue in queues],
        [],
    )
    while rows and len(results) < samples:
        ids, log_probabilities = batch_lattice.descend(rows, branches)
        results.append((rows, ids, log_probabilities))
        for row, branch, log_prob in zip(
            rows, branches, log_probabilities.tolist(), strict=True
        ):
            queues[row].put_back_rest(branch, log_prob)
        rows = [row for row in rows if queues[row].best_score() > -math.inf]
        if len(results) < samples:
            branches = [queues[row].pop_branch() for row in rows]

    thresholds = np.array([queue.best_score() for queue in queues])
    for rank, (rows, ids, log_probabilities) in enumerate(results, 1):
        decoded = pa.array(vocabulary.decode(ids), pa.large_binary())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "sample_rank": np.full(len(rows), rank, np.int32),
                "ids": ids,
                "log_probability": log_probabilities,
                "log_inclusion": _log_gumbel_survival(
                    log_probabilities - thresholds[rows]
                ),
                "round_trip": pc.equal(
                    decoded, to_binary_array(batch["text"]).take(rows)
                ),
            }
        )


def _log_gumbel_survival(x: np.ndarray) -> np.ndarray:
    """Compute ``log(1 - exp(-exp(x)))``, approximated by ``x`` for very negative values."""
    return np.where(x < -40, x, np.log(-np.expm1(-np.exp(np.clip(x, -40, 40)))))


class _Branch(NamedTuple):
    """The set of segmentations that match sample ``parent`` up to ``place``, then take ``piece``.

    If ``piece`` is ``NO_PIECE``, the set is every segmentation with that prefix except the parent
    sample itself. ``log_chance`` is the log-probability of the shared prefix. ``cost`` is the
    negated maximum perturbed score in the set.
    """

    cost: float
    parent: int
    place: int
    piece: int
    log_chance: float
    seed: int = 0


class _BatchLattice:
    """Concatenated texts sharing one lattice of their distinct words, plus the samples drawn.

    Each sample is stored as a path: the piece starting at each byte, or ``NO_PIECE``.
    """

    def __init__(
        self, texts: pa.Array, vocabulary: PieceVocabulary, alpha: float
    ) -> None:
        data, offsets = flatten_bytes(texts)
        needs_prefix = (np.diff(offsets) > 0) & bool(vocabulary.prefix)
        data = np.insert(data, offsets[:-1][needs_prefix], ord(" "))
        self.offsets = offsets + np.append(0, np.cumsum(needs_prefix))
        self._word_places = _word_places(data, self.offsets, vocabulary)
        self._first_words = np.searchsorted(self._word_places, self.offsets)
        words = build_binary_array(data, self._word_places).dictionary_encode()
        self.lattice = Lattice(words.dictionary, vocabulary, alpha)
        self.piece_lengths = vocabulary.lengths
        first_nodes = self.lattice.first_nodes[words.indices.to_numpy()]
        self.nodes = ranges(first_nodes, np.diff(self._word_places))
        self._log_totals = _segment_sums(
            self.lattice.log_rest[first_nodes], self._first_words
        )
        self.paths: list[np.ndarray] = []

    def descend(
        self, rows: list[int], branches: list[_Branch]
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return the ids and log-probability of the top-scoring segmentation in each row's branch.

        A set's best child inherits its score and is sampled in proportion to its probability, so
        no backtracking is needed. Words are independent, so they are all sampled at once.
        """
        path = np.full(len(self.nodes), NO_PIECE, np.int32)
        resume_offsets = self.offsets[rows]
        for i, (_, parent, place, piece, *_) in enumerate(branches):
            if piece != NO_PIECE:
                prefix = slice(resume_offsets[i], place)
                path[prefix], path[place] = self.paths[parent][prefix], piece
                resume_offsets[i] = place + self.piece_lengths[piece]
        start_words = np.searchsorted(self._word_places, resume_offsets, "right") - 1
        word_counts = self._first_words[1:][rows] - start_words
        positions = np.maximum(
            self._word_places[ranges(start_words, word_counts)],
            np.repeat(resume_offsets, word_counts),
        )
        rng_states = _splitmix64(
            ranges(np.array([branch.seed for branch in branches]), word_counts)
        )
        self.lattice.walk(self.nodes[positions], positions, rng_states, path)
        self.paths.append(path)

        starts = np.flatnonzero(path != NO_PIECE)
        ids = path.take(starts)
        bounds = np.searchsorted(starts, self.offsets)
        log_probabilities = (
            _segment_sums(self.lattice.log_weights.take(ids), bounds) - self._log_totals
        )
        id_lists = pa.ListArray.from_arrays(
            np.append(bounds[rows], len(ids)).astype(np.int32), ids
        )
        return id_lists, np.minimum(log_probabilities[rows], 0)


def _word_places(
    data: np.ndarray, offsets: np.ndarray, vocabulary: PieceVocabulary
) -> np.ndarray:
    """Return the start offsets of independently segmented spans, followed by the final end offset.

    The lattice is fastest on short words, so long words (e.g. in scripts without spaces) are split
    further at positions that no piece spans. This does not change any segmentation's probability.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    long_words = np.flatnonzero(np.diff(boundaries) > _LONG_WORD_BYTES)
    starts = boundaries[long_words]
    ends = boundaries[long_words + 1]
    positions = ranges(starts, ends - starts)
    is_boundary[positions] = vocabulary.junctions(
        data[positions], np.repeat(ends, ends - starts) - positions
    )
    return np.flatnonzero(is_boundary)


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def _splitmix64(counters: np.ndarray) -> np.ndarray:
    """Generate a pseudorandom value per counter using SplitMix64 with its published constants."""
    bits = counters.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)


class _BranchQueue:
    """Priority queue of branches covering all unsampled segmentations of one text."""

    def __init__(self, batch_lattice: _BatchLattice, row: int, key: int) -> None:
        self._texts = batch_lattice
        self._random = random.Random(key)
        self._start = batch_lattice.offsets.item(row)
        self._end = batch_lattice.offsets.item(row + 1)
        self._heap: list[_Branch] = []
        self._log_probabilities: list[float] = []

    def root(self) -> _Branch:
        return self._seeded(_Branch(-self._gumbel(), 0, self._start, NO_PIECE, 0.0))

    def best_score(self) -> float:
        return -self._heap[0].cost if self._heap else -math.inf

    def put_back_rest(self, branch: _Branch, log_probability: float) -> None:
        """Requeue ``branch`` without its best sample, with a score truncated below that one's."""
        sample_idx = len(self._log_probabilities)
        self._log_probabilities.append(log_probability)
        place = branch.place
        if branch.piece != NO_PIECE:
            place += self._texts.piece_lengths.item(branch.piece)
        for remainder, log_mass in self._rest(sample_idx, place, branch.log_chance):
            self._push_below(remainder, log_mass, branch.cost)

    def pop_branch(self) -> _Branch:
        """Pop the best branch and expand it until its best child diverges from all samples."""
        branch = heapq.heappop(self._heap)
        while branch.piece == NO_PIECE:
            children = list(self._children(branch))
            best_child = max(children, key=lambda child: child[1] + self._gumbel())
            for child in children:
                if child is not best_child:
                    self._push_below(*child, branch.cost)
            branch = best_child[0]._replace(cost=branch.cost)
        return self._seeded(branch)

    def _children(self, branch: _Branch) -> Iterator[tuple[_Branch, float]]:
        parent, place = branch.parent, branch.place
        for piece, length, edge_log_prob in self._edges(place):
            prefix_log_prob = branch.log_chance + edge_log_prob
            if piece == self._texts.paths[parent].item(place):
                yield from self._rest(parent, place + length, prefix_log_prob)
            else:
                yield _Branch(
                    0.0, parent, place, piece, prefix_log_prob
                ), prefix_log_prob

    def _rest(
        self, sample_idx: int, place: int, prefix_log_prob: float
    ) -> list[tuple[_Branch, float]]:
        """Return any branch diverging from the sample at or after ``place``, with its log-mass."""
        while place < self._end and len(edges := self._edges(place)) == 1:
            place += edges[0][1]
        if place == self._end:
            return []
        diverge_prob = max(
            -math.expm1(self._log_probabilities[sample_idx] - prefix_log_prob), 1e-300
        )
        return [
            (
                _Branch(0.0, sample_idx, place, NO_PIECE, prefix_log_prob),
                prefix_log_prob + math.log(diverge_prob),
            )
        ]

    def _push_below(self, branch: _Branch, log_mass: float, min_cost: float) -> None:
        raw_cost = -log_mass - self._gumbel()
        cost = max(raw_cost, min_cost) + math.log1p(math.exp(-abs(raw_cost - min_cost)))
        heapq.heappush(self._heap, branch._replace(cost=cost))

    def _edges(self, place: int) -> list[tuple[int, int, float]]:
        return list(self._texts.lattice.edges(self._texts.nodes.item(place)))

    def _gumbel(self) -> float:
        return -math.log(self._random.expovariate(1.0) or math.ulp(0.0))

    def _seeded(self, branch: _Branch) -> _Branch:
        return branch._replace(seed=self._random.getrandbits(62))
