"""SentencePiece vocabulary lookup and word segmentation lattice."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from gapwright.llm.arrays import build_binary_array, flatten_bytes

_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
NO_PIECE = -1
_SHARED_STEPS = 128


class PieceVocabulary:
    """A model's pieces as bytes, with their log-probabilities and a trie for prefix matching.

    The model must be lossless, meaning it uses identity normalization and byte fallback. Unigram
    scores are already log-probabilities. BPE scores are merge ranks, which are converted to
    probabilities using Zipf's law.
    """

    def __init__(self, model_path: str) -> None:
        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        byte_to_id = {
            int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)
        }
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        piece_to_id = {
            model.id_to_piece(i).replace(_WORD_START, " ").encode(): i
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        test_text = "A  \N{LATIN SMALL LIGATURE FI}\te\N{COMBINING ACUTE ACCENT}\n"
        normalized = model.normalize(test_text).replace(_WORD_START, " ")
        self.prefix, unchanged, _ = normalized.partition(test_text)
        if (
            not unchanged
            or len(byte_to_id) < 256
            or any(b" " in p.lstrip(b" ") for p in piece_to_id)
        ):
            raise ValueError(
                f"{model_path} is not a lossless model with pieces inside words"
            )

        id_to_bytes = {i: bytes([byte]) for byte, i in byte_to_id.items()}
        id_to_bytes |= {i: piece for piece, i in piece_to_id.items()}
        self.spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in ids], pa.large_binary()
        )
        self.lengths = np.diff(flatten_bytes(self.spellings)[1])
        self.byte_pieces = np.array([byte_to_id[byte] for byte in range(256)], np.int32)
        self.log_probabilities = _log_probabilities(model, list(piece_to_id.values()))
        # Pieces matching at one position are prefixes of each other, so link each to the next shorter.
        self.shorter = np.full(len(ids), NO_PIECE, np.int32)
        for piece, i in piece_to_id.items():
            prefixes = (piece[:end] for end in range(len(piece) - 1, 0, -1))
            fallback_id = byte_to_id[piece[0]] if len(piece.decode()) > 1 else NO_PIECE
            self.shorter[i] = next(
                (piece_to_id[p] for p in prefixes if p in piece_to_id), fallback_id
            )
        self._build_trie(piece_to_id)

    def longest_matches(self, data: np.ndarray, max_lengths: np.ndarray) -> np.ndarray:
        """Return the id of the longest piece starting at each byte, limited by ``max_lengths``."""
        longest = self.byte_pieces[data]
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        depth = 0
        while len(starts):
            children = self._base.take(nodes) + data.take(starts + depth, mode="clip")
            depth += 1
            active = np.flatnonzero(
                (self._parent.take(children) == nodes) & (max_lengths >= depth)
            )
            starts = starts.take(active)
            nodes = children.take(active)
            max_lengths = max_lengths.take(active)
            pieces = self._piece.take(nodes)
            matched = np.flatnonzero(pieces != NO_PIECE)
            longest[starts.take(matched)] = pieces.take(matched)
        return longest

    def junctions(self, data: np.ndarray, max_lengths: np.ndarray) -> np.ndarray:
        """Return a mask of the positions that no piece spans, where every segmentation splits."""
        positions = np.arange(len(data))
        max_ends = np.maximum.accumulate(
            positions + self.lengths[self.longest_matches(data, max_lengths)]
        )
        return np.append(0, max_ends)[:-1] == positions

    def decode(self, ids: pa.ListArray) -> list[bytes | None]:
        """Decode each list of ids to bytes, skipping control pieces and null ids."""
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        data, offsets = flatten_bytes(self.spellings.take(ids.flatten()))
        texts = build_binary_array(
            data, offsets[np.append(0, np.cumsum(lengths))]
        ).to_pylist()
        prefix = self.prefix.encode()
        rows = zip(texts, ids.is_valid().to_pylist(), strict=True)
        return [text.removeprefix(prefix) if valid else None for text, valid in rows]

    def _build_trie(self, piece_to_id: dict[bytes, int]) -> None:
        """Build a double-array trie: ``base[node] + byte`` is a child if its parent is ``node``."""
        next_bytes = defaultdict(set)
        for piece in piece_to_id:
            for end, byte in enumerate(piece):
                next_bytes[piece[:end]].add(byte)
        size = 512 + sum(
            max(children) - min(children) + 1 for children in next_bytes.values()
        )
        self._base = np.zeros(size, np.int32)
        self._parent, self._piece = np.full((2, size), NO_PIECE, np.int32)
        nodes, next_free = {b"": 0}, 256
        for prefix, children in sorted(next_bytes.items()):
            self._base[nodes[prefix]] = base = next_free - min(children)
            next_free = base + max(children) + 1
            for byte in children:
                nodes[child_prefix := prefix + bytes([byte])] = child = base + byte
                self._parent[child] = nodes[prefix]
                self._piece[child] = piece_to_id.get(child_prefix, NO_PIECE)


def _log_probabilities(
    model: SentencePieceProcessor, regular_ids: list[int]
) -> np.ndarray:
    scores = np.array([model.get_score(i) for i in regular_ids])
    if (scores == scores.round()).all():
        ranks = np.searchsorted(np.sort(-scores), -scores) + 1
        scores = -np.log(ranks) - np.log((1 / ranks).sum())
    result = np.full(model.get_piece_size(), scores.min() - 10)
    result[regular_ids] = scores
    return result


class Lattice:
    """Segmentation lattice for a batch of words, with byte positions as nodes and pieces as edges.

    A path's weight is the product of its piece probabilities raised to the power ``alpha``.
    ``log_rest`` holds the backward scores: the log of the total weight of all paths from a node to
    the sentinel node at the end of its word.

    The last ``_SHARED_STEPS`` bytes of all words are vectorized, with one array operation per byte.
    Longer words are too rare to benefit, so their earlier ("deep") nodes use a scalar loop.
    """

    def __init__(
        self, words: pa.Array, vocabulary: PieceVocabulary, alpha: float
    ) -> None:
        data, offsets = flatten_bytes(words)
        data = np.insert(data, offsets[1:], 0)
        offsets = offsets + np.arange(len(offsets))
        bytes_left = np.repeat(offsets[1:] - 1, np.diff(offsets)) - np.arange(len(data))
        bytes_left = bytes_left.astype(np.min_scalar_type(bytes_left.max(initial=0)))
        self.first_nodes = offsets[:-1]
        self.log_weights = alpha * vocabulary.log_probabilities
        self._lengths = vocabulary.lengths
        self._shorter = vocabulary.shorter
        self._longest = np.where(
            bytes_left > 0, vocabulary.longest_matches(data, bytes_left), NO_PIECE
        )
        self.log_rest, self._longest_chance = np.zeros((2, len(data)))
        self._chains: dict[int, list[tuple[int, int, float]]] = {NO_PIECE: []}
        self._is_deep = bytes_left > _SHARED_STEPS
        depth = np.where(self._is_deep, 0, bytes_left)
        nodes_by_depth = np.argsort(depth, kind="stable")
        for nodes in np.split(nodes_by_depth, np.cumsum(np.bincount(depth)))[1:-1]:
            self._sum_paths(nodes)
        self._sum_deep_paths()

    def edges(self, node: int) -> Iterator[tuple[int, int, float]]:
        """Yield (piece, length, transition log-probability) for each outgoing edge of ``node``."""
        log_total = self.log_rest.item(node)
        for piece, length, log_weight in self._chain(self._longest.item(node)):
            yield piece, length, log_weight + self.log_rest.item(
                node + length
            ) - log_total

    def walk(
        self,
        nodes: np.ndarray,
        positions: np.ndarray,
        rng_states: np.ndarray,
        path: np.ndarray,
    ) -> None:
        """Sample a path from each node to the end of its word, writing the pieces into ``path``.

        ``positions`` gives each node's index in ``path``, and ``rng_states`` seeds each walk.
        """
        for row in np.flatnonzero(self._is_deep.take(nodes)):
            consumed = self._walk_deep(
                nodes.item(row), rng_states.item(row), path[positions[row] :]
            )
            nodes[row] += consumed
            positions[row] += consumed
        while len(nodes):
            pieces = self._longest.take(nodes)
            active = np.flatnonzero(pieces != NO_PIECE)
            nodes = nodes.take(active)
            positions = positions.take(active)
            pieces = pieces.take(active)
            rng_states = rng_states.take(active) * np.uint64(
                0xD1342543DE82EF95
            ) + np.uint64(1)
            residual = (rng_states >> 11).view(
                np.int64
            ) * 2.0**-53 - self._longest_chance.take(nodes)
            pending = np.flatnonzero(residual >= 0)
            residual = residual.take(pending)
            while len(pending):
                shorter = self._shorter.take(pieces.take(pending))
                pieces[pending] = shorter
                pending_nodes = nodes.take(pending)
                residual -= np.exp(
                    self._log_through(pending_nodes, shorter)
                    - self.log_rest.take(pending_nodes)
                )
                still_pending = np.flatnonzero(
                    (residual >= 0) & (self._shorter.take(shorter) != NO_PIECE)
                )
                pending = pending.take(still_pending)
                residual = residual.take(still_pending)
            path[positions] = pieces
            lengths = self._lengths.take(pieces)
            nodes += lengths
            positions += lengths

    def _chain(self, piece: int) -> list[tuple[int, int, float]]:
        """Return (piece, length, log-weight) for ``piece`` and each of its prefix pieces."""
        if piece not in self._chains:
            head = (piece, self._lengths.item(piece), self.log_weights.item(piece))
            self._chains[piece] = [head, *self._chain(self._shorter.item(piece))]
        return self._chains[piece]

    def _sum_deep_paths(self) -> None:
        log_rest = memoryview(self.log_rest)
        longest = memoryview(self._longest)
        for node in reversed(memoryview(np.flatnonzero(self._is_deep))):
            chain = self._chain(longest[node])
            scores = [
                log_weight + log_rest[node + length] for _, length, log_weight in chain
            ]
            max_score = max(scores)
            log_rest[node] = max_score + math.log(
                sum([math.exp(score - max_score) for score in scores])
            )

    def _walk_deep(self, start: int, seed: int, path: np.ndarray) -> int:
        """Sample pieces into ``path`` until past the deep nodes. Return the bytes consumed."""
        node, rng = start, random.Random(seed)
        while self._is_deep.item(node):
            residual = rng.random()
            for piece, length, log_prob in self.edges(node):
                if (residual := residual - math.exp(log_prob)) < 0:
                    break
            path[node - start] = piece
            node += length
        return node - start

    def _log_through(self, nodes: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        next_nodes = nodes + self._lengths.take(pieces)
        return self.log_weights.take(pieces) + self.log_rest.take(next_nodes)

    def _sum_paths(self, nodes: np.ndarray) -> None:
        """Compute ``log_rest`` for nodes whose successors have all been computed."""
        pieces = self._longest.take(nodes)
        longest_scores = self._log_through(nodes, pieces)
        log_total = longest_scores.copy()
        rows = np.arange(len(nodes))
        while len(
            active := np.flatnonzero((pieces := self._shorter.take(pieces)) != NO_PIECE)
        ):
            rows = rows.take(active)
            pieces = pieces.take(active)
            scores = self._log_through(nodes.take(rows), pieces)
            log_total[rows] = np.logaddexp(log_total.take(rows), scores)
        self.log_rest[nodes], self._longest_chance[nodes] = log_total, np.exp(
            longest_scores - log_total
        )
