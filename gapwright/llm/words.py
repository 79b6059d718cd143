"""Split texts into words on ASCII whitespace and hash word n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash

from gapwright.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
)

WHITE_SPACE = " \t\n\v\f\r"


def is_white_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))


class WordBatch:
    """The words of a batch of texts, indexed consecutively across texts. Null texts have none."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = flatten_bytes(texts)
        data = np.insert(data, offsets[1:], ord(" "))
        is_space = is_white_space(data)
        boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
        starts, ends = boundaries[::2], boundaries[1::2]
        word_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        self.first = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

        # Keep exactly one space after each word, so that every n-gram is a contiguous slice.
        data[ends], is_space[ends] = ord(" "), False
        self._spaced = data[~is_space].tobytes()
        self._starts = lengths_to_offsets(ends - starts + 1)

    def hashes(
        self, word_indices: np.ndarray, width: np.ndarray | int, seed: int = 0
    ) -> np.ndarray:
        """Return the XXH64 hash of the ``width`` space-joined words starting at each index."""
        hashes = map(
            xxhash.xxh64_intdigest, self._runs(word_indices, width), repeat(seed)
        )
        return np.fromiter(hashes, np.uint64, len(word_indices))

    def digests(self, word_indices: np.ndarray, width: int) -> np.ndarray:
        """Like ``hashes``, but 128-bit (two int64 columns), so that collisions are negligible."""
        digests = map(xxhash.xxh3_128_digest, self._runs(word_indices, width))
        return (
            np.fromiter(digests, "S16", len(word_indices)).view(np.int64).reshape(-1, 2)
        )

    def shingle_hashes(self, width: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every ``width``-word shingle and the shingle count of each text.

        A text with fewer than ``width`` words yields one shingle, and one with no words yields none.
        """
        widths = np.minimum(self.counts, width)
        counts = np.where(widths > 0, self.counts - widths + 1, 0)
        return (
            self.hashes(
                ranges(self.first, counts),
                widths[lengths_to_parent_indices(counts)],
                seed,
            ),
            counts,
        )

    def _runs(
        self, word_indices: np.ndarray, width: np.ndarray | int
    ) -> Iterator[bytes]:
        starts = self._starts[word_indices]
        ends = self._starts[word_indices + width] - 1
        return map(
            self._spaced.__getitem__, map(slice, memoryview(starts), memoryview(ends))
        )
