"""Moving between Arrow batches and flat numpy arrays inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Kernels need some tens of bytes of memory per byte of text, so they take a batch in slices.
SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each run, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_binary_array(texts: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    """Texts as UTF-8, with null as the empty text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets of the texts in them."""
    texts = to_binary_array(texts)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The bytes of ``data`` between consecutive ``offsets``, which count its elements."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_slices(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Runs of whole texts of at most ``max_bytes`` together. A longer text is a run of its own."""
    _, offsets = flatten_bytes(texts)
    first = 0
    while first < len(texts):
        fitting = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        end = max(fitting, first + 1)
        yield slice(first, end)
        first = end


def split_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches, cut by the size of their ``text`` column."""
    for batch in batches:
        yield from (batch[part] for part in iter_slices(batch["text"], max_bytes))
