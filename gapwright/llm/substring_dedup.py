"""Substring deduplication across documents, using difference-cover anchors.

A difference cover is a set of residues modulo a period whose pairwise differences produce every
residue. Whatever their alignment, two copies of a passage therefore both fall on a cover position
at some common offset smaller than the period. This allows a two-step search of the corpus:

1. Hash short word n-grams (anchors) at cover positions only. Every repeated window contains an
   anchor that also occurs in another document.
2. Extend each shared anchor to the full windows that contain it, and compare only those windows.

Both steps group by hash instead of comparing document pairs, so their cost is linear in the number
of duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    sort_array,
    when,
)

from gapwright.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    split_batches,
)
from gapwright.llm.cluster import ship_package, materialize
from gapwright.llm.documents import DOCUMENT_KEY, restore_with_results, add_document_key
from gapwright.llm.words import WordBatch, is_white_space

_OCCURRENCE_SCHEMA = "doc_id long, position int, has_earlier boolean"
_ANCHORS_SCHEMA = (
    f"hash long, {_OCCURRENCE_SCHEMA}, has_later boolean, further array<int>"
)
_WINDOWS_SCHEMA = (
    f"high long, low long, text_hash long, {_OCCURRENCE_SCHEMA}, further array<int>"
)
_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a difference cover: minimal for short periods, else of size ~``2 * sqrt(period)``."""
    step = isqrt(period - 1) + 1
    grid_cover = tuple(
        sorted({*range(step), *(k * step % period for k in range(step + 1))})
    )
    for size in range(1, len(grid_cover) if period <= 21 else 0):
        for cover in combinations(range(period), size):
            if len({(a - b) % period for a in cover for b in cover}) == period:
                return cover
    return grid_cover


@dataclass(frozen=True)
class _AnchorSampling:
    window: int
    period: int
    cover: tuple[int, ...]

    @property
    def anchor(self) -> int:
        """The longest anchor, in words, that fits in a window at any offset below ``period``."""
        return self.window - self.period + 1


def remove_repeated_passages(
    documents: DataFrame, window: int = 13, period: int = 7
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs under a smaller ``doc_id``.

    Windows are matched against the original input by 128-bit hash, ignoring whitespace differences.
    ``period`` affects only performance: a longer period gives fewer but shorter anchors, which
    produce more false-positive candidates.

    Returns every row with the passages removed from ``text``, plus ``n_words`` (the input word
    count), ``n_removed`` and ``removed_spans`` (zero-based word indices, end exclusive). Whitespace
    in the remaining text is preserved.

    Null and empty texts have no words and are returned unchanged. Repeats within a document, or
    between rows with the same id, are kept. Rows with a null id are neither modified nor matched
    against. Long texts are never truncated.
    """
    if not 1 <= period <= window:
        raise ValueError("period must lie between 1 and window")
    ship_package(documents.sparkSession)
    sampling = _AnchorSampling(window, period, difference_cover(period))
    keyed_docs = add_document_key(documents)
    texts = keyed_docs.select(*DOCUMENT_KEY, "text").filter(col("doc_id").isNotNull())
    anchors = materialize(_find_shared_anchors(texts, sampling))
    repeated_windows = materialize(_find_repeated_windows(texts, anchors, sampling))

    @arrow_udf(_REMOVAL_SCHEMA)
    def remove_windows_udf(texts: pa.Array, starts: pa.Array) -> pa.Array:
        return _remove_windows_batch(texts, starts, window)

    # Mark the UDF nondeterministic, or a downstream filter would re-evaluate it in a second worker.
    removal = remove_windows_udf.asNondeterministic()("text", "positions")
    return restore_with_results(
        keyed_docs.join(
            repeated_windows.hint("merge"), DOCUMENT_KEY, "left"
        ).withColumn("cut", removal),
        text=coalesce("cut.text", "text"),
        n_words=col("cut.n_words"),
        n_removed=col("cut.n_removed"),
        removed_spans=col("cut.spans"),
    )


def _find_shared_anchors(texts: DataFrame, sampling: _AnchorSampling) -> DataFrame:
    """Return each document's ``positions`` of anchors that also occur in another document."""
    hash_window = _first_occurrence_window("hash")
    doc_id = col("doc_id")
    in_multiple_docs = F.min(doc_id).over(hash_window) < F.max(doc_id).over(hash_window)
    return (
        texts.mapInArrow(partial(_hash_anchors, sampling), _ANCHORS_SCHEMA)
        .withColumn("shared", col("has_earlier") | col("has_later") | in_multiple_docs)
        .filter("shared")
        .transform(_collect_positions, ["doc_id"])
    )


def _find_repeated_windows(
    texts: DataFrame, anchors: DataFrame, sampling: _AnchorSampling
) -> DataFrame:
    """Return each document's ``positions`` of windows that also occur in an earlier document."""
    first_doc_id = F.min("doc_id").over(_first_occurrence_window("high", "low"))
    return (
        texts.join(anchors.hint("merge"), "doc_id")
        .mapInArrow(partial(_extend_anchors, sampling), _WINDOWS_SCHEMA)
        .withColumn("repeated", col("has_earlier") | (first_doc_id < col("doc_id")))
        .filter("repeated")
        .transform(_collect_positions, DOCUMENT_KEY)
    )


def _collect_positions(occurrences: DataFrame, key: list[str]) -> DataFrame:
    all_positions = array_append(coalesce("further", array()), col("position"))
    exploded = occurrences.select(*key, explode(all_positions).alias("position"))
    return exploded.groupBy(key).agg(
        sort_array(collect_set("position")).alias("positions")
    )


def _first_occurrence_window(*hash_columns: str) -> WindowSpec:
    """Return a window spec that groups the candidates for each hash's first occurrence.

    Rows with an earlier occurrence in their own batch are already known to be duplicates, so they
    are salted by ``doc_id`` to avoid skew. Even a passage found in a third of the corpus then sends
    only one row per batch to that hash's task.
    """
    return Window.partitionBy(*hash_columns, when(col("has_earlier"), col("doc_id")))


def _deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate a batch by document key, since no copy counts as earlier than the others."""
    keys = np.stack([batch[name].to_numpy() for name in DOCUMENT_KEY], axis=1)
    _, first_indices = np.unique(keys, axis=0, return_index=True)
    return (
        batch
        if len(first_indices) == len(batch)
        else batch.take(np.sort(first_indices))
    )


def _flag_other_occurrences(
    doc_ids: np.ndarray, *hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each hash also occurs in the batch under a smaller or larger id."""
    order = np.argsort(hashes[0])
    is_group_start = np.arange(len(order)) == 0
    for hash_part in hashes:
        is_group_start[1:] |= np.diff(hash_part[order]) != 0
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_group_start) - 1
    min_doc_ids = np.minimum.reduceat(doc_ids[order], group_starts)
    max_doc_ids = np.maximum.reduceat(doc_ids[order], group_starts)
    return min_doc_ids[group_ids] < doc_ids, max_doc_ids[group_ids] > doc_ids


def _collapse_repeated_hashes(
    row_idx: np.ndarray, *hashes: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Collapse ``columns`` to one row per text and hash, listing other positions in ``further``."""
    order = np.argsort(hashes[0] + row_idx)
    is_duplicate = np.arange(len(order)) > 0
    for key_part in (row_idx, *hashes):
        is_duplicate[1:] &= np.diff(key_part[order]) == 0
    group_starts = np.flatnonzero(~is_duplicate)
    counts = np.diff(group_starts, append=len(order)) - 1
    offsets = lengths_to_offsets(counts).astype(np.int32)
    positions = columns["position"][order[is_duplicate]]
    other_positions = pa.ListArray.from_arrays(
        offsets, positions, mask=pa.array(counts == 0)
    )
    # Restore the original order so that each text's rows stay contiguous and compress better.
    original_order = np.argsort(order[group_starts])
    collapsed = pa.record_batch(columns).take(order[group_starts[original_order]])
    return collapsed.append_column("further", other_positions.take(original_order))


def _hash_anchors(
    sampling: _AnchorSampling, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    in_cover = np.isin(np.arange(sampling.period), sampling.cover)
    for batch in split_batches(map(_deduplicate_batch, batches)):
        words = WordBatch(batch["text"])
        num_positions = np.where(
            words.counts >= sampling.window, words.counts - sampling.anchor + 1, 0
        )
        positions = ranges(0, num_positions)
        is_sampled = in_cover[positions % sampling.period]
        row_idx = lengths_to_parent_indices(num_positions)[is_sampled]
        positions = positions[is_sampled]
        hashes = words.hashes(words.first[row_idx] + positions, sampling.anchor).view(
            np.int64
        )
        doc_ids = batch["doc_id"].to_numpy()[row_idx]
        has_earlier, has_later = _flag_other_occurrences(doc_ids, hashes)
        yield _collapse_repeated_hashes(
            row_idx,
            hashes,
            hash=hashes,
            doc_id=doc_ids,
            position=positions.astype(np.int32),
            has_earlier=has_earlier,
            has_later=has_later,
        )


def _extend_anchors(
    sampling: _AnchorSampling, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(map(_deduplicate_batch, batches)):
        words = WordBatch(batch["text"])
        anchors = batch["positions"]
        anchor_row_idx = lengths_to_parent_indices(anchors.value_lengths().to_numpy())
        is_window_start = np.zeros(words.counts.sum(), bool)
        for anchor_offset in range(sampling.period):
            starts = anchors.flatten().to_numpy() - anchor_offset
            in_bounds = (starts >= 0) & (
                starts + sampling.window <= words.counts[anchor_row_idx]
            )
            is_window_start[(words.first[anchor_row_idx] + starts)[in_bounds]] = True
        window_starts = np.flatnonzero(is_window_start)
        row_idx = lengths_to_parent_indices(words.counts)[window_starts]
        high, low = words.digests(window_starts, sampling.window).T
        doc_ids = batch["doc_id"].to_numpy()[row_idx]
        yield _collapse_repeated_hashes(
            row_idx,
            high,
            low,
            high=high,
            low=low,
            text_hash=batch["text_hash"].to_numpy()[row_idx],
            doc_id=doc_ids,
            position=(window_starts - words.first[row_idx]).astype(np.int32),
            has_earlier=_flag_other_occurrences(doc_ids, high, low)[0],
        )


def _remove_windows_batch(
    texts: pa.Array, starts: pa.ListArray, window: int
) -> pa.StructArray:
    long_type = pa.int64()
    spans_type = pa.list_(pa.struct({"start": long_type, "end": long_type}))
    result_type = pa.struct(
        {
            "text": pa.string(),
            "n_words": long_type,
            "n_removed": long_type,
            "spans": spans_type,
        }
    )
    rows = zip(to_binary_array(texts), starts, strict=True)
    return pa.array(
        [
            _remove_windows(text.as_py(), positions.values, window)
            for text, positions in rows
        ],
        result_type,
    )


def _remove_windows(text: bytes, starts: pa.Array | None, window: int) -> tuple:
    """Remove the windows at ``starts``, which must be in ascending order.

    Returns ``(text, n_words, n_removed, spans)``, with a null text if there is nothing to remove.
    """
    is_space = is_white_space(np.frombuffer(b" %b " % text, np.uint8))
    word_boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    n_words = len(word_boundaries) // 2
    if starts is None:
        return None, n_words, 0, []
    starts = starts.to_numpy()
    has_gap = np.diff(starts) > window
    span_starts = starts[np.append(True, has_gap)]
    span_ends = starts[np.append(has_gap, True)] + window
    word_offsets = np.append(word_boundaries[::2], len(text))
    kept_ranges = zip(
        [0, *word_offsets[span_ends]],
        [*word_offsets[span_starts], len(text)],
        strict=True,
    )
    kept_text = b"".join(text[start:end] for start, end in kept_ranges)
    spans = list(zip(span_starts.tolist(), span_ends.tolist(), strict=True))
    return (
        kept_text.rstrip() if span_ends[-1] == n_words else kept_text,
        n_words,
        (span_ends - span_starts).sum(),
        spans,
    )
