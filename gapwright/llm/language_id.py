"""Language identification using sparse multinomial logistic regression on character n-grams.

Features are hashed n-grams of one to three characters, weighted by TF-IDF. The model is trained
with FTRL-Proximal and an elastic-net penalty (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013), which leaves most weights at exactly zero. Temperature scaling, fitted on held-out
examples, then converts the logits to calibrated probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from gapwright.llm.cluster import ship_package, materialize
from gapwright.llm.documents import restore_with_results, add_document_key
from gapwright.llm.groups import hash_range_bucket, with_running_aggregate

UNDETERMINED = "und"
_MAX_NGRAM_LENGTH = 3
_CALIBRATION_MODULUS = 5
_EXAMPLES_PER_FETCH = 200


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_examples`` caps the labelled texts used for training and
    calibration, and is split evenly across languages. IDF is computed from all labelled texts.
    """

    max_examples: int = 6000
    hash_bits: int = 16
    epochs: int = 3
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01


class _Features(NamedTuple):
    slots: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Fitted classifier. ``weights`` has one row per hash slot and one column per language."""

    languages: tuple[str, ...]
    hash_bits: int
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0
        slots, values = _tf_idf(_count_ngrams(text, self.hash_bits), self.idf)
        probabilities = _softmax(values @ self.weights[slots] / self.temperature)
        best_index = probabilities.argmax()
        return self.languages[best_index], float(probabilities[best_index])


def fit_language_model(
    labelled: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on ``text`` and ``lang`` only, skipping rows with no label or no letters.

    For each language, the distinct texts with the smallest hashes are sampled, so the model is
    independent of row order and duplicates cannot dominate the sample.
    """
    ship_package(labelled.sparkSession)
    is_usable = col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    labelled = labelled.select("text", "lang").filter(is_usable)
    idf = _compute_idf(labelled, config.hash_bits)
    sample = _vectorize_examples(_sample_examples(labelled, config), idf)
    languages = tuple(sorted({lang for _, lang, _ in sample}))
    training_set, calibration_set = [], []
    for rank, lang, features in sample:
        split = training_set if rank % _CALIBRATION_MODULUS else calibration_set
        split.append((features, languages.index(lang)))
    weights = fit_ftrl(training_set, len(languages), config)
    logits = np.array(
        [values @ weights[slots] for (slots, values), _ in calibration_set]
    )
    temperature = fit_temperature(logits, [label for _, label in calibration_set])
    return LanguageModel(languages, config.hash_bits, idf, weights, temperature)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, predicted from the full ``text`` only.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    had no training data. Ties go to the language that sorts first. Duplicate rows get the same
    prediction.
    """
    ship_package(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang string, score double")
    def predict_udf(texts: pa.Array) -> pa.Array:
        predictions = [broadcast_model.value.predict(text.as_py()) for text in texts]
        return pa.array(
            predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
        )

    scored = add_document_key(documents).withColumn("verdict", predict_udf("text"))
    return restore_with_results(
        scored, lang_pred=col("verdict.lang"), score=col("verdict.score")
    )


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _count_ngrams(text: str, hash_bits: int) -> _Features:
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    hashes = np.ones(len(code_points) + 1, np.uint32)
    hashes_by_order = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ code_points[offset:]) * np.uint32(0x9E3779B1)
        hashes_by_order.append(hashes)
    return _Features(
        *np.unique(
            np.concatenate(hashes_by_order) >> (32 - hash_bits), return_counts=True
        )
    )


def _tf_idf(counts: _Features, idf: np.ndarray) -> _Features:
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.slots]
    return _Features(counts.slots, values / np.sqrt(values @ values))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _compute_idf(labelled: DataFrame, hash_bits: int) -> np.ndarray:
    """Compute smoothed IDF over all rows. Each task emits one count per slot and its row count."""
    texts = labelled.select("text")
    counts = texts.mapInArrow(
        partial(_count_document_frequencies, hash_bits), "slot long, n long"
    )
    totals = counts.groupBy("slot").sum("n").toArrow()
    frequencies = np.zeros(2**hash_bits + 1)
    frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def _count_document_frequencies(
    hash_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    frequencies = np.zeros(2**hash_bits + 1, np.int64)
    for batch in batches:
        frequencies[-1] += len(batch)
        for text in batch["text"]:
            frequencies[_count_ngrams(text.as_py(), hash_bits).slots] += 1
    slots = np.flatnonzero(frequencies)
    yield pa.record_batch({"slot": slots, "n": frequencies[slots]})


def _sample_examples(labelled: DataFrame, config: TrainingConfig) -> Iterator[Row]:
    """Return n-gram counts for up to ``max_examples`` texts, sampled round-robin across languages.

    Rows are fetched in small partitions because Spark holds several copies of the data it collects.
    """
    hashed = labelled.withColumn("lot", xxhash64("text"))
    distinct_hashes = materialize(hashed.select("lang", "lot").distinct())
    block = hash_range_bucket("lot", labelled.sparkSession)
    ranked = with_running_aggregate(
        distinct_hashes,
        "number",
        F.sum,
        lit(1),
        keys=["lang"],
        order=["lot"],
        block=block,
    )
    candidates = ranked.filter(col("number") <= config.max_examples)
    sampled_keys = candidates.orderBy("number", "lang").limit(config.max_examples)

    @arrow_udf("binary")
    def count_ngrams_udf(texts: pa.Array) -> pa.Array:
        ngram_counts = (_count_ngrams(text.as_py(), config.hash_bits) for text in texts)
        return pa.array(
            [np.array(features, np.int32).tobytes() for features in ngram_counts],
            pa.binary(),
        )

    examples = hashed.join(broadcast(sampled_keys), ["lang", "lot"]).dropDuplicates(
        ["lang", "lot"]
    )
    example_counts = examples.select(
        "number", "lang", count_ngrams_udf("text").alias("counts")
    )
    num_partitions = max(1, math.ceil(config.max_examples / _EXAMPLES_PER_FETCH))
    return example_counts.repartition(
        num_partitions, "number", "lang"
    ).toLocalIterator()


def _vectorize_examples(
    sample: Iterable[Row], idf: np.ndarray
) -> list[tuple[int, str, _Features]]:
    """Return ``(rank, language, TF-IDF features)`` for each example, sorted by rank and language.

    All features share one large buffer, whose memory is returned to the OS after training. Memory
    allocated for thousands of small arrays would be retained by the process.
    """
    buffer, index_entries = bytearray(), []
    for rank, lang, counts in sample:
        slots, values = _tf_idf(
            _Features(*np.frombuffer(counts, np.int32).reshape(2, -1)), idf
        )
        index_entries.append((rank, lang, len(buffer), len(slots)))
        buffer += slots.tobytes() + values.tobytes()
    examples = []
    for rank, lang, offset, size in sorted(index_entries):
        slots, values = np.frombuffer(buffer, np.int32, 2 * size, offset).reshape(2, -1)
        examples.append((rank, lang, _Features(slots, values.view(np.float32))))
    return examples


def fit_ftrl(
    examples: Sequence[tuple[_Features, int]], num_classes: int, config: TrainingConfig
) -> np.ndarray:
    """Fit softmax weights with FTRL-Proximal. Each step updates only the example's active slots."""
    linear, grad_squares = np.zeros((2, 2**config.hash_bits, num_classes), np.float32)

    def compute_weights(linear: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        thresholded = linear - np.clip(linear, -config.l1, config.l1)
        return -thresholded / ((config.beta + grad_norms) / config.alpha + config.l2)

    rng = np.random.default_rng(0)
    for _ in range(config.epochs):
        for index in rng.permutation(len(examples)):
            (slots, values), label = examples[index]
            active_linear = linear[slots]
            active_squares = grad_squares[slots]
            grad_norms = np.sqrt(active_squares)
            weights = compute_weights(active_linear, grad_norms)
            errors = _softmax(values @ weights).astype(np.float32)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            active_squares += gradient * gradient
            sigma = (np.sqrt(active_squares) - grad_norms) / config.alpha
            linear[slots], grad_squares[slots] = (
                active_linear + gradient - sigma * weights,
                active_squares,
            )
    return compute_weights(linear, np.sqrt(grad_squares))


def fit_temperature(logits: np.ndarray, labels: Sequence[int]) -> float:
    """Return the temperature that minimizes cross-entropy, or 1 if there are no examples.

    Labels are smoothed as in Platt scaling. Otherwise, a calibration set with no misclassified
    examples would drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    num_examples, num_classes = logits.shape
    smoothing = 1 / (num_examples + 2)
    targets = np.where(
        np.eye(num_classes)[labels], 1 - smoothing, smoothing / max(num_classes - 1, 1)
    )

    def loss(temperature: float) -> float:
        scaled = logits.astype(np.float64) / temperature
        return -(
            targets * (scaled - np.logaddexp.reduce(scaled, axis=1, keepdims=True))
        ).sum()

    return float(min(np.geomspace(0.01, 100, 401), key=loss))
