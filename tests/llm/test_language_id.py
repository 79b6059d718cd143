import random
import tracemalloc
import zlib

import numpy as np
import pytest

from gapwright.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    fit_temperature,
    identify_languages,
)
from gapwright.llm.queries import document_languages, read_documents
from tests.llm.corpora import (
    AWKWARD_TEXTS,
    create_documents_df,
    add_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages used only for testing.
SYLLABLES = {
    "ka": ["ka", "ki", "to", "mu"],
    "lo": ["lo", "la", "si", "mu"],
    "ру": ["ру", "да", "не"],
}


def generate_sentence(rng, lang, num_words=20):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(18)
    langs = ["ka"] * 900 + ["lo"] * 90 + ["ру"] * 6
    rows = [
        (doc_id, generate_sentence(rng, lang), lang)
        for doc_id, lang in enumerate(langs)
    ]
    rows += [rows[0]] * 500 + [(None, None, "xx"), (1, "123", "xx"), (2, "kaki", None)]
    return add_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "lot", "number", "block"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, TrainingConfig(max_examples=120))


def test_learns_rare_languages_with_sparse_weights(model, labelled):
    rng = random.Random(19)
    assert model.languages == ("ka", "lo", "ру")
    for lang in SYLLABLES:
        assert {
            model.predict(generate_sentence(rng, lang).upper())[0] for _ in range(20)
        } == {lang}
    high_l1_model = fit_language_model(
        labelled, TrainingConfig(max_examples=120, l1=0.3)
    )
    assert 0 < np.count_nonzero(high_l1_model.weights) < np.count_nonzero(model.weights)


def test_model_is_independent_of_partitioning(model, labelled):
    refitted_model = fit_language_model(
        labelled.repartition(3), TrainingConfig(max_examples=120)
    )
    assert np.array_equal(refitted_model.weights, model.weights)


def test_fit_keeps_single_copy_of_examples_in_memory(spark):
    # Synthetic texts of random letters, each with about 5000 distinct n-grams.
    rng = random.Random(22)
    letters = [chr(0x4E00 + offset) for offset in range(2000)]
    rows = [
        (n, "".join(rng.choices(letters, k=2000)), "ab"[n % 2]) for n in range(1000)
    ]
    documents_df = spark.createDataFrame(rows, SCHEMA)
    tracemalloc.start()
    try:
        fit_language_model(documents_df, TrainingConfig(max_examples=1000, epochs=1))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.4 * len(rows) * 5000 * 8


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(20)
    logits = rng.normal(size=(5000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_handles_edge_case_rows(spark, model):
    mixed_language_text = "lolasi " * 2000 + generate_sentence(
        random.Random(21), "ka", 400_000
    )
    rows = [
        (None, text) for text in [*AWKWARD_TEXTS, "12 ²! ½", "a", mixed_language_text]
    ]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, rows), "verdict", "score", "lang"
    )
    result = identify_languages(documents_df, model).collect()
    for row in result:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in SYLLABLES
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
        assert 0 <= row.score <= 1 and row.verdict == "own"
    assert result[-1].lang_pred == "ka"


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], ("und", 0)), ([(1, "kaki", "ka")], ("ka", 1))]
)
def test_empty_or_single_row_training_set(spark, rows, verdict):
    model = fit_language_model(spark.createDataFrame(rows, SCHEMA))
    assert model.predict("lola") == verdict
    assert identify_languages(create_documents_df(spark, []), model).collect() == []


def test_held_out_accuracy_and_calibration(spark, sample):
    true_labels = dict(read_documents(spark, sample).select("doc_id", "lang").collect())
    rows = document_languages(spark, sample).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in true_labels
    }
    held_out = [row for row in rows if row.held_out and row.lang_pred != "und"]
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out])
    assert accuracy >= 0.97
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.03)
