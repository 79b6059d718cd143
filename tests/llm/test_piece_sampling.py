import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from gapwright.llm import piece_lattice, piece_sampling
from gapwright.llm.piece_lattice import Lattice, PieceVocabulary
from gapwright.llm.piece_sampling import (
    decode_segmentations,
    sample_batch,
    sample_segmentations,
)
from gapwright.llm.queries import sampled_segmentations
from tests.llm.corpora import (
    AWKWARD_TEXTS,
    create_documents_df,
    sort_rows_by_id,
    generate_random_texts,
    add_conflicting_columns,
)

ALPHA = 0.15


@pytest.fixture(scope="module")
def vocabulary(piece_model):
    return PieceVocabulary(piece_model)


@pytest.fixture(scope="module")
def library(piece_model):
    return SentencePieceProcessor(model_file=piece_model)


@pytest.fixture(params=["together", "singly"])
def stepping(request, monkeypatch):
    """Run the test in vectorized mode, then with all but a word's last byte processed sequentially."""
    if request.param == "singly":
        monkeypatch.setattr(piece_lattice, "_SHARED_STEPS", 1)


def compute_segmentation_probabilities(text, processor, vocabulary):
    """Return the exact probability of each segmentation of ``text`` by enumerating them all."""

    def enumerate_segmentations(suffix):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if (piece_id := processor.piece_to_id(suffix[:end])) != processor.unk_id():
                yield from (
                    (piece_id, *tail) for tail in enumerate_segmentations(suffix[end:])
                )

    segmentations = list(enumerate_segmentations(processor.normalize(text)))
    weights = np.exp(
        [ALPHA * vocabulary.log_probabilities[list(ids)].sum() for ids in segmentations]
    )
    return dict(zip(segmentations, weights / weights.sum(), strict=True))


def draw(text, vocabulary, keys, samples):
    doc_ids = np.arange(keys)
    batch = pa.record_batch({"doc_id": doc_ids, "key": doc_ids, "text": [text] * keys})
    return pa.Table.from_batches(
        sample_batch(batch, vocabulary, samples, ALPHA)
    ).to_pylist()


def test_oversampling_returns_each_segmentation_once(vocabulary, library, stepping):
    exact_probs = compute_segmentation_probabilities("the  é in", library, vocabulary)
    rows = draw("the  é in", vocabulary, keys=1, samples=len(exact_probs) + 5)
    assert len(rows) == len(exact_probs) > 50
    actual_probs = {tuple(row["ids"]): math.exp(row["log_probability"]) for row in rows}
    assert actual_probs == pytest.approx(exact_probs)
    assert {row["log_inclusion"] for row in rows} == {0}


def test_splitting_long_word_preserves_all_segmentations(vocabulary, library):
    text = f"to{'1234567890' * 4}the,{'日本' * 8}iné"
    exact_probs = compute_segmentation_probabilities(text, library, vocabulary)
    rows = draw(text, vocabulary, keys=1, samples=len(exact_probs) + 5)
    assert len(rows) == len(exact_probs) > 30
    actual_probs = {tuple(row["ids"]): math.exp(row["log_probability"]) for row in rows}
    assert actual_probs == pytest.approx(exact_probs)


def test_lattice_depth_is_bounded_for_long_text_without_spaces(
    vocabulary, library, monkeypatch
):
    def build_depth_checked_lattice(words, *args):
        assert max(map(len, words.to_pylist())) < 100
        return Lattice(words, *args)

    monkeypatch.setattr(piece_sampling, "Lattice", build_depth_checked_lattice)
    text = "日本語のテキスト、句読点。\U00020000Words/run/together;" * 20_000
    rows = draw(text, vocabulary, keys=1, samples=3)
    assert len({tuple(row["ids"]) for row in rows}) == 3
    assert all(library.decode(row["ids"]) == text for row in rows)


@pytest.mark.parametrize("unit", ["a", "=", " ", "acgt"])
def test_vectorized_steps_are_bounded_for_word_without_split_points(
    unit, vocabulary, library, monkeypatch
):
    calls, original_sum_paths = [], Lattice._sum_paths
    monkeypatch.setattr(
        Lattice, "_sum_paths", lambda *args: calls.append(original_sum_paths(*args))
    )
    text = unit * 50_000
    rows = draw(text, vocabulary, keys=1, samples=3)
    assert len(calls) < 200
    assert len({tuple(row["ids"]) for row in rows}) == 3
    assert all(row["round_trip"] and library.decode(row["ids"]) == text for row in rows)


def test_distribution_matches_sampling_without_replacement(
    vocabulary, library, stepping
):
    exact_probs = compute_segmentation_probabilities("to a", library, vocabulary)
    num_keys = 20_000
    rows = draw("to a", vocabulary, num_keys, samples=3)
    second_draw_probs = {
        ids: sum(
            p * prob / (1 - p)
            for first_ids, p in exact_probs.items()
            if first_ids != ids
        )
        for ids, prob in exact_probs.items()
    }
    for rank, expected in ((1, exact_probs), (2, second_draw_probs)):
        counts = Counter(
            tuple(row["ids"]) for row in rows if row["sample_rank"] == rank
        )
        assert {ids: counts[ids] / num_keys for ids in exact_probs} == pytest.approx(
            expected, abs=0.012
        )

    estimated_probs = Counter()
    for row in rows:
        weight = math.exp(row["log_probability"] - row["log_inclusion"])
        estimated_probs[tuple(row["ids"])] += weight / num_keys
    assert estimated_probs == pytest.approx(exact_probs, abs=0.012)


def test_edge_case_rows_round_trip_and_are_independent_of_partitioning(
    spark, piece_model, library
):
    texts = [*AWKWARD_TEXTS, "many words, " * 200_000, *generate_random_texts(100, 17)]
    rows = [*enumerate(texts), (None, "no id"), (4, texts[4])]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, rows), "key", "ids"
    )
    samples_df = sample_segmentations(documents_df, piece_model)
    result = decode_segmentations(samples_df, piece_model).collect()
    for row in result:
        assert row.round_trip and row.log_probability <= 0 and row.log_inclusion <= 0
        assert row.text == library.decode(row.ids) == (dict(rows)[row.doc_id] or "")
    counts = Counter(row.doc_id for row in result)
    distinct_counts = Counter(
        doc_id for doc_id, _ in {(row.doc_id, tuple(row.ids)) for row in result}
    )
    assert (counts[0], counts[1], counts[None], counts - distinct_counts) == (
        1,
        1,
        3,
        {4: 3},
    )

    resampled_df = sample_segmentations(documents_df.repartition(3), piece_model)
    assert sort_rows_by_id(resampled_df.collect()) == sort_rows_by_id(
        row[:-1] for row in result
    )
    assert (
        not sample_segmentations(documents_df, piece_model, seed=1)
        .exceptAll(samples_df)
        .isEmpty()
    )


def test_decodes_ids_encoded_by_sentencepiece(spark, piece_model, library):
    rows = [
        (library.encode(" Grüße\n日本 ", add_bos=True, add_eos=True),),
        (None,),
        ([],),
    ]
    rows.append(([None, library.piece_to_id("<0xFF>")],))
    decoded_df = decode_segmentations(
        spark.createDataFrame(rows, "ids array<int>"), piece_model
    )
    assert [row.text for row in decoded_df.collect()] == [
        " Grüße\n日本 ",
        None,
        "",
        "�",
    ]


def test_handles_empty_input(spark, piece_model):
    assert (
        sample_segmentations(create_documents_df(spark, []), piece_model).collect()
        == []
    )


def test_query_samples_every_document(spark, sample, sample_texts, library):
    rows = sampled_segmentations(spark, sample).toArrow().to_pylist()
    assert len({(row["doc_id"], tuple(row["ids"])) for row in rows}) == 3 * len(
        sample_texts
    )
    assert all(
        library.decode(row["ids"]) == sample_texts[row["doc_id"]] for row in rows
    )
