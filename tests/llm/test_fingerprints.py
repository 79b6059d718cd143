import random

import pytest
import xxhash
from pyspark.sql.functions import col

from gapwright.llm import fingerprints
from gapwright.llm.fingerprints import merge_sketches, sketch_documents
from tests.llm.corpora import (
    AWKWARD_TEXTS,
    create_documents_df,
    generate_random_words,
    add_conflicting_columns,
)


def shingles(text):
    words = (text or "").encode().split()
    return {
        b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    }


def compute_reference_sketch(text):
    hashes = (
        int.from_bytes(xxhash.xxh64_digest(shingle), signed=True)
        for shingle in shingles(text)
    )
    return sorted(hashes)[:128]


def compute_sketch_similarities(spark, pairs):
    rows = [
        (compute_reference_sketch(left), compute_reference_sketch(right))
        for left, right in pairs
    ]
    sketches_df = spark.createDataFrame(rows, "one array<long>, other array<long>")
    sketch_funcs = (
        fingerprints.resemblance,
        fingerprints.containment,
        fingerprints.merge,
    )
    return sketches_df.select(
        [func(col("one"), col("other")) for func in sketch_funcs]
    ).collect()


def test_sketches_and_shingle_counts_for_edge_cases(spark):
    rng = random.Random(10)
    texts = [
        *AWKWARD_TEXTS,
        "a b " * 500,
        "a b " * 500,
        generate_random_words(rng, 100),
        generate_random_words(rng, 300_000),
    ]
    rows = [(i % 3 or None, text) for i, text in enumerate(texts)]
    result = sketch_documents(
        add_conflicting_columns(create_documents_df(spark, rows), "sketch")
    ).collect()
    assert [row.sketch for row in result] == [
        compute_reference_sketch(text) for text in texts
    ]
    *small_docs, large_doc = result
    assert [row.n_shingles for row in small_docs] == [
        len(shingles(row.text)) for row in small_docs
    ]
    assert large_doc.n_shingles == pytest.approx(300_000, rel=0.25)
    assert sketch_documents(create_documents_df(spark, [])).collect() == []


def test_similarity_is_exact_for_small_sets(spark):
    pairs = [
        ("a b c d e f", "b c d e f g h"),
        ("", None),
        ("", "a"),
        ("a", ""),
        ("a", "a"),
    ]
    similarities = [row[:2] for row in compute_sketch_similarities(spark, pairs)]
    assert similarities == [(1 / 4, 1 / 2), (1, 1), (0, 1), (0, 0), (1, 1)]


def test_similarity_estimates_are_within_tolerance(spark):
    rng = random.Random(11)
    shared_texts = [
        generate_random_words(rng, num_words) for num_words in range(100, 3000, 100)
    ]
    pairs = [
        (
            f"{text} {generate_random_words(rng, 400)}",
            f"{generate_random_words(rng, 900)} {text}",
        )
        for text in shared_texts
    ]
    errors = []
    for (resemblance, containment, _), pair in zip(
        compute_sketch_similarities(spark, pairs), pairs, strict=True
    ):
        left, right = map(shingles, pair)
        errors.append(resemblance - len(left & right) / len(left | right))
        errors.append(containment - len(left & right) / len(left))
    assert max(map(abs, errors)) < 0.16
    assert abs(sum(errors)) / len(errors) < 0.02


def test_merged_chunk_sketches_match_full_document_sketch(spark):
    words = generate_random_words(random.Random(12), 2000).split()
    chunks = [" ".join(words[start : start + 1004]) for start in (0, 1000)]
    expected_sketch = compute_reference_sketch(" ".join(words))
    rows = [(1, chunks[0]), (1, chunks[1]), (1, chunks[1]), (1, None), (None, "")]
    merged_df = merge_sketches(
        sketch_documents(create_documents_df(spark, rows)), ["doc_id"]
    )
    assert dict(merged_df.collect()) == {1: expected_sketch, None: []}
    assert compute_sketch_similarities(spark, [chunks])[0][2] == expected_sketch
