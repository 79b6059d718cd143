import numpy as np
import pytest

from gapwright.llm.neighbours import (
    MultiIndex,
    SearchConfig,
    fit_rotation,
    find_nearest_neighbours,
)
from gapwright.llm.queries import embedding_neighbours
from tests.llm.corpora import add_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(neighbours, vectors, query_ids):
    """Validate each query's scores and ranking, and return recall@5 against exact search."""
    ids = list(vectors)
    matrix = np.array(list(vectors.values()))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        cosines = dict(zip(ids, matrix @ matrix[ids.index(query_id)], strict=True))
        del cosines[query_id]
        query_rows = sorted(row for row in neighbours if row.query_id == query_id)
        assert [row.rank for row in query_rows] == [1, 2, 3, 4, 5]
        expected_scores = sorted(
            (cosines[row.vec_id] for row in query_rows), reverse=True
        )
        assert [row.score for row in query_rows] == pytest.approx(
            expected_scores, abs=1e-14
        )
        hits += len(
            {row.vec_id for row in query_rows}
            & set(sorted(cosines, key=cosines.get)[-5:])
        )
    return hits / (5 * len(query_ids))


def test_probe_retrieves_all_codes_within_hamming_radius():
    rng = np.random.default_rng(13)
    bit_flips = rng.random((3000, 64)) < rng.random((3000, 1))
    query_code = np.uint64(0xF00DFACE12345678)
    codes = np.packbits(bit_flips, axis=1).view(np.uint64)[:, 0] ^ query_code
    index, retrieved = MultiIndex(codes), set()
    for radius in range(65):
        retrieved.update(index.probe(query_code, radius))
        assert retrieved >= set(np.flatnonzero(bit_flips.sum(axis=1) <= radius))
        assert radius > 8 or len(retrieved) < 1000


def test_fitted_rotation_is_orthogonal_and_reduces_quantization_error():
    sample = np.random.default_rng(14).normal(size=(500, 64))
    initial_rotation = fit_rotation(sample, rounds=0)
    fitted_rotation = fit_rotation(sample)
    assert np.allclose(fitted_rotation.T @ fitted_rotation, np.eye(64))
    assert (
        np.abs(sample @ fitted_rotation).sum()
        > 1.03 * np.abs(sample @ initial_rotation).sum()
    )


@pytest.mark.parametrize("dimension", [8, 200])
def test_recall_on_clusters_across_shards_and_blocks(spark, dimension):
    rng = np.random.default_rng(15)
    points = rng.choice(rng.normal(size=(20, dimension)), 1500) + 1
    vectors = dict(enumerate((points + 0.5 * rng.normal(size=points.shape)).tolist()))
    vectors_df = spark.createDataFrame(list(vectors.items()), SCHEMA)
    config = SearchConfig(fit_rows=300, shard_rows=600, block_queries=40)
    neighbours = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), search=config
    ).collect()
    assert validate_and_compute_recall(neighbours, vectors, range(0, 1500, 20)) >= 0.95


def test_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (4, [1e300, 0.0]),
        (2, [3.0, 0.0]),
        (2, [0.0, 1.0]),
    ]
    rows += [(3, [-1e-300, 0.0]), (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = add_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "shard", "score", "rank"
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 2, 1.0),
        (0, 2, 4, 1.0),
        (0, 3, 3, -1.0),
    ]
    within_radius_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0"), search=SearchConfig(radius=3)
    )
    assert sorted(row.vec_id for row in within_radius_df.collect()) == [2, 4]


def test_identical_vectors_break_ties_by_smallest_id(spark):
    vector = np.random.default_rng(16).normal(size=61).tolist()
    vectors_df = spark.createDataFrame(
        [(vec_id, vector) for vec_id in range(900)], SCHEMA
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 2"), search=SearchConfig(shard_rows=200)
    )
    assert [row.vec_id for row in sorted(neighbours_df.collect())] == [0, 1, 3, 4, 5]


def test_empty_input(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert find_nearest_neighbours(empty_df, empty_df).collect() == []


def test_embedding_neighbours_query_recall(spark, large_sample):
    embeddings_df = spark.read.parquet(f"{large_sample}/embeddings.parquet")
    vectors = dict(embeddings_df.select("vec_id", "embedding").collect())
    neighbours = embedding_neighbours(spark, large_sample).collect()
    assert (
        validate_and_compute_recall(
            neighbours, vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
        )
        >= 0.95
    )
