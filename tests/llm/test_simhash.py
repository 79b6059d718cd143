import random

import numpy as np
import pytest
import xxhash

from gapwright.llm.queries import near_duplicate_groups
from gapwright.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    simhash_groups,
)
from tests.llm.corpora import (
    AWKWARD_TEXTS,
    create_documents_df,
    sort_rows_by_id,
    generate_random_words,
    add_conflicting_columns,
)


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def find_components_brute_force(nodes, radius):
    edges = (
        (a, b) for a in nodes for b in nodes if ((a ^ b) % 2**64).bit_count() <= radius
    )
    return find_connected_components(nodes, edges)


def cluster_documents_reference(rows):
    fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    ]
    components = find_components_brute_force(
        {fingerprint for _, fingerprint in fingerprints}, 4
    )
    component_ids = {
        components[fingerprint]: doc_id
        for doc_id, fingerprint in reversed(sort_rows_by_id(fingerprints))
    }
    return sort_rows_by_id(
        (doc_id, fingerprint, component_ids[components[fingerprint]])
        for doc_id, fingerprint in fingerprints
    )


@pytest.mark.parametrize(
    ("radius", "tiling"),
    [
        (4, {"tile_size": 16}),
        (4, {"shard_size": 8}),
        (2, {"shard_size": 1, "tile_size": 3}),
        (0, {}),
    ],
)
def test_tiling_and_sharding_preserve_connected_components(spark, radius, tiling):
    rng = random.Random(4)
    nodes = [0, -1, -(2**63), 2**63 - 1]
    nodes += [rng.randrange(-(2**63), 2**63) for _ in range(40)]
    for _ in range(600):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 7)))
        nodes.append(((rng.choice(nodes) ^ flip_mask) + 2**63) % 2**64 - 2**63)
    fingerprints_df = spark.createDataFrame(zip(nodes), "fingerprint long")
    edges = find_fingerprint_edges(fingerprints_df, radius, **tiling).collect()
    assert find_connected_components(nodes, edges) == find_components_brute_force(
        nodes, radius
    )


def test_edge_count_is_linear_for_dense_near_duplicate_cluster(spark):
    nodes = {1 << i | 1 << j for i in range(60) for j in range(i)}
    edges = find_fingerprint_edges(
        spark.createDataFrame(zip(nodes), "fingerprint long"), 4
    ).collect()
    assert len(set(find_connected_components(nodes, edges).values())) == 1
    assert len(edges) < 2 * len(nodes)


def make_edge_case_rows():
    rng = random.Random(5)
    long_text = generate_random_words(rng, 300_000)
    null_id_text = generate_random_words(rng, 50)
    duplicate_text = generate_random_words(rng, 50)
    rows = [
        *enumerate([*AWKWARD_TEXTS, long_text, f"{long_text.upper()} and more", "ONE"])
    ]
    rows += [(None, "one"), (None, null_id_text), (None, null_id_text)]
    return [*rows, (70, duplicate_text), (70, duplicate_text), (70, "z")]


def test_groups_match_reference_for_edge_case_rows(spark):
    result = simhash_groups(
        add_conflicting_columns(
            create_documents_df(spark, make_edge_case_rows()), "fingerprint"
        )
    ).collect()
    actual = sort_rows_by_id(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result
    )
    assert actual == cluster_documents_reference(make_edge_case_rows())


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_edge_case_rows()
    documents_df = add_conflicting_columns(
        create_documents_df(spark, rows), "fingerprint", "is_first", "text_hash"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    representatives = {
        (component_id, fingerprint)
        for doc_id, fingerprint, component_id in cluster_documents_reference(rows)
        if doc_id == component_id
    }
    expected = {
        row
        for row in rows
        if (row[0], compute_reference_fingerprint(row[1])) in representatives
    }
    assert deduplicated_df.columns == documents_df.columns
    assert sort_rows_by_id(
        deduplicated_df.select("doc_id", "text").collect()
    ) == sort_rows_by_id(expected)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample, sample_texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in cluster_documents_reference(
            sample_texts.items()
        )
    ]
    assert sort_rows_by_id(near_duplicate_groups(spark, sample).collect()) == expected
