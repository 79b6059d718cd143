import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from gapwright.llm.packing import (
    AttentionCost,
    assemble_sequences,
    pack_balanced,
    pack_documents,
)
from gapwright.llm.queries import packed_pieces
from tests.llm.corpora import (
    AWKWARD_TEXTS,
    create_documents_df,
    sort_rows_by_id,
    generate_random_texts,
    add_conflicting_columns,
)

# Unlike rand(), this returns different values each time the same plan is executed.
NONDETERMINISTIC_RANDOM_SQL = "java_method('java.lang.Math', 'random')"


def pack_greedy_reference(token_counts, capacity, cost):
    sequence_ids = range(-(-sum(token_counts) // capacity))
    lengths = [0 for _ in sequence_ids]
    costs = [0.0 for _ in sequence_ids]
    for doc_index, remaining in sorted(
        enumerate(token_counts), key=lambda pair: -pair[1]
    ):
        while remaining:
            candidates = [
                seq_id
                for seq_id in sequence_ids
                if lengths[seq_id] + remaining <= capacity
            ]
            target_id = min(
                candidates or sequence_ids,
                key=(costs if candidates else lengths).__getitem__,
            )
            piece_length = min(remaining, capacity - lengths[target_id])
            yield doc_index, token_counts[
                doc_index
            ] - remaining, piece_length, target_id, lengths[target_id]
            lengths[target_id] += piece_length
            costs[target_id] += cost(piece_length)
            remaining -= piece_length


def get_sequence_lengths(pieces, capacity):
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.length > 0 and piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return lengths


@pytest.mark.parametrize("seed", range(5))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(seed):
    rng = random.Random(seed)
    cost = AttentionCost(1.0, 0.25)
    token_counts = [rng.randrange(1, 64) for _ in range(200)]
    assert pack_balanced(token_counts, 64, cost) == list(
        pack_greedy_reference(token_counts, 64, cost)
    )


def test_quadratic_term_balances_attention_cost():
    rng = random.Random(1)
    cost = AttentionCost(1.0, 0.01)
    token_counts = [min(int(rng.lognormvariate(4.5, 1)) + 1, 2047) for _ in range(3000)]

    def compute_cost_stddev(packing_cost):
        _, _, piece_lengths, sequence_ids, _ = np.array(
            pack_balanced(token_counts, 2048, packing_cost)
        ).T
        return np.bincount(sequence_ids, cost(piece_lengths)).std()

    assert compute_cost_stddev(cost) < compute_cost_stddev(AttentionCost(1.0, 0.0))


def test_packs_edge_case_rows_losslessly_regardless_of_partitioning(
    spark, byte_tokenizer
):
    texts = [*AWKWARD_TEXTS, " a" * 63, "long " * 9000, *generate_random_texts(200, 3)]
    rows = [*enumerate(texts), (None, "x")]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, rows), "pool", "ids", "size"
    )
    options = {"end_id": 1, "capacity": 64, "pool_bytes": 9000}
    packed_df = pack_documents(documents_df, byte_tokenizer, **options)
    pieces = packed_df.orderBy("start").collect()
    ids_by_doc = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(ids_by_doc[piece.doc_id])
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(text or "").ids, 1] for doc_id, text in rows
    }

    repacked_df = pack_documents(documents_df.repartition(3), byte_tokenizer, **options)
    assert sort_rows_by_id(repacked_df.collect()) == sort_rows_by_id(pieces)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 7, 64).collect()
    }
    assert {
        key: row.n_tokens for key, row in sequences.items()
    } == get_sequence_lengths(pieces, 64)
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    for row in sequences.values():
        padding = [] if row.n_tokens.bit_count() == 1 else [7] * (64 - row.n_tokens)
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == padding


def test_duplicate_rows_are_preserved_and_distributed_across_pools(
    spark, byte_tokenizer
):
    documents_df = create_documents_df(spark, [(5, "same")] * 3000)
    pieces = pack_documents(
        documents_df, byte_tokenizer, 1, capacity=16, pool_bytes=20_000
    ).collect()
    assert get_sequence_lengths(pieces, 16).total() == 6000
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 600


def test_duplicate_rows_are_distributed_deterministically_regardless_of_input_order(
    spark, byte_tokenizer
):
    rows = [(i % 7, "same " * (i % 7)) for i in range(3500)]
    random_order_df = (
        create_documents_df(spark, rows)
        .repartition(2)
        .sortWithinPartitions(expr(NONDETERMINISTIC_RANDOM_SQL))
    )
    packed_df = pack_documents(
        random_order_df, byte_tokenizer, 1, capacity=16, pool_bytes=20_000
    )
    pieces = packed_df.collect()
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert Counter(piece.doc_id for piece in first_pieces) == dict.fromkeys(
        range(7), 500
    )
    assert (
        max(Counter(piece.sequence_id >> 32 for piece in first_pieces).values()) < 400
    )
    assert sort_rows_by_id(packed_df.select("*").collect()) == sort_rows_by_id(pieces)


def test_empty_input(spark, byte_tokenizer):
    assert (
        pack_documents(create_documents_df(spark, []), byte_tokenizer, 1).collect()
        == []
    )


def test_query_packs_each_token_once_into_minimum_number_of_sequences(
    spark, sample, sample_texts, byte_tokenizer
):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    packed_counts = Counter()
    ids_by_doc = {
        i: np.array([*tokenizer.encode(text).ids, 1], "<u4")
        for i, text in sample_texts.items()
    }
    pieces = packed_pieces(spark, sample).orderBy("start").collect()
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert len(get_sequence_lengths(pieces, 2048)) == -(-packed_counts.total() // 2048)
