import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import substring
from tokenizers import Tokenizer

from gapwright.llm.queries import token_file_index
from gapwright.llm.range_coder import CorruptBlockError, decode_block, encode_block
from gapwright.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    AWKWARD_TEXTS,
    create_documents_df,
    sort_rows_by_id,
    generate_random_texts,
    add_conflicting_columns,
)

RNG = np.random.default_rng(8)


def generate_expected_rows(rows, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    start = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        yield doc_id, start, len(ids), np.array(ids, "<u4").tobytes()
        start += len(ids)


def compute_bits_per_id(ids, vocab_size):
    block = encode_block(ids, vocab_size)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / max(len(ids), 1)


@pytest.mark.parametrize("count", [0, 1, 2, 511, 1025, 70_001])
@pytest.mark.parametrize("vocabulary", [1, 3, 49_408, 1 << 20])
def test_blocks_round_trip(count, vocabulary):
    compute_bits_per_id(RNG.integers(0, vocabulary, count), vocabulary)
    compute_bits_per_id(np.full(count, vocabulary - 1), vocabulary)
    compute_bits_per_id(np.minimum(RNG.zipf(1.3, count), vocabulary) - 1, vocabulary)


def test_each_context_order_improves_compression():
    assert compute_bits_per_id(RNG.integers(0, 16, 200_000) * 1000, 50_000) < 4.7
    assert compute_bits_per_id(np.tile(RNG.permutation(1000), 200), 50_000) < 0.7
    # Needs an order-2 context: one preceding ID doesn't predict the next, but two determine it.
    order2_ids = [0, 1]
    for _ in range(200_000):
        order2_ids.append((order2_ids[-1] + 3 * order2_ids[-2]) % 31)
    assert compute_bits_per_id(np.array(order2_ids), 50_000) < 0.7


def test_detects_block_corruption():
    block = encode_block(RNG.integers(0, 100, 200), 100)
    # Simulate corruption with bit flips and truncation.
    bit_flipped_blocks = [
        block[:i] + bytes([byte ^ 1]) + block[i + 1 :] for i, byte in enumerate(block)
    ]
    for corrupt_block in (*bit_flipped_blocks, block[:-1], b""):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


def test_edge_case_rows_round_trip_in_order(spark, word_tokenizer, tmp_path):
    texts = [*AWKWARD_TEXTS, "many words, " * 200_000, *generate_random_texts(100, 9)]
    rows = [(None, "no id"), (-7, "twice"), (-7, "twice"), *enumerate(texts)]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, rows[::-1]), "shard", "block", "n_tokens"
    )
    write_token_files(
        documents_df, f"{tmp_path}/ids", word_tokenizer, end_id=1, block_bytes=500
    )
    result = read_token_files(spark, f"{tmp_path}/ids").orderBy("start").collect()
    assert result == list(generate_expected_rows(rows, word_tokenizer))

    # Simulate corruption by truncating the stored blocks.
    corrupt_df = spark.read.parquet(f"{tmp_path}/ids").withColumn(
        "block", substring("block", 1, 30)
    )
    corrupt_df.write.parquet(f"{tmp_path}/damaged")
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, f"{tmp_path}/damaged").collect()


def test_handles_empty_input(spark, word_tokenizer, tmp_path):
    write_token_files(
        create_documents_df(spark, []), f"{tmp_path}/ids", word_tokenizer, end_id=1
    )
    assert read_token_files(spark, f"{tmp_path}/ids").collect() == []


def test_query_matches_reference_tokenizer(spark, sample, sample_texts, word_tokenizer):
    expected = generate_expected_rows(sample_texts.items(), word_tokenizer)
    actual = sort_rows_by_id(token_file_index(spark, sample).collect())
    assert actual == [
        (*index_fields, zlib.crc32(ids)) for *index_fields, ids in expected
    ]
