import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gapwright.llm.queries import document_token_counts
from gapwright.llm.token_counts import (
    Merger,
    TokenCounter,
    compose_prefixes,
    count_tokens,
)
from gapwright.llm.tokenizing import read_definition
from tests.llm.corpora import (
    AWKWARD_TEXTS,
    create_documents_df,
    sort_rows_by_id,
    generate_random_texts,
    add_conflicting_columns,
)


def count_tokens_reference(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch([text or "" for text in texts])
    return [len(encoding) for encoding in encodings]


def test_prefix_scan_matches_sequential_composition():
    maps = np.array([np.random.default_rng(seed).permutation(6) for seed in range(37)])
    expected = accumulate(maps, lambda acc, mapping: mapping[acc])
    assert (compose_prefixes(maps) == list(expected)).all()


def test_transducer_counts_match_reference_tokenizer(byte_tokenizer):
    rng = random.Random(6)
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    concatenated_tokens = [
        tokenizer.decode(rng.sample(range(50_000), 4)).replace(" ", "")
        for _ in range(3000)
    ]
    code_points = [*range(0x3100), *rng.sample(range(0xE000, 0x32000), 3000)]
    unicode_texts = [f"a{c}1{c}!{c} {c}{c}  {c}" for c in map(chr, code_points)]
    counter = TokenCounter(read_definition(byte_tokenizer))
    for texts in (
        generate_random_texts(8000, 7),
        concatenated_tokens,
        unicode_texts,
        [None],
        ["", ""],
    ):
        counts = counter.count(pa.array(texts, pa.string()))
        assert counts.tolist() == count_tokens_reference(byte_tokenizer, texts)


def test_state_cache_eviction_does_not_change_counts(byte_tokenizer):
    merger = Merger(Tokenizer.from_file(byte_tokenizer), max_transitions=5)
    pieces = [
        " internationalization",
        "aaaaaaaaaaa",
        " naïveté",
        " internationalization",
    ]
    counts = [merger.count(piece.encode()) for piece in pieces]
    assert counts == count_tokens_reference(byte_tokenizer, pieces)


def test_handles_edge_case_rows_and_empty_input(spark, byte_tokenizer):
    texts = [*AWKWARD_TEXTS, "many words, " * 250_000, "same", "same"]
    rows = [(i % 3 or None, text) for i, text in enumerate(texts)]
    counts_df = count_tokens(
        add_conflicting_columns(create_documents_df(spark, rows), "n_tokens"),
        byte_tokenizer,
    )
    assert [row.n_tokens for row in counts_df.collect()] == count_tokens_reference(
        byte_tokenizer, texts
    )
    assert count_tokens(create_documents_df(spark, []), byte_tokenizer).collect() == []


def test_rejects_non_byte_level_tokenizer(spark, word_tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(create_documents_df(spark, []), word_tokenizer)


def test_query_matches_reference_tokenizer(spark, sample, sample_texts, byte_tokenizer):
    counts = count_tokens_reference(byte_tokenizer, sample_texts.values())
    assert sort_rows_by_id(document_token_counts(spark, sample).collect()) == [
        (doc_id, len(text.encode()), count, count > 1024)
        for (doc_id, text), count in zip(sample_texts.items(), counts, strict=True)
    ]
