import hashlib
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gapwright.llm import substring_dedup
from gapwright.llm.queries import passage_removal_report
from gapwright.llm.queries_sql import PASSAGE_REMOVAL_REPORT
from gapwright.llm.substring_dedup import difference_cover, remove_repeated_passages
from tests.llm.corpora import (
    AWKWARD_TEXTS,
    create_documents_df,
    sort_rows_by_id,
    generate_random_words,
    add_conflicting_columns,
)


def split_words(text):
    return (text or "").encode().split()


def deduplicate_substrings_reference(rows, window):
    def get_ngrams(text):
        words = split_words(text)
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    first_doc_id_by_ngram = {}
    for doc_id, text in sort_rows_by_id(row for row in rows if row[0] is not None):
        for ngram in get_ngrams(text):
            first_doc_id_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        ngrams = get_ngrams(text) if doc_id is not None else []
        duplicate_starts = [
            i for i, ngram in enumerate(ngrams) if first_doc_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        retained_words = [
            word
            for i, word in enumerate(split_words(text))
            if i not in removed_positions
        ]
        yield doc_id, len(split_words(text)), len(removed_positions), retained_words


@pytest.mark.parametrize("period", [*range(1, 30), 64, 101])
def test_difference_cover_generates_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * period**0.5 + 2


@pytest.mark.parametrize(("window", "period"), [(13, 7), (5, 5)])
def test_detects_repeated_passages_at_every_offset_and_in_edge_case_rows(
    spark, window, period
):
    rng, texts = random.Random(1), list(AWKWARD_TEXTS)
    for first_offset in range(period):
        for second_offset in range(period):
            for length in (window - 1, window):
                passage = generate_random_words(rng, length)
                texts.append(f"{generate_random_words(rng, first_offset)} {passage}")
                texts.append(
                    f"{generate_random_words(rng, second_offset)}\n{passage}\t{generate_random_words(rng, first_offset)}"
                )
    long_text = generate_random_words(rng, 300_000)
    texts += [generate_random_words(rng, 60, vocabulary=2) for _ in range(30)] + [
        long_text,
        f"x {long_text}",
    ]
    duplicate_text = generate_random_words(rng, 30)
    rows = [
        *enumerate(texts, -3),
        (None, duplicate_text),
        (900, duplicate_text),
        (900, duplicate_text),
        (901, duplicate_text),
    ]
    rows += [
        (901, duplicate_text),
        (901, generate_random_words(rng, 40)),
        (901, None),
        (None, duplicate_text),
    ]

    documents_df = add_conflicting_columns(
        create_documents_df(spark, rows), "positions", "cut", "text_hash", "N_WORDS"
    )
    result = remove_repeated_passages(documents_df, window, period).collect()

    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result
    ]
    assert sort_rows_by_id(actual) == sort_rows_by_id(
        deduplicate_substrings_reference(rows, window)
    )
    assert {(row.positions, row.cut, row.text_hash, row["a.b"]) for row in result} == {
        ("own",) * 4
    }


def test_preserves_whitespace_in_retained_text(spark):
    rows = [
        (1, "a b c a b c"),
        (2, " x\n\na  b\tc y\nz "),
        (3, "é\na b c\n"),
        (4, "a b c"),
    ]
    result_df = remove_repeated_passages(
        create_documents_df(spark, [*rows, (5, None)]), window=3, period=3
    )
    assert sort_rows_by_id(
        result_df.select("doc_id", "text", "removed_spans").collect()
    ) == [
        (1, "a b c a b c", []),
        (2, " x\n\ny\nz ", [(1, 4)]),
        (3, "é", [(1, 4)]),
        (4, "", [(0, 3)]),
        (5, None, []),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_report_matches_brute_force(spark, sample, sample_texts):
    expected = [
        (*fields, hashlib.sha256(b" ".join(retained_words)).hexdigest())
        for *fields, retained_words in deduplicate_substrings_reference(
            sample_texts.items(), 13
        )
    ]
    assert sort_rows_by_id(passage_removal_report(spark, sample).collect()) == expected


def test_report_matches_reference_sql(spark, sample_texts, tmp_path):
    padded_texts = [
        f"{text} {generate_random_words(random.Random(2), 20)} {text}"
        for text in AWKWARD_TEXTS
    ]
    texts = [*sample_texts.values(), *AWKWARD_TEXTS, *padded_texts]
    path = f"{tmp_path}/documents.parquet"
    create_documents_df(spark, list(enumerate(texts))).write.parquet(path)
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(path))
        expected = conn.sql(PASSAGE_REMOVAL_REPORT).fetchall()
    assert sort_rows_by_id(
        passage_removal_report(spark, str(tmp_path)).collect()
    ) == sort_rows_by_id(expected)


@pytest.mark.parametrize(
    "step", [substring_dedup._hash_anchors, substring_dedup._extend_anchors]
)
def test_duplicate_rows_do_not_increase_shuffle_size(step):
    sampling = substring_dedup._AnchorSampling(13, 7, difference_cover(7))
    row = {
        "doc_id": 1,
        "text_hash": 2,
        "text": generate_random_words(random.Random(0), 40),
        "positions": [0, 7],
    }
    single_output, duplicated_output = (
        list(step(sampling, [pa.RecordBatch.from_pylist([row] * n)])) for n in (1, 500)
    )
    assert duplicated_output == single_output and len(single_output[0]) > 0
