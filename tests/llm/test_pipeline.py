import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from gapwright.sources.scratch import materialize
from tests.llm.corpora import generate_random_words, add_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_applies_and_preserves_clean_documents(spark, byte_tokenizer):
    rng = random.Random(22)
    long_text = generate_random_words(rng, 3000)
    footer = generate_random_words(rng, 8)
    passage = generate_random_words(rng, 60)
    clean_texts = {
        1: long_text,
        2: f"{generate_random_words(rng, 30)}\n{footer}",
        3: f"{passage} end",
        None: "No id.",
    }
    texts = {
        **clean_texts,
        4: None,
        5: "12 34 !!",
        6: clean_texts[2],
        7: f"own words\n{footer}",
        8: f"{long_text} again",
        9: f"{(unique_prefix := generate_random_words(rng, 200))} {passage}",
    }
    rows = [
        (doc_id, text, "en", None, text and len(text)) for doc_id, text in texts.items()
    ]
    documents_df = add_conflicting_columns(
        spark.createDataFrame([*rows, rows[2]], SCHEMA), "score", "n_removed"
    )
    input_dtypes = documents_df.dtypes
    dropped_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, documents_df = documents_df, materialize(
            stage(spark, documents_df, "")
        )
        assert documents_df.dtypes == input_dtypes
        dropped_df = previous_df.select("doc_id").exceptAll(
            documents_df.select("doc_id")
        )
        dropped_ids_by_stage.append(sorted(row.doc_id for row in dropped_df.collect()))
    assert dropped_ids_by_stage == [[4, 5], [6], [3, 8], []]

    expected_texts = {**clean_texts, 7: "own words", 9: unique_prefix}
    assert {
        row.doc_id: (row.text, row.n_chars, row.score) for row in documents_df.collect()
    } == {doc_id: (text, len(text), "own") for doc_id, text in expected_texts.items()}
    token_ids_by_doc = dict.fromkeys(expected_texts, b"")
    for segment in (
        corpus_pipeline.pack_sequences(spark, documents_df, "")
        .orderBy("start")
        .collect()
    ):
        token_ids_by_doc[segment.doc_id] += segment.ids
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    assert {
        doc_id: tokenizer.decode(np.frombuffer(ids, "<u4")[:-1])
        for doc_id, ids in token_ids_by_doc.items()
    } == expected_texts


def test_handles_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
