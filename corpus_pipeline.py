"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, struct, when

from gapwright.llm.cluster import materialize
from gapwright.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
)
from gapwright.llm.line_dedup import remove_repeated_lines
from gapwright.llm.packing import pack_documents
from gapwright.llm.queries import BYTE_TOKENIZER, END_ID, read_documents
from gapwright.llm.simhash import drop_near_duplicates
from gapwright.llm.substring_dedup import remove_repeated_passages
from gapwright.llm.tokenizing import resolve_tokenizer_path
from gapwright.sources.scratch import ScratchSpace

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below ``MIN_LANGUAGE_SCORE``.

    The model is trained on the documents' own language labels. If no document is labeled, scoring
    is skipped and only documents without letters are dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return _restore_input_columns(
        identify_languages(_nest_input_columns(docs), model).filter(is_known)
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line sequences and drop documents left empty."""
    return _restore_non_empty_docs(remove_repeated_lines(_nest_input_columns(docs)))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster, also removing exact duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document and drop documents left empty."""
    return _restore_non_empty_docs(remove_repeated_passages(_nest_input_columns(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 2048-token sequence."""
    chunks = pack_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER), END_ID)
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, last_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch)
        return materialize(last_stage(spark, docs, sf_dir))


def _nest_input_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so that operator output columns cannot overwrite them."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("given")
    )


def _restore_input_columns(df: DataFrame) -> DataFrame:
    return df.select(col("given").withField("text", col("text")).alias("doc")).select(
        "doc.*"
    )


def _restore_non_empty_docs(df: DataFrame) -> DataFrame:
    is_modified = col("n_removed") > 0
    original = col("given")
    if "n_chars" in df.schema["given"].dataType.names:
        n_chars = when(is_modified, length("text")).otherwise(original.n_chars)
        df = df.withColumn("given", original.withField("n_chars", n_chars))
    return _restore_input_columns(df.filter(~is_modified | col("text").rlike(r"\S")))
