"""Queries that run each operator with production settings on a full table in a data directory.

Reports contain hashes instead of texts and token ids, so runs are cheap to compare.
Tokenizer files are loaded from ``tokenizer_dir``, falling back to the directory in TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    trim,
)

from gapwright.llm.language_id import fit_language_model, identify_languages
from gapwright.llm.line_dedup import remove_repeated_lines
from gapwright.llm.neighbours import find_nearest_neighbours
from gapwright.llm.packing import pack_documents
from gapwright.llm.piece_sampling import sample_segmentations
from gapwright.llm.simhash import simhash_groups
from gapwright.llm.substring_dedup import remove_repeated_passages
from gapwright.llm.token_counts import count_tokens
from gapwright.llm.token_files import read_token_files, write_token_files
from gapwright.llm.tokenizing import resolve_tokenizer_path
from gapwright.sources.scratch import ScratchSpace

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1
TOKEN_LIMIT = 1024


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def to_hex(col: Column) -> Column:
    return lower(lpad(F.hex(col), 16, "0"))


def passage_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicates and a hash of the kept text."""
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return find_nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document, with a round-trip check."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    samples = sample_segmentations(read_documents(spark, data_dir), model_path)
    return samples.withColumn("n_pieces", array_size("ids").cast("long"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return pack_documents(
        read_documents(spark, data_dir), tokenizer_path, END_ID
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "sequence_cost",
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with duplicate runs of lines removed, along with the removed runs."""
    return remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 1024 tokens."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return count_tokens(read_documents(spark, data_dir), tokenizer_path).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return simhash_groups(read_documents(spark, data_dir)).select(
        "doc_id", to_hex(F.col("fingerprint")).alias("fingerprint"), "component_id"
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files in scratch space, read them back and return their index."""
    output_path = ScratchSpace(spark).new_path()
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_documents(spark, data_dir), output_path, tokenizer_path, END_ID
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with 25% of documents held out."""
    is_held_out = (crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    model = fit_language_model(documents.filter(~F.col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
