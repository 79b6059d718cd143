"""Attach operator results to documents without depending on the rest of their schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64

# The hash distinguishes rows that share an ID. Rows that match on both are the same document.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def add_document_key(documents: DataFrame) -> DataFrame:
    """Select the document key and ``text``, and nest the rest of the input in the ``row`` struct."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
        col("text").alias("text"),
        struct("*").withField("text", lit("")).alias("row"),
    )


def restore_with_results(keyed_df: DataFrame, **results: Column) -> DataFrame:
    """Undo ``add_document_key`` and add ``results``, replacing input columns of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in keyed_df.schema["row"].dataType.names
    }
    results = {"text": col("text"), **results}
    columns |= {name: result.alias(name) for name, result in results.items()}
    return keyed_df.select(*columns.values())
