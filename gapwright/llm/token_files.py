"""Write and read a tokenized corpus as range-coded blocks.

A token directory holds Parquet files sorted by ascending ``doc_id``, with one row per block: the
encoded ``block`` (see ``range_coder``), the ``doc_ids`` and ``lengths`` of its documents, its
``shard`` number and its token offset within that shard. Parquet is only the container format: it
lets Spark commit the files atomically on any store, split them across tasks and read the index
columns without loading the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from gapwright.llm.arrays import build_binary_array, lengths_to_offsets, split_batches
from gapwright.llm.cluster import ship_package
from gapwright.llm.range_coder import CorruptBlockError, decode_block, encode_block
from gapwright.llm.tokenizing import cached_encoder, read_definition

_BLOCKS_SCHEMA = """
    shard_offset long, n_tokens long, doc_ids array<long>, lengths array<long>, block binary"""
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
# Blocks are large and already compressed, so each row group holds only a few of them.
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_bytes: int = 8 << 20,
) -> None:
    """Tokenize documents, append ``end_id`` to each and write them to the new directory ``path``.

    A block holds whole documents with up to ``block_bytes`` of text, or one oversized document.

    A null or empty text encodes to just ``end_id``. No rows are dropped: null ids sort first, and
    duplicate ids are ordered by a hash of their text. Empty input reads back as an empty DataFrame.
    """
    ship_package(documents.sparkSession)
    definition_bc = documents.sparkSession.sparkContext.broadcast(
        read_definition(tokenizer_path)
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_offset = 0
        for batch in split_batches(batches, block_bytes):
            ids, offsets = cached_encoder(definition_bc.value).encode(
                batch["text"], end_id
            )
            list_offsets = [0, len(batch)]
            yield pa.record_batch(
                {
                    "shard_offset": [shard_offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(list_offsets, batch["doc_id"]),
                    "lengths": pa.ListArray.from_arrays(list_offsets, np.diff(offsets)),
                    "block": [encode_block(ids, int(ids.max()) + 1)],
                }
            )
            shard_offset += len(ids)

    texts = documents.select(col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = texts.orderBy("doc_id", xxhash64("text")).mapInArrow(
        encode_shard, _BLOCKS_SCHEMA
    )
    blocks.withColumn("shard", spark_partition_id()).write.options(
        **_FILE_OPTIONS
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian 32-bit
    integers. A corrupt block fails the read.
    """
    ship_package(spark)
    reader = spark.read.schema(f"{_BLOCKS_SCHEMA}, shard int")
    blocks = reader.parquet(path)
    shard_sizes = dict(sorted(blocks.groupBy("shard").sum("n_tokens").collect()))
    starts = lengths_to_offsets(np.array([*shard_sizes.values()], np.int64))[
        :-1
    ].tolist()
    shard_starts_bc = spark.sparkContext.broadcast(
        dict(zip(shard_sizes, starts, strict=True))
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            ids = decode_block(row["block"].as_py())
            lengths = row["lengths"].values.to_numpy()
            offsets = lengths_to_offsets(lengths)
            if offsets[-1] != len(ids):
                raise CorruptBlockError(
                    "A token block does not match its list of documents"
                )
            block_start = (
                shard_starts_bc.value[row["shard"].as_py()]
                + row["shard_offset"].as_py()
            )
            yield pa.record_batch(
                {
                    "doc_id": row["doc_ids"].values,
                    "start": block_start + offsets[:-1],
                    "n_tokens": lengths,
                    "ids": build_binary_array(ids, offsets).cast(pa.binary()),
                }
            )

    return blocks.mapInArrow(decode_batches, _DOCUMENTS_SCHEMA)
