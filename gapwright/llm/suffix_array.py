"""Generalized suffix array and longest common prefix (LCP) construction using only DataFrames.

A suffix's ``rank`` is the number of suffixes that sort before it, so equal suffixes share a rank
and form an equivalence class. These ranks remain valid while other classes are still being refined,
so a sequence can be excluded from later iterations once its full length has been compared.

Each suffix is a row with the document key, its ``position`` in the document, its own ``length`` and
its ``sequence_length``. A document may contain multiple sequences.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from gapwright.llm.cluster import materialize
from gapwright.llm.documents import DOCUMENT_KEY
from gapwright.llm.groups import join_group_summary, with_running_aggregate
from gapwright.operators.frames import union_all
from gapwright.sources.scratch import ScratchSpace

POSITION_KEY = [*DOCUMENT_KEY, "position"]


def rank_bucket(rank_column: str, num_suffixes: int) -> Column:
    """Bucket ranks so that bucket count and bucket width are both about ``sqrt(num_suffixes)``."""
    return floor(col(rank_column) / (isqrt(num_suffixes) + 1))


def sort_suffixes(symbols: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Refine ``rank`` from the first symbol to the whole suffix by prefix doubling.

    ``symbols`` should be materialized. Adds ``split_at``: the longest compared prefix length at
    which the class still shared a rank with the preceding class, or 0 if it never did.
    """
    num_suffixes, max_length = symbols.agg(count("*"), F.max("sequence_length")).first()
    finished, prefix_length = [], 1
    suffixes = _with_next_rank(symbols.withColumn("split_at", lit(0)), prefix_length)
    while prefix_length < (max_length or 0):
        is_active = col("sequence_length") >= prefix_length
        finished.append(suffixes.filter(~is_active))
        refined = _split_classes(
            suffixes.filter(is_active), prefix_length, num_suffixes
        )
        prefix_length *= 2
        suffixes = materialize(_with_next_rank(refined, prefix_length), scratch)
    return union_all([*finished, suffixes]).drop("next_rank")


def _with_next_rank(suffixes: DataFrame, prefix_length: int) -> DataFrame:
    """Add ``next_rank``: the rank ``prefix_length`` symbols ahead, or -1 past the sequence end."""
    lead_rank = lead("rank", prefix_length).over(
        Window.partitionBy(DOCUMENT_KEY).orderBy("position")
    )
    return suffixes.withColumn(
        "next_rank", when(col("length") > prefix_length, lead_rank).otherwise(-1)
    )


def _split_classes(
    suffixes: DataFrame, prefix_length: int, num_suffixes: int
) -> DataFrame:
    """Run one doubling step: split each class by ``next_rank``, sorting only distinct rank pairs."""

    def count_smaller(rank_pairs: DataFrame) -> DataFrame:
        bucket = rank_bucket("next_rank", num_suffixes)
        size = col("size")
        with_counts = with_running_aggregate(
            rank_pairs,
            "smaller",
            F.sum,
            size,
            keys=["rank"],
            order=["next_rank"],
            block=bucket,
        )
        return with_counts.withColumn("smaller", col("smaller") - size).drop("size")

    size = count("*").alias("size")
    num_smaller = col("smaller")
    with_counts = join_group_summary(
        suffixes, ["rank", "next_rank"], POSITION_KEY, size, finish=count_smaller
    )
    split_at = when(num_smaller > 0, prefix_length).otherwise(col("split_at"))
    refined = with_counts.withColumns(
        {"rank": col("rank") + num_smaller, "split_at": split_at}
    )
    return refined.drop("smaller")


def compute_lcp(
    suffixes: DataFrame, symbols: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each class's ``rank`` and ``lcp``, its common prefix length with the preceding class.

    ``split_at`` bounds the LCP within a factor of two, and the exact value is found by comparing
    symbols. If two adjacent suffixes remain adjacent after dropping their first symbol, both matches
    end at the same position, so a chain of such pairs needs only one comparison. This keeps the work
    near linear (Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009).
    """
    classes = suffixes.groupBy("rank").agg(
        count("*").alias("size"),
        F.min(struct(*POSITION_KEY, "length", "split_at")).alias("first"),
    )
    classes = materialize(classes, scratch)
    predecessors = classes.select((col("rank") + col("size")).alias("rank"), "first")
    representatives = classes.select("rank", "first.*")
    needs_comparison = col("split_at") > 1
    pairs = representatives.filter(needs_comparison).join(
        predecessors.withColumnRenamed("first", "other"), "rank"
    )
    chained_pairs = materialize(_with_chain(pairs), scratch)
    match_ends = _find_match_ends(
        chained_pairs.filter(col("chain") == col("position")), symbols
    )
    with_match_end = chained_pairs.join(match_ends, [*DOCUMENT_KEY, "chain"])
    return with_match_end.select(
        "rank", (col("end") - col("position")).alias("lcp")
    ).unionByName(
        representatives.filter(~needs_comparison).select(
            "rank", col("split_at").alias("lcp")
        )
    )


def _with_chain(pairs: DataFrame) -> DataFrame:
    """Add ``chain``: the start position of each run of pairs where both suffixes advance by one."""
    doc_window = Window.partitionBy(DOCUMENT_KEY).orderBy("position")
    position = col("position")
    other_doc_key = [col("other")[key] for key in DOCUMENT_KEY]
    diagonal = struct(*other_doc_key, col("other.position") - position)
    is_adjacent = lag(position).over(doc_window) == position - 1
    continues_chain = is_adjacent & (lag(diagonal).over(doc_window) == diagonal)
    return pairs.withColumn(
        "chain", when(continues_chain, None).otherwise(position)
    ).withColumn("chain", F.max("chain").over(doc_window))


def _find_match_ends(chain_heads: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the position where the common prefix of each chain's first pair ends."""
    max_lcp = least(2 * col("split_at") - 1, "length", "other.length")
    offset = col("offset")
    offsets = explode(sequence(col("split_at") - 1, max_lcp - 1))
    probes = chain_heads.withColumn("most", max_lcp).withColumn("offset", offsets)
    lookup_keys = array(
        struct(*DOCUMENT_KEY, (col("position") + offset).alias("position")),
        struct(
            *(col("other")[key].alias(key) for key in DOCUMENT_KEY),
            (col("other.position") + offset).alias("position"),
        ),
    )
    probe = struct(*DOCUMENT_KEY, "chain", "offset", "most").alias("probe")
    match_length = when(col("differ"), col("probe.offset")).otherwise(col("probe.most"))
    return (
        probes.select(probe, inline(lookup_keys))
        .join(symbols.select(*POSITION_KEY, "rank").hint("merge"), POSITION_KEY)
        .groupBy("probe")
        .agg((F.min("rank") != F.max("rank")).alias("differ"))
        .groupBy([f"probe.{key}" for key in (*DOCUMENT_KEY, "chain")])
        .agg(F.min(col("probe.chain") + match_length).alias("end"))
    )
