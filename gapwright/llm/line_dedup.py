"""Deduplicate repeated runs of lines using a suffix array over line IDs.

The implementation uses only DataFrame functions and shuffles the text once, to apply the deletions.

1. A unique line cannot be part of a repeat. Unique lines split each document into sequences of
   repeated lines, and only those sequences are indexed, with one ID per distinct line.
2. Their suffixes are sorted by prefix doubling, and the longest common prefix (LCP) is computed
   for adjacent suffixes.
3. An interval of the suffix array whose LCPs all meet the threshold is one repeated run, with a
   length equal to the minimum LCP. Its first occurrence is kept and the others are duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    lead,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gapwright.llm.cluster import materialize
from gapwright.llm.documents import DOCUMENT_KEY, restore_with_results, add_document_key
from gapwright.llm.groups import (
    hash_range_bucket,
    join_group_summary,
    with_running_aggregate,
)
from gapwright.llm.suffix_array import (
    POSITION_KEY,
    compute_lcp,
    rank_bucket,
    sort_suffixes,
)
from gapwright.llm.words import WHITE_SPACE
from gapwright.sources.scratch import ScratchSpace

_LINE_COLUMNS = ["line_no", "bytes", "end"]


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = 2, long_line: int = 20
) -> DataFrame:
    """Remove runs of lines that also start earlier in the same text or under a smaller ID.

    A run qualifies if it has at least ``min_lines`` lines, or is a single line of at least
    ``long_line`` characters. A short line such as a closing bracket or greeting is therefore only
    removed as part of a larger duplicate block. Lines are split on line feeds, trimmed, and compared
    by 128-bit hash. Blank lines are preserved and do not interrupt a run. Duplicates are detected
    on the original input.

    Returns every row with ``text`` deduplicated, plus ``n_lines`` (input line count), ``n_removed``
    and ``removed_runs``: the maximal deleted runs, as zero-based ``first_line`` and ``last_line``.

    A null text has no lines and an empty text has one blank line; both are returned unchanged. Rows
    with the same ID and text are treated as one document and get the same result. Other rows that
    share an ID are ordered by text hash. Rows with a null ID are left unchanged and never cause
    removals from other rows. There is no limit on text or run length.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    keyed_df = add_document_key(documents)
    with ScratchSpace(documents.sparkSession) as scratch:
        lines = materialize(_hash_lines(keyed_df, long_line), scratch)
        symbols = materialize(_build_suffixes(_find_repeated_lines(lines)), scratch)
        suffixes = sort_suffixes(symbols, scratch)
        lcp_df = materialize(compute_lcp(suffixes, symbols, scratch), scratch)
        interval_members = materialize(
            _assign_lcp_intervals(suffixes, lcp_df, min_lines, symbols.count()), scratch
        )
        deletions = materialize(_find_deletion_ranges(interval_members, min_lines))
    return _apply_deletions(
        keyed_df.join(deletions.hint("merge"), DOCUMENT_KEY, "left")
    )


def _hash_lines(keyed_df: DataFrame, long_line: int) -> DataFrame:
    """Return one hashed row per non-blank line. ``position`` skips blank lines; ``line_no`` does not.

    ``bytes`` is the line's size including its line feed, and ``end`` is its end byte offset.
    """

    def build_line_struct(line: Column, trimmed: Column) -> Column:
        return struct(
            (octet_length(line) + 1).alias("bytes"),
            length(left(trimmed, lit(max(long_line, 1)))).alias("characters"),
            xxhash64(trimmed).alias("high"),
            xxhash64(lit("low"), trimmed).alias("low"),
        )

    trimmed_lines = transform("lines", lambda line: btrim(line, lit(WHITE_SPACE)))
    running_window = Window.partitionBy(DOCUMENT_KEY).orderBy("line_no")
    running_window = running_window.rowsBetween(Window.unboundedPreceding, 0)
    is_non_blank = col("characters") > 0
    return (
        keyed_df.filter(col("doc_id").isNotNull())
        .withColumn("lines", split("text", "\n"))
        .select(
            *DOCUMENT_KEY,
            zip_with("lines", trimmed_lines, build_line_struct).alias("lines"),
        )
        .dropDuplicates(DOCUMENT_KEY)
        .select(*DOCUMENT_KEY, posexplode("lines").alias("line_no", "line"))
        .select(*DOCUMENT_KEY, "line_no", "line.*")
        .withColumns(
            {
                "position": count_if(is_non_blank).over(running_window).cast("int"),
                "end": F.sum("bytes").over(running_window).cast("int"),
                "is_long": col("characters") >= long_line,
            }
        )
        .filter(is_non_blank)
        .drop("characters")
    )


def _find_repeated_lines(lines: DataFrame) -> DataFrame:
    """Return lines that occur more than once, using their ``rank`` in hash order as the line ID."""
    block = hash_range_bucket("high", lines.sparkSession)

    def rank_repeated_lines(line_counts: DataFrame) -> DataFrame:
        size = col("size")
        repeated = line_counts.filter(size > 1)
        cumulative = with_running_aggregate(
            repeated, "rank", F.sum, size, order=["high", "low"], block=block
        )
        return cumulative.withColumn("rank", col("rank") - size)

    size = count("*").alias("size")
    ranked_lines = join_group_summary(
        lines, ["high", "low"], POSITION_KEY, size, finish=rank_repeated_lines
    )
    return ranked_lines.drop("high", "low", "size")


def _build_suffixes(lines: DataFrame) -> DataFrame:
    """Group consecutive lines into sequences and add the suffix and sequence lengths to each line."""
    position = col("position")
    sequence_id = position - row_number().over(
        Window.partitionBy(DOCUMENT_KEY).orderBy(position)
    )
    sequence_window = Window.partitionBy(*DOCUMENT_KEY, "stretch")
    lengths = {
        "length": F.max(position).over(sequence_window) - position + 1,
        "sequence_length": count("*").over(sequence_window),
    }
    return lines.withColumn("stretch", sequence_id).withColumns(lengths).drop("stretch")


def _assign_lcp_intervals(
    suffixes: DataFrame, lcp_df: DataFrame, min_lines: int, num_suffixes: int
) -> DataFrame:
    """Assign each suffix to the ``interval`` of suffixes that share at least ``needs`` leading lines.

    A suffix that starts with a long line is also assigned to the interval for that single line.
    """
    thresholds = when(col("is_long"), lit(sorted({1, min_lines}))).otherwise(
        lit([min_lines])
    )

    def add_interval_ids(rank_groups: DataFrame) -> DataFrame:
        interval_start = when(col("lcp") < col("needs"), col("rank")).otherwise(0)
        with_lcp = rank_groups.join(lcp_df, "rank")
        block = rank_bucket("rank", num_suffixes)
        return with_running_aggregate(
            with_lcp,
            "interval",
            F.max,
            interval_start,
            keys=["needs"],
            order=["rank"],
            block=block,
        )

    exploded = suffixes.withColumn("needs", explode(thresholds))
    interval_members = join_group_summary(
        exploded, ["rank", "needs"], POSITION_KEY, finish=add_interval_ids
    )
    return interval_members.select(
        *POSITION_KEY, *_LINE_COLUMNS, "length", "needs", "lcp", "interval"
    )


def _find_deletion_ranges(interval_members: DataFrame, min_lines: int) -> DataFrame:
    """Return each document's duplicate lines as byte ranges and as runs of line numbers."""
    match_length = when(col("lcp") < col("needs"), col("length")).otherwise(col("lcp"))
    location = struct(*POSITION_KEY)
    position = col("position")
    line_no = col("line_no")
    aggregates = [
        F.min(location).alias("original"),
        F.min(match_length).alias("run_length"),
    ]
    is_duplicate = (location != col("original")) & (col("run_length") >= col("needs"))
    doc_window = Window.partitionBy(DOCUMENT_KEY).orderBy(position)
    deletion_length = when(col("run_length") >= min_lines, col("run_length")).otherwise(
        1
    )
    deletion_end = F.max(when(is_duplicate, position + deletion_length)).over(
        doc_window
    )
    boundaries = {
        "first_line": when(
            lag(position, 1, -2).over(doc_window) != position - 1, line_no
        ),
        "last_line": when(
            lead(position, 1, -2).over(doc_window) != position + 1, line_no
        ),
    }
    byte_range = struct((col("end") - col("bytes")).alias("start"), "end")
    runs = arrays_zip(
        *(sort_array(collect_list(name)).alias(name) for name in boundaries)
    )
    return (
        join_group_summary(
            interval_members, ["needs", "interval"], POSITION_KEY, *aggregates
        )
        .withColumn("reach", deletion_end)
        .filter(position < col("reach"))
        .select(*POSITION_KEY, *_LINE_COLUMNS)
        .distinct()
        .withColumns(boundaries)
        .groupBy(DOCUMENT_KEY)
        .agg(sort_array(collect_list(byte_range)).alias("deleted"), runs.alias("runs"))
    )


def _apply_deletions(df: DataFrame) -> DataFrame:
    """Concatenate the text between deleted ranges, which is much cheaper than splitting it again."""
    deleted = col("deleted")
    num_bytes = octet_length("text")
    retained_ranges = arrays_zip(
        array_prepend(deleted["end"], 0).alias("start"),
        array_append(deleted["start"], num_bytes + 1).alias("end"),
    )

    def concat_retained_ranges(text_bytes: Column) -> Column:
        def extract_text(span: Column) -> Column:
            return substring(
                text_bytes, span["start"] + 1, span["end"] - span["start"] - 1
            ).cast("string")

        non_empty_ranges = F.filter(
            retained_ranges, lambda span: span["start"] < span["end"]
        )
        return array_join(transform(non_empty_ranges, extract_text), "\n")

    # Bind the bytes to a lambda argument so they are copied once rather than once per range.
    deduplicated_text = transform(
        array(col("text").cast("binary")), concat_retained_ranges
    )[0]
    num_line_feeds = num_bytes - octet_length(replace("text", lit("\n")))
    return restore_with_results(
        df,
        text=when(deleted.isNull(), col("text")).otherwise(deduplicated_text),
        n_lines=coalesce(num_line_feeds + 1, lit(0)).cast("long"),
        n_removed=coalesce(array_size(deleted), lit(0)).cast("long"),
        removed_runs=coalesce("runs", array()),
    )
