"""Bitmask encoding for sets of sessions per ticker.

A row ``(ticker, block, <layer>...)`` covers 60 consecutive sessions. Each layer is a bitmask column
in which bit ``i`` is set if session ``block * 60 + i`` belongs to that layer's set. Comparing sets,
such as expected and priced sessions, then takes one aggregation and bitwise operators instead of a
join of daily rows. Partial aggregation before the shuffle handles duplicates and skewed tickers.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    get,
    getbit,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    shiftleft,
    try_element_at,
    unix_date,
    when,
    xxhash64,
)

from gapwright.functions.constants import collection_literal
from gapwright.operators import skew
from gapwright.operators.calendar import Calendar
from gapwright.operators.frames import union_all
from gapwright.operators.spans import merge_spans

# Must be less than 63 so that arithmetic on a mask cannot overflow a bigint.
BLOCK_SIZE = 60
BLOCK_KEY = ["ticker", "block"]
_EPOCH = dt.date(1970, 1, 1)
# Number of masks per row of the hash table built by prefilter_by_mask.
_LANES = 8


def block_index(session_no: Column) -> Column:
    return floor(session_no / BLOCK_SIZE).cast("int")


def mask_between(first_no: Column, last_no: Column) -> Column:
    """Return the mask of sessions ``first_no`` to ``last_no`` in the row's block, or 0 if none."""
    return subtract_mask(_mask_below(last_no + 1), _mask_below(first_no))


def subtract_mask(mask: Column, other: Column) -> Column:
    return mask.bitwiseAND(bitwise_not(other))


def contains_session(mask: Column | str, session_no: Column) -> Column:
    """Check whether ``mask`` contains a session, which must belong to the row's block."""
    return getbit(mask, pmod(session_no, lit(BLOCK_SIZE))) == 1


def size(mask: Column | str) -> Column:
    return bit_count(mask).cast("bigint")


def first_session(mask: Column) -> Column:
    """Return the lowest session number in a non-empty mask."""
    return _block_start() + bit_count(subtract_mask(mask - 1, mask))


def last_session(mask: Column) -> Column:
    """Return the highest session number in a non-empty mask."""
    return _block_start() + length(F.bin(mask)) - 1


def encode_sessions(df: DataFrame, session_no: Column) -> DataFrame:
    """Add the ``block`` and single-bit ``mask`` of each row's session; drop rows with no session."""
    bit_index = pmod(col("session_no"), lit(BLOCK_SIZE))
    return (
        df.withColumn("session_no", session_no)
        .filter(col("session_no").isNotNull())
        .withColumns(
            {"block": block_index(col("session_no")), "mask": _power_of_two(bit_index)}
        )
    )


def encode_spans(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per ``block`` it overlaps, with its ``mask`` in that block."""
    first_no = col("first_no")
    last_no = col("last_no")
    blocks = explode(sequence(block_index(first_no), block_index(last_no)))
    return spans.withColumn("block", blocks).withColumn(
        "mask", mask_between(first_no, last_no)
    )


def assign_layers(
    encoded_df: DataFrame, *names: str, **conditions: Column
) -> DataFrame:
    """Copy each row's mask to the layers in ``names`` and to each layer whose condition is true."""
    mask = col("mask")
    return encoded_df.select(
        *BLOCK_KEY,
        *(mask.alias(name) for name in names),
        *(when(condition, mask).alias(name) for name, condition in conditions.items()),
    )


def merge_layers(*layer_dfs: DataFrame) -> DataFrame:
    """Aggregate each layer by ticker and block with bitwise OR, defaulting to 0."""
    combined_df = union_all(layer_dfs)
    layer_names = (name for name in combined_df.columns if name not in BLOCK_KEY)
    return combined_df.groupBy(BLOCK_KEY).agg(
        *(coalesce(bit_or(name), lit(0)).alias(name) for name in layer_names)
    )


def prefilter_by_mask(df: DataFrame, blocks: DataFrame, mask: Column) -> DataFrame:
    """Drop most rows whose session is not in ``mask``, without shuffling ``df``.

    The masks in ``blocks``, which should be materialized or cheap to compute, are ORed into a hash
    table small enough to broadcast. As with a Bloom filter, there are no false negatives, but hash
    collisions cause false positives, so the caller must follow up with an exact join.
    """
    num_slots = min(blocks.count() // 2 + 1, skew.MAX_BROADCAST_ROWS)
    if not num_slots:
        return df
    bucket = pmod(xxhash64("ticker", col("block").cast("int")), lit(num_slots * _LANES))
    slot = floor(bucket / _LANES)
    lane = (bucket % _LANES).cast("int")
    lane_masks = array(*(bit_or(when(lane == i, mask)) for i in range(_LANES)))
    hash_table = blocks.groupBy(slot.alias("slot")).agg(lane_masks.alias("lanes"))
    join_condition = (slot == col("slot")) & contains_session(
        get("lanes", lane), col("session_no")
    )
    return df.join(broadcast(hash_table), join_condition).drop("slot", "lanes")


def decode_sessions(blocks: DataFrame, mask: Column) -> DataFrame:
    """Explode ``mask`` into one row per session, with its ``session_no``."""
    candidates = explode(sequence(first_session(mask), last_session(mask)))
    return (
        blocks.filter(mask != 0)
        .withColumn("session_no", candidates)
        .filter(contains_session(mask, col("session_no")))
    )


def decode_spans(blocks: DataFrame, mask: Column, *aggregates: Column) -> DataFrame:
    """Decode ``mask`` into maximal spans per ticker, with ``aggregates`` over per-block segments."""
    first_no = col("session_no")
    shifted_mask = call_function("shiftright", mask, first_no - _block_start())
    trailing_ones = bit_count(subtract_mask(shifted_mask, shifted_mask + 1))
    segment_starts = decode_sessions(blocks, subtract_mask(mask, shiftleft(mask, 1)))
    segments = segment_starts.withColumns(
        {"first_no": first_no, "last_no": first_no + trailing_ones - 1}
    )
    return merge_spans(segments, *aggregates)


def encode_days(df: DataFrame) -> DataFrame:
    """Apply ``encode_sessions`` to calendar days since the Unix epoch, including non-trading days."""
    return encode_sessions(df, unix_date("date"))


def open_days(calendar: Calendar) -> Column:
    """Return the mask of trading days in the row's block, for masks indexed by calendar day."""
    masks_by_block = defaultdict(int)
    for day in calendar.dates:
        block, bit_index = divmod((day - _EPOCH).days, BLOCK_SIZE)
        masks_by_block[block] |= 1 << bit_index
    lookup = collection_literal(masks_by_block, "map<string, bigint>").cast(
        "map<int, bigint>"
    )
    return coalesce(try_element_at(lookup, "block"), lit(0))


def _block_start() -> Column:
    return col("block") * BLOCK_SIZE


def _mask_below(session_no: Column) -> Column:
    num_bits = least(greatest(session_no - _block_start(), lit(0)), lit(BLOCK_SIZE))
    return _power_of_two(num_bits) - 1


def _power_of_two(exponent: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), exponent)
