"""Interval overlap detection that avoids comparing all pairs within a group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_join
from tallyhouse.storage.scratch import materialize

# Number of consecutive intervals per block. Candidate pairs are generated by joining on the block.
_BLOCK_SIZE = 32


def _filter_overlapping(
    intervals: DataFrame, group_col: str, slot_length: int
) -> DataFrame:
    """Return the intervals that overlap another, with one row per time ``slot``.

    Partitioning by slot keeps the sorted sweep parallel even if one group holds most of the intervals.
    """
    start, end = F.col("start"), F.col("end")
    slots = F.sequence(F.floor(start / slot_length), F.floor((end - 1) / slot_length))
    window = Window.partitionBy(group_col, "slot").orderBy("start", "id")
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.filter(end > start)
        .select(
            group_col,
            "id",
            "start",
            "end",
            F.posexplode(slots).alias("slots_passed", "slot"),
        )
        .withColumns(
            {
                "is_overlapped": max_previous_end > start,
                "overlaps_next": F.lead(start).over(window) < end,
            }
        )
        .filter(F.col("is_overlapped") | F.col("overlaps_next"))
    )


def _assign_blocks(intervals: DataFrame, group_col: str) -> DataFrame:
    """Number the start events in each slot and assign each interval its first and last block."""
    # On ties, end events sort before start events.
    events = intervals.select(
        "*", F.posexplode(F.array("end", "start")).alias("is_start", "moment")
    )
    window = Window.partitionBy(group_col, "slot").orderBy("moment", "is_start", "id")
    start_count = F.count_if(
        (F.col("is_start") == 1) & (F.col("slots_passed") == 0)
    ).over(window)
    return (
        events.withColumn("block", F.floor(start_count / _BLOCK_SIZE))
        .groupBy(group_col, "slot", "id", "start", "end", "slots_passed")
        .agg(F.min("block").alias("block"), F.max("block").alias("last_block"))
    )


def find_overlapping_pairs(
    intervals: DataFrame, group_col: str, slot_length: int
) -> DataFrame:
    """Return ``(group_col, first_id, second_id, overlap)`` for each pair in a group with a positive overlap.

    Intervals have a unique ``id`` and integer bounds ``[start, end)``. In any overlapping pair, one
    interval starts while the other is active. Within each slot, an interval is therefore joined only to
    the blocks of intervals that start during it, which finds every pair exactly once with few extra candidates.
    ``slot_length`` does not affect the result; a few times the typical interval length performs best.
    """
    join_keys = [group_col, "slot", "block"]
    with_blocks = materialize(
        _assign_blocks(
            _filter_overlapping(intervals, group_col, slot_length), group_col
        ),
        "intervals",
    )
    active = with_blocks.withColumn(
        "block", F.explode(F.sequence("block", "last_block"))
    )
    starting = with_blocks.filter(F.col("slots_passed") == 0).select(
        *join_keys,
        *(F.col(name).alias(f"later_{name}") for name in ["id", "start", "end"]),
    )

    start = F.col("start")
    later_start = F.col("later_start")
    starts_after = (later_start > start) | (
        (later_start == start) & (F.col("later_id") > F.col("id"))
    )
    candidates = skew_join(
        active, starting, join_keys, left_keys=active, right_keys=starting
    )
    return candidates.filter(starts_after & (later_start < F.col("end"))).select(
        group_col,
        F.least("id", "later_id").alias("first_id"),
        F.greatest("id", "later_id").alias("second_id"),
        (F.least("end", "later_end") - later_start).alias("overlap"),
    )
