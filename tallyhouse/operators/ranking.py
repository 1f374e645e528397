"""Global ranks and running totals without moving the whole table to a single partition.

The rows are range-partitioned into *slices* of equal size, and a window function ranks each slice
locally. A frequent value can span many slices, so each slice is split into up to three *pieces*: the
rows with its first value, those with its last, and those in between, whose values occur in no other
slice. One aggregate row per piece then provides the offsets that convert local results to global ones.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.scratch import materialize

_PIECE_KEY = ["_slice", "_piece"]


def _slice_window(value_col: str, *tie_breakers: str) -> WindowSpec:
    return Window.partitionBy("_slice").orderBy(F.desc(value_col), *tie_breakers)


def _rank_within_slices(
    df: DataFrame, value_col: str, tie_breaker: str, window_exprs: Mapping[str, Column]
) -> DataFrame:
    """Materialize the rows with their piece id and the ``window_exprs`` evaluated per slice.

    Range boundaries are sampled, so materializing is required for later steps to see the same slices.
    """
    # An explicit partition count stops AQE from coalescing slices that are small only when compressed.
    num_slices = get_shuffle_partitions(df.sparkSession)
    # The source partition id lets exact duplicates spread across slices.
    with_origin = df.withColumn("_origin", F.spark_partition_id())
    partitioned = with_origin.repartitionByRange(
        num_slices, F.desc(value_col), tie_breaker, "_origin"
    )
    # By default the window would hash-partition by slice id, assigning several slices to some tasks.
    sliced = partitioned.select(
        *df.columns, F.spark_partition_id().alias("_slice")
    ).repartitionById(num_slices, "_slice")
    full_window = _slice_window(value_col).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first, is_last = (
        F.col(value_col).eqNullSafe(agg_fn(value_col).over(full_window))
        for agg_fn in (F.first, F.last)
    )
    piece_id = F.when(is_first, 0).when(is_last, 2).otherwise(1)
    return materialize(
        sliced.withColumns({**window_exprs, "_piece": piece_id}), "ranking"
    )


def _sum_above(measure: Column, *group_cols: str) -> Column:
    """Sum ``measure`` over the group's pieces whose values are all greater than the current piece's.

    This window holds at most three rows per shuffle partition, regardless of table size.
    """
    window = Window.partitionBy(*group_cols).orderBy(F.desc("_greatest"))
    return F.sum(measure).over(window) - F.sum(measure).over(window.rangeBetween(0, 0))


def _apply_offsets(
    ranked: DataFrame, piece_stats: DataFrame, offsets: Mapping[str, Column]
) -> DataFrame:
    """Add each offset, an expression over ``piece_stats``, to the column of the same name in ``ranked``."""
    piece_offsets = piece_stats.select(
        *_PIECE_KEY,
        *(offset.alias(f"_{name}_offset") for name, offset in offsets.items()),
    )
    # There are at most three pieces per shuffle partition, so this broadcast does not grow with the data.
    joined = ranked.join(F.broadcast(piece_offsets), _PIECE_KEY)
    return joined.withColumns(
        {name: F.col(name) + F.col(f"_{name}_offset") for name in offsets}
    )


def _add_group_rank(
    ranked: DataFrame, piece_stats: DataFrame, within: str
) -> DataFrame:
    """Convert the per-slice ``group_rank`` to the rank within the group across all slices."""
    # Wrap the group key in a struct to make the join null-safe.
    with_group = ranked.withColumn("_group", F.struct(within))
    group_stats = with_group.groupBy(*_PIECE_KEY, "_group").agg(
        F.count("*").alias("rows"), F.min("group_rank").alias("first_rank")
    )
    offset = _sum_above(F.col("rows"), "_group") + 1 - F.col("first_rank")
    offsets = group_stats.join(
        F.broadcast(piece_stats.select(*_PIECE_KEY, "_greatest")), _PIECE_KEY
    ).select(*_PIECE_KEY, "_group", offset.alias("_group_offset"))
    joined = with_group.join(
        materialize(offsets, "ranking-groups"), [*_PIECE_KEY, "_group"]
    )
    return joined.withColumn("group_rank", F.col("group_rank") + F.col("_group_offset"))


def rank_descending(
    df: DataFrame, value_col: str, tie_breaker: str, within: str | None = None
) -> DataFrame:
    """Add ``row_number``, ``rank`` and ``dense_rank`` by descending ``value_col``, nulls last.

    ``tie_breaker`` sorts ascending and affects only ``row_number``. If ``within`` is given, also add
    ``group_rank``, the rank partitioned by that column.
    """
    rank_exprs = {
        "row_number": F.row_number().over(_slice_window(value_col, tie_breaker)),
        "rank": F.rank().over(_slice_window(value_col)),
        "dense_rank": F.dense_rank().over(_slice_window(value_col)),
    }
    if within:
        rank_exprs["group_rank"] = F.rank().over(
            Window.partitionBy("_slice", within).orderBy(F.desc(value_col))
        )
    ranked = _rank_within_slices(df, value_col, tie_breaker, rank_exprs)

    piece_stats = ranked.groupBy(*_PIECE_KEY).agg(
        F.max(value_col).alias("_greatest"),
        F.count("*").alias("rows"),
        F.min("rank").alias("first_rank"),
        F.min("dense_rank").alias("first_dense"),
        F.max("dense_rank").alias("last_dense"),
    )
    preceding_rows = F.sum("rows").over(Window.orderBy(*_PIECE_KEY)) - F.col("rows")
    dense_rank_span = F.col("last_dense") - F.col("first_dense")
    dense_rank = F.dense_rank().over(Window.orderBy(F.desc("_greatest"))) + _sum_above(
        dense_rank_span
    )
    offsets = {
        "row_number": preceding_rows + 1 - F.col("first_rank"),
        "rank": _sum_above(F.col("rows")) + 1 - F.col("first_rank"),
        "dense_rank": dense_rank - F.col("first_dense"),
    }
    if within:
        ranked = _add_group_rank(ranked, piece_stats, within)
    return _apply_offsets(ranked, piece_stats, offsets).select(*df.columns, *rank_exprs)


def accumulate_descending(df: DataFrame, value_col: str, tie_breaker: str) -> DataFrame:
    """Add ``rank``, ``running_total`` and ``grand_total`` by descending ``value_col``, which must be non-null.

    The running total covers all rows with a greater or equal value, so ties share it.
    ``tie_breaker`` is only used to spread a frequent value across several tasks.
    """
    window_exprs = {
        "rank": F.rank().over(_slice_window(value_col)),
        "running_total": F.sum(value_col).over(_slice_window(value_col)),
        "grand_total": F.lit(0),
    }
    ranked = _rank_within_slices(df, value_col, tie_breaker, window_exprs)
    piece_stats = ranked.groupBy(*_PIECE_KEY).agg(
        F.max(value_col).alias("_greatest"),
        F.count("*").alias("rows"),
        F.sum(value_col).alias("total"),
        F.min("rank").alias("first_rank"),
        F.max_by("running_total", "rank").alias("last_running_total"),
    )
    cumulative_total = F.sum("total").over(Window.orderBy(F.desc("_greatest")))
    offsets = {
        "rank": _sum_above(F.col("rows")) + 1 - F.col("first_rank"),
        "running_total": cumulative_total - F.col("last_running_total"),
        "grand_total": F.sum("total").over(Window.partitionBy()),
    }
    return _apply_offsets(ranked, piece_stats, offsets).select(
        *df.columns, *window_exprs
    )
