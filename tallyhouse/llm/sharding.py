"""Best-fit-decreasing bin packing of indivisible document groups into shards.

Best-fit-decreasing is sequential, but groups of equal size are interchangeable. It therefore runs on the
histogram of group sizes, which has fewer than sqrt(2 * total size) rows, and assigns *runs* (contiguous
rank ranges) of the sorted groups to shards. Spark sorts the groups and joins them to those runs. The result
is identical to assigning the groups one at a time.
"""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.balanced_tree import BalancedTree
from tallyhouse.llm.offsets import with_offset
from tallyhouse.operators.joins import lookup
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.scratch import materialize

# (size, group count) pairs in descending order of size.
Histogram = Sequence[tuple[int, int]]

# Ranks are bucketed into blocks of this size, turning the range join between groups and runs into an equi-join.
_BLOCK_SIZE = 128


class Run(NamedTuple):
    """Assigns the groups ranked ``first`` to ``last`` (inclusive, by descending size) to ``shard``."""

    first: int
    last: int
    shard: int


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[Run]:
    """Assign each group to the fullest shard that can hold it, opening a new shard if none can."""
    open_shards = BalancedTree()
    runs = []
    next_rank = 0
    num_shards = 0
    for size, num_groups in histogram:
        while num_groups:
            free_space, shard = open_shards.pop_ceiling((size,)) or (
                capacity,
                num_shards,
            )
            num_shards = max(num_shards, shard + 1)
            # The best-fit shard remains the best fit for as long as it can hold another group of this size.
            run_length = (
                min(num_groups, max(1, free_space // size)) if size else num_groups
            )
            runs.append(Run(next_rank, next_rank + run_length - 1, shard))
            open_shards.add((free_space - run_length * size, shard))
            next_rank = next_rank + run_length
            num_groups = num_groups - run_length
    return runs


def find_shard_capacity(histogram: Histogram, shards: int) -> int:
    """Find a capacity that packs the groups into at most ``shards`` shards, where ``capacity - 1`` does not."""

    def is_feasible(capacity: int) -> bool:
        return all(
            run.shard < shards for run in best_fit_decreasing(histogram, capacity)
        )

    # Groups larger than the average shard get their own shard; the remainder is split across the other shards.
    remaining_size = sum(size * num_groups for size, num_groups in histogram)
    remaining_shards = shards
    for size, num_groups in histogram:
        if size * remaining_shards <= remaining_size:
            break
        remaining_size = remaining_size - size * num_groups
        remaining_shards = remaining_shards - num_groups
    lower_bound = max(0, (remaining_size - 1) // remaining_shards)
    step = 1
    while not is_feasible(lower_bound + step):
        lower_bound, step = lower_bound + step, 2 * step
    while step > 1:
        step //= 2
        if not is_feasible(lower_bound + step):
            lower_bound += step
    return lower_bound + 1


def _assign_group_shards(groups: DataFrame, runs: list[Run]) -> DataFrame:
    spark = groups.sparkSession
    runs_table = pa.table(
        {
            name: pa.array([getattr(run, name) for run in runs], pa.int64())
            for name in Run._fields
        }
    )
    blocks = F.sequence(
        F.expr(f"first div {_BLOCK_SIZE}"), F.expr(f"last div {_BLOCK_SIZE}")
    )
    runs_by_block = spark.createDataFrame(runs_table).withColumn(
        "block", F.explode(blocks)
    )
    ranked = with_offset(groups, "rank", [F.desc("size"), "group"]).withColumn(
        "block", F.expr(f"rank div {_BLOCK_SIZE}")
    )
    assigned = ranked.join(runs_by_block, "block").filter(
        F.col("rank").between(F.col("first"), F.col("last"))
    )
    return materialize(
        assigned.select("group", F.col("shard").cast("int")), "group-shards"
    )


def pack_shards(
    df: DataFrame,
    size: Column,
    group_key: Column,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    keep: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Assign each row to a shard, returning the ``keep`` columns plus ``size``, ``shard`` and ``slot``.

    Shards and slots are numbered consecutively from 0. Rows with the same ``group_key``, including null,
    share a shard. Pass either ``capacity``, to use as few shards as best-fit-decreasing allows, or
    ``shards``, to find the tightest capacity for that shard count and so balance the sizes. A group that
    exceeds the capacity gets its own shard. With fewer groups than ``shards``, the last shards are empty.

    Null and negative sizes count as 0. The result is deterministic: groups of equal size are ordered by
    their hash, and slots by a hash of the ``keep`` values. Duplicate rows each get a slot. Other columns
    are ignored, and empty input produces empty output.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    # A hash collision is harmless: it only puts both groups in the same shard.
    columns = F.xxhash64(group_key).alias("group"), F.greatest(
        size.cast("long"), F.lit(0)
    ).alias("size")
    members = materialize(
        df.select(F.struct(*keep).alias("kept"), *columns), "shard-members"
    )
    groups = materialize(
        members.groupBy("group").agg(F.sum("size").alias("size")), "shard-groups"
    )

    size_counts = groups.groupBy("size").count().toArrow()
    histogram = sorted(
        zip(size_counts["size"].to_pylist(), size_counts["count"].to_pylist()),
        reverse=True,
    )
    runs = best_fit_decreasing(
        histogram, capacity or find_shard_capacity(histogram, shards)
    )

    assigned = lookup(members, _assign_group_shards(groups, runs), "group", "inner")
    with_sort_key = assigned.withColumn(
        "order", F.xxhash64("kept", "group", "size")
    ).drop("group")
    return with_offset(with_sort_key, "slot", ["order"], ["shard"]).select(
        "kept.*", "size", "shard", "slot"
    )


def write_shards(
    docs: DataFrame, assignments: DataFrame, folder: str, id_column: str = "doc_id"
) -> None:
    """Write the assigned documents to a new folder as Parquet, partitioned by ``shard`` and sorted by ``slot``.

    ``docs`` must have one row per id; each row is written once per assigned slot. Existing ``shard`` and
    ``slot`` columns are replaced. A large shard is written by multiple tasks and spans multiple files.
    """
    slots = assignments.select(id_column, "shard", "slot")
    assigned = lookup(slots, docs.drop("shard", "slot"), id_column, "inner")
    partitioned = assigned.repartitionByRange(
        get_shuffle_partitions(docs.sparkSession), "shard", "slot"
    )
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(folder)
