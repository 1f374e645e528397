"""Distributed running totals over tables or groups of any size, without a single-task bottleneck."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.scratch import materialize


def range_partition(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort the rows into evenly sized range partitions and add the partition ID as ``_slice``.

    Partition boundaries are sampled, so materialize the result before reusing it.
    """
    # Use the input partition ID as a tiebreaker so exact duplicates can be split across partitions.
    with_origin = df.withColumn("_origin", F.spark_partition_id())
    partitioned = with_origin.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by, "_origin"
    )
    return (
        partitioned.sortWithinPartitions(*order_by)
        .drop("_origin")
        .withColumn("_slice", F.spark_partition_id())
    )


def _add_local_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    running_total = 0
    for batch in batches:
        offsets = running_total + lengths_to_offsets(batch["_weight"].to_numpy())
        running_total = offsets[-1]
        yield batch.append_column("_local", pa.array(offsets[:-1]))


def with_offset(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add a column ``name`` with the count of preceding rows, or the sum of their ``weight``.

    Offsets restart for each group of the ``group_by`` columns, which must be non-null. Ties in ``order_by``
    get consecutive offsets. ``df`` is evaluated twice, so it should be cheap to compute or materialized.
    """
    partitioned = range_partition(df, *group_by, *order_by).withColumn(
        "_weight", F.col(weight) if weight else F.lit(1)
    )
    if weight:
        local_offsets = partitioned.mapInArrow(
            _add_local_offsets,
            StructType([*partitioned.schema, StructField("_local", LongType())]),
        )
    else:
        local_offsets = partitioned.withColumn(
            "_local", F.monotonically_increasing_id()
        )
    local_offsets = materialize(local_offsets, "offsets")

    # Each group has at most one subtotal per partition, so this window does not grow with the row count.
    subtotals = local_offsets.groupBy("_slice", *group_by).agg(
        F.min("_local").alias("first"), F.sum("_weight").alias("total")
    )
    base_offset = F.sum("total").over(
        Window.partitionBy(*group_by).orderBy("_slice")
    ) - F.col("total")
    shifts = materialize(
        subtotals.select(
            "_slice", *group_by, (base_offset - F.col("first")).alias("_shift")
        ),
        "shifts",
    )
    joined = local_offsets.join(shifts, ["_slice", *group_by])
    return joined.select(*df.columns, (F.col("_local") + F.col("_shift")).alias(name))
