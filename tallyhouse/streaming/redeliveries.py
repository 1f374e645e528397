"""Stream deduplication that detects redelivered rows no matter how late they arrive.

``rows`` is a batch plus its matching historical rows, as yielded by ``History``. It can also be the stream
itself, in which case Spark's state store tracks the rows; that only suits streams with few distinct rows.

Streaming ``dropDuplicates`` would shuffle every copy of a row to a single task. An aggregation partially
aggregates each partition before the shuffle, so heavily duplicated rows are cheap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.streaming.history import IN_BATCH


def running_totals_by_key(
    rows: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Compute ``aggs`` per key over all batches so far, flagging keys first seen in this batch as ``is_new``."""
    is_new = F.bool_and(IN_BATCH)
    if rows.isStreaming:
        # In a stream, current_timestamp() is the batch start time. It is checkpointed, so it is stable on replay.
        rows = rows.withColumn("_batch", F.current_timestamp())
        is_new = F.min("_batch") == F.max("_batch")
    return rows.groupBy(*keys).agg(is_new.alias("is_new"), *aggs)


def first_deliveries(rows: DataFrame) -> DataFrame:
    """Deduplicate across batches, returning each distinct row once, in the batch where it first appears."""
    return (
        running_totals_by_key(rows, rows.drop(IN_BATCH).columns)
        .filter("is_new")
        .drop("is_new")
    )
