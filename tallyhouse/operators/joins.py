"""Equi-joins that handle data skew by salting hot keys.

These joins never force a broadcast. If the right side is within the session's broadcast threshold,
Spark broadcasts it and skew is harmless. Otherwise, hot keys are detected by sampling; their rows
are salted across several tasks and the other side's matching rows are replicated to each. Sampling
only affects partitioning, so the result always equals that of a regular join. Streaming DataFrames
cannot be sampled and fall back to a regular join.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.rows import latest_per_key
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.scratch import materialize

_SAMPLE_BYTES = 1 << 20
_LEAST_SAMPLE_FRACTION = 0.001
_SAMPLE_SEED = 7

# A key is hot if its rows alone exceed this fraction of an average task's load.
_HOT_LOAD = 0.5
# Maximum load per salt bucket, small enough that it hardly matters which buckets share a task.
_PART_LOAD = 0.125


@dataclass(frozen=True)
class _HotKeys:
    """Salting for hot keys. ``parts`` is the number of salt buckets for a row's key, 1 unless it is hot."""

    parts: Column

    def split(self, df: DataFrame, salt_col: str) -> DataFrame:
        # Hashing the partition id spreads exact duplicates. Unlike a random salt, this does not depend
        # on row order, so a retried task sends each row to the same partition.
        salt = F.pmod(F.hash(F.spark_partition_id(), *df.columns), self.parts)
        return df.withColumn(salt_col, F.when(self.parts > 1, salt).otherwise(0))

    def copy(self, df: DataFrame, salt_col: str) -> DataFrame:
        return df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), self.parts - 1)))


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate that Spark uses for broadcast decisions, as shown by ``explain("cost")``."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_size_bytes(df) <= conf.autoBroadcastJoinThreshold()


def _find_hot_keys(df: DataFrame | None, join_keys: Sequence[str]) -> _HotKeys | None:
    if df is None or df.isStreaming or is_broadcastable(df):
        return None
    keys_df = df.select(*join_keys)
    key_hash = F.xxhash64(*join_keys)
    fraction = min(
        1.0,
        max(
            _LEAST_SAMPLE_FRACTION, _SAMPLE_BYTES / (_estimate_size_bytes(keys_df) + 1)
        ),
    )
    sample = keys_df.sample(fraction, _SAMPLE_SEED).select(key_hash.alias("key"))

    # The rollup's grand total sorts first. The number of tasks bounds how many keys can be hot.
    num_tasks = get_shuffle_partitions(df.sparkSession)
    counts = (
        sample.rollup("key")
        .count()
        .orderBy(F.desc("count"), "key")
        .take(math.ceil(num_tasks / _HOT_LOAD))
    )
    hashes_by_bucket_count = defaultdict(list)
    for key, count in counts[1:]:
        load = num_tasks * count / counts[0]["count"]
        if count > 1 and load > _HOT_LOAD:
            hashes_by_bucket_count[2 ** math.ceil(math.log2(load / _PART_LOAD))].append(
                key
            )
    if not hashes_by_bucket_count:
        return None
    cases = (
        F.when(key_hash.isin(hashes), num_buckets)
        for num_buckets, hashes in hashes_by_bucket_count.items()
    )
    return _HotKeys(F.coalesce(*cases, F.lit(1)))


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    how: str,
    hot_left: _HotKeys | None,
    hot_right: _HotKeys | None,
) -> DataFrame:
    salt_cols = []
    if hot_left:
        left = hot_left.split(left, "_left_salt")
        right = hot_left.copy(right, "_left_salt")
        salt_cols.append("_left_salt")
    if hot_right:
        left = hot_right.copy(left, "_right_salt")
        right = hot_right.split(right, "_right_salt")
        salt_cols.append("_right_salt")
    return left.join(right, join_keys + salt_cols, how).drop(*salt_cols)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    left_keys: DataFrame | None = None,
    right_keys: DataFrame | None = None,
) -> DataFrame:
    """Join on columns with matching names and types, salting the hot keys of either side.

    ``left_keys`` and ``right_keys`` are the DataFrames to sample for hot keys: the side itself, or a
    cheaper upstream table that supplies its keys. Omit one if that side has few rows per key.
    ``how`` is ``inner`` or ``left``; without ``right_keys`` it can also be ``left_semi`` or ``left_anti``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    supported = (
        ("inner", "left")
        if right_keys is not None
        else ("inner", "left", "left_semi", "left_anti")
    )
    if how not in supported:
        raise ValueError(f"how must be one of {supported}, not {how!r}")
    if any(dict(left.dtypes)[name] != dict(right.dtypes)[name] for name in join_keys):
        raise TypeError(
            f"The join columns {join_keys} must have the same types on both sides"
        )
    if is_broadcastable(right):
        return left.join(right, join_keys, how)

    hot_left = _find_hot_keys(left_keys, join_keys)
    hot_right = _find_hot_keys(right_keys, join_keys)
    if hot_right and how == "left":
        # A replicated left row may match in only some salt buckets, so find unmatched rows separately.
        matched = _salted_join(left, right, join_keys, "inner", hot_left, hot_right)
        unmatched = _salted_join(
            left,
            right.select(*join_keys).distinct(),
            join_keys,
            "left_anti",
            hot_left,
            None,
        )
        return matched.unionByName(unmatched, allowMissingColumns=True)
    return _salted_join(left, right, join_keys, how, hot_left, hot_right)


def prepare_join(table: DataFrame, on: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that inner-joins a batch to ``table``, which is materialized and sampled for hot keys once."""
    materialized = materialize(table, "joined-table")
    hot_keys = _find_hot_keys(materialized, [on])
    return lambda batch_df: _salted_join(
        batch_df, materialized, [on], "inner", None, hot_keys
    )


def lookup(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a lookup table with few rows per key."""
    return skew_join(df, table, on, how, left_keys=df)


def lookup_max(df: DataFrame, table: DataFrame, on: str) -> DataFrame:
    """Left-join ``df`` to the table's maximum row per key. Deduplication shares the join's shuffle."""
    join_keys = [on]
    if hot_keys := _find_hot_keys(df, join_keys):
        df = hot_keys.split(df, "_salt")
        table = hot_keys.copy(table, "_salt")
        join_keys = [on, "_salt"]
    return df.join(latest_per_key(table, join_keys, ()), join_keys, "left").drop(
        "_salt"
    )


def lookup_each(
    df: DataFrame, tables: Mapping[str, DataFrame], how: str = "left"
) -> DataFrame:
    """Join ``df`` to several lookup tables, given as a mapping from join key to table."""
    joined = df
    # Join broadcastable tables last to keep their columns out of the other joins' shuffles.
    for join_key, table in sorted(
        tables.items(), key=lambda item: is_broadcastable(item[1])
    ):
        joined = skew_join(joined, table, join_key, how, left_keys=df)
    return joined


def flag_known_keys(
    df: DataFrame, table: DataFrame, on: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's key is among the table's unique keys.

    Nearly all keys are expected to match, so the unknown keys may be broadcastable even when the
    table is not. Joining to those instead avoids shuffling ``df``.
    """
    known_keys = table.select(on)
    if is_broadcastable(known_keys):
        return df.join(known_keys.withColumn(flag_col, F.lit(True)), on, "left").fillna(
            False, flag_col
        )
    unknown_keys = materialize(
        df.select(on).distinct().join(known_keys, on, "left_anti"), "unknown-keys"
    )
    joined = lookup(df, unknown_keys.withColumn(flag_col, F.lit(False)), on)
    return joined.withColumn(flag_col, F.coalesce(flag_col, F.col(on).isNotNull()))
