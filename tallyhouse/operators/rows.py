"""Helpers to union, deduplicate and sort DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def create_string_df(
    spark: SparkSession, column: str, values: Iterable[str]
) -> DataFrame:
    """Create a single-column DataFrame from the given strings."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values)).cast("array<string>")).alias(column)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_cols``. Null is treated as a key value.

    ``count_as`` names an extra column for the row count per key. Partial aggregation deduplicates
    each partition before the shuffle, so hot keys are cheap.
    """
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_cols
    ]
    aggregated = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("_latest"),
        F.count("*").alias("_rows"),
    )
    columns = [
        F.col(name) if name in keys else F.col("_latest")[name].alias(name)
        for name in df.columns
    ]
    return aggregated.select(
        *columns, *([F.col("_rows").alias(count_as)] if count_as else [])
    )


def sort_findings(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Sort the relatively small result of an expensive aggregation or join.

    A global sort samples its input first. Inserting a shuffle keeps that sampling from recomputing the input.
    """
    return df.hint("rebalance").orderBy(*order_cols)
