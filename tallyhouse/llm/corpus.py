"""Read corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import table_path
from tallyhouse.storage import files

# Approximate minimum size of a Spark input split.
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages`` or ``benchmark``, including any extra columns in its files.

    Text processing is expensive per byte, so a table too small to give every core a split is repartitioned.
    """
    path = table_path(data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    return (
        df.repartition(parallelism)
        if files.size(spark, path) < parallelism * _MIN_SPLIT_BYTES
        else df
    )
