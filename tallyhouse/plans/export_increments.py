"""Shared helpers for jobs that incrementally merge restaurant exports into persisted tables."""

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.arrivals import FileSignatures
from tallyhouse.sources.export_files import read_new_raw_lines
from tallyhouse.storage.merged_table import MergedTable

# Contiguous id ranges are assigned round-robin to a fixed number of partitions. A file drop's ids are
# clustered, so it touches few partitions. The layout of existing tables depends on both constants.
_ID_PARTITIONS = 1024
_ID_RUN_BITS = 22


def create_id_keyed_table(
    spark: SparkSession, folder: str, schema: str, key: str, *order_cols: str
) -> MergedTable:
    """Create a ``MergedTable`` keyed by a single id column."""
    partition_expr = F.pmod(F.shiftright(key, _ID_RUN_BITS), F.lit(_ID_PARTITIONS))
    return MergedTable(
        spark, folder, schema, [key], order_cols, "id_part", partition_expr
    )


def merge_new_exports(
    spark: SparkSession,
    data_dir: str,
    processed_files: FileSignatures,
    merge: Callable[..., None],
) -> None:
    """Call ``merge(raw_lines, current_files)`` with the lines of any files not in ``processed_files``.

    The first run backfills the earlier drops and then merges the latest one. Later runs merge once.
    """
    raw_lines, current_files = read_new_raw_lines(spark, data_dir, processed_files)
    if raw_lines is None:
        return
    if not processed_files:
        is_latest = F.col("drop_id") == raw_lines.agg(F.max("drop_id")).first()[0]
        merge(raw_lines.filter(~is_latest))
        raw_lines = raw_lines.filter(is_latest)
    merge(raw_lines, current_files)
