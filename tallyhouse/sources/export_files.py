"""Readers that load raw export lines directly from CSV files.

Each drop is delivered in a folder whose name ends in its ID, such as ``drop-17/orders.csv``; files
directly in the root folder belong to drop 0. Any other directory layout is rejected. Large files are
read in splits, and line numbers are derived from the per-split line counts.
"""

import re
from collections.abc import Collection

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    SparkSession,
    Window,
    WindowSpec,
)
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.sources import arrivals
from tallyhouse.sources.layouts import ALL_LAYOUTS
from tallyhouse.sources.tables import read_table, table_path
from tallyhouse.storage import files
from tallyhouse.storage.scratch import materialize

RAW_TABLE = "restaurant_csv"

# A line ID is the drop or batch ID followed by a twelve-digit position within that drop or batch.
LINES_PER_DROP = 10**12
MAX_DROP_ID = 2**63 // LINES_PER_DROP - 1
# Within a drop, each export type has a fixed ID range.
_LINES_PER_FILE = 10**10

_FILE_NAMES = [layout.file_name for layout in ALL_LAYOUTS]
_FILE_PATTERN = "{" + ",".join(_FILE_NAMES) + "}"
_SPLIT_KEY = ["file_path", "file_block_start"]


def read_text(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Recursively read the exports at ``paths`` as unnumbered lines with file and split metadata."""
    text_df = reader.text(
        paths, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=_FILE_PATTERN
    )
    return text_df.select(
        F.col("value").alias("line_text"),
        *(f"_metadata.{name}" for name in ["file_name", *_SPLIT_KEY]),
    )


def _with_read_order(text_df: DataFrame) -> DataFrame:
    return text_df.withColumn("read_order", F.monotonically_increasing_id())


def _parse_drop_id(
    spark: SparkSession, root: str, path_col: str = "file_path"
) -> Column:
    """Parse the drop ID from the parent folder's numeric suffix; files directly in ``root`` get 0."""
    segments = F.split(path_col, "/+")
    depth = (
        F.array_size(segments)
        - len(re.split("/+", files.qualify_path(spark, root)))
        - 1
    )
    digits = F.when(depth == 0, "0").when(
        depth == 1, F.regexp_substr(F.element_at(segments, -2), F.lit(r"\d+\z"))
    )
    message = f"Drops are numbered up to {MAX_DROP_ID}, in folders like drop-17 directly below the top folder: "
    drop_id = digits.try_cast("bigint")
    return F.when(drop_id <= MAX_DROP_ID, drop_id).otherwise(
        F.raise_error(F.concat(F.lit(message), path_col))
    )


def _offset(window: WindowSpec) -> Column:
    """Return the offset from read order to line number within ``window``, which has one row per split."""
    return F.sum("lines").over(window) - F.col("last_read")


def _compute_split_offsets(lines_df: DataFrame, folder: str) -> DataFrame:
    """Compute each split's drop ID and the offset from read order to line number within its file."""
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    counts_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        F.count("*").alias("lines"), F.max("read_order").alias("last_read")
    )
    return counts_df.withColumns(
        {
            "drop_id": _parse_drop_id(lines_df.sparkSession, folder),
            "to_line_no": _offset(file_window),
        }
    )


def _assign_line_ids(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    return lines_df.join(splits_df, _SPLIT_KEY).select(
        (F.col("read_order") + F.col("to_line_id")).alias("line_id"),
        "drop_id",
        "file_name",
        (F.col("read_order") + F.col("to_line_no")).cast("int").alias("line_no"),
        "line_text",
    )


def get_export_signatures(spark: SparkSession, folder: str) -> arrivals.FileSignatures:
    """Return the signatures of all exports under ``folder``. A drop may contain only one file per export type."""
    files_df = arrivals.list_data_files(spark, folder, _FILE_PATTERN).withColumn(
        "drop_id", _parse_drop_id(spark, folder, "path")
    )
    if not (file_rows := files_df.collect()):
        raise FileNotFoundError(f"{folder} holds no exports")
    if len({(row.drop_id, row.path.rpartition("/")[2]) for row in file_rows}) < len(
        file_rows
    ):
        raise ValueError(
            f"Two folders in {folder} end in the same number and hold the same export"
        )
    return {row.path: row.stamp for row in file_rows}


def read_export_files(
    spark: SparkSession, folder: str, paths: Collection[str] | None = None
) -> DataFrame:
    """Read all exports under ``folder``, or only those at ``paths``, into the raw table schema.

    A line ID depends only on the drop ID, file name and line number. Later drops therefore supersede
    earlier ones, and IDs stay stable when other files are added or removed.
    """
    text_df = read_text(
        spark.read,
        arrivals.escape_glob_paths(paths or get_export_signatures(spark, folder)),
    )
    lines_df = materialize(_with_read_order(text_df), "csv-lines")
    file_index = (
        F.array_position(F.lit(_FILE_NAMES), F.substring_index("file_path", "/", -1))
        - 1
    )
    line_id_offset = (
        F.col("drop_id") * LINES_PER_DROP
        + file_index * _LINES_PER_FILE
        + F.col("to_line_no")
    )
    return _assign_line_ids(
        lines_df,
        materialize(
            _compute_split_offsets(lines_df, folder).withColumn(
                "to_line_id", line_id_offset
            ),
            "csv-splits",
        ),
    )


def assign_batch_line_ids(text_df: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """Convert a ``read_text`` micro-batch to the raw table schema. Line IDs increase with the batch ID."""
    # A batch's splits are fixed, so its read order is deterministic and need not be materialized.
    lines_df = _with_read_order(text_df)
    line_id_offset = batch_id * LINES_PER_DROP + _offset(
        Window.orderBy("drop_id", *_SPLIT_KEY)
    )
    return _assign_line_ids(
        lines_df,
        _compute_split_offsets(lines_df, folder).withColumn(
            "to_line_id", line_id_offset
        ),
    )


def has_raw_table(spark: SparkSession, data_dir: str) -> bool:
    """Return whether ``data_dir`` contains the raw table of export lines."""
    return files.exists(spark, table_path(data_dir, RAW_TABLE))


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table in ``data_dir`` if it exists, otherwise the lines of the CSV files there."""
    if has_raw_table(spark, data_dir):
        return read_table(spark, data_dir, RAW_TABLE)
    return read_export_files(spark, data_dir)


def read_new_raw_lines(
    spark: SparkSession, data_dir: str, processed: arrivals.FileSignatures
) -> tuple[DataFrame | None, arrivals.FileSignatures]:
    """Return the raw lines of new or changed files (``None`` if there are none) and the signatures of all files."""
    if has_raw_table(spark, data_dir):
        paths = arrivals.find_changed_files(
            current := arrivals.get_table_signatures(spark, data_dir, RAW_TABLE),
            processed,
        )
        return (
            arrivals.read_table_files(spark, data_dir, RAW_TABLE, paths)
            if paths
            else None
        ), current
    paths = arrivals.find_changed_files(
        current := get_export_signatures(spark, data_dir), processed
    )
    return read_export_files(spark, data_dir, paths) if paths else None, current
