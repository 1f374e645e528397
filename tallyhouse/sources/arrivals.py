"""Detection of new and changed input files for incremental loads.

Rows can arrive arbitrarily late, so no date column can serve as a watermark. Instead, a job stores the
*signatures* of the files it has processed, and its next run reads every file whose signature is new or changed.
"""

import re
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.tables import SCHEMAS, table_path
from tallyhouse.storage import files

# Maps each file path to its signature: size and modification time.
FileSignatures = Mapping[str, str]


def list_data_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Recursively list the ``path`` and signature (``stamp``) of each data file without opening it."""
    files_df = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return files_df.select(
        "path",
        F.concat_ws("-", "length", F.unix_millis("modificationTime")).alias("stamp"),
    )


def get_table_signatures(
    spark: SparkSession, data_dir: str, table_name: str
) -> FileSignatures:
    """Collect a table's file signatures. Any read of the table keeps an equally long listing on the driver."""
    return dict(list_data_files(spark, table_path(data_dir, table_name)).collect())


def find_changed_files(current: FileSignatures, processed: FileSignatures) -> list[str]:
    """Return the paths of files that are new or have changed since they were processed."""
    return sorted(
        path for path, signature in current.items() if processed.get(path) != signature
    )


def escape_glob_paths(paths: Collection[str]) -> list[str]:
    """Escape glob metacharacters, since Spark readers treat paths as glob patterns."""
    return [re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path) for path in paths]


def read_table_files(
    spark: SparkSession, data_dir: str, table_name: str, paths: Collection[str]
) -> DataFrame:
    """Read the given files of a table, including its partition columns."""
    base_path = table_path(data_dir, table_name)
    options = {"basePath": base_path} if files.is_folder(spark, base_path) else {}
    return files.read_parquet(
        spark, SCHEMAS[table_name], escape_glob_paths(paths), **options
    )
