"""Intermediate tables stored in the cluster's shared folder, so they survive executor loss."""

import tempfile
from contextlib import AbstractContextManager
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_local_master
from tallyhouse.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local_master(spark):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can read and write"
    )


def _generate_scratch_path(spark: SparkSession, label: str) -> str:
    return files.join_path(
        get_shared_folder(spark), f"tallyhouse-{label}-{uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the shared folder. It is deleted when the application exits."""
    folder = _generate_scratch_path(spark, label)
    files.create_temp_folder(spark, folder)
    return folder


def scoped_scratch_folder(
    spark: SparkSession, label: str
) -> AbstractContextManager[str]:
    """Like ``create_scratch_folder``, but scoped to a ``with`` block. Use it for large, short-lived tables."""
    return files.created_for_block(spark, _generate_scratch_path(spark, label))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and gives the optimizer accurate size statistics, so it can
    decide whether the result is small enough to broadcast.
    """
    return files.write_parquet(
        df, files.join_path(create_scratch_folder(df.sparkSession, label), "rows")
    )
