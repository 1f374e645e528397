"""Versioned job output tables, replaced atomically by each run.

A run writes to ``<output_dir>/<job>/version=<n>/<table>``. Readers get the latest committed version,
so they never see a mix of two runs, and an interrupted run leaves the previous results intact.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import run_concurrently
from tallyhouse.storage import files, scratch, versions

# Name of the table that summarizes a run's other tables.
SUMMARY = "summary"


def job_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return the job's folder under ``output_dir``, or a new scratch folder for a trial run if it is unset."""
    return (
        files.join_path(output_dir, job)
        if output_dir
        else scratch.create_scratch_folder(spark, job)
    )


@dataclass(frozen=True)
class Run:
    """Writer for the output tables of a single job run."""

    spark: SparkSession
    folder: str

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table and read it back."""
        return files.write_parquet(df, files.join_path(self.folder, name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently and read them back."""
        write_tasks = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, write_tasks)))

    def note_inputs(self, signatures: Mapping[str, str]) -> None:
        """Record the input file signatures in the manifest, for use by incremental jobs."""
        versions.write_manifest(self.spark, self.folder, {"inputs": signatures})


@contextmanager
def new_run(spark: SparkSession, output_dir: str | None, job: str) -> Iterator[Run]:
    """Start a run whose tables replace the previous run's when the block exits without an error."""
    with versions.adding(spark, job_folder(spark, output_dir, job)) as folder:
        yield Run(spark, folder)


def has_output(spark: SparkSession, output_dir: str, job: str) -> bool:
    """Return whether the job has a committed run in ``output_dir``."""
    return versions.latest(spark, files.join_path(output_dir, job)) is not None


def read_last_input_signatures(
    spark: SparkSession, output_dir: str, job: str
) -> Mapping[str, str]:
    """Return the input file signatures of the job's latest committed run, or an empty mapping if there is none."""
    return versions.read_manifest(
        spark, versions.latest(spark, files.join_path(output_dir, job))
    ).get("inputs", {})


def read_output(
    spark: SparkSession, output_dir: str, job: str, table: str
) -> DataFrame:
    """Read a table from the job's latest committed run."""
    latest_version = versions.latest(spark, files.join_path(output_dir, job))
    if latest_version is None:
        raise FileNotFoundError(f"{output_dir} holds no complete run of {job}")
    return spark.read.parquet(files.join_path(latest_version.folder, table))
