"""A Parquet table with idempotent appends, identified by load name."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.storage import files, versions

LOAD_COLUMN = "load"


@dataclass(frozen=True)
class AppendTable:
    """A table that stores each load under ``version=<n>_<load>/<partitions>``.

    A load never modifies another load's files. Only its latest committed version is visible, so
    rerunning it creates no duplicates, whether the first attempt finished or was interrupted. The latest
    manifest lists the few invalidated versions, so opening the table takes one directory listing.
    """

    spark: SparkSession
    folder: str
    schema: str
    partition_by: Sequence[str] = ()

    def append(
        self,
        df: DataFrame,
        load_name: str,
        inputs: Mapping[str, str] | None = None,
        alone: bool = False,
    ) -> None:
        """Append a load, replacing any earlier load of the same name. With ``alone``, overwrite the whole table.

        ``inputs`` are the signatures of all input files reflected in the table after this load, if known.
        """
        with self.appending(df, load_name, inputs, alone):
            pass

    @contextmanager
    def appending(
        self,
        df: DataFrame,
        load_name: str,
        inputs: Mapping[str, str] | None = None,
        alone: bool = False,
    ) -> Iterator[None]:
        """Like ``append``, but write the rows on entry and commit only if the block exits without an error."""
        retained_versions = (
            []
            if alone
            else [version for version in self._live() if version.label != load_name]
        )
        invalidated = {
            version.number
            for version in set(
                versions.list_all_versions(self.spark, self.folder)
            ).difference(retained_versions)
        }
        with versions.adding(self.spark, self.folder, load_name) as folder:
            df.write.partitionBy(list(self.partition_by)).parquet(folder)
            versions.write_manifest(
                self.spark, folder, {"void": sorted(invalidated), "inputs": inputs}
            )
            yield

    def inputs(self) -> Mapping[str, str] | None:
        """Return the input file signatures of the last committed load, or an empty mapping if there are no loads."""
        return versions.read_manifest(
            self.spark, versions.latest(self.spark, self.folder)
        ).get("inputs", {})

    def loads(self) -> dict[str, str]:
        """Map each load name to its data folder, in lexicographic order."""
        return dict(sorted((version.label, version.folder) for version in self._live()))

    def read(self) -> DataFrame:
        """Read all rows with their ``load`` name. Filters on ``load`` or a partition column prune files."""
        folders = list(self.loads().values())
        df = files.read_parquet(
            self.spark, f"{self.schema}, version string", folders, basePath=self.folder
        )
        return df.select(
            *StructType.fromDDL(self.schema).names,
            F.regexp_extract("version", "_(.*)", 1).alias(LOAD_COLUMN),
        )

    def _live(self) -> list[versions.Version]:
        if not (latest := versions.latest(self.spark, self.folder)):
            return []
        invalidated = set(versions.read_manifest(self.spark, latest)["void"])
        all_versions = versions.list_all_versions(self.spark, self.folder)
        return [
            version
            for version in all_versions
            if version.number <= latest.number and version.number not in invalidated
        ]
