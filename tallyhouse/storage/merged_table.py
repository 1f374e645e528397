"""A keyed Parquet table with crash-safe upserts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import is_broadcastable
from tallyhouse.operators.rows import latest_per_key
from tallyhouse.storage import files, versions
from tallyhouse.storage.scratch import materialize


@dataclass(frozen=True)
class MergedTable:
    """A table that keeps the latest row per key by the ``recency`` columns. Ties go to the most recent merge.

    A merge rewrites only the affected partitions into a new version, whose manifest
    maps each partition to the version containing its current data.

    ``partition`` must depend only on the key and have low cardinality, with simple, non-null values.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    recency: Sequence[str]
    partition_name: str
    partition: Column

    def read(self) -> DataFrame:
        """Read the current rows."""
        return files.read_parquet(
            self.spark, self.schema, list(self.partitions().values())
        )

    def merge(
        self, updates_df: DataFrame, inputs: Mapping[str, str] | None = None
    ) -> None:
        """Upsert ``updates_df``. Merges are idempotent and, apart from ``recency`` ties, order-independent.

        ``inputs`` are the signatures of all input files fully ingested after this merge; unchanged by default.
        """
        partition_paths = self.partitions()
        if partition_paths:
            merged_df = self._merged_into(partition_paths, updates_df)
        else:
            merged_df = self._in_few_files(
                latest_per_key(updates_df, self.keys, self.recency)
            )
        with versions.adding(self.spark, self.folder) as folder:
            merged_df.write.partitionBy(self.partition_name).parquet(folder)
            partition_paths |= files.partitions(self.spark, folder, self.partition_name)
            relative_paths = {
                value: path.split("/")[-2:] for value, path in partition_paths.items()
            }
            versions.write_manifest(
                self.spark,
                folder,
                {"partitions": relative_paths, "inputs": inputs or self.inputs()},
            )

    def inputs(self) -> Mapping[str, str]:
        """Return the signatures of the input files that have been fully ingested."""
        return self._manifest().get("inputs", {})

    def partitions(self) -> dict[str, str]:
        """Map each partition value, as a string, to the folder containing its current rows."""
        relative_paths = self._manifest().get("partitions", {})
        return {
            value: files.join_path(self.folder, *segments)
            for value, segments in relative_paths.items()
        }

    def _manifest(self) -> dict:
        return versions.read_manifest(
            self.spark, versions.latest(self.spark, self.folder)
        )

    def _in_few_files(self, df: DataFrame) -> DataFrame:
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        return df.withColumn(self.partition_name, self.partition).hint(
            "rebalance", self.partition_name
        )

    def _merged_into(
        self, partition_paths: Mapping[str, str], updates_df: DataFrame
    ) -> DataFrame:
        """Return the merged rows of the affected partitions. Only stored rows with a matching key are aggregated."""
        source_df = materialize(
            latest_per_key(updates_df, self.keys, self.recency), "increment"
        )
        affected_partitions = {
            value
            for (value,) in source_df.select(self.partition.cast("string"))
            .distinct()
            .collect()
        }
        target_df = files.read_parquet(
            self.spark,
            self.schema,
            [
                partition_paths[value]
                for value in affected_partitions & partition_paths.keys()
            ],
        )
        source_keys_df = source_df.select(
            *(F.col(key).alias(f"_fresh_{key}") for key in self.keys)
        )
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"_fresh_{key}")) for key in self.keys
        ]

        matched_df = target_df.join(
            source_keys_df, join_condition, "left_semi"
        ).withColumn("_is_fresh", F.lit(False))
        candidates_df = matched_df.unionByName(
            source_df.withColumn("_is_fresh", F.lit(True))
        )
        latest_df = latest_per_key(
            candidates_df, self.keys, [*self.recency, "_is_fresh"]
        ).drop("_is_fresh")
        unmatched_df = target_df.join(source_keys_df, join_condition, "left_anti")
        if is_broadcastable(source_keys_df):
            # The source keys are broadcast, so unmatched target rows are rewritten without a shuffle.
            return unmatched_df.withColumn(
                self.partition_name, self.partition
            ).unionByName(self._in_few_files(latest_df))
        return self._in_few_files(unmatched_df.unionByName(latest_df))
