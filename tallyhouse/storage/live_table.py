"""A keyed Parquet table that a streaming query upserts into, one micro-batch at a time."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import is_broadcastable
from tallyhouse.operators.rows import latest_per_key, union_all
from tallyhouse.storage import files, versions

_SNAPSHOT, _CHANGES = "snapshot", "changes"

# Column metadata flag that marks key columns, so a reader only needs the table path.
_IS_KEY = "is_key"


def add_stored_value(name: str) -> Column:
    """Add a column to its stored value from ``beside_stored``. As with SUM, the result is null only if both are."""
    return F.coalesce(F.col(name) + F.col("stored")[name], name, F.col("stored")[name])


class _Part(NamedTuple):
    kind: str
    batches: int
    folder: str


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table that keeps the most recently written row for each key.

    Each batch writes only its changed rows, as a new version. A full snapshot is also written every
    ``snapshot_every`` versions, which limits the number of change sets a read has to merge.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    snapshot_every: int = 16

    def read(self) -> DataFrame:
        """Read the current rows by applying subsequent changes to the latest snapshot."""
        parts = self._current_parts()
        snapshot_df = self._rows_of(*(part for part in parts if part.kind == _SNAPSHOT))
        change_sets = [
            self._numbered_rows_of(part) for part in parts if part.kind == _CHANGES
        ]
        if not change_sets:
            return snapshot_df
        changes_df = union_all(change_sets)
        latest_changes_df = latest_per_key(changes_df, self.keys, ["_batches"]).drop(
            "_batches"
        )
        return snapshot_df.join(
            self._marked_as_other(changes_df), self._same_key(), "left_anti"
        ).unionByName(latest_changes_df)

    def beside_stored(
        self, df: DataFrame, batch_df: DataFrame | None = None
    ) -> DataFrame:
        """Add each key's current row as a ``stored`` struct, null for new keys. ``df`` must have one row per key.

        ``batch_df`` is the source of the keys in ``df``. If it is small enough to broadcast, stored rows
        with other keys are filtered out before the shuffle.
        """
        parts = self._current_parts()
        if not parts or is_broadcastable(self._rows_of(*parts)):
            join_keys = (F.col(key).alias(f"_other_{key}") for key in self.keys)
            stored_df = self.read().select(*join_keys, F.struct("*").alias("stored"))
            return df.join(stored_df, self._same_key(), "left").select(
                *df.columns, "stored"
            )

        history_df = union_all(self._numbered_rows_of(part) for part in parts)
        if batch_df is not None and is_broadcastable(batch_df):
            key_hashes_df = batch_df.select(
                self._key_hash().alias("_wanted")
            ).distinct()
            history_df = history_df.join(
                key_hashes_df, self._key_hash() == F.col("_wanted"), "left_semi"
            )
        # A single shuffle co-locates each row with the stored versions of its key (at most one per part).
        version_window = Window.partitionBy(*self.keys).orderBy(
            F.asc_nulls_last("_batches")
        )
        previous_row = F.struct(
            *(
                F.lag(name).over(version_window).alias(name)
                for name in self.schema.names
            )
        )
        return (
            df.unionByName(history_df, allowMissingColumns=True)
            .withColumn(
                "stored",
                F.when(
                    F.lag("_batches").over(version_window).isNotNull(), previous_row
                ),
            )
            .filter(F.col("_batches").isNull())
            .select(*df.columns, "stored")
        )

    def added_to(self, deltas_df: DataFrame) -> DataFrame:
        """Add the stored values to the non-key columns of ``deltas_df``, which must have one row per key."""
        sums = {
            name: add_stored_value(name)
            for name in self.schema.names
            if name not in self.keys
        }
        return (
            self.beside_stored(deltas_df).withColumns(sums).select(*self.schema.names)
        )

    def initialize(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless the table already has a committed version."""
        if not self._current_parts():
            self._write(df, _SNAPSHOT, batches=0)

    def update(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert the rows of one micro-batch. A replay of the last batch is not applied again."""
        parts = self._current_parts()
        applied_batches = parts[0].batches if parts else 0
        if batch_id == applied_batches - 1:
            # The replayed batch must still be fully consumed so the stream can commit its state.
            changes_df.write.format("noop").mode("append").save()
        elif batch_id == applied_batches:
            self._write(changes_df, _CHANGES, batches=applied_batches + 1)
            if len(parts) + 1 >= self.snapshot_every:
                self._write(self.read(), _SNAPSHOT, batches=applied_batches + 1)
        else:
            raise ValueError(
                f"The table in {self.folder} holds {applied_batches} batches, but the stream is at {batch_id}"
            )

    def _write(self, df: DataFrame, kind: str, batches: int) -> None:
        columns = [
            F.col(name).alias(name, metadata={_IS_KEY: name in self.keys})
            for name in self.schema.names
        ]
        with versions.adding(self.spark, self.folder, f"{kind}-{batches}") as folder:
            df.select(*columns).write.parquet(folder)

    def _current_parts(self) -> list[_Part]:
        """List the committed versions, newest first, up to and including the latest snapshot."""
        parts = []
        for version in versions.iter_complete_versions(self.spark, self.folder):
            kind, batches = version.label.split("-")
            parts.append(_Part(kind, int(batches), version.folder))
            if kind == _SNAPSHOT:
                break
        return parts

    def _rows_of(self, *parts: _Part) -> DataFrame:
        return files.read_parquet(
            self.spark, self.schema, [part.folder for part in parts]
        )

    def _numbered_rows_of(self, part: _Part) -> DataFrame:
        return self._rows_of(part).withColumn("_batches", F.lit(part.batches))

    def _key_hash(self) -> Column:
        return F.xxhash64(
            *(F.col(key).cast(self.schema[key].dataType) for key in self.keys)
        )

    def _marked_as_other(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(F.col(name).alias(f"_other_{name}") for name in self.schema.names)
        )

    def _same_key(self) -> list[Column]:
        return [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in self.keys]


def read_live_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current rows of the live table in ``folder``. Safe to call while a stream is writing to it."""
    version = versions.latest(spark, folder)
    if version is None:
        raise FileNotFoundError(f"{folder} holds no complete batch")
    schema = spark.read.parquet(version.folder).schema
    return LiveTable(
        spark,
        folder,
        schema,
        [field.name for field in schema if field.metadata[_IS_KEY]],
    ).read()
