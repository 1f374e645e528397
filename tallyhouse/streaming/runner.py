"""Read tables as streams and run streaming queries that write to a job's folder."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallyhouse import session
from tallyhouse.sources.arrivals import get_table_signatures
from tallyhouse.sources.tables import SCHEMAS, read_table, table_path
from tallyhouse.storage import files, versions
from tallyhouse.storage.live_table import LiveTable
from tallyhouse.streaming.history import IN_BATCH, History

# Process a full table in at least this many batches, so an interruption never loses all progress.
MIN_BATCHES = 3
MAX_BYTES_PER_BATCH = 256 << 30

_SPLIT_BYTES = 128 << 20

# By default the file source ignores files more than a week older than the newest file.
_UNLIMITED_FILE_AGE = "100000d"

# State that tracks every id outgrows the heap, so use the RocksDB state store.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress metrics would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """Runs a streaming job, storing its tables and checkpoint in ``folder``.

    ``every`` is the trigger interval, such as ``"1 minute"``. If it is set, the job polls for new rows
    until it is stopped. Otherwise the job processes all available data and returns.
    """

    folder: str
    every: str | None = None

    def path(self, name: str) -> str:
        """Return the path of one of the job's tables."""
        return files.join_path(self.folder, name)

    def follow(self, spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
        """Read a table as a stream with its declared schema.

        A folder is streamed in place, so files added later arrive as new rows. A single-file table
        is split once into staged files, so it can be processed in multiple batches.
        """
        source_path = table_path(data_dir, table_name)
        if not files.is_folder(spark, source_path):
            (signature,) = get_table_signatures(spark, data_dir, table_name).values()
            source_path = self._pieces_of(
                read_table(spark, data_dir, table_name),
                files.size(spark, source_path),
                signature,
            )
        return (
            self.reader(spark, source_path)
            .schema(SCHEMAS[table_name])
            .parquet(source_path)
        )

    def reader(self, spark: SparkSession, source_path: str) -> DataStreamReader:
        """Create a stream reader for all files in ``source_path``, regardless of age, with a batch size limit."""
        target_bytes = (
            MAX_BYTES_PER_BATCH
            if self.every
            else files.size(spark, source_path) // MIN_BATCHES
        )
        batch_bytes = min(max(target_bytes, 1), MAX_BYTES_PER_BATCH)
        return spark.readStream.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
        )

    def _pieces_of(self, df: DataFrame, size_bytes: int, signature: str) -> str:
        spark = df.sparkSession
        folder = self.path("incoming")
        if staged_version := versions.latest(spark, folder):
            if staged_version.label != signature:
                raise ValueError(
                    "The table's file has changed. To follow a table, make it a folder and add files"
                )
            return staged_version.folder
        with versions.adding(spark, folder, signature) as staging_path:
            df.repartition(
                max(MIN_BATCHES, math.ceil(size_bytes / _SPLIT_BYTES))
            ).write.parquet(staging_path)
        return staging_path

    def table(
        self, table_name: str, template_df: DataFrame, keys: Sequence[str]
    ) -> LiveTable:
        """Return one of the job's keyed tables, using the schema of ``template_df``."""
        return LiveTable(
            template_df.sparkSession, self.path(table_name), template_df.schema, keys
        )

    def history(self, keys: Sequence[str], date_col: str) -> History:
        """Return the job's history of processed rows, for lookup by ``keys`` and ``date_col``."""
        return History(self.path("history"), keys, date_col)

    def keep_current(
        self, agg_df: DataFrame, table_name: str, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert each update of a streaming aggregation into ``table_name`` and return that table."""
        table = self.table(table_name, agg_df, keys)
        self.process(agg_df, table.update)
        return table.read()

    def roll_up(
        self,
        stream_df: DataFrame,
        history: History,
        transform_fn: Callable[[DataFrame], DataFrame],
        table_name: str,
        schema: str,
        aggs: Mapping[str, Column],
        merge_fn: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        having: Column | str = "true",
    ) -> DataFrame:
        """Compute ``aggs`` per key for each batch, upsert the results into ``table_name`` and return that table.

        ``transform_fn`` receives a batch plus its matching rows from ``history`` and returns the rows to aggregate.
        ``merge_fn`` receives the aggregates that pass ``having``, joined to the ``stored`` rows, and returns the upserts.
        ``keys`` must be columns of the stream that ``transform_fn`` passes through unchanged.
        """
        table = LiveTable(
            stream_df.sparkSession,
            self.path(table_name),
            StructType.fromDDL(schema),
            keys,
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            with history.adding(batch_df, batch_id) as combined_df:
                agg_df = (
                    transform_fn(combined_df)
                    .groupBy(*keys)
                    .agg(*(expr.alias(name) for name, expr in aggs.items()))
                )
                table.update(
                    merge_fn(
                        table.beside_stored(
                            agg_df.filter(having), combined_df.filter(IN_BATCH)
                        )
                    ),
                    batch_id,
                )

        self.process(stream_df, upsert_batch)
        return table.read()

    def process(
        self, stream_df: DataFrame, on_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``on_batch`` with each batch's new or updated rows. It must be idempotent, as batches can be replayed."""
        spark = stream_df.sparkSession
        writer = stream_df.writeStream.outputMode("update").foreachBatch(on_batch)
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        with session.default_settings(spark, _STATE_SETTINGS):
            query = writer.option("checkpointLocation", self.path("checkpoint")).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
