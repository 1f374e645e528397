"""Stream history stored as Parquet, so a micro-batch can look up matching historical rows with one join.

A state store reads and writes entries individually, which is several times slower when nearly every row has its own entry.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.storage import files, scratch, versions

# Flag column: true for rows of the current batch, false for historical rows.
IN_BATCH = "_in_batch"

# Skip the date filter when a batch has more distinct dates than this.
_MAX_FILTER_DAYS = 1000


@dataclass(frozen=True)
class History:
    """Stores the rows of all batches for null-safe lookup by ``keys`` and the date column ``day``.

    A single ``bigint`` id is the cheapest key. Unlike a hash it compresses in a shuffle, and the scan skips
    files outside the batch's id range, even if they contain null dates or share a date with the batch.

    Every ``merge_every`` batches are also compacted into one span (a range of batch ids). Spans are compacted
    the same way, so the number of folders to read grows logarithmically with the number of batches.
    """

    folder: str
    keys: Sequence[str]
    day: str
    merge_every: int = 16

    @contextmanager
    def adding(self, batch_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Store a batch and yield its rows together with all historical rows matching its keys and dates.

        Keys are matched as a single number, so a collision occasionally includes all rows of another key.
        Replays are idempotent: a replayed batch replaces its stored copy and yields the same rows.
        """
        spark = batch_df.sparkSession
        current_df = self._store(batch_df, batch_id).withColumn(IN_BATCH, F.lit(True))
        if batch_id == 0:
            yield current_df
            return
        history_df = self._read(self._spans(batch_id), batch_df).filter(
            self._on_a_day_of(current_df)
        )
        has_id_key = [dtype for _, dtype in batch_df.select(*self.keys).dtypes] == [
            "bigint"
        ]
        with scratch.scoped_scratch_folder(spark, "batch-keys") as folder:
            matched_df = (
                self._by_id(history_df, current_df, folder)
                if has_id_key
                else self._by_hash(history_df, current_df, folder)
            )
            yield current_df.unionByName(matched_df.withColumn(IN_BATCH, F.lit(False)))

    def _by_hash(
        self, history_df: DataFrame, current_df: DataFrame, folder: str
    ) -> DataFrame:
        join_key = F.xxhash64(*self.keys).alias("_key")
        # Materialize the hashes so the optimizer can use their actual size to decide on a broadcast.
        keys_df = files.write_parquet(
            current_df.select(join_key).distinct(), files.join_path(folder, "rows")
        )
        return lookup(
            history_df.select("*", join_key), keys_df, "_key", "left_semi"
        ).drop("_key")

    def _by_id(
        self, history_df: DataFrame, current_df: DataFrame, folder: str
    ) -> DataFrame:
        row_id = F.col(self.keys[0])
        bounds = Observation()
        join_key = F.coalesce(row_id, F.lit(0)).alias("_key")
        ids_df = (
            current_df.select(join_key)
            .distinct()
            .observe(
                bounds, F.min("_key").alias("least"), F.max("_key").alias("greatest")
            )
        )
        keys_df = files.write_parquet(ids_df, files.join_path(folder, "rows"))
        in_range_df = history_df.filter(
            row_id.between(bounds.get["least"], bounds.get["greatest"])
            | row_id.isNull()
        )
        matched_df = lookup(
            in_range_df.select("*", join_key), keys_df, "_key", "left_semi"
        ).drop("_key")
        # Only redeliveries match. Materialize them so no task holds the join's sort buffers alongside an aggregation.
        return files.write_parquet(matched_df, files.join_path(folder, "found"))

    def _store(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        batch_span = range(batch_id, batch_id + 1)
        latest_span = self._spans(batch_id + 1)[0]
        stored_df = self._write(batch_df, batch_span)
        if latest_span != batch_span:
            spans_to_compact = [
                batch_span,
                *(span for span in self._spans(batch_id) if span.start in latest_span),
            ]
            self._write(
                self._read(spans_to_compact, batch_df).hint("rebalance", self.day),
                latest_span,
            )
        return stored_df

    def _spans(self, num_batches: int) -> list[range]:
        """Return the fewest stored spans that cover the first ``num_batches`` batches, newest first."""
        spans = []
        while num_batches:
            length = 1
            while num_batches % (length * self.merge_every) == 0:
                length *= self.merge_every
            spans.append(range(num_batches - length, num_batches))
            num_batches -= length
        return spans

    def _on_a_day_of(self, df: DataFrame) -> Column:
        """Build a predicate on the dates in ``df`` so the scan can skip files for other dates."""
        epoch_days = [
            day
            for (day,) in df.select(F.unix_date(self.day))
            .distinct()
            .take(_MAX_FILTER_DAYS + 1)
        ]
        if len(epoch_days) > _MAX_FILTER_DAYS:
            return F.lit(True)
        # Build the list as one SQL string so it reaches the JVM in a single call.
        dates_sql = ", ".join(
            f"date_from_unix_date({day})" for day in epoch_days if day is not None
        )
        return F.expr(f"`{self.day}` IN ({dates_sql or 'NULL'})") | (
            F.col(self.day).isNull() & F.lit(None in epoch_days)
        )

    def _write(self, df: DataFrame, span: range) -> DataFrame:
        with versions.adding(df.sparkSession, self._folder_of(span)) as folder:
            return files.write_parquet(df, folder)

    def _read(self, spans: Sequence[range], template_df: DataFrame) -> DataFrame:
        span_versions = [
            versions.latest(template_df.sparkSession, self._folder_of(span))
            for span in spans
        ]
        if None in span_versions:
            raise ValueError(
                f"{self.folder} lacks earlier batches of the stream. Start it in a new output folder"
            )
        return files.read_parquet(
            template_df.sparkSession,
            template_df.schema,
            [version.folder for version in span_versions],
        )

    def _folder_of(self, span: range) -> str:
        return files.join_path(self.folder, f"batches={span[0]}-{span[-1]}")
