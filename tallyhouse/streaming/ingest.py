"""Streaming ingestion of the restaurants' exports.

Valid lines are appended to one typed table per file, and invalid lines to the quarantine table. Tables
are append-only: a corrected line becomes a new row. Each batch also stores its line counts per
destination, so totals can be computed without rescanning the tables.
"""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.rows import union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources import export_files, exports
from tallyhouse.sources.exports import QUARANTINE
from tallyhouse.sources.layouts import ALL_LAYOUTS
from tallyhouse.storage import files
from tallyhouse.storage.append_table import LOAD_COLUMN, AppendTable
from tallyhouse.streaming.runner import StreamRun


def ingested_tables(spark: SparkSession, job_folder: str) -> dict[str, AppendTable]:
    """Return the ten typed tables and the quarantine table by name. A batch adds one load to each table it has lines for."""
    schemas = {layout.table: exports.typed_schema(layout) for layout in ALL_LAYOUTS}
    schemas[QUARANTINE] = exports.QUARANTINE_SCHEMA
    return {
        name: AppendTable(spark, files.join_path(job_folder, name), schema)
        for name, schema in schemas.items()
    }


def _counts_table(spark: SparkSession, job_folder: str) -> AppendTable:
    schema = "drop_id bigint, file_name string, destination string, lines bigint"
    return AppendTable(spark, files.join_path(job_folder, "line_counts"), schema)


def _count_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy("drop_id", "file_name", "destination").agg(
        F.count("*").alias("lines")
    )


def _append_batch(
    tables: dict[str, AppendTable], counts: AppendTable, raw: DataFrame, batch_id: int
) -> None:
    # Persist so validation runs once for all eleven tables. A lost block is recomputed from its source file.
    validated_df = exports.validate_lines(raw).persist()
    lines_by_table = {
        name: validated_df.filter(F.col("destination") == name) for name in tables
    }
    try:
        output_dfs = {
            layout.table: exports.to_typed_rows(lines_by_table[layout.table], layout)
            for layout in ALL_LAYOUTS
        }
        output_dfs[QUARANTINE] = exports.to_quarantine_rows(lines_by_table[QUARANTINE])
        load_id = str(batch_id)
        observation = Observation()
        batch_counts_df = _count_lines(validated_df).observe(
            observation, F.collect_set("destination").alias("filled")
        )
        # Commit the counts only after all the lines they cover have been written.
        with counts.appending(batch_counts_df, load_id):
            append_tasks = [
                partial(tables[name].append, output_dfs[name], load_id)
                for name in observation.get["filled"]
            ]
            run_concurrently(raw.sparkSession, append_tasks)
    finally:
        validated_df.unpersist()


def _sum_line_counts(tables: dict[str, AppendTable], counts: AppendTable) -> DataFrame:
    """Sum the stored line counts. Loads without counts, e.g. from an interrupted batch, are counted from their rows."""
    file_names = {layout.table: F.lit(layout.file_name) for layout in ALL_LAYOUTS} | {
        QUARANTINE: F.col("file_name")
    }
    count_dfs = [counts.read().drop(LOAD_COLUMN)]
    counted_loads = counts.loads()
    for name, table in tables.items():
        if uncounted_loads := [
            load_id for load_id in table.loads() if load_id not in counted_loads
        ]:
            uncounted_df = table.read().filter(F.col(LOAD_COLUMN).isin(uncounted_loads))
            count_dfs.append(
                _count_lines(
                    uncounted_df.withColumns(
                        {"file_name": file_names[name], "destination": F.lit(name)}
                    )
                )
            )
    rejected_count = F.when(
        F.col("destination") == QUARANTINE, F.col("lines")
    ).otherwise(0)
    return (
        union_all(count_dfs)
        .groupBy("drop_id", "file_name")
        .agg(
            F.sum(F.col("lines") - rejected_count).alias("valid_lines"),
            F.sum(rejected_count).alias("rejected_lines"),
        )
    )


def ingest_exports(raw: DataFrame, run: StreamRun) -> DataFrame:
    """Ingest a stream of raw lines and return the valid and rejected line counts per drop and file."""
    tables = ingested_tables(raw.sparkSession, run.folder)
    counts = _counts_table(raw.sparkSession, run.folder)
    run.process(raw, partial(_append_batch, tables, counts))
    return _sum_line_counts(tables, counts)


def ingest_export_files(spark: SparkSession, folder: str, run: StreamRun) -> DataFrame:
    """Like ``ingest_exports``, but for CSV files arriving under ``folder``."""
    tables = ingested_tables(spark, run.folder)
    counts = _counts_table(spark, run.folder)

    def process_batch(text_df: DataFrame, batch_id: int) -> None:
        _append_batch(
            tables,
            counts,
            export_files.assign_batch_line_ids(text_df, batch_id, folder),
            batch_id,
        )

    run.process(
        export_files.read_text(run.reader(spark, folder), folder), process_batch
    )
    return _sum_line_counts(tables, counts)
