"""Incrementally loaded ledger tables.

Each run ingests the unprocessed ledger files, regardless of the dates they contain. Cost therefore
scales with the data added since the last run, and late-arriving postings are never missed.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import money_sum
from tallyhouse.functions.temporal import start_of_day
from tallyhouse.operators.rows import union_all
from tallyhouse.reports.finance import mart
from tallyhouse.reports.finance.ledger import BUSINESS_KEY, RECENCY
from tallyhouse.sources.arrivals import (
    read_table_files,
    get_table_signatures,
    find_changed_files,
)
from tallyhouse.sources.tables import SCHEMAS, read_tables
from tallyhouse.storage.append_table import LOAD_COLUMN, AppendTable
from tallyhouse.storage.merged_table import MergedTable
from tallyhouse.storage.outputs import job_folder
from tallyhouse.storage.scratch import materialize

# Default cutoff: postings loaded before this date are the backlog, and the rest are the latest load.
LATEST_LOAD_START = date(2025, 12, 1)

_LEDGER, *_DIMENSIONS = mart.SOURCE_TABLES
_BACKLOG, _LATEST = "backlog", "latest"


def _loaded_since(day: date) -> Column:
    return F.col("loaded_at") >= start_of_day(F.lit(day))


def get_current_postings_table(
    spark: SparkSession, output_dir: str | None
) -> MergedTable:
    """Return the fact table of the most recently loaded posting per business key, partitioned by posting month."""
    return MergedTable(
        spark,
        job_folder(spark, output_dir, "finance_fact_upsert"),
        SCHEMAS[_LEDGER],
        keys=BUSINESS_KEY,
        recency=RECENCY,
        partition_name="posting_month",
        partition=F.coalesce(
            F.trunc("posting_date", "month").cast("string"), F.lit("undated")
        ),
    )


def finance_fact_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    latest_from: date = LATEST_LOAD_START,
) -> DataFrame:
    """Upsert new and changed ledger files into the deduplicated fact table and return it.

    The first run merges the backlog, loaded before ``latest_from``, and then the rest. Later runs merge once.
    """
    table = get_current_postings_table(spark, output_dir)
    current_files = get_table_signatures(spark, data_dir, _LEDGER)
    if changed_files := find_changed_files(current_files, table.inputs()):
        postings = read_table_files(spark, data_dir, _LEDGER, changed_files)
        if not table.partitions():
            table.merge(postings.filter(~_loaded_since(latest_from)))
            postings = postings.filter(_loaded_since(latest_from))
        table.merge(postings, current_files)
    return table.read().select(*BUSINESS_KEY, "posting_id", "amount", "loaded_at")


def get_mart_table(spark: SparkSession, output_dir: str | None) -> AppendTable:
    """Return the BI fact table. Each load appends files to the affected month partitions without rewriting any."""
    folder = job_folder(spark, output_dir, "finance_mart_incremental")
    return AppendTable(spark, folder, mart.SCHEMA, partition_by=["year_month"])


def _load_type() -> Column:
    return F.substring_index(LOAD_COLUMN, "-", -1)


def _find_missing_rows(
    table: AppendTable, wanted: dict[str, DataFrame]
) -> dict[str, DataFrame] | None:
    """Return the rows missing from the table per load type, or None if it has rows beyond those in ``wanted``."""
    existing = table.read().withColumn(LOAD_COLUMN, _load_type())
    expected = (
        df.withColumns({LOAD_COLUMN: F.lit(load_type), "lacking": F.lit(1)})
        for load_type, df in wanted.items()
    )
    signed_rows = union_all([existing.withColumn("lacking", F.lit(-1)), *expected])
    diff = (
        signed_rows.groupBy(*existing.columns)
        .agg(F.sum("lacking").alias("lacking"))
        .filter("lacking != 0")
    )
    diff = materialize(diff, "mart-differences")
    if not diff.filter("lacking < 0").isEmpty():
        return None
    missing = diff.withColumn("lacking", F.explode(F.sequence(F.lit(1), "lacking")))
    return {
        load_type: missing.filter(F.col(LOAD_COLUMN) == load_type).drop(
            LOAD_COLUMN, "lacking"
        )
        for load_type in wanted
    }


def _sync_table(table: AppendTable, data_dir: str, latest_from: date) -> None:
    processed = table.inputs()
    current = get_table_signatures(table.spark, data_dir, _LEDGER)
    if processed == current:
        return
    is_append_only = processed is not None and processed.items() <= current.items()
    postings = read_table_files(
        table.spark,
        data_dir,
        _LEDGER,
        find_changed_files(current, processed if is_append_only else {}),
    )
    batches = {
        _BACKLOG: postings.filter(~_loaded_since(latest_from)),
        _LATEST: postings.filter(_loaded_since(latest_from)),
    }
    dimensions = read_tables(table.spark, data_dir, *_DIMENSIONS)
    expected = {
        load_type: mart.finance_mart(df, *dimensions)
        for load_type, df in batches.items()
    }

    missing = expected if is_append_only else _find_missing_rows(table, expected)
    loads = missing or expected
    full_refresh = missing is None
    load_number = 0 if missing is None else len(table.loads())
    if full_refresh or not loads[_BACKLOG].isEmpty():
        table.append(loads[_BACKLOG], f"{load_number}-{_BACKLOG}", alone=full_refresh)
    table.append(loads[_LATEST], f"{load_number}-{_LATEST}", current)


def finance_mart_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    latest_from: date = LATEST_LOAD_START,
) -> DataFrame:
    """Append new ledger files to the BI fact table and return its totals per month and scenario.

    Postings loaded before ``latest_from`` are written first; the rest are counted in ``second_load_rows``.
    Existing rows keep their dimension values; to restate them, use a new ``output_dir``.

    If a processed file was modified or deleted, the table is reconciled against the whole ledger. Missing
    rows are appended, and a full refresh happens only if the table has rows that are no longer in the ledger.
    """
    table = get_mart_table(spark, output_dir)
    _sync_table(table, data_dir, latest_from)
    return (
        table.read()
        .groupBy("year_month", "scenario")
        .agg(
            F.count("*").alias("rows_cnt"),
            F.count_if(_load_type() == _LATEST).alias("second_load_rows"),
            money_sum("amount_pnl").alias("amount_pnl"),
        )
    )
