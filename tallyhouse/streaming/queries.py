"""Entry points for the streaming jobs that read the tables in a data folder.

Each job stores its tables and checkpoint in a folder named after it under ``output_dir``, and resumes
from there. Without an ``output_dir`` it does a trial run in a scratch folder. See ``StreamRun`` for ``every``.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.reports.kitchen.stock import REORDER_LEVEL
from tallyhouse.sources.export_files import RAW_TABLE, has_raw_table
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.storage.outputs import job_folder
from tallyhouse.streaming import ingest, ledger, shop
from tallyhouse.streaming.runner import StreamRun


def stream_control_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the ledger and maintain each load's control totals, ignoring redeliveries."""
    run = StreamRun(job_folder(spark, output_dir, "stream_control_totals"), every)
    return ledger.track_control_totals(run.follow(spark, data_dir, "finance_fact"), run)


def stream_budget_variance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the ledger and maintain the budget variance per month and P&L line."""
    run = StreamRun(job_folder(spark, output_dir, "stream_budget_variance"), every)
    postings = run.follow(spark, data_dir, "finance_fact")
    return ledger.track_budget_variance(
        postings, *read_tables(spark, data_dir, "dim_date", "dim_account"), run
    )


def stream_duplicate_postings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the ledger and report a business key as soon as a duplicate arrives."""
    run = StreamRun(job_folder(spark, output_dir, "stream_duplicate_postings"), every)
    return ledger.track_duplicate_postings(
        run.follow(spark, data_dir, "finance_fact"), run
    )


def stream_loyalty_tiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the orders and maintain each customer's loyalty tier."""
    run = StreamRun(job_folder(spark, output_dir, "stream_loyalty_tiers"), every)
    return shop.track_loyalty_tiers(run.follow(spark, data_dir, "shop_orders"), run)


def stream_hourly_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the order lines and maintain sales totals per hour and menu category."""
    run = StreamRun(job_folder(spark, output_dir, "stream_hourly_sales"), every)
    order_lines = run.follow(spark, data_dir, "order_lines")
    return shop.track_hourly_sales(
        order_lines, read_table(spark, data_dir, "products"), run
    )


def stream_stock_remaining(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    reorder_level: int = REORDER_LEVEL,
) -> DataFrame:
    """Stream the order lines and deduct their ingredient usage from stock."""
    run = StreamRun(job_folder(spark, output_dir, "stream_stock_remaining"), every)
    order_lines = run.follow(spark, data_dir, "order_lines")
    lookup_tables = read_tables(spark, data_dir, "products", "recipe", "ingredient")
    return shop.track_stock(order_lines, *lookup_tables, run, reorder_level)


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the exports from a raw table or CSV files, and route each line to a typed table or to quarantine."""
    run = StreamRun(job_folder(spark, output_dir, "stream_csv_ingest"), every)
    if has_raw_table(spark, data_dir):
        return ingest.ingest_exports(run.follow(spark, data_dir, RAW_TABLE), run)
    return ingest.ingest_export_files(spark, data_dir, run)
