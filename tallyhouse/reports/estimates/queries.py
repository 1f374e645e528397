"""Entry points that run the approximate reports against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.reports.estimates import reach, sales
from tallyhouse.sources.arrivals import (
    read_table_files,
    get_table_signatures,
    find_changed_files,
)
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.storage.outputs import read_last_input_signatures, new_run, read_output


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per state and shipping mode."""
    return reach.approx_customer_reach(read_table(spark, data_dir, "shop_orders"))


def approx_rolling_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a customer sketch per state and month, and merge them into trailing 12-month estimates.

    Subsequent runs read only new and changed files, regardless of their order dates, and merge them into the
    previous run's sketches. Sketches do not support deletes; for a full refresh, use a new ``output_dir``.
    """
    job = "approx_rolling_customers"
    table = "monthly_sketches"
    processed_files = (
        read_last_input_signatures(spark, output_dir, job) if output_dir else {}
    )
    current_files = get_table_signatures(spark, data_dir, "shop_orders")
    if processed_files and not find_changed_files(current_files, processed_files):
        return reach.rolling_customers(read_output(spark, output_dir, job, table))
    sketches = reach.monthly_customer_sketches(
        read_table_files(
            spark,
            data_dir,
            "shop_orders",
            find_changed_files(current_files, processed_files),
        )
    )
    if processed_files:
        sketches = reach.merge_sketches(
            read_output(spark, output_dir, job, table), sketches
        )
    with new_run(spark, output_dir, job) as run:
        stored_sketches = run.write(table, sketches)
        run.note_inputs(current_files)
    return reach.rolling_customers(stored_sketches)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 order values per state."""
    return sales.approx_order_value_quantiles(
        *read_tables(spark, data_dir, "shop_orders", "order_lines")
    )


def approx_popular_products(
    spark: SparkSession, data_dir: str, share: float = sales.BEST_SELLER_SHARE
) -> DataFrame:
    """Estimate each year's best sellers without counting every product."""
    return sales.approx_popular_products(
        read_table(spark, data_dir, "order_lines"), share
    )
