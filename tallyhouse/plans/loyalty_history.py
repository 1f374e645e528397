"""Append-only snapshot history of customer loyalty tiers."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.reports.retail.loyalty import customer_loyalty_tiers
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.append_table import LOAD_COLUMN, AppendTable
from tallyhouse.storage.outputs import job_folder

_SCHEMA = "customer_id bigint, orders bigint, customer_type string, taken_at timestamp"


def get_loyalty_history_table(
    spark: SparkSession, output_dir: str | None
) -> AppendTable:
    """Return the history table, which stores each snapshot as one load."""
    return AppendTable(
        spark, job_folder(spark, output_dir, "loyalty_tier_snapshot"), _SCHEMA
    )


def append_snapshot(orders: DataFrame, history: AppendTable) -> DataFrame:
    """Append each customer's current tier to the history with a shared ``taken_at``, and return the new rows."""
    tiers = customer_loyalty_tiers(orders.filter(F.col("customer_id").isNotNull()))
    snapshot_id = str(uuid4())
    history.append(tiers.withColumn("taken_at", F.current_timestamp()), snapshot_id)
    return history.read().filter(F.col(LOAD_COLUMN) == snapshot_id)


def loyalty_tier_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot the loyalty tiers with this run's timestamp and return customer and order counts per tier."""
    snapshot = append_snapshot(
        read_table(spark, data_dir, "shop_orders"),
        get_loyalty_history_table(spark, output_dir),
    )
    return snapshot.groupBy("customer_type").agg(
        F.count("*").alias("customers"),
        F.sum("orders").alias("orders"),
        F.count_distinct("taken_at").alias("stamp_count"),
    )
