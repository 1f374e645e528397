"""Customer order frequency and loyalty tier reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import percent
from tallyhouse.functions.orders import loyalty_tier
from tallyhouse.reports.orders import filter_with_customer_and_date

NO_TIER = "None"


def customer_loyalty_tiers(orders: DataFrame) -> DataFrame:
    """Return each customer's order row count and tier. Guests (null ID) are grouped as one customer."""
    counts = orders.groupBy("customer_id").agg(F.count("*").alias("orders"))
    return counts.withColumn("customer_type", loyalty_tier(F.col("orders")))


def order_frequency_histogram(orders: DataFrame) -> DataFrame:
    """Return the percentage of customers with each order count. Guests are not counted as customers."""
    histogram = (
        customer_loyalty_tiers(orders)
        .groupBy("orders")
        .agg(F.count("customer_id").alias("customers"))
    )
    # The unpartitioned window stays small: n orders produce fewer than sqrt(2n) distinct counts.
    total_customers = F.sum("customers").over(Window.partitionBy())
    return histogram.select(
        "orders",
        percent(F.col("customers"), total_customers).alias(
            "prc_distribution_of_customers"
        ),
    )


def loyalty_tier_moves(orders: DataFrame) -> DataFrame:
    """Count the customers who ordered in each year by tier transition, including unchanged tiers."""

    def get_tier_name(order_count: Column) -> Column:
        return F.coalesce(loyalty_tier(order_count), F.lit(NO_TIER))

    cumulative_window = Window.partitionBy("customer_id").orderBy("order_year")
    return (
        filter_with_customer_and_date(orders)
        .groupBy("customer_id", F.year("order_date").alias("order_year"))
        .agg(F.count_distinct("order_id").alias("in_year"))
        .withColumn("by_year_end", F.sum("in_year").over(cumulative_window))
        .groupBy(
            "order_year",
            get_tier_name(F.col("by_year_end") - F.col("in_year")).alias("from_type"),
            get_tier_name(F.col("by_year_end")).alias("to_type"),
        )
        .agg(F.count("*").alias("customers"))
    )
