"""Approximate distinct customer counts using HyperLogLog sketches.

Each task shuffles one sketch per group instead of one row per customer, so the final aggregation
is not skewed even when one state has a third of the orders.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.reports.orders import filter_with_customer_and_date

# A sketch has 2**15 registers: at most 32 KiB, for a standard error of 0.6%. Small counts are exact.
HLL_LG_CONFIG_K = 15


def _customer_sketch() -> Column:
    return F.hll_sketch_agg("customer_id", HLL_LG_CONFIG_K)


def approx_customer_reach(orders: DataFrame) -> DataFrame:
    """Return the exact order row count and estimated distinct customers per state and shipping mode."""
    return orders.groupBy("delivery_state", "shipping_mode").agg(
        F.count("*").alias("nr_of_orders"),
        F.hll_sketch_estimate(_customer_sketch()).alias("approx_customers"),
    )


def monthly_customer_sketches(orders: DataFrame) -> DataFrame:
    """Build one ``customers`` sketch per state and calendar month, to be stored and merged later."""
    return (
        filter_with_customer_and_date(orders)
        .groupBy("delivery_state", F.trunc("order_date", "month").alias("month_start"))
        .agg(_customer_sketch().alias("customers"))
    )


def merge_sketches(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two sets of monthly sketches. Overlapping orders are not double-counted."""
    combined = left.unionByName(right)
    return combined.groupBy("delivery_state", "month_start").agg(
        F.hll_union_agg("customers").alias("customers")
    )


def rolling_customers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct customers per state from monthly sketches."""
    month_index = F.year("month_start") * 12 + F.month("month_start")
    # The window holds one row per month, regardless of the state's order volume.
    trailing_year_window = (
        Window.partitionBy("delivery_state").orderBy(month_index).rangeBetween(-11, 0)
    )
    return sketches.select(
        "delivery_state",
        "month_start",
        F.hll_sketch_estimate("customers").alias("approx_customers_month"),
        F.hll_sketch_estimate(
            F.hll_union_agg("customers").over(trailing_year_window)
        ).alias("approx_customers_12m"),
    )
