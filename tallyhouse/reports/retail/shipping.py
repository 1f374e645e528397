"""Order reports by shipping mode."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import percent, percent_label
from tallyhouse.reports.retail.places import CITY

# By default, a state is large if it has more customers than this.
LARGE_STATE_CUSTOMERS = 100


def shipping_mode_reach(orders: DataFrame, city: str = CITY) -> DataFrame:
    """Count orders and distinct customers per shipping mode in the given city."""
    return (
        orders.filter(F.col("delivery_city") == city)
        .groupBy("shipping_mode")
        .agg(
            F.count("*").alias("nr_of_orders"),
            F.count_distinct("customer_id").alias("nr_of_customers"),
        )
    )


def _mode_counts(orders: DataFrame) -> DataFrame:
    """Count orders per non-null state and shipping mode, and sum those counts into a state total."""
    return (
        orders.filter(F.col("delivery_state").isNotNull())
        .groupBy("delivery_state", "shipping_mode")
        .agg(F.count("*").alias("mode_orders"))
        .withColumn(
            "state_orders",
            F.sum("mode_orders").over(Window.partitionBy("delivery_state")),
        )
    )


def large_state_mode_counts(orders: DataFrame, customers_over: int) -> DataFrame:
    """Return ``mode_orders`` and ``state_orders`` for states with more than ``customers_over`` customers."""
    customer_counts = orders.groupBy("delivery_state").agg(
        F.count_distinct("customer_id").alias("customers")
    )
    large_states = customer_counts.filter(F.col("customers") > customers_over)
    return _mode_counts(orders).join(large_states, "delivery_state", "left_semi")


def formatted_mode_shares(mode_counts: DataFrame) -> DataFrame:
    """Return order counts sorted by state and mode, with each mode's share as a percentage string."""
    return mode_counts.select(
        "delivery_state",
        "shipping_mode",
        F.col("state_orders").alias("nr_of_orders_ds"),
        F.col("mode_orders").alias("nr_of_orders"),
        percent_label(F.col("mode_orders"), F.col("state_orders")).alias(
            "ds_ratio_percent"
        ),
    ).orderBy("delivery_state", "shipping_mode")


def mode_shares_with_totals(mode_counts: DataFrame, orders: DataFrame) -> DataFrame:
    """Return order counts per state and mode, with the total count of ``orders`` and each mode's numeric share."""
    return mode_counts.select(
        "delivery_state",
        "shipping_mode",
        F.col("mode_orders").alias("orders_ds_sm"),
        F.col("state_orders").alias("orders_ds"),
        orders.agg(F.count("*")).scalar().alias("total_orders"),
        percent(F.col("mode_orders"), F.col("state_orders")).alias("ds_ratio_percent"),
    )


def shipping_share_by_state(orders: DataFrame) -> DataFrame:
    """Return each shipping mode's share of a state's orders as a string. Orders with a null state are excluded."""
    return formatted_mode_shares(_mode_counts(orders))


def shipping_share_large_states(
    orders: DataFrame, customers_over: int = LARGE_STATE_CUSTOMERS
) -> DataFrame:
    """Return ``shipping_share_by_state`` for states with more than ``customers_over`` customers."""
    return formatted_mode_shares(large_state_mode_counts(orders, customers_over))


def shipping_share_with_totals(
    orders: DataFrame, customers_over: int = LARGE_STATE_CUSTOMERS
) -> DataFrame:
    """Return numeric shipping mode shares for large states, with a grand total across all states."""
    return mode_shares_with_totals(
        large_state_mode_counts(orders, customers_over), orders
    )
