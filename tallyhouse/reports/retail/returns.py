"""Reports on returned orders and the free orders granted as compensation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import MONEY, ratio
from tallyhouse.operators.joins import skew_join, lookup
from tallyhouse.reports.orders import (
    deduplicate_orders,
    order_values,
    filter_with_customer_and_date,
)
from tallyhouse.storage.scratch import materialize

_CUSTOMER_DATE_KEY = ["customer_id", "order_date"]


def returns_with_customer(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each returned line to the customer of every matching order row. Unmatched lines get a null customer."""
    returns = lines.filter("returned").select("row_id", "order_id", "next_order_free")
    order_customers = orders.select("order_id", "customer_id")
    joined = skew_join(
        returns,
        order_customers,
        "order_id",
        "left",
        left_keys=returns,
        right_keys=order_customers,
    )
    return joined.select("row_id", "customer_id", "order_id", "next_order_free")


def return_rates(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the return rate and the total, returned and compensated order counts per state and shipping mode."""
    returns = (
        lines.filter("returned")
        .groupBy("order_id")
        .agg(F.count_if("next_order_free").alias("free_lines"))
    )
    return (
        deduplicate_orders(orders)
        .join(returns, "order_id", "left")
        .groupBy("delivery_state", "shipping_mode")
        .agg(
            F.count("*").alias("orders"),
            F.count("free_lines").alias("returned_orders"),
            F.count_if(F.col("free_lines") > 0).alias("free_orders"),
        )
        .withColumn("return_rate", ratio(F.col("returned_orders"), F.col("orders")))
    )


def free_next_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """For each order whose returns earned a free order, report the ``status``, the free order and its value.

    The free order is the customer's first order on a later date; grants from the same date share it. The status is
    ``used`` if that order exists and ``owed`` otherwise. It is ``untraceable`` if the granting order is a guest order,
    has no date or is missing from ``orders``. Lines with a null order ID are ignored.
    """
    grants = (
        lines.filter("returned AND next_order_free AND order_id IS NOT NULL")
        .select("order_id")
        .distinct()
    )
    order_headers = deduplicate_orders(
        orders.select("order_id", *_CUSTOMER_DATE_KEY)
    ).drop("copies")
    granting_orders = materialize(
        grants.join(order_headers, "order_id", "left").toDF(
            "granting_order_id", *_CUSTOMER_DATE_KEY
        ),
        "grants",
    )
    # Each window partition has one row per date, regardless of how many orders the customer places.
    customer_window = Window.partitionBy("customer_id").orderBy("free_order_date")
    next_orders = (
        filter_with_customer_and_date(orders)
        .groupBy("customer_id", F.col("order_date").alias("free_order_date"))
        .agg(F.min("order_id").alias("order_id"))
        .withColumn("order_date", F.lag("free_order_date").over(customer_window))
        .join(
            granting_orders.select(*_CUSTOMER_DATE_KEY).distinct(),
            _CUSTOMER_DATE_KEY,
            "left_semi",
        )
        .join(order_values(lines), "order_id", "left")
    )
    is_traceable = F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    status = (
        F.when(~is_traceable, "untraceable")
        .when(F.col("order_id").isNull(), "owed")
        .otherwise("used")
    )
    return lookup(granting_orders, next_orders, _CUSTOMER_DATE_KEY).select(
        "granting_order_id",
        *_CUSTOMER_DATE_KEY,
        status.alias("status"),
        F.col("order_id").alias("free_order_id"),
        "free_order_date",
        F.col("order_value").cast(MONEY).alias("free_order_value"),
    )
