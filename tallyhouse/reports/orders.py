"""Shared order-level transformations for the shop reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.orders import line_value


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate orders by ``order_id``, recording each order's original row count in ``copies``.

    Rows with the same ID are exact duplicates, so grouping by the ID alone is enough. This also lets
    a downstream join on the ID avoid a second shuffle.
    """
    first_values = [
        F.first(name).alias(name) for name in orders.columns if name != "order_id"
    ]
    return orders.groupBy("order_id").agg(*first_values, F.count("*").alias("copies"))


def order_values(lines: DataFrame) -> DataFrame:
    """Compute ``order_value`` for each order that has a line with both price and quantity."""
    priced_lines = lines.filter(
        F.col("sale_price").isNotNull() & F.col("quantity").isNotNull()
    )
    return priced_lines.groupBy("order_id").agg(
        F.sum(line_value()).alias("order_value")
    )


def filter_with_customer_and_date(orders: DataFrame) -> DataFrame:
    """Keep orders with a non-null customer ID and order date, as required for customer history."""
    return orders.filter(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
