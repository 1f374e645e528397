"""Consistency checks on the shop's tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import coalesce_zero
from tallyhouse.operators.keys import audit_foreign_keys

# Maps each foreign key to the column it references.
FOREIGN_KEYS = {
    "shop_orders.customer_id": "shop_customers.customer_id",
    "order_lines.customer_id": "shop_customers.customer_id",
    "order_lines.order_id": "shop_orders.order_id",
    "order_lines.product_id": "products.product_id",
    "recipe.ing_id": "ingredient.ing_id",
    "recipe.recipe_id": "products.sku",
    "products.sku": "recipe.recipe_id",
    "employees.manager_id": "employees.employee_id",
}
AUDITED_TABLES = (
    "shop_orders",
    "shop_customers",
    "order_lines",
    "products",
    "recipe",
    "ingredient",
    "employees",
)


def orphan_key_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report null and orphan values for each of ``FOREIGN_KEYS``, given the ``AUDITED_TABLES`` by name."""
    return audit_foreign_keys(tables, FOREIGN_KEYS)


def order_line_conflicts(lines: DataFrame) -> DataFrame:
    """Find orders whose lines conflict on time, delivery or customer, or duplicate product, quantity and price.

    Multiple distinct counts in one aggregation would each shuffle a widened copy of every line. Three narrow
    aggregations are used instead; all end up partitioned by order ID, so joining them needs no extra shuffle.
    """
    lines_with_order_id = lines.filter(F.col("order_id").isNotNull())
    timestamp_counts = lines_with_order_id.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("created_at").alias("time_values"),
    )
    distinct_delivery_count = (
        F.max("delivery").cast("bigint") - F.min("delivery").cast("bigint") + 1
    )
    recipient_counts = lines_with_order_id.groupBy("order_id").agg(
        coalesce_zero(distinct_delivery_count).alias("delivery_values"),
        F.count_distinct("customer_id").alias("customer_values"),
    )
    duplicate_counts = (
        lines_with_order_id.groupBy("order_id", "product_id", "quantity", "sale_price")
        .agg((F.count("*") - 1).alias("repeats"))
        .filter(F.col("repeats") > 0)
        .groupBy("order_id")
        .agg(F.sum("repeats").alias("repeated_lines"))
    )
    has_conflict = F.greatest("time_values", "delivery_values", "customer_values") > 1
    return (
        timestamp_counts.join(recipient_counts, "order_id")
        .join(duplicate_counts, "order_id", "left")
        .withColumn("repeated_lines", coalesce_zero("repeated_lines"))
        .filter(has_conflict | (F.col("repeated_lines") > 0))
    )
