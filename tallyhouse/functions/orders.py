"""Business rules for orders that must be consistent across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum order count for each loyalty tier.
LOYALTY_TIERS = {"New": 1, "Regular": 2, "Loyal": 5, "Very Loyal": 10}


def loyalty_tier(order_count: Column) -> Column:
    """Return the loyalty tier for an order count, or null if there are no orders."""
    tier = F.lit(None).cast("string")
    for name, min_orders in LOYALTY_TIERS.items():
        tier = F.when(order_count >= min_orders, name).otherwise(tier)
    return tier


def line_value() -> Column:
    """Return the order line total, or null if its price or quantity is null."""
    return F.col("sale_price") * F.col("quantity")
