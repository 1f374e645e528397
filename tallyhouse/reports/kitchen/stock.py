"""Remaining stock and reorder reports, computed as opening stock minus ingredient usage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.reports.kitchen.recipes import ingredient_usage

# Default threshold: reorder an ingredient when its remaining weight is at or below this level.
REORDER_LEVEL = 0


def stock_weight() -> Column:
    """Return the stock weight (pack size times pack count) as a bigint, to avoid 32-bit overflow."""
    return F.col("ing_weight").cast("bigint") * F.col("stock_packs")


def needs_reorder(reorder_level: int = REORDER_LEVEL) -> Column:
    """Return whether ``remaining_weight`` is null or at or below the reorder level."""
    return F.coalesce(F.col("remaining_weight") <= reorder_level, F.lit(True))


def stock_remaining(
    lines: DataFrame, products: DataFrame, recipe: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Return usage, opening stock and remaining stock per ingredient used. Remaining stock may be negative.

    An all-null row indicates that some order lines have no matching recipe.
    """
    return (
        ingredient_usage(lines, products, recipe)
        .join(ingredients, "ing_id", "left")
        .select(
            "ing_id",
            "ing_name",
            "ordered_weight",
            stock_weight().alias("total_inv_weight"),
        )
        .withColumn(
            "remaining_weight", F.col("total_inv_weight") - F.col("ordered_weight")
        )
    )


def reorder_list(stock: DataFrame, reorder_level: int = REORDER_LEVEL) -> DataFrame:
    """Filter a stock report to the ingredients that need a reorder or a stock count."""
    return stock.filter(F.col("ing_id").isNotNull() & needs_reorder(reorder_level))
