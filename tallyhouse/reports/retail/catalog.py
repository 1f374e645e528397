"""List price statistics and name search for the product catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import money_sum, divide_and_round

# Default patterns: a prefix, a suffix, a single-character wildcard, and names with a literal % or _.
NAME_PATTERNS = ("Smoky%", "%soup", "Cr_me %", "%20!%%", "%!_%")
PATTERN_ESCAPE = "!"


def catalog_total_price(products: DataFrame) -> DataFrame:
    """Return a single row with the sum of all list prices."""
    return products.agg(money_sum("product_price").alias("total_price"))


def price_stats_by_group(products: DataFrame) -> DataFrame:
    """Return the total, average, minimum and maximum list price per product group."""
    avg_price = divide_and_round(
        F.sum("product_price"), F.count("product_price"), places=2
    )
    return products.groupBy("group_id").agg(
        money_sum("product_price").alias("total_price"),
        avg_price.cast("decimal(10,2)").alias("avg_price"),
        F.min("product_price").alias("min_price"),
        F.max("product_price").alias("max_price"),
    )


def product_name_search(
    products: DataFrame, patterns: Sequence[str] = NAME_PATTERNS
) -> DataFrame:
    """Return one row per ``LIKE`` pattern and product whose full name matches it, using a single scan.

    ``!`` escapes a following ``%``, ``_`` or ``!``. Matching is sensitive to case and whitespace.
    """
    matches = F.array(
        *(
            F.when(F.like("item_name", F.lit(pattern), F.lit(PATTERN_ESCAPE)), pattern)
            for pattern in patterns
        )
    )
    candidates = products.select(
        F.explode(matches).alias("name_pattern"), "product_id", "item_name"
    )
    return candidates.filter(F.col("name_pattern").isNotNull())
