"""Product sales reports. Returned lines and lines with a negative quantity are included."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# By default, a product is popular if it is on more lines than this.
POPULAR_LINES_THRESHOLD = 200


def product_units_sold(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Return units sold per product, with null rather than 0 for products that never sold."""
    # Spark runs this correlated subquery as one aggregate and a left join.
    matching_lines = lines.alias("line").filter(
        F.col("line.product_id") == F.col("product.product_id").outer()
    )
    units_sold = matching_lines.select(F.sum("quantity")).scalar()
    return products.alias("product").select(
        "product_id", units_sold.alias("units_sold")
    )


def products_ever_ordered(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the full records of products that appear on at least one order line."""
    return products.join(
        lines.select("product_id").distinct(), "product_id", "left_semi"
    )


def popular_products(
    lines: DataFrame, lines_over: int = POPULAR_LINES_THRESHOLD
) -> DataFrame:
    """Return product IDs that appear on more than ``lines_over`` lines with a non-null order ID."""
    counts = lines.groupBy("product_id").agg(F.count("order_id").alias("line_count"))
    return counts.filter(F.col("line_count") > lines_over)
