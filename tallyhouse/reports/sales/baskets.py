"""Market basket analysis: product pair co-occurrence and lift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_join, lookup, lookup_each
from tallyhouse.storage.scratch import materialize

# Default minimum support: the number of orders that must contain a pair for it to be reported.
MIN_PAIR_ORDERS = 5

_PAIR_SIDES = ("first", "second")
_MASK_BITS = 63


def products_ordered_together(
    lines: DataFrame, min_orders: int = MIN_PAIR_ORDERS
) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` orders, with each product's order count and the ``lift``.

    Only lines with a positive quantity count. Two optimizations prune candidate pairs without changing the
    result. First, products in fewer than ``min_orders`` orders cannot form a frequent pair. Second, every
    frequent pair also occurs outside the ``min_orders - 1`` largest orders, so those orders (up to ``_MASK_BITS``)
    are excluded from the self-join. A per-product bitmask records which of them contain the product.
    """
    if min_orders < 1:
        raise ValueError("A pair must be in at least one order")
    order_products = (
        lines.filter(F.col("quantity") > 0).select("order_id", "product_id").dropna()
    )
    basket_items = materialize(order_products.distinct(), "baskets")
    basket_sizes = materialize(basket_items.groupBy("order_id").count(), "basket-sizes")
    largest_order_ids = [
        row.order_id
        for row in basket_sizes.orderBy(F.desc("count")).take(
            min(min_orders - 1, _MASK_BITS)
        )
    ]
    mask_position = F.array_position(
        F.lit(largest_order_ids).cast("array<bigint>"), F.col("order_id")
    )
    mask = F.bit_or(
        F.when(
            mask_position > 0,
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), (mask_position - 1).cast("int")
            ),
        )
    )
    frequent_products = basket_items.groupBy("product_id").agg(
        F.count("*").alias("orders"), F.coalesce(mask, F.lit(0)).alias("mask")
    )
    frequent_products = materialize(
        frequent_products.filter(F.col("orders") >= min_orders), "basket-products"
    )

    candidate_items = lookup(
        basket_items.filter(mask_position == 0),
        frequent_products,
        "product_id",
        "left_semi",
    )
    first, second = (
        candidate_items.withColumnRenamed("product_id", f"{side}_product_id")
        for side in _PAIR_SIDES
    )
    pair_counts = (
        skew_join(
            first, second, "order_id", left_keys=basket_items.filter(mask_position == 0)
        )
        .filter("first_product_id < second_product_id")
        .groupBy("first_product_id", "second_product_id")
        .count()
    )
    product_lookups = {
        f"{side}_product_id": frequent_products.toDF(
            *(f"{side}_{name}" for name in frequent_products.columns)
        )
        for side in _PAIR_SIDES
    }
    pair_orders = F.col("count") + F.bit_count(
        F.col("first_mask").bitwiseAND(F.col("second_mask"))
    )
    expected_pair_orders = (
        F.col("first_orders").cast("double")
        * F.col("second_orders")
        / basket_sizes.agg(F.count("*")).scalar()
    )
    return (
        lookup_each(materialize(pair_counts, "basket-pairs"), product_lookups, "inner")
        .filter(pair_orders >= min_orders)
        .select(
            *product_lookups,
            pair_orders.alias("pair_orders"),
            "first_orders",
            "second_orders",
        )
        .withColumn("lift", F.col("pair_orders") / expected_pair_orders)
    )
