"""Approximate order value quantiles and best sellers, using sketches that stay small as the data grows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import MONEY
from tallyhouse.operators.joins import lookup
from tallyhouse.reports.orders import deduplicate_orders, order_values
from tallyhouse.storage.scratch import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000
# Amounts below this limit keep cent precision as doubles.
_DOUBLE_PRECISION_LIMIT = 1e13

# Default minimum share of a year's order lines for a product to be a best seller.
BEST_SELLER_SHARE = 0.01
# Sketch counters per potential best seller. This keeps the count error below 5% of the
# minimum best-seller count.
_SKETCH_COUNTERS_PER_ITEM = 64
# Given that error bound, scaling the share threshold by this factor avoids false negatives.
_REPORTING_MARGIN = 0.9


def _refine_quantiles(
    priced_orders: DataFrame, coarse_estimates: DataFrame
) -> DataFrame:
    """Among the order values that round to each estimate as a double, select the one nearest the target rank."""
    double_value = F.col("order_value").cast("double")
    value = F.col("value")
    orders_up_to_estimate = lookup(
        priced_orders, coarse_estimates, "state", "inner"
    ).filter(double_value <= F.col("estimate"))
    candidate = F.when(double_value == F.col("estimate"), F.col("order_value")).alias(
        "value"
    )
    reaches_rank = F.sum("count").over(
        Window.partitionBy("state", "name").orderBy(value)
    ) >= F.col("rank")
    ranked = (
        orders_up_to_estimate.groupBy("state", "name", "rank", candidate)
        .count()
        .withColumn("reached", reaches_rank)
    )
    refined_value = F.coalesce(F.min(F.when(F.col("reached"), value)), F.max(value))
    return ranked.groupBy("state", "name").agg(refined_value.alias("value"))


def approx_order_value_quantiles(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the orders with a priced line per state, and estimate the ``QUANTILES`` of their values.

    Each quantile is an actual order value. The sketch stores doubles, so a state needs a second pass
    if one of its quantiles is too large to keep cent precision as a double.
    """
    priced_orders = deduplicate_orders(orders).join(order_values(lines), "order_id")
    # Wrap the state in a struct to make the join key null-safe.
    priced_orders = priced_orders.withColumn("state", F.struct("delivery_state"))
    percentiles = F.percentile_approx(
        F.col("order_value").cast("double"), list(QUANTILES.values()), RANK_ACCURACY
    )
    estimates = (percentiles[index].alias(name) for index, name in enumerate(QUANTILES))
    state_stats = materialize(
        priced_orders.groupBy("state").agg(F.count("*").alias("orders"), *estimates),
        "quantiles",
    )

    quantile_columns = {name: F.col(name).cast(MONEY) for name in QUANTILES}
    coarse_estimates = state_stats.unpivot(
        ["state", "orders"], None, "name", "estimate"
    ).filter(F.abs("estimate") >= _DOUBLE_PRECISION_LIMIT)
    if not coarse_estimates.isEmpty():
        probabilities = (
            F.when(F.col("name") == name, probability)
            for name, probability in QUANTILES.items()
        )
        target_rank = F.coalesce(*probabilities) * F.col("orders")
        quantile_map = F.map_from_entries(
            F.collect_list(F.struct("name", "value"))
        ).alias("exact")
        refined = (
            _refine_quantiles(
                priced_orders, coarse_estimates.withColumn("rank", target_rank)
            )
            .groupBy("state")
            .agg(quantile_map)
        )
        state_stats = state_stats.join(refined, "state", "left")
        quantile_columns = {
            name: F.coalesce(F.col("exact")[name].cast(MONEY), column)
            for name, column in quantile_columns.items()
        }
    return state_stats.select(
        "state.*",
        "orders",
        *(column.alias(name) for name, column in quantile_columns.items()),
    )


def approx_popular_products(
    lines: DataFrame, min_share: float = BEST_SELLER_SHARE
) -> DataFrame:
    """Return every product on at least ``min_share`` of a year's order lines, and possibly some just below it.

    Uses one frequent-items sketch per year instead of counting every product in the catalog.
    """
    k = int(1 / (_REPORTING_MARGIN * min_share)) + 1
    top_products = F.call_function(
        "approx_top_k",
        F.col("product_id"),
        F.lit(k),
        F.lit(k * _SKETCH_COUNTERS_PER_ITEM),
    )
    return (
        lines.filter(
            F.col("product_id").isNotNull()
            & F.col("order_id").isNotNull()
            & F.col("created_at").isNotNull()
        )
        .groupBy(F.year("created_at").alias("order_year"))
        .agg(top_products.alias("leaders"), F.count("*").alias("year_lines"))
        .select(
            "order_year",
            F.inline("leaders").alias("product_id", "approx_lines"),
            "year_lines",
        )
        .filter(
            F.col("approx_lines") >= _REPORTING_MARGIN * min_share * F.col("year_lines")
        )
    )
