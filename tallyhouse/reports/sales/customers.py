"""Customer reports by order frequency and order value.

Lines are pre-aggregated per order, and orders per customer, before joining to other tables. A skewed
customer or order key therefore reaches each join as a single row.

The few customers above a threshold are materialized before being joined to their names. Once their size is
known they can be broadcast, which avoids shuffling the customer table.
"""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import money_sum, coalesce_zero, ratio
from tallyhouse.functions.orders import line_value, loyalty_tier
from tallyhouse.functions.temporal import in_year
from tallyhouse.operators.joins import lookup, flag_known_keys
from tallyhouse.operators.ranking import accumulate_descending
from tallyhouse.operators.rows import sort_findings
from tallyhouse.reports.orders import deduplicate_orders, order_values
from tallyhouse.storage.scratch import materialize

# Default report parameters.
SALES_YEAR = 2024
YEARLY_ORDERS_THRESHOLD = 20
HIGH_VALUE_THRESHOLD = 250_000
LIFETIME_ORDERS_THRESHOLD = 100
KEY_CUSTOMER_YEAR = 2025
KEY_CUSTOMER_MIN_ORDERS = 5
KEY_CUSTOMER_VALUE_THRESHOLD = 10_000

_CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name"]
_LINE_AMOUNT_COLUMNS = ["order_id", "product_id", "sale_price", "quantity"]


def _order_counts(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(F.count("*").alias("order_count"))


def _find_frequent_customers(orders: DataFrame, orders_over: int) -> DataFrame:
    return materialize(
        _order_counts(orders).filter(F.col("order_count") > orders_over),
        "frequent-customers",
    )


def _filter_by_years(orders: DataFrame, *years: int) -> DataFrame:
    return orders.filter(
        reduce(or_, (in_year(F.col("order_date"), year) for year in years))
    )


def _distinct_orders_with_customer(orders: DataFrame) -> DataFrame:
    return deduplicate_orders(orders.filter(F.col("customer_id").isNotNull()))


def customer_order_counts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each customer's order row count, or 0 for customers with no orders."""
    customers_with_counts = customers.join(_order_counts(orders), "customer_id", "left")
    return customers_with_counts.select(
        "customer_id", coalesce_zero("order_count").alias("order_count")
    )


def frequent_customers(
    customers: DataFrame,
    orders: DataFrame,
    orders_over: int = LIFETIME_ORDERS_THRESHOLD,
) -> DataFrame:
    """Return the name and order count of customers with more than ``orders_over`` order rows in total."""
    return customers.select(*_CUSTOMER_COLUMNS).join(
        _find_frequent_customers(orders, orders_over), "customer_id"
    )


def frequent_customers_in_year(
    customers: DataFrame,
    orders: DataFrame,
    year: int = SALES_YEAR,
    orders_over: int = YEARLY_ORDERS_THRESHOLD,
) -> DataFrame:
    """Return the full records of customers with more than ``orders_over`` order rows in ``year``."""
    return customers.join(
        _find_frequent_customers(_filter_by_years(orders, year), orders_over),
        "customer_id",
        "left_semi",
    )


def yearly_spending(
    orders: DataFrame,
    lines: DataFrame,
    years: Collection[int],
    products: DataFrame | None = None,
) -> DataFrame:
    """Return ``order_count``, ``total_value`` and, if ``products`` is given, ``catalog_value`` per customer and year.

    Orders without lines are still counted. Each duplicate order row adds the order's line values again.
    """
    line_amounts = lines.select(*_LINE_AMOUNT_COLUMNS)
    value_exprs = {"total_value": line_value()}
    if products is not None:
        line_amounts = flag_known_keys(
            line_amounts, products, "product_id", "in_catalog"
        )
        value_exprs["catalog_value"] = F.when(F.col("in_catalog"), line_value())
    order_totals = line_amounts.groupBy("order_id").agg(
        *(F.sum(expr).alias(name) for name, expr in value_exprs.items())
    )
    sums_with_duplicates = (
        money_sum(F.col(name) * F.col("copies")).alias(name) for name in value_exprs
    )
    return (
        deduplicate_orders(_filter_by_years(orders, *years))
        .join(order_totals, "order_id", "left")
        .groupBy("customer_id", F.year("order_date").alias("year"))
        .agg(F.count("*").alias("order_count"), *sums_with_duplicates)
    )


def select_high_value_customers(
    spending: DataFrame, year: int, value_over: int
) -> DataFrame:
    """Build the ``high_value_customers`` report from the output of ``yearly_spending``."""
    high_spenders = spending.filter(
        (F.col("year") == year) & (F.col("catalog_value") > value_over)
    )
    return high_spenders.select(
        "customer_id", F.col("catalog_value").alias("order_value")
    )


def select_key_customers(
    customers: DataFrame,
    spending: DataFrame,
    year: int,
    min_orders: int,
    value_over: int,
) -> DataFrame:
    """Build the ``key_customers`` report from the output of ``yearly_spending``."""
    is_key_customer = (
        (F.col("year") == year)
        & (F.col("order_count") >= min_orders)
        & (F.col("total_value") > value_over)
    )
    key_customer_totals = spending.filter(is_key_customer).select(
        "customer_id", "order_count", "total_value"
    )
    totals_with_names = customers.select(*_CUSTOMER_COLUMNS).join(
        materialize(key_customer_totals, "key-customers"), "customer_id"
    )
    return sort_findings(totals_with_names, F.desc("total_value"), "customer_id")


def high_value_customers(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    year: int = SALES_YEAR,
    value_over: int = HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """Return customers who ordered catalog products worth more than ``value_over`` in ``year``.

    Each duplicate order row adds the order's line values again. Guests are grouped as one customer.
    """
    return select_high_value_customers(
        yearly_spending(orders, lines, [year], products), year, value_over
    )


def key_customers(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    year: int = KEY_CUSTOMER_YEAR,
    min_orders: int = KEY_CUSTOMER_MIN_ORDERS,
    value_over: int = KEY_CUSTOMER_VALUE_THRESHOLD,
) -> DataFrame:
    """Return customers who pass both the distinct order count and value thresholds in ``year``, by descending value.

    Orders without lines are still counted. Each duplicate order row adds the order's line values again.
    """
    return select_key_customers(
        customers, yearly_spending(orders, lines, [year]), year, min_orders, value_over
    )


def customer_value_ranking(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Rank customers by lifetime value, with the cumulative share of total value at each rank."""
    lifetime_values = (
        _distinct_orders_with_customer(orders)
        .join(order_values(lines), "order_id")
        .groupBy("customer_id")
        .agg(money_sum("order_value").alias("total_value"))
    )
    return accumulate_descending(lifetime_values, "total_value", "customer_id").select(
        "customer_id",
        "total_value",
        F.col("rank").alias("value_rank"),
        F.col("running_total").alias("cumulative_value"),
        ratio(F.col("running_total"), F.col("grand_total")).alias("cumulative_share"),
    )


def customer_profile(
    customers: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return each customer's distinct order count, first and last order date, total value, top product and tier.

    The top product is the one on the most lines. Ties are broken by the lowest product ID.
    """
    customer_orders = _distinct_orders_with_customer(orders)
    order_stats = customer_orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    # Lines with a null product ID get a count of 0, so they sort after every product.
    top_product_sort_key = F.struct(-F.col("lines"), "product_id")
    purchase_stats = (
        lookup(
            lines.select(*_LINE_AMOUNT_COLUMNS),
            customer_orders.select("order_id", "customer_id"),
            "order_id",
            "inner",
        )
        .groupBy("customer_id", "product_id")
        .agg(F.count("product_id").alias("lines"), F.sum(line_value()).alias("value"))
        .groupBy("customer_id")
        .agg(
            money_sum("value").alias("total_value"),
            F.min(top_product_sort_key).alias("favorite"),
        )
    )
    return (
        customers.join(order_stats, "customer_id", "left")
        .join(purchase_stats, "customer_id", "left")
        .select(
            "customer_id",
            coalesce_zero("order_count").alias("order_count"),
            "first_order",
            "last_order",
            coalesce_zero("total_value").alias("total_value"),
            F.col("favorite.product_id").alias("top_product_id"),
            loyalty_tier(F.col("order_count")).alias("customer_type"),
        )
    )
