"""Entry points that run the retail reports on the tables in a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.reports.retail import (
    catalog,
    forecasts,
    loyalty,
    places,
    returns,
    shipping,
)
from tallyhouse.sources.tables import read_table, read_tables


def orders_in_state(
    spark: SparkSession, data_dir: str, state: str = places.STATE
) -> DataFrame:
    """Return the orders delivered to the given state."""
    return places.orders_in_state(read_table(spark, data_dir, "shop_orders"), state)


def orders_compound_filter(
    spark: SparkSession,
    data_dir: str,
    customer_below: int = places.CUSTOMER_ID_UPPER_BOUND,
    city: str = places.CITY,
    before: date = places.ORDER_DATE_CUTOFF,
) -> DataFrame:
    """Return a city's orders with a customer ID below the bound, plus all orders before the cutoff date."""
    return places.orders_compound_filter(
        read_table(spark, data_dir, "shop_orders"), customer_below, city, before
    )


def state_order_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last order date for each state."""
    return places.state_order_span(read_table(spark, data_dir, "shop_orders"))


def cities_by_order_band(
    spark: SparkSession,
    data_dir: str,
    least_orders: int = places.MIN_CITY_ORDERS,
    most_orders: int = places.MAX_CITY_ORDERS,
) -> DataFrame:
    """Return mid-sized markets: cities with an order count in the given range, sorted by customer count."""
    return places.cities_by_order_band(
        read_table(spark, data_dir, "shop_orders"), least_orders, most_orders
    )


def order_geo_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with their city's order count and their state's first order date."""
    return places.order_geo_context(read_table(spark, data_dir, "shop_orders"))


def shipping_mode_reach(
    spark: SparkSession, data_dir: str, city: str = places.CITY
) -> DataFrame:
    """Count orders and customers per shipping mode in the given city."""
    return shipping.shipping_mode_reach(
        read_table(spark, data_dir, "shop_orders"), city
    )


def shipping_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipping mode's share of orders per state."""
    return shipping.shipping_share_by_state(read_table(spark, data_dir, "shop_orders"))


def shipping_share_large_states(
    spark: SparkSession,
    data_dir: str,
    customers_over: int = shipping.LARGE_STATE_CUSTOMERS,
) -> DataFrame:
    """Return shipping mode shares for states above the customer count threshold."""
    return shipping.shipping_share_large_states(
        read_table(spark, data_dir, "shop_orders"), customers_over
    )


def shipping_share_with_totals(
    spark: SparkSession,
    data_dir: str,
    customers_over: int = shipping.LARGE_STATE_CUSTOMERS,
) -> DataFrame:
    """Return numeric shipping mode shares for large states, with state and overall totals."""
    return shipping.shipping_share_with_totals(
        read_table(spark, data_dir, "shop_orders"), customers_over
    )


def returns_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all returned lines, with the customer where a matching order exists."""
    return returns.returns_with_customer(
        *read_tables(spark, data_dir, "shop_orders", "order_lines")
    )


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order return rates by state and shipping mode."""
    return returns.return_rates(
        *read_tables(spark, data_dir, "shop_orders", "order_lines")
    )


def free_next_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the value of the free orders granted for returns, and which are still owed."""
    return returns.free_next_orders(
        *read_tables(spark, data_dir, "shop_orders", "order_lines")
    )


def catalog_total_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of all list prices."""
    return catalog.catalog_total_price(read_table(spark, data_dir, "products"))


def price_stats_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return list price statistics for each product group."""
    return catalog.price_stats_by_group(read_table(spark, data_dir, "products"))


def product_name_search(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = catalog.NAME_PATTERNS
) -> DataFrame:
    """Search the product names with LIKE patterns."""
    return catalog.product_name_search(
        read_table(spark, data_dir, "products"), patterns
    )


def customer_loyalty_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loyalty tier of each customer with at least one order."""
    return loyalty.customer_loyalty_tiers(read_table(spark, data_dir, "shop_orders"))


def order_frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of customers by order count."""
    return loyalty.order_frequency_histogram(read_table(spark, data_dir, "shop_orders"))


def loyalty_tier_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per year and loyalty tier transition."""
    return loyalty.loyalty_tier_moves(read_table(spark, data_dir, "shop_orders"))


def forecast_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all forecast amounts with their row number, rank and dense rank."""
    return forecasts.forecast_ranking(read_table(spark, data_dir, "finance_fact"))


def forecast_ranking_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all forecast amounts overall and per calendar year."""
    return forecasts.forecast_ranking_by_year(
        read_table(spark, data_dir, "finance_fact")
    )
