"""Entry points that run the sales reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.reports.sales import audits, baskets, customers, products
from tallyhouse.sources.tables import read_table, read_tables


def customer_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per customer, including customers with no orders."""
    return customers.customer_order_counts(
        *read_tables(spark, data_dir, "shop_customers", "shop_orders")
    )


def frequent_customers(
    spark: SparkSession,
    data_dir: str,
    orders_over: int = customers.LIFETIME_ORDERS_THRESHOLD,
) -> DataFrame:
    """Return customers whose lifetime order count exceeds the threshold."""
    return customers.frequent_customers(
        *read_tables(spark, data_dir, "shop_customers", "shop_orders"), orders_over
    )


def frequent_customers_in_year(
    spark: SparkSession,
    data_dir: str,
    year: int = customers.SALES_YEAR,
    orders_over: int = customers.YEARLY_ORDERS_THRESHOLD,
) -> DataFrame:
    """Return names and addresses of customers whose order count in the given year exceeds the threshold."""
    tables = read_tables(spark, data_dir, "shop_customers", "shop_orders")
    return customers.frequent_customers_in_year(*tables, year, orders_over)


def high_value_customers(
    spark: SparkSession,
    data_dir: str,
    year: int = customers.SALES_YEAR,
    value_over: int = customers.HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """Return customers whose spending in the given year exceeds the threshold."""
    tables = read_tables(spark, data_dir, "shop_orders", "order_lines", "products")
    return customers.high_value_customers(*tables, year, value_over)


def key_customers(
    spark: SparkSession,
    data_dir: str,
    year: int = customers.KEY_CUSTOMER_YEAR,
    least_orders: int = customers.KEY_CUSTOMER_MIN_ORDERS,
    value_over: int = customers.KEY_CUSTOMER_VALUE_THRESHOLD,
) -> DataFrame:
    """Return customers who pass both the order count and spending thresholds in the given year."""
    tables = read_tables(
        spark, data_dir, "shop_customers", "shop_orders", "order_lines"
    )
    return customers.key_customers(*tables, year, least_orders, value_over)


def customer_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by lifetime value, with cumulative shares that show revenue concentration."""
    return customers.customer_value_ranking(
        *read_tables(spark, data_dir, "shop_orders", "order_lines")
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's order history."""
    return customers.customer_profile(
        *read_tables(spark, data_dir, "shop_customers", "shop_orders", "order_lines")
    )


def product_units_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold for every catalog product."""
    return products.product_units_sold(
        *read_tables(spark, data_dir, "products", "order_lines")
    )


def products_ever_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog products that have been ordered at least once."""
    return products.products_ever_ordered(
        *read_tables(spark, data_dir, "products", "order_lines")
    )


def popular_products(
    spark: SparkSession,
    data_dir: str,
    lines_over: int = products.POPULAR_LINES_THRESHOLD,
) -> DataFrame:
    """Return products whose order line count exceeds the threshold."""
    return products.popular_products(
        read_table(spark, data_dir, "order_lines"), lines_over
    )


def products_ordered_together(
    spark: SparkSession, data_dir: str, least_orders: int = baskets.MIN_PAIR_ORDERS
) -> DataFrame:
    """Return product pairs that are frequently ordered together, for planning bundles and menus."""
    return baskets.products_ordered_together(
        read_table(spark, data_dir, "order_lines"), least_orders
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit referential integrity across the order, recipe and staff tables."""
    return audits.orphan_key_audit(
        {name: read_table(spark, data_dir, name) for name in audits.AUDITED_TABLES}
    )


def order_line_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with conflicting or duplicate lines."""
    return audits.order_line_conflicts(read_table(spark, data_dir, "order_lines"))
