"""Jobs that write a set of related reports from a single snapshot of the source tables."""

from collections import ChainMap
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.summaries import summarize
from tallyhouse.reports.org import chart
from tallyhouse.reports.retail import (
    catalog,
    forecasts,
    loyalty,
    places,
    returns,
    shipping,
)
from tallyhouse.reports.sales import customers, products
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import read_tables
from tallyhouse.storage.outputs import SUMMARY, new_run
from tallyhouse.storage.scratch import materialize


def _write_report_pack(
    spark: SparkSession,
    output_dir: str | None,
    job: str,
    reports: Mapping[str, DataFrame],
) -> DataFrame:
    with new_run(spark, output_dir, job) as run:
        row_counts = summarize(spark, run.write_all(reports), control_columns={})
        return run.write(
            SUMMARY, row_counts.select(F.col("name").alias("report_name"), "row_count")
        )


def retail_report_pack(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    state: str = places.STATE,
    city: str = places.CITY,
    customer_below: int = places.CUSTOMER_ID_UPPER_BOUND,
    before: date = places.ORDER_DATE_CUTOFF,
    least_orders: int = places.MIN_CITY_ORDERS,
    most_orders: int = places.MAX_CITY_ORDERS,
    customers_over: int = shipping.LARGE_STATE_CUSTOMERS,
) -> DataFrame:
    """Write the sixteen retail reports as separate tables and return their row counts."""
    orders, lines, products_df, fact = read_tables(
        spark, data_dir, "shop_orders", "order_lines", "products", "finance_fact"
    )
    ranked_forecasts = forecasts.forecast_ranking_by_year(fact)
    large_state_counts = materialize(
        shipping.large_state_mode_counts(orders, customers_over), "large-states"
    )
    reports = {
        "forecast_ranking_by_year": ranked_forecasts,
        "forecast_ranking": ranked_forecasts.drop(*forecasts.YEAR_COLUMNS),
        "order_geo_context": places.order_geo_context(orders),
        "orders_in_state": places.orders_in_state(orders, state),
        "orders_compound_filter": places.orders_compound_filter(
            orders, customer_below, city, before
        ),
        "state_order_span": places.state_order_span(orders),
        "cities_by_order_band": places.cities_by_order_band(
            orders, least_orders, most_orders
        ),
        "returns_with_customer": returns.returns_with_customer(orders, lines),
        "shipping_mode_reach": shipping.shipping_mode_reach(orders, city),
        "shipping_share_by_state": shipping.shipping_share_by_state(orders),
        "shipping_share_large_states": shipping.formatted_mode_shares(
            large_state_counts
        ),
        "shipping_share_with_totals": shipping.mode_shares_with_totals(
            large_state_counts, orders
        ),
        "customer_loyalty_tiers": loyalty.customer_loyalty_tiers(orders),
        "order_frequency_histogram": loyalty.order_frequency_histogram(orders),
        "catalog_total_price": catalog.catalog_total_price(products_df),
        "price_stats_by_group": catalog.price_stats_by_group(products_df),
    }
    return _write_report_pack(spark, output_dir, "retail_report_pack", reports)


def sales_report_pack(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = customers.SALES_YEAR,
    yearly_orders_over: int = customers.YEARLY_ORDERS_THRESHOLD,
    high_value_over: int = customers.HIGH_VALUE_THRESHOLD,
    lifetime_orders_over: int = customers.LIFETIME_ORDERS_THRESHOLD,
    key_year: int = customers.KEY_CUSTOMER_YEAR,
    key_least_orders: int = customers.KEY_CUSTOMER_MIN_ORDERS,
    key_value_over: int = customers.KEY_CUSTOMER_VALUE_THRESHOLD,
    lines_over: int = products.POPULAR_LINES_THRESHOLD,
    separator: str = chart.PATH_SEPARATOR,
) -> DataFrame:
    """Write the ten customer, product and organisation reports and return their row counts."""
    customers_df, orders, lines, products_df, employees = read_tables(
        spark,
        data_dir,
        "shop_customers",
        "shop_orders",
        "order_lines",
        "products",
        "employees",
    )

    def build_org_reports() -> dict[str, DataFrame]:
        return dict(
            zip(
                ["org_levels", "org_paths"],
                chart.org_levels_and_paths(employees, separator),
            )
        )

    def build_value_reports() -> dict[str, DataFrame]:
        spending = materialize(
            customers.yearly_spending(orders, lines, {year, key_year}, products_df),
            "spending",
        )
        key_customer_criteria = key_year, key_least_orders, key_value_over
        return {
            "high_value_customers": customers.select_high_value_customers(
                spending, year, high_value_over
            ),
            "key_customers": customers.select_key_customers(
                customers_df, spending, *key_customer_criteria
            ),
        }

    def build_frequency_reports() -> dict[str, DataFrame]:
        yearly_report = customers.frequent_customers_in_year(
            customers_df, orders, year, yearly_orders_over
        )
        lifetime_report = customers.frequent_customers(
            customers_df, orders, lifetime_orders_over
        )
        return {
            "frequent_customers_in_year": yearly_report,
            "frequent_customers": lifetime_report,
        }

    reports = {
        # These builders eagerly materialize intermediate results, so run them concurrently.
        **ChainMap(
            *run_concurrently(
                spark, [build_org_reports, build_value_reports, build_frequency_reports]
            )
        ),
        "customer_order_counts": customers.customer_order_counts(customers_df, orders),
        "product_units_sold": products.product_units_sold(products_df, lines),
        "products_ever_ordered": products.products_ever_ordered(products_df, lines),
        "popular_products": products.popular_products(lines, lines_over),
    }
    return _write_report_pack(spark, output_dir, "sales_report_pack", reports)
