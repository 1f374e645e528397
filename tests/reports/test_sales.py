"""All customer names in this module are fictional."""

from datetime import date

import pytest

from tallyhouse.reports.sales import audits, baskets, customers, products
from tests.support import collect_rows, collect_sorted_rows

ANN, BOB, IDLE = 1, 2, 3
SOUP, PIE, UNSOLD, UNKNOWN = 1, 2, 3, 99


@pytest.fixture
def buyers(table):
    return table(
        "shop_customers",
        "customer_id first_name",
        [(ANN, "Ann"), (BOB, "Bob"), (IDLE, None)],
    )


@pytest.fixture
def catalog(table):
    return table("products", "product_id", [(SOUP,), (PIE,), (UNSOLD,)])


@pytest.fixture
def orders(table):
    """Return sample orders in which order 10 is duplicated and order 11 has no order lines."""
    rows = [
        (10, ANN, "2024-01-01"),
        (10, ANN, "2024-01-01"),
        (11, ANN, "2024-12-31"),
        (12, BOB, "2024-06-01"),
        (13, BOB, "2025-01-01"),
        (14, None, "2024-06-01"),
    ]
    return table("shop_orders", "order_id customer_id order_date", rows)


@pytest.fixture
def lines(table):
    rows = [
        (10, PIE, 1, 30),
        (10, SOUP, 2, 10),
        (12, UNKNOWN, 1, 200),
        (13, None, -1, 150),
        (14, SOUP, 3, 100),
    ]
    return table(
        "order_lines",
        "order_id product_id quantity sale_price",
        [*rows, (None, PIE, None, 5)],
    )


def test_order_count_defaults_to_zero_and_units_sold_to_null(
    buyers, orders, catalog, lines
):
    assert collect_sorted_rows(customers.customer_order_counts(buyers, orders)) == [
        (ANN, 3),
        (BOB, 2),
        (IDLE, 0),
    ]
    assert collect_sorted_rows(products.product_units_sold(catalog, lines)) == [
        (SOUP, 5),
        (PIE, 1),
        (UNSOLD, None),
    ]
    assert collect_sorted_rows(
        products.products_ever_ordered(catalog, lines), "product_id"
    ) == [(SOUP,), (PIE,)]


def test_order_counts_match_correlated_subquery(spark, buyers, orders):
    expected = spark.sql(
        "SELECT customer_id, (SELECT count(*) FROM {orders} o WHERE o.customer_id = c.customer_id) FROM {buyers} c",
        orders=orders,
        buyers=buyers,
    )
    assert collect_sorted_rows(
        customers.customer_order_counts(buyers, orders)
    ) == collect_sorted_rows(expected)


def test_frequency_thresholds_are_exclusive(buyers, orders, lines):
    assert collect_sorted_rows(
        customers.frequent_customers(buyers, orders, orders_over=2)
    ) == [(ANN, "Ann", None, 3)]
    assert collect_sorted_rows(
        customers.frequent_customers_in_year(buyers, orders, 2024, orders_over=1),
        "customer_id",
    ) == [(ANN,)]
    assert collect_sorted_rows(products.popular_products(lines, lines_over=1)) == [
        (SOUP, 2)
    ]


def test_high_value_includes_duplicates_and_null_customers_but_only_catalog_products(
    orders, lines, catalog
):
    assert collect_sorted_rows(
        customers.high_value_customers(orders, lines, catalog, value_over=99)
    ) == [(None, 300), (ANN, 100)]
    assert collect_sorted_rows(
        customers.high_value_customers(orders, lines, catalog, value_over=100)
    ) == [(None, 300)]


def test_key_customers_count_orders_without_lines(buyers, orders, lines):
    def get_key_customers(min_orders: int) -> list[tuple]:
        df = customers.key_customers(
            buyers, orders, lines, 2024, min_orders, value_over=99
        )
        return collect_rows(df, "customer_id", "order_count", "total_value")

    assert get_key_customers(1) == [(BOB, 1, 200), (ANN, 2, 100)]
    assert get_key_customers(2) == [(ANN, 2, 100)]


def test_customers_of_equal_value_share_rank_and_running_total(orders, lines):
    assert collect_sorted_rows(customers.customer_value_ranking(orders, lines)) == [
        (ANN, 50, 1, 100, 1),
        (BOB, 50, 1, 100, 1),
    ]


def test_profile_breaks_ties_by_lowest_product_id_with_nulls_last(
    buyers, orders, lines
):
    assert collect_sorted_rows(customers.customer_profile(buyers, orders, lines)) == [
        (ANN, 2, date(2024, 1, 1), date(2024, 12, 31), 50, SOUP, "Regular"),
        (BOB, 2, date(2024, 6, 1), date(2025, 1, 1), 50, UNKNOWN, "Regular"),
        (IDLE, 0, None, None, 0, None, None),
    ]


def test_nulls_count_as_duplicates_but_not_as_conflicts(table):
    rows = [
        *[(1, SOUP, True, 7), (1, PIE, None, None)],
        *[(2, SOUP, True, 7), (2, PIE, False, 8)],
        *[(3, None, None, None)] * 3,
        *[(None, SOUP, True, 7)] * 2,
    ]
    conflicts = audits.order_line_conflicts(
        table("order_lines", "order_id product_id delivery customer_id", rows)
    )
    assert collect_sorted_rows(conflicts) == [(2, 2, 0, 2, 2, 0), (3, 3, 0, 0, 0, 2)]


def test_pair_counts_include_large_orders_excluded_from_pair_generation(table):
    products_by_order = {
        1: range(5000),
        2: range(4000),
        3: [1, 2, 2],
        4: [1, 3],
        5: [1],
        6: [9999],
    }
    rows = [
        (order_id, product_id, 1)
        for order_id, product_ids in products_by_order.items()
        for product_id in product_ids
    ]
    lines = table(
        "order_lines",
        "order_id product_id quantity",
        [*rows, (5, 2, 0), (None, 1, 1), (7, None, 1)],
    )
    assert collect_sorted_rows(baskets.products_ordered_together(lines, 3)) == [
        (1, 2, 3, 5, 3, 1.2),
        (1, 3, 3, 5, 3, 1.2),
    ]
