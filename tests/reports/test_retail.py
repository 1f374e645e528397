from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.reports.retail import (
    catalog,
    forecasts,
    loyalty,
    places,
    returns,
    shipping,
)
from tests.support import collect_rows, collect_sorted_rows


def test_compound_filter_matches_when_one_condition_is_true_and_other_is_null(table):
    rows = [
        (1, 49, "Los Angeles", None),
        (2, None, None, "2019-12-31"),
        (3, 50, "Los Angeles", "2020-01-01"),
        (4, 1, "los angeles", None),
    ]
    orders = table("shop_orders", "order_id customer_id delivery_city order_date", rows)
    assert collect_sorted_rows(places.orders_compound_filter(orders), "order_id") == [
        (1,),
        (2,),
    ]


def test_order_band_bounds_are_inclusive(table):
    customers_by_city = {
        "one": [1],
        "two": [1, 1],
        None: [1, 2, None],
        "four": [1, 2, 3, 4],
    }
    rows = [
        (city, customer_id)
        for city, customer_ids in customers_by_city.items()
        for customer_id in customer_ids
    ]
    cities = places.cities_by_order_band(
        table("shop_orders", "delivery_city customer_id", rows), 2, 3
    )
    assert collect_rows(cities) == [(None, 2, 3), ("two", 1, 2)]


def test_geo_context_groups_cities_across_states_and_keeps_null_keys(
    table, as_if_large
):
    rows = [
        (1, "Salem", "OR", "2020-05-01"),
        (2, "Salem", None, "2021-05-01"),
        (3, None, None, None),
    ]
    context = places.order_geo_context(
        table("shop_orders", "order_id delivery_city delivery_state order_date", rows)
    )
    assert collect_sorted_rows(
        context, "order_id", "city_orders", "first_state_order"
    ) == [
        (1, 2, date(2020, 5, 1)),
        (2, 2, date(2021, 5, 1)),
        (3, 1, date(2021, 5, 1)),
    ]


class TestShippingShares:
    @pytest.fixture
    def orders(self, table):
        above_threshold = (
            [("CA", "Air", 1)] * 23 + [("CA", None, 2)] * 56 + [("CA", None, 3)]
        )
        at_threshold = [("NV", "Air", 1), ("NV", "Air", 2), ("NV", "Air", None)]
        null_state = [(None, "Air", customer_id) for customer_id in range(5)]
        return table(
            "shop_orders",
            "delivery_state shipping_mode customer_id",
            above_threshold + at_threshold + null_state,
        )

    def test_rounds_labels_to_whole_percents_and_excludes_null_states(self, orders):
        california_rows = [
            ("CA", None, 80, 57, "71.00 %"),
            ("CA", "Air", 80, 23, "29.00 %"),
        ]
        assert collect_rows(shipping.shipping_share_by_state(orders)) == [
            *california_rows,
            ("NV", "Air", 3, 3, "100.00 %"),
        ]
        assert (
            collect_rows(shipping.shipping_share_large_states(orders, customers_over=2))
            == california_rows
        )

    def test_grand_total_includes_filtered_out_states(self, orders):
        assert collect_sorted_rows(
            shipping.shipping_share_with_totals(orders, customers_over=2)
        ) == [
            ("CA", None, 57, 80, 88, Decimal("71.3")),
            ("CA", "Air", 23, 80, 88, Decimal("28.8")),
        ]


def test_duplicate_orders_fan_out_returns_without_affecting_return_rate(table):
    orders = table("shop_orders", "order_id customer_id", [(1, 70), (1, 70), (2, 80)])
    rows = [
        (1, 1, 99, True, None),
        (2, 1, 99, False, True),
        (3, 5, 99, True, True),
        (4, 2, 99, None, True),
    ]
    lines = table(
        "order_lines", "row_id order_id customer_id returned next_order_free", rows
    )
    assert collect_sorted_rows(returns.returns_with_customer(orders, lines)) == [
        *[(1, 70, 1, None)] * 2,
        (3, None, 5, True),
    ]
    assert collect_sorted_rows(returns.return_rates(orders, lines)) == [
        (None, None, 2, 1, 0, 0.5)
    ]


def test_free_order_is_first_order_on_a_later_date_or_remains_owed(table):
    order_dates = {
        1: "2025-01-01",
        2: "2025-01-01",
        4: "2025-01-09",
        3: "2025-01-09",
        5: "2025-02-01",
    }
    order_rows = [(7, *order) for order in order_dates.items()] * 2 + [
        (None, 6, "2025-01-01"),
        (7, 7, None),
    ]
    orders = table("shop_orders", "customer_id order_id order_date", order_rows)
    line_rows = [
        (order_id, order_id != 3, True, 1, 10 * order_id)
        for order_id in (1, 1, 2, 3, 5, 6, 7, 8)
    ]
    lines = table(
        "order_lines",
        "order_id returned next_order_free quantity sale_price",
        line_rows,
    )
    assert collect_sorted_rows(returns.free_next_orders(orders, lines)) == [
        (1, 7, date(2025, 1, 1), "used", 3, date(2025, 1, 9), 30),
        (2, 7, date(2025, 1, 1), "used", 3, date(2025, 1, 9), 30),
        (5, 7, date(2025, 2, 1), "owed", None, None, None),
        (6, None, date(2025, 1, 1), "untraceable", None, None, None),
        (7, 7, None, "untraceable", None, None, None),
        (8, None, None, "untraceable", None, None, None),
    ]


def test_mean_price_rounds_half_up(table):
    products = table(
        "products",
        "group_id product_price",
        [("a", "1.00"), ("a", "1.01"), ("a", None), (None, None)],
    )
    assert collect_sorted_rows(catalog.price_stats_by_group(products)) == [
        (None,) * 5,
        ("a", *map(Decimal, ["2.01", "1.01", "1.00", "1.01"])),
    ]


def test_name_patterns_match_full_names_and_support_escaped_wildcards(table):
    names = ["Smoky soup", "smoky soup ", "Crème tart", "20% off", "200 g", "a_b", None]
    matches = catalog.product_name_search(
        table("products", "product_id item_name", list(enumerate(names)))
    )
    assert collect_sorted_rows(matches, "product_id", "name_pattern") == [
        (0, "%soup"),
        (0, "Smoky%"),
        (2, "Cr_me %"),
        (3, "%20!%%"),
        (5, "%!_%"),
    ]


def test_null_customer_ids_get_histogram_bucket_with_zero_share(table):
    orders = table(
        "shop_orders",
        "customer_id",
        [(customer_id,) for customer_id in (1, 2, 3, 3, None, None, None)],
    )
    assert collect_sorted_rows(loyalty.order_frequency_histogram(orders)) == [
        (1, Decimal("66.7")),
        (2, Decimal("33.3")),
        (3, 0),
    ]


def test_tier_moves_deduplicate_orders_and_skip_inactive_years(table):
    rows = [
        (1, 7, "2020-12-31"),
        (1, 7, "2020-12-31"),
        (2, 7, "2022-01-01"),
        (3, 7, "2023-01-01"),
        (4, 7, None),
    ]
    assert collect_sorted_rows(
        loyalty.loyalty_tier_moves(
            table("shop_orders", "order_id customer_id order_date", rows)
        )
    ) == [
        (2020, "None", "New", 1),
        (2022, "New", "Regular", 1),
        (2023, "Regular", "Regular", 1),
    ]


def test_only_rank_in_year_is_partitioned_by_year(table):
    rows = [
        (2, 50, "2024-03-01"),
        (1, 50, "2025-03-01"),
        (3, 20, "2025-12-31"),
        (4, None, None),
    ]
    fact = table(
        "finance_fact",
        "scenario posting_id amount posting_date",
        [("Forecast", *row) for row in rows],
    )
    assert collect_sorted_rows(forecasts.forecast_ranking_by_year(fact)) == [
        (1, 50, date(2025, 1, 1), 1, 1, 1, 1),
        (2, 50, date(2024, 1, 1), 2, 1, 1, 1),
        (3, 20, date(2025, 1, 1), 3, 3, 2, 2),
        (4, None, None, 4, 4, 3, 1),
    ]
