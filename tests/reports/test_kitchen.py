from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.reports.kitchen import menu, run_out, stock
from tests.support import (
    assert_same_rows,
    get_max_partition_fraction,
    overridden,
    plan_of,
    collect_sorted_rows,
    get_shuffle_row_counts,
)

PIZZA = 1
WINGS = 2
SALAD = 3
WATER = 4
UNKNOWN = 99


@pytest.fixture
def kitchen(table):
    """Return the products, recipe and ingredient tables.

    Wings have a duplicate recipe row, one salad ingredient has a pack size of 0, and water has no recipe.
    """
    products = [(PIZZA, "P"), (WINGS, "W"), (SALAD, "S"), (WATER, "p")]
    recipe = [
        ("P", "dough", 250),
        ("W", "meat", 60),
        ("W", "meat", 60),
        ("S", "leaf", 80),
        ("S", "dough", 100),
    ]
    ingredients = [
        ("dough", 2000, "4.22", 4),
        ("meat", 1200, 6, 2),
        ("leaf", 0, 1, None),
        ("salt", 500, 1, 0),
    ]
    return (
        table("products", "product_id sku", products),
        table("recipe", "recipe_id ing_id quantity", recipe),
        table("ingredient", "ing_id ing_weight ing_price stock_packs", ingredients),
    )


@pytest.fixture
def lines(table):
    sales = [
        (PIZZA, 20),
        (PIZZA, -2),
        (WINGS, 35),
        (SALAD, None),
        (WATER, 1),
        (UNKNOWN, 1),
    ]
    return table(
        "order_lines", "product_id quantity sale_price", [(*line, 10) for line in sales]
    )


def test_ingredient_cost_keeps_rows_with_unknown_cost(lines, kitchen):
    assert_same_rows(
        menu.ingredient_cost(lines, *kitchen).drop("item_name", "ing_name"),
        [
            (PIZZA, "dough", 18, 250, 4500, 0.00211, 9.495),
            (WINGS, "meat", 70, 60, 4200, 0.005, 21.0),
            (SALAD, "dough", None, 100, None, 0.00211, None),
            (SALAD, "leaf", None, 80, None, None, None),
            (WATER, None, 1, None, None, None, None),
            (UNKNOWN, None, 1, None, None, None, None),
        ],
    )


def test_unmatched_products_do_not_cause_partition_skew(spark, kitchen, as_if_large):
    lines = spark.range(5000).select(
        F.col("id").alias("product_id"), F.lit(1).alias("quantity")
    )
    assert get_max_partition_fraction(menu.ingredient_cost(lines, *kitchen)) < 0.3


def test_unit_cost_reports_total_and_priced_recipe_row_counts(kitchen):
    costs = menu.item_unit_cost(*kitchen).drop("item_name")
    assert_same_rows(
        costs,
        [
            (PIZZA, 1, 1, 0.5275),
            (WINGS, 2, 2, 0.6),
            (SALAD, 2, 1, 0.211),
            (WATER, 0, 0, None),
        ],
    )


def test_margin_is_null_for_partially_priced_recipe(table, kitchen):
    lines = table(
        "order_lines",
        "product_id quantity sale_price",
        [(WINGS, 10, 3), (SALAD, 1, 5), (PIZZA, 2, 0)],
    )
    margins = menu.item_margin(lines, *kitchen).select(
        "product_id", "margin", "margin_pct"
    )
    assert_same_rows(
        margins, [(PIZZA, -1.055, None), (WINGS, 24.0, 0.8), (SALAD, None, None)]
    )


def test_reorder_list_includes_negative_and_null_stock(lines, kitchen):
    remaining = stock.stock_remaining(lines, *kitchen).drop("ing_name")
    assert collect_sorted_rows(remaining) == [
        (None, None, None, None),
        ("dough", 4500, 8000, 3500),
        ("leaf", None, None, None),
        ("meat", 4200, 2400, -1800),
    ]
    assert collect_sorted_rows(stock.reorder_list(remaining), "ing_id") == [
        ("leaf",),
        ("meat",),
    ]
    assert stock.reorder_list(remaining, reorder_level=3500).count() == 3


def test_weights_beyond_32_bits_do_not_overflow(table, kitchen):
    lines = table("order_lines", "product_id quantity", [(PIZZA, 2**31 - 1)] * 2)
    ingredients = table(
        "ingredient", "ing_id ing_weight stock_packs", [("dough", 2**30, 2**30)]
    )
    remaining = stock.stock_remaining(lines, *kitchen[:2], ingredients)
    assert collect_sorted_rows(remaining, "remaining_weight") == [
        (2**60 - 500 * (2**31 - 1),)
    ]


@pytest.mark.parametrize(
    ("sales", "expected"),
    [
        ({"2024-05-01": 20}, []),
        ({"2024-05-01 09:00": 30, "2024-05-01 18:00": -15}, []),
        (
            {"2024-05-01": 20, "2024-05-02": 1, "2024-05-03": -21, "2025-05-04": 30},
            [(date(2024, 5, 2), 2520)],
        ),
        (
            {"2023-05-01": 15, "2023-05-02": -15, "2023-12-31": 15, "2025-01-01": 6},
            [(date(2025, 1, 1), 2520)],
        ),
        ({"2023-05-01": 21, "2024-05-01": 1, None: 50}, [(date(2023, 5, 1), 2520)]),
    ],
    ids=[
        "used up exactly",
        "made good that day",
        "made good later",
        "over several years",
        "stays overdrawn",
    ],
)
def test_run_out_date_is_first_day_with_negative_closing_stock(
    table, kitchen, sales, expected
):
    lines = table(
        "order_lines",
        "product_id created_at quantity",
        [(WINGS, *sale) for sale in sales.items()],
    )
    assert (
        collect_sorted_rows(
            run_out.stock_run_out(lines, *kitchen), "run_out_date", "used_weight"
        )
        == expected
    )


def test_run_out_dates_match_naive_daily_running_total(table):
    rng = Random(4)
    sales = [
        (rng.randrange(40), date(2020, 1, 1) + timedelta(90 * rng.randrange(20)))
        for _ in range(300)
    ]
    sales = [(*sale, rng.randint(-6, 8)) for sale in sales]
    recipe = [
        (rng.randrange(40), f"i{rng.randrange(200)}", rng.randint(-1, 4))
        for _ in range(400)
    ]
    stock_levels = {f"i{i}": rng.randint(-10, 40) for i in range(200)}

    expected = []
    for ing_id, stock_weight in stock_levels.items():
        recipe_rows = [
            (sku, weight)
            for sku, recipe_ing_id, weight in recipe
            if recipe_ing_id == ing_id
        ]
        usage = [
            (day, units * weight)
            for sku, weight in recipe_rows
            for product, day, units in sales
            if product == sku
        ]
        running_totals = sorted(
            (day, sum(weight for usage_day, weight in usage if usage_day <= day))
            for day, _ in usage
        )
        expected += [
            (ing_id, None, stock_weight, day, total)
            for day, total in running_totals
            if total > stock_weight
        ][:1]

    actual = run_out.stock_run_out(
        table("order_lines", "product_id created_at quantity", sales),
        table("products", "product_id sku", [(i, i) for i in range(40)]),
        table("recipe", "recipe_id ing_id quantity", recipe),
        table(
            "ingredient",
            "ing_id stock_packs ing_weight",
            [(*entry, 1) for entry in stock_levels.items()],
        ),
    )
    assert 50 < len(expected) < 150
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("lines_a_day", [1, 5])
def test_years_without_run_out_risk_are_not_shuffled_after_product_join(
    table, kitchen, as_if_large, lines_a_day
):
    days = [date(2020, 1, 1) + timedelta(offset) for offset in range(1000)]
    sales = [(WINGS, day, 0) for day in days] * lines_a_day + [
        (WINGS, "2025-03-01", 21)
    ]
    actual = run_out.stock_run_out(
        table("order_lines", "product_id created_at quantity", sales).coalesce(2),
        *kitchen,
    )
    large_shuffles = [
        row_count
        for row_count in get_shuffle_row_counts(actual)
        if row_count >= len(days)
    ]
    assert len(large_shuffles) <= 2 and sum(large_shuffles) <= len(sales)
    assert collect_sorted_rows(actual, "ing_id", "run_out_date", "used_weight") == [
        ("meat", date(2025, 3, 1), 2520)
    ]


def test_hot_product_key_triggers_aqe_skew_join(spark, table, kitchen, as_if_large):
    sales = [
        (product, "2025-03-01", 1)
        for rare_id in range(100, 300)
        for product in (rare_id, rare_id + 200, WINGS)
    ]
    lines = table("order_lines", "product_id created_at quantity", sales).coalesce(2)
    low_skew_threshold_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    }
    with overridden(spark, low_skew_threshold_conf):
        actual = run_out.stock_run_out(lines, *kitchen)
        actual.collect()
    assert "ShuffledHashJoin(skew=true) [product_id" in plan_of(actual, "simple")
    assert collect_sorted_rows(actual, "ing_id", "used_weight") == [("meat", 24_000)]


@pytest.mark.parametrize("copies", [0, 1, 3])
def test_run_out_counts_duplicate_products_and_lines_and_skips_null_keys(
    table, kitchen, as_if_large, copies
):
    products = table(
        "products",
        "product_id sku",
        [(WINGS, "W"), (WINGS, "W"), (5, "W"), (6, None), (None, "W")],
    )
    sales = [(product, "2025-03-01", 7) for product in (WINGS, 5, 6, None, UNKNOWN)]
    sales += [(WINGS, None, 50), (WINGS, "2025-02-01", None)]
    lines = table("order_lines", "product_id created_at quantity", sales * copies)
    actual = run_out.stock_run_out(lines, products, *kitchen[1:])
    assert collect_sorted_rows(actual, "run_out_date", "used_weight") == (
        [(date(2025, 3, 1), 2520 * copies)] if copies else []
    )
