from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.models import demand, queries
from tallyhouse.sources.tables import read_tables
from tests.support import assert_same_rows, collect_sorted_rows, query_duckdb

TODAY = date(2025, 12, 31)


@pytest.fixture
def sales(table):
    """Return a factory that builds one product's order lines from weekly unit sales, most recent week first."""

    def build(weekly_units: list[int]):
        rows = [
            (1, TODAY - timedelta(weeks=weeks_ago), units)
            for weeks_ago, units in enumerate(weekly_units)
            if units
        ]
        return table("order_lines", "product_id created_at quantity", rows)

    return build


@pytest.fixture
def recipes(table):
    recipe = [("P", ing_id, 100) for ing_id in ("counted", "uncounted", "unpacked")]
    return table("products", "product_id sku", [(1, "P")]), table(
        "recipe", "recipe_id ing_id quantity", recipe
    )


@pytest.fixture
def no_purchases(table):
    return table("ingredient_deliveries", "ing_id", []), table(
        "supplier_lead_times", "ing_id", []
    )


def test_trend_matches_weighted_least_squares_including_zero_sales_weeks(sales):
    weeks_ago = np.arange(150)
    units = np.where(weeks_ago % 3 == 1, 0, 400 - 2 * weeks_ago)
    slope, level = np.polyfit(
        -weeks_ago, units, deg=1, w=np.sqrt(0.5 ** (weeks_ago / demand.HALF_LIFE_WEEKS))
    )
    trend = demand.fit_product_trends(sales(units.tolist()), TODAY).first()
    assert (trend.sold, trend.level, trend.growth) == pytest.approx(
        (units.sum(), level, slope), rel=0.005
    )


def test_trend_is_nearly_flat_with_two_weeks_of_history(sales):
    trend = demand.fit_product_trends(sales([30, 10]), TODAY).first()
    assert trend.level == pytest.approx(20, abs=0.5) and 0 < trend.growth < 0.5


def test_constant_demand_orders_whole_packs_at_stockout(
    table, sales, recipes, no_purchases
):
    stock_rows = [
        ("counted", 1300, 5),
        ("uncounted", 1300, None),
        ("unpacked", 0, 9),
        ("unused", 1300, 1),
    ]
    ingredients_df = table("ingredient", "ing_id ing_weight stock_packs", stock_rows)
    forecast = demand.forecast_demand(
        sales([10] * 4), *recipes, ingredients_df, *no_purchases, horizon=5
    )
    forecast = forecast.orderBy("weeks_ahead").collect()

    def get_weekly_values(ing_id: str, column: str) -> list:
        return [row[column] for row in forecast if row.ing_id == ing_id]

    assert get_weekly_values("counted", "week_start")[:2] == [
        date(2026, 1, 1),
        date(2026, 1, 8),
    ]
    assert get_weekly_values("counted", "forecast_weight") == pytest.approx([1000] * 5)
    assert get_weekly_values("counted", "projected_weight") == pytest.approx(
        [1500, 500, -500, -1500, -2500]
    )
    assert get_weekly_values("counted", "packs_to_order") == [0, 0, 1, 1, 0]
    assert get_weekly_values("uncounted", "packs_to_order") == [1, 1, 1, 1, 0]
    assert (
        get_weekly_values("uncounted", "projected_weight")
        == get_weekly_values("unpacked", "packs_to_order")
        == [None] * 5
    )
    assert (
        get_weekly_values("unused", "forecast_weight")
        == get_weekly_values("unused", "packs_to_order")
        == [0] * 5
    )


def test_safety_stock_meets_service_level_for_variable_demand(
    table, sales, recipes, no_purchases
):
    ingredients_df = table("ingredient", "ing_id ing_weight", [("counted", 100)])
    tables = sales([15, 5] * 60), *recipes, ingredients_df, *no_purchases
    forecast_df = demand.forecast_demand(*tables, horizon=4, service_level=0.975)
    safety_stocks = [
        safety_stock
        for _, safety_stock in collect_sorted_rows(
            forecast_df, "weeks_ahead", "safety_weight"
        )
    ]
    for weeks, safety_stock in enumerate(safety_stocks, start=1):
        mean = 1000 * weeks
        variance = 500**2 * weeks * (1 + weeks / demand.HALF_LIFE_WEEKS)
        simulated_demand = np.random.default_rng(weeks).gamma(
            mean**2 / variance, variance / mean, 200_000
        )
        assert np.mean(simulated_demand <= mean + safety_stock) == pytest.approx(
            0.975, abs=0.003
        )
    assert len(safety_stocks) == 4


def test_deliveries_increase_stock_and_shortest_lead_time_sets_order_date(
    table, sales, recipes
):
    ingredients_df = table(
        "ingredient", "ing_id ing_weight stock_packs", [("counted", 1000, 1)]
    )
    deliveries = [
        ("counted", "2025-12-01", 3),
        ("counted", None, 1),
        ("counted", "2026-02-01", 50),
    ]
    lead_times = [
        (1, "counted", "Slow", 9),
        (2, "counted", "Fast", 3),
        (3, "counted", "Unsure", None),
    ]
    forecast_df = demand.forecast_demand(
        sales([10] * 4),
        *recipes,
        ingredients_df,
        table("ingredient_deliveries", "ing_id delivery_date packs", deliveries),
        table(
            "supplier_lead_times", "row_id ing_id supplier_name lead_days", lead_times
        ),
        as_of=TODAY,
        horizon=2,
    )
    actual_df = forecast_df.select(
        "as_of", "supplier_name", "order_by", F.round("projected_weight")
    )
    assert collect_sorted_rows(actual_df) == [
        (TODAY, "Fast", date(2025, 12, 29), 0),
        (TODAY, "Fast", date(2026, 1, 5), -1000),
    ]


def test_forecast_is_robust_to_future_dated_outliers(spark, table, medium_data):
    table_names = (
        "order_lines",
        "products",
        "recipe",
        "ingredient",
        "ingredient_deliveries",
        "supplier_lead_times",
    )
    lines_df, *other_tables = read_tables(spark, medium_data, *table_names)
    outliers_df = table(
        "order_lines",
        "created_at product_id quantity",
        [("2052-06-01", None, None), ("2031-01-01", 1, 1)],
    )

    def get_forecast_totals(history_df) -> tuple:
        forecast_df = demand.forecast_demand(history_df, *other_tables)
        return (
            forecast_df.groupBy("as_of")
            .sum("forecast_weight", "packs_to_order")
            .first()
        )

    (baseline_as_of, *baseline_totals), (actual_as_of, *actual_totals) = (
        get_forecast_totals(lines_df),
        get_forecast_totals(lines_df.unionByName(outliers_df)),
    )
    assert baseline_as_of == actual_as_of and actual_totals == pytest.approx(
        baseline_totals, rel=0.01
    )


def test_backtest_does_not_leak_holdout_weeks(sales, recipes):
    backtest_df = demand.backtest_demand(
        sales([40, 0] + [10] * 13), *recipes, horizon=2
    )
    assert_same_rows(
        backtest_df,
        [
            (1, 3, 0, 3000.0, None, None, None, None, None, 1.0, date(2025, 12, 17)),
            (2, 3, 12000, 3000.0, 0.75, 0.75, 0.75, 0.5, 0.5, 0.0, date(2025, 12, 17)),
        ],
    )


def test_forecast_beats_baselines_is_unbiased_and_meets_service_level(
    spark, medium_data
):
    weekly_metrics = queries.ingredient_demand_backtest(spark, medium_data).toPandas()
    horizon_metrics = weekly_metrics.iloc[-1]
    assert weekly_metrics.error_ratio.mean() < weekly_metrics.naive_error_ratio.mean()
    assert horizon_metrics.horizon_error_ratio < min(
        0.7, horizon_metrics.trailing_horizon_error_ratio
    )
    assert weekly_metrics.forecast_weight.sum() == pytest.approx(
        weekly_metrics.used_weight.sum(), rel=0.2
    )
    assert weekly_metrics.service_level.mean() == pytest.approx(
        demand.SERVICE_LEVEL, abs=0.04
    )


@pytest.mark.parametrize("folder", ["odd_data", "empty_data"])
def test_every_ingredient_has_non_negative_forecast(
    spark, request, as_if_large, folder
):
    data_dir = request.getfixturevalue(folder)
    forecast = (
        queries.ingredient_demand_forecast(spark, data_dir, horizon=2)
        .orderBy("ing_id", "weeks_ahead")
        .collect()
    )
    expected = query_duckdb(
        data_dir, "SELECT ing_id, unnest([1, 2]) FROM ingredient ORDER BY 1, 2"
    )
    assert [(row.ing_id, row.weeks_ahead) for row in forecast] == expected
    assert all(
        min(row.forecast_weight, row.safety_weight, row.packs_to_order or 0) >= 0
        for row in forecast
    )
