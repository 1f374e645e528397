"""Compare approximate aggregates with exact results on the sample tables and on inputs that exceed sketch capacity."""

from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.reports.estimates import queries, reach, sales
from tallyhouse.storage.outputs import read_output
from tests.support import append_data_file, collect_sorted_rows, query_duckdb


@pytest.fixture(params=["medium_data", "odd_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_customer_reach(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        "SELECT delivery_state, shipping_mode, count(*), count(DISTINCT customer_id) FROM shop_orders GROUP BY ALL",
    )
    actual = {
        row[:3]: row[3]
        for row in collect_sorted_rows(queries.approx_customer_reach(spark, data_dir))
    }
    assert actual == {row[:3]: approx_count(row[3]) for row in exact}


def test_reach_is_zero_when_all_customer_ids_are_null(table):
    assert collect_sorted_rows(
        reach.approx_customer_reach(table("shop_orders", "order_id", [(1,)]))
    ) == [(None, None, 1, 0)]


def test_rolling_customers_can_be_computed_from_stored_sketches(
    spark, data_dir, tmp_path
):
    exact = query_duckdb(
        data_dir,
        """
        WITH visits AS (
            SELECT DISTINCT delivery_state AS state, date_trunc('month', order_date)::DATE AS month, customer_id
            FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
        )
        SELECT m.state, m.month, count(DISTINCT customer_id) FILTER (v.month = m.month), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT state, month FROM visits) m
        JOIN visits v ON v.state IS NOT DISTINCT FROM m.state AND datediff('month', v.month, m.month) BETWEEN 0 AND 11
        GROUP BY m.state, m.month
        """,
    )
    actual = collect_sorted_rows(
        queries.approx_rolling_customers(spark, data_dir, str(tmp_path))
    )
    assert {row[:2]: row[2:] for row in actual} == {
        row[:2]: (approx_count(row[2]), approx_count(row[3])) for row in exact
    }
    stored_sketches = read_output(
        spark, str(tmp_path), "approx_rolling_customers", "monthly_sketches"
    )
    assert collect_sorted_rows(reach.rolling_customers(stored_sketches)) == actual


def test_new_and_late_orders_merge_into_stored_sketches_without_double_counting(
    spark, tmp_path
):
    def add_orders(folder: str, orders: list[tuple]) -> list[tuple]:
        data_dir = str(tmp_path / folder)
        append_data_file(
            data_dir,
            "shop_orders",
            [
                (order_id, *order, None, None, None)
                for order_id, order in enumerate(orders)
            ],
        )
        return collect_sorted_rows(
            queries.approx_rolling_customers(spark, data_dir, str(tmp_path))
        )

    add_orders("history", [(1, "2025-01-05"), (2, "2025-02-05"), (3, "2025-02-10")])
    assert add_orders(
        "recent",
        [(3, "2025-02-10"), (1, "2025-02-11"), (4, "2025-02-11"), (9, "2025-02-09")],
    ) == [
        (None, date(2025, 1, 1), 1, 1),
        (None, date(2025, 2, 1), 5, 5),
    ]


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    month = F.col("id") % 14
    orders = spark.range(1_400_000).select(
        F.lit("CA").alias("delivery_state"),
        F.add_months(F.lit(date(2024, 1, 15)), month).alias("order_date"),
        (F.floor(F.col("id") / 14) + month * 10_000).alias("customer_id"),
    )
    sketches = reach.monthly_customer_sketches(orders)
    assert sketches.agg(F.max(F.length("customers"))).first()[0] < 33_000
    assert [
        row[2:] for row in collect_sorted_rows(reach.rolling_customers(sketches))
    ] == [
        (approx_count(100_000), approx_count(100_000 + 10_000 * min(prior_months, 11)))
        for prior_months in range(14)
    ]


def test_order_value_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """
        SELECT delivery_state, list(value ORDER BY value)
        FROM (SELECT DISTINCT order_id, delivery_state FROM shop_orders)
        JOIN (SELECT order_id, sum(sale_price::DECIMAL(38, 2) * quantity) AS value FROM order_lines GROUP BY ALL)
            USING (order_id)
        WHERE value IS NOT NULL GROUP BY ALL
        """,
    )
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            queries.approx_order_value_quantiles(spark, data_dir)
        )
    }
    assert {state: row[0] for state, row in actual.items()} == {
        state: len(values) for state, values in exact
    }
    for state, values in exact:
        for quantile, estimate in zip(
            sales.QUANTILES.values(), actual[state][1:], strict=True
        ):
            assert estimate in values
            assert bisect_left(values, estimate) / len(values) <= quantile + 0.005
            assert bisect_right(values, estimate) / len(values) >= quantile - 0.005


def test_quantiles_are_accurate_on_large_input(spark):
    order_ids = spark.range(300_000).withColumnRenamed("id", "order_id")
    lines = order_ids.withColumns(
        {"quantity": F.lit(1), "sale_price": F.col("order_id").cast("decimal(10,2)")}
    )
    (row,) = collect_sorted_rows(
        sales.approx_order_value_quantiles(
            order_ids.withColumn("delivery_state", F.lit("CA")), lines
        )
    )
    assert [float(value) for value in row[2:]] == pytest.approx(
        [150_000, 270_000, 297_000], abs=300
    )


def assert_best_sellers(actual: list[tuple], exact: list[tuple]) -> None:
    estimates = {
        (year, product, total): line_count
        for year, product, line_count, total in actual
    }
    exact_counts = {
        (year, product, total): line_count for year, product, line_count, total in exact
    }
    assert len(estimates) == len(actual)
    assert {
        key for key, line_count in exact_counts.items() if line_count >= 0.01 * key[2]
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= 0.008 * key[2]
            and abs(estimate - exact_counts[key]) <= 0.002 * key[2]
        )


def test_popular_products(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """
        SELECT year(created_at) AS y, product_id, count(*), sum(count(*)) OVER (PARTITION BY y) FROM order_lines
        WHERE product_id IS NOT NULL AND order_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2
        """,
    )
    assert_best_sellers(
        collect_sorted_rows(queries.approx_popular_products(spark, data_dir)), exact
    )


@pytest.mark.parametrize("best_sellers", [0, 3, 100])
def test_detects_products_at_one_percent_threshold_in_large_catalog(
    spark, best_sellers
):
    product = F.when(F.col("id") % 100 < best_sellers, F.col("id") % 100).otherwise(
        F.col("id") + 100
    )
    lines = spark.range(500_000).select(
        product.alias("product_id"),
        F.lit(1).alias("order_id"),
        F.lit(date(2025, 1, 1)).alias("created_at"),
    )
    exact = [(2025, product_id, 5000, 500_000) for product_id in range(best_sellers)]
    assert_best_sellers(
        collect_sorted_rows(sales.approx_popular_products(lines)), exact
    )


def test_quantiles_preserve_order_values_beyond_double_precision(table):
    orders = table(
        "shop_orders",
        "order_id delivery_state",
        [(0, None), (1, "small"), *((order_id, "near") for order_id in (2, 3, 4))],
    )
    high_value_lines = [
        (order_id, 2_000_001, "99999999.99") for order_id in (0, 2, 3, 4)
    ]
    lines = table(
        "order_lines",
        "order_id quantity sale_price",
        [*high_value_lines, (1, 1, "0.07"), (3, 1, "0.01"), (4, 1, "0.02")],
    )
    value = Decimal("200000099979999.99")
    cent = Decimal("0.01")
    assert collect_sorted_rows(sales.approx_order_value_quantiles(orders, lines)) == [
        (None, 1, value, value, value),
        ("near", 3, value + cent, value + 2 * cent, value + 2 * cent),
        ("small", 1, 7 * cent, 7 * cent, 7 * cent),
    ]
