from datetime import date, timedelta

import numpy as np
import pytest

from tallyhouse.models import queries, segments
from tests.support import collect_sorted_rows, query_duckdb

CUSTOMER_HISTORY_SQL = """
    SELECT customer_id, count(DISTINCT order_id), max(max(order_date)) OVER () - max(order_date)
    FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1 ORDER BY 1"""


@pytest.mark.parametrize("folder", ["small_data", "medium_data"])
def test_clustering_converges_with_low_inertia(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    customers = collect_sorted_rows(queries.customer_segments(spark, data_dir))
    assert [row[:3] for row in customers] == query_duckdb(
        data_dir, CUSTOMER_HISTORY_SQL
    )

    _, order_counts, recency_days, labels = np.array(customers).T
    points = np.column_stack([np.log(order_counts), recency_days])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.35 * (points**2).sum()
    )


def test_well_separated_clusters_are_numbered_by_descending_engagement(table):
    profiles = [(30, 0), (1, 0), (8, 700), (1, 700)]
    purchases = [
        (
            customer_id,
            date(2025, 1, 1) - timedelta(profiles[customer_id % 4][1] + customer_id),
        )
        for customer_id in range(20)
        for _ in range(profiles[customer_id % 4][0])
    ]
    orders_df = table(
        "shop_orders",
        "order_id customer_id order_date",
        [(order_id, *purchase) for order_id, purchase in enumerate(purchases)],
    )
    actual = collect_sorted_rows(
        segments.segment_customers(orders_df), "customer_id", "segment"
    )
    assert actual == [(customer_id, customer_id % 4) for customer_id in range(20)]


@pytest.mark.parametrize("customers", [0, 1, 5])
def test_identical_customers_share_one_segment(table, customers):
    rows = [(i, i, "2025-01-01") for i in range(customers)] * 2 + [
        (-1, None, "2026-01-01")
    ]
    segments_df = segments.segment_customers(
        table("shop_orders", "order_id customer_id order_date", rows)
    )
    assert collect_sorted_rows(segments_df) == [(i, 1, 0, 0) for i in range(customers)]
    assert [dtype for _, dtype in segments_df.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "int",
    ]
