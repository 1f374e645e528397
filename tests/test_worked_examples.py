"""Check job outputs against hand-calculated results for a small business. Customers and malformed rows are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tallyhouse.commands import COMMANDS
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.storage.outputs import read_output
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    stopped_before_completing,
    write_data_folder,
)

JANUARY = date(2025, 1, 10)
FEBRUARY = date(2025, 2, 10)
APRIL = date(2025, 4, 10)
NOON = datetime(2025, 1, 10, 12)
LAST_MINUTE = datetime(2025, 1, 10, 12, 59)
SPRING = datetime(2025, 4, 10, 8)
FIRST_LOAD = datetime(2025, 5, 1, 23, 59)
SECOND_LOAD = datetime(2025, 5, 2)
SALES, RENT, PIE, TEA = 1, 2, 1, 2
CITY, STATE = "Los Angeles", "California"

ORDERS = [
    *[(1, 7, JANUARY, CITY, STATE, "Van")] * 2,
    (2, 7, APRIL, CITY, STATE, "Van"),
    (3, None, None, CITY, STATE, None),
    (4, 8, FEBRUARY, "los angeles", "california", "Van"),
    (5, 8, None, None, None, "Air"),
]
EXPORTS = [
    (1, "orders.csv", "1;007;10.01.2025 12:00;pie;2;7;1;1"),
    (1, "orders.csv", "2;008;10.01.2025 12:59;soup;1;9;0;2"),
    (1, "orders.csv", "3;008;10.01.2025 12:59;soup;1;7;0;1"),
    (2, "orders.csv", "1;007;10.01.2025 12:00;pie;3;7;1;1"),
    (2, "orders.csv", "2;008;10.01.2025 12:59;pie;many;7;0;1"),
    (1, "item.csv", "pie;P;Pie;Main;L;4,5"),
    (1, "customers.csv", "7;Ann;Lee"),
    (1, "address.csv", '1;"Elm; 1";;Ely;01'),
    (1, "recipe.csv", "1;Q;flour;5"),
]
TABLES = {
    "shop_orders": (
        "order_id customer_id order_date delivery_city delivery_state shipping_mode",
        ORDERS,
    ),
    "shop_customers": (
        "customer_id delivery_address1 delivery_city delivery_zipcode",
        [(7, "Elm 1", "Ely", "01")],
    ),
    "products": (
        "product_id sku item_name item_cat product_price",
        [(PIE, "P", "Pie", "Main", 5), (TEA, "T", "Tea", None, 2)],
    ),
    "order_lines": (
        "row_id order_id created_at product_id quantity sale_price customer_id delivery",
        [
            (1, 1, NOON, PIE, 2, "4.50", 7, True),
            (2, 1, NOON, PIE, 2, "4.50", 7, True),
            (3, 2, SPRING, PIE, -1, None, 8, None),
            (4, 3, LAST_MINUTE, TEA, None, 2, None, False),
            (5, None, NOON, 99, 1, 3, 7, True),
            (6, 4, None, None, 5, 1, None, None),
        ],
    ),
    "recipe": (
        "row_id recipe_id ing_id quantity",
        [
            (1, "P", "flour", 100),
            (2, "P", "flour", 100),
            (3, "P", "salt", 1),
            (4, "P", "?", 1),
        ],
    ),
    "ingredient": (
        "ing_id ing_name ing_weight ing_price stock_packs",
        [
            ("flour", "Flour", 300, "1.50", 2),
            ("salt", "Salt", 10, 1, None),
            ("oil", "Oil", 500, 4, 1),
        ],
    ),
    "ingredient_deliveries": (
        "delivery_id ing_id delivery_date packs",
        [
            (1, "flour", FEBRUARY, 2),
            (2, "flour", FEBRUARY, -1),
            (3, "Flour", FEBRUARY, 9),
            (4, "oil", None, None),
        ],
    ),
    "dim_date": (
        "calendar_date fiscal_year fiscal_month year_month",
        [(day, 2025, day.month, f"{day:%Y-%m}") for day in (JANUARY, FEBRUARY, APRIL)],
    ),
    "dim_account": (
        "account_id account_group pnl_line sign_multiplier",
        [(SALES, "Revenue", "Sales", 1), (RENT, "OPEX", None, -1)],
    ),
    "finance_fact": (
        "posting_id posting_date account_id entity_id scenario amount loaded_at",
        [
            (1, JANUARY, SALES, 1, "Actual", 10, FIRST_LOAD),
            *[(2, FEBRUARY, SALES, 1, "Actual", 10, FIRST_LOAD)] * 2,
            (3, APRIL, SALES, 1, "Actual", 40, SECOND_LOAD),
            (4, APRIL, SALES, 2, "Actual", 5, SECOND_LOAD),
            (5, APRIL, SALES, 1, "Budget", 50, SECOND_LOAD),
            (6, APRIL, RENT, 1, "Budget", 8, SECOND_LOAD),
            (7, JANUARY, SALES, 2, "Actual", None, SECOND_LOAD),
            (8, None, SALES, 1, None, None, SECOND_LOAD),
        ],
    ),
    "restaurant_csv": (
        "line_id line_no drop_id file_name line_text",
        [(number, number, *line) for number, line in enumerate(EXPORTS, start=2)],
    ),
}

ELM = ("Elm 1", None, "Ely", "01")
NOWHERE = (None,) * 4
EXPECTED = {
    "orders_in_state": ORDERS[:4],
    "state_order_span": [
        (STATE, APRIL, JANUARY),
        ("california", FEBRUARY, FEBRUARY),
        (None, None, None),
    ],
    "shipping_mode_reach": [("Van", 3, 1), (None, 1, 0)],
    "order_activity": [
        (1, 1, 5, 2, "Main", "Pie", NOON, *ELM, True),
        (2, 1, 5, 2, "Main", "Pie", NOON, *ELM, True),
        (3, 2, 5, -1, "Main", "Pie", SPRING, *NOWHERE, None),
        (4, 3, 2, None, None, "Tea", LAST_MINUTE, *NOWHERE, False),
        (5, None, None, 1, None, None, NOON, *ELM, True),
        (6, 4, None, 5, None, None, None, *NOWHERE, None),
    ],
    "item_quantities": [
        (PIE, "Pie", "Main", 3),
        (TEA, "Tea", None, None),
        (99, None, None, 1),
        (None, None, None, 5),
    ],
    "restaurant_order_activity": [
        (
            1,
            "007",
            Decimal("4.5"),
            3,
            "Main",
            "Pie",
            NOON,
            "Elm; 1",
            None,
            "Ely",
            "01",
            True,
        ),
        (2, "008", None, 1, None, None, LAST_MINUTE, *NOWHERE, False),
        (
            3,
            "008",
            None,
            1,
            None,
            None,
            LAST_MINUTE,
            "Elm; 1",
            None,
            "Ely",
            "01",
            False,
        ),
    ],
    "restaurant_orphan_audit": [
        ("orders.item_id", 3, 2, 1),
        ("orders.cust_id", 3, 1, 1),
        ("orders.add_id", 3, 1, 1),
        *(
            (column, 1, 1, 1)
            for column in ("item.sku", "recipe.recipe_id", "recipe.ing_id")
        ),
        *(
            (column, 0, 0, 0)
            for column in ("inventory.item_id", "rota.shift_id", "rota.staff_id")
        ),
    ],
    "revenue_trend_forecast": [(1, 3, 10.0, 50.0), (2, 1, None, None)],
    "stream_control_totals": [
        (date(2025, 5, 1), "Actual", 2, 0, 20, JANUARY),
        (date(2025, 5, 2), "Actual", 3, 1, 45, JANUARY),
        (date(2025, 5, 2), "Budget", 2, 0, 58, APRIL),
        (date(2025, 5, 2), None, 1, 1, None, None),
    ],
    "stream_budget_variance": [
        ("2025-01", "Sales", 10, 0, 10, None),
        ("2025-02", "Sales", 20, 0, 20, None),
        ("2025-04", "Sales", 45, 50, -5, -0.1),
        ("2025-04", None, 0, -8, 8, -1.0),
    ],
    "stream_hourly_sales": [
        (NOON, "Main", 2, 2, 4, 18),
        (NOON, None, 2, 1, 1, 3),
        (SPRING, "Main", 1, 0, -1, 0),
    ],
    "stream_stock_remaining": [
        ("flour", "Flour", 600, 0, True),
        ("salt", "Salt", 3, None, True),
        ("oil", "Oil", 0, 500, False),
    ],
    "ingredient_stock_close": [
        ("flour", date(2025, 1, 1), 600, 0, 800, -200, -1.0),
        ("flour", date(2025, 2, 1), -200, 300, 0, 100, 0.5),
        ("flour", date(2025, 4, 1), 100, 0, -200, 300, 1.5),
        ("salt", date(2025, 1, 1), None, 0, 4, None, None),
        ("salt", date(2025, 4, 1), None, 0, -1, None, None),
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    def align_rows_to_schema(
        table_name: str, columns: str, rows: list[tuple]
    ) -> list[tuple]:
        schema_columns = StructType.fromDDL(SCHEMAS[table_name]).names
        return [
            tuple(map(dict(zip(columns.split(), row, strict=True)).get, schema_columns))
            for row in rows
        ]

    tables = {
        name: align_rows_to_schema(name, *table_spec)
        for name, table_spec in TABLES.items()
    }
    return write_data_folder(tmp_path_factory.mktemp("worked"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_output_matches_expected_rows(spark, data_dir, name):
    assert_same_rows(COMMANDS[name](spark, data_dir), EXPECTED[name])


def test_stock_close_quarantines_invalid_deliveries_and_reruns_after_interruption(
    spark, data_dir, tmp_path
):
    job = "ingredient_stock_close"
    with stopped_before_completing():
        COMMANDS[job](spark, data_dir, str(tmp_path))
    COMMANDS[job](spark, data_dir, str(tmp_path))
    assert_same_rows(
        read_output(spark, str(tmp_path), job, "stock_ledger"), EXPECTED[job]
    )
    unbooked = collect_sorted_rows(
        read_output(spark, str(tmp_path), job, "unbooked_deliveries"),
        "delivery_id",
        "reason",
    )
    assert unbooked == [(3, "unknown_ingredient"), (4, "no_date; no_packs")]
