"""All staff and export lines in this module, including the intentionally invalid lines, are synthetic test data."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.reports.restaurant import staffing, trading, validation
from tallyhouse.sources.exports import StagedExports
from tallyhouse.sources.layouts import ALL_LAYOUTS
from tests.support import assert_same_rows, create_raw_lines_df, collect_sorted_rows

EXPORTS = {
    "staff.csv": ["s1;Kim;Lee;Chef;17,25", "s2;Kim;Lee;Driver;10"],
    "shift.csv": [
        "day;Monday;10:30:00;15:00:00",
        "night;Monday;15:00:00;11:00:00",
        "none;Monday;12:00:00;12:00:00",
    ],
    "rota.csv": [
        "1;r;08.03.2025;day;s1",
        "2;r;08.03.2025 23:00;night;s1",
        "3;r;09.03.2025;day;s1",
        "4;r;09.03.2025;none;s1",
        "5;r;09.03.2025;DAY;s2",
        "6;r;09.03.2025;day;ghost",
        "7;r;09.03.2025;day;ghost",
    ],
    "item.csv": ["pizza;P;Pizza;Main;Large;12,5"],
    "recipe.csv": ["1;P;dough;250", "2;P;basil;5"],
    "ingredient.csv": ["dough;Dough;2000;g;4"],
    "inventory.csv": ["1;dough;1", "2;dough;3"],
    "orders.csv": [
        "1;001;08.03.2025 12:00;pizza;8;1;1;1",
        "2;002;10.03.2025;soup;1;1;0;1",
    ],
}


@pytest.fixture(scope="module")
def current(spark):
    staged = StagedExports(create_raw_lines_df(spark, EXPORTS))
    tables = {layout.table: staged.current(layout) for layout in ALL_LAYOUTS}
    return lambda names: [tables[name] for name in names.split()]


def test_roster_keeps_rows_with_unmatched_staff_or_shifts(current):
    roster = collect_sorted_rows(staffing.staff_roster(*current("rota staff shift")))
    assert roster[1] == (
        2,
        datetime(2025, 3, 8, 23),
        "Kim",
        "Lee",
        Decimal("17.25"),
        "15:00:00",
        "11:00:00",
    )
    assert roster[4] == (5, datetime(2025, 3, 9), "Kim", "Lee", 10, None, None)
    assert roster[5] == (
        6,
        datetime(2025, 3, 9),
        None,
        None,
        None,
        "10:30:00",
        "15:00:00",
    )


def test_labor_cost_counts_overnight_shifts_and_groups_by_staff_id(current):
    costs = staffing.labor_cost(*current("rota staff shift")).select(
        "staff_id", "shifts", "hours", "labor_cost"
    )
    assert_same_rows(
        costs, [("ghost", 2, 9.0, None), ("s1", 4, 29.0, 500.25), ("s2", 1, None, None)]
    )


def test_overlaps_include_overnight_shifts_but_not_adjacent_or_zero_length_shifts(
    current,
):
    assert collect_sorted_rows(staffing.rota_overlaps(*current("rota shift"))) == [
        ("ghost", 6, 7, 16200),
        ("s1", 2, 3, 1800),
    ]


def test_daily_profit_covers_every_day_with_an_order_or_shift(current):
    assert_same_rows(
        trading.daily_profit(
            *current("orders item recipe ingredient rota staff shift")
        ),
        [
            (date(2025, 3, 8), 100, 4.0, 422.625, -326.625),
            (date(2025, 3, 9), 0, 0.0, 77.625, -77.625),
            (date(2025, 3, 10), 0, 0.0, 0.0, 0.0),
        ],
    )


def test_hourly_staffing_allocates_shifts_by_weekday_and_hour(current):
    hours = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            trading.hourly_staffing(*current("orders item rota shift"))
        )
    }
    assert hours[6, 10] == (0, 0, 0.5, 0)
    assert hours[6, 12] == (1, 100, 1, 100)
    assert hours[7, 10] == (0, 0, 2.5, 0)
    assert hours[1, 0] == (1, 0, 0, None)
    assert sum(staff_hours for _, _, staff_hours, _ in hours.values()) == 38


def test_stock_report_subtracts_total_usage_from_each_inventory_row(current):
    assert_same_rows(
        trading.stock_report(*current("orders item recipe ingredient inventory")),
        [
            (None,) * 8,
            ("basil", None, None, 40, None, None, None, True),
            ("dough", 1, "Dough", 2000, 4.0, 2000, 0, True),
            ("dough", 2, "Dough", 2000, 4.0, 6000, 4000, False),
        ],
    )


def test_duplicate_key_check_only_compares_valid_lines_within_a_drop(spark):
    first_drop = {
        "inventory.csv": [
            "7;a;1",
            "007;a;2",
            '"7";a;3',
            "7;;x",
            "8;a",
            '9;"a;1',
            "10;elevenchars;1",
        ]
    }
    assert collect_sorted_rows(
        validation.constraint_violations(
            create_raw_lines_df(spark, first_drop, {"inventory.csv": ["7;a;4"]})
        )
    ) == [
        ("inventory.csv", "*", "malformed", 2),
        ("inventory.csv", "inv_id", "duplicate_key", 2),
        ("inventory.csv", "item_id", "max_length", 1),
        ("inventory.csv", "item_id", "not_null", 1),
        ("inventory.csv", "quantity", "type", 1),
    ]
