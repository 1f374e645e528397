"""All employee names in this module are fictional."""

import pytest

from tallyhouse.reports.org import chart
from tallyhouse.sources.tables import read_table
from tests.support import collect_rows, collect_sorted_rows


@pytest.fixture
def employees(table):
    reachable = [
        (1, "Zoe", None),
        (2, "Al", None),
        (3, "Bo ", 1),
        (4, None, 2),
        (5, "Cy", 4),
        (6, "Di", 2),
    ]
    unreachable = [(7, "Ed", 7), (8, "Flo", 7), (9, "Gus", 0)]
    return table(
        "employees", "employee_id first_name manager_id", reachable + unreachable
    )


def test_org_levels_are_sorted_by_level_and_manager(employees, as_if_large):
    levels = collect_rows(
        chart.org_levels(employees), "org_level", "manager_id", "employee_id"
    )
    assert levels == [
        (0, None, 1),
        (0, None, 2),
        (1, 1, 3),
        (1, 2, 4),
        (1, 2, 6),
        (2, 4, 5),
    ]


def test_null_name_propagates_to_descendant_paths(employees):
    paths = collect_rows(chart.org_paths(employees), "employee_id", "reporting_path")
    assert paths == [
        (2, "Al"),
        (1, "Zoe"),
        (4, None),
        (6, "Al > Di"),
        (3, "Zoe > Bo "),
        (5, None),
    ]


def test_unreachable_employees_are_reported_with_root_cause_record(employees):
    assert collect_sorted_rows(chart.org_unreachable(employees)) == [
        (7, "in_cycle", 7),
        (8, "below_cycle", 7),
        (9, "unknown_manager", 9),
    ]


def test_org_paths_match_recursive_cte(spark, small_data):
    employees = read_table(spark, small_data, "employees")
    expected = spark.sql(
        """
        WITH RECURSIVE chart AS (
            SELECT employee_id, 0 AS depth, first_name AS names FROM {staff} WHERE manager_id IS NULL
            UNION ALL
            SELECT below.employee_id, depth + 1, names || ' > ' || first_name
            FROM {staff} below JOIN chart ON chart.employee_id = below.manager_id
        )
        SELECT * FROM chart
        """,
        staff=employees,
    )
    assert collect_sorted_rows(
        chart.org_paths(employees), "employee_id", "org_level", "reporting_path"
    ) == collect_sorted_rows(expected)
