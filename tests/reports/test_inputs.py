import pytest

from tallyhouse.reports.inputs import constraints, queries
from tests import odd_tables
from tests.support import assert_matches_sql, collect_sorted_rows, write_data_folder


def test_duplicate_keys_are_allowed_only_for_identical_rows_in_specific_tables(table):
    tables = {
        "shop_orders": table(
            "shop_orders",
            "order_id customer_id",
            [(1, 7), (1, 7), (1, None), (None, 7), (None, 8)],
        ),
        "dim_org_unit": table(
            "dim_org_unit",
            "unit_id unit_type",
            [(1, "entity"), (1, "entity"), (2, None)],
        ),
    }
    assert collect_sorted_rows(constraints.input_table_check(tables)) == [
        ("dim_org_unit", "unit_id", "duplicate_key", 1),
        ("dim_org_unit", "unit_id", "not_null", 0),
        ("dim_org_unit", "unit_type", "not_null", 1),
        ("shop_orders", "order_id", "duplicate_key", 1),
        ("shop_orders", "order_id", "not_null", 2),
    ]


def test_detects_violations_of_every_constraint_in_every_table(
    spark, tmp_path, as_if_large
):
    first_tables = odd_tables.generate_tables(seed=1)
    second_tables = odd_tables.generate_tables(seed=2)
    invalid_tables = {
        name: [*rows, *second_tables[name], (None,) * len(rows[0])]
        for name, rows in first_tables.items()
    }
    data_dir = write_data_folder(tmp_path, invalid_tables)
    findings = queries.input_table_check(spark, data_dir)
    assert_matches_sql(findings, "input_table_check", data_dir)
    assert findings.filter("violations = 0").isEmpty()


def test_raises_when_folder_has_no_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        queries.input_table_check(spark, str(tmp_path))
