from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.reports.finance import checks, mart, queries, revenue, variance
from tests.support import assert_matches_sql, collect_rows, collect_sorted_rows

SEP = "2025-09-10"
OCT = "2025-10-10"
NOV = "2025-11-10"
DEC = "2025-12-10"
BOOKED_IN_DECEMBER = "2025-11-30"
SALES, RENT, TRAVEL, UNNAMED = 1, 2, 3, 4
POSTING_COLUMNS = "posting_date account_id scenario amount"


@pytest.fixture
def dates(table):
    months = {
        "2024-12-10": "2024-12",
        **{day: day[:7] for day in (SEP, OCT, NOV, DEC)},
        BOOKED_IN_DECEMBER: "2025-12",
    }
    rows = [(day, *month.split("-"), month) for day, month in months.items()]
    return table("dim_date", "calendar_date fiscal_year fiscal_month year_month", rows)


@pytest.fixture
def accounts(table):
    rows = [
        (SALES, "Revenue", "Sales", 1),
        (RENT, "OPEX", "Rent", -1),
        (TRAVEL, "OPEX", "Travel", -1),
    ]
    return table(
        "dim_account",
        "account_id account_group pnl_line sign_multiplier",
        [*rows, (UNNAMED, None, None, 1)],
    )


@pytest.fixture
def units(table):
    cost_centers = [
        (unit_id, "cost_center", name)
        for unit_id, name in {1: "North", 2: "North", 3: "East", 4: None}.items()
    ]
    return table(
        "dim_org_unit",
        "unit_id unit_type unit_name",
        [*cost_centers, (101, "entity", "A"), (102, "entity", "B")],
    )


def test_control_totals_include_start_date_and_count_null_amounts(table):
    rows = [
        ("2024-12-31", 1, "Actual", 1),
        ("2025-01-01", 1, "Actual", 2),
        (DEC, 1, None, None),
    ]
    fact = table("finance_fact", POSTING_COLUMNS, [*rows, (None, 1, "Actual", 4)])
    assert collect_rows(checks.control_totals(fact)) == [
        (None, 1, None),
        ("Actual", 1, 2),
    ]


def test_pnl_uses_fiscal_month_from_date_dimension(table, dates, accounts):
    rows = [
        (BOOKED_IN_DECEMBER, RENT, "Actual", 30),
        (NOV, RENT, "Actual", 5),
        ("2025-12-11", RENT, "Actual", 7),
    ]
    fact = table(
        "finance_fact",
        POSTING_COLUMNS,
        [*rows, (DEC, UNNAMED, "Actual", 1), (DEC, SALES, "actual", 9)],
    )
    assert collect_rows(variance.pnl_by_line(fact, dates, accounts)) == [
        ("2025-12", None, 1),
        ("2025-12", "Rent", -30),
    ]
    assert (
        collect_rows(variance.pnl_by_line(fact, dates, accounts, month="1999-01")) == []
    )


def test_variance_with_zero_negative_missing_and_null_budgets(table, dates, accounts):
    rows = [
        (DEC, SALES, "Actual", 10),
        (DEC, RENT, "Actual", 120),
        (DEC, RENT, "Budget", 100),
        (DEC, TRAVEL, "Forecast", 5),
        (DEC, UNNAMED, "Budget", None),
    ]
    assert collect_rows(
        variance.budget_variance_pct(
            table("finance_fact", POSTING_COLUMNS, rows), dates, accounts
        )
    ) == [
        (None, 0, None, None, None),
        ("Rent", -120, -100, -20, 0.2),
        ("Sales", 10, 0, 10, None),
    ]


def test_ytd_totals_reset_each_fiscal_year(table, dates, accounts):
    rows = [
        ("2024-12-10", SALES, "Actual", 7),
        (SEP, SALES, "Budget", 8),
        (DEC, SALES, "Actual", 10),
    ]
    ytd = variance.budget_variance_ytd(
        table("finance_fact", POSTING_COLUMNS, rows), dates, accounts
    )
    assert collect_sorted_rows(
        ytd,
        "fiscal_year",
        "fiscal_month",
        "actual_ytd",
        "budget_ytd",
        "variance_ytd_pct",
    ) == [
        (2024, 12, 7, 0, None),
        (2025, 9, 0, 8, -1),
        (2025, 12, 10, 8, 0.25),
    ]


def test_overspend_groups_and_breaks_ties_by_cost_center_name(
    table, dates, accounts, units
):
    expenses = [
        (DEC, 1, 5),
        (DEC, 2, 5),
        (DEC, 3, 10),
        (DEC, 4, 10),
        (DEC, 101, 99),
        (NOV, 3, -1),
    ]
    rows = [
        (day, RENT, "Actual", amount, cost_center_id)
        for day, cost_center_id, amount in expenses
    ]
    input_tables = (
        table("finance_fact", f"{POSTING_COLUMNS} cost_center_id", rows),
        dates,
        accounts,
        units,
    )
    assert collect_rows(variance.top_opex_overspend(*input_tables)) == [
        (name, 10, 0, 10) for name in (None, "East", "North")
    ]
    assert collect_sorted_rows(
        variance.opex_overspend_by_month(*input_tables, places=2)
    ) == [
        ("2025-11", 1, "East", -1, 1),
        ("2025-12", 1, None, 10, 1),
        ("2025-12", 2, "East", 10, 2),
    ]


def test_forecast_accuracy_sums_absolute_errors(table, dates, accounts):
    amounts = [
        (DEC, "Actual", 100, 101),
        (DEC, "Forecast", 90, 101),
        (DEC, "Forecast", 10, None),
    ]
    rows = [(SALES, *row) for row in [*amounts, (NOV, "Actual", 5, 101)]]
    fact = table(
        "finance_fact", "account_id posting_date scenario amount entity_id", rows
    )
    assert collect_sorted_rows(variance.forecast_accuracy(fact, dates, accounts)) == [
        (2025, "Sales", 2, 100, 100, 20, 0.2)
    ]


def test_revenue_mom_skips_months_without_postings(table, dates, accounts):
    amounts = {DEC: 5, SEP: -8, NOV: 0}
    fact = table(
        "finance_fact",
        POSTING_COLUMNS,
        [(day, SALES, "Actual", amount) for day, amount in amounts.items()],
    )
    assert collect_rows(revenue.revenue_mom(fact, dates, accounts)) == [
        ("2025-09", -8, None, None),
        ("2025-11", 0, -8, 1),
        ("2025-12", 5, 0, None),
    ]


def test_revenue_swings_exclude_changes_exactly_at_threshold(table, dates, accounts):
    postings = [(1, OCT, "0.12"), (2, NOV, "0.15"), (4, DEC, 7), (3, DEC, -7)]
    rows = [(SALES, "Actual", *posting) for posting in postings]
    fact = table(
        "finance_fact", "account_id scenario posting_id posting_date amount", rows
    )
    swings = revenue.revenue_swings_by_entity(fact, dates, accounts)
    assert collect_sorted_rows(swings) == [
        (None, "2025-12", 0, Decimal("0.15"), -1, 3, -7)
    ]


def test_missing_scenarios_overall_and_by_entity(table, dates, units):
    rows = [
        (DEC, "Actual", 101),
        (DEC, "forecast", 101),
        (DEC, "Budget", 999),
        ("2031-01-01", "Forecast", 101),
    ]
    fact = table("finance_fact", "posting_date scenario entity_id", rows)
    assert collect_sorted_rows(checks.missing_scenarios(fact, dates)) == [("Forecast",)]
    assert collect_sorted_rows(
        checks.scenario_gaps_by_entity(fact, dates, units, ["Actual", "Budget"])
    ) == [
        ("2025-12", 101, "A", "Budget"),
        ("2025-12", 102, "B", "Actual"),
        ("2025-12", 102, "B", "Budget"),
    ]


def test_duplicate_postings_ignore_amount_and_sort_by_count_descending(
    table, as_if_large
):
    rows = [
        (DEC, 1, "Actual", 1),
        (DEC, 1, "Actual", 2),
        (DEC, 1, "actual", 1),
        *[(DEC, 9, None, None)] * 3,
    ]
    duplicates = checks.duplicate_postings(table("finance_fact", POSTING_COLUMNS, rows))
    assert collect_rows(duplicates, "account_id", "scenario", "cnt") == [
        (9, None, 3),
        (1, "Actual", 2),
    ]


def test_duplicate_impact_sums_all_but_latest_posting(table, dates):
    rows = [
        *[(9, "2025-12-11", DEC, 10)] * 2,
        (2, "2025-12-12", DEC, 7),
        (3, "2025-12-12", NOV, 1),
    ]
    fact = table("finance_fact", "posting_id loaded_at posting_date amount", rows)
    assert collect_sorted_rows(checks.duplicate_posting_impact(fact, dates)) == [
        ("2025-12", None, 1, 2, 20)
    ]


def test_mapping_check_reports_each_problem_with_posting_count_and_amount(table):
    rows = [(1, "OPEX", "Rent ", 1), (2, "opex", None, None), (3, "Other", "Tax", 1)]
    accounts = table(
        "dim_account", "account_id account_group pnl_line sign_multiplier", rows
    )
    findings = checks.account_mapping_check(
        table("finance_fact", "account_id amount", [(1, 5), (1, 6)]), accounts
    )
    assert collect_sorted_rows(findings.drop("account_name")) == [
        *((1, problem, 2, 11) for problem in ["padded_line", "wrong_sign"]),
        *((2, problem, 0, None) for problem in ["no_line", "no_sign", "unknown_group"]),
    ]


def test_null_account_id_is_reported_as_unmapped(table, accounts):
    fact = table(
        "finance_fact", "account_id", [(77,), (77,), (None,), (UNNAMED,), (8,)]
    )
    assert collect_rows(checks.unmapped_accounts(fact, accounts)) == [
        (None,),
        (8,),
        (77,),
    ]


def test_reconciliation_reports_first_unmatched_dimension(
    table, dates, accounts, units
):
    keys = [
        (DEC, RENT, 3, 101),
        (None, 9, 9, 9),
        (DEC, None, 9, 9),
        (DEC, RENT, 101, 101),
        (DEC, RENT, 3, 3),
    ]
    rows = [(*key, amount) for amount, key in enumerate(keys, start=1)]
    fact = table(
        "finance_fact", "posting_date account_id cost_center_id entity_id amount", rows
    )
    assert collect_sorted_rows(mart.finance_mart(fact, dates, accounts, units)) == [
        (
            date(2025, 12, 10),
            2025,
            12,
            "2025-12",
            "A",
            "East",
            None,
            "OPEX",
            "Rent",
            -1,
            None,
            1,
            -1,
        )
    ]
    statuses = collect_sorted_rows(
        mart.finance_mart_reconciliation(fact, dates, accounts, units),
        "total_amount",
        "status",
    )
    assert [status for _, status in statuses] == [
        "in_mart",
        "no_date",
        "no_account",
        "no_cost_center",
        "no_entity",
    ]


def test_publishing_replaces_view_across_sessions(spark, small_data, empty_data):
    published_count = queries.finance_mart(
        spark, small_data, view="default.mart_under_test"
    ).count()
    assert spark.newSession().table("mart_under_test").count() == published_count > 0
    queries.finance_mart(spark, empty_data, view="mart_under_test")
    assert spark.newSession().table("mart_under_test").isEmpty()


def test_view_uses_declared_types_regardless_of_file_schema(
    spark, small_data, tmp_path
):
    type_overrides = {
        "amount": "decimal(30,4)",
        "fiscal_year": "smallint",
        "sign_multiplier": "bigint",
    }
    for name in mart.SOURCE_TABLES:
        df = spark.read.parquet(f"{small_data}/{name}.parquet")
        casts = {
            column: df[column].cast(data_type)
            for column, data_type in type_overrides.items()
            if column in df.columns
        }
        df.withColumns(casts).write.parquet(f"{tmp_path}/{name}.parquet")
    assert_matches_sql(
        queries.finance_mart(spark, str(tmp_path), "retyped_mart"),
        "finance_mart",
        small_data,
    )
