"""Shared ledger constants and helpers for joining postings to their dimensions.

The date, account and organisation unit dimensions do not grow with posting volume, so they are
joined first, normally by broadcast, and only the reports' small aggregates are shuffled.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import money_sum
from tallyhouse.operators.joins import lookup_each

ACTUAL = "Actual"
BUDGET = "Budget"
FORECAST = "Forecast"
REQUIRED_SCENARIOS = (ACTUAL, BUDGET, FORECAST)

# Values of dim_account.account_group and dim_org_unit.unit_type.
REVENUE = "Revenue"
OPEX = "OPEX"
COST_CENTER = "cost_center"
ENTITY = "entity"

# Expected sign multiplier for each account group, or None if either sign is allowed.
GROUP_SIGNS = {REVENUE: 1, "COGS": -1, OPEX: -1, "Other": None}

# The columns that should uniquely identify a posting.
BUSINESS_KEY = ["posting_date", "account_id", "cost_center_id", "entity_id", "scenario"]
# Ordering columns for deduplication: the posting with the highest values is the latest for its business key.
RECENCY = ["loaded_at", "posting_id"]

# Default report parameters.
REPORT_MONTH = "2025-12"
CONTROL_START = date(2025, 1, 1)
OVERSPEND_TOP_N = 10
SWING_THRESHOLD = 0.25


def prepare_calendar(dates: DataFrame) -> DataFrame:
    """Rename the date dimension's join key to ``posting_date`` to match the postings."""
    return dates.withColumnRenamed("calendar_date", "posting_date")


def filter_units_by_type(units: DataFrame, unit_type: str) -> DataFrame:
    """Return the cost centers or entities as ``<unit_type>_id`` and ``<unit_type>_name``."""
    filtered_units = units.filter(F.col("unit_type") == unit_type)
    return filtered_units.select("unit_id", "unit_name").toDF(
        f"{unit_type}_id", f"{unit_type}_name"
    )


def filter_accounts_by_group(accounts: DataFrame, account_group: str) -> DataFrame:
    """Return the accounts in the given account group."""
    return accounts.filter(F.col("account_group") == account_group)


def filter_by_scenarios(fact: DataFrame, *scenarios: str) -> DataFrame:
    """Return the postings for the given scenarios."""
    return fact.filter(F.col("scenario").isin(*scenarios))


def filter_by_fiscal_month(fact: DataFrame, dates: DataFrame, month: str) -> DataFrame:
    """Return the postings in fiscal ``month``, which may differ from the posting date's calendar month.

    The month's roughly 30 dates are collected first and pushed down to the scan as literals, which
    prunes the partitions and row groups of other months. A join would scan the whole ledger.
    """
    date_rows = (
        dates.filter(F.col("year_month") == month).select("calendar_date").collect()
    )
    return fact.filter(
        F.col("posting_date").isin([row.calendar_date for row in date_rows])
    )


def join_dates_and_accounts(
    fact: DataFrame, dates: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Inner join the postings to the date and account dimensions."""
    return lookup_each(
        fact, {"account_id": accounts, "posting_date": prepare_calendar(dates)}, "inner"
    )


def signed_amount() -> Column:
    """Return a posting's effect on profit: positive for revenue and negative for costs."""
    return F.col("amount") * F.col("sign_multiplier")


def scenario_total(scenario: str, amount: Column) -> Column:
    """Sum ``amount`` for one scenario. Rows from other scenarios contribute 0."""
    return money_sum(F.when(F.col("scenario") == scenario, amount).otherwise(0))


def daily_balances(fact: DataFrame) -> DataFrame:
    """Aggregate posting amounts by date, account and scenario.

    Reports that only sum amounts by these keys give the same result on this aggregate as on the fact table.
    """
    return fact.groupBy("posting_date", "account_id", "scenario").agg(
        F.sum("amount").alias("amount")
    )
