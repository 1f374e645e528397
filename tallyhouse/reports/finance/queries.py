"""Entry points that run the finance reports against the tables in a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.reports.finance import checks, ledger, mart, revenue, variance
from tallyhouse.sources.tables import read_table, read_tables

_LEDGER_TABLES = ("finance_fact", "dim_date", "dim_account")
_LEDGER_AND_UNIT_TABLES = (*_LEDGER_TABLES, "dim_org_unit")


def control_totals(
    spark: SparkSession, data_dir: str, since: date = ledger.CONTROL_START
) -> DataFrame:
    """Return the row count and total amount per scenario as a sanity check after a ledger load."""
    return checks.control_totals(read_table(spark, data_dir, "finance_fact"), since)


def pnl_by_line(
    spark: SparkSession,
    data_dir: str,
    month: str = ledger.REPORT_MONTH,
    scenario: str = ledger.ACTUAL,
) -> DataFrame:
    """Return the profit and loss (P&L) statement for one month."""
    return variance.pnl_by_line(
        *read_tables(spark, data_dir, *_LEDGER_TABLES), month, scenario
    )


def budget_variance(
    spark: SparkSession, data_dir: str, month: str = ledger.REPORT_MONTH
) -> DataFrame:
    """Compare actuals to budget per P&L line for one month."""
    return variance.budget_variance(
        *read_tables(spark, data_dir, *_LEDGER_TABLES), month
    )


def budget_variance_pct(
    spark: SparkSession, data_dir: str, month: str = ledger.REPORT_MONTH
) -> DataFrame:
    """Return one month's budget variance per P&L line, as an amount and a fraction."""
    return variance.budget_variance_pct(
        *read_tables(spark, data_dir, *_LEDGER_TABLES), month
    )


def budget_variance_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly and year-to-date budget variance per entity and P&L line."""
    return variance.budget_variance_ytd(*read_tables(spark, data_dir, *_LEDGER_TABLES))


def top_opex_overspend(
    spark: SparkSession,
    data_dir: str,
    month: str = ledger.REPORT_MONTH,
    places: int = ledger.OVERSPEND_TOP_N,
) -> DataFrame:
    """Return the cost centers with the largest OPEX overspend in one month."""
    return variance.top_opex_overspend(
        *read_tables(spark, data_dir, *_LEDGER_AND_UNIT_TABLES), month, places
    )


def opex_overspend_by_month(
    spark: SparkSession, data_dir: str, places: int = ledger.OVERSPEND_TOP_N
) -> DataFrame:
    """Return the OPEX overspend ranking for every month, showing which cost centers appear repeatedly."""
    return variance.opex_overspend_by_month(
        *read_tables(spark, data_dir, *_LEDGER_AND_UNIT_TABLES), places
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute forecast error per fiscal year and P&L line."""
    return variance.forecast_accuracy(*read_tables(spark, data_dir, *_LEDGER_TABLES))


def revenue_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with the month-over-month change."""
    return revenue.revenue_mom(*read_tables(spark, data_dir, *_LEDGER_TABLES))


def revenue_swings_by_entity(
    spark: SparkSession, data_dir: str, threshold: float = ledger.SWING_THRESHOLD
) -> DataFrame:
    """Return large month-over-month revenue changes per entity, each with its largest posting."""
    return revenue.revenue_swings_by_entity(
        *read_tables(spark, data_dir, *_LEDGER_TABLES), threshold
    )


def missing_scenarios(
    spark: SparkSession,
    data_dir: str,
    month: str = ledger.REPORT_MONTH,
    required: Sequence[str] = ledger.REQUIRED_SCENARIOS,
) -> DataFrame:
    """Return the required scenarios that were not loaded for one month."""
    return checks.missing_scenarios(
        *read_tables(spark, data_dir, "finance_fact", "dim_date"), month, required
    )


def scenario_gaps_by_entity(
    spark: SparkSession,
    data_dir: str,
    required: Sequence[str] = ledger.REQUIRED_SCENARIOS,
) -> DataFrame:
    """Return the required scenarios that were not loaded, per month and legal entity."""
    fact, dates, units = read_tables(
        spark, data_dir, "finance_fact", "dim_date", "dim_org_unit"
    )
    return checks.scenario_gaps_by_entity(fact, dates, units, required)


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business keys that were posted more than once."""
    return checks.duplicate_postings(read_table(spark, data_dir, "finance_fact"))


def duplicate_posting_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much duplicate postings inflate each month's totals."""
    return checks.duplicate_posting_impact(
        *read_tables(spark, data_dir, "finance_fact", "dim_date")
    )


def unmapped_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that have postings but are missing from the chart of accounts."""
    return checks.unmapped_accounts(
        *read_tables(spark, data_dir, "finance_fact", "dim_account")
    )


def account_mapping_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts with a missing or invalid group, P&L line or sign."""
    return checks.account_mapping_check(
        *read_tables(spark, data_dir, "finance_fact", "dim_account")
    )


def finance_mart(
    spark: SparkSession, data_dir: str, view: str = mart.VIEW_NAME
) -> DataFrame:
    """Publish the denormalized finance mart as a view for BI tools and return its rows."""
    return spark.table(mart.publish_view(spark, data_dir, view))


def finance_mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posting counts and amounts included in and excluded from the BI view, with exclusion reasons."""
    return mart.finance_mart_reconciliation(
        *read_tables(spark, data_dir, *_LEDGER_AND_UNIT_TABLES)
    )
