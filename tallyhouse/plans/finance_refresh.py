"""Post-load job that validates the ledger, writes the reports and publishes the BI view."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.summaries import summarize
from tallyhouse.reports.finance import checks, ledger, mart, revenue, variance
from tallyhouse.sources.tables import read_tables
from tallyhouse.storage.outputs import SUMMARY, new_run
from tallyhouse.storage.scratch import materialize

# The column summed as each output's control total. Outputs not listed here are data quality checks.
_CONTROL_COLUMNS = {
    "control_totals": "total_amount",
    "pnl_by_line": "pnl_amount",
    "budget_variance": "variance_amt",
    "budget_variance_pct": "variance_amt",
    "top_opex_overspend": "variance_opex",
    "revenue_mom": "revenue_amt",
    "finance_mart": "amount_pnl",
}


def _build_summary(spark: SparkSession, outputs: Mapping[str, DataFrame]) -> DataFrame:
    is_check = ~F.col("name").isin(*_CONTROL_COLUMNS)
    return (
        summarize(spark, outputs, _CONTROL_COLUMNS)
        .withColumn("failed", is_check & (F.col("row_count") > 0))
        .withColumnRenamed("name", "output_name")
    )


def finance_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: str = ledger.REPORT_MONTH,
    since: date = ledger.CONTROL_START,
    view: str = mart.VIEW_NAME,
) -> DataFrame:
    """Write the ledger checks and the finance reports, and publish the BI view.

    Returns one row per output with its row count and control total. A check that returns any rows is
    marked ``failed`` but does not abort the job: the reports reflect the ledger as it was loaded.
    """
    fact, dates, accounts, units = read_tables(spark, data_dir, *mart.SOURCE_TABLES)
    # Six outputs can be computed at this grain, so they share one scan of the ledger.
    balances = materialize(ledger.daily_balances(fact), "balances")
    tables = {
        "duplicate_postings": checks.duplicate_postings(fact),
        "missing_scenarios": checks.missing_scenarios(balances, dates, month),
        "unmapped_accounts": checks.unmapped_accounts(balances, accounts),
        "control_totals": checks.control_totals(fact, since),
        "pnl_by_line": variance.pnl_by_line(balances, dates, accounts, month),
        "budget_variance": variance.budget_variance(balances, dates, accounts, month),
        "budget_variance_pct": variance.budget_variance_pct(
            balances, dates, accounts, month
        ),
        "top_opex_overspend": variance.top_opex_overspend(
            fact, dates, accounts, units, month
        ),
        "revenue_mom": revenue.revenue_mom(balances, dates, accounts),
    }
    with new_run(spark, output_dir, "finance_refresh") as run:
        outputs = run.write_all(tables)
        mart.publish_view(spark, data_dir, view)
        # The view picks up later loads, so compute its totals from the ledger snapshot the reports used.
        outputs["finance_mart"] = mart.finance_mart(fact, dates, accounts, units)
        return run.write(SUMMARY, _build_summary(spark, outputs))
