"""Month-over-month actual revenue reports."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import MONEY, money_sum, relative_change
from tallyhouse.reports.finance import ledger


def revenue_postings(
    fact: DataFrame, dates: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return actual postings on revenue accounts, with their posting month and signed ``revenue``."""
    actuals = ledger.filter_by_scenarios(fact, ledger.ACTUAL)
    postings = ledger.join_dates_and_accounts(
        actuals, dates, ledger.filter_accounts_by_group(accounts, ledger.REVENUE)
    )
    return postings.withColumn("revenue", ledger.signed_amount())


def _with_mom_change(monthly_revenue: DataFrame, month_window: WindowSpec) -> DataFrame:
    with_prev_revenue = monthly_revenue.withColumn(
        "prev_revenue", F.lag("revenue_amt").over(month_window)
    )
    return with_prev_revenue.withColumn(
        "mom_change_pct", relative_change(F.col("revenue_amt"), F.col("prev_revenue"))
    )


def revenue_mom(fact: DataFrame, dates: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return monthly revenue and its fractional change from the previous month with postings."""
    postings = revenue_postings(fact, dates, accounts)
    monthly_revenue = postings.groupBy("year_month").agg(
        money_sum("revenue").alias("revenue_amt")
    )
    # An unpartitioned window is safe here because there is only one row per calendar month.
    return _with_mom_change(monthly_revenue, Window.orderBy("year_month")).orderBy(
        "year_month"
    )


def revenue_swings_by_entity(
    fact: DataFrame,
    dates: DataFrame,
    accounts: DataFrame,
    threshold: float = ledger.SWING_THRESHOLD,
) -> DataFrame:
    """Return the months in which an entity's relative revenue change exceeds ``threshold`` in either direction.

    Each row includes the month's largest posting by absolute amount, to help trace posting errors.
    """
    posting_sort_key = F.struct(
        (-F.abs("revenue")).alias("size"), "posting_id", "revenue"
    )
    monthly_revenue = (
        revenue_postings(fact, dates, accounts)
        .filter(F.col("revenue").isNotNull())
        .groupBy("entity_id", "year_month")
        .agg(
            money_sum("revenue").alias("revenue_amt"),
            F.min(posting_sort_key).alias("largest"),
        )
    )
    # Cross-multiply so that rounding errors cannot flag a change exactly equal to the threshold.
    exact_threshold = Fraction(str(threshold))
    prev = F.col("prev_revenue")
    is_swing = (
        F.abs(F.col("revenue_amt") - prev) * exact_threshold.denominator
        > F.abs(prev) * exact_threshold.numerator
    )
    return (
        _with_mom_change(
            monthly_revenue, Window.partitionBy("entity_id").orderBy("year_month")
        )
        .filter((prev != 0) & is_swing)
        .select(
            "entity_id",
            "year_month",
            "revenue_amt",
            "prev_revenue",
            "mom_change_pct",
            F.col("largest.posting_id").alias("largest_posting_id"),
            F.col("largest.revenue").cast(MONEY).alias("largest_amount"),
        )
    )
