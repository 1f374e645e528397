"""Profit and loss (P&L), budget variance and forecast accuracy reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import money_sum, coalesce_zero, ratio
from tallyhouse.operators.joins import lookup, lookup_each
from tallyhouse.reports.finance import ledger
from tallyhouse.reports.finance.ledger import (
    ACTUAL,
    BUDGET,
    FORECAST,
    scenario_total,
    signed_amount,
)


def pnl_by_line(
    fact: DataFrame,
    dates: DataFrame,
    accounts: DataFrame,
    month: str = ledger.REPORT_MONTH,
    scenario: str = ACTUAL,
) -> DataFrame:
    """Return the signed total per P&L line for one month."""
    postings = ledger.filter_by_fiscal_month(
        ledger.filter_by_scenarios(fact, scenario), dates, month
    )
    return (
        lookup(postings, accounts, "account_id", "inner")
        .groupBy("pnl_line")
        .agg(money_sum(signed_amount()).alias("pnl_amount"))
        .select(F.lit(month).alias("year_month"), "*")
        .orderBy("pnl_line")
    )


def budget_variance(
    fact: DataFrame,
    dates: DataFrame,
    accounts: DataFrame,
    month: str = ledger.REPORT_MONTH,
) -> DataFrame:
    """Return the signed actual, budget and variance per P&L line for one month.

    A scenario with no postings totals 0. Its total is null only if all of the line's postings are
    null amounts in that scenario.
    """
    postings = ledger.filter_by_fiscal_month(
        ledger.filter_by_scenarios(fact, ACTUAL, BUDGET), dates, month
    )
    return (
        lookup(postings, accounts, "account_id", "inner")
        .groupBy("pnl_line")
        .agg(
            scenario_total(ACTUAL, signed_amount()).alias("actual_amt"),
            scenario_total(BUDGET, signed_amount()).alias("budget_amt"),
        )
        .select(F.lit(month).alias("year_month"), "*")
        .withColumn("variance_amt", F.col("actual_amt") - F.col("budget_amt"))
        .orderBy("pnl_line")
    )


def budget_variance_pct(
    fact: DataFrame,
    dates: DataFrame,
    accounts: DataFrame,
    month: str = ledger.REPORT_MONTH,
) -> DataFrame:
    """Return ``budget_variance`` with the variance as a fraction of the signed budget (null if there is no budget)."""
    variances = budget_variance(fact, dates, accounts, month).drop("year_month")
    return variances.withColumn(
        "variance_pct", ratio(F.col("variance_amt"), F.col("budget_amt"))
    )


def _aggregate_actual_and_budget(
    fact: DataFrame, dates: DataFrame, accounts: DataFrame, *keys: str
) -> DataFrame:
    amount = coalesce_zero(signed_amount())
    return (
        ledger.join_dates_and_accounts(
            ledger.filter_by_scenarios(fact, ACTUAL, BUDGET), dates, accounts
        )
        .groupBy(*keys)
        .agg(
            scenario_total(ACTUAL, amount).alias("actual_amt"),
            scenario_total(BUDGET, amount).alias("budget_amt"),
        )
    )


def budget_variance_by_month(
    fact: DataFrame, dates: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return budget variance per month and P&L line, treating null amounts as 0. ``fact`` may be a stream."""
    return (
        _aggregate_actual_and_budget(fact, dates, accounts, "year_month", "pnl_line")
        .withColumn("variance_amt", F.col("actual_amt") - F.col("budget_amt"))
        .withColumn("variance_pct", ratio(F.col("variance_amt"), F.col("budget_amt")))
    )


def budget_variance_ytd(
    fact: DataFrame, dates: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compare monthly and year-to-date actuals to budget per entity and P&L line, treating null amounts as 0."""
    partition_cols = ["entity_id", "pnl_line", "fiscal_year"]
    ytd_window = Window.partitionBy(*partition_cols).orderBy("fiscal_month")
    return (
        _aggregate_actual_and_budget(
            fact, dates, accounts, *partition_cols, "fiscal_month"
        )
        .withColumns(
            {
                "actual_ytd": F.sum("actual_amt").over(ytd_window),
                "budget_ytd": F.sum("budget_amt").over(ytd_window),
            }
        )
        .withColumn("variance_ytd", F.col("actual_ytd") - F.col("budget_ytd"))
        .withColumn(
            "variance_ytd_pct", ratio(F.col("variance_ytd"), F.col("budget_ytd"))
        )
    )


def _opex_postings(
    fact: DataFrame,
    accounts: DataFrame,
    units: DataFrame,
    **extra_dimensions: DataFrame
) -> DataFrame:
    dimensions = {
        "account_id": ledger.filter_accounts_by_group(accounts, ledger.OPEX),
        "cost_center_id": ledger.filter_units_by_type(units, ledger.COST_CENTER),
    }
    return lookup_each(
        ledger.filter_by_scenarios(fact, ACTUAL, BUDGET),
        dimensions | extra_dimensions,
        "inner",
    )


def top_opex_overspend(
    fact: DataFrame,
    dates: DataFrame,
    accounts: DataFrame,
    units: DataFrame,
    month: str = ledger.REPORT_MONTH,
    places: int = ledger.OVERSPEND_TOP_N,
) -> DataFrame:
    """Return the top ``places`` cost centers by opex over budget for one month.

    Costs keep their stored sign, so overspend is positive. Cost centers are grouped by name, and
    ties are broken by name in ascending order.
    """
    return (
        _opex_postings(
            ledger.filter_by_fiscal_month(fact, dates, month), accounts, units
        )
        .groupBy("cost_center_name")
        .agg(
            scenario_total(ACTUAL, F.col("amount")).alias("actual_opex"),
            scenario_total(BUDGET, F.col("amount")).alias("budget_opex"),
        )
        .withColumn("variance_opex", F.col("actual_opex") - F.col("budget_opex"))
        .orderBy(F.desc("variance_opex"), "cost_center_name")
        .limit(places)
    )


def opex_overspend_by_month(
    fact: DataFrame,
    dates: DataFrame,
    accounts: DataFrame,
    units: DataFrame,
    places: int = ledger.OVERSPEND_TOP_N,
) -> DataFrame:
    """Return each month's top cost centers by opex overspend, with a running count of each center's appearances."""
    overspend = F.when(F.col("scenario") == ACTUAL, F.col("amount")).otherwise(
        -F.col("amount")
    )
    rank_window = Window.partitionBy("year_month").orderBy(
        F.desc("variance_opex"), "cost_center_name"
    )
    cost_center_window = Window.partitionBy("cost_center_name").orderBy("year_month")
    return (
        _opex_postings(
            fact, accounts, units, posting_date=ledger.prepare_calendar(dates)
        )
        .groupBy("year_month", "cost_center_name")
        .agg(coalesce_zero(money_sum(overspend)).alias("variance_opex"))
        .select(
            "year_month",
            F.row_number().over(rank_window).alias("place"),
            "cost_center_name",
            "variance_opex",
        )
        .filter(F.col("place") <= places)
        .withColumn("times_listed", F.count("*").over(cost_center_window))
    )


def forecast_accuracy(
    fact: DataFrame, dates: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute forecast error against actuals per fiscal year and P&L line.

    Absolute errors are computed per month, account and entity before summing, so that they cannot
    cancel out. Months with no postings for one of the two scenarios are excluded.
    """
    month_cols = ["fiscal_year", "fiscal_month"]
    amount = coalesce_zero(signed_amount())
    account_totals = (
        ledger.join_dates_and_accounts(
            ledger.filter_by_scenarios(fact, ACTUAL, FORECAST), dates, accounts
        )
        .groupBy(*month_cols, "pnl_line", "account_id", "entity_id")
        .agg(
            scenario_total(ACTUAL, amount).alias("actual"),
            scenario_total(FORECAST, amount).alias("forecast"),
            F.bool_or(F.col("scenario") == ACTUAL).alias("has_actual"),
            F.bool_or(F.col("scenario") == FORECAST).alias("has_forecast"),
        )
    )
    measures = {
        "cells": F.count("*"),
        "actual_amt": F.sum("actual"),
        "forecast_amt": F.sum("forecast"),
        "abs_error": F.sum(F.abs(F.col("forecast") - F.col("actual"))),
        "abs_actual": F.sum(F.abs("actual")),
    }
    monthly_totals = account_totals.groupBy(*month_cols, "pnl_line").agg(
        F.bool_or("has_actual").alias("has_actual"),
        F.bool_or("has_forecast").alias("has_forecast"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    month_window = Window.partitionBy(*month_cols)
    has_both_scenarios = F.max("has_actual").over(month_window) & F.max(
        "has_forecast"
    ).over(month_window)
    return (
        monthly_totals.withColumn("comparable", has_both_scenarios)
        .filter("comparable")
        .groupBy("fiscal_year", "pnl_line")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumn("error_ratio", ratio(F.col("abs_error"), F.col("abs_actual")))
        .drop("abs_actual")
    )
