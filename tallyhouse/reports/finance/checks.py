"""Post-load data quality checks for the ledger. They report problems without modifying the data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import money_sum, coalesce_zero
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.rows import create_string_df, sort_findings
from tallyhouse.reports.finance import ledger
from tallyhouse.storage.scratch import materialize


def control_totals(fact: DataFrame, since: date = ledger.CONTROL_START) -> DataFrame:
    """Return the row count and unsigned total per scenario from ``since`` onward, for source reconciliation."""
    return (
        fact.filter(F.col("posting_date") >= since)
        .groupBy("scenario")
        .agg(F.count("*").alias("rows_cnt"), money_sum("amount").alias("total_amount"))
        .orderBy("scenario")
    )


def missing_scenarios(
    fact: DataFrame,
    dates: DataFrame,
    month: str = ledger.REPORT_MONTH,
    required: Sequence[str] = ledger.REQUIRED_SCENARIOS,
) -> DataFrame:
    """Return the required scenarios that have no postings in the month."""
    loaded_scenarios = (
        ledger.filter_by_fiscal_month(
            ledger.filter_by_scenarios(fact, *required), dates, month
        )
        .select("scenario")
        .distinct()
    )
    return create_string_df(fact.sparkSession, "scenario", required).join(
        loaded_scenarios, "scenario", "left_anti"
    )


def scenario_gaps_by_entity(
    fact: DataFrame,
    dates: DataFrame,
    units: DataFrame,
    required: Sequence[str] = ledger.REQUIRED_SCENARIOS,
) -> DataFrame:
    """Return the required scenarios missing for each entity, in every month that has any postings."""
    join_keys = ["year_month", "entity_id", "scenario"]
    dated_postings = lookup(
        fact, ledger.prepare_calendar(dates), "posting_date", "inner"
    )
    observed = materialize(dated_postings.select(*join_keys).distinct(), "scenarios")
    # The array size is bounded by the number of months in the date dimension.
    active_months = observed.agg(F.collect_set("year_month")).scalar()
    expected = (
        ledger.filter_units_by_type(units, ledger.ENTITY)
        .withColumn("active_months", active_months)
        .select(
            F.explode("active_months").alias("year_month"), "entity_id", "entity_name"
        )
        .withColumn("scenario", F.explode(F.lit(list(required))))
    )
    return expected.join(observed, join_keys, "left_anti").select(*expected.columns)


def duplicate_postings(fact: DataFrame) -> DataFrame:
    """Return duplicate business keys, sorted by row count descending."""
    duplicates = (
        fact.groupBy(*ledger.BUSINESS_KEY)
        .agg(F.count("*").alias("cnt"))
        .filter(F.col("cnt") > 1)
    )
    # Nearly all counts are 2, so also sort by the key to avoid skewed range partitions.
    return sort_findings(duplicates, F.desc("cnt"), *ledger.BUSINESS_KEY)


def duplicate_posting_impact(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Count duplicate business keys per month and scenario, with the count and amount of their superseded rows.

    Amounts are summed as stored. Postings with no match in the date dimension have a null month.
    """
    latest_amount = F.max_by("amount", F.struct(*ledger.RECENCY))
    daily_duplicates = (
        fact.groupBy(*ledger.BUSINESS_KEY)
        .agg(
            (F.count("*") - 1).alias("rows"),
            (coalesce_zero(F.sum("amount")) - coalesce_zero(latest_amount)).alias(
                "amount"
            ),
        )
        .filter(F.col("rows") > 0)
        .groupBy("posting_date", "scenario")
        .agg(
            F.count("*").alias("keys"),
            F.sum("rows").alias("rows"),
            F.sum("amount").alias("amount"),
        )
    )
    return (
        daily_duplicates.join(ledger.prepare_calendar(dates), "posting_date", "left")
        .groupBy("year_month", "scenario")
        .agg(
            F.sum("keys").alias("repeated_keys"),
            F.sum("rows").alias("surplus_rows"),
            money_sum("amount").alias("surplus_amount"),
        )
    )


def unmapped_accounts(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the posted account ids, including null, that are missing from the chart of accounts."""
    return (
        fact.select("account_id")
        .distinct()
        .join(accounts, "account_id", "left_anti")
        .orderBy("account_id")
    )


def account_mapping_check(fact: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per account and mapping ``problem``, with the affected row count and amount.

    ``unknown_group`` excludes postings from the revenue and cost reports. ``no_line`` and ``padded_line``
    put them on a separate P&L line. ``no_sign`` drops their amounts, and ``wrong_sign`` flips their sign.
    """
    group = F.col("account_group")
    pnl_line = F.col("pnl_line")
    sign = F.col("sign_multiplier")
    expected_sign = F.coalesce(
        *(
            F.when(group == name, group_sign)
            for name, group_sign in ledger.GROUP_SIGNS.items()
        )
    )
    problem_conditions = {
        "unknown_group": group.isNull() | ~group.isin(*ledger.GROUP_SIGNS),
        "no_line": pnl_line.isNull() | (pnl_line == ""),
        "padded_line": pnl_line != F.btrim(pnl_line, F.lit(" \t")),
        "no_sign": sign.isNull(),
        "wrong_sign": ~sign.isin(1, -1) | (sign != expected_sign),
    }
    problems = F.array_compact(
        F.array(
            *(
                F.when(condition, problem)
                for problem, condition in problem_conditions.items()
            )
        )
    )
    account_totals = fact.groupBy("account_id").agg(
        F.count("*").alias("rows_cnt"), money_sum("amount").alias("total_amount")
    )
    return accounts.join(account_totals, "account_id", "left").select(
        "account_id",
        "account_name",
        F.explode(problems).alias("problem"),
        coalesce_zero("rows_cnt").alias("rows_cnt"),
        "total_amount",
    )
