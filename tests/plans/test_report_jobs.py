"""Tests that report jobs write the expected output and are safe to rerun."""

from datetime import date, datetime

from tallyhouse.plans.finance_refresh import finance_refresh
from tallyhouse.plans.loyalty_history import (
    get_loyalty_history_table,
    loyalty_tier_snapshot,
)
from tallyhouse.plans.report_packs import retail_report_pack, sales_report_pack
from tallyhouse.reports.finance import queries as finance
from tallyhouse.storage.outputs import SUMMARY, read_output
from tests.support import (
    assert_matches_sql,
    get_data_file_mtimes,
    collect_sorted_rows,
    stopped_before_completing,
)


def test_refresh_with_new_parameters_replaces_reports_only_on_completion(
    spark, small_data, tmp_path
):
    def read_report(name: str):
        return read_output(spark, str(tmp_path), "finance_refresh", name)

    summary = collect_sorted_rows(
        finance_refresh(spark, small_data, str(tmp_path), view="refreshed_mart")
    )
    new_parameters = {
        "month": "2025-06",
        "since": date(2024, 1, 1),
        "view": "refreshed_mart",
    }
    with stopped_before_completing():
        finance_refresh(spark, small_data, str(tmp_path), **new_parameters)

    assert collect_sorted_rows(read_report(SUMMARY)) == summary
    for name, *_ in summary:
        assert_matches_sql(
            (
                spark.table("refreshed_mart")
                if name == "finance_mart"
                else read_report(name)
            ),
            name,
            small_data,
        )

    finance_refresh(spark, small_data, str(tmp_path), **new_parameters)
    assert collect_sorted_rows(read_report("pnl_by_line")) == collect_sorted_rows(
        finance.pnl_by_line(spark, small_data, "2025-06")
    )
    assert collect_sorted_rows(read_report("control_totals")) == collect_sorted_rows(
        finance.control_totals(spark, small_data, date(2024, 1, 1))
    )


def test_sales_report_pack_writes_complete_reports(spark, odd_data, tmp_path):
    for name, row_count in collect_sorted_rows(
        sales_report_pack(spark, odd_data, str(tmp_path))
    ):
        assert row_count > 0
        assert_matches_sql(
            read_output(spark, str(tmp_path), "sales_report_pack", name), name, odd_data
        )


def test_loyalty_snapshot_has_single_timestamp_and_preserves_previous_snapshots(
    spark, small_data, tmp_path
):
    first_summary = collect_sorted_rows(
        loyalty_tier_snapshot(spark, small_data, str(tmp_path))
    )
    mtimes_before = get_data_file_mtimes(tmp_path)
    time_between_runs = datetime.now()
    assert (
        collect_sorted_rows(loyalty_tier_snapshot(spark, small_data, str(tmp_path)))
        == first_summary
    )
    assert mtimes_before.items() < get_data_file_mtimes(tmp_path).items()

    first_snapshot, second_snapshot = collect_sorted_rows(
        get_loyalty_history_table(spark, str(tmp_path))
        .read()
        .groupBy("taken_at")
        .count()
    )
    assert first_snapshot[0] < time_between_runs < second_snapshot[0] < datetime.now()
    assert (
        first_snapshot[1]
        == second_snapshot[1]
        == sum(customer_count for _, customer_count, *_ in first_summary)
    )
