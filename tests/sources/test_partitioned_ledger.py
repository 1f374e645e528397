"""Tests for a ledger partitioned by posting date, the recommended layout for large ledgers."""

import pytest

from tallyhouse.commands import COMMANDS
from tallyhouse.sources.tables import SCHEMAS, table_path
from tests import odd_tables
from tests.support import assert_matches_sql, build_frame, plan_of, write_data_folder


@pytest.fixture(scope="module")
def partitioned_data(spark, tmp_path_factory):
    tables = odd_tables.generate_tables(seed=1)
    fact_df = build_frame(spark, SCHEMAS["finance_fact"], tables.pop("finance_fact"))
    data_dir = write_data_folder(tmp_path_factory.mktemp("partitioned"), tables)
    fact_df.coalesce(1).write.partitionBy("posting_date").parquet(
        table_path(data_dir, "finance_fact")
    )
    return data_dir


def test_monthly_report_prunes_date_partitions(spark, partitioned_data):
    assert "PartitionFilters: [posting_date" in plan_of(
        COMMANDS["pnl_by_line"](spark, partitioned_data)
    )


@pytest.mark.parametrize(
    "name",
    ["pnl_by_line", "finance_mart", "finance_fact_upsert", "stream_budget_variance"],
)
def test_results_match_unpartitioned_ledger(spark, partitioned_data, odd_data, name):
    assert_matches_sql(COMMANDS[name](spark, partitioned_data), name, odd_data)
