from itertools import permutations
from pathlib import Path

import pytest

from tallyhouse.plans.ledger_store import (
    get_current_postings_table,
    finance_fact_upsert,
    finance_mart_incremental,
    get_mart_table,
)
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    get_data_file_mtimes,
    append_data_file,
    collect_sorted_rows,
    stopped_before_completing,
    write_data_folder,
)


def make_posting(
    posting_id: int, posting_date: str, amount: int | None, load_date: str
) -> tuple:
    return (
        posting_id,
        posting_date,
        1,
        1,
        101,
        "Actual",
        amount,
        f"{load_date} 02:15:00",
    )


INITIAL_POSTINGS = [
    make_posting(1, "2025-09-10", 10, "2025-09-11"),
    *[make_posting(5, "2025-10-10", 20, "2025-10-11")] * 2,
    make_posting(8, "2025-10-20", 80, "2025-12-02"),
    make_posting(6, "2025-12-01", 30, "2025-12-02"),
]
# A late-arriving posting with an old load date, and an October correction with a lower posting ID.
LATE_POSTINGS = [
    make_posting(3, "2025-11-03", 33, "2025-11-30"),
    make_posting(2, "2025-10-10", None, "2025-12-05"),
]
DECEMBER_POSTINGS = [make_posting(7, "2025-12-01", 31, "2025-12-02")]


@pytest.fixture
def data_dir(spark, tmp_path):
    dimensions = {
        name: rows
        for name, rows in odd_tables.generate_tables(seed=1).items()
        if name.startswith("dim_")
    }
    return write_data_folder(tmp_path / "the data", dimensions)


def get_partitions_written_since(mtimes_before: dict, output_dir: Path) -> set[str]:
    mtimes_after = get_data_file_mtimes(output_dir)
    assert mtimes_before.items() <= mtimes_after.items()
    return {path.parent.name for path in mtimes_after.keys() - mtimes_before.keys()}


def assert_matches_full_rebuild(spark, data_dir: str, output_dir: Path) -> None:
    assert_matches_sql(
        finance_mart_incremental(spark, data_dir, str(output_dir)),
        "finance_mart_incremental",
        data_dir,
    )
    assert_matches_sql(
        get_mart_table(spark, str(output_dir)).read().drop("load"),
        "finance_mart",
        data_dir,
    )


@pytest.mark.parametrize(
    "deliveries",
    list(permutations([INITIAL_POSTINGS, LATE_POSTINGS + DECEMBER_POSTINGS])),
)
def test_upsert_result_is_independent_of_file_arrival_order(
    spark, data_dir, tmp_path, deliveries
):
    for rows in deliveries:
        append_data_file(data_dir, "finance_fact", rows)
        current_df = finance_fact_upsert(spark, data_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(current_df, "posting_id", "amount") == [
        (1, 10),
        (2, None),
        (3, 33),
        (7, 31),
        (8, 80),
    ]


def test_upsert_recovers_from_interruption_and_merges_each_file_once(
    spark, data_dir, tmp_path
):
    output_dir = tmp_path / "out"
    append_data_file(data_dir, "finance_fact", INITIAL_POSTINGS)
    with stopped_before_completing("version=000002"):
        finance_fact_upsert(spark, data_dir, str(output_dir))
    assert collect_sorted_rows(
        finance_fact_upsert(spark, data_dir, str(output_dir)), "amount"
    ) == [(10,), (20,), (30,), (80,)]

    mtimes_before = get_data_file_mtimes(output_dir)
    version_count = len(list(output_dir.glob("*/version=*")))
    append_data_file(data_dir, "finance_fact", DECEMBER_POSTINGS)
    for _ in range(2):
        finance_fact_upsert(spark, data_dir, str(output_dir))
    assert get_partitions_written_since(mtimes_before, output_dir) == {
        "posting_month=2025-12-01"
    }
    assert len(list(output_dir.glob("*/version=*"))) == version_count + 1
    assert collect_sorted_rows(
        get_current_postings_table(spark, str(output_dir)).read(), "amount"
    ) == [(10,), (20,), (31,), (80,)]


def test_incremental_load_matches_full_rebuild_and_writes_only_affected_partitions(
    spark, data_dir, tmp_path
):
    output_dir = tmp_path / "out"
    append_data_file(data_dir, "finance_fact", INITIAL_POSTINGS)
    finance_mart_incremental(spark, data_dir, str(output_dir))

    mtimes_before = get_data_file_mtimes(output_dir)
    append_data_file(data_dir, "finance_fact", LATE_POSTINGS)
    with stopped_before_completing("latest"):
        finance_mart_incremental(spark, data_dir, str(output_dir))
    assert_matches_full_rebuild(spark, data_dir, output_dir)
    assert get_partitions_written_since(mtimes_before, output_dir) == {
        "year_month=2025-10",
        "year_month=2025-11",
    }

    mtimes_before = get_data_file_mtimes(output_dir)
    append_data_file(data_dir, "finance_fact", DECEMBER_POSTINGS)
    finance_mart_incremental(spark, data_dir, str(output_dir))
    assert get_partitions_written_since(mtimes_before, output_dir) == {
        "year_month=2025-12"
    }
    mtimes_before = get_data_file_mtimes(output_dir)
    assert_matches_full_rebuild(spark, data_dir, output_dir)
    assert get_data_file_mtimes(output_dir) == mtimes_before


def test_incremental_load_handles_rows_added_to_or_removed_from_source_file(
    spark, data_dir, tmp_path
):
    output_dir = tmp_path / "out"
    write_data_folder(Path(data_dir), {"finance_fact": INITIAL_POSTINGS})
    finance_mart_incremental(spark, data_dir, str(output_dir))

    mtimes_before = get_data_file_mtimes(output_dir)
    write_data_folder(
        Path(data_dir), {"finance_fact": INITIAL_POSTINGS + DECEMBER_POSTINGS * 2}
    )
    assert_matches_full_rebuild(spark, data_dir, output_dir)
    assert get_partitions_written_since(mtimes_before, output_dir) == {
        "year_month=2025-12"
    }

    write_data_folder(Path(data_dir), {"finance_fact": INITIAL_POSTINGS[2:]})
    assert_matches_full_rebuild(spark, data_dir, output_dir)
