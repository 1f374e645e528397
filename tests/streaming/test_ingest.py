"""The customer names and deliberately malformed lines in these tests are synthetic."""

from unittest.mock import patch

from tallyhouse.streaming import ingest
from tallyhouse.streaming.ingest import ingested_tables
from tallyhouse.streaming.queries import stream_csv_ingest
from tallyhouse.streaming.runner import StreamRun
from tests.support import (
    append_data_file,
    overridden,
    collect_sorted_rows,
    stopped_before_completing,
    write_export,
)


def test_ingests_csv_files_incrementally(spark, tmp_path):
    landing_dir = tmp_path / "inbox"

    def run_stream() -> list[tuple]:
        with overridden(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
            return collect_sorted_rows(
                stream_csv_ingest(spark, str(landing_dir), str(tmp_path))
            )

    write_export(
        landing_dir / "drop-1" / "customers.csv",
        [f"{number};Żo;Lee" for number in range(2, 200)] + ["cut;off"],
    )
    assert run_stream() == [(1, "customers.csv", 198, 1)]

    write_export(landing_dir / "drop-1" / "inventory.csv", ["1;salt;4"])
    write_export(landing_dir / "drop-2" / "customers.csv", ["2;Corrected;Lee"])
    with stopped_before_completing("/inventory/"):
        run_stream()
    assert run_stream() == [
        (1, "customers.csv", 198, 1),
        (1, "inventory.csv", 1, 0),
        (2, "customers.csv", 1, 0),
    ]

    tables = ingested_tables(spark, str(tmp_path / "stream_csv_ingest"))
    load_counts = {
        name: len(table.loads()) for name, table in tables.items() if table.loads()
    }
    assert load_counts == {"customers": 2, "inventory": 1, "quarantine": 1}
    rows_by_arrival = collect_sorted_rows(
        tables["customers"].read(), "line_id", "cust_id"
    )
    assert [cust_id for _, cust_id in rows_by_arrival] == [*range(2, 200), 2]
    assert collect_sorted_rows(
        tables["inventory"].read(), "inv_id", "item_id", "quantity"
    ) == [(1, "salt", 4)]
    rejected_rows = collect_sorted_rows(
        tables["quarantine"].read(), "line_no", "line_text", "reason"
    )
    assert rejected_rows == [(200, "cut;off\r", "*: malformed")]


def test_totals_do_not_rescan_ingested_lines(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    valid_line = (2, 1, "inventory.csv", 2, "1;salt;4")
    ignored_lines = [
        (1, 1, "inventory.csv", 1, "header"),
        (3, 1, "notes.csv", 2, "x"),
        (4, 1, None, 2, "x"),
    ]
    edge_case_lines = [
        (5, 1, "inventory.csv", 3, None),
        (6, None, "inventory.csv", 2, "2;oil;1"),
        (7, 2, "staff.csv", 2, ""),
    ]
    for lines in (
        ignored_lines,
        [valid_line, valid_line],
        [],
        [valid_line, *edge_case_lines],
    ):
        append_data_file(data_dir, "restaurant_csv", lines)
        totals_df = stream_csv_ingest(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(totals_df) == [
        (None, "inventory.csv", 1, 0),
        (1, "inventory.csv", 3, 1),
        (2, "staff.csv", 0, 1),
    ]
    assert {path.split("/")[-3] for path in totals_df.inputFiles()} == {"line_counts"}


def test_interrupted_batch_totals_include_only_committed_rows(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    append_data_file(
        data_dir,
        "restaurant_csv",
        [(1, 1, "inventory.csv", 2, "1;salt;4"), (2, 1, "inventory.csv", 3, "cut")],
    )
    with stopped_before_completing("/quarantine/"):
        stream_csv_ingest(spark, data_dir, str(tmp_path))
    with patch.object(StreamRun, "process"):
        assert collect_sorted_rows(
            stream_csv_ingest(spark, data_dir, str(tmp_path))
        ) == [(1, "inventory.csv", 1, 0)]
    assert collect_sorted_rows(stream_csv_ingest(spark, data_dir, str(tmp_path))) == [
        (1, "inventory.csv", 1, 1)
    ]


def test_totals_include_loads_without_stored_counts(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    append_data_file(
        data_dir,
        "restaurant_csv",
        [(1, 1, "inventory.csv", 2, "1;salt;4"), (2, 1, "inventory.csv", 3, "cut")],
    )
    with patch.object(
        ingest,
        "_counts_table",
        return_value=ingest._counts_table(spark, str(tmp_path / "elsewhere")),
    ):
        stream_csv_ingest(spark, data_dir, str(tmp_path))
    append_data_file(
        data_dir, "restaurant_csv", [(3, 1, "inventory.csv", 4, "2;oil;1")]
    )
    assert collect_sorted_rows(stream_csv_ingest(spark, data_dir, str(tmp_path))) == [
        (1, "inventory.csv", 2, 1)
    ]
