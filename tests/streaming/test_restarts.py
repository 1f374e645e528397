"""Streaming output must match the plain SQL result regardless of batch boundaries and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

import pytest

from tallyhouse.commands import STREAMS
from tallyhouse.storage.live_table import read_live_table
from tallyhouse.streaming import queries
from tallyhouse.streaming.redeliveries import first_deliveries
from tallyhouse.streaming.runner import StreamRun
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    append_data_file,
    collect_sorted_rows,
    stopped_before_completing,
    write_data_folder,
)

SOURCE_TABLES = {
    "stream_control_totals": "finance_fact",
    "stream_budget_variance": "finance_fact",
    "stream_duplicate_postings": "finance_fact",
    "stream_loyalty_tiers": "shop_orders",
    "stream_hourly_sales": "order_lines",
    "stream_stock_remaining": "order_lines",
    "stream_csv_ingest": "restaurant_csv",
}


def fail_before_commit(failing_batch_id: int):
    """Fail a stream after it writes the given batch but before it commits that batch to the checkpoint."""
    original_process = StreamRun.process

    def process_with_failure(run, stream_df, on_batch):
        def write_then_fail(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            if batch_id == failing_batch_id:
                raise InterruptedError("stopped by the test")

        original_process(run, stream_df, write_then_fail)

    return patch.object(StreamRun, "process", process_with_failure)


def count_committed_batches(output_dir: Path, job: str) -> int:
    return len(list((output_dir / job / "checkpoint" / "commits").glob("[0-9]*")))


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_exactly_once_with_failures_before_and_after_write(
    spark, tmp_path, name
):
    tables = odd_tables.generate_tables(seed=2)
    rows = tables.pop(SOURCE_TABLES[name])
    data_dir = write_data_folder(tmp_path / "data", tables)

    def run_stream():
        return STREAMS[name](spark, data_dir, str(tmp_path))

    append_data_file(data_dir, SOURCE_TABLES[name], rows[0::3])
    append_data_file(data_dir, SOURCE_TABLES[name], rows[1::3])
    with fail_before_commit(1), pytest.raises(Exception, match="stopped by the test"):
        run_stream()
    assert_matches_sql(run_stream(), name, data_dir)

    append_data_file(data_dir, SOURCE_TABLES[name], rows[2::3])
    with stopped_before_completing():
        run_stream()
    assert_matches_sql(run_stream(), name, data_dir)
    assert count_committed_batches(tmp_path, name) == 3


def test_single_file_source_is_split_into_batches_and_processed_once(
    spark, small_data, tmp_path
):
    first, second = (
        collect_sorted_rows(
            queries.stream_budget_variance(spark, small_data, str(tmp_path))
        )
        for _ in range(2)
    )
    assert first == second
    assert count_committed_batches(tmp_path, "stream_budget_variance") == 3
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_raises_when_single_file_source_is_replaced_with_same_size_file(
    spark, tmp_path
):
    data_dir = write_data_folder(tmp_path / "data", {"order_lines": [], "products": []})
    queries.stream_hourly_sales(spark, data_dir, str(tmp_path))
    write_data_folder(tmp_path / "data", {"order_lines": []})
    with pytest.raises(ValueError, match="file has changed"):
        queries.stream_hourly_sales(spark, data_dir, str(tmp_path))


def test_deduplicates_repeated_rows_before_shuffle(spark, tmp_path):
    for _ in range(2):
        append_data_file(
            str(tmp_path), "shop_orders", [(1, 7, None, None, None, None)] * 20_000
        )
    run = StreamRun(str(tmp_path / "job"))
    batch_metrics = []

    def record_metrics(batch_df, batch_id: int) -> None:
        new_row_count, (query,) = batch_df.count(), spark.streams.active
        node = query._jsq.streamingQuery().lastExecution().executedPlan()
        while node.nodeName() != "Exchange":
            node = node.children().head()
        batch_metrics.append(
            (new_row_count, node.metrics().apply("shuffleRecordsWritten").value())
        )

    run.process(
        first_deliveries(run.follow(spark, str(tmp_path), "shop_orders")),
        record_metrics,
    )
    assert batch_metrics == [(1, 1), (0, 1)]


def test_processes_new_file_with_old_modification_time(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    spark = spark.newSession()
    # This test also covers resuming with the checkpoint manager that a cluster uses.
    manager_conf_key = "spark.sql.streaming.checkpointFileManagerClass"
    spark.conf.set(
        manager_conf_key,
        spark.conf.get(manager_conf_key).replace("FileSystemBased", "FileContextBased"),
    )
    for order_id, mtime in enumerate([time.time(), 1000]):
        os.utime(
            append_data_file(
                data_dir, "shop_orders", [(order_id, 7, None, None, None, None)]
            ),
            (mtime, mtime),
        )
        tiers_df = queries.stream_loyalty_tiers(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(tiers_df) == [(7, 2, None, "Regular")]


def test_running_stream_reports_duplicate_in_same_batch(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    job = "stream_duplicate_postings"
    duplicates_path = str(tmp_path / job / "duplicate_postings")

    def append_posting(posting_id: int) -> None:
        append_data_file(
            data_dir,
            "finance_fact",
            [(posting_id, None, 1, 1, 1, "Actual", 5, "2025-01-01 00:00:00")],
        )

    def wait_for_batches(count: int) -> None:
        deadline = time.monotonic() + 120
        while count_committed_batches(tmp_path, job) < count:
            assert time.monotonic() < deadline
            time.sleep(0.1)

    append_posting(1)
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            STREAMS[job], spark, data_dir, str(tmp_path), every="200 milliseconds"
        )
        try:
            wait_for_batches(1)
            assert read_live_table(spark, duplicates_path).isEmpty()
            append_posting(2)
            wait_for_batches(2)
            assert collect_sorted_rows(
                read_live_table(spark, duplicates_path), "cnt", "postings"
            ) == [(2, 2)]
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(stream_future.result(), "cnt", "postings") == [(2, 2)]
