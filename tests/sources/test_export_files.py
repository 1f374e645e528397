"""The customer names in these tests are synthetic."""

import pytest

from tallyhouse.sources.export_files import (
    LINES_PER_DROP,
    read_export_files,
    read_raw_lines,
)
from tests.support import overridden, collect_sorted_rows, write_export


def test_preserves_line_numbers_across_input_splits(spark, tmp_path):
    lines = [f"{number};Żo;Lee" if number % 50 else "" for number in range(2, 400)]
    write_export(tmp_path / "drop-3" / "customers.csv", lines)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        raw_df = read_export_files(spark, str(tmp_path))
    line_id_offset = 3 * LINES_PER_DROP + 10**10
    assert collect_sorted_rows(raw_df.filter("line_no > 1")) == [
        (line_id_offset + number, 3, "customers.csv", number, f"{line}\r")
        for number, line in enumerate(lines, 2)
    ]


def test_orders_drops_numerically_with_root_files_first(spark, tmp_path):
    root = tmp_path / "exports 2025"
    for folder, name in {"drop-10": "Last", "drop-9": "Second", ".": "First"}.items():
        write_export(root / folder / "customers.csv", [name])
    (root / "notes.txt").write_text("not\nan export")
    lines = collect_sorted_rows(
        read_raw_lines(spark, str(root)).filter("line_no > 1"),
        "line_id",
        "drop_id",
        "line_text",
    )
    assert [line[1:] for line in lines] == [
        (0, "First\r"),
        (9, "Second\r"),
        (10, "Last\r"),
    ]


@pytest.mark.parametrize(
    "folder", ["drop-20251201", "drop-9/east", "east/drop-9", "east"]
)
def test_rejects_folder_without_valid_drop_number(spark, tmp_path, folder):
    write_export(tmp_path / folder / "customers.csv", [])
    with pytest.raises(Exception, match="Drops are numbered up to"):
        read_export_files(spark, str(tmp_path))


def test_rejects_files_with_colliding_line_ids(spark, tmp_path):
    for folder in ("east-1", "west-1"):
        write_export(tmp_path / folder / "customers.csv", [])
    with pytest.raises(ValueError, match="same number"):
        read_export_files(spark, str(tmp_path))


def test_raises_when_folder_has_no_exports(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no exports"):
        read_raw_lines(spark, str(tmp_path))
