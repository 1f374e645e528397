import csv
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

from tallyhouse import cli
from tallyhouse.commands import COMMANDS
from tallyhouse.storage.outputs import new_run
from tests.support import assert_matches_sql, collect_sorted_rows

REPO_ROOT = Path(__file__).parents[1]


def run_cli(spark, *argv: str) -> None:
    cli.run(spark, cli.build_parser().parse_args(argv))


def test_converts_options_to_parameter_types():
    argv = [
        "ingredient_demand_forecast",
        "data",
        "--as-of",
        "2025-06-30",
        "--service-level",
        "0.9",
    ]
    args = cli.build_parser().parse_args([*argv, "--conf", "a=b=c"])
    assert (args.as_of, args.service_level, args.horizon) == (date(2025, 6, 30), 0.9, 6)
    assert args.conf == [("a", "b=c")]


def test_passes_list_option_to_report(spark, small_data, capsys):
    run_cli(spark, "missing_scenarios", small_data, "--required", "Actual", "Plan B")
    output = capsys.readouterr().out
    assert "Plan B" in output and "Actual" not in output


def test_warns_when_view_is_not_persistent(spark, small_data, capsys):
    run_cli(spark, "finance_mart", small_data, "--view", "passing_mart")
    assert "metastore" in capsys.readouterr().err


def test_save_does_not_overwrite_existing_folder(spark, small_data, tmp_path):
    output_path = str(tmp_path / "result")
    statement = "SELECT count(*) > 0 FROM shop_orders JOIN order_lines USING (order_id)"
    run_cli(spark, "sql", small_data, statement, "--save", output_path)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run_cli(spark, "catalog_total_price", small_data, "--save", output_path)
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [(True,)]


def test_saves_job_output_table_as_csv(spark, tmp_path):
    with new_run(spark, str(tmp_path), "job") as run:
        run.write("menu", spark.sql("""SELECT 'Pie 11"' AS item, 'Maxi ' AS size"""))
    run_cli(
        spark,
        "output",
        str(tmp_path),
        "job",
        "menu",
        "--save",
        str(tmp_path / "sheet"),
        "--format",
        "csv",
    )
    (csv_path,) = (tmp_path / "sheet").glob("*.csv")
    assert list(csv.DictReader(csv_path.read_text().splitlines())) == [
        {"item": 'Pie 11"', "size": "Maxi "}
    ]


def test_every_command_has_help_and_is_in_readme(capsys):
    parser = cli.build_parser()
    readme = (REPO_ROOT / "README.md").read_text(encoding="utf-8")
    for name in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert f"usage: tallyhouse {name}" in capsys.readouterr().out
        assert f"`{name}`" in readme


def test_package_runs_as_main_module(spark, small_data, tmp_path):
    output_path = str(tmp_path / "result")
    command = [
        sys.executable,
        "-m",
        "tallyhouse",
        "control_totals",
        small_data,
        "--master",
        "local[2]",
    ]
    subprocess.run(
        [*command, "--save", output_path], cwd=REPO_ROOT, check=True, timeout=300
    )
    assert_matches_sql(spark.read.parquet(output_path), "control_totals", small_data)
