"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import plain_sql
from tallyhouse.sources.tables import SCHEMAS, table_path
from tallyhouse.storage import files

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_before_completing(part_of_path: str = "") -> Iterator[None]:
    """Inject a failure between writing a matching version and its commit marker, and expect the block to raise."""
    create_empty_file = files.create_empty_file

    def fail_on_commit_marker(spark: SparkSession, path: str) -> None:
        if part_of_path in path:
            raise InterruptedError("stopped by the test")
        create_empty_file(spark, path)

    with patch.object(files, "create_empty_file", fail_on_commit_marker), pytest.raises(
        Exception, match="stopped by the"
    ):
        yield


def _build_arrow_table(
    schema: str, rows: Sequence[tuple], columns: str | None = None
) -> pa.Table:
    """Build an Arrow table by casting values from strings, so decimals and dates can be passed as strings."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        dict(zip(columns.split() if columns else arrow_schema.names, row, strict=True))
        for row in rows
    ]

    def build_string_array(name: str) -> pa.Array:
        return pa.array(
            [
                None if record.get(name) is None else str(record[name])
                for record in records
            ],
            pa.string(),
        )

    return pa.table(
        [build_string_array(field.name).cast(field.type) for field in arrow_schema],
        schema=arrow_schema,
    )


def build_frame(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(_build_arrow_table(schema, rows), schema)


def build_table(
    spark: SparkSession, name: str, columns: str, rows: Sequence[tuple]
) -> DataFrame:
    return spark.createDataFrame(
        _build_arrow_table(SCHEMAS[name], rows, columns), SCHEMAS[name]
    )


def write_data_folder(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each table as a single Parquet file."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            _build_arrow_table(SCHEMAS[name], rows), table_path(str(folder), name)
        )
    return str(folder)


def append_data_file(data_dir: str, name: str, rows: Sequence[tuple]) -> Path:
    """Write the rows to a new Parquet file in the table's folder and return the file's path."""
    folder = Path(table_path(data_dir, name))
    folder.mkdir(parents=True, exist_ok=True)
    # Spark ignores underscore-prefixed files, so a running stream never reads a partially written file.
    pq.write_table(_build_arrow_table(SCHEMAS[name], rows), folder / "_unfinished")
    return (folder / "_unfinished").rename(
        folder / f"part-{len(list(folder.iterdir()))}.parquet"
    )


def create_raw_lines_df(
    spark: SparkSession, *drops: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build the raw lines DataFrame from drops, each a mapping of file name to data lines."""
    lines = [
        (drop_id, file_name, line_no, text)
        for drop_id, drop in enumerate(drops, start=1)
        for file_name, data_lines in drop.items()
        for line_no, text in enumerate(["\ufeffheader\r", *data_lines], start=1)
    ]
    return build_frame(
        spark,
        SCHEMAS["restaurant_csv"],
        [(line_id, *line) for line_id, line in enumerate(lines, 1)],
    )


def write_export(path: Path, lines: Sequence[str]) -> None:
    """Write a CSV file in the restaurant export format: byte order mark, header and CRLF line endings."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(f"{line}\r\n" for line in ["\ufeffheader", *lines]).encode()
    )


def get_data_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under a folder, keyed by relative path."""
    return {
        path.relative_to(folder): path.stat().st_mtime_ns
        for path in folder.rglob("*.parquet")
    }


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 4) if isinstance(value, float) else value)
        for value in row
    ]


def collect_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [
        tuple(row[name] for name in columns or frame.columns) for row in frame.collect()
    ]


def collect_sorted_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(map(tuple, frame.select(*columns or "*").collect()), key=_sort_key)


def plan_of(frame: DataFrame, mode: str = "formatted") -> str:
    """Return the query plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        frame.explain(mode)
    return output.getvalue()


def capture_materialized_steps(build: Callable[[], DataFrame]) -> list[DataFrame]:
    """Run ``build`` and return every DataFrame it writes, followed by its result."""
    captured_dfs = []
    original_write = ClassicDataFrame.write.fget

    def capture_write(df: DataFrame):
        captured_dfs.append(df)
        return original_write(df)

    with patch.object(ClassicDataFrame, "write", property(capture_write)):
        captured_dfs.append(build())
    return captured_dfs


def get_shuffle_row_counts(frame: DataFrame) -> list[int]:
    """Execute the DataFrame and return the number of rows written by each shuffle."""
    frame.collect()
    counts = []
    nodes = [frame._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes += [
                node.children().apply(index) for index in range(node.children().size())
            ]
    return counts


def get_max_partition_fraction(frame: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        size
        for _, size in frame.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def _values_match(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return first == second


def assert_same_rows(frame: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match as multisets. Doubles use a tolerance because summation order can vary."""
    actual_rows = collect_sorted_rows(frame)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def query_duckdb(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the rows."""
    with create_duckdb_connection(data_dir) as connection:
        return connection.sql(statement).fetchall()


def assert_matches_sql(frame: DataFrame, name: str, data_dir: str) -> int:
    """Assert that the columns, types and rows match the plain SQL result, and return the row count."""
    with create_duckdb_connection(data_dir) as connection:
        expected = connection.sql(plain_sql.build_statement(name))
        duckdb_types = [str(column_type).lower() for column_type in expected.types]
        assert frame.dtypes == list(
            zip(
                expected.columns,
                (_SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in duckdb_types),
            )
        )
        rows = expected.fetchall()
    assert_same_rows(frame, rows)
    return len(rows)
