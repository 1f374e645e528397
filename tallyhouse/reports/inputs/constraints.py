"""Primary key and not-null checks for the input tables, since Parquet does not enforce these constraints."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keys import audit_table
from tallyhouse.operators.rows import union_all
from tallyhouse.sources.tables import REQUIRED_COLUMNS, TABLES_WITH_DUPLICATES


def _check_table_constraints(table_name: str, df: DataFrame) -> DataFrame:
    primary_key = df.columns[0]
    required_cols = REQUIRED_COLUMNS.get(table_name, ())
    violations = audit_table(
        df,
        primary_key,
        required_cols,
        allow_copies=table_name in TABLES_WITH_DUPLICATES,
    )
    return violations.select(F.lit(table_name).alias("table_name"), "*")


def input_table_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the ``violations`` of each constraint on the given tables."""
    return union_all(
        _check_table_constraints(table_name, df) for table_name, df in tables.items()
    )
