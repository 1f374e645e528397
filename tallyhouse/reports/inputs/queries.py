"""Entry point for validating the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.reports.inputs import constraints
from tallyhouse.sources.tables import read_existing_tables


def input_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the input tables for duplicate keys and missing required values, which would make reports incorrect."""
    return constraints.input_table_check(read_existing_tables(spark, data_dir))
