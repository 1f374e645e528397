"""Entry points for running the organisation reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.reports.org import chart
from tallyhouse.sources.tables import read_table


def org_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's depth in the management hierarchy."""
    return chart.org_levels(read_table(spark, data_dir, "employees"))


def org_paths(
    spark: SparkSession, data_dir: str, separator: str = chart.PATH_SEPARATOR
) -> DataFrame:
    """Return the reporting path from the root to each employee, using first names."""
    return chart.org_paths(read_table(spark, data_dir, "employees"), separator)


def org_reporting_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bridge table from employees to their direct and indirect managers, for hierarchical rollups."""
    return chart.org_reporting_pairs(read_table(spark, data_dir, "employees"))


def org_team_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and depth of each employee's team."""
    return chart.org_team_sizes(read_table(spark, data_dir, "employees"))


def org_unreachable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees missing from the organisation chart, with the cause."""
    return chart.org_unreachable(read_table(spark, data_dir, "employees"))
