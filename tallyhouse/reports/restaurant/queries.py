"""Entry points for running the restaurant reports on a data directory or a directory of raw CSV files.

All reports except the constraint check also accept the output directory of a CSV load, which skips parsing.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.reports.restaurant import staffing, trading, validation
from tallyhouse.sources.export_files import has_raw_table, read_raw_lines
from tallyhouse.sources.exports import LOAD_JOB, StagedExports
from tallyhouse.sources.layouts import (
    ADDRESS,
    ALL_LAYOUTS,
    INGREDIENT,
    ITEM,
    ORDERS,
    RECIPE,
    ROTA,
    SHIFT,
    STAFF,
    Layout,
)
from tallyhouse.storage.outputs import has_output, read_output


def _read_current_rows(
    spark: SparkSession, data_dir: str, *layouts: Layout
) -> list[DataFrame]:
    if not has_raw_table(spark, data_dir) and has_output(spark, data_dir, LOAD_JOB):
        return [
            read_output(spark, data_dir, LOAD_JOB, layout.table) for layout in layouts
        ]
    staged_exports = StagedExports(read_raw_lines(spark, data_dir), layouts)
    return [staged_exports.current(layout) for layout in layouts]


def restaurant_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the exports' type, length, not-null and key constraints."""
    return validation.constraint_violations(read_raw_lines(spark, data_dir))


def restaurant_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the exports, which leave gaps in the cost, stock and staff reports."""
    current_tables = _read_current_rows(spark, data_dir, *ALL_LAYOUTS)
    return validation.orphan_keys(
        {layout.table: df for layout, df in zip(ALL_LAYOUTS, current_tables)}
    )


def restaurant_order_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restaurant order lines with menu item and delivery address, for dashboards."""
    return trading.order_activity(
        *_read_current_rows(spark, data_dir, ORDERS, ITEM, ADDRESS)
    )


def restaurant_daily_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily profit across all restaurants after ingredient and labor costs."""
    return trading.daily_profit(
        *_read_current_rows(
            spark, data_dir, ORDERS, ITEM, RECIPE, INGREDIENT, ROTA, STAFF, SHIFT
        )
    )


def restaurant_hourly_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales and staffing for each hour of the week, to show where the rota does not match demand."""
    return trading.hourly_staffing(
        *_read_current_rows(spark, data_dir, ORDERS, ITEM, ROTA, SHIFT)
    )


def staff_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rota with staff names, hourly rates and shift times."""
    return staffing.staff_roster(
        *_read_current_rows(spark, data_dir, ROTA, STAFF, SHIFT)
    )


def labor_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staff member's hours and pay."""
    return staffing.labor_cost(*_read_current_rows(spark, data_dir, ROTA, STAFF, SHIFT))


def rota_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find double bookings in the rota, which would be paid twice."""
    return staffing.rota_overlaps(*_read_current_rows(spark, data_dir, ROTA, SHIFT))
