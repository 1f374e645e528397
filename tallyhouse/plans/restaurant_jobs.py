"""Jobs that load the restaurants' exports into tables.

``data_dir`` is either a data directory containing the raw table or a directory of CSV exports.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import coalesce_zero
from tallyhouse.plans.export_increments import merge_new_exports, create_id_keyed_table
from tallyhouse.plans.summaries import summarize
from tallyhouse.reports.kitchen import stock
from tallyhouse.reports.restaurant import trading
from tallyhouse.session import run_concurrently
from tallyhouse.sources import exports
from tallyhouse.sources.arrivals import FileSignatures
from tallyhouse.sources.export_files import read_raw_lines
from tallyhouse.sources.exports import QUARANTINE, QUARANTINE_SCHEMA, StagedExports
from tallyhouse.sources.layouts import (
    ALL_LAYOUTS,
    INGREDIENT,
    INVENTORY,
    ITEM,
    ORDERS,
    RECIPE,
)
from tallyhouse.storage import files
from tallyhouse.storage.outputs import SUMMARY, job_folder, new_run
from tallyhouse.storage.scratch import materialize


def _reconcile_line_counts(
    line_counts: DataFrame, written_tables: Mapping[str, DataFrame]
) -> DataFrame:
    load_summary = summarize(
        line_counts.sparkSession,
        {layout.file_name: written_tables[layout.table] for layout in ALL_LAYOUTS},
        {
            layout.file_name: layout.control_column
            for layout in ALL_LAYOUTS
            if layout.control_column
        },
    )
    data_lines = coalesce_zero("data_lines")
    rejected_lines = coalesce_zero("rejected_lines")
    loaded_rows = F.col("row_count")
    return (
        load_summary.withColumnRenamed("name", "file_name")
        .join(line_counts, "file_name", "left")
        .select(
            "file_name",
            data_lines.alias("data_lines"),
            rejected_lines.alias("rejected_lines"),
            (data_lines - rejected_lines - loaded_rows).alias("superseded_lines"),
            loaded_rows.alias("loaded_rows"),
            "control_sum",
        )
    )


def load_exports(raw_lines: DataFrame, output_dir: str | None) -> DataFrame:
    """Write each export's current rows and the quarantine table, and return the line count reconciliation."""
    staged = StagedExports(raw_lines)
    tables = {layout.table: staged.current(layout) for layout in ALL_LAYOUTS}
    with new_run(raw_lines.sparkSession, output_dir, exports.LOAD_JOB) as run:
        written_tables = run.write_all({**tables, QUARANTINE: staged.rejected()})
        return run.write(
            SUMMARY, _reconcile_line_counts(staged.line_counts(), written_tables)
        )


def restaurant_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exports into ten typed tables with unique keys, and return the counts per file."""
    return load_exports(read_raw_lines(spark, data_dir), output_dir)


def write_stock_reports(
    raw_lines: DataFrame,
    output_dir: str | None,
    reorder_level: int = stock.REORDER_LEVEL,
) -> DataFrame:
    """Write ``stock_report``, ``reorder_list`` and the quarantine table, and return the stock report."""
    layouts = (ORDERS, ITEM, RECIPE, INGREDIENT, INVENTORY)
    staged = StagedExports(raw_lines, layouts)
    report = trading.stock_report(
        *(staged.current(layout) for layout in layouts), reorder_level
    )
    with new_run(raw_lines.sparkSession, output_dir, "restaurant_stock_run") as run:
        written_tables = run.write_all(
            {"stock_report": report, QUARANTINE: staged.rejected()}
        )
        run.write("reorder_list", written_tables["stock_report"].filter("reorder"))
    return written_tables["stock_report"]


def restaurant_stock_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reorder_level: int = stock.REORDER_LEVEL,
) -> DataFrame:
    """Compute the restaurants' ingredient usage, cost, remaining stock and reorders from the exports."""
    return write_stock_reports(
        read_raw_lines(spark, data_dir), output_dir, reorder_level
    )


class OrderStore:
    """Incrementally updated tables of the restaurants' order lines and quarantined lines."""

    def __init__(self, spark: SparkSession, output_dir: str | None):
        job_dir = job_folder(spark, output_dir, "restaurant_orders_upsert")
        schema = f"{ORDERS.schema}, source_line_id bigint"
        self.orders = create_id_keyed_table(
            spark,
            files.join_path(job_dir, ORDERS.table),
            schema,
            ORDERS.key,
            "source_line_id",
        )
        self.quarantine = create_id_keyed_table(
            spark, files.join_path(job_dir, QUARANTINE), QUARANTINE_SCHEMA, "line_id"
        )

    def inputs(self) -> FileSignatures:
        """Return the signatures of the input files that have been fully merged into both tables."""
        return dict(self.orders.inputs().items() & self.quarantine.inputs().items())

    def merge(self, raw_lines: DataFrame, inputs: FileSignatures | None = None) -> None:
        """Validate and upsert a batch of raw lines. Batches may overlap, be replayed or arrive out of order."""
        validated = materialize(
            exports.validate_lines(raw_lines, [ORDERS]), "order-lines"
        )
        valid_orders = exports.to_typed_rows(
            validated.filter(F.col("destination") == ORDERS.table), ORDERS
        )
        updates = valid_orders.drop("drop_id").withColumnRenamed(
            "line_id", "source_line_id"
        )
        rejected = exports.to_quarantine_rows(
            validated.filter(F.col("destination") == QUARANTINE)
        )
        merge_tasks = partial(self.orders.merge, updates, inputs), partial(
            self.quarantine.merge, rejected, inputs
        )
        run_concurrently(raw_lines.sparkSession, merge_tasks)


def restaurant_orders_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and changed exports into the orders table, and return the table."""
    store = OrderStore(spark, output_dir)
    merge_new_exports(spark, data_dir, store.inputs(), store.merge)
    return store.orders.read()
