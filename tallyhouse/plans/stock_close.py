"""Month-end close of the ingredient stock ledger."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.reports.kitchen import stock_books
from tallyhouse.sources.tables import read_tables
from tallyhouse.storage.outputs import new_run


def ingredient_stock_close(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each ingredient's monthly ``stock_ledger`` and the ``unbooked_deliveries``, and return the ledger."""
    *usage_tables, ingredients, deliveries = read_tables(
        spark,
        data_dir,
        "order_lines",
        "products",
        "recipe",
        "ingredient",
        "ingredient_deliveries",
    )
    tables = {
        "stock_ledger": stock_books.stock_ledger(
            *usage_tables, ingredients, deliveries
        ),
        "unbooked_deliveries": stock_books.unbooked_deliveries(deliveries, ingredients),
    }
    with new_run(spark, output_dir, "ingredient_stock_close") as run:
        return run.write_all(tables)["stock_ledger"]
