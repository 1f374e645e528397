"""Entry points for running the menu and stock reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.reports.kitchen import menu, run_out, stock
from tallyhouse.sources.tables import read_tables

_RECIPE_TABLES = ("products", "recipe", "ingredient")
_LINE_AND_RECIPE_TABLES = ("order_lines", *_RECIPE_TABLES)


def order_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with menu item and delivery address, for dashboards."""
    tables = read_tables(spark, data_dir, "order_lines", "products", "shop_customers")
    return menu.order_activity(*tables, address_key="customer_id")


def item_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total quantity ordered per menu item."""
    return menu.item_quantities(
        *read_tables(spark, data_dir, "order_lines", "products")
    )


def item_unit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingredient cost per unit of each menu item."""
    return menu.item_unit_cost(*read_tables(spark, data_dir, *_RECIPE_TABLES))


def ingredient_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weight and cost of the ingredients used for each menu item's orders."""
    return menu.ingredient_cost(*read_tables(spark, data_dir, *_LINE_AND_RECIPE_TABLES))


def item_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each menu item's margin after ingredient costs."""
    return menu.item_margin(*read_tables(spark, data_dir, *_LINE_AND_RECIPE_TABLES))


def stock_remaining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remaining stock of each ingredient used by the orders."""
    return stock.stock_remaining(
        *read_tables(spark, data_dir, *_LINE_AND_RECIPE_TABLES)
    )


def reorder_list(
    spark: SparkSession, data_dir: str, reorder_level: int = stock.REORDER_LEVEL
) -> DataFrame:
    """Return ingredients in use whose remaining stock is unknown or at or below the reorder level."""
    return stock.reorder_list(stock_remaining(spark, data_dir), reorder_level)


def stock_run_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first stockout date of each ingredient that ran out."""
    return run_out.stock_run_out(
        *read_tables(spark, data_dir, *_LINE_AND_RECIPE_TABLES)
    )
