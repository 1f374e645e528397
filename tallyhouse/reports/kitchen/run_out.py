"""Stockout report: the first date on which each ingredient's cumulative usage exceeded its stock."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_join, is_broadcastable, lookup
from tallyhouse.reports.kitchen import recipes
from tallyhouse.reports.kitchen.stock import stock_weight
from tallyhouse.storage.scratch import materialize

_PRODUCT_YEAR_KEY = ["product_id", "year"]


def _yearly_sales(lines: DataFrame) -> DataFrame:
    """Aggregate ``net`` units, ``gross`` units and the number of ``lines`` per product and year.

    ``most_days`` is an upper bound on the number of distinct days with sales.
    """
    span_days = F.datediff(F.max("day"), F.min("day")) + 1
    return lines.groupBy(*_PRODUCT_YEAR_KEY).agg(
        F.sum("quantity").alias("net"),
        F.sum(F.abs(F.col("quantity").cast("bigint"))).alias("gross"),
        F.count("*").alias("lines"),
        F.least(F.count("*"), span_days).alias("most_days"),
    )


def _find_stockout_candidate_years(
    yearly_sales: DataFrame, products: DataFrame, recipe: DataFrame, stock: DataFrame
) -> DataFrame:
    """Return stock rows with each candidate ``year`` for the first stockout and the prior usage (``used_before``).

    A year is a candidate if prior usage plus its gross usage (not offset by negative quantities) exceeds
    the stock and no earlier year ended in a stockout. Most ingredients have at most one such year.
    """
    units = yearly_sales.select(*_PRODUCT_YEAR_KEY, "net", "gross")
    per_unit = F.col("per_unit")
    opening_stock = F.col("total_inv_weight")
    running_window = Window.partitionBy("ing_id").orderBy("year")
    return (
        recipes.join_recipe_ingredients(units, products, recipe, ["year"])
        .groupBy("ing_id", "year")
        .agg(
            F.sum(F.col("net") * per_unit).alias("net"),
            F.sum(F.col("gross") * F.abs(per_unit)).alias("gross"),
        )
        .withColumn("used_before", F.sum("net").over(running_window) - F.col("net"))
        .withColumn("is_first_year", F.row_number().over(running_window) == 1)
        .join(stock, "ing_id")
        .withColumn(
            "was_overdrawn",
            F.max(
                ~F.col("is_first_year") & (F.col("used_before") > opening_stock)
            ).over(running_window),
        )
        .filter(
            (F.col("used_before") + F.col("gross") > opening_stock)
            & ~F.col("was_overdrawn")
        )
        .select(*stock.columns, "year", "used_before")
    )


def _daily_units(
    lines: DataFrame,
    yearly_sales: DataFrame,
    products: DataFrame,
    requirements: DataFrame,
) -> DataFrame:
    """Return the ``units`` sold per ``sku`` and ``day``, limited to the SKUs and years in ``requirements``."""
    candidate_products = lookup(
        products.select("product_id", "sku"),
        requirements.select("sku", "year").distinct(),
        "sku",
        "inner",
    )
    candidate_products = materialize(candidate_products, "products-at-risk")
    if not is_broadcastable(candidate_products):
        # A shuffle hash join holds only one catalog partition per task and avoids sorting the order lines.
        # Adaptive query execution splits the partitions skewed by best-selling products.
        candidate_products = candidate_products.hint("shuffle_hash")

    units = lines.filter(F.col("product_id").isNotNull()).select(
        *_PRODUCT_YEAR_KEY, "day", F.col("quantity").alias("units")
    )
    # Pre-aggregating before the join adds a shuffle, which is only worthwhile if it at least halves the row count.
    (should_preaggregate,) = yearly_sales.select(
        F.sum("lines") >= 2 * F.sum("most_days")
    ).first()
    if should_preaggregate:
        units = units.groupBy(*_PRODUCT_YEAR_KEY, "day").agg(
            F.sum("units").alias("units")
        )
    return recipes.aggregate_by_sku(
        units, candidate_products, ["day"], also_on=["year"]
    ).withColumn("year", F.year("day"))


def stock_run_out(
    lines: DataFrame, products: DataFrame, recipe: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Return the first date, if any, on which each ingredient's end-of-day cumulative usage exceeded its stock.

    Daily usage fans out to several rows per order line, so it is computed only for candidate stockout years.
    """
    dated_lines = lines.filter(
        F.col("quantity").isNotNull() & F.col("created_at").isNotNull()
    ).withColumns(
        {"year": F.year("created_at"), "day": F.col("created_at").cast("date")}
    )
    stock = ingredients.select(
        "ing_id", "ing_name", stock_weight().alias("total_inv_weight")
    )
    yearly_sales = materialize(_yearly_sales(dated_lines), "yearly-sales")
    candidate_years = materialize(
        _find_stockout_candidate_years(yearly_sales, products, recipe, stock),
        "stock-at-risk",
    )
    requirements = skew_join(
        recipes.ingredient_requirements(recipe),
        candidate_years.select("ing_id", "year"),
        "ing_id",
        left_keys=recipe,
    )
    requirements = materialize(requirements, "needs-at-risk")

    ytd_window = Window.partitionBy("ing_id", "year").orderBy("day")
    return (
        skew_join(
            _daily_units(dated_lines, yearly_sales, products, requirements),
            requirements,
            ["sku", "year"],
            right_keys=requirements,
        )
        .groupBy("ing_id", "day")
        .agg(F.sum(F.col("units") * F.col("per_unit")).alias("weight"))
        .withColumn("year", F.year("day"))
        .withColumn("used_in_year", F.sum("weight").over(ytd_window))
        .join(candidate_years, ["ing_id", "year"])
        .withColumn("used_weight", F.col("used_before") + F.col("used_in_year"))
        .filter(F.col("used_weight") > F.col("total_inv_weight"))
        .groupBy(*stock.columns)
        .agg(
            F.min("day").alias("run_out_date"),
            F.min_by("used_weight", "day").alias("used_weight"),
        )
    )
