"""Shared transformations that map menu items to ingredients for the cost and stock reports.

A product's recipe is the set of recipe rows whose ``recipe_id`` is the product's ``sku``. Products
may share a SKU, and duplicate recipe rows are each counted.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import ratio
from tallyhouse.operators.joins import skew_join, lookup, prepare_join


def components(recipe: DataFrame) -> DataFrame:
    """Return the recipe rows as ``(sku, ing_id, recipe_quantity)``."""
    return recipe.select(
        F.col("recipe_id").alias("sku"),
        "ing_id",
        F.col("quantity").alias("recipe_quantity"),
    )


def price_per_unit() -> Column:
    """Return an ingredient's price per gram, millilitre or piece, or null if the pack size is 0."""
    return ratio(F.col("ing_price"), F.col("ing_weight"))


def recipe_costs(recipe: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Return each SKU's ``recipe_rows`` and ``priced_rows`` counts, and the ``unit_cost`` of its priced rows."""
    prices = ingredients.select("ing_id", price_per_unit().alias("price"))
    return (
        lookup(components(recipe), prices, "ing_id")
        .groupBy("sku")
        .agg(
            F.count("*").alias("recipe_rows"),
            F.count("price").alias("priced_rows"),
            F.sum(F.col("recipe_quantity") * F.col("price")).alias("unit_cost"),
        )
    )


def aggregate_by_sku(
    measures: DataFrame,
    products: DataFrame,
    group_cols: Sequence[str],
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Sum product-level measures by ``sku`` and ``group_cols``.

    ``also_on`` lists join keys to use in addition to ``product_id``. Every column of ``measures``
    that is not a join key or grouping column must be numeric and additive.
    """
    join_keys = ["product_id", *also_on]
    measure_cols = [
        name for name in measures.columns if name not in (*join_keys, *group_cols)
    ]
    return (
        measures.join(products.select(*join_keys, "sku"), join_keys, "left")
        .groupBy("sku", *group_cols)
        .agg(*(F.sum(name).alias(name) for name in measure_cols))
    )


def ingredient_requirements(recipe: DataFrame) -> DataFrame:
    """Return the required weight ``per_unit`` for each ``sku`` and ``ing_id``."""
    return (
        components(recipe)
        .groupBy("sku", "ing_id")
        .agg(F.sum("recipe_quantity").alias("per_unit"))
    )


def join_recipe_ingredients(
    measures: DataFrame,
    products: DataFrame,
    recipe: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Sum product-level measures by SKU and join them to each ``ing_id`` and its weight ``per_unit``.

    Rows with no matching recipe are kept, with a null ingredient and weight.
    """
    return skew_join(
        aggregate_by_sku(measures, products, group_cols),
        ingredient_requirements(recipe),
        "sku",
        "left",
        right_keys=components(recipe),
    )


def _sum_ingredient_weights(
    sku_ingredients: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return sku_ingredients.groupBy("ing_id", *group_cols).agg(
        F.sum(F.col("units") * F.col("per_unit")).alias("ordered_weight")
    )


def ingredient_usage(
    lines: DataFrame,
    products: DataFrame,
    recipe: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the ``ordered_weight`` that the order lines require, by ingredient and ``group_cols``.

    Order lines are aggregated per product before the recipe join fans them out. Lines with no
    matching recipe produce a row with a null ``ing_id`` and weight.
    """
    units = lines.groupBy("product_id", *group_cols).agg(
        F.sum("quantity").alias("units")
    )
    return _sum_ingredient_weights(
        join_recipe_ingredients(units, products, recipe, group_cols), group_cols
    )


def make_ingredient_usage_fn(
    products: DataFrame, recipe: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Build a per-batch ``ingredient_usage`` function that omits the null row. Recipes are aggregated only once."""
    join_requirements = prepare_join(ingredient_requirements(recipe), "sku")

    def compute_batch_usage(lines: DataFrame) -> DataFrame:
        units = aggregate_by_sku(
            lines.groupBy("product_id").agg(F.sum("quantity").alias("units")),
            products,
            (),
        )
        return _sum_ingredient_weights(join_requirements(units), ())

    return compute_batch_usage
