"""Order activity, ingredient cost and margin reports for menu items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import money_sum, coalesce_zero, ratio
from tallyhouse.functions.orders import line_value
from tallyhouse.operators.joins import skew_join, lookup, lookup_each
from tallyhouse.reports.kitchen.recipes import components, price_per_unit, recipe_costs
from tallyhouse.storage.scratch import materialize


def order_activity(
    lines: DataFrame, products: DataFrame, addresses: DataFrame, address_key: str
) -> DataFrame:
    """Enrich each order line with its menu item and delivery address, joining addresses on ``address_key``."""
    address_cols = [
        "delivery_address1",
        "delivery_address2",
        "delivery_city",
        "delivery_zipcode",
    ]
    items = products.select(
        "product_id",
        F.col("product_price").alias("item_price"),
        "item_cat",
        "item_name",
    )
    dimensions = {
        "product_id": items,
        address_key: addresses.select(address_key, *address_cols),
    }
    order_lines = lines.select(
        "row_id", "order_id", "quantity", "created_at", "delivery", *dimensions
    )
    return lookup_each(order_lines, dimensions).select(
        "row_id",
        "order_id",
        "item_price",
        "quantity",
        "item_cat",
        "item_name",
        "created_at",
        *address_cols,
        "delivery"
    )


def _ordered_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    quantities = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("order_quantity")
    )
    return quantities.join(products, "product_id", "left")


def item_quantities(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the quantity ordered per product ID, with the catalog name and category where available."""
    return _ordered_products(lines, products).select(
        "product_id", "item_name", "item_cat", "order_quantity"
    )


def item_unit_cost(
    products: DataFrame, recipe: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Return each product's unit cost from its priced ingredients, with total and priced recipe row counts."""
    return lookup(
        products.select("product_id", "item_name", "sku"),
        recipe_costs(recipe, ingredients),
        "sku",
    ).select(
        "product_id",
        "item_name",
        coalesce_zero("recipe_rows").alias("recipe_rows"),
        coalesce_zero("priced_rows").alias("priced_rows"),
        "unit_cost",
    )


def ingredient_cost(
    lines: DataFrame, products: DataFrame, recipe: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Return the weight and cost of each ingredient for each product's total ordered quantity.

    Order lines are aggregated per product before the recipe join fans them out. A product that is
    unknown or has no recipe keeps one row with a null ingredient.
    """
    recipe_rows = components(recipe)
    recipe_row_counts = recipe_rows.groupBy(*recipe_rows.columns).agg(
        F.count("*").alias("copies")
    )
    prices = ingredients.select(
        "ing_id", "ing_name", price_per_unit().alias("unit_cost")
    )
    priced_recipes = skew_join(
        recipe_row_counts, prices, "ing_id", "left", left_keys=recipe_rows
    )

    product_totals = materialize(
        _ordered_products(lines, products.select("product_id", "item_name", "sku")),
        "ordered",
    )
    order_quantity = F.col("order_quantity") * F.coalesce("copies", F.lit(1))
    ordered_weight = order_quantity * F.col("recipe_quantity")
    return skew_join(
        product_totals,
        priced_recipes,
        "sku",
        "left",
        left_keys=product_totals,
        right_keys=recipe_rows,
    ).select(
        "product_id",
        "item_name",
        "ing_id",
        "ing_name",
        order_quantity.alias("order_quantity"),
        "recipe_quantity",
        ordered_weight.alias("ordered_weight"),
        "unit_cost",
        (ordered_weight * F.col("unit_cost")).alias("ingredient_cost"),
    )


def item_margin(
    lines: DataFrame, products: DataFrame, recipe: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Return revenue, ingredient cost and margin per product sold. Margin is null unless the recipe is fully priced."""
    sales = (
        lines.filter(F.col("sale_price").isNotNull() & F.col("quantity").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units_sold"),
            money_sum(line_value()).alias("revenue"),
        )
        .join(products.select("product_id", "item_name", "sku"), "product_id")
    )
    fully_priced_recipes = recipe_costs(recipe, ingredients).filter(
        F.col("priced_rows") == F.col("recipe_rows")
    )
    cost = F.col("units_sold") * F.col("unit_cost")
    margin = F.col("revenue").cast("double") - cost
    return skew_join(
        sales, fully_priced_recipes, "sku", "left", left_keys=products
    ).select(
        "product_id",
        "item_name",
        "units_sold",
        "revenue",
        cost.alias("ingredient_cost"),
        margin.alias("margin"),
        ratio(margin, F.col("revenue")).alias("margin_pct"),
    )
