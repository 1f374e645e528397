"""Restaurant order, stock and profit reports, built from the current rows of the exports.

The exports refer to products as items. Their columns are renamed to reuse the shop's report logic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import money_sum, coalesce_zero, ratio
from tallyhouse.functions.temporal import hour_of_week
from tallyhouse.operators.joins import skew_join, lookup, lookup_each
from tallyhouse.reports.kitchen import menu, recipes, stock
from tallyhouse.reports.restaurant import staffing


def _rename_to_shop_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {"item_id": "product_id", "item_price": "product_price"}
    )


def order_activity(
    orders: DataFrame, items: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return every order line with its menu item and delivery address, or nulls where unmatched."""
    return menu.order_activity(
        _rename_to_shop_columns(orders),
        _rename_to_shop_columns(items),
        addresses,
        address_key="add_id",
    )


def stock_report(
    orders: DataFrame,
    items: DataFrame,
    recipe: DataFrame,
    ingredients: DataFrame,
    inventory: DataFrame,
    reorder_level: int = stock.REORDER_LEVEL,
) -> DataFrame:
    """Return usage, cost, total and remaining stock, and a reorder flag per used ingredient and inventory row.

    If an ingredient has several inventory rows, each is compared with its total usage. A single all-null
    row indicates that some order lines could not be matched to a recipe.
    """
    usage = recipes.ingredient_usage(
        _rename_to_shop_columns(orders), _rename_to_shop_columns(items), recipe
    )
    stock_counts = inventory.select(
        "inv_id",
        F.col("item_id").alias("ing_id"),
        F.col("quantity").alias("stock_packs"),
    )
    return (
        skew_join(
            usage.join(ingredients, "ing_id", "left"),
            stock_counts,
            "ing_id",
            "left",
            right_keys=stock_counts,
        )
        .select(
            "ing_id",
            "inv_id",
            "ing_name",
            "ordered_weight",
            (F.col("ordered_weight") * recipes.price_per_unit()).alias(
                "ingredient_cost"
            ),
            stock.stock_weight().alias("total_inv_weight"),
            (stock.stock_weight() - F.col("ordered_weight")).alias("remaining_weight"),
        )
        .withColumn(
            "reorder",
            F.when(F.col("ing_id").isNotNull(), stock.needs_reorder(reorder_level)),
        )
    )


def _daily_sales(
    orders: DataFrame, items: DataFrame, recipe: DataFrame, ingredients: DataFrame
) -> DataFrame:
    costs = recipes.recipe_costs(recipe, ingredients)
    items_with_cost = lookup(items.select("item_id", "sku", "item_price"), costs, "sku")
    return (
        orders.groupBy(
            F.col("created_at").cast("date").alias("business_date"), "item_id"
        )
        .agg(F.sum("quantity").alias("units"))
        .join(items_with_cost, "item_id", "left")
        .groupBy("business_date")
        .agg(
            money_sum(F.col("units") * F.col("item_price")).alias("revenue"),
            F.sum(F.col("units") * F.col("unit_cost")).alias("ingredient_cost"),
        )
    )


def _daily_labor(rota: DataFrame, staff: DataFrame, shifts: DataFrame) -> DataFrame:
    dimensions = {
        "staff_id": staff.select("staff_id", "hourly_rate"),
        "shift_id": staffing.shift_durations(shifts),
    }
    assignments = rota.select(
        F.col("date").cast("date").alias("business_date"), *dimensions
    )
    return (
        lookup_each(assignments, dimensions)
        .groupBy("business_date")
        .agg(
            staffing.wages(F.sum(F.col("hourly_rate") * F.col("seconds"))).alias(
                "labor_cost"
            )
        )
    )


def daily_profit(
    orders: DataFrame,
    items: DataFrame,
    recipe: DataFrame,
    ingredients: DataFrame,
    rota: DataFrame,
    staff: DataFrame,
    shifts: DataFrame,
) -> DataFrame:
    """Return revenue minus ingredient and labor costs for every day with an order or a rota row.

    Rows that cannot be priced contribute zero. An overnight shift is attributed to its start date.
    """
    sales = _daily_sales(orders, items, recipe, ingredients)
    labor = _daily_labor(rota, staff, shifts)
    return (
        sales.join(labor, "business_date", "full")
        .withColumns(
            {
                name: coalesce_zero(name)
                for name in ["revenue", "ingredient_cost", "labor_cost"]
            }
        )
        .withColumn(
            "profit",
            F.col("revenue").cast("double")
            - F.col("ingredient_cost")
            - F.col("labor_cost"),
        )
    )


def hourly_staffing(
    orders: DataFrame, items: DataFrame, rota: DataFrame, shifts: DataFrame
) -> DataFrame:
    """Return line count, revenue and staff hours for each hour of the week with activity. Monday is weekday 1."""
    sales = (
        lookup(
            orders.select("item_id", "created_at", "quantity"),
            items.select("item_id", "item_price"),
            "item_id",
        )
        .groupBy(hour_of_week(F.col("created_at")).alias("week_hour"))
        .agg(
            F.count("*").alias("line_count"),
            money_sum(F.col("quantity") * F.col("item_price")).alias("revenue"),
        )
    )
    return sales.join(
        staffing.staff_hours_by_week_hour(rota, shifts), "week_hour", "full"
    ).select(
        (F.floor(F.col("week_hour") / 24) + 1).cast("int").alias("weekday"),
        (F.col("week_hour") % 24).alias("hour"),
        *(
            coalesce_zero(name).alias(name)
            for name in ["line_count", "revenue", "staff_hours"]
        ),
        ratio(coalesce_zero("revenue"), F.col("staff_hours")).alias(
            "revenue_per_staff_hour"
        ),
    )
