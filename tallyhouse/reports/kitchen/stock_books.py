"""Monthly stock ledger with deliveries, usage and balances per ingredient."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import coalesce_zero, ratio
from tallyhouse.operators.joins import lookup
from tallyhouse.reports.kitchen.recipes import ingredient_usage
from tallyhouse.reports.kitchen.stock import stock_weight

_ENTRY_KEY = ["ing_id", "month_start"]
_REASONS_BY_MISSING_VALUE = {
    "ing_weight": "unknown_ingredient",
    "delivery_date": "no_date",
    "packs": "no_packs",
}


def _with_month_start(
    movements: DataFrame, date_col: str, quantity_col: str
) -> DataFrame:
    valid_movements = movements.filter(
        F.col(date_col).isNotNull() & F.col(quantity_col).isNotNull()
    )
    return valid_movements.withColumn(
        "month_start", F.trunc(F.col(date_col).cast("date"), "month")
    )


def stock_ledger(
    lines: DataFrame,
    products: DataFrame,
    recipe: DataFrame,
    ingredients: DataFrame,
    deliveries: DataFrame,
) -> DataFrame:
    """Return opening, delivered, used and closing weight, and closing value, per known ingredient and month.

    Only months with stock movements appear. All dated movements count, including duplicate and negative ones.
    Opening and closing weight are null without a stock count, and the value is null if the pack size is 0.
    """
    monthly_usage = ingredient_usage(
        _with_month_start(lines, "created_at", "quantity"),
        products,
        recipe,
        ["month_start"],
    )
    monthly_deliveries = (
        _with_month_start(deliveries, "delivery_date", "packs")
        .groupBy(*_ENTRY_KEY)
        .agg(F.sum("packs").alias("packs"))
    )
    movement_cols = {
        "delivered_weight": coalesce_zero("packs") * F.col("ing_weight"),
        "used_weight": coalesce_zero("ordered_weight"),
    }
    net_change = F.col("delivered_weight") - F.col("used_weight")
    # Each window partition has one row per month, so high-volume ingredients do not cause skew.
    closing_weight = stock_weight() + F.sum(net_change).over(
        Window.partitionBy("ing_id").orderBy("month_start")
    )
    return (
        monthly_usage.join(monthly_deliveries, _ENTRY_KEY, "full")
        .join(ingredients, "ing_id")
        .withColumns(movement_cols)
        .withColumn("closing_weight", closing_weight)
        .select(
            *_ENTRY_KEY,
            (F.col("closing_weight") - net_change).alias("opening_weight"),
            *movement_cols,
            "closing_weight",
            ratio(
                F.col("closing_weight") * F.col("ing_price"), F.col("ing_weight")
            ).alias("closing_value"),
        )
    )


def unbooked_deliveries(deliveries: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Return the deliveries excluded from the ledger, with all failed checks listed in ``reason``."""
    reasons = (
        F.when(F.col(column).isNull(), reason)
        for column, reason in _REASONS_BY_MISSING_VALUE.items()
    )
    enriched = lookup(deliveries, ingredients.select("ing_id", "ing_weight"), "ing_id")
    return enriched.select(
        *deliveries.columns, F.concat_ws("; ", *reasons).alias("reason")
    ).filter("reason != ''")
