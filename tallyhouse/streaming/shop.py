"""Shop tables updated incrementally from order and order line streams. Each function returns its table's rows.

Sales and stock need the product catalog, which can be too large to broadcast. A stream-static join
would be skewed, sending all lines of a best seller to one task, so each batch is joined and
aggregated separately and its totals are then added to the stored totals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import money_sum, coalesce_zero
from tallyhouse.functions.orders import line_value, loyalty_tier
from tallyhouse.functions.temporal import hour_start
from tallyhouse.operators.joins import lookup
from tallyhouse.reports.kitchen import recipes, stock
from tallyhouse.storage.live_table import add_stored_value
from tallyhouse.streaming.redeliveries import first_deliveries
from tallyhouse.streaming.runner import StreamRun

_LOYALTY_TIERS_SCHEMA = (
    "customer_id bigint, orders bigint, last_order date, customer_type string"
)
_SALES_KEYS = ["hour_start", "item_cat"]


def track_loyalty_tiers(orders: DataFrame, run: StreamRun) -> DataFrame:
    """Maintain ``loyalty_tiers``: each customer's distinct order count, last order date and tier."""
    customer_orders = orders.filter(F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id", "order_date"
    )
    aggs = {"orders": F.count("*"), "last_order": F.max("order_date")}

    def merge_totals(df: DataFrame) -> DataFrame:
        merged_cols = {
            "orders": add_stored_value("orders"),
            "last_order": F.greatest("last_order", "stored.last_order"),
        }
        return df.withColumns(merged_cols).withColumn(
            "customer_type", loyalty_tier(F.col("orders"))
        )

    history = run.history(["order_id"], "order_date")
    return run.roll_up(
        customer_orders,
        history,
        first_deliveries,
        "loyalty_tiers",
        _LOYALTY_TIERS_SCHEMA,
        aggs,
        merge_totals,
        ["customer_id"],
    )


def hourly_sales(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate line count, delivery line count, units and revenue per clock hour and menu category."""
    hourly_df = order_lines.filter(F.col("created_at").isNotNull()).withColumn(
        "hour_start", hour_start(F.col("created_at"))
    )
    return (
        lookup(hourly_df, products.select("product_id", "item_cat"), "product_id")
        .groupBy(*_SALES_KEYS)
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("delivery").alias("delivery_lines"),
            coalesce_zero(F.sum("quantity")).alias("units"),
            coalesce_zero(money_sum(line_value())).alias("revenue"),
        )
    )


def track_hourly_sales(
    order_lines: DataFrame, products: DataFrame, run: StreamRun
) -> DataFrame:
    """Maintain ``hourly_sales``. A late-arriving line is added to the hour of its event time."""
    table = run.table("hourly_sales", hourly_sales(order_lines, products), _SALES_KEYS)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.update(table.added_to(hourly_sales(batch_df, products)), batch_id)

    run.process(
        order_lines.select(
            "created_at", "product_id", "delivery", "quantity", "sale_price"
        ),
        upsert_batch,
    )
    return table.read()


def track_stock(
    order_lines: DataFrame,
    products: DataFrame,
    recipe: DataFrame,
    ingredients: DataFrame,
    run: StreamRun,
    reorder_level: int = stock.REORDER_LEVEL,
) -> DataFrame:
    """Maintain ``stock``: each ingredient's cumulative usage, remaining weight and reorder flag.

    Ingredients and their opening stock are read once, when the table is initialized.
    Recipes are read once per run.
    """

    def build_stock_report(df: DataFrame, used: Column, remaining: Column) -> DataFrame:
        weights_df = df.select(
            "ing_id",
            "ing_name",
            used.alias("ordered_weight"),
            remaining.alias("remaining_weight"),
        )
        return weights_df.withColumn("reorder", stock.needs_reorder(reorder_level))

    opening_stock_df = build_stock_report(
        ingredients, F.lit(0).cast("bigint"), stock.stock_weight()
    )
    table = run.table("stock", opening_stock_df, ["ing_id"])
    table.initialize(opening_stock_df)
    compute_usage = recipes.make_ingredient_usage_fn(products, recipe)

    def deduct_batch_usage(batch_df: DataFrame, batch_id: int) -> None:
        affected_df = table.read().join(
            compute_usage(batch_df).withColumnRenamed("ordered_weight", "drawn"),
            "ing_id",
        )
        usage = F.col("drawn")
        table.update(
            build_stock_report(
                affected_df,
                F.col("ordered_weight") + usage,
                F.col("remaining_weight") - usage,
            ),
            batch_id,
        )

    run.process(
        order_lines.filter(F.col("quantity").isNotNull()).select(
            "product_id", "quantity"
        ),
        deduct_batch_usage,
    )
    return table.read()
