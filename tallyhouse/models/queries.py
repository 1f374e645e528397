"""Entry points that run the models on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import demand, return_risk, revenue_trend, segments
from tallyhouse.sources.tables import read_table, read_tables

_SALES_TABLES = ("order_lines", "shop_orders", "products")
_USAGE_TABLES = ("order_lines", "products", "recipe")


def revenue_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each legal entity's revenue trend and forecast next month's revenue."""
    finance_tables = read_tables(
        spark, data_dir, "finance_fact", "dim_date", "dim_account"
    )
    return revenue_trend.revenue_trend_forecast(*finance_tables)


def return_risk_scores(
    spark: SparkSession, data_dir: str, scored_from: date = return_risk.SCORED_FROM
) -> DataFrame:
    """Predict the return probability of each recent order line with a model trained on earlier lines."""
    scored_lines = return_risk.score_later_lines(
        *read_tables(spark, data_dir, *_SALES_TABLES), scored_from
    )
    return scored_lines.select("row_id", "return_probability")


def return_risk_calibration(
    spark: SparkSession, data_dir: str, scored_from: date = return_risk.SCORED_FROM
) -> DataFrame:
    """Compare predicted and actual return rates on recent lines to check model calibration."""
    scored_lines = return_risk.score_later_lines(
        *read_tables(spark, data_dir, *_SALES_TABLES), scored_from
    )
    return return_risk.compute_calibration(scored_lines)


def customer_segments(
    spark: SparkSession, data_dir: str, count: int = segments.NUM_SEGMENTS
) -> DataFrame:
    """Segment customers by order frequency and recency."""
    return segments.segment_customers(read_table(spark, data_dir, "shop_orders"), count)


def ingredient_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    horizon: int = demand.HORIZON_WEEKS,
    service_level: float = demand.SERVICE_LEVEL,
) -> DataFrame:
    """Forecast weekly demand per ingredient, with the number of packs to buy and when to order them."""
    tables = read_tables(
        spark,
        data_dir,
        *_USAGE_TABLES,
        "ingredient",
        "ingredient_deliveries",
        "supplier_lead_times"
    )
    return demand.forecast_demand(*tables, as_of, horizon, service_level)


def ingredient_demand_backtest(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    horizon: int = demand.HORIZON_WEEKS,
    service_level: float = demand.SERVICE_LEVEL,
) -> DataFrame:
    """Backtest demand forecast accuracy and safety stock coverage on the most recent weeks."""
    return demand.backtest_demand(
        *read_tables(spark, data_dir, *_USAGE_TABLES), as_of, horizon, service_level
    )
