"""Linear revenue trend for each legal entity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.reports.finance.revenue import revenue_postings


def revenue_trend_forecast(
    fact: DataFrame, dates: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the least-squares slope of each entity's monthly revenue and its forecast for the next month.

    Months without postings are treated as missing, not zero. Both values are null with fewer than two months.
    """
    month = (F.col("fiscal_year") * 12 + F.col("fiscal_month")).alias("month")
    monthly_revenue = (
        revenue_postings(fact, dates, accounts)
        .filter(F.col("entity_id").isNotNull() & F.col("revenue").isNotNull())
        .groupBy("entity_id", month)
        .agg(F.sum("revenue").cast("double").alias("revenue"))
    )
    slope = F.regr_slope("revenue", "month")
    # Extrapolate from the means; an intercept at year 0 would lose precision to floating-point cancellation.
    next_revenue = F.avg("revenue") + slope * (F.max("month") + 1 - F.avg("month"))
    return monthly_revenue.groupBy("entity_id").agg(
        F.count("*").alias("months"),
        slope.alias("monthly_slope"),
        next_revenue.alias("next_revenue"),
    )
