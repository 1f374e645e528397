"""Row counts and control sums for comparing runs and reconciling them against their sources."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import MONEY, money_sum
from tallyhouse.operators.rows import create_string_df, union_all


def summarize(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    control_columns: Mapping[str, str],
) -> DataFrame:
    """Return ``(name, row_count, control_sum)`` for each table; the sum is null without a control column."""

    def select_metrics(name: str) -> DataFrame:
        amount = (
            F.col(control_columns[name]) if name in control_columns else F.lit(None)
        )
        return (
            tables[name]
            .select(F.lit(name), F.lit(1), amount.cast(MONEY))
            .toDF("name", "rows", "amount")
        )

    # Placeholder rows ensure that empty tables still appear in the summary.
    placeholders = create_string_df(spark, "name", tables).withColumns(
        {"rows": F.lit(0), "amount": F.lit(None).cast(MONEY)}
    )
    return (
        union_all([placeholders, *map(select_metrics, tables)])
        .groupBy("name")
        .agg(F.sum("rows").alias("row_count"), money_sum("amount").alias("control_sum"))
    )
