"""Cost forecast rankings, based on the ledger's forecast scenario."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import rank_descending
from tallyhouse.reports.finance import ledger

YEAR_COLUMNS = ("cost_date", "rank_in_year")

_RANK_COLUMN_NAMES = {
    "row_number": "row_number_ranking",
    "rank": "rank_ranking",
    "dense_rank": "dense_rank_ranking",
    "group_rank": "rank_in_year",
}


def _cost_forecasts(fact: DataFrame) -> DataFrame:
    return ledger.filter_by_scenarios(fact, ledger.FORECAST).select(
        F.col("posting_id").alias("cost_forecast_id"),
        F.col("amount").alias("cost_forecast"),
        F.trunc("posting_date", "year").alias("cost_date"),
    )


def forecast_ranking(fact: DataFrame) -> DataFrame:
    """Return every forecast with its row number, rank and dense rank by descending amount."""
    forecasts = _cost_forecasts(fact).drop("cost_date")
    return rank_descending(
        forecasts, "cost_forecast", "cost_forecast_id"
    ).withColumnsRenamed(_RANK_COLUMN_NAMES)


def forecast_ranking_by_year(fact: DataFrame) -> DataFrame:
    """Return ``forecast_ranking`` plus each forecast's year start date and its rank within that year."""
    ranked = rank_descending(
        _cost_forecasts(fact), "cost_forecast", "cost_forecast_id", within="cost_date"
    )
    return ranked.withColumnsRenamed(_RANK_COLUMN_NAMES)
