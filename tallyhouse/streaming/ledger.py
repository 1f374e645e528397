"""Finance tables updated incrementally from a stream of postings. Each function returns its table's rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import money_sum
from tallyhouse.reports.finance.ledger import BUSINESS_KEY
from tallyhouse.reports.finance.variance import budget_variance_by_month
from tallyhouse.storage.live_table import add_stored_value
from tallyhouse.streaming.redeliveries import first_deliveries, running_totals_by_key
from tallyhouse.streaming.runner import StreamRun

_CONTROL_TOTALS_SCHEMA = """
    load_date date, scenario string, postings bigint, null_amounts bigint, total_amount decimal(38,2),
    earliest_posting date"""
_DUPLICATE_POSTINGS_SCHEMA = """
    posting_date date, account_id bigint, cost_center_id bigint, entity_id bigint, scenario string,
    cnt bigint, postings bigint, first_loaded_at timestamp_ntz, last_loaded_at timestamp_ntz"""


def track_control_totals(postings: DataFrame, run: StreamRun) -> DataFrame:
    """Maintain ``control_totals`` per load date and scenario, counting each posting id once."""
    keys = ["load_date", "scenario"]
    dated_df = postings.withColumn("load_date", F.col("loaded_at").cast("date"))
    additive_aggs = {
        "postings": F.count("*"),
        "null_amounts": F.count_if(F.col("amount").isNull()),
        "total_amount": money_sum("amount"),
    }

    def merge_totals(df: DataFrame) -> DataFrame:
        earliest = F.least("earliest_posting", "stored.earliest_posting")
        return df.withColumns(
            {name: add_stored_value(name) for name in additive_aggs}
            | {"earliest_posting": earliest}
        )

    stream_df = dated_df.select("posting_id", *keys, "amount", "posting_date")
    history = run.history(stream_df.columns, "load_date")
    aggs = additive_aggs | {"earliest_posting": F.min("posting_date")}
    return run.roll_up(
        stream_df,
        history,
        first_deliveries,
        "control_totals",
        _CONTROL_TOTALS_SCHEMA,
        aggs,
        merge_totals,
        keys,
    )


def track_budget_variance(
    postings: DataFrame, dates: DataFrame, accounts: DataFrame, run: StreamRun
) -> DataFrame:
    """Maintain ``budget_variance`` per month and P&L line. A late posting restates its month."""
    variance_df = budget_variance_by_month(postings, dates, accounts)
    return run.keep_current(variance_df, "budget_variance", ["year_month", "pnl_line"])


def track_duplicate_postings(postings: DataFrame, run: StreamRun) -> DataFrame:
    """Maintain ``duplicate_postings``, adding each business key in the batch where its second row arrives.

    ``cnt`` is the key's row count and ``postings`` its distinct id count, so ``postings = 1`` is just a redelivery.
    A set of ids per key could grow unbounded, so each batch instead re-aggregates all rows for its keys,
    including historical rows, first by id and then by key.
    """
    timestamp_agg_fns = {"first_loaded_at": F.min, "last_loaded_at": F.max}

    def aggregate_by_id(df: DataFrame) -> DataFrame:
        timestamp_aggs = (
            agg_fn("loaded_at").alias(name)
            for name, agg_fn in timestamp_agg_fns.items()
        )
        return running_totals_by_key(
            df,
            [*BUSINESS_KEY, "posting_id"],
            F.count("*").alias("cnt"),
            *timestamp_aggs
        )

    def filter_changed(df: DataFrame) -> DataFrame:
        # Upsert a key when its second row arrives, and again whenever its count changes.
        return df.filter(~F.col("cnt").eqNullSafe(F.col("stored.cnt")))

    stream_df = postings.select(*BUSINESS_KEY, "posting_id", "loaded_at")
    history = run.history(BUSINESS_KEY, "posting_date")
    count_aggs = {"cnt": F.sum("cnt"), "postings": F.count("posting_id")}
    aggs = count_aggs | {
        name: agg_fn(name) for name, agg_fn in timestamp_agg_fns.items()
    }
    is_duplicate = F.col("cnt") > 1
    return run.roll_up(
        stream_df,
        history,
        aggregate_by_id,
        "duplicate_postings",
        _DUPLICATE_POSTINGS_SCHEMA,
        aggs,
        filter_changed,
        BUSINESS_KEY,
        is_duplicate,
    )
