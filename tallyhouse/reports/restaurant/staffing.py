"""Staff scheduling and labor cost reports, built from the current rota, staff and shift rows.

A shift whose end time is earlier than its start time runs past midnight; equal times mean zero duration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import temporal
from tallyhouse.functions.temporal import SECONDS_PER_DAY, SECONDS_PER_HOUR
from tallyhouse.operators.intervals import find_overlapping_pairs
from tallyhouse.operators.joins import lookup, lookup_each

_STAFF_COLUMNS = ["first_name", "last_name", "hourly_rate"]


def shift_durations(shifts: DataFrame) -> DataFrame:
    """Return each ``shift_id`` with its ``start_time`` and duration in ``seconds``."""
    duration = temporal.seconds_until(F.col("start_time"), F.col("end_time"))
    return shifts.select("shift_id", "start_time", duration.alias("seconds"))


def wages(rate_seconds: Column) -> Column:
    """Compute pay from the exact product of hourly rate and seconds worked."""
    return rate_seconds.cast("double") / SECONDS_PER_HOUR


def staff_roster(rota: DataFrame, staff: DataFrame, shifts: DataFrame) -> DataFrame:
    """Enrich each rota row with the staff name, hourly rate and shift times, or nulls where unmatched."""
    time_cols = ["start_time", "end_time"]
    dimensions = {
        "staff_id": staff.select("staff_id", *_STAFF_COLUMNS),
        "shift_id": shifts.select(
            "shift_id",
            *(
                temporal.format_time_of_day(F.col(name)).alias(name)
                for name in time_cols
            ),
        ),
    }
    assignments = rota.select("row_id", F.col("date").alias("work_date"), *dimensions)
    return lookup_each(assignments, dimensions).select(
        "row_id", "work_date", *_STAFF_COLUMNS, *time_cols
    )


def labor_cost(rota: DataFrame, staff: DataFrame, shifts: DataFrame) -> DataFrame:
    """Return shift count, hours and pay per staff member on the rota. Overlapping assignments count in full."""
    staff_totals = (
        lookup(rota.select("staff_id", "shift_id"), shift_durations(shifts), "shift_id")
        .groupBy("staff_id")
        .agg(F.count("*").alias("shifts"), F.sum("seconds").alias("seconds"))
    )
    return staff_totals.join(staff, "staff_id", "left").select(
        "staff_id",
        *_STAFF_COLUMNS,
        "shifts",
        (F.col("seconds") / SECONDS_PER_HOUR).alias("hours"),
        wages(F.col("hourly_rate") * F.col("seconds")).alias("labor_cost"),
    )


def rota_overlaps(rota: DataFrame, shifts: DataFrame) -> DataFrame:
    """Return pairs of overlapping rota rows for the same staff member, with the overlap in seconds."""
    epoch_day = F.unix_date(F.col("date").cast("date")).cast("bigint")
    start = epoch_day * SECONDS_PER_DAY + temporal.seconds_of_day(F.col("start_time"))
    rota_shifts = lookup(
        rota.select("row_id", "staff_id", "date", "shift_id"),
        shift_durations(shifts),
        "shift_id",
        "inner",
    )
    assignments = rota_shifts.withColumns(
        {"id": F.col("row_id"), "start": start, "end": start + F.col("seconds")}
    )
    return find_overlapping_pairs(
        assignments, "staff_id", slot_length=SECONDS_PER_DAY
    ).withColumnsRenamed(
        {
            "first_id": "first_row_id",
            "second_id": "second_row_id",
            "overlap": "overlap_seconds",
        }
    )


def staff_hours_by_week_hour(rota: DataFrame, shifts: DataFrame) -> DataFrame:
    """Sum ``staff_hours`` per ``week_hour`` (hours since Monday 00:00) across all weeks.

    Assignments with the same start and end are pre-aggregated before being exploded into hourly buckets.
    """
    start = F.weekday(
        F.col("date").cast("date")
    ) * SECONDS_PER_DAY + temporal.seconds_of_day(F.col("start_time"))
    intervals = (
        lookup(
            rota.select("date", "shift_id"),
            shift_durations(shifts),
            "shift_id",
            "inner",
        )
        .filter(F.col("seconds") > 0)
        .groupBy(start.alias("start"), (start + F.col("seconds")).alias("end"))
        .agg(F.count("*").alias("people"))
    )
    hour_buckets = F.sequence(
        F.floor(F.col("start") / SECONDS_PER_HOUR),
        F.floor((F.col("end") - 1) / SECONDS_PER_HOUR),
    )
    hour_start = F.col("hour") * SECONDS_PER_HOUR
    seconds_in_hour = F.least("end", hour_start + SECONDS_PER_HOUR) - F.greatest(
        "start", hour_start
    )
    return (
        intervals.withColumn("hour", F.explode(hour_buckets))
        .groupBy(
            (F.col("hour") % temporal.HOURS_PER_WEEK).cast("int").alias("week_hour")
        )
        .agg(
            (F.sum(F.col("people") * seconds_in_hour) / SECONDS_PER_HOUR).alias(
                "staff_hours"
            )
        )
    )
