"""The test session's time zone has a DST gap from 02:00 to 03:00 on 9 March 2025."""

from datetime import datetime

from pyspark.sql import functions as F

from tallyhouse.functions import temporal
from tests.support import collect_rows


def test_hour_start_ignores_session_time_zone_dst_gap(frame):
    timestamps_df = frame(
        "moment timestamp_ntz", [("2025-03-09 02:59:59",), ("1969-12-31 23:30:00",)]
    )
    result_df = timestamps_df.select(temporal.hour_start(F.col("moment")).alias("hour"))
    assert collect_rows(result_df) == [
        (datetime(2025, 3, 9, 2),),
        (datetime(1969, 12, 31, 23),),
    ]


def test_in_year_includes_first_and_last_day(frame):
    dates_df = frame(
        "day date",
        [("2023-12-31",), ("2024-01-01",), ("2024-12-31",), ("2025-01-01",), (None,)],
    )
    result_df = dates_df.select(temporal.in_year(F.col("day"), 2024).alias("inside"))
    assert collect_rows(result_df) == [(False,), (True,), (True,), (False,), (None,)]


def test_time_of_day_wraps_at_midnight_and_format_round_trips(frame):
    times_df = frame(
        "a string, b string",
        [("09:00:00", "13:15:01"), ("18:00:00", "01:30:00"), ("00:00:00", "00:00:00")],
    )
    start, end = (F.col(name).cast(temporal.TIME_OF_DAY) for name in times_df.columns)
    result_df = times_df.select(
        temporal.seconds_until(start, end).alias("seconds"),
        temporal.format_time_of_day(end).alias("end"),
    )
    assert collect_rows(result_df) == [
        (15301, "13:15:01"),
        (27000, "01:30:00"),
        (0, "00:00:00"),
    ]
