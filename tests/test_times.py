"""Tests for timestamp parsing, formatting and date conversion."""

from datetime import UTC, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagtide.functions.times import (
    floor_to_multiple,
    to_local_date,
    parse_time,
    format_time,
    to_utc_date,
)
from tests.odd_tables import INVALID_TIMES
from tests.rows import make_df, collect_sorted, values


def parse_time_strings(spark, time_strings):
    df = make_df(spark, [(text,) for text in time_strings], "text string")
    return df.withColumn("seconds", parse_time(F.col("text")))


def test_invalid_or_malformed_timestamps_parse_to_null(spark):
    out_of_range = ["2024-04-01 24:00:00", "2024-04-01 12:60:00", "2016-12-31 23:59:60"]
    malformed = [
        "2024-04-01 12:00:00Z",
        "+2024-04-01 12:00:00",
        "２０２４-04-01 12:00:00",
        "now",
    ]
    assert set(
        values(
            parse_time_strings(spark, INVALID_TIMES + out_of_range + malformed),
            "seconds",
        )
    ) == {None}


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.datetimes(), min_size=40))
def test_valid_timestamps_round_trip_as_utc(spark, timestamps):
    edge_cases = [
        datetime.min,
        datetime.max,
        datetime(1582, 10, 10),
        datetime(2024, 2, 29),
    ]
    timestamps = sorted(ts.replace(microsecond=0) for ts in timestamps + edge_cases)
    seconds = F.col("seconds")
    result = parse_time_strings(spark, map(str, timestamps)).select(
        format_time(seconds), seconds, to_utc_date(seconds)
    )
    assert collect_sorted(result) == [
        (str(ts), ts.replace(tzinfo=UTC).timestamp(), ts.date()) for ts in timestamps
    ]


def test_pre_epoch_timestamps_are_rounded_down(spark):
    minute = format_time(floor_to_multiple(F.col("seconds"), 60))
    assert collect_sorted(
        parse_time_strings(spark, ["1969-12-31 23:59:59"]).select(minute)
    ) == [("1969-12-31 23:59:00",)]


def test_to_local_date_handles_23_hour_dst_day(spark):
    times = ["2024-03-10 04:59:59", "2024-03-10 05:00:00"]
    times += ["2024-03-11 03:59:59", "2024-03-11 04:00:00"]
    dates_df = parse_time_strings(spark, times).select(
        "text", to_local_date(F.col("seconds"), "America/New_York")
    )
    assert [local_date.day for _, local_date in collect_sorted(dates_df)] == [
        9,
        10,
        10,
        11,
    ]
