"""Event-time watermarks and windows based on when a photo was taken.

Spark's watermark starts at the Unix epoch and would drop pre-1970 photos as late, even in the first
batch. Streams therefore use a ``clock`` column shifted forward by exactly 2,000 years. The shift is
visible only in Spark's progress reports, where a watermark in 4024 means the same date in 2024.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.times import DAY
from tagtide.settings import Windows

EVENT_TIME_OFFSET_SECONDS = 730_485 * DAY


def with_shifted_event_time(df: DataFrame, lateness: int | None) -> DataFrame:
    """Add ``clock`` (shifted ``taken``), with a watermark of ``lateness`` seconds if given."""
    shifted_df = df.withColumn(
        "clock", F.timestamp_seconds(F.col("taken") + EVENT_TIME_OFFSET_SECONDS)
    )
    return (
        shifted_df
        if lateness is None
        else shifted_df.withWatermark("clock", f"{lateness} seconds")
    )


def shifted_time_window(windows: Windows) -> Column:
    """Build the ``window`` grouping column over the shifted event time."""
    offset = (EVENT_TIME_OFFSET_SECONDS + windows.offset) % windows.slide
    length, slide, offset = (
        f"{duration} seconds" for duration in (windows.length, windows.slide, offset)
    )
    return F.window("clock", length, slide, offset)


def to_unshifted_seconds(shifted_column: str) -> Column:
    """Convert a shifted timestamp back to whole epoch seconds."""
    return F.unix_seconds(shifted_column) - EVENT_TIME_OFFSET_SECONDS
