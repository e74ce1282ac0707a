"""Late event detection and the effect of watermark delays on window counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.times import DAY, HOUR, MINUTE, format_time
from tagtide.operators.events import filter_countable
from tagtide.operators.ordering import with_preceding_max
from tagtide.operators.window_counts import first_window, last_window
from tagtide.settings import Windows
from tagtide.storage.scratch import materialize

ARRIVAL_ORDER = ("arrived_at", "message_id")
LATENESS_THRESHOLDS = (5, MINUTE, 5 * MINUTE, HOUR, DAY)


def late_events(
    events: DataFrame, watermark_delay: int = Windows.lateness
) -> DataFrame:
    """Return events more than ``watermark_delay`` seconds behind the latest event time so far."""
    lag_seconds = F.col("stream_time") - F.col("taken")
    return (
        _with_stream_time(events)
        .filter(lag_seconds > watermark_delay)
        .select(
            "message_id",
            format_time(F.col("taken")).alias("date_taken"),
            format_time(F.col("stream_time")).alias("stream_time"),
            lag_seconds.alias("behind_seconds"),
        )
    )


def compute_watermark_loss(
    events: DataFrame,
    watermark_delays: Sequence[int] = LATENESS_THRESHOLDS,
    windows: Windows = Windows(),
) -> DataFrame:
    """For each watermark delay, count events arriving with none, some or all windows closed."""
    first = first_window(F.col("taken"), windows)
    last = last_window(F.col("taken"), windows)

    def count_outcomes(watermark_delay: int) -> Column:
        first_open = F.coalesce(
            first_window(F.col("stream_time") - watermark_delay, windows), first
        )
        return F.struct(
            F.lit(watermark_delay).alias("allowance_seconds"),
            F.count_if(first_open <= first).alias("kept"),
            F.count_if((first < first_open) & (first_open <= last)).alias(
                "partly_lost"
            ),
            F.count_if(last < first_open).alias("fully_lost"),
        )

    counts = _with_stream_time(events).agg(
        F.array(*map(count_outcomes, watermark_delays)).alias("tallies")
    )
    return counts.select(F.inline("tallies"))


def _with_stream_time(events: DataFrame) -> DataFrame:
    """Return countable events with ``stream_time``, the maximum event time of earlier arrivals."""
    # Range partitioning samples its input, so materialise three columns to avoid reparsing JSON.
    event_times = materialize(filter_countable(events).select(*ARRIVAL_ORDER, "taken"))
    return with_preceding_max(event_times, ARRIVAL_ORDER, "taken", "stream_time")
