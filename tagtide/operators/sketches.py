"""Approximate aggregations using fixed-size sketches, which are built per task and then merged."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.times import seconds_after, to_utc_date
from tagtide.operators.events import (
    explode_distinct_tags,
    filter_valid_time,
    explode_tags,
)
from tagtide.schemas import LOCATION_KEYS

# The error of a frequent-items sketch with n counters is at most this factor times total / n.
_FREQUENT_ITEMS_ERROR = 3.5
_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def heavy_hitter_tags(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all tags with at least ``min_share`` of a location's occurrences, none below half that.

    The error in ``approx_count`` is at most ``min_share / 4 * total_count``.
    """
    max_error = min_share / 4
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    frequent_tags = F.call_function(
        "approx_top_k",
        F.col("tag"),
        F.lit(math.ceil(2 / min_share)),
        F.lit(num_counters),
    )
    return (
        explode_tags(events)
        .groupBy(*LOCATION_KEYS)
        .agg(frequent_tags.alias("summary"), F.count("*").alias("total_count"))
        .select(
            *LOCATION_KEYS,
            F.inline("summary").alias("tag", "approx_count"),
            "total_count"
        )
        .filter(F.col("approx_count") >= (min_share - max_error) * F.col("total_count"))
    )


def tag_reach(events: DataFrame, days: int = 7, precision: int = 13) -> DataFrame:
    """Estimate the distinct owners over the trailing ``days`` days for each tag and day of use.

    Each day has one HyperLogLog sketch of ``2 ** precision`` registers; 13 gives about 1% error.
    """
    # Owners are hashed because the sketch would skip the empty string.
    owner_events = filter_valid_time(events.filter(F.col("owner").isNotNull())).select(
        "tags",
        F.xxhash64("owner").alias("person"),
        to_utc_date(F.col("taken")).alias("taken_day"),
    )
    daily_sketches = (
        explode_distinct_tags(owner_events)
        .groupBy("tag", "taken_day")
        .agg(F.hll_sketch_agg("person", precision).alias("people"))
    )
    trailing_window = (
        Window.partitionBy("tag")
        .orderBy(F.unix_date("taken_day"))
        .rangeBetween(1 - days, 0)
    )
    reach = F.hll_sketch_estimate(F.hll_union_agg("people").over(trailing_window))
    return daily_sketches.select("tag", "taken_day", reach.alias("approx_owners"))


def delay_percentiles(events: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate each location's p50, p95 and p99 delay in seconds from capture to topic arrival."""
    delay = seconds_after(F.col("arrived_at"), F.col("taken"))
    estimates = F.percentile_approx(
        delay, list(_PERCENTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        filter_valid_time(events)
        .groupBy(*LOCATION_KEYS)
        .agg(F.count("*").alias("event_count"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(_PERCENTILES)}
        )
        .drop("estimates")
    )
