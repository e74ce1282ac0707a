"""Deduplication, compaction and merging of stored window counts.

The stream is append-only, so a window can be written again after a checkpoint is lost. The replay
sees the same messages or fewer, so the highest stored count is the correct one.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.times import (
    HOUR,
    MINUTE,
    floor_to_multiple,
    parse_time,
    period_index,
    format_time,
    to_utc_date,
)
from tagtide.operators.events import filter_valid_time
from tagtide.operators.sizing import tasks_for_rows
from tagtide.operators.window_counts import as_count_table
from tagtide.schemas import COUNT_KEY, LOCATION_KEYS
from tagtide.settings import Windows


def window_day() -> Column:
    """Return the date of ``window_start``, or null if it is not a valid time."""
    return to_utc_date(parse_time(F.col("window_start")))


def from_day(counts: DataFrame, day: date) -> DataFrame:
    """Keep windows that start on or after ``day``, pruning earlier partitions and row groups."""
    if "window_day" in counts.columns:
        return counts.filter(F.col("window_day") >= day)
    return counts.filter(
        (F.col("window_start") >= day.isoformat()) & window_day().isNotNull()
    )


def deduplicate_counts(counts: DataFrame) -> DataFrame:
    """Return the highest stored count per window, location and tag."""
    return counts.groupBy(*COUNT_KEY).agg(F.max("tag_count").alias("tag_count"))


def with_start_seconds(counts: DataFrame) -> DataFrame:
    """Keep rows with a valid ``window_start`` and add it in epoch seconds as ``start``."""
    return filter_valid_time(counts, "window_start").withColumnRenamed("taken", "start")


def deduplicate_counts_by_start(counts: DataFrame) -> DataFrame:
    """Deduplicate the counts of valid windows, keyed by ``start`` in epoch seconds."""
    return (
        with_start_seconds(counts)
        .groupBy("start", *LOCATION_KEYS, "tag")
        .agg(F.max("tag_count").alias("tag_count"))
    )


def compact_counts(counts: DataFrame) -> DataFrame:
    """Deduplicate counts, keeping all stored columns and adding ``window_day`` and ``copies``."""
    max_count_row = F.max(F.struct("tag_count", "window_end", "time_window"))
    return (
        counts.groupBy(*COUNT_KEY)
        .agg(max_count_row.alias("best"), F.count("*").alias("copies"))
        .select(*COUNT_KEY, "best.*", "copies", window_day().alias("window_day"))
    )


def merge_counts(
    compacted: DataFrame, new_counts: DataFrame, windows: Windows
) -> DataFrame:
    """Add ``new_counts`` to the valid windows of a compacted table.

    A new count applies to every window from its ``start`` to its ``last_start``, but is exploded
    into them only after the shuffle. A single range partitioning by hour serves both the
    aggregation and the table's daily layout, and is sized for the exploded row count.
    """
    group_keys = ["hour", *LOCATION_KEYS, "tag"]
    start = F.col("start")
    sum_columns = ["tag_count", "copies", "added_count"]
    hours = F.sequence(
        period_index(start, HOUR), period_index(F.col("last_start"), HOUR)
    )
    added_count = F.col("tag_count").alias("added_count")
    max_rows = (
        (compacted.count() + new_counts.count()) * windows.length // windows.slide
    )
    totals = (
        with_start_seconds(compacted)
        .withColumn("last_start", start)
        .unionByName(
            new_counts.select(
                "start", "last_start", *LOCATION_KEYS, "tag", "tag_count", added_count
            ),
            allowMissingColumns=True,
        )
        .withColumn("hour", F.explode(hours))
        .repartitionByRange(
            tasks_for_rows(compacted.sparkSession, max_rows), *group_keys
        )
        .withColumn(
            "start", F.explode(F.sequence(start, "last_start", F.lit(windows.slide)))
        )
        .filter(period_index(start, HOUR) == F.col("hour"))
        .groupBy("start", *group_keys)
        .agg(*(F.sum(column).alias(column) for column in sum_columns))
        .drop("hour")
    )
    totals_with_day = totals.withColumn("window_day", to_utc_date(F.col("start")))
    return as_count_table(
        totals_with_day.sortWithinPartitions("window_day", "start"), windows
    )


def merge_outcome() -> Column:
    """Classify a merged row as ``kept`` (unchanged), ``inserted`` or ``updated``."""
    return (
        F.when(F.col("added_count").isNull(), "kept")
        .when(F.col("copies").isNull(), "inserted")
        .otherwise("updated")
    )


def hourly_history(counts: DataFrame, window_length: int = MINUTE) -> DataFrame:
    """Return the total count and the peak window per hour, location and tag.

    The total includes only windows that start on a multiple of their length, since those do not
    overlap.
    """
    start, count = F.col("start"), F.col("tag_count")
    hourly_counts = (
        deduplicate_counts_by_start(counts)
        .groupBy(floor_to_multiple(start, HOUR).alias("hour"), *LOCATION_KEYS, "tag")
        .agg(
            F.sum(F.when(start % window_length == 0, count).otherwise(0)).alias(
                "tag_count"
            ),
            F.max(F.struct(count, (-start).alias("earliness"))).alias("peak"),
        )
    )
    return hourly_counts.select(
        *_hour_columns(),
        *LOCATION_KEYS,
        "tag",
        "tag_count",
        F.col("peak.tag_count").alias("peak_count"),
        format_time(-F.col("peak.earliness")).alias("peak_start"),
    )


def covered_hours(counts: DataFrame) -> DataFrame:
    """Return the distinct hours in which a stored window starts."""
    hours = with_start_seconds(counts).select(
        floor_to_multiple(F.col("start"), HOUR).alias("hour")
    )
    return hours.distinct().select(*_hour_columns())


def _hour_columns() -> list[Column]:
    return [
        format_time(F.col("hour")).alias("hour_start"),
        to_utc_date(F.col("hour")).alias("hour_day"),
    ]
