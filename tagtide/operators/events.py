"""Filtering, tag extraction and deduplication for photo events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.evaluation import evaluate_once
from tagtide.functions.tags import split_tags, distinct_tags
from tagtide.functions.times import parse_time, seconds_after
from tagtide.schemas import EVENT_FIELDS, LOCATION_KEYS

_TIEBREAK_COLUMNS = ("date_taken", "owner", "tags", "lat", "lon")


def filter_valid_time(events: DataFrame, time_column: str = "date_taken") -> DataFrame:
    """Keep events with a valid time and add it in epoch seconds as ``taken``."""
    taken = evaluate_once(parse_time(F.col(time_column)))
    return events.withColumn("taken", taken).filter(F.col("taken").isNotNull())


def filter_countable(events: DataFrame) -> DataFrame:
    """Keep events eligible for window counts: those with a valid time and non-null tags."""
    return filter_valid_time(events.filter(F.col("tags").isNotNull()))


def drop_future_events(events: DataFrame, max_clock_skew: int) -> DataFrame:
    """Drop events whose event time is more than ``max_clock_skew`` seconds after their arrival.

    A single such event would advance the stream's watermark and make every other event late.
    """
    delay = seconds_after(F.col("arrived_at"), parse_time(F.col("date_taken")))
    return events.filter(F.zeroifnull(delay) >= -max_clock_skew)


def filter_has_location(events: DataFrame) -> DataFrame:
    """Keep events where both location coordinates are present."""
    return events.dropna(subset=list(LOCATION_KEYS))


def lowercase_tags(events: DataFrame) -> DataFrame:
    """Convert ``tags`` to lower case using Unicode rules."""
    return events.withColumn("tags", F.lower("tags"))


def explode_tags(events: DataFrame) -> DataFrame:
    """Explode ``tags`` into one ``tag`` row per token. Null tags produce no rows."""
    return events.withColumn("tag", F.explode(split_tags(F.col("tags")))).drop("tags")


def explode_distinct_tags(events: DataFrame) -> DataFrame:
    """Explode each event into one row per distinct non-empty ``tag``."""
    return events.withColumn("tag", F.explode(distinct_tags(F.col("tags")))).drop(
        "tags"
    )


def explode_tags_with_position(events: DataFrame) -> DataFrame:
    """Explode tags, adding the 1-based position ``tag_no`` and ``event_time`` (null if invalid)."""
    return (
        events.withColumn(
            "event_time", F.timestamp_seconds(parse_time(F.col("date_taken")))
        )
        .select("*", F.posexplode(split_tags(F.col("tags"))).alias("tag_no", "tag"))
        .withColumn("tag_no", F.col("tag_no") + 1)
    )


def get_first_event_per_photo(events: DataFrame) -> DataFrame:
    """Return each photo's earliest archived event, with the photo's event count as ``copies``.

    Ties on arrival time are broken by the remaining fields, with nulls last.
    """
    sort_key = [F.col("arrived_at")]
    for field in _TIEBREAK_COLUMNS:
        sort_key += [F.col(field).isNull().alias(f"no_{field}"), F.col(field)]
    return (
        events.filter(F.col("photo_id").isNotNull())
        .groupBy("photo_id")
        .agg(F.min(F.struct(*sort_key)).alias("first"), F.count("*").alias("copies"))
        .select("photo_id", "first.*", "copies")
        .select(*EVENT_FIELDS, "arrived_at", "copies")
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep each photo's earliest archived event, plus all events with a null ``photo_id``."""
    null_id_events = events.filter(F.col("photo_id").isNull())
    return (
        get_first_event_per_photo(events)
        .select(*EVENT_FIELDS)
        .union(null_id_events.select(*EVENT_FIELDS))
    )
