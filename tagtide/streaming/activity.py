"""Streaming queries for per-location activity: mood scores, tag bursts and episodes (sessions)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.times import MINUTE, period_index, format_time
from tagtide.operators import mood
from tagtide.operators.events import explode_distinct_tags, filter_valid_time
from tagtide.schemas import LOCATION_KEYS, WINDOW_KEY
from tagtide.settings import Windows
from tagtide.storage import files
from tagtide.storage.upserts import KeyedTable
from tagtide.streaming import sinks
from tagtide.streaming.event_time import (
    shifted_time_window,
    to_unshifted_seconds,
    with_shifted_event_time,
)
from tagtide.streaming.sinks import StreamRun

ALERTS_SCHEMA = "minute_start string, lat string, lon string, tag string, uses bigint, previous_uses bigint"

_MOODS_SCHEMA = (
    "window_start string, lat string, lon string, scored_tags bigint, mood double"
)
_EPISODES_SCHEMA = "lat string, lon string, tag string, first_taken string, last_taken string, uses bigint"


def start_moods(
    events: DataFrame,
    moods: DataFrame,
    path: str,
    run: StreamRun,
    windows: Windows = Windows(),
) -> StreamingQuery:
    """Upsert the mean tag score per window and location into a table, including open windows."""
    scored = mood.with_mood_scores(
        with_shifted_event_time(filter_valid_time(events), windows.lateness), moods
    )
    window_moods = (
        scored.filter(F.col("score").isNotNull())
        .groupBy(shifted_time_window(windows), *LOCATION_KEYS)
        .agg(*mood.mood_aggregates())
        .withColumn("window_start", format_time(to_unshifted_seconds("window.start")))
    )
    return sinks.upsert_into(
        window_moods.drop("window"), _get_mood_table(events.sparkSession, path), run
    )


def read_moods(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest mood per window and location written by ``start_moods``."""
    return _get_mood_table(spark, path).read()


def start_burst_alerts(
    events: DataFrame,
    path: str,
    run: StreamRun,
    min_uses: int = 5,
    factor: int = 3,
    lateness: int = Windows.lateness,
) -> StreamingQuery:
    """Append an alert for each finalized minute in which a tag has a burst at a location.

    A burst is a count of at least ``min_uses`` and at least ``factor`` times the previous minute's.
    A two-minute window with a one-minute slide covers both minutes and closes with the later one,
    so a single aggregation replaces a self-join. Even and odd minutes are counted separately.
    """

    def is_even_minute(seconds: Column) -> Column:
        return period_index(seconds, MINUTE) % 2 == 0

    window_counts = (
        with_shifted_event_time(
            explode_distinct_tags(filter_valid_time(events)), lateness
        )
        .groupBy(
            shifted_time_window(Windows(length=2 * MINUTE, slide=MINUTE)),
            *LOCATION_KEYS,
            "tag",
        )
        .agg(
            F.count_if(is_even_minute(F.col("taken"))).alias("even"),
            F.count("*").alias("both"),
        )
    )
    minute_start = to_unshifted_seconds("window.end") - MINUTE
    uses = F.when(is_even_minute(minute_start), F.col("even")).otherwise(
        F.col("both") - F.col("even")
    )
    previous_uses = F.col("both") - uses
    alerts = window_counts.filter(
        (uses >= min_uses) & (uses >= factor * previous_uses)
    ).select(
        format_time(minute_start).alias("minute_start"),
        *LOCATION_KEYS,
        "tag",
        uses.alias("uses"),
        previous_uses.alias("previous_uses"),
    )
    return sinks.append_to_parquet(alerts, path, run)


def start_episodes(
    events: DataFrame,
    path: str,
    run: StreamRun,
    gap: int = MINUTE,
    lateness: int = Windows.lateness,
) -> StreamingQuery:
    """Append sessions per location and tag once they are inactive for more than ``gap`` seconds."""
    # The extra half second keeps a session open for an event exactly ``gap`` seconds later.
    session_window = F.session_window("clock", f"{gap}.5 seconds")
    sessions = (
        with_shifted_event_time(
            explode_distinct_tags(filter_valid_time(events)), lateness
        )
        .groupBy(*LOCATION_KEYS, "tag", session_window)
        .count()
    )
    return sinks.append_to_parquet(_sessions_to_episodes(sessions, gap), path, run)


def read_episodes(
    spark: SparkSession, path: str, run: StreamRun, gap: int = MINUTE
) -> DataFrame:
    """Read a stopped query's closed episodes from its table and open ones from its state store."""
    closed_episodes = spark.read.schema(_EPISODES_SCHEMA).parquet(path)
    if not files.list_names(spark, run.checkpoint, "commits/[0-9]*"):
        return closed_episodes
    open_sessions = (
        spark.read.format("statestore").load(run.checkpoint).select("value.*")
    )
    return closed_episodes.unionByName(_sessions_to_episodes(open_sessions, gap))


def _get_mood_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, _MOODS_SCHEMA, WINDOW_KEY)


def _sessions_to_episodes(sessions: DataFrame, gap: int) -> DataFrame:
    return sessions.select(
        *LOCATION_KEYS,
        "tag",
        format_time(to_unshifted_seconds("session_window.start")).alias("first_taken"),
        format_time(to_unshifted_seconds("session_window.end") - gap).alias(
            "last_taken"
        ),
        F.col("count").alias("uses"),
    )
