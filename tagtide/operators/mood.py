"""Photo sentiment (mood), based on a lexicon that assigns a ``score`` to some tags."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.tags import split_tags
from tagtide.functions.times import to_utc_date
from tagtide.operators import graphs, tag_network
from tagtide.operators.events import filter_valid_time, lowercase_tags
from tagtide.schemas import LOCATION_KEYS
from tagtide.storage.scratch import Workspace


def with_mood_scores(events: DataFrame, moods: DataFrame) -> DataFrame:
    """Return one row per event and distinct lowercase tag, with its lexicon ``score`` if any.

    Every event has exactly one row flagged ``opens_event``, even if it has no tags.
    """
    distinct_tags = F.array_distinct(split_tags(F.lower("tags")))
    return (
        events.select("*", F.posexplode_outer(distinct_tags).alias("position", "tag"))
        .withColumn("opens_event", F.zeroifnull("position") == 0)
        .join(moods, "tag", "left")
    )


def mood_aggregates() -> list[Column]:
    """Return aggregate expressions for the ``scored_tags`` count and the mean score, ``mood``."""
    return [F.count("score").alias("scored_tags"), F.avg("score").alias("mood")]


def daily_moods(events: DataFrame, moods: DataFrame) -> DataFrame:
    """Return each location's daily mood and its ``shift`` from the previous calendar day."""
    daily_stats = (
        with_mood_scores(
            filter_valid_time(events).withColumn(
                "taken_day", to_utc_date(F.col("taken"))
            ),
            moods,
        )
        .groupBy("taken_day", *LOCATION_KEYS)
        .agg(F.count_if("opens_event").alias("event_count"), *mood_aggregates())
    )
    window_spec = Window.partitionBy(*LOCATION_KEYS).orderBy(F.unix_date("taken_day"))
    mood = F.col("mood")
    previous = F.col("previous_mood")
    with_previous = daily_stats.withColumn(
        "previous_mood", F.max(mood).over(window_spec.rangeBetween(-1, -1))
    )
    return with_previous.withColumn(
        "shift",
        F.when(mood > previous, "up")
        .when(mood < previous, "down")
        .when(mood == previous, "same"),
    )


def propagate_moods(events: DataFrame, moods: DataFrame) -> DataFrame:
    """Propagate ``mood`` from lexicon tags over any number of ``hops`` in the co-occurrence graph."""
    seeds = moods.withColumnsRenamed({"tag": "node", "score": "value"})
    with Workspace() as workspace:
        propagated = graphs.propagate_values(
            tag_network.build_cooccurrence_edges(lowercase_tags(events), workspace),
            seeds,
        )
    return propagated.select(
        F.col("node").alias("tag"), "hops", F.col("value").alias("mood")
    )
