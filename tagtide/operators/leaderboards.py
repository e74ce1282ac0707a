"""Rankings drawn from stored window counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.times import DAY, floor_to_multiple, format_time
from tagtide.operators.count_store import (
    deduplicate_counts_by_start,
    deduplicate_counts,
    with_start_seconds,
)
from tagtide.operators.joins import join_null_safe
from tagtide.operators.ranking import top_tags
from tagtide.schemas import LOCATION_KEYS, WINDOW_KEY
from tagtide.settings import TOP_K, Windows
from tagtide.storage.scratch import materialize_with_metric


def latest_leaderboards(stored: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each location's top tags in its newest window, and how far that lags the newest of all."""
    # Saved, the newest windows have a known size, which can spare the count table a shuffle.
    newest, newest_of_all = materialize_with_metric(
        with_start_seconds(stored)
        .groupBy(*LOCATION_KEYS)
        .agg(F.max("start").alias("start")),
        F.max("start"),
    )
    wanted = newest.select(
        format_time(F.col("start")).alias("window_start"), *LOCATION_KEYS
    )
    counts = deduplicate_counts(join_null_safe(stored, wanted, WINDOW_KEY, "left_semi"))
    age = F.lit(newest_of_all) - F.col("start")
    return (
        with_start_seconds(top_tags(counts, LOCATION_KEYS, k))
        .withColumn("age_seconds", age)
        .drop("start")
    )


def global_leaderboards(stored: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each window's top tags over all locations, with the number of ``locations`` using them."""
    totals = (
        deduplicate_counts(stored)
        .groupBy("window_start", "tag")
        .agg(F.sum("tag_count").alias("tag_count"), F.count("*").alias("locations"))
    )
    return top_tags(totals, ["window_start"], k)


def leaderboard_changes(
    stored: DataFrame, k: int = TOP_K, slide: int = Windows.slide
) -> DataFrame:
    """The tags that entered, left or moved in a stored window's top ``k`` since one slide ago."""
    board = ["start", *LOCATION_KEYS]
    is_old, place = F.col("is_old"), F.col("place")
    # Each ranked row also stands for the old state of the next board, which spares a self-join.
    places = (
        top_tags(deduplicate_counts_by_start(stored), board, k)
        .withColumn("is_old", F.explode(F.lit([False, True])))
        .withColumn("start", F.col("start") + F.when(is_old, slide).otherwise(0))
        .repartition(*board)
        .groupBy(*board, "tag")
        .agg(
            F.max(F.when(is_old, place)).alias("old_place"),
            F.max(F.when(~is_old, place)).alias("new_place"),
        )
        .withColumn(
            "is_stored", F.count("new_place").over(Window.partitionBy(*board)) > 0
        )
    )
    old, new = F.col("old_place"), F.col("new_place")
    movement = (
        F.when(old.isNull(), "entered").when(new.isNull(), "left").otherwise("moved")
    )
    return places.filter(F.col("is_stored") & ~old.eqNullSafe(new)).select(
        format_time(F.col("start")).alias("window_start"),
        *LOCATION_KEYS,
        "tag",
        old,
        new,
        movement.alias("movement"),
    )


def top_tag_streaks(stored: DataFrame, slide: int = Windows.slide) -> DataFrame:
    """The unbroken runs of windows in which one tag led a location.

    Runs are found day by day. Only those that touch midnight are then chained per location, so no
    task sorts a location's whole history.
    """
    leaders = top_tags(
        deduplicate_counts_by_start(stored), ["start", *LOCATION_KEYS], 1
    ).select(
        *LOCATION_KEYS,
        "tag",
        floor_to_multiple(F.col("start"), DAY).alias("day"),
        F.col("start").alias("first"),
        F.col("start").alias("last"),
        F.lit(1).alias("window_count"),
        F.col("tag_count").alias("peak_count"),
    )
    daily = _merge_adjacent_streaks(
        leaders, [*LOCATION_KEYS, "day"], slide, F.col("first")
    )
    day = F.col("day")
    inner = (F.col("first") - slide >= day) & (F.col("last") + slide < day + DAY)
    lanes = daily.withColumn("lane", F.when(inner, F.col("first")))
    return _merge_adjacent_streaks(lanes, [*LOCATION_KEYS, "lane"], slide, day).select(
        *LOCATION_KEYS,
        format_time(F.col("first")).alias("first_start"),
        format_time(F.col("last")).alias("last_start"),
        "tag",
        "window_count",
        "peak_count",
    )


def _merge_adjacent_streaks(
    runs: DataFrame, keys: Sequence[str], slide: int, origin: Column
) -> DataFrame:
    """Join neighbouring runs of one tag that are a slide apart and differ in ``origin``."""
    in_time = Window.partitionBy(*keys).orderBy("first")
    continues = (
        (F.lag("tag").over(in_time) == F.col("tag"))
        & (F.lag("last").over(in_time) + slide == F.col("first"))
        & (F.lag(origin).over(in_time) != origin)
    )
    return (
        runs.withColumn("begins", ~continues.eqNullSafe(True))
        .withColumn("run", F.count_if("begins").over(in_time))
        .groupBy(*keys, "run", "tag")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("window_count").alias("window_count"),
            F.max("peak_count").alias("peak_count"),
        )
    )
