"""Trends, mood scores and approximate aggregates over the event archive."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import mood, sketches, trends
from tagtide.sources.datasets import read_table


def daily_tag_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily tag, photo and owner counts per location, with subtotals and a grand total."""
    return trends.daily_rollup(_read_events(spark, data_dir))


def zoned_daily_top_tags(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Return each location's top five tags per calendar day in the given time zone."""
    return trends.daily_top_tags(_read_events(spark, data_dir), zone)


def top_tags_by_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's hourly top five tags by distinct owner count."""
    return trends.hourly_tags_by_owners(_read_events(spark, data_dir))


def trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's daily top five tags by growth relative to the previous week."""
    return trends.rising_tags(_read_events(spark, data_dir))


def distinctive_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's five most distinctive tags, ranked by lift."""
    return trends.top_tags_by_lift(_read_events(spark, data_dir))


def tag_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's origin and the number of locations it reached in 24 hours and overall."""
    return trends.tag_origins(_read_events(spark, data_dir))


def activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each location's hourly photo count relative to the previous 24 hours."""
    return trends.hourly_spikes(_read_events(spark, data_dir))


def daily_mood_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's daily lexicon-based mood score alongside the previous day's."""
    return mood.daily_moods(
        _read_events(spark, data_dir), read_table(spark, data_dir, "tag_moods")
    )


def approx_heavy_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: tags with about 1% or more of a location's tag occurrences."""
    return sketches.heavy_hitter_tags(_read_events(spark, data_dir))


def approx_weekly_tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct owners per tag and day over a rolling seven-day window."""
    return sketches.tag_reach(_read_events(spark, data_dir))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's p50, p95 and p99 delay from photo capture to message arrival."""
    return sketches.delay_percentiles(_read_events(spark, data_dir))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "photo_events")
