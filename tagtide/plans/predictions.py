"""Supervised models trained on a time-based split of the data, and unsupervised models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.models.location_clusters import cluster_by_tags
from tagtide.models.tag_classifier import TagClassifier
from tagtide.models.themes import daily_theme_mix
from tagtide.models.volume_forecast import forecast_hourly_events
from tagtide.sources.datasets import read_table

TRAIN_UNTIL = datetime(2024, 3, 25, tzinfo=UTC)
HISTORY_FROM = datetime(2024, 3, 2, tzinfo=UTC)
FORECAST_FROM = datetime(2024, 3, 23, tzinfo=UTC)

INDOORS, OUTDOORS = 1, 2


def predict_photo_mood(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Predict the probability of a happy label for photos uploaded at or after ``train_until``."""
    catalog = read_table(spark, data_dir, "photo_catalog")
    labels = read_table(spark, data_dir, "mood_labels").withColumnRenamed(
        "happy", "label"
    )
    is_training_row = F.col("uploaded_at") < train_until
    classifier = TagClassifier.fit(
        catalog.filter(is_training_row).join(labels, "photo_id")
    )
    return classifier.score(
        catalog.filter(~is_training_row).select("photo_id", "tags"), "p_happy"
    )


def predict_geo_context(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Predict the probability that each unlabelled or held-out newer photo was taken outdoors."""
    catalog = read_table(spark, data_dir, "photo_catalog")
    context = F.col("geo_context")
    has_label = context.isin(INDOORS, OUTDOORS).eqNullSafe(True)
    is_training_row = has_label & (F.col("uploaded_at") < train_until)
    classifier = TagClassifier.fit(
        catalog.filter(is_training_row).withColumn("label", context == OUTDOORS)
    )
    photos_to_score = catalog.filter(~is_training_row).select(
        "photo_id", context, "tags"
    )
    return classifier.score(photos_to_score, "p_outdoors")


def forecast_photo_volume(
    spark: SparkSession,
    data_dir: str,
    history_from: datetime = HISTORY_FROM,
    forecast_from: datetime = FORECAST_FROM,
) -> DataFrame:
    """Forecast hourly event counts per location for the week starting at ``forecast_from``."""
    events = read_table(spark, data_dir, "photo_events")
    return forecast_hourly_events(events, history_from, forecast_from)


def cluster_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into at most eight clusters by tag usage."""
    return cluster_by_tags(read_table(spark, data_dir, "photo_events"))


def tag_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's daily distribution of eight topics learned from tag co-occurrence."""
    return daily_theme_mix(read_table(spark, data_dir, "photo_events"))
