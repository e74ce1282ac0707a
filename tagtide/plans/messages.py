"""Queries for topic messages: encoding, decoding, validation and late data."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.jobs import publishing, triage
from tagtide.operators import lateness
from tagtide.operators.events import (
    get_first_event_per_photo,
    explode_tags_with_position,
)
from tagtide.operators.messages import decode_messages, encode_events
from tagtide.schemas import EVENT_FIELDS, LOCATION_KEYS
from tagtide.sources.datasets import read_table
from tagtide.sources.topics import FolderTopic
from tagtide.storage.scratch import new_scratch_path


def dedup_photo_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive to the first event per photo, with each photo's event count."""
    return get_first_event_per_photo(read_table(spark, data_dir, "photo_events"))


def encode_photo_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive to a folder topic and return each event's encoded message."""
    events = read_table(spark, data_dir, "photo_events")
    publishing.publish_events(events, FolderTopic(new_scratch_path(spark, "topic")))
    return encode_events(events).select("photo_id", "arrived_at", "message")


def topic_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive to a folder topic and report where each message was delivered."""
    events = read_table(spark, data_dir, "photo_events")
    return publishing.publish_with_report(
        events, FolderTopic(new_scratch_path(spark, "topic"))
    )


def parse_photo_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into the six event fields, which are all null if it is malformed."""
    return _read_decoded_messages(spark, data_dir).select("message_id", *EVENT_FIELDS)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split messages into accepted and quarantined sets and return the quarantine reasons."""
    messages = read_table(spark, data_dir, "photo_messages")
    quarantined = triage.quarantine(messages, new_scratch_path(spark, "quarantine"))
    return quarantined.select("message_id", "reason", "countable")


def explode_photo_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode messages to one row per tag occurrence, with the time the photo was taken."""
    return explode_tags_with_position(_read_decoded_messages(spark, data_dir)).select(
        "message_id", "tag_no", "photo_id", *LOCATION_KEYS, "event_time", "tag"
    )


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages more than five seconds behind the maximum event time seen so far."""
    return lateness.late_events(_read_decoded_messages(spark, data_dir))


def lateness_allowance_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that each watermark delay, from five seconds to one day, would drop."""
    return lateness.compute_watermark_loss(_read_decoded_messages(spark, data_dir))


def _read_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_messages(read_table(spark, data_dir, "photo_messages"))
