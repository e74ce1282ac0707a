"""Republish archived events so that the streaming job can replay them."""

import logging
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.operators.messages import encode_events
from tagtide.sources.topics import Topic

log = logging.getLogger(__name__)


def publish_events(events: DataFrame, topic: Topic) -> None:
    """Publish one message per event."""
    topic.publish(encode_events(events), _generate_replay_label())


def publish_with_report(events: DataFrame, topic: Topic) -> DataFrame:
    """Publish each event and report it as ``delivered``, with its partition, or ``failed``.

    The topic is read back, so the report shows what consumers will receive even if publishing
    failed partway. A message duplicated in the topic is also duplicated in the report.
    """
    messages = encode_events(events)
    label = _generate_replay_label()
    try:
        topic.publish(messages, label)
        publish_failed = False
    except (Py4JJavaError, PySparkException):
        log.exception(
            "Publishing %s broke off; the report lists what is missing.", label
        )
        publish_failed = True
    published = topic.read(events.sparkSession).filter(F.col("label") == label)
    delivered = published.select(
        *_message_summary_columns(F.col("value").cast("string")), "partition"
    )
    report = delivered.withColumn("status", F.lit("delivered"))
    if publish_failed:
        expected = messages.select(*_message_summary_columns(F.col("message")))
        failed = expected.exceptAll(delivered.drop("partition")).withColumn(
            "status", F.lit("failed")
        )
        report = report.unionByName(failed, allowMissingColumns=True)
    return report.select("photo_id", "status", "partition", "message_bytes")


def _message_summary_columns(message: Column) -> list[Column]:
    """Return a message's report columns, plus a hash to compare in place of the full payload."""
    return [
        F.get_json_object(message, "$.photo_id").alias("photo_id"),
        F.octet_length(message).alias("message_bytes"),
        F.xxhash64(message).alias("digest"),
    ]


def _generate_replay_label() -> str:
    return f"replay-{uuid.uuid4().hex}"
