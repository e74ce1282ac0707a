"""Tests for folder topics, Kafka record and option mapping, and delivery reports."""

from pathlib import Path

from pyspark.sql import functions as F

from tagtide import schemas
from tagtide.jobs.publishing import publish_with_report
from tagtide.plans.messages import topic_delivery_report
from tagtide.sources.datasets import read_table
from tagtide.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from tagtide.streaming.first_sightings import read_first_events, start_first_events
from tagtide.streaming.sinks import for_each_batch
from tests.rows import (
    make_event,
    make_df,
    datetime_at,
    get_plan_text,
    collect_sorted,
    values,
)


def make_messages_df(spark, *messages):
    return make_df(spark, [(text,) for text in messages], "message string")


def test_publish_is_idempotent_per_label(spark, topic):
    for label in ("first", "first", "second"):
        topic.publish(make_messages_df(spark, "é"), label)
    payload = "é".encode()
    assert collect_sorted(topic.read(spark), "label", "value") == [
        ("first", payload),
        ("second", payload),
    ]


def test_deduplication_keeps_first_event_within_a_file(spark, feed, output, run):
    feed.send(
        *(
            make_event(tags, photo_id=str(n))
            for tags in ("first", "again")
            for n in range(100)
        )
    )
    start_first_events(feed.events, output, run).awaitTermination()
    assert values(read_first_events(spark, output), "tags") == ["first"] * 100


def test_lines_without_sequence_number_are_read_unchanged(spark, topic):
    Path(topic.path, "dropped").mkdir(parents=True)
    Path(topic.path, "dropped", "lines.txt").write_text('{"a":\t1}\n12\n')
    assert values(topic.read(spark), "value") == [b"12", b'{"a":\t1}']
    assert len(set(values(topic.read(spark), "message_id"))) == 2


def test_read_ignores_uncommitted_staging_files(spark, topic):
    staging_dir = Path(topic.path, "_staging-1")
    staging_dir.mkdir(parents=True)
    (staging_dir / "part-00000.txt").write_text("{}\n")
    assert topic.read(spark).isEmpty()


def test_stream_options_limit_batch_size(spark, output, run):
    topic = FolderTopic(output, {"maxFilesPerTrigger": "1"})
    batch_sizes = []
    for label in ("first", "second"):
        topic.publish(make_messages_df(spark, "{}"), label)
    query = for_each_batch(
        topic.stream(spark),
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        run,
    )
    query.awaitTermination()
    assert batch_sizes == [1, 1]


def test_kafka_options_include_topic_and_client_properties():
    # Placeholder host; no connection is made.
    servers = "broker.invalid:9092"
    kafka = KafkaTopic(servers, "photos", {"security.protocol": "SSL"})
    connection_options = {
        "kafka.bootstrap.servers": servers,
        "kafka.security.protocol": "SSL",
    }
    assert kafka.write_options() == connection_options | {"topic": "photos"}
    assert kafka.read_options() == connection_options | {
        "subscribe": "photos",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }


def test_kafka_records_preserve_message_and_label(spark):
    producer_df = to_kafka_records(make_messages_df(spark, "{}"), "run-1")
    assert producer_df.columns == ["value", "headers"]
    consumer_df = producer_df.withColumns(
        {
            "offset": F.lit(2**40),
            "partition": F.lit(3),
            "timestamp": F.lit(datetime_at()),
        }
    )
    assert collect_sorted(from_kafka_records(consumer_df)) == [
        (2**56 + 3, datetime_at(), b"{}", 3, "run-1")
    ]


def test_every_archived_event_is_reported_as_delivered(spark, data_dir):
    report_rows = collect_sorted(topic_delivery_report(spark, data_dir))
    archive_df = read_table(spark, data_dir, "photo_events")
    assert [photo_id for photo_id, *_ in report_rows] == values(archive_df, "photo_id")
    assert all(
        status == "delivered" and partition >= 0
        for _, status, partition, _ in report_rows
    )


def test_successful_publish_is_reported_without_a_shuffle(spark, topic):
    report_df = publish_with_report(
        make_df(spark, [make_event()], schemas.EVENT), topic
    )
    assert "Exchange" not in get_plan_text(report_df)


class FailingTopic(FolderTopic):
    """Topic that simulates a broker failure after publishing one message."""

    def publish(self, messages, label):
        super().publish(messages.orderBy("photo_id").limit(1), label)
        messages.select(F.raise_error("the connection was lost")).collect()


def test_partial_publish_reports_undelivered_messages_as_failed(spark, output):
    events_df = make_df(
        spark, [make_event(), make_event(), make_event(photo_id="2")], schemas.EVENT
    )
    report_df = publish_with_report(events_df, FailingTopic(output))
    expected = [("1", "delivered"), ("1", "failed"), ("2", "failed")]
    assert collect_sorted(report_df, "photo_id", "status") == expected
