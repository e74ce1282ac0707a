"""Message topics backed by Kafka or by a directory of JSON lines files."""

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.storage import files

_LABEL_HEADER = "label"


class Topic(Protocol):
    """Messages are read as ``message_id``, ``arrived_at``, ``value``, ``partition``, ``label``."""

    def publish(self, messages: DataFrame, label: str) -> None:
        """Publish the ``message`` column as UTF-8, without a key. ``label`` names the batch."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch DataFrame."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a streaming DataFrame."""


@dataclass(frozen=True)
class FolderTopic:
    """A file-based topic with one subdirectory per published batch and one message per line.

    Each label is published at most once. Lines are prefixed with a sequence number and a tab to
    preserve message order within a file. ``stream_options`` are passed to Spark's file source;
    ``maxBytesPerTrigger`` limits the micro-batch size.
    """

    path: str
    stream_options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame, label: str) -> None:
        spark = messages.sparkSession
        if not files.exists(spark, posixpath.join(self.path, label)):
            lines = messages.select(
                F.concat_ws("\t", F.monotonically_increasing_id(), "message")
            )
            files.AtomicDirectoryWriter(spark, self.path).commit(
                label, lines.write.text
            )

    def read(self, spark: SparkSession) -> DataFrame:
        files.make_dirs(spark, self.path)
        return _parse_message_lines(
            spark.read.text(self.path, recursiveFileLookup=True)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        files.make_dirs(spark, self.path)
        reader = spark.readStream.options(**self.stream_options)
        return _parse_message_lines(reader.text(self.path, recursiveFileLookup=True))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector.

    ``client_options`` are Kafka client properties, such as ``security.protocol``.
    ``stream_options`` are passed to Spark's Kafka source: ``maxOffsetsPerTrigger`` limits the
    micro-batch size, and ``minPartitions`` splits Kafka partitions across more tasks. A new stream
    starts at the earliest offset unless ``startingOffsets`` is overridden.
    """

    bootstrap_servers: str
    name: str
    client_options: Mapping[str, str] = field(default_factory=dict)
    stream_options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame, label: str) -> None:
        writer = to_kafka_records(messages, label).write.format("kafka")
        writer.options(**self.write_options()).save()

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("kafka").options(**self.read_options())
        return from_kafka_records(reader.load())

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.read_options())
        return from_kafka_records(reader.options(**self.stream_options).load())

    def write_options(self) -> dict[str, str]:
        return {**self._connection(), "topic": self.name}

    def read_options(self) -> dict[str, str]:
        return {
            **self._connection(),
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }

    def _connection(self) -> dict[str, str]:
        properties = {
            "bootstrap.servers": self.bootstrap_servers,
            **self.client_options,
        }
        return {f"kafka.{key}": value for key, value in properties.items()}


def to_kafka_records(messages: DataFrame, label: str) -> DataFrame:
    """Convert messages to the Kafka sink schema, with the label as a header."""
    header = F.struct(
        F.lit(_LABEL_HEADER).alias("key"), F.lit(label.encode()).alias("value")
    )
    return messages.select(
        F.col("message").cast("binary").alias("value"), F.array(header).alias("headers")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages. The ID encodes the offset and partition."""
    label_headers = F.filter("headers", lambda header: header["key"] == _LABEL_HEADER)
    return records.select(
        (F.shiftleft("offset", 16) + F.col("partition")).alias("message_id"),
        F.col("timestamp").alias("arrived_at"),
        "value",
        "partition",
        F.get(label_headers, 0)["value"].cast("string").alias("label"),
    )


def _parse_message_lines(lines: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")
    part_number = F.split_part(F.col("_metadata.file_name"), F.lit("-"), F.lit(2))
    prefix = F.regexp_extract("value", r"^\d{1,18}\t", 0)
    # Files from external producers have no sequence numbers, so their line order is not preserved.
    seq_num = F.coalesce(prefix.try_cast("long"), F.shiftright(F.xxhash64("value"), 2))
    return lines.select(
        (F.shiftright(F.xxhash64(path), 2) + seq_num).alias("message_id"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.substr(F.col("value").cast("binary"), F.length(prefix) + 1).alias("value"),
        part_number.try_cast("int").alias("partition"),
        F.substring_index(F.substring_index(path, "/", -2), "/", 1).alias("label"),
    )
