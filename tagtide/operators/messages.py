"""Encode, decode and validate photo events as JSON messages, in both batch and streaming queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide import schemas
from tagtide.functions.evaluation import evaluate_once
from tagtide.functions.strict_json import parse_object
from tagtide.functions.times import parse_time


def encode_events(events: DataFrame) -> DataFrame:
    """Add ``message``: the six event fields serialized as single-line JSON, including nulls."""
    message = F.to_json(F.struct(*schemas.EVENT_FIELDS), {"ignoreNullFields": "false"})
    return events.withColumn("message", message)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse the binary ``value`` into the six event fields and add a ``well_formed`` flag.

    A value that is not a single UTF-8 JSON object yields six nulls instead of raising an error.
    """
    text = F.try_validate_utf8(F.col("value").cast("string"))
    parsed = messages.withColumn(
        "event", evaluate_once(parse_object(text, schemas.EVENT))
    )
    return parsed.select(
        *messages.columns, "event.*", F.col("event").isNotNull().alias("well_formed")
    )


def validate_messages(decoded: DataFrame) -> DataFrame:
    """Add each message's first validation error as ``reason``, and whether it is ``countable``."""
    fatal_reason = (
        F.when(~F.col("well_formed"), "malformed")
        .when(parse_time(F.col("date_taken")).isNull(), "bad_date")
        .when(F.col("tags").isNull(), "no_tags")
    )
    incomplete_reason = F.when(F.col("photo_id").isNull(), "no_photo_id").when(
        F.col("lat").isNull() | F.col("lon").isNull(), "no_location"
    )
    return decoded.withColumns(
        {
            "reason": F.coalesce(fatal_reason, incomplete_reason),
            "countable": fatal_reason.isNull(),
        }
    )
