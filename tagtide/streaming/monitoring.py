"""Monitoring for topic health and streaming query progress."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener, listener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tagtide.functions.times import (
    MINUTE,
    floor_to_multiple,
    parse_time,
    seconds_after,
    format_time,
)
from tagtide.storage.upserts import KeyedTable
from tagtide.streaming.sinks import StreamRun, upsert_into

log = logging.getLogger(__name__)

TARGET_LATENCY_SECONDS = 5

_MESSAGE_CATEGORIES = ("malformed", "undated", "delayed", "timely")
_HEALTH_SCHEMA = (
    "minute_start string, messages bigint, malformed bigint, undated bigint, delayed bigint, "
    "timely bigint"
)
_ARRIVALS_OBSERVATION = "arrivals"
_FIRST_ARRIVAL_FIELDS = ("micros", "message_id")


def start_topic_health(
    decoded: DataFrame,
    path: str,
    run: StreamRun,
    goal_seconds: int = TARGET_LATENCY_SECONDS,
) -> StreamingQuery:
    """Upsert counts of malformed, undated, delayed and timely messages per arrival minute.

    Late data is never dropped. The state holds one row per minute.
    """
    delay = seconds_after(F.col("arrived_at"), parse_time(F.col("date_taken")))
    category = (
        F.when(~F.col("well_formed"), "malformed")
        .when(F.col("delay").isNull(), "undated")
        .when(F.col("delay") > goal_seconds, "delayed")
        .otherwise("timely")
    )
    category_counts = [
        F.count_if(category == name).alias(name) for name in _MESSAGE_CATEGORIES
    ]
    totals = (
        decoded.withColumn("delay", delay)
        .groupBy(
            floor_to_multiple(F.unix_seconds("arrived_at"), MINUTE).alias(
                "minute_start"
            )
        )
        .agg(F.count("*").alias("messages"), *category_counts)
        .withColumn("minute_start", format_time(F.col("minute_start")))
    )
    return upsert_into(totals, _get_health_table(decoded.sparkSession, path), run)


def read_topic_health(spark: SparkSession, path: str) -> DataFrame:
    """Read the per-minute totals written by ``start_topic_health``."""
    return _get_health_table(spark, path).read()


class ProgressLogger(StreamingQueryListener):
    """Logs every micro-batch in the session, warning if it was slow or dropped late rows.

    For queries that use ``observe_arrivals``, latency is measured from the batch's first arrival.
    """

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        log.info("Stream %s has started.", event.id)

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        progress = event.progress
        started_at = datetime.fromisoformat(progress.timestamp).timestamp()
        arrival_micros, _ = get_first_arrival(progress)
        latency = progress.batchDuration / 1000 + (
            started_at - arrival_micros / 1e6 if arrival_micros else 0
        )
        has_late_rows = any(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        log.log(
            (
                logging.WARNING
                if has_late_rows or latency >= TARGET_LATENCY_SECONDS
                else logging.INFO
            ),
            "Stream %s, batch %d: %d rows in %.1f s; %s came too late.",
            progress.id,
            progress.batchId,
            progress.numInputRows,
            latency,
            "some" if has_late_rows else "none",
        )

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        log.info(
            "Stream %s has %s.", event.id, "failed" if event.exception else "stopped"
        )


def observe_arrivals(messages: DataFrame) -> DataFrame:
    """Record each batch's earliest message as observed metrics, for logging and reporting."""
    earliest = F.min(
        F.struct(F.unix_micros("arrived_at").alias("micros"), "message_id")
    )
    return messages.observe(
        _ARRIVALS_OBSERVATION,
        *(earliest[name].alias(name) for name in _FIRST_ARRIVAL_FIELDS)
    )


def get_first_arrival(
    progress: StreamingQueryProgress,
) -> tuple[int | None, int | None]:
    """Return the arrival time (epoch microseconds) and id of an observed batch's first message."""
    metrics = progress.observedMetrics.get(_ARRIVALS_OBSERVATION)
    return tuple(metrics[name] if metrics else None for name in _FIRST_ARRIVAL_FIELDS)


def _get_health_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, _HEALTH_SCHEMA, ["minute_start"])
