"""A persistent log of micro-batch progress, with reports on latency and dropped late data."""

import logging
import posixpath
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener, listener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tagtide.operators.events import filter_countable
from tagtide.operators.ordering import with_preceding_max, with_row_number
from tagtide.operators.window_counts import first_window, last_window
from tagtide.settings import Windows
from tagtide.storage import files
from tagtide.storage.scratch import Workspace
from tagtide.storage.upserts import KeyedTable
from tagtide.streaming.event_time import to_unshifted_seconds
from tagtide.streaming.monitoring import TARGET_LATENCY_SECONDS, get_first_arrival
from tagtide.streaming.sinks import StreamRun

log = logging.getLogger(__name__)

_BATCH_COLUMNS = {
    "batch_id": "bigint",
    "messages": "bigint",
    "started": "double",
    "processing_seconds": "double",
    "watermark": "timestamp",
    "arrived_micros": "bigint",
    "message_id": "bigint",
    "in_panes": "boolean",
}
_LATE_INPUT_SCHEMA = (
    "batch_id bigint, messages bigint, partly_dropped bigint, fully_dropped bigint"
)


class BatchLog:
    """Per-batch metrics for a query instrumented with ``observe_arrivals``.

    The tables are stored in the query's checkpoint directory and persist across restarts.
    """

    def __init__(self, spark: SparkSession, run: StreamRun):
        self._spark = spark
        self._checkpoint = run.checkpoint
        batch_schema = ", ".join(map(" ".join, _BATCH_COLUMNS.items()))
        self._batches, self._late_input = (
            KeyedTable(
                spark, posixpath.join(run.checkpoint, name), schema, ["batch_id"]
            )
            for name, schema in (
                ("batch-log", batch_schema),
                ("late-input", _LATE_INPUT_SCHEMA),
            )
        )

    @contextmanager
    def recording(self) -> Iterator[None]:
        """Record batch progress for query runs that start and end within a ``with`` block."""
        recorder = _BatchProgressRecorder(self._spark, self._checkpoint, self._batches)
        self._spark.streams.addListener(recorder)
        try:
            yield
            recorder.catch_up()
        finally:
            self._spark.streams.removeListener(recorder)

    def late_input(self, events: DataFrame, windows: Windows = Windows()) -> DataFrame:
        """Count, per batch, the late messages dropped from some and from all of their windows.

        ``events`` is a batch read of the stream's input. Each event is assigned to a micro-batch by
        arrival order and compared with the watermark Spark applied to it. Where batches overlap in
        that order, the later one is used. Counts for new batches are persisted and logged.
        """
        batches = self._batches.read()
        # Spark drops late rows using the previous batch's watermark, whose windows were emitted.
        previous_watermarks = batches.select(F.col("batch_id") + 1, "watermark").toDF(
            "batch_id", "before"
        )
        # Panes are emitted by the batch that closes them, so the current watermark applies.
        effective_watermark = F.when(F.col("in_panes"), F.col("watermark")).otherwise(
            F.col("before")
        )
        new_batches = (
            batches.filter(F.col("messages") > 0)
            .join(self._late_input.history(), "batch_id", "left_anti")
            .join(previous_watermarks, "batch_id", "left")
            .withColumn("watermark", effective_watermark)
        )
        (min_arrival_micros,) = new_batches.agg(F.min("arrived_micros")).first()
        if min_arrival_micros is not None:
            recent_events = events.filter(
                F.col("arrived_at") >= F.timestamp_micros(F.lit(min_arrival_micros))
            )
            upsert_id = self._late_input.upsert(
                _count_dropped_per_batch(recent_events, new_batches, windows)
            )
            totals = (
                self._late_input.history().filter(F.col("batch") == upsert_id).groupBy()
            )
            message_count, partly_dropped, fully_dropped = totals.sum(
                "messages", "partly_dropped", "fully_dropped"
            ).first()
            template = "Of %d messages, %d came too late for all their windows and %d for some."
            log.log(
                logging.WARNING if partly_dropped or fully_dropped else logging.INFO,
                template,
                message_count,
                fully_dropped,
                partly_dropped,
            )
        return self._late_input.read()

    def latency(
        self, messages: DataFrame, target_seconds: int = TARGET_LATENCY_SECONDS
    ) -> DataFrame:
        """Return the end-to-end latency and remaining backlog for each non-empty batch.

        Latency is measured from the batch's earliest arrival until the windows closed by its
        messages are written: in the same batch for pane-based counts, otherwise in the next one.
        ``messages`` must contain the entire topic.
        """
        end_time = F.col("started") + F.col("processing_seconds")
        batch_ends = self._batches.read().withColumn("time", end_time)
        arrivals = messages.select(F.col("arrived_at").cast("double").alias("time"))
        timeline = batch_ends.unionByName(arrivals, allowMissingColumns=True)
        # This unpartitioned window only processes one row per batch.
        batch_window = Window.orderBy("batch_id")
        arrival_count = F.col("place") - F.row_number().over(batch_window)
        first_arrival = F.col("arrived_micros") / 1e6
        next_end = F.coalesce(F.lead("time").over(batch_window), "time")
        delay = (
            F.when(F.col("in_panes"), F.col("time")).otherwise(next_end) - first_arrival
        )
        return (
            with_row_number(timeline, [], ["time", "batch_id"], "place")
            .filter(F.col("batch_id").isNotNull())
            .select(
                "batch_id",
                "messages",
                (arrival_count - F.sum("messages").over(batch_window)).alias(
                    "backlog_messages"
                ),
                F.greatest(F.col("started") - first_arrival, F.lit(0)).alias(
                    "waiting_seconds"
                ),
                "processing_seconds",
                delay.alias("delay_seconds"),
                (delay < target_seconds).alias("meets_goal"),
            )
            .filter(F.col("messages") > 0)
        )


class _BatchProgressRecorder(StreamingQueryListener):
    def __init__(self, spark: SparkSession, checkpoint: str, table: KeyedTable):
        self._session = spark
        self._checkpoint = checkpoint
        self._table = table
        self._ended: dict[object, threading.Event] = {}

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        metadata = files.read_text_file(
            self._session, posixpath.join(self._checkpoint, "metadata")
        )
        if str(event.id) in (metadata or ""):
            self._ended[event.runId] = threading.Event()

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId in self._ended and "addBatch" in progress.durationMs:
            self._table.upsert(
                self._session.range(1, numPartitions=1).select(
                    *_build_batch_columns(progress)
                )
            )

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        if event.runId in self._ended:
            self._ended[event.runId].set()

    def catch_up(self) -> None:
        """Wait for pending listener events of stopped runs, which Spark delivers asynchronously."""
        active_run_ids = {query.runId for query in self._session.streams.active}
        for run_id, terminated in list(self._ended.items()):
            if str(run_id) not in active_run_ids:
                terminated.wait()


def _build_batch_columns(progress: StreamingQueryProgress) -> list[Column]:
    timings = (
        datetime.fromisoformat(progress.timestamp).timestamp(),
        progress.batchDuration / 1000,
    )
    watermark = progress.eventTime.get("watermark")
    values = (
        progress.batchId,
        progress.numInputRows,
        *timings,
        watermark,
        *get_first_arrival(progress),
    )
    typed_values = zip((*values, not progress.stateOperators), _BATCH_COLUMNS.items())
    return [
        F.lit(value).cast(data_type).alias(name)
        for value, (name, data_type) in typed_values
    ]


def _count_dropped_per_batch(
    events: DataFrame, batches: DataFrame, windows: Windows
) -> DataFrame:
    """Count dropped events per batch by forward-filling batch start markers in arrival order."""
    marker = F.struct(
        "batch_id", "messages", to_unshifted_seconds("watermark").alias("closed_until")
    )
    markers = batches.select("arrived_micros", "message_id", marker.alias("marker"))
    arrived_micros = F.unix_micros("arrived_at").alias("arrived_micros")
    timeline = markers.unionByName(
        filter_countable(events).select(arrived_micros, "message_id", "taken"),
        allowMissingColumns=True,
    )
    sort_keys = ["arrived_micros", "message_id", "taken"]
    # Range partitioning samples its input first, so materialize to avoid decoding messages twice.
    with Workspace() as workspace:
        filled_timeline = with_preceding_max(
            workspace.save(timeline), sort_keys, "marker", "last"
        )
    first_window_closed, last_window_closed = (
        window_fn(F.col("taken"), windows) * windows.slide
        + windows.offset
        + windows.length
        <= F.col("closed_until")
        for window_fn in (first_window, last_window)
    )
    return (
        filled_timeline.select("taken", F.inline(F.array(F.coalesce("marker", "last"))))
        .dropna(subset="batch_id")
        .groupBy("batch_id", "messages")
        .agg(
            F.count_if(first_window_closed & ~last_window_closed).alias(
                "partly_dropped"
            ),
            F.count_if(last_window_closed).alias("fully_dropped"),
        )
    )
