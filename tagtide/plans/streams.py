"""Run the streaming jobs on stored tables until all available input is processed."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.times import MINUTE
from tagtide.jobs.count_tables import read_counts
from tagtide.operators.messages import decode_messages
from tagtide.plans.ingestion import RESTART_AT
from tagtide.settings import Windows
from tagtide.sources import replay
from tagtide.sources.datasets import read_parquet, read_table, stream_table
from tagtide.storage.scratch import new_scratch_path
from tagtide.streaming import activity, boards, first_sightings, monitoring, tag_counts
from tagtide.streaming.batch_log import BatchLog
from tagtide.streaming.pane_counts import start_pane_counts
from tagtide.streaming.sinks import StreamRun, await_all

TEN_MINUTE_WINDOWS = Windows(length=10 * MINUTE, slide=2 * MINUTE, lateness=5 * MINUTE)

_LIVE_BATCH_COUNT = 6
_BATCH_INTERVAL_SECONDS = 1


def stream_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job on all messages at once and return the closed windows it wrote."""
    path, run = _create_stream_output(spark)
    events = _repartition_and_decode(_stream_all_messages(spark, data_dir))
    start_pane_counts(events, path, run).awaitTermination()
    return _read_closed_windows(spark, path)


def stream_tag_counts_restart(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Process messages that arrived before ``restart_at``, then restart from the checkpoint."""
    path, run = _create_stream_output(spark)
    replay.replay(
        _read_messages(spark, data_dir),
        (F.col("arrived_at") >= restart_at).cast("int"),
        lambda stream: start_pane_counts(_repartition_and_decode(stream), path, run),
    )
    return _read_closed_windows(spark, path)


def stream_late_data_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay messages through the streaming job in batches and report those dropped as late."""
    path, run = _create_stream_output(spark)
    messages = _read_messages(spark, data_dir)
    batch_log = BatchLog(spark, run)
    with batch_log.recording():
        _replay_in_arrival_order(
            messages, lambda stream: _start_monitored_tag_counts(stream, path, run)
        )
    batch_log.late_input(decode_messages(messages))
    return _read_closed_windows(spark, path)


def stream_dedup_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent messages and return tag counts for closed ten-minute windows."""
    path, run = _create_stream_output(spark)
    events = _repartition_and_decode(_stream_all_messages(spark, data_dir))
    tag_counts.start_tag_counts(
        events, path, run, TEN_MINUTE_WINDOWS, drop_resent=True
    ).awaitTermination()
    return _read_closed_windows(spark, path)


def stream_complete_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both of the streaming job's queries concurrently and return counts for all windows."""
    events = _repartition_and_decode(_stream_all_messages(spark, data_dir))
    path, run = _create_stream_output(spark)
    running_counts = tag_counts.RunningCounts(spark, path)
    await_all(
        start_pane_counts(events, *_create_stream_output(spark)),
        running_counts.start(events, run),
    )
    return running_counts.read().drop("time_window")


def stream_dedup_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay messages in batches and deduplicate by photo, keeping the first message."""
    path, run = _create_stream_output(spark)
    _replay_in_arrival_order(
        _read_messages(spark, data_dir),
        lambda stream: first_sightings.start_first_events(
            decode_messages(stream), path, run
        ),
    )
    return first_sightings.read_first_events(spark, path).drop("arrived_at")


def stream_live_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final live leaderboard: each location's top five tags in its latest minute."""
    path, run = _create_stream_output(spark)
    _replay_in_arrival_order(
        _read_messages(spark, data_dir),
        lambda stream: boards.start_live_board(decode_messages(stream), path, run),
    )
    return boards.read_live_board(spark, path)


def stream_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the top-five rankings from stored counts replayed out of order."""
    path, run = _create_stream_output(spark)
    stored_counts = read_table(spark, data_dir, "stored_tag_counts")
    replay.replay(
        stored_counts,
        replay.assign_unordered_batches(stored_counts),
        lambda counts: boards.start_ranking_refresh(counts, path, run),
    )
    return boards.read_rankings(spark, path)


def stream_area_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mood score per location and sliding window, including open windows."""
    path, run = _create_stream_output(spark)
    moods = read_table(spark, data_dir, "tag_moods")
    events = decode_messages(_stream_all_messages(spark, data_dir))
    activity.start_moods(events, moods, path, run).awaitTermination()
    return activity.read_moods(spark, path)


def stream_tag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for tags whose usage at a location at least tripled minute over minute."""
    path, run = _create_stream_output(spark)
    events = decode_messages(_stream_all_messages(spark, data_dir))
    activity.start_burst_alerts(events, path, run).awaitTermination()
    return read_parquet(spark, path, activity.ALERTS_SCHEMA)


def stream_tag_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and closed session windows per tag and location, using a one-minute gap."""
    path, run = _create_stream_output(spark)
    events = decode_messages(_stream_all_messages(spark, data_dir))
    activity.start_episodes(events, path, run).awaitTermination()
    return activity.read_episodes(spark, path, run)


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, undated, delayed and timely messages per arrival minute."""
    path, run = _create_stream_output(spark)
    decoded = decode_messages(_stream_all_messages(spark, data_dir))
    monitoring.start_topic_health(decoded, path, run).awaitTermination()
    return monitoring.read_topic_health(spark, path)


def stream_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay one batch per second into the running job and report each micro-batch's latency.

    Latency is measured from batch arrival. There is no backpressure, so the job may fall behind.
    """
    path, run = _create_stream_output(spark)
    messages = _read_messages(spark, data_dir)
    batch_log = BatchLog(spark, run)
    batch_number = replay.assign_ordered_batches(
        messages, F.unix_seconds("arrived_at"), _LIVE_BATCH_COUNT
    )
    staged_batches = replay.StagedBatches(messages, batch_number)
    with batch_log.recording():
        live_stream = replay.with_arrival_time(staged_batches.stream())
        query = _start_monitored_tag_counts(
            live_stream, path, replace(run, trigger_seconds=0)
        )
        try:
            query.processAllAvailable()
            for _ in staged_batches.land_in_turn():
                query.awaitTermination(_BATCH_INTERVAL_SECONDS)
            query.processAllAvailable()
        finally:
            query.stop()
    return batch_log.latency(replay.with_arrival_time(staged_batches.read()))


def _start_monitored_tag_counts(
    stream: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    events = _repartition_and_decode(monitoring.observe_arrivals(stream))
    return tag_counts.start_tag_counts(events, path, run, in_panes=True)


def _create_stream_output(spark: SparkSession) -> tuple[str, StreamRun]:
    return new_scratch_path(spark, "stream-output"), StreamRun(
        new_scratch_path(spark, "checkpoint")
    )


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "photo_messages")


def _stream_all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "photo_messages")


def _replay_in_arrival_order(
    messages: DataFrame, start: Callable[[DataFrame], StreamingQuery]
) -> list[StreamingQuery]:
    batch_number = replay.assign_ordered_batches(messages, F.unix_seconds("arrived_at"))
    return replay.replay(messages, batch_number, start)


def _repartition_and_decode(stream: DataFrame) -> DataFrame:
    return decode_messages(tag_counts.spread(stream))


def _read_closed_windows(spark: SparkSession, path: str) -> DataFrame:
    return read_counts(spark, path).drop("time_window")
