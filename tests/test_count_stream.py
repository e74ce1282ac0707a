"""Tests for streaming tag counts: watermarks, late data, restarts and secondary sinks."""

import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming.listener import QueryProgressEvent

from tagtide import Windows
from tagtide.functions.times import DAY
from tagtide.jobs.count_tables import read_counts
from tagtide.operators.count_store import from_day
from tagtide.operators.messages import decode_messages
from tagtide.plans import streams
from tagtide.plans.streams_sql import CLOSED_WINDOW_COUNT_BOUNDS
from tagtide.schemas import COUNT_KEY, TAG_COUNTS
from tagtide.sources import replay
from tagtide.sources.datasets import read_table, stream_parquet
from tagtide.sources.topics import FolderTopic
from tagtide.streaming import monitoring, sinks
from tagtide.streaming.batch_log import BatchLog
from tagtide.streaming.sinks import StreamRun, await_all, for_each_batch
from tagtide.streaming.tag_counts import (
    RunningCounts,
    start_console_counts,
    start_tag_counts,
)
from tests.comparison import open_duckdb
from tests.event_log import logging_events, rows_shuffled
from tests.rows import (
    TopicFeeder,
    time_string_at,
    compute_expected_counts,
    make_event,
    delete_last_commit,
    datetime_at,
    make_message,
    get_plan_text,
    collect_sorted,
    values,
    write_tables,
)

COUNT_COLUMNS = ("window_start", "tag", "tag_count")


@pytest.fixture
def count(spark, feed, output, run):
    """Provide a function that publishes events and runs the job from its checkpoint.

    The function returns the query once all available input has been processed.
    """

    def send_and_count(*events, **options):
        feed.send(*events)
        with BatchLog(spark, run).recording():
            query = start_tag_counts(
                monitoring.observe_arrivals(feed.events), output, run, **options
            )
            query.awaitTermination()
        return query

    return send_and_count


def read_written_counts(spark, output):
    return collect_sorted(read_counts(spark, output), *COUNT_COLUMNS)


def late_input(spark, run, topic):
    report_df = BatchLog(spark, run).late_input(decode_messages(topic.read(spark)))
    return [row[1:] for row in collect_sorted(report_df)]


def state(spark, run, operator=0):
    return (
        spark.read.format("statestore")
        .option("operatorId", operator)
        .load(run.checkpoint)
    )


def test_window_is_emitted_and_evicted_five_seconds_after_it_ends(
    spark, count, output, run
):
    count(
        make_event("a", 0),
        make_event("b", 9),
        make_event(None, 900),
        make_event("c", date_taken="2099"),
    )
    assert read_written_counts(spark, output) == []
    count(make_event("b", 10))
    assert read_written_counts(spark, output) == [(time_string_at(-55), "a", 1)]
    assert values(state(spark, run), "key.tag").count("a") == 11


def test_late_message_counts_only_in_open_windows(spark, count, output, run, topic):
    count(make_event("a", 0), make_event("b", 35))
    count(make_event("a", 0), make_event("b", 500))
    tag_a_counts = [
        (start, tag_count)
        for start, tag, tag_count in read_written_counts(spark, output)
        if tag == "a"
    ]
    assert tag_a_counts == [
        (time_string_at(start), 1 if start + 60 <= 30 else 2)
        for start in range(-55, 5, 5)
    ]
    assert late_input(spark, run, topic) == [(2, 0, 0), (2, 1, 0)]


def test_late_input_is_reported_as_message_counts(spark, count, run, topic, caplog):
    count(make_event("a", 505))
    assert late_input(spark, run, topic) == [(1, 0, 0)]
    boundary_events = [
        make_event("fully", 444),
        make_event("partly", 445),
        make_event("partly", 499),
        make_event("timely", 500),
    ]
    count(*[make_event("late", 0)] * 999, *boundary_events, make_event(None, 0))
    assert late_input(spark, run, topic) == [(1, 0, 0), (1004, 2, 1000)]
    assert (
        "Of 1004 messages, 1000 came too late for all their windows and 2"
        in caplog.text
    )


def test_report_includes_batches_evicted_from_recent_progress(
    spark, topic, output, run
):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.numRecentProgressUpdates", 2)
    feed = TopicFeeder(session, FolderTopic(topic.path, {"maxFilesPerTrigger": "1"}))
    for seconds in (500, 0, 0, 0, 0):
        feed.send(make_event("a", seconds))
    with BatchLog(session, run).recording():
        start_tag_counts(
            monitoring.observe_arrivals(feed.events), output, run
        ).awaitTermination()
    # Late rows are dropped only from the second batch after the one that advanced the watermark.
    assert read_written_counts(spark, output) == compute_expected_counts([("a", 0)])
    assert late_input(spark, run, topic) == [(1, 0, 0)] * 2 + [(1, 0, 1)] * 3


def test_progress_logger_warns_on_late_input(count, caplog):
    count(make_event("a", 500))
    progress = count(make_event("late", 0)).recentProgress[0]
    monitoring.ProgressLogger().onQueryProgress(QueryProgressEvent(progress))
    assert "some came too late" in caplog.text


def test_restart_does_not_duplicate_windows(spark, count, output, run):
    count(make_event("a", 0), make_event("b", 500))
    delete_last_commit(run)
    count()
    assert read_written_counts(spark, output) == compute_expected_counts([("a", 0)])


def test_rejects_new_checkpoint_for_existing_output(feed, count, output, run):
    count(make_event())
    with pytest.raises(FileExistsError, match="another checkpoint"):
        start_tag_counts(feed.events, output, StreamRun(f"{run.checkpoint}-new"))


def test_local_mode_uses_one_state_partition_per_core(spark, topic, output, run):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    feed = TopicFeeder(session, topic)
    feed.send(make_event())
    query = start_tag_counts(feed.events, output, run)
    query.awaitTermination()
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.numShufflePartitions == spark.sparkContext.defaultParallelism


def test_day_partitioned_table_supports_pruning_and_streaming_reads(
    spark, count, output, run
):
    count(
        make_event("a", 0),
        make_event("b", DAY),
        make_event("last", 2 * DAY),
        by_day=True,
    )
    recent_df = from_day(read_counts(spark, output), datetime_at(DAY).date())
    assert collect_sorted(recent_df, *COUNT_COLUMNS) == compute_expected_counts(
        [("b", DAY)]
    )
    assert "PartitionFilters: [isnotnull(window_day" in get_plan_text(recent_df)

    stream_df = stream_parquet(spark, output, TAG_COUNTS)
    batch_sizes = []
    await_all(
        for_each_batch(
            stream_df,
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
            run.beside("b"),
        )
    )
    assert batch_sizes == [24]


def test_custom_windows_match_brute_force_counts(spark, count, output):
    windows = Windows(length=77, slide=11, lateness=0, offset=3)
    pre_epoch_offset = -60 * 365 * 86_400
    tag_events = [("a b", 0), ("a", 13), ("a a", 80), ("old", pre_epoch_offset)]
    count(
        *(make_event(*tag_event) for tag_event in tag_events),
        make_event("last", 900),
        windows=windows,
    )
    assert read_written_counts(spark, output) == compute_expected_counts(
        tag_events, windows
    )


def test_resent_events_are_deduplicated_and_state_is_evicted(spark, count, output, run):
    options = {"windows": Windows(slide=60), "drop_resent": True}
    count(make_event(owner=None), make_event(owner=None), **options)
    count(
        make_event(owner=None),
        make_event(owner="other"),
        make_event("last", 900),
        **options,
    )
    assert read_written_counts(spark, output) == [(time_string_at(0), "sun", 2)]
    assert values(state(spark, run, operator=1), "key.tags") == ["last"]


def test_running_counts_are_current_after_each_batch(spark, feed, output, run):
    running_counts = RunningCounts(spark, output)
    sent_events = []
    for tag_events in ([("a", 0), ("b", 900)], [("a a", 7), ("a", 0)]):
        sent_events += tag_events
        feed.send(*(make_event(*tag_event) for tag_event in tag_events))
        running_counts.start(feed.events, run).awaitTermination()
        assert collect_sorted(
            running_counts.read(), *COUNT_COLUMNS
        ) == compute_expected_counts(sent_events)
        delete_last_commit(run)


def test_console_and_table_sinks_run_concurrently(spark, feed, output, run):
    feed.send(make_event("a", 0), make_event("b", 500))
    console_query = start_console_counts(feed.events, run.beside("console"), rows=15)
    await_all(start_tag_counts(feed.events, output, run), console_query)
    assert console_query.lastProgress.sink.numOutputRows == 15
    assert read_written_counts(spark, output) == compute_expected_counts([("a", 0)])


def test_console_shows_latest_windows_first(spark, feed, run, monkeypatch):
    def start_memory_sink(df, _run):
        writer = (
            df.writeStream.outputMode("complete").format("memory").queryName("console")
        )
        return writer.trigger(availableNow=True).start()

    monkeypatch.setattr(sinks, "print_to_console", start_memory_sink)
    feed.send(make_event("a b b", 0), make_event("c", 60))
    start_console_counts(feed.events, run, Windows(slide=60), rows=2).awaitTermination()
    console_rows = spark.table("console").select(*COUNT_COLUMNS).collect()
    assert list(map(tuple, console_rows)) == [
        (time_string_at(60), "c", 1),
        (time_string_at(0), "b", 2),
    ]


def test_sink_failure_stops_other_queries(feed, run):
    def fail(*_):
        raise OSError("the disk is full")

    feed.send(make_event())
    unbounded_run = StreamRun(run.beside("endless").checkpoint, trigger_seconds=1)
    healthy_query = for_each_batch(feed.events, lambda *_: None, unbounded_run)
    with pytest.raises(StreamingQueryException, match="the disk is full"):
        await_all(healthy_query, for_each_batch(feed.events, fail, run))
    assert not healthy_query.isActive


def test_incremental_replay_drops_only_data_for_closed_windows(spark, data_dir):
    rows = open_duckdb(data_dir).sql(CLOSED_WINDOW_COUNT_BOUNDS).fetchall()
    bounds = {tuple(key): (lower, upper) for *key, lower, upper in rows}
    result = collect_sorted(
        streams.stream_late_data_counts(spark, data_dir), *COUNT_KEY, "tag_count"
    )
    counts = {tuple(key): count for *key, count in result}
    assert len(counts) == len(result) and counts.keys() <= bounds.keys()
    assert all(
        lower <= counts.get(key, 0) <= upper for key, (lower, upper) in bounds.items()
    )


def test_latency_report_covers_entire_backlog(spark, odd_dir):
    report = sorted(streams.stream_latency_report(spark, odd_dir).collect())
    message_count = read_table(spark, odd_dir, "photo_messages").count()
    assert len(report) > 1 and sum(batch.messages for batch in report) == message_count
    assert report[-1].backlog_messages == 0
    for batch in report:
        assert (
            batch.delay_seconds > batch.waiting_seconds >= 0
            and batch.backlog_messages >= 0
        )
        assert batch.meets_goal == (
            batch.delay_seconds < monitoring.TARGET_LATENCY_SECONDS
        )


def test_arrival_time_reflects_delivery_rather_than_staging(spark):
    df = spark.range(3)
    staged_batches = replay.StagedBatches(df, df["id"])
    timestamps = [time.time(), *(time.time() for _ in staged_batches.land_in_turn())]
    for batch_id, arrived_at in collect_sorted(
        replay.with_arrival_time(staged_batches.read())
    ):
        assert (
            timestamps[batch_id] - 0.001
            <= arrived_at.timestamp()
            <= timestamps[batch_id + 1]
        )


def test_latency_is_measured_from_earliest_arrival_in_batch(spark, topic, output, run):
    feed = TopicFeeder(spark, FolderTopic(topic.path, {"maxFilesPerTrigger": "1"}))
    feed.send(make_event())
    feed.send(make_event(), make_event())
    backdated_df = feed.events.withColumn(
        "arrived_at", feed.events.arrived_at - timedelta(hours=1)
    )
    batch_log = BatchLog(spark, run)
    with batch_log.recording():
        start_tag_counts(
            monitoring.observe_arrivals(backdated_df), output, run
        ).awaitTermination()
    report = sorted(batch_log.latency(topic.read(spark)).collect())
    assert [(batch.messages, batch.backlog_messages) for batch in report] == [
        (1, 2),
        (2, 0),
    ]
    for batch in report:
        assert 3600 < batch.waiting_seconds < batch.delay_seconds < 3900
        assert not batch.meets_goal


def test_late_input_is_reported_in_pane_mode(spark, count, run, topic):
    count(make_event("a", 505), in_panes=True)
    boundary_events = [
        make_event("fully", 444),
        make_event("partly", 445),
        make_event("partly", 499),
        make_event("timely", 500),
    ]
    count(*boundary_events, make_event(None, 0), in_panes=True)
    assert late_input(spark, run, topic) == [(1, 0, 0), (5, 2, 1)]


def rows_shuffled_per_use(spark, query, work_dir):
    tags = " ".join(f"tag{i}" for i in range(50))
    messages = [make_message(n, make_event(tags, 60 * n), 60 * n) for n in range(30)]
    with logging_events(spark, work_dir) as event_log:
        query(spark, write_tables(work_dir, photo_messages=messages))
    return rows_shuffled(event_log) / (50 * 30)


def test_late_data_counts_avoid_shuffling_rows_per_window(spark, tmp_path):
    assert (
        0 < rows_shuffled_per_use(spark, streams.stream_late_data_counts, tmp_path) < 3
    )


def test_latency_report_avoids_shuffling_rows_per_window(spark, tmp_path):
    assert 0 < rows_shuffled_per_use(spark, streams.stream_latency_report, tmp_path) < 3


def test_pane_mode_latency_is_waiting_plus_processing_time(spark, topic, output, run):
    feed = TopicFeeder(spark, FolderTopic(topic.path, {"maxFilesPerTrigger": "1"}))
    feed.send(make_event("a", 0), make_event("b", 500))
    feed.send(make_event("c", 900))
    batch_log = BatchLog(spark, run)
    observed_df = monitoring.observe_arrivals(feed.events)
    with batch_log.recording():
        start_tag_counts(observed_df, output, run, in_panes=True).awaitTermination()
    report = sorted(batch_log.latency(topic.read(spark)).collect())
    assert [(batch.messages, batch.backlog_messages) for batch in report] == [
        (2, 1),
        (1, 0),
    ]
    for batch in report:
        expected_delay = batch.waiting_seconds + batch.processing_seconds
        assert batch.delay_seconds == pytest.approx(expected_delay, abs=0.001)
