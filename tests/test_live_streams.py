"""Streams other than the window counts. Each is tested with a restart that replays earlier input."""

from functools import partial

import pytest

from tagtide import Windows, schemas
from tagtide.sources.datasets import read_parquet, stream_parquet
from tagtide.streaming import activity, boards, first_sightings, monitoring
from tagtide.streaming.sinks import StreamRun
from tests.rows import (
    time_string_at,
    make_event,
    delete_last_commit,
    make_df,
    make_counts_df,
    collect_sorted,
)

parametrize_checkpoint_loss = pytest.mark.parametrize(
    "checkpoint_is_lost", [False, True]
)


@pytest.fixture
def checkpoint_is_lost():
    return False


@pytest.fixture
def run_twice(feed, output, run, checkpoint_is_lost):
    """Return a helper that runs a stream, deletes its last commit and restarts it with more events."""

    def run_with_restart(start_stream, initial_events, later_events):
        feed.send(*initial_events)
        start_stream(feed.events, path=output, run=run).awaitTermination()
        delete_last_commit(run)
        feed.send(*later_events)
        second_run = StreamRun(f"{run.checkpoint}-new") if checkpoint_is_lost else run
        start_stream(feed.events, path=output, run=second_run).awaitTermination()

    return run_with_restart


@parametrize_checkpoint_loss
def test_live_board_evicts_tags_outside_each_locations_window(spark, run_twice, output):
    initial_events = [
        make_event("old old", 4),
        make_event("edge", 5),
        make_event("quiet", 0, lat=None),
    ]
    later_events = [
        make_event("new", 60),
        make_event("edge", 6),
        make_event("too-old", 4),
        make_event(None, 900),
    ]
    run_twice(boards.start_live_board, initial_events, later_events)
    assert collect_sorted(boards.read_live_board(spark, output).drop("lon")) == [
        (None, 1, time_string_at(5), "quiet", 1),
        ("1.5", 1, time_string_at(65), "edge", 2),
        ("1.5", 2, time_string_at(65), "new", 1),
    ]


def test_rankings_refresh_when_counts_are_appended(spark, output, run, tmp_path):
    counts_path = str(tmp_path / "counts")

    def append_and_refresh(*counts):
        make_counts_df(spark, *counts).write.parquet(counts_path, mode="append")
        stream_df = stream_parquet(spark, counts_path, schemas.TAG_COUNTS)
        boards.start_ranking_refresh(stream_df, output, run, k=2).awaitTermination()

    append_and_refresh((0, "a", 5), (0, "b", 4), (0, "c", 3), (5, "a", 1))
    delete_last_commit(run)
    append_and_refresh((0, "c", 6), (0, "a", 2))
    rankings = collect_sorted(boards.read_rankings(spark, output).drop("lat", "lon"))
    assert rankings == [
        (time_string_at(0), 1, "c", 6),
        (time_string_at(0), 2, "a", 5),
        (time_string_at(5), 1, "a", 1),
    ]


@parametrize_checkpoint_loss
def test_deduplicates_photos_regardless_of_time_gap(spark, run_twice, output):
    later_events = [
        make_event("again", 10**8),
        make_event("new", photo_id="2"),
        make_event(photo_id=None),
    ]
    run_twice(first_sightings.start_first_events, [make_event("first")], later_events)
    deduplicated_df = first_sightings.read_first_events(spark, output)
    assert collect_sorted(deduplicated_df, "photo_id", "tags") == [
        ("1", "first"),
        ("2", "new"),
    ]


@parametrize_checkpoint_loss
def test_updates_mood_of_open_window(spark, run_twice, output):
    moods_df = make_df(spark, [("sun", 4), ("rain", -3)], schemas.TAG_MOODS)
    start_stream = partial(
        activity.start_moods, moods=moods_df, windows=Windows(slide=60)
    )
    run_twice(
        start_stream,
        [make_event("Sun SUN other")],
        [make_event("rain", 1), make_event("other", lat="9")],
    )
    assert collect_sorted(activity.read_moods(spark, output)) == [
        (time_string_at(0), "1.5", "2.5", 2, 0.5)
    ]


def test_burst_alert_is_emitted_once_when_window_closes(spark, run_twice, output):
    initial_events = (
        [make_event("a b", 0)] * 2
        + [make_event("a b", 60)] * 5
        + [make_event("c", 0)] * 5
        + [make_event("x", 65)]
    )
    later_events = [make_event("a", 119), *[make_event("open", 125)] * 5]
    run_twice(activity.start_burst_alerts, initial_events, later_events)
    alerts_df = read_parquet(spark, output, activity.ALERTS_SCHEMA).drop("lat", "lon")
    assert collect_sorted(alerts_df) == [
        (time_string_at(0), "c", 5, 0),
        (time_string_at(60), "a", 6, 2),
    ]


def test_episode_continues_across_restart(spark, run_twice, output, run):
    run_twice(
        activity.start_episodes,
        [make_event("a", 0)],
        [make_event("a", 60), make_event("a", 121)],
    )
    episodes_df = activity.read_episodes(spark, output, run).drop("lat", "lon", "tag")
    assert collect_sorted(episodes_df) == [
        (time_string_at(0), time_string_at(60), 2),
        (time_string_at(121), time_string_at(121), 1),
    ]


@parametrize_checkpoint_loss
def test_topic_health_accumulates_across_batches(spark, run_twice, output):
    later_events = [
        make_event(date_taken=None),
        make_event(date_taken="9999-01-01 00:00:00"),
    ]
    run_twice(monitoring.start_topic_health, [make_event()], later_events)
    totals_df = monitoring.read_topic_health(spark, output).groupBy().sum()
    assert collect_sorted(totals_df) == [(3, 0, 1, 1, 1)]
