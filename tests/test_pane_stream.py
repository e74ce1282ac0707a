"""Pane-based streaming counts: window closing, late events, restarts and shuffle cost."""

from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tagtide import Windows
from tagtide.functions.times import DAY
from tagtide.jobs.count_tables import read_counts
from tagtide.operators.count_store import from_day
from tagtide.schemas import TAG_COUNTS
from tagtide.sources.datasets import stream_parquet
from tagtide.storage.tables import Versions
from tagtide.streaming.pane_counts import start_pane_counts
from tagtide.streaming.sinks import StreamRun, await_all, for_each_batch
from tagtide.streaming.tag_counts import start_tag_counts
from tests.event_log import logging_events, rows_shuffled
from tests.rows import (
    time_string_at,
    compute_expected_counts,
    make_event,
    delete_last_commit,
    datetime_at,
    collect_sorted,
    values,
)

COUNT_COLUMNS = ("window_start", "tag", "tag_count")


@pytest.fixture
def count(spark, feed, output, run):
    """Return a helper that sends events, resumes the job until caught up and collects its counts."""

    def send_and_count(*events, **options):
        feed.send(*events)
        start_pane_counts(feed.events, output, run, **options).awaitTermination()
        return collect_sorted(read_counts(spark, output), *COUNT_COLUMNS)

    return send_and_count


def test_pane_is_stored_once_until_its_last_window_closes(spark, count, run):
    def read_state_tags():
        state_versions = Versions(spark, f"{run.checkpoint}/panes")
        return values(
            spark.read.parquet(state_versions.folder(state_versions.latest())), "tag"
        )

    assert count(make_event(None, 900), make_event("c", date_taken="2099")) == []
    assert count(make_event("a", 0), make_event("b", 9)) == []
    assert count(make_event("c", 10)) == [(time_string_at(-55), "a", 1)]
    assert read_state_tags() == ["a", "b", "c"]
    count(make_event("d", 65))
    assert read_state_tags() == ["b", "c", "d"]


@pytest.mark.parametrize(
    "windows", [Windows(), Windows(length=70, slide=11, lateness=0, offset=3)]
)
def test_late_events_count_only_in_open_windows(count, windows, caplog):
    rng, expected, sent_events, previous_cutoff = (
        Random(5),
        [],
        [("old", -60 * 365 * DAY)],
        "",
    )
    for start_seconds in (0, 40, -90, 400):
        new_events = [
            (rng.choice(["a", "a b", "b b"]), start_seconds + rng.randrange(90))
            for _ in "12345"
        ]
        actual = count(
            *(
                make_event(*event)
                for event in new_events + sent_events * (not start_seconds)
            ),
            windows=windows,
        )
        sent_events += new_events
        cutoff = time_string_at(
            max(seconds for _, seconds in sent_events)
            - windows.lateness
            - windows.length
        )
        expected += [
            row
            for row in compute_expected_counts(sent_events, windows)
            if previous_cutoff < row[0] <= cutoff
        ]
        previous_cutoff = cutoff
        assert actual == expected
    assert "came after a window closed" in caplog.text


def test_writes_each_window_exactly_once_across_failures(count, run, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("the disk is full")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is full"
    ):
        patch.setattr(Versions, "add", raise_disk_full)
        count(make_event("a", 0), make_event("b", 500))
    assert count() == compute_expected_counts([("a", 0)])
    delete_last_commit(run)
    assert count(make_event("c", 900)) == compute_expected_counts(
        [("a", 0), ("b", 500)]
    )


def test_day_partitioned_table_is_streamable_and_rejects_other_checkpoints(
    spark, feed, count, output, run
):
    count(make_event("a", 0), make_event("b", DAY), by_day=True)
    count(make_event("last", 2 * DAY), by_day=True)
    recent_df = from_day(read_counts(spark, output), datetime_at(DAY).date())
    assert collect_sorted(recent_df, *COUNT_COLUMNS) == compute_expected_counts(
        [("b", DAY)]
    )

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
    for start_stream in (start_pane_counts, start_tag_counts):
        with pytest.raises(FileExistsError, match="another checkpoint"):
            start_stream(feed.events, output, StreamRun(f"{run.checkpoint}-new"))


def test_pane_counts_shuffle_fewer_rows_than_window_aggregation(spark, feed, tmp_path):
    feed.send(*(make_event(f"sun tag{i}", i) for i in range(2000)))
    results = []
    for start_stream in (start_pane_counts, start_tag_counts):
        (job_dir := tmp_path / start_stream.__name__).mkdir()
        with logging_events(spark, job_dir) as event_log:
            start_stream(
                feed.events, f"{job_dir}/table", StreamRun(f"{job_dir}/run")
            ).awaitTermination()
        results.append(
            (
                collect_sorted(read_counts(spark, f"{job_dir}/table")),
                rows_shuffled(event_log),
            )
        )
    (pane_counts, pane_shuffle_rows), (window_counts, window_shuffle_rows) = results
    assert (
        pane_counts == window_counts and 0 < 5 * pane_shuffle_rows < window_shuffle_rows
    )
