"""Tests for count table maintenance jobs, including idempotency and crash recovery."""

from pathlib import Path

import pytest

from tagtide import Windows, schemas
from tagtide.functions.times import DAY, HOUR
from tagtide.jobs.count_tables import CompactedCounts, backfill, downsample, read_counts
from tagtide.storage import files
from tests.rows import (
    time_string_at,
    make_event,
    make_df,
    make_message,
    make_counts_df,
    collect_sorted,
    values,
)

MINUTE_WINDOWS = Windows(slide=60)


@pytest.fixture
def table(spark, output):
    return CompactedCounts(spark, output, MINUTE_WINDOWS)


def messages(spark, *message_ids):
    return make_df(
        spark,
        [make_message(message_id, make_event()) for message_id in message_ids],
        schemas.MESSAGES,
    )


def collect_counts(table):
    return collect_sorted(table.read(), "window_start", "tag_count")


def test_backfill_overwrites_previous_output(spark, output):
    backfill(make_df(spark, [make_event("old")], schemas.EVENT), output)
    backfill(make_df(spark, [make_event("new")], schemas.EVENT), output)
    assert (
        collect_sorted(read_counts(spark, output), "tag", "tag_count")
        == [("new", 1)] * 12
    )
    assert (
        collect_sorted(spark.read.parquet(output), "tag", "tag_count")
        == [("new", 1)] * 12
    )


def test_compaction_writes_one_file_per_day_and_is_idempotent(spark, table, output):
    counts_df = make_counts_df(
        spark, (0, "sun", 5), (0, "sun", 3), (60, "sun", 1), (DAY, "sun", 2)
    )
    for _ in range(2):
        table.compact(counts_df)
        assert collect_counts(table) == [
            (time_string_at(0), 5),
            (time_string_at(60), 1),
            (time_string_at(DAY), 2),
        ]
    partitions = sorted(
        path.parent.name for path in Path(output).glob("version=2/*/*.parquet")
    )
    assert partitions == ["window_day=2024-04-01", "window_day=2024-04-02"]
    assert values(read_counts(spark, output), "window_end") == [
        time_string_at(60),
        time_string_at(120),
        time_string_at(DAY + 60),
    ]


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, table, output
):
    table.compact(make_counts_df(spark, (0, "sun", 5), (DAY, "sun", 2)))
    for message_ids in [(1,), (1, 2), (1, 2)]:
        table.merge(messages(spark, *message_ids))
    assert collect_counts(table) == [(time_string_at(0), 7), (time_string_at(DAY), 2)]
    assert values(spark.read.parquet(output), "tag_count") == [2, 7]
    assert len(list(Path(output).glob("version=*"))) == 3
    assert len(list(Path(output).glob("version=*/window_day=2024-04-02"))) == 1


def test_message_just_after_midnight_updates_previous_day(spark, output):
    table = CompactedCounts(spark, output)
    midnight = 12 * HOUR
    table.compact(make_counts_df(spark, (0, "sun", 9), (midnight - 5, "sun", 5)))
    table.merge(
        make_df(
            spark, [make_message(1, make_event("sun", midnight + 54))], schemas.MESSAGES
        )
    )
    assert collect_counts(table)[:3] == [
        (time_string_at(0), 9),
        (time_string_at(midnight - 5), 6),
        (time_string_at(midnight), 1),
    ]


def test_interrupted_merge_leaves_table_unchanged(spark, table, monkeypatch):
    def failing_rename(*_):
        raise InterruptedError

    table.compact(make_counts_df(spark, (0, "sun", 5)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "rename", failing_rename)
        table.merge(messages(spark, 1))
    assert collect_counts(table) == [(time_string_at(0), 5)]
    table.compact(make_counts_df(spark, (0, "sun", 5)))
    table.merge(messages(spark, 1))
    assert collect_counts(table) == [(time_string_at(0), 6)]


def test_recompaction_preserves_merged_counts(spark, table):
    table.compact(make_counts_df(spark, (0, "sun", 5)))
    table.merge(messages(spark, 1, 2))
    table.compact(make_counts_df(spark, (0, "sun", 5), (60, "sun", 1)))
    assert collect_counts(table) == [(time_string_at(0), 7), (time_string_at(60), 1)]


def test_downsampling_overwrites_only_affected_hours(spark, output):
    downsample(
        make_counts_df(spark, (0, "old", 1), (HOUR, "kept", 1), (DAY, "kept", 2)),
        output,
    )
    window_counts = [
        (0, "sun", 2),
        (5, "sun", 9),
        (10, "sun", 9),
        (60, "sun", 3),
        (60, "sun", 1),
    ]
    history_df = downsample(make_counts_df(spark, *window_counts), output)
    assert collect_sorted(
        history_df, "hour_start", "tag", "tag_count", "peak_count", "peak_start"
    ) == [
        (time_string_at(0), "sun", 5, 9, time_string_at(5)),
        (time_string_at(HOUR), "kept", 1, 1, time_string_at(HOUR)),
        (time_string_at(DAY), "kept", 2, 2, time_string_at(DAY)),
    ]
