"""The report job and its CSV output."""

import csv
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide import schemas
from tagtide.jobs.count_tables import read_counts
from tagtide.jobs.report import read_report, write_report
from tagtide.storage import files
from tests.rows import time_string_at, make_df, make_counts_df, collect_sorted

EDGE_CASE_TAGS = [
    "",
    '"',
    '""',
    ",",
    "\\",
    '\\"',
    "\t",
    "\n",
    "\r",
    "a\r\nb",
    "#",
    "null",
    "\0",
]


def test_csv_is_sorted_by_location_then_window_descending(spark, output):
    keys = [
        (lat, time_string_at(seconds))
        for lat in (None, "10", "9")
        for seconds in (10, 5, 0)
    ]
    rows = [
        (window_start, "", lat, "0", "sun", 1) for lat, window_start in reversed(keys)
    ]
    report_dir = write_report(
        make_df(spark, rows, schemas.TAG_COUNTS), output, show_rows=0
    )
    csv_text = "".join(
        path.read_text() for path in sorted(Path(report_dir).glob("part-*"))
    )
    csv_rows = list(csv.reader(csv_text.splitlines()))
    assert csv_rows == [
        [window_start, lat or "", "0", "sun", "1"] for lat, window_start in keys
    ]


def test_ranks_rows_without_deduplicating_and_overwrites_previous_report(spark, output):
    counts_df = make_counts_df(spark, (0, "b", 2), (0, "b", 2), (0, "a", 1), (0, "", 1))
    write_report(counts_df, output, show_rows=0)
    write_report(counts_df, output, k=3, show_rows=0)
    assert collect_sorted(read_report(spark, output), "tag") == [("",), ("b",), ("b",)]


def test_overwrite_exposes_only_latest_csv_and_preserves_unrelated_files(spark, output):
    write_report(make_counts_df(spark, (0, "first", 1)), output, show_rows=0)
    unrelated_file = Path(output, "part-of-my-notes.txt")
    unrelated_file.touch()
    for tag in ("second", "third"):
        write_report(make_counts_df(spark, (0, tag, 1)), output, show_rows=0)
    assert collect_sorted(spark.read.csv(output)) == [
        (time_string_at(0), "1.5", "2.5", "third", "1")
    ]
    assert unrelated_file.exists()


@pytest.mark.parametrize("stop_at", ["_replaced", "output"])
def test_interrupted_file_swap_leaves_one_complete_report(
    spark, output, monkeypatch, stop_at
):
    def write_tag_report(tag):
        write_report(make_counts_df(spark, (0, tag, 1)), output, show_rows=0)

    def move_or_interrupt(session, paths, target_dir):
        if target_dir.endswith(stop_at):
            raise InterruptedError
        original_move_into(session, paths, target_dir)

    write_tag_report("old")
    original_move_into = files.move_into
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move_into", move_or_interrupt)
        write_tag_report("stopped")
    assert collect_sorted(read_report(spark, output), "tag") == [("stopped",)]
    write_tag_report("new")
    assert collect_sorted(spark.read.csv(output), "_c3") == [("new",)]


def test_prints_untruncated_rows_and_registers_sql_view(spark, output, capsys):
    write_report(make_counts_df(spark, (0, "long" * 20, 1)), output)
    stdout = capsys.readouterr().out
    assert "time_window: struct" in stdout and "long" * 20 in stdout
    assert collect_sorted(spark.sql("SELECT window_end FROM photo_tags")) == [
        (time_string_at(60),)
    ]


def test_empty_count_table_produces_empty_report(spark, output, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_report(spark, output)
    write_report(read_counts(spark, str(tmp_path)), output)
    assert read_report(spark, output).isEmpty()


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(st.text().map(lambda text: text.replace(" ", "")), min_size=20))
def test_tags_and_locations_round_trip_through_csv(spark, tmp_path_factory, tags):
    rows = [
        (time_string_at(i), "", None, tag, tag, 1)
        for i, tag in enumerate(tags + EDGE_CASE_TAGS)
    ]
    counts_df = make_df(spark, rows, schemas.TAG_COUNTS)
    path = str(tmp_path_factory.mktemp("report"))
    write_report(counts_df, path, show_rows=0)
    assert collect_sorted(read_report(spark, path)) == collect_sorted(
        counts_df.drop("window_end", "time_window")
    )
