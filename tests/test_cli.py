"""In-process tests for the command-line interface."""

import json
import shlex

import pytest

from tagtide.cli import build_parser, execute, main
from tagtide.cli.queries import list_builtin_queries
from tagtide.functions.times import DAY
from tagtide.jobs.count_tables import read_counts
from tagtide.jobs.report import read_report
from tests.rows import (
    time_string_at,
    make_photo_entry,
    make_event,
    make_message,
    make_page,
    make_counts_df,
    collect_sorted,
    values,
    write_tables,
)


@pytest.fixture
def tagtide(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to the test data directory and returns stdout."""
    write_tables(
        tmp_path,
        search_areas=[(1, "1.5", "2.5", 10, 2)],
        search_pages=[
            make_page(
                1,
                make_photo_entry("old"),
                make_photo_entry("a", tags="sun sea sun"),
                make_photo_entry("b", 200),
            )
        ],
        seen_photos=[("old",)],
        photo_events=[make_event(), make_event("sea", 200)],
        photo_messages=[
            make_message(1, make_event()),
            make_message(2, make_event(None)),
        ],
        photo_catalog=[("c", "o", None, "sun", 1.5, 2.5, 2, time_string_at())],
        tag_moods=[("sun", 4)],
    )

    def run_command(command_line):
        argv = [arg.replace("~", str(tmp_path)) for arg in shlex.split(command_line)]
        execute(spark, build_parser().parse_args(argv))
        return capsys.readouterr().out

    return run_command


INGESTION_ARGS = "--areas ~/search_areas.parquet --state ~/state --topic ~/topic"
PAGES_ARGS = "--pages ~/search_pages.parquet"


def test_ingest_count_and_report_run_in_sequence(spark, tagtide, tmp_path):
    tagtide(f"ingest {PAGES_ARGS} {INGESTION_ARGS} --seen ~/seen_photos.parquet")
    stream_args = "--topic ~/topic --checkpoint ~/checkpoint --slide 60"
    tagtide(f"count {stream_args} --output ~/counts --running ~/running")
    assert "sun" in tagtide("report --counts ~/counts --output ~/report --top 1")
    assert collect_sorted(read_report(spark, f"{tmp_path}/report")) == [
        (time_string_at(0), "1.5", "2.5", "sun", 2)
    ]
    assert time_string_at(180) in tagtide("show running ~/running --slide 60")
    assert time_string_at(200) in tagtide("show cursors ~/state")
    assert "|1|ok|3|0|2|1|" in tagtide("show pages ~/state").replace(" ", "")
    assert "|0|2|0|" in tagtide(f"count-report {stream_args}").replace(" ", "")


def test_count_bulk_matches_count(spark, tagtide, tmp_path):
    tagtide(f"ingest {PAGES_ARGS} {INGESTION_ARGS}")
    for command in ("count", "count-bulk"):
        tagtide(
            f"{command} --topic ~/topic --checkpoint ~/at-{command} --output ~/{command}"
        )
    live_df, bulk_df = (
        read_counts(spark, f"{tmp_path}/{name}") for name in ("count", "count-bulk")
    )
    assert (
        bulk_df.dtypes == live_df.dtypes
        and collect_sorted(bulk_df) == collect_sorted(live_df) != []
    )


def test_ingest_with_seen_filter_logs_published_count(tagtide, caplog):
    caplog.set_level("INFO", "tagtide")
    seen_args = "--seen ~/seen_photos.parquet"
    tagtide(
        f"ingest {PAGES_ARGS} {INGESTION_ARGS} {seen_args} --seen-filter --capacity 1 --error-rate 0.0001"
    )
    assert "has sent 2 photos" in caplog.text
    assert time_string_at(200) in tagtide(f"polling-runs {PAGES_ARGS} {seen_args}")
    with pytest.raises(SystemExit):
        tagtide(f"ingest {PAGES_ARGS} {INGESTION_ARGS}")


def test_ingest_resumes_from_rebuilt_state_without_republishing(tagtide, tmp_path):
    tagtide(f"ingest {PAGES_ARGS} {INGESTION_ARGS} --state ~/lost")
    for _ in range(2):
        tagtide(f"rebuild-state --events ~/photo_events.parquet {INGESTION_ARGS}")
    assert time_string_at(200) in tagtide("show cursors ~/state")
    tagtide("tidy seen ~/state/seen")
    tagtide(f"ingest {PAGES_ARGS} {INGESTION_ARGS}")
    assert (
        sum(
            len(path.read_text().splitlines())
            for path in tmp_path.glob("topic/*/part-*")
        )
        == 3
    )


def test_rankings_exclude_stale_tags_after_recount(spark, tagtide, tmp_path):
    write_tables(tmp_path, photo_events=[make_event("first"), make_event("resent", 1)])
    recount_command = (
        "recount --events ~/photo_events.parquet --counts ~/counts --output ~/report"
    )
    assert "resent" in tagtide(f"{recount_command} --slide 60")
    tagtide(f"{recount_command} --slide 60 --first-only")
    assert values(spark.read.csv(f"{tmp_path}/report"), "_c3") == ["first"]
    tagtide("rankings --counts ~/counts --checkpoint ~/checkpoint --output ~/table")
    stdout = tagtide("show rankings ~/table")
    assert "first" in stdout and "resent" not in stdout


def test_reads_options_from_file(spark, tagtide, tmp_path):
    (tmp_path / "settings").write_text(
        "--window 30 --slide 30  # no overlap\n--top 1\n"
    )
    tagtide(f"run {PAGES_ARGS} {INGESTION_ARGS} @~/settings")
    report_df = read_report(spark, f"{tmp_path}/state/report")
    assert collect_sorted(report_df, "tag", "tag_count") == [("sun", 3)]


def test_raw_responses_and_catalog_publish_to_same_topic(spark, tagtide, tmp_path):
    (tmp_path / "replies").mkdir()
    (tmp_path / "replies" / "1_1_1_1_1.json").write_text(
        make_page(1, make_photo_entry("r"))["body"]
    )
    tagtide(
        f"follow-pages --pages ~/replies --raw-replies {INGESTION_ARGS} --checkpoint ~/checkpoint"
    )
    tagtide(f"ingest-catalog --catalog ~/photo_catalog.parquet {INGESTION_ARGS}")
    lines = "".join(
        path.read_text() for path in tmp_path.glob("topic/*/part-*")
    ).splitlines()
    assert sorted(json.loads(line.split("\t")[1])["photo_id"] for line in lines) == [
        "c",
        "r",
    ]


def test_persisted_filter_deduplicates_ids_across_runs(spark, tagtide, tmp_path):
    for output, expected in [("first", ["a", "b", "old"]), ("second", [])]:
        tagtide(f"new-ids {PAGES_ARGS} --filter ~/filter --output ~/{output}")
        assert (
            values(spark.read.parquet(f"{tmp_path}/{output}"), "photo_id") == expected
        )


def test_count_table_maintenance_commands(spark, tagtide, tmp_path):
    tagtide("backfill --events ~/photo_events.parquet --output ~/counts --slide 60")
    tagtide("compact --counts ~/counts --output ~/compacted")
    tagtide("merge --messages ~/photo_messages.parquet --output ~/compacted --slide 60")
    compacted_df = read_counts(spark, f"{tmp_path}/compacted")
    assert collect_sorted(compacted_df, "tag", "tag_count") == [("sea", 1), ("sun", 2)]
    tagtide("downsample --counts ~/compacted --output ~/history")
    assert time_string_at(180) in tagtide("show history ~/history")


def test_report_can_exclude_old_days_and_empty_tag(spark, tagtide, tmp_path):
    counts_df = make_counts_df(spark, (-DAY, "old", 1), (0, "", 9), (0, "sun", 1))
    counts_df.write.parquet(f"{tmp_path}/counts")
    tagtide(
        "report --counts ~/counts --output ~/report --from-day 2024-04-01 --skip-empty-tag"
    )
    assert values(read_report(spark, f"{tmp_path}/report"), "tag") == ["sun"]


def test_max_ahead_prevents_future_events_from_closing_windows(
    spark, tagtide, tmp_path
):
    messages = [
        make_message(1, make_event("a")),
        make_message(2, make_event("b", 70), 10),
        make_message(3, make_event("c", DAY)),
    ]
    write_tables(tmp_path, photo_messages=messages)
    source_args = "--topic ~/photo_messages.parquet --parquet --checkpoint ~/checkpoint"
    tagtide(f"count {source_args} --output ~/counts --slide 60 --max-ahead 60 --spread")
    assert values(read_counts(spark, f"{tmp_path}/counts"), "tag") == ["a"]


def test_quarantine_prints_rejection_reasons(tagtide):
    assert "no_tags" in tagtide(
        "quarantine --messages ~/photo_messages.parquet --output ~/sorted"
    )


@pytest.mark.parametrize(
    "command, options, shown",
    [
        ("live-board", "", "sea"),
        ("moods", "--words ~/tag_moods.parquet", "4.0"),
        ("first-events", "", "1.5"),
        ("health", "", "|2 "),
    ],
)
def test_published_events_update_live_tables(tagtide, command, options, shown):
    tagtide("publish --events ~/photo_events.parquet --topic ~/topic")
    tagtide(
        f"{command} --topic ~/topic --checkpoint ~/checkpoint --output ~/table {options}"
    )
    assert shown in tagtide(f"show {command} ~/table")


@pytest.mark.parametrize("command", ["bursts", "episodes"])
def test_tag_spike_is_emitted_after_it_ends(spark, tagtide, tmp_path, command):
    write_tables(
        tmp_path, photo_events=[*[make_event("parade")] * 5, make_event("quiet", 200)]
    )
    tagtide(
        "publish --events ~/photo_events.parquet --topic ~/topic --deliveries ~/deliveries"
    )
    assert (
        values(spark.read.parquet(f"{tmp_path}/deliveries"), "status")
        == ["delivered"] * 6
    )
    tagtide(f"{command} --topic ~/topic --checkpoint ~/checkpoint --output ~/table")
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/table"), "tag", "uses") == [
        ("parade", 5)
    ]


def test_rankings_stream_from_count_table(spark, tagtide, tmp_path):
    make_counts_df(spark, (0, "sun", 2), (0, "sea", 1)).write.parquet(
        f"{tmp_path}/counts"
    )
    tagtide(
        "rankings --counts ~/counts --checkpoint ~/checkpoint --output ~/table --top 1"
    )
    stdout = tagtide("show rankings ~/table")
    assert "sun" in stdout and "sea" not in stdout


def test_help_lists_all_builtin_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(query.__name__ in help_text for query in list_builtin_queries())


def test_failure_is_logged_and_sets_exit_code(tagtide, caplog):
    with pytest.raises(SystemExit) as exc_info:
        tagtide("backfill --events ~/missing --output ~/counts")
    assert exc_info.value.code == 1
    assert "The command backfill failed." in caplog.text
