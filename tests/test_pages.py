"""Search responses and cursors. The malformed response bodies are synthetic."""

import json

from pyspark.sql import functions as F

from tagtide import IngestPolicy, schemas
from tagtide.jobs.triage import triage_pages
from tagtide.operators import cursors, pages
from tagtide.sources.replies import read_response_files
from tests.rows import (
    time_string_at,
    make_photo_entry,
    failure,
    make_df,
    datetime_at,
    make_page,
    collect_sorted,
    values,
)

DEFAULT_CURSOR = IngestPolicy.default_cursor


def parse_page_rows(spark, *rows):
    return pages.parse_pages(make_df(spark, rows, schemas.SEARCH_PAGES))


def make_areas_with_cursors(spark, *cursor_rows):
    areas_df = make_df(
        spark, [(area_id, "0", "0", 10, 2) for area_id in (1, 2, 3)], schemas.AREAS
    )
    return cursors.with_cursor(
        areas_df, make_df(spark, cursor_rows, schemas.AREA_CURSORS)
    )


def test_disposition_depends_on_status_code_and_attempt(spark):
    cases = [
        ("{}", 1, None, "ok"),
        ('{"stat": "Fail", "code": 100}', 1, None, "ok"),
        (None, 1, None, "retry"),
        ('{"stat": "ok"', 3, None, "exhausted"),
        ('{"stat": "ok"},null],"x":[1', 1, None, "retry"),
        (failure(10), 2, 10, "retry"),
        (failure(106), 3, 106, "exhausted"),
        (failure("100"), 1, None, "retry"),
        (failure(100), 1, 100, "stop"),
        (failure(1), 1, 1, "unhandled"),
    ]
    rows = [
        make_page(page_id, body=case[0], attempt=case[1])
        for page_id, case in enumerate(cases)
    ]
    result = collect_sorted(
        parse_page_rows(spark, *rows),
        "page_id",
        "body",
        "attempt",
        "code",
        "disposition",
    )
    assert [row[1:] for row in result] == cases


def test_invalid_entry_does_not_affect_other_entries(spark):
    photo_entries = [
        make_photo_entry("1", tags=None),
        5,
        make_photo_entry(None),
        make_photo_entry("4", owner=None),
        make_photo_entry(5, tags=["x"]),
    ]
    entries_df = pages.explode_page_entries(
        parse_page_rows(spark, make_page(1, *photo_entries))
    )
    assert collect_sorted(entries_df, "entry_no", "photo_id", "tags", "fault") == [
        (1, "1", "", None),
        (2, None, "", "no_id"),
        (3, None, "sun", "no_id"),
        (4, "4", "sun", "no_owner"),
        (5, "5", '["x"]', None),
    ]


def test_json_encoded_string_is_not_parsed_as_entry(spark):
    entries_df = pages.explode_page_entries(
        parse_page_rows(
            spark,
            make_page(
                1, json.dumps(make_photo_entry("1")), make_photo_entry("2"), None
            ),
        )
    )
    assert collect_sorted(entries_df, "entry_no", "photo_id") == [
        (1, None),
        (2, "2"),
        (3, None),
    ]


def test_ignores_photos_in_failed_page(spark):
    body = json.dumps(
        {"stat": "fail", "code": 10, "photos": {"photo": [make_photo_entry("1")]}}
    )
    assert pages.explode_page_entries(
        parse_page_rows(spark, make_page(1, body=body))
    ).isEmpty()


def test_routes_failed_pages_to_retries_or_dead_letters(spark, output):
    rows = [
        make_page(1),
        make_page(2, body=failure(10)),
        make_page(3, body=failure(10), attempt=2),
    ]
    triage_pages(
        make_df(spark, rows, schemas.SEARCH_PAGES), output, IngestPolicy(max_attempts=2)
    )
    assert values(spark.read.parquet(f"{output}/retries"), "page_id") == [2]
    dead_letters_df = spark.read.parquet(f"{output}/dead_letters")
    assert collect_sorted(dead_letters_df, "page_id", "disposition", "body") == [
        (3, "exhausted", failure(10))
    ]


def test_retry_stays_pending_until_terminal_response(spark):
    first_attempts = [
        make_page(call_no, call_no=call_no, body=failure(10)) for call_no in (1, 2, 3)
    ]
    second_attempts = [
        make_page(10 + call_no, call_no=call_no, attempt=2, body=body)
        for call_no, body in [(1, "{}"), (2, failure(100)), (3, None)]
    ]
    pending_df = pages.open_retries(
        parse_page_rows(spark, *first_attempts, *second_attempts)
    )
    assert collect_sorted(pending_df, "call_no", "next_attempt", "due_at") == [
        (3, 3, datetime_at(18))
    ]


def test_reads_response_files_as_pages(spark, tmp_path):
    body = json.dumps({"photos": {"photo": [make_photo_entry("1")]}}, indent=2)
    (tmp_path / "11_12_13_2_3.json").write_text(body)
    (tmp_path / "notes.json").write_text("{}")
    responses_df = read_response_files(spark, str(tmp_path))
    assert collect_sorted(responses_df.drop("fetched_at")) == [(11, 12, 13, 2, 3, body)]
    assert values(
        pages.explode_page_entries(pages.parse_pages(responses_df)), "photo_id"
    ) == ["1"]


def test_invalid_or_missing_cursor_falls_back_to_default(spark):
    areas_df = make_areas_with_cursors(
        spark, (1, f"\t{time_string_at(0)} \n"), (2, "2024-04-01 12")
    )
    expected = [(1, time_string_at(0)), (2, DEFAULT_CURSOR), (3, DEFAULT_CURSOR)]
    assert collect_sorted(areas_df, "area_id", "cursor") == expected


def test_cursor_advances_monotonically_to_latest_valid_timestamp(spark):
    areas_df = make_areas_with_cursors(
        spark, (1, time_string_at(0)), (2, time_string_at(100))
    )
    photo_entries = [
        make_photo_entry(None, 50),
        make_photo_entry("1", 20),
        make_photo_entry("2", datetaken="9999"),
    ]
    entries_df = pages.explode_page_entries(
        parse_page_rows(
            spark, make_page(1, *photo_entries), make_page(2, *photo_entries, area_id=2)
        )
    )
    expected = [(1, time_string_at(50)), (2, time_string_at(100)), (3, DEFAULT_CURSOR)]
    assert collect_sorted(cursors.advance_cursors(areas_df, entries_df)) == expected


def test_detects_areas_stalled_by_future_timestamps(spark):
    areas_df = make_areas_with_cursors(
        spark,
        (1, time_string_at(-50)),
        (2, time_string_at(30)),
        (3, time_string_at(10)),
    )
    entries_df = pages.explode_page_entries(
        parse_page_rows(
            spark, make_page(10, make_photo_entry("1", 5), make_photo_entry("2", 900))
        )
    )
    stalled_df = cursors.find_future_cursors(
        areas_df, entries_df, F.lit(datetime_at(10))
    )
    assert collect_sorted(stalled_df) == [
        (1, time_string_at(900), 890, time_string_at(5)),
        (2, time_string_at(30), 20, DEFAULT_CURSOR),
    ]
