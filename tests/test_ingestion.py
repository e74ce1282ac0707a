"""Tests that ingestion publishes each photo exactly once across reruns and failures."""

import shutil
from pathlib import Path

import pytest

from tagtide import IngestPolicy, schemas
from tagtide.jobs.ingestion import Ingestion
from tagtide.jobs.report import read_report
from tagtide.jobs.seen_set import SeenIdTable
from tagtide.operators.messages import decode_messages
from tagtide.plans.ingestion import ingest_through_filter
from tagtide.plans.ingestion_sql import NEW_PHOTO_EVENTS_BY_RUN
from tagtide.sources.datasets import stream_parquet
from tagtide.storage import files
from tagtide.streaming.first_sightings import start_page_ingestion
from tests.comparison import open_duckdb
from tests.rows import (
    time_string_at,
    make_photo_entry,
    failure,
    delete_last_commit,
    make_df,
    make_page,
    collect_sorted,
    values,
)


@pytest.fixture
def areas(spark):
    return make_df(
        spark, [(1, "1.5", "2.5", 10, 2), (2, "1.51", "2.5", 10, 2)], schemas.AREAS
    )


@pytest.fixture
def start_job(spark, output, topic):
    """Provide a job factory that simulates a process restart, keeping only persisted state."""
    return lambda: Ingestion(spark, output, topic)


def make_pages_df(spark, *rows):
    return make_df(spark, rows, schemas.SEARCH_PAGES)


def ids(spark, *photo_ids):
    return make_df(spark, [(photo_id,) for photo_id in photo_ids], schemas.SEEN_PHOTOS)


def read_published_events(spark, topic):
    return decode_messages(topic.read(spark))


def test_run_publishes_new_photos_and_writes_all_outputs(
    spark, start_job, topic, areas
):
    job = start_job()
    job.adopt(
        ids(spark, "old", "old"),
        make_df(spark, [(1, time_string_at(-9))], schemas.AREA_CURSORS),
    )
    pages_df = make_pages_df(
        spark,
        make_page(
            1,
            make_photo_entry("old"),
            make_photo_entry("a", 7),
            make_photo_entry("b", owner=None),
            make_photo_entry("a", tags="edited"),
        ),
        make_page(2, make_photo_entry("b", 3), area_id=99),
        make_page(3, body=failure(10)),
        make_page(4, body=failure(100)),
    )
    run = job.ingest_pages(pages_df, areas)

    published = collect_sorted(
        read_published_events(spark, topic), "photo_id", "tags", "lat"
    )
    assert published == [("a", "sun", "1.5"), ("b", "sun", None)]
    assert values(job.seen.read(), "photo_id") == ["a", "b", "old"]
    assert collect_sorted(job.cursors.read()) == [
        (1, time_string_at(7)),
        (2, IngestPolicy.default_cursor),
    ]
    assert collect_sorted(job.page_report.read())[:2] == [
        (1, "ok", 4, 1, 1, 2),
        (2, "ok", 1, 0, 1, 0),
    ]
    for output, page_id in [("rejected", 1), ("retries", 3), ("dead_letters", 4)]:
        assert values(spark.read.parquet(job.run_path(run, output)), "page_id") == [
            page_id
        ]
    assert start_job().ingest_pages(pages_df, areas) is None
    assert read_published_events(spark, topic).count() == 2


def test_out_of_order_page_is_not_skipped(spark, start_job, topic, areas):
    early_pages = [
        make_page(1, make_photo_entry("a")),
        make_page(5, make_photo_entry("b")),
    ]
    start_job().ingest_pages(make_pages_df(spark, *early_pages), areas)
    late_pages = [
        make_page(3, make_photo_entry("a"), make_photo_entry("c")),
        make_page(9, make_photo_entry("d")),
    ]
    start_job().ingest_pages(make_pages_df(spark, *early_pages, *late_pages), areas)
    assert values(read_published_events(spark, topic), "photo_id") == [
        "a",
        "b",
        "c",
        "d",
    ]
    assert values(start_job().page_report.read(), "new_photos") == [1, 1, 1, 1]


@pytest.mark.parametrize(
    "step", ["/runs/", "/topic/", "/seen/", "/pages/", "/cursors/"]
)
def test_recovers_from_crash_at_any_step_without_loss_or_duplicates(
    spark, start_job, topic, areas, monkeypatch, step
):
    original_rename = files.rename

    def fail_at_step(session, source, target):
        if step in target:
            raise InterruptedError
        original_rename(session, source, target)

    first_page = make_page(1, make_photo_entry("a", 9))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "rename", fail_at_step)
        start_job().ingest_pages(make_pages_df(spark, first_page), areas)
    job = start_job()
    job.ingest_pages(
        make_pages_df(
            spark,
            first_page,
            make_page(2, make_photo_entry("a"), make_photo_entry("b")),
        ),
        areas,
    )

    assert values(read_published_events(spark, topic), "photo_id") == ["a", "b"]
    assert values(job.seen.read(), "photo_id") == ["a", "b"]
    assert collect_sorted(job.cursors.read())[0] == (1, time_string_at(9))


def test_filtered_ingestion_publishes_only_new_photos_with_bounded_loss(
    spark, data_dir
):
    expected = set(open_duckdb(data_dir).sql(NEW_PHOTO_EVENTS_BY_RUN).fetchall())
    published = collect_sorted(ingest_through_filter(spark, data_dir))
    assert len(set(published)) == len(published) and set(published) <= expected
    assert len(expected) - len(published) <= 3 + 0.002 * len(expected)


def test_catalog_ingestion_resumes_from_saved_cursors(spark, start_job, topic, areas):
    def make_catalog_df(**seconds_by_photo_id):
        rows = [
            (photo_id, "o", None, None, 1.505, 2.5, 2, time_string_at(seconds))
            for photo_id, seconds in seconds_by_photo_id.items()
        ]
        return make_df(spark, rows, schemas.CATALOG)

    start_job().ingest_catalog(make_catalog_df(first=10), areas)
    start_job().ingest_catalog(
        make_catalog_df(first=10, too_old=9, same_second=10), areas
    )
    published = collect_sorted(
        read_published_events(spark, topic), "photo_id", "tags", "lat"
    )
    assert published == [("first", "", "1.5"), ("same_second", "", "1.5")]
    assert collect_sorted(start_job().cursors.read()) == [
        (1, time_string_at(10)),
        (2, time_string_at(10)),
    ]


def test_stream_deduplicates_ids_across_restarts(
    spark, start_job, topic, areas, run, tmp_path
):
    landing_dir = str(tmp_path / "landed")

    def append_and_ingest(*pages):
        make_pages_df(spark, *pages).write.parquet(landing_dir, mode="append")
        stream_df = stream_parquet(spark, landing_dir, schemas.SEARCH_PAGES)
        start_page_ingestion(stream_df, areas, start_job(), run).awaitTermination()

    append_and_ingest(make_page(1, make_photo_entry("a")))
    delete_last_commit(run)
    append_and_ingest(
        make_page(2, make_photo_entry("a", tags="edited"), make_photo_entry("b"))
    )
    assert collect_sorted(read_published_events(spark, topic), "photo_id", "tags") == [
        ("a", "sun"),
        ("b", "sun"),
    ]


def test_seen_id_merge_is_idempotent(spark, output):
    seen_table = SeenIdTable(spark, output)
    for ids_df in (ids(spark, "1", "1"), ids(spark, "1", "01"), ids(spark, "1", "01")):
        seen_table.merge(ids_df)
    assert collect_sorted(seen_table.read()) == [("01", 1), ("1", 0)]


def test_manually_merged_ids_do_not_break_later_runs(spark, start_job, topic, areas):
    job = start_job()
    job.ingest_pages(make_pages_df(spark, make_page(1, make_photo_entry("a"))), areas)
    job.seen.merge(ids(spark, "blocked"))
    job.ingest_pages(
        make_pages_df(
            spark, make_page(2, make_photo_entry("blocked"), make_photo_entry("b"))
        ),
        areas,
    )
    assert values(read_published_events(spark, topic), "photo_id") == ["a", "b"]
    assert values(job.seen.read(), "photo_id") == ["a", "b", "blocked"]


def test_seen_id_table_ignores_uncommitted_batch(spark, output):
    seen_table = SeenIdTable(spark, output)
    seen_table.merge(ids(spark, "1"))
    shutil.copytree(Path(output, "batches-0-0"), Path(output, "_staging-1"))
    assert values(seen_table.read(), "photo_id") == ["1"]
