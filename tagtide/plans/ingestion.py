"""Queries that ingest search responses or the photo catalog and publish events."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide import schemas
from tagtide.jobs import triage
from tagtide.jobs.end_to_end import run_all
from tagtide.jobs.ingestion import (
    Ingestion,
    IngestionState,
    summarize_polling_runs,
    parse_run_number,
)
from tagtide.jobs.recovery import rebuild_state
from tagtide.jobs.report import read_report
from tagtide.jobs.seen_filter import BloomFilterConfig, ScalableBloomFilter
from tagtide.jobs.seen_set import SeenIdTable
from tagtide.operators import cursors, pages
from tagtide.operators.messages import decode_messages
from tagtide.sources import replay
from tagtide.sources.datasets import read_table
from tagtide.sources.topics import FolderTopic
from tagtide.storage.scratch import materialize, new_scratch_path
from tagtide.storage.tables import VersionedTable
from tagtide.streaming.first_sightings import start_page_ingestion
from tagtide.streaming.sinks import StreamRun

RESTART_AT = datetime(2024, 4, 2, tzinfo=UTC)


def ingest_new_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed search pages and return the published events."""
    ingestion, topic = _create_ingestion_job(spark, data_dir)
    ingestion.ingest_pages(_read_pages(spark, data_dir), _read_areas(spark, data_dir))
    return decode_messages(topic.read(spark)).select(*schemas.EVENT_FIELDS)


def ingest_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest photos by searching the catalog directly and return the published events."""
    ingestion, topic = _create_ingestion_job(spark, data_dir)
    ingestion.ingest_catalog(
        read_table(spark, data_dir, "photo_catalog"), _read_areas(spark, data_dir)
    )
    return decode_messages(topic.read(spark)).select(*schemas.EVENT_FIELDS)


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pages as a stream in landing order and return the published events."""
    ingestion, topic = _create_ingestion_job(spark, data_dir)
    raw_pages = _read_pages(spark, data_dir)
    areas = _read_areas(spark, data_dir)
    stream_run = StreamRun(new_scratch_path(spark, "checkpoint"))
    replay.replay(
        raw_pages,
        replay.assign_ordered_batches(raw_pages, F.col("page_id")),
        lambda stream: start_page_ingestion(stream, areas, ingestion, stream_run),
    )
    return decode_messages(topic.read(spark)).select(*schemas.EVENT_FIELDS)


def ingest_restart(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Simulate crash recovery and return every published event with its run number.

    Run 1 ingests the pages fetched before ``restart_at``. Run 2 reads all pages and stops after
    publishing but before committing its state. The job then restarts from persisted state alone.
    """
    state_path = new_scratch_path(spark, "ingestion")
    ingestion, topic = _create_ingestion_job(spark, data_dir, state_path)
    raw_pages = _read_pages(spark, data_dir)
    areas = _read_areas(spark, data_dir)
    first_run = ingestion.ingest_pages(
        raw_pages.filter(F.col("fetched_at") < restart_at), areas
    )

    ingestion.prepare_pages(raw_pages, areas)
    ingestion.publish()
    Ingestion(spark, state_path, topic).ingest_pages(raw_pages, areas)

    return _events_by_run(topic.read(spark), first_run)


def ingest_through_filter(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Ingest in two runs with Bloom filter deduplication and return each run's published events.

    Run 1 ingests the pages fetched before ``restart_at``. Run 2 reloads the filter and ingests
    all pages.
    """
    state_path = new_scratch_path(spark, "ingestion")
    ingestion, topic = _create_ingestion_job(
        spark, data_dir, state_path, BloomFilterConfig()
    )
    raw_pages = _read_pages(spark, data_dir)
    areas = _read_areas(spark, data_dir)
    first_run = ingestion.ingest_pages(
        raw_pages.filter(F.col("fetched_at") < restart_at), areas
    )
    Ingestion(spark, state_path, topic, filter_size=BloomFilterConfig()).ingest_pages(
        raw_pages, areas
    )
    return _events_by_run(topic.read(spark), first_run)


def rebuild_ingest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the seen set and cursors from the archive and topic, and summarize per area."""
    archived_events = read_table(spark, data_dir, "photo_events")
    topic_events = decode_messages(read_table(spark, data_dir, "photo_messages"))
    state = IngestionState(spark, new_scratch_path(spark, "ingestion"))
    published_events = archived_events.union(
        topic_events.select(*archived_events.columns)
    )
    return rebuild_state(
        state,
        published_events,
        _read_seen_photos(spark, data_dir),
        _read_areas(spark, data_dir),
    )


def polling_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the published photo count and resulting area cursor for each polling run."""
    saved_cursors = read_table(spark, data_dir, "area_cursors")
    return summarize_polling_runs(
        _read_pages(spark, data_dir), _read_seen_photos(spark, data_dir), saved_cursors
    )


def pages_to_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion, streaming and report jobs in sequence and return the report."""
    report_path = run_all(
        _read_pages(spark, data_dir),
        _read_areas(spark, data_dir),
        new_scratch_path(spark, "end-to-end"),
        seen=_read_seen_photos(spark, data_dir),
    )
    return read_report(spark, report_path)


def flatten_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten successful pages to one event row per entry, with any validation error."""
    entries = pages.explode_page_entries(
        pages.parse_pages(_read_pages(spark, data_dir))
    )
    return pages.with_location(entries, _read_areas(spark, data_dir)).select(
        "page_id", "entry_no", *schemas.EVENT_FIELDS, "fault"
    )


def page_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's disposition and write the retry and dead-letter outputs."""
    return triage.triage_pages(
        _read_pages(spark, data_dir), new_scratch_path(spark, "failed-pages")
    )


def search_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count search calls per area that succeeded first time, succeeded on retry or failed."""
    return pages.call_outcomes(pages.parse_pages(_read_pages(spark, data_dir)))


def pending_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search calls awaiting a retry and when each is due."""
    return pages.open_retries(pages.parse_pages(_read_pages(spark, data_dir)))


def new_photo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, new and duplicate photos for each successful page."""
    parsed_pages = materialize(
        pages.strip_entry_details(pages.parse_pages(_read_pages(spark, data_dir)))
    )
    new_photos = pages.new_photos(
        pages.valid_entries(parsed_pages), _read_seen_photos(spark, data_dir)
    )
    return pages.page_yields(pages.page_sizes(parsed_pages), new_photos).drop(
        "disposition"
    )


def resume_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance area cursors past the landed pages, save them, and return old and new values."""
    saved_cursors = read_table(spark, data_dir, "area_cursors")
    areas = cursors.with_cursor(_read_areas(spark, data_dir), saved_cursors)
    entries = pages.explode_page_entries(
        pages.parse_pages(_read_pages(spark, data_dir))
    )
    cursor_table = VersionedTable(
        spark, new_scratch_path(spark, "cursors"), schemas.AREA_CURSORS
    )
    cursor_table.replace(
        cursors.upsert_cursors(saved_cursors, cursors.advance_cursors(areas, entries))
    )
    return areas.join(cursor_table.read(), "area_id").select(
        "area_id",
        F.col("cursor").alias("old_cursor"),
        F.col("min_taken_date").alias("new_cursor"),
    )


def stalled_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas whose cursor would advance past the last fetch time, with a safe fallback."""
    raw_pages = _read_pages(spark, data_dir)
    saved_cursors = read_table(spark, data_dir, "area_cursors")
    areas = cursors.with_cursor(_read_areas(spark, data_dir), saved_cursors)
    last_fetch = raw_pages.agg(F.max("fetched_at")).scalar()
    return cursors.find_future_cursors(
        areas, pages.explode_page_entries(pages.parse_pages(raw_pages)), last_fetch
    )


def merge_seen_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the fetched ids into the seen set and return all ids, flagging the newly added ones."""
    seen_table = SeenIdTable(spark, new_scratch_path(spark, "seen"))
    seen_table.merge(_read_seen_photos(spark, data_dir))
    batch_id = seen_table.merge(
        pages.valid_entries(pages.parse_pages(_read_pages(spark, data_dir)))
    )
    return seen_table.read().select(
        "photo_id", (F.col("batch") == batch_id).alias("added")
    )


def approx_new_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetched ids that are not in a persisted Bloom filter of seen photos."""
    bloom_filter = ScalableBloomFilter(spark, new_scratch_path(spark, "seen-filter"))
    bloom_filter.add(_read_seen_photos(spark, data_dir))
    return bloom_filter.admit(
        pages.valid_entries(pages.parse_pages(_read_pages(spark, data_dir)))
    )


def _create_ingestion_job(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    filter_size: BloomFilterConfig | None = None,
) -> tuple[Ingestion, FolderTopic]:
    """Create an ingestion job and a new topic, seeding seen ids and cursors from ``data_dir``."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    state = state or new_scratch_path(spark, "ingestion")
    ingestion = Ingestion(spark, state, topic, filter_size=filter_size)
    ingestion.adopt(
        _read_seen_photos(spark, data_dir), read_table(spark, data_dir, "area_cursors")
    )
    return ingestion, topic


def _events_by_run(messages: DataFrame, first_run: int | None) -> DataFrame:
    run_no = F.when(parse_run_number(F.col("label")) == F.lit(first_run), 1).otherwise(
        2
    )
    return decode_messages(messages).select(
        *schemas.EVENT_FIELDS, run_no.alias("run_no")
    )


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_pages")


def _read_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_areas")


def _read_seen_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "seen_photos")
