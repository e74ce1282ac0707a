"""Streaming deduplication by photo ID, regardless of how late a duplicate arrives.

Seen IDs never expire, so they are stored in a table rather than in the query's state store. The
table can be seeded, inspected and shared with batch runs, and it survives checkpoint loss.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide import schemas
from tagtide.jobs.ingestion import Ingestion
from tagtide.operators import pages
from tagtide.operators.joins import filter_by_batch_keys
from tagtide.operators.lateness import ARRIVAL_ORDER
from tagtide.storage.scratch import cached
from tagtide.storage.upserts import KeyedTable
from tagtide.streaming.sinks import StreamRun, for_each_batch

_FIRST_EVENTS_SCHEMA = f"message_id bigint, arrived_at timestamp, {schemas.EVENT}"


def start_page_ingestion(
    landed_pages: DataFrame, areas: DataFrame, ingestion: Ingestion, run: StreamRun
) -> StreamingQuery:
    """Run ingestion once per micro-batch of landed pages, processing photos in landing order."""

    def ingest_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ingestion.ingest_pages(batch_df, areas, pages.LANDING_ORDER)

    return for_each_batch(landed_pages, ingest_batch, run)


def read_first_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the deduplicated events written by ``start_first_events``."""
    return _get_first_events_table(spark, path).history().drop("batch")


def compact_first_events(spark: SparkSession, path: str) -> None:
    """Compact the first-events table into one sorted segment. Its query must be stopped."""
    _get_first_events_table(spark, path).compact()


def start_first_events(events: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
    """Append each photo's first message to the table at ``path``, which also tracks seen IDs."""
    table = _get_first_events_table(events.sparkSession, path)

    def append_new_photos(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            seen_photos = filter_by_batch_keys(table.history(), batch_df, ["photo_id"])
            table.upsert(
                pages.new_photos(batch_df, seen_photos, ARRIVAL_ORDER).orderBy(
                    "photo_id"
                )
            )

    events_with_id = events.filter(F.col("photo_id").isNotNull())
    return for_each_batch(
        events_with_id.select(*ARRIVAL_ORDER, *schemas.EVENT_FIELDS),
        append_new_photos,
        run,
    )


def _get_first_events_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, _FIRST_EVENTS_SCHEMA, ["photo_id"])
