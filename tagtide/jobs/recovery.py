"""Rebuild lost or stale ingestion state from the events known to have been published."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.times import parse_time, format_time
from tagtide.jobs.ingestion import IngestionState
from tagtide.schemas import LOCATION_KEYS
from tagtide.settings import IngestPolicy
from tagtide.storage.scratch import Workspace, materialize


def rebuild_state(
    state: IngestionState,
    sent_events: DataFrame,
    known_ids: DataFrame,
    areas: DataFrame,
    policy: IngestPolicy = IngestPolicy(),
) -> DataFrame:
    """Mark ``sent_events`` and ``known_ids`` as seen, and recompute each area's cursor.

    This is idempotent and publishes nothing. An event time later than the arrival time indicates
    clock skew and does not advance a cursor. Returns, per area, ``sent_photos``, how many of them
    were not in ``known_ids``, and ``new_cursor``. A row with a null area counts unmatched events.
    """
    if state.has_prepared(state.next_run()):
        raise RuntimeError(
            "an ingestion run is unfinished; let the job complete it first"
        )
    taken_at = parse_time(F.col("date_taken"))
    valid_taken_at = F.when(taken_at <= F.unix_seconds("arrived_at"), taken_at)
    events_with_id = sent_events.filter(F.col("photo_id").isNotNull())
    area_lookup = areas.groupBy(*LOCATION_KEYS).agg(F.min("area_id").alias("area_id"))
    distinct_known_ids = known_ids.select(
        "photo_id", F.lit(1).alias("known")
    ).distinct()
    null_area = areas.sparkSession.range(1).select(
        F.lit(None).cast("long").alias("area_id")
    )
    cursor = F.greatest(F.lit(policy.default_cursor), format_time(F.max("latest")))
    with Workspace() as workspace:
        photos = workspace.save(
            events_with_id.join(area_lookup, list(LOCATION_KEYS), "left")
            .groupBy("photo_id", "area_id")
            .agg(F.max(valid_taken_at).alias("latest"))
        )
        summary = materialize(
            photos.join(distinct_known_ids, "photo_id", "left")
            .unionByName(
                areas.select("area_id").union(null_area), allowMissingColumns=True
            )
            .groupBy("area_id")
            .agg(
                F.count("photo_id").alias("sent_photos"),
                (F.count("photo_id") - F.count("known")).alias("restored_photos"),
                F.when(F.col("area_id").isNotNull(), cursor).alias("new_cursor"),
            )
        )
        state.seen.merge(photos.select("photo_id").union(known_ids.select("photo_id")))
    cursors = summary.dropna().select(
        "area_id", F.col("new_cursor").alias("min_taken_date")
    )
    state.cursors.replace(cursors, state.next_run())
    return summary
