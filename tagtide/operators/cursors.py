"""Incremental ingestion cursors: the capture time from which each area's next search starts.

Valid times have a fixed width, so they compare correctly as strings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.functions.times import parse_time, format_time
from tagtide.operators.events import filter_valid_time
from tagtide.settings import IngestPolicy

_SURROUNDING_WHITE_SPACE = r"(?U)\A\s+|\s+\z"


def with_cursor(
    areas: DataFrame, saved_cursors: DataFrame, policy: IngestPolicy = IngestPolicy()
) -> DataFrame:
    """Add each area's saved ``cursor``, falling back to the default if it is missing or invalid."""
    trimmed = F.regexp_replace("min_taken_date", _SURROUNDING_WHITE_SPACE, "")
    cursor = F.when(parse_time(trimmed).isNotNull(), trimmed).otherwise(
        policy.default_cursor
    )
    return areas.join(saved_cursors, "area_id", "left").select(
        *areas.columns, cursor.alias("cursor")
    )


def advance_cursors(areas: DataFrame, photos: DataFrame) -> DataFrame:
    """Advance each area's ``cursor`` to its latest valid photo time. Cursors never move back."""
    latest_times = photos.groupBy("area_id").agg(
        F.max(parse_time(F.col("date_taken"))).alias("latest")
    )
    return areas.join(latest_times, "area_id", "left").select(
        "area_id", F.greatest("cursor", format_time(F.col("latest"))).alias("cursor")
    )


def compute_cursors_per_run(
    runs: DataFrame, saved_cursors: DataFrame, policy: IngestPolicy = IngestPolicy()
) -> DataFrame:
    """Replace each run's ``latest`` time with its area's cursor before and after the run."""
    run_window = Window.partitionBy("area_id").orderBy("finished_at", "run_id")

    def running_cursor(frame_end: int) -> Column:
        latest = F.max("latest").over(
            run_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return F.greatest("cursor", format_time(latest))

    cursor_columns = {
        "old_cursor": running_cursor(-1),
        "new_cursor": running_cursor(Window.currentRow),
    }
    return (
        with_cursor(runs, saved_cursors, policy)
        .withColumns(cursor_columns)
        .drop("cursor", "latest")
    )


def find_future_cursors(
    areas: DataFrame,
    entries: DataFrame,
    now: Column,
    policy: IngestPolicy = IngestPolicy(),
) -> DataFrame:
    """Return the areas whose ``next_cursor`` is later than the timestamp ``now``.

    Their searches will return nothing, and one camera with a wrong clock is enough to cause this.
    ``safe_cursor`` is the value the cursor would have if future times were ignored.
    """
    taken = F.col("taken")
    saved_cursor = parse_time(F.col("cursor"))
    now = F.unix_seconds(now)
    latest_times = (
        filter_valid_time(entries)
        .groupBy("area_id")
        .agg(
            F.max(taken).alias("latest"),
            F.max(F.when(taken <= F.unix_seconds("fetched_at"), taken)).alias(
                "credible"
            ),
        )
    )
    next_cursor = F.greatest(saved_cursor, "latest")
    safe_cursor = format_time(
        F.greatest(F.when(saved_cursor <= now, saved_cursor), "credible")
    )
    return (
        areas.join(latest_times, "area_id", "left")
        .filter(next_cursor > now)
        .select(
            "area_id",
            format_time(next_cursor).alias("next_cursor"),
            (next_cursor - now).alias("seconds_ahead"),
            F.coalesce(safe_cursor, F.lit(policy.default_cursor)).alias("safe_cursor"),
        )
    )


def upsert_cursors(saved_cursors: DataFrame, new_cursors: DataFrame) -> DataFrame:
    """Upsert a run's cursors into the cursor table. Areas not in the run are left unchanged."""
    return saved_cursors.join(new_cursors, "area_id", "full").select(
        "area_id", F.coalesce("cursor", "min_taken_date").alias("min_taken_date")
    )
