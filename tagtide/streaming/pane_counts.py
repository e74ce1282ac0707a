"""Pane-based tag counts for large batches: the same closed windows with far less state and shuffle.

A sliding-window aggregation copies each tag occurrence into all its windows, twelve by default,
before the shuffle and the state store. This job stores each occurrence once, in its pane, and sums
panes into windows only when the windows close. Each batch takes a few Spark jobs, so prefer
``tag_counts.start_tag_counts`` for small, frequent batches. The two cannot share a checkpoint or a
table.
"""

import logging
import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide.operators.count_store import window_day
from tagtide.operators.events import filter_countable, explode_tags
from tagtide.operators.sizing import tasks_for_rows
from tagtide.operators.window_counts import (
    as_count_table,
    first_window,
    last_window,
    sum_panes,
)
from tagtide.schemas import LOCATION_KEYS
from tagtide.settings import Windows
from tagtide.storage import files
from tagtide.storage.scratch import cached
from tagtide.storage.tables import Versions
from tagtide.streaming import sinks
from tagtide.streaming.event_time import with_shifted_event_time
from tagtide.streaming.sinks import StreamRun

log = logging.getLogger(__name__)

_PANES_SCHEMA = "first bigint, last bigint, lat string, lon string, tag string, tag_count bigint, latest bigint"


def start_pane_counts(
    events: DataFrame,
    path: str,
    run: StreamRun,
    windows: Windows = Windows(),
    by_day: bool = False,
) -> StreamingQuery:
    """Append each window's counts to the table at ``path`` in the batch that closes the window.

    A pane accepts late messages until its last window closes and is then evicted from the state,
    which is a table in the checkpoint directory. With ``by_day``, each batch's output is
    partitioned by ``window_day``.
    """
    partition_cols = {"window_day": window_day()} if by_day else {}
    append_batch = sinks.make_batch_appender(
        events.sparkSession, path, run, partition_by=list(partition_cols)
    )
    state = Versions(events.sparkSession, posixpath.join(run.checkpoint, "panes"))
    # The latest pane is always open, so the first open window can be derived from the state alone.
    first_open_window = first_window(F.max("latest") - windows.lateness, windows)
    window_row_count = F.sum(F.col("last") - F.col("first") + 1)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if files.exists(batch_df.sparkSession, state.folder(batch_id)):
            return
        prev_paths = [state.folder(batch_id - 1)] if batch_id else []
        prev_panes = batch_df.sparkSession.read.schema(_PANES_SCHEMA).parquet(
            *prev_paths
        )
        prev_first_open = (
            prev_panes.agg(first_open_window).first()[0] if prev_paths else None
        )
        late_tag_count = F.sum(
            F.when(F.col("first") < F.lit(prev_first_open), F.col("tag_count"))
        )
        with cached(_add_events_to_panes(prev_panes, batch_df, windows)) as panes:
            new_first_open, num_late, num_rows = panes.agg(
                first_open_window, late_tag_count, window_row_count
            ).first()
            if new_first_open != prev_first_open:
                num_tasks = tasks_for_rows(batch_df.sparkSession, num_rows)
                closed_windows = sum_panes(
                    _clip_panes(panes, prev_first_open, new_first_open - 1),
                    windows,
                    tasks=num_tasks,
                )
                append_batch(
                    as_count_table(closed_windows, windows).withColumns(partition_cols),
                    batch_id,
                )
            state.add(_clip_panes(panes, new_first_open, None).write.parquet, batch_id)
        state.retire_old()
        if num_late:
            log.warning(
                "In batch %d, %d uses of tags came after a window closed.",
                batch_id,
                num_late,
            )

    # This watermark drops no rows. It only tells the batch log which windows have closed.
    watermarked = with_shifted_event_time(
        filter_countable(events).select(*LOCATION_KEYS, "tags", "taken"),
        windows.lateness,
    )
    return sinks.for_each_batch(watermarked, process_batch, run)


def _add_events_to_panes(
    panes: DataFrame, events: DataFrame, windows: Windows
) -> DataFrame:
    event_time = F.col("taken")
    occurrences = explode_tags(events).select(
        first_window(event_time, windows),
        last_window(event_time, windows),
        *LOCATION_KEYS,
        "tag",
        F.lit(1),
        event_time
    )
    return (
        panes.union(occurrences)
        .groupBy("first", "last", *LOCATION_KEYS, "tag")
        .agg(F.sum("tag_count").alias("tag_count"), F.max("latest").alias("latest"))
    )


def _clip_panes(panes: DataFrame, first: int | None, last: int | None) -> DataFrame:
    """Clip panes to the windows ``first`` through ``last``. None leaves that end unbounded."""
    bounds = {
        "first": F.greatest("first", F.lit(first)),
        "last": F.least("last", F.lit(last)),
    }
    return panes.withColumns(bounds).filter(F.col("first") <= F.col("last"))
