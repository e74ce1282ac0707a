"""Streaming job that counts tag occurrences per location over sliding windows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide import schemas
from tagtide.operators.count_store import window_day
from tagtide.operators.events import filter_countable, explode_tags
from tagtide.operators.window_counts import as_count_table, pane_counts, sum_panes
from tagtide.schemas import LOCATION_KEYS
from tagtide.settings import Windows
from tagtide.storage.upserts import KeyedTable
from tagtide.streaming import sinks
from tagtide.streaming.event_time import (
    shifted_time_window,
    to_unshifted_seconds,
    with_shifted_event_time,
)
from tagtide.streaming.pane_counts import start_pane_counts
from tagtide.streaming.sinks import StreamRun

_PANES_SCHEMA = (
    "first bigint, last bigint, lat string, lon string, tag string, tag_count bigint"
)


def spread(messages: DataFrame) -> DataFrame:
    """Repartition each batch across all cores, for sources with fewer partitions than cores.

    This shuffle is relatively cheap: exploding tags and windows turns each message into about
    fifty rows before the next one.
    """
    return messages.repartition(messages.sparkSession.sparkContext.defaultParallelism)


def start_tag_counts(
    events: DataFrame,
    path: str,
    run: StreamRun,
    windows: Windows = Windows(),
    drop_resent: bool = False,
    by_day: bool = False,
    keys: Sequence[str] = LOCATION_KEYS,
    in_panes: bool = False,
) -> StreamingQuery:
    """Append each window's counts to the table at ``path`` when the window closes.

    A closed window is evicted from the state and ignores later messages. With ``drop_resent``,
    events are deduplicated on all fields; that state also expires after the allowed lateness. With
    ``by_day``, the table is partitioned by ``window_day`` so that readers can prune old days.

    For large batches, ``in_panes`` stores each occurrence once instead of once per window.
    """
    if in_panes:
        if drop_resent or tuple(keys) != LOCATION_KEYS:
            raise ValueError(
                "in_panes goes neither with drop_resent nor with other keys"
            )
        return start_pane_counts(events, path, run, windows, by_day)
    watermarked = with_shifted_event_time(filter_countable(events), windows.lateness)
    if drop_resent:
        # Unlike dropDuplicates, an aggregation collapses a burst of duplicates before the shuffle.
        watermarked = watermarked.groupBy("clock", *schemas.EVENT_FIELDS).count()
    partition_cols = {"window_day": window_day()} if by_day else {}
    counts = _count_tags(watermarked, windows, keys).withColumns(partition_cols)
    return sinks.append_to_parquet(counts, path, run, partition_by=list(partition_cols))


class RunningCounts:
    """A view of the running counts for all windows, including open windows and late messages.

    Windows never close, so the state grows without bound. Both the state and the table at ``path``
    therefore store each tag occurrence once, in its pane, instead of once per window.
    """

    def __init__(self, spark: SparkSession, path: str, windows: Windows = Windows()):
        self._windows = windows
        self._panes = KeyedTable(
            spark, path, _PANES_SCHEMA, ["first", "last", *LOCATION_KEYS, "tag"]
        )

    def start(self, events: DataFrame, run: StreamRun) -> StreamingQuery:
        """Refresh the view after each batch of ``events``."""
        return sinks.upsert_into(
            pane_counts(filter_countable(events), self._windows), self._panes, run
        )

    def read(self) -> DataFrame:
        """Return the view as of the latest batch, with the count table's schema."""
        return as_count_table(
            sum_panes(self._panes.read(), self._windows), self._windows
        )


def start_console_counts(
    events: DataFrame, run: StreamRun, windows: Windows = Windows(), rows: int = 20
) -> StreamingQuery:
    """Print the running counts of the latest windows after each batch."""
    counts = _count_tags(
        with_shifted_event_time(filter_countable(events), None), windows, LOCATION_KEYS
    )
    sorted_counts = counts.orderBy(
        F.desc("window_start"), F.desc("tag_count"), *LOCATION_KEYS, "tag"
    )
    return sinks.print_to_console(sorted_counts.drop("time_window").limit(rows), run)


def _count_tags(
    shifted_events: DataFrame, windows: Windows, keys: Sequence[str]
) -> DataFrame:
    counts = (
        explode_tags(shifted_events)
        .groupBy(shifted_time_window(windows), *keys, "tag")
        .agg(F.count("*").alias("tag_count"))
        .select(
            to_unshifted_seconds("window.start").alias("start"),
            *keys,
            "tag",
            "tag_count"
        )
    )
    return as_count_table(counts, windows)
