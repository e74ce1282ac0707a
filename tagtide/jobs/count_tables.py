"""Jobs that write count tables: backfill, compaction, merging late messages and downsampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide import schemas
from tagtide.functions.times import to_utc_date
from tagtide.operators import count_store, window_counts
from tagtide.operators.events import filter_countable
from tagtide.operators.joins import filter_by_batch_keys
from tagtide.operators.messages import decode_messages
from tagtide.session import session_defaults
from tagtide.settings import Windows
from tagtide.sources.datasets import read_parquet
from tagtide.storage.replacing import ReplaceableFolder
from tagtide.storage.scratch import Workspace, cached
from tagtide.storage.tables import PartitionedTable

_DAILY_COUNTS_SCHEMA = (
    f"{schemas.TAG_COUNTS}, copies bigint, added_count bigint, window_day date"
)
_HISTORY_SCHEMA = (
    "hour_start string, lat string, lon string, tag string, tag_count bigint, "
    "peak_count bigint, peak_start string, hour_day date"
)
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the window counts at ``path``, whether compacted, backfilled or streamed."""
    if (table := _daily_table(spark, path)).exists():
        return table.read()
    if backfill_files := ReplaceableFolder(spark, path).current_files():
        return spark.read.schema(schemas.TAG_COUNTS).parquet(*backfill_files)
    return read_parquet(spark, path, schemas.TAG_COUNTS).drop(schemas.BATCH_COLUMN)


def backfill(events: DataFrame, path: str, windows: Windows = Windows()) -> DataFrame:
    """Write window counts for archived events to ``path``, overwriting the previous backfill."""
    counts = window_counts.window_tag_counts(events, windows)
    with session_defaults(events.sparkSession, _COMPRESSION_CONF):
        ReplaceableFolder(events.sparkSession, path).replace(counts.write.parquet)
    return read_counts(events.sparkSession, path)


class CompactedCounts:
    """An updatable count table partitioned by day, with one row per window, location and tag.

    ``copies`` is the number of times the stream wrote a row, and ``added_count`` is the part of its
    ``tag_count`` that came from merged messages.
    """

    def __init__(self, spark: SparkSession, path: str, windows: Windows = Windows()):
        self._windows = windows
        self._table = _daily_table(spark, path)

    def read(self) -> DataFrame:
        return self._table.read()

    def compact(self, counts: DataFrame) -> None:
        """Deduplicate ``counts`` and overwrite its day partitions, keeping merged corrections."""
        compacted = count_store.compact_counts(counts)
        if self._table.receipts() is None:
            self._table.replace_partitions(
                _rebalance_by_day(compacted, "window_day", "window_start")
            )
            return
        days = _collect_distinct_days(counts.select(count_store.window_day()))
        corrections = self._rows_of(days).withColumn("tag_count", F.col("added_count"))
        corrections = count_store.with_start_seconds(
            corrections.dropna(subset="tag_count")
        )
        corrections = corrections.withColumn("last_start", F.col("start"))
        corrected = count_store.merge_counts(compacted, corrections, self._windows)
        undated = compacted.filter(F.col("window_day").isNull())
        self._table.replace_partitions(
            corrected.unionByName(undated, allowMissingColumns=True)
        )

    def merge(self, messages: DataFrame) -> None:
        """Add the counts of messages not yet merged, rewriting only the affected day partitions.

        The message ids are committed with the new counts, which makes the merge idempotent.
        """
        events = decode_messages(self._not_applied(messages)).drop("value")
        with cached(events), Workspace() as workspace:
            countable_events = filter_countable(events)
            days = _collect_distinct_days(self._days_reached(countable_events))
            if days:
                # Materialize the pane counts, or range partition sampling would compute them twice.
                new_counts = workspace.save(self._pane_counts(countable_events))
                merged = count_store.merge_counts(
                    self._rows_of(days), new_counts, self._windows
                )
                self._table.replace_partitions(
                    merged, receipt=events.select("message_id")
                )

    def _not_applied(self, messages: DataFrame) -> DataFrame:
        committed_ids = self._table.receipts()
        if committed_ids is None:
            return messages
        applied_ids = filter_by_batch_keys(committed_ids, messages, ["message_id"])
        return messages.join(applied_ids, "message_id", "left_anti")

    def _pane_counts(self, events: DataFrame) -> DataFrame:
        start_columns = (
            window_counts.window_start(F.col(index_column), self._windows).alias(alias)
            for index_column, alias in (("first", "start"), ("last", "last_start"))
        )
        panes = window_counts.pane_counts(events, self._windows)
        return panes.select(*start_columns, *schemas.LOCATION_KEYS, "tag", "tag_count")

    def _days_reached(self, events: DataFrame) -> DataFrame:
        taken_at = F.col("taken")
        days = F.sequence(
            to_utc_date(taken_at - self._windows.length + 1), to_utc_date(taken_at)
        )
        return events.select(F.explode(days))

    def _rows_of(self, days: list[int]) -> DataFrame:
        return self.read().filter(_day_partition_filter("window_day", days))


def downsample(counts: DataFrame, path: str, windows: Windows = Windows()) -> DataFrame:
    """Aggregate ``counts`` by hour and replace only those hours in the history at ``path``."""
    table = _history_table(counts.sparkSession, path)
    history = count_store.hourly_history(counts, windows.length)
    if table.exists():
        covered_hours = count_store.covered_hours(counts)
        days = _collect_distinct_days(covered_hours.select("hour_day"))
        existing_rows = table.read().filter(_day_partition_filter("hour_day", days))
        history = history.unionByName(
            existing_rows.join(covered_hours, "hour_start", "left_anti")
        )
    table.replace_partitions(_rebalance_by_day(history, "hour_day", "hour_start"))
    return table.read()


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the hourly history table written by ``downsample``."""
    return _history_table(spark, path).read()


def _history_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, _HISTORY_SCHEMA, "hour_day")


def _daily_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, _DAILY_COUNTS_SCHEMA, "window_day")


def _rebalance_by_day(df: DataFrame, day_column: str, time_column: str) -> DataFrame:
    """Rebalance and sort by day, so small days get one file and large days split across tasks."""
    return df.hint("rebalance", day_column).sortWithinPartitions(
        day_column, time_column
    )


def _collect_distinct_days(dates: DataFrame) -> list[int]:
    """Collect the distinct non-null dates of a single-column DataFrame as days since the epoch."""
    days = dates.toDF("date").dropna().select(F.unix_date("date")).distinct()
    return [day for (day,) in days.collect()]


def _day_partition_filter(date_column: str, days: list[int]) -> Column:
    """Build a predicate on literal days, so partitions are pruned before any file is read."""
    return F.unix_date(date_column).isin(days)
