"""Top-k tag leaderboards, updated incrementally with each micro-batch."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.times import floor_to_multiple, format_time
from tagtide.operators.count_store import deduplicate_counts
from tagtide.operators.events import filter_countable, explode_tags
from tagtide.operators.joins import join_null_safe, filter_by_batch_keys
from tagtide.operators.ranking import top_tags
from tagtide.schemas import COUNT_KEY, LOCATION_KEYS, WINDOW_KEY
from tagtide.settings import TOP_K, Windows
from tagtide.storage.scratch import cached
from tagtide.storage.tables import VersionedTable
from tagtide.storage.upserts import KeyedTable
from tagtide.streaming.sinks import StreamRun, for_each_batch

_RANKINGS_SCHEMA = "window_start string, lat string, lon string, place int, tag string, tag_count bigint"
_LIVE_BOARD_SCHEMA = (
    "lat string, lon string, place int, window_end string, tag string, tag_count bigint"
)
_RECENT_USES_SCHEMA = "lat string, lon string, tag string, taken bigint, uses bigint, end bigint, touched boolean"


def start_ranking_refresh(
    counts: DataFrame, path: str, run: StreamRun, k: int = TOP_K
) -> StreamingQuery:
    """Maintain the top ``k`` tags per window and location as counts are appended to the store.

    A tag's count is the maximum ever stored, so a tag can re-enter the top ``k`` only through a new
    row. An affected ranking can therefore be recomputed from its previous rows and the batch alone.
    """
    table = _get_rankings_table(counts.sparkSession, path)

    def upsert_rankings(batch_df: DataFrame, _batch_id: int) -> None:
        previous_rankings = table.current(
            filter_by_batch_keys(table.history(), batch_df, WINDOW_KEY)
        )
        candidates = deduplicate_counts(
            batch_df.unionByName(previous_rankings.drop("place"))
        )
        table.upsert(top_tags(candidates, WINDOW_KEY, k))

    return for_each_batch(counts.select(*COUNT_KEY, "tag_count"), upsert_rankings, run)


def read_rankings(spark: SparkSession, path: str) -> DataFrame:
    """Read the rankings maintained by ``start_ranking_refresh``."""
    return _get_rankings_table(spark, path).read()


def start_live_board(
    events: DataFrame,
    path: str,
    run: StreamRun,
    windows: Windows = Windows(),
    k: int = TOP_K,
) -> StreamingQuery:
    """Maintain each location's top ``k`` tags for the first window ending after its latest photo.

    Event time advances monotonically per location. Events before the current window can never count
    again, so the state, stored in the checkpoint directory, is bounded to one window per location.
    """
    spark = events.sparkSession
    board_table = _get_live_board_table(spark, path)
    state_table = VersionedTable(
        spark, posixpath.join(run.checkpoint, "recent"), _RECENT_USES_SCHEMA
    )

    def upsert_leaderboard(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.versions.latest() != batch_id:
            with cached(batch_df):
                state_table.replace(
                    _advance_windows(state_table.read(), batch_df, windows), batch_id
                )
        counts = (
            state_table.read()
            .filter("touched")
            .groupBy(
                *LOCATION_KEYS, format_time(F.col("end")).alias("window_end"), "tag"
            )
            .agg(F.sum("uses").alias("tag_count"))
        )
        board_table.upsert(top_tags(counts, LOCATION_KEYS, k))

    return for_each_batch(
        filter_countable(events).select(*LOCATION_KEYS, "taken", "tags"),
        upsert_leaderboard,
        run,
    )


def read_live_board(spark: SparkSession, path: str) -> DataFrame:
    """Read the leaderboard maintained by ``start_live_board``."""
    return _get_live_board_table(spark, path).read()


def _get_rankings_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, _RANKINGS_SCHEMA, WINDOW_KEY)


def _get_live_board_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, _LIVE_BOARD_SCHEMA, LOCATION_KEYS)


def _advance_windows(
    state: DataFrame, events: DataFrame, windows: Windows
) -> DataFrame:
    """Merge ``events`` into ``state``; return each location's current window counts and ``end``."""
    previous_uses = state.select(
        *LOCATION_KEYS, "taken", F.col("tag").alias("tags"), "uses"
    )
    combined = previous_uses.unionByName(events, allowMissingColumns=True)
    is_new = F.col("uses").isNull()
    end_offset = windows.offset + windows.length
    end = (
        floor_to_multiple(F.max("taken") - end_offset, windows.slide)
        + end_offset
        + windows.slide
    )
    window_ends = combined.groupBy(*LOCATION_KEYS).agg(
        end.alias("end"), F.bool_or(is_new).alias("touched")
    )
    in_window = F.col("taken") >= F.col("end") - windows.length
    return (
        explode_tags(
            join_null_safe(combined, window_ends, LOCATION_KEYS).filter(in_window)
        )
        .groupBy(*LOCATION_KEYS, "tag", "taken", "end", "touched")
        .agg(F.sum(F.when(is_new, 1).otherwise(F.col("uses"))).alias("uses"))
    )
