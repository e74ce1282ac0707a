"""A Parquet table for streaming upserts, with one segment directory per batch.

Batches are committed atomically, and upserts are idempotent from a reader's perspective. The table
supports a single writer at a time.
"""

import posixpath
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.storage import files

_SEGMENT_PREFIX = "batches-"
_MAX_MERGE_BYTES = 32 * 1024 * 1024
# Rewrite a segment only when merging nearly doubles its size, to keep total work near-linear.
_MAX_SEGMENT_MERGE_FRACTION = 0.6
# Parquet indexes min/max values per page, so a lookup in sorted data reads about this many rows.
_PAGE_ROWS = 1000


class _Segment(NamedTuple):
    """A directory containing the changes from batches ``first`` through ``last``."""

    first: int
    last: int

    @classmethod
    def named(cls, name: str) -> "_Segment":
        return cls(*map(int, name.removeprefix(_SEGMENT_PREFIX).split("-")))

    @property
    def name(self) -> str:
        return f"{_SEGMENT_PREFIX}{self.first}-{self.last}"


class KeyedTable:
    """A merge-on-read table in which a batch's rows for a key replace that key's earlier rows.

    An upsert writes only its own rows, so its cost does not grow with the table; reads select the
    latest batch per key. The last ``merge_width`` segments are eligible for automatic compaction
    if they total at most 32 MiB. Larger segments are left to ``compact`` to avoid blocking upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge_width: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = keys
        self._merge_width = merge_width
        self._writer = files.AtomicDirectoryWriter(spark, path)

    def exists(self) -> bool:
        return bool(self._segments())

    def history(self) -> DataFrame:
        """Read all rows with their ``batch``, including superseded ones, without a shuffle."""
        return self._scan(self._segments())

    def current(self, history: DataFrame) -> DataFrame:
        """Return the latest rows per key from ``history``, which may be pre-filtered by key."""
        return self._newest(history).drop("batch")

    def read(self) -> DataFrame:
        segments = self._segments()
        df = self._scan(segments)
        return self.current(df) if len(segments) > 1 else df.drop("batch")

    def upsert(self, df: DataFrame) -> int:
        """Write ``df`` as the next batch and return its batch ID."""
        segments = self._segments()
        batch_id = segments[-1].last + 1 if segments else 0
        self._merge_small_segments(segments)
        self._write(
            df.withColumn("batch", F.lit(batch_id).cast("long")),
            _Segment(batch_id, batch_id),
        )
        return batch_id

    def compact(self) -> None:
        """Compact all segments into one, sorted by key. Intended for use between runs."""
        if len(segments := self._segments()) > 1:
            self._merge(segments, segments)

    def _merge_small_segments(self, segments: list[_Segment]) -> None:
        candidates = segments[-self._merge_width :]
        if len(candidates) < self._merge_width:
            return
        sizes = [files.size(self._spark, path) for path in self._folders(candidates)]
        if sum(sizes) <= _MAX_MERGE_BYTES and max(
            sizes
        ) <= _MAX_SEGMENT_MERGE_FRACTION * sum(sizes):
            self._merge(candidates, segments)

    def _merge(self, to_merge: list[_Segment], active_segments: list[_Segment]) -> None:
        # Retain superseded segments until the next merge so in-flight reads can finish.
        self._writer.retire_all_but([segment.name for segment in active_segments])
        merged = _Segment(to_merge[0].first, to_merge[-1].last)
        self._write(self._newest(self._scan(to_merge)).orderBy(*self._keys), merged)

    def _segments(self) -> list[_Segment]:
        """List the segments not superseded by compaction, oldest first."""
        names = files.list_names(self._spark, self._path, f"{_SEGMENT_PREFIX}*")
        active_segments: list[_Segment] = []
        for segment in sorted(
            map(_Segment.named, names), key=lambda s: (s.first, -s.last)
        ):
            if not active_segments or segment.first > active_segments[-1].last:
                active_segments.append(segment)
        return active_segments

    def _folders(self, segments: list[_Segment]) -> list[str]:
        return [posixpath.join(self._path, segment.name) for segment in segments]

    def _scan(self, segments: list[_Segment]) -> DataFrame:
        reader = self._spark.read.schema(f"{self._schema}, batch bigint")
        return reader.parquet(*self._folders(segments))

    def _newest(self, df: DataFrame) -> DataFrame:
        batch_rank = F.rank().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("batch"))
        )
        return (
            df.withColumn("recency", batch_rank)
            .filter(F.col("recency") == 1)
            .drop("recency")
        )

    def _write(self, df: DataFrame, segment: _Segment) -> None:
        writer = df.write.option("parquet.page.row.count.limit", _PAGE_ROWS)
        self._writer.commit(segment.name, writer.parquet)
