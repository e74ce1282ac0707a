"""Replay a stored table through a streaming job, one batch at a time."""

import posixpath
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide.sources.datasets import stream_parquet
from tagtide.storage import files
from tagtide.storage.scratch import new_scratch_path

NUM_REPLAY_BATCHES = 3

_REPLAY_BATCH_COLUMN = "delivery"


def assign_ordered_batches(
    rows: DataFrame, sort_key: Column, num_batches: int = NUM_REPLAY_BATCHES
) -> Column:
    """Return batch numbers that split ``rows`` at approximate quantiles of a numeric ``sort_key``."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    bounds = rows.agg(F.percentile_approx(sort_key, quantiles, 100)).first()[0] or []
    return sum(((sort_key > bound).cast("int") for bound in bounds[:-1]), F.lit(0))


def assign_unordered_batches(
    rows: DataFrame, num_batches: int = NUM_REPLAY_BATCHES
) -> Column:
    """Return batch numbers that hash-partition ``rows`` on all columns."""
    return F.pmod(F.xxhash64(*rows.columns), F.lit(num_batches))


def replay(
    rows: DataFrame,
    batch_number: Column,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> list[StreamingQuery]:
    """Replay ``rows`` in ascending ``batch_number`` order and return the completed queries.

    After each batch arrives, ``start_query`` is called with a stream of the landing directory. It
    must start a query that resumes from its checkpoint and stops once it has caught up.
    """
    staged_batches = StagedBatches(rows, batch_number)

    def run_to_completion() -> StreamingQuery:
        query = start_query(staged_batches.stream())
        query.awaitTermination()
        return query

    return [run_to_completion() for _ in staged_batches.land_in_turn()] or [
        run_to_completion()
    ]


class StagedBatches:
    """Rows staged as files, partitioned by ``batch_number``, to be moved to a landing directory."""

    def __init__(self, rows: DataFrame, batch_number: Column):
        self._spark = rows.sparkSession
        self._schema = rows.schema.toDDL()
        scratch_dir = new_scratch_path(self._spark, "replay")
        self._waiting = posixpath.join(scratch_dir, "waiting")
        self._landed = posixpath.join(scratch_dir, "landed")
        rows.withColumn(_REPLAY_BATCH_COLUMN, batch_number).write.partitionBy(
            _REPLAY_BATCH_COLUMN
        ).parquet(self._waiting)
        files.make_dirs(self._spark, self._landed)

    def land_in_turn(self) -> Iterator[str]:
        """Move one batch per iteration to the landing directory, setting its file mtimes to now."""
        batch_dirs = files.list_paths(
            self._spark, self._waiting, f"{_REPLAY_BATCH_COLUMN}=*"
        )
        for batch_dir in sorted(
            batch_dirs, key=lambda path: int(path.rpartition("=")[2])
        ):
            files.touch(self._spark, files.list_paths(self._spark, batch_dir, "part-*"))
            files.move_into(self._spark, [batch_dir], self._landed)
            yield batch_dir

    def stream(self) -> DataFrame:
        return stream_parquet(self._spark, self._landed, self._schema)

    def read(self) -> DataFrame:
        """Read the rows currently in the landing directory."""
        return self._spark.read.schema(self._schema).parquet(
            self._landed, recursiveFileLookup=True
        )


def with_arrival_time(replayed_rows: DataFrame) -> DataFrame:
    """Set ``arrived_at`` to the modification time of each replayed row's source file."""
    return replayed_rows.withColumn(
        "arrived_at", F.col("_metadata.file_modification_time")
    )
