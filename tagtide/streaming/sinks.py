"""Streaming sinks. Every query is checkpointed and tolerates a replayed batch."""

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagtide.schemas import BATCH_COLUMN
from tagtide.session import UPDATE_DEFAULTS, session_defaults, get_stream_defaults
from tagtide.storage import files
from tagtide.storage.upserts import KeyedTable


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    Without ``trigger_seconds``, the query processes the available data and then stops.
    """

    checkpoint: str
    trigger_seconds: int | None = None

    def beside(self, output: str) -> "StreamRun":
        """Copy these settings for another output of the job, which needs its own checkpoint."""
        return replace(
            self, checkpoint=posixpath.join(self.checkpoint, f"output-{output}")
        )


def append_to_parquet(
    rows: DataFrame, path: str, run: StreamRun, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append each finalized row to a Parquet table exactly once.

    The table is tied to one checkpoint. A new checkpoint is rejected because Spark would silently
    skip as many batches as the table already holds.
    """
    spark = rows.sparkSession
    _check_table_ownership(spark, path, run)
    writer = (
        rows.writeStream.outputMode("append").format("parquet").option("path", path)
    )
    return _start_query(spark, writer.partitionBy(*partition_by), run)


def make_batch_appender(
    spark: SparkSession, path: str, run: StreamRun, partition_by: Sequence[str] = ()
) -> Callable[[DataFrame, int], None]:
    """Return an idempotent function that appends a batch as the Parquet partition ``batch=N``."""
    _check_table_ownership(spark, path, run)
    files.make_dirs(spark, path)

    def append_batch(rows: DataFrame, batch_id: int) -> None:
        partition_dir = f"{BATCH_COLUMN}={batch_id}"
        writer = rows.write.partitionBy(*partition_by)
        if not files.exists(spark, posixpath.join(path, partition_dir)):
            files.AtomicDirectoryWriter(spark, path).commit(
                partition_dir, writer.parquet
            )

    return append_batch


def print_to_console(rows: DataFrame, run: StreamRun) -> StreamingQuery:
    """Print the complete result after each batch. Intended for inspecting small streams."""
    writer = (
        rows.writeStream.outputMode("complete")
        .format("console")
        .option("truncate", False)
    )
    return _start_query(rows.sparkSession, writer, run)


def upsert_into(rows: DataFrame, table: KeyedTable, run: StreamRun) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into ``table`` after each batch."""
    return for_each_batch(rows, lambda batch_df, _batch_id: table.upsert(batch_df), run)


def for_each_batch(
    rows: DataFrame, handler: Callable[[DataFrame, int], None], run: StreamRun
) -> StreamingQuery:
    """Call ``handler`` with each batch and its id. A restart may replay the last batch."""
    writer = rows.writeStream.outputMode("update").foreachBatch(handler)
    with session_defaults(rows.sparkSession, UPDATE_DEFAULTS):
        return _start_query(rows.sparkSession, writer, run)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def _check_table_ownership(spark: SparkSession, path: str, run: StreamRun) -> None:
    is_new_stream = not files.exists(spark, posixpath.join(run.checkpoint, "offsets"))
    output_globs = ("_spark_metadata/[0-9]*", f"{BATCH_COLUMN}=*")
    if is_new_stream and any(
        files.list_names(spark, path, pattern) for pattern in output_globs
    ):
        raise FileExistsError(
            f"{path} was written under another checkpoint; use a new table"
        )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, run: StreamRun
) -> StreamingQuery:
    if run.trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{run.trigger_seconds} seconds")
    # A query takes a snapshot of the session config when it starts.
    with session_defaults(spark, get_stream_defaults(spark)):
        return writer.option("checkpointLocation", run.checkpoint).start()
