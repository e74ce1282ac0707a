"""Default Spark configuration for the jobs. User settings always take precedence."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Unlike the legacy default, this timestamp type has statistics that let a scan skip row groups.
TABLE_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Keep state off-heap in RocksDB with changelog checkpointing. Disable row count tracking, which
# adds a read to every write. Merge session windows locally before the shuffle.
_STREAM_DEFAULTS = {
    **TABLE_DEFAULTS,
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# In update mode, no-data micro-batches emit nothing and state eviction can wait for the next input.
UPDATE_DEFAULTS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def get_stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the streaming defaults. Local mode uses one state partition per core instead of 200."""
    cores = str(spark.sparkContext.defaultParallelism)
    return _STREAM_DEFAULTS | ({_SHUFFLE_PARTITIONS: cores} if is_local(spark) else {})


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``defaults`` to unset config keys for the duration of a ``with`` block."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
