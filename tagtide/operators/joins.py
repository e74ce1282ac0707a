"""Join helpers for null keys, skewed keys and inputs of very different sizes."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
ROW_OVERHEAD_BYTES = 64
_MAX_RANGES = 48
_PREFIX_LENGTHS = range(1, 21)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping the key columns of ``left``."""
    aliases = {key: f"right_{key}" for key in keys}
    conditions = (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    joined = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*aliases.values())


def join_totals(
    df: DataFrame, totals: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate grouped by ``key``, allowing hot keys to be split across tasks.

    A plain equi-join would reuse the aggregate's partitioning, but adaptive execution splits a
    skewed partition only if both sides come straight from a shuffle. Null-safe keys ensure that.
    """
    return join_null_safe(df, totals, [key], how)


def filter_by_batch_keys(
    table: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Semi-join a large ``table`` to the keys in ``batch``. The first key must not be null.

    The batch's ranges of the first key are computed eagerly and pushed down to the scan, so a table
    sorted by that key benefits from data skipping. If the batch's keys fit in ``broadcast_limit``
    bytes, they are broadcast to avoid shuffling the table.
    """
    batch_keys = batch.select(*keys)
    ranges = _key_ranges(batch_keys)
    if not ranges:
        return table.limit(0)
    range_filter = _any_of(
        [F.col(keys[0]).between(low, high) for low, high, _ in ranges]
    )
    can_broadcast = sum(size for _, _, size in ranges) <= broadcast_limit
    batch_keys = F.broadcast(batch_keys) if can_broadcast else batch_keys.distinct()
    return join_null_safe(table.filter(range_filter), batch_keys, keys, "left_semi")


def _key_ranges(keys_df: DataFrame) -> list[tuple]:
    """Return a few ``(min, max, size in bytes)`` ranges that cover the first column.

    Keys are grouped by the longest prefix that yields roughly ``_MAX_RANGES`` groups or fewer.
    Consecutive ids then share a range, and an old outlier gets its own instead of widening theirs.
    """
    key = F.col(keys_df.columns[0])
    length = F.explode(F.lit([0, *_PREFIX_LENGTHS])).alias("length")
    prefix = F.left(key.cast("string"), F.col("length"))
    prefix_counts = (
        keys_df.select(key, length)
        .groupBy("length")
        .agg(F.approx_count_distinct(prefix))
    )
    prefix_length = max(
        (n for n, count in prefix_counts.collect() if count <= _MAX_RANGES), default=0
    )
    row_bytes = F.octet_length(F.concat_ws("", *keys_df.columns)) + ROW_OVERHEAD_BYTES
    grouped = keys_df.groupBy(F.left(key.cast("string"), F.lit(prefix_length)))
    return [
        row[1:]
        for row in grouped.agg(F.min(key), F.max(key), F.sum(row_bytes)).collect()
    ]


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions with OR as a balanced tree, keeping plans and Parquet filters shallow."""
    if len(conditions) == 1:
        return conditions[0]
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])
