"""Aggregation and sampling helpers for tables with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One salt per bit of a long bitmask. Adaptive query execution can split the salted joins further.
NUM_SALTS = 64


def salt_bucket(spread: Column) -> Column:
    """Hash ``spread`` to a salt bucket. ``spread`` must vary within a group."""
    return F.pmod(F.xxhash64(spread), F.lit(NUM_SALTS)).cast("int")


def salt_bitmask() -> Column:
    """Aggregate the ``salt`` column into the bitmask ``salts``."""
    return F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts")


def replicate_per_salt(groups: DataFrame) -> DataFrame:
    """Replicate each row once per set bit in ``salts``, so small groups get few copies."""
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)), lambda n: F.getbit("salts", n) == 1
    )
    return groups.withColumn("salt", F.explode(used_salts)).drop("salts")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    spread: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows, keeping only groups that satisfy ``having``.

    Unlike a window function, this never collects a group in one task: it aggregates map-side and
    attaches the results with a salted join. Keys must not be null. ``df`` is read twice.
    """
    salted = df.withColumn("salt", salt_bucket(spread))
    groups = salted.groupBy(*keys).agg(*aggregates, salt_bitmask())
    if having is not None:
        groups = groups.filter(having)
    return salted.join(replicate_per_salt(groups), [*keys, "salt"]).drop("salt")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the corpus.

    The join strategy is then the same at every size, so a sample run reflects a full run's cost.
    """
    return df.hint("merge")


def in_hash_sample(key: Column, fraction: float) -> Column:
    """Return true for about ``fraction`` of all keys, deterministically across tables and runs."""
    scale = 1 << 52
    return F.pmod(F.xxhash64(F.lit("draw"), key), F.lit(scale)) < fraction * scale
