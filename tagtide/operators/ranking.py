"""Top-k and first-row selection. Both apply a map-side limit before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.settings import TOP_K


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int = TOP_K
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the limit on the map side, so a task shuffles at most ``k`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def top_tags(
    counts: DataFrame, keys: Sequence[str], k: int = TOP_K, by: str = "tag_count"
) -> DataFrame:
    """Return each group's ``k`` tags with the highest ``by`` value, breaking ties by tag.

    The output has the key columns first, then ``place``, then the remaining columns.
    """
    non_key_columns = [column for column in counts.columns if column not in keys]
    return top_per_group(counts, keys, [F.desc(by), "tag"], k).select(
        *keys, "place", *non_key_columns
    )


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on ``key``, keeping the first row by ``order_by``."""
    return top_per_group(df, [key], order_by, 1).drop("place")
