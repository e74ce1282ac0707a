"""Item co-occurrence counts. A basket is a sorted ``items`` array with a ``weight``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE = 32


def build_baskets(
    df: DataFrame, items: Column, weight: Column | None = None, keys: Sequence[str] = ()
) -> DataFrame:
    """Build one basket per distinct non-empty item set, so duplicates are exploded only once."""
    total_weight = F.count("*") if weight is None else F.sum(weight)
    baskets = df.groupBy(*keys, F.sort_array(items).alias("items")).agg(
        total_weight.alias("weight")
    )
    return baskets.filter(F.size("items") > 0)


def item_counts(baskets: DataFrame) -> DataFrame:
    """Return each ``item`` with the total weight of its baskets as ``uses``."""
    items = baskets.select(F.explode("items").alias("item"), "weight")
    return items.groupBy("item").agg(F.sum("weight").alias("uses"))


def filter_basket_items(baskets: DataFrame, allowed_items: DataFrame) -> DataFrame:
    """Remove the items not in ``allowed_items`` from each distinct basket."""
    return (
        baskets.withColumn("basket", F.unhex(F.sha2(F.to_json("items"), 224)))
        .select("basket", "weight", F.explode("items").alias("item"))
        .join(allowed_items, "item", "left_semi")
        .groupBy("basket", "weight")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .select("items", "weight")
    )


def pair_counts(baskets: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum basket weights as ``together`` for each co-occurring item pair ``a`` < ``b``.

    No row explodes into more than ``TILE`` x ``TILE`` pairs: larger baskets are first split into
    tiles and distributed across the cluster. Map-side aggregation ensures that a hot item or pair
    is shuffled only once per task.
    """
    size = F.size("items")
    small_baskets = baskets.filter(size.between(2, TILE)).select(
        *keys, F.col("items").alias("left"), F.col("items").alias("right"), "weight"
    )
    tiles = (
        baskets.filter(size > TILE)
        .withColumn("left_at", F.explode(F.sequence(F.lit(1), size, F.lit(TILE))))
        .withColumn("right_at", F.explode(F.sequence("left_at", size, F.lit(TILE))))
        .groupBy(
            *keys,
            F.slice("items", F.col("left_at"), TILE).alias("left"),
            F.slice("items", F.col("right_at"), TILE).alias("right"),
        )
        .agg(F.sum("weight").alias("weight"))
    )
    return (
        small_baskets.unionByName(tiles)
        .withColumn("a", F.explode("left"))
        .withColumn("b", F.explode("right"))
        .filter(F.col("a") < F.col("b"))
        .groupBy(*keys, "a", "b")
        .agg(F.sum("weight").alias("together"))
    )


def with_item_counts(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the individual counts of both items as ``a_uses`` and ``b_uses``."""
    for side in ("a", "b"):
        pairs = pairs.join(
            counts.withColumnsRenamed({"item": side, "uses": f"{side}_uses"}), side
        )
    return pairs


def union_weight() -> Column:
    """Return the total weight of the baskets that contain at least one item of a pair."""
    return F.col("a_uses") + F.col("b_uses") - F.col("together")
