"""Build tag profiles for locations and find similar locations by cosine similarity."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators.cosine import nearest_vectors
from tagtide.operators.events import explode_distinct_tags, filter_has_location
from tagtide.operators.joins import join_totals
from tagtide.schemas import LOCATION_KEYS
from tagtide.settings import TOP_K
from tagtide.storage.scratch import materialize


class Profiles(NamedTuple):
    """The ``locations``, each assigned an ``id`` in sort order, and the tag ``weights`` per id."""

    locations: DataFrame
    weights: DataFrame


def build_normalised_profiles(events: DataFrame, min_locations: int = 1) -> Profiles:
    """Build each location's L2-normalised ``weight`` vector from its event counts per tag.

    Only tags that occur in at least ``min_locations`` locations are included.
    """
    tag_counts = (
        explode_distinct_tags(filter_has_location(events))
        .groupBy(*LOCATION_KEYS, "tag")
        .agg(F.count("*").alias("uses"))
    )
    tag_counts = materialize(tag_counts)
    if min_locations > 1:
        common_tags = (
            tag_counts.groupBy("tag").count().filter(F.col("count") >= min_locations)
        )
        tag_counts = join_totals(tag_counts, common_tags, "tag", "left_semi")
    locations = materialize(
        tag_counts.groupBy(*LOCATION_KEYS)
        .agg(F.sqrt(F.sum(F.pow("uses", 2))).alias("length"))
        .orderBy(*LOCATION_KEYS)
        .withColumn("id", F.monotonically_increasing_id())
    )
    weight = (F.col("uses") / F.col("length")).alias("weight")
    weights = tag_counts.join(locations, list(LOCATION_KEYS)).select(
        "id", "tag", weight
    )
    return Profiles(locations.select("id", *LOCATION_KEYS), materialize(weights))


def find_similar_locations(events: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each location's top ``k`` neighbours by cosine similarity, among those sharing a tag."""
    locations, weights = build_normalised_profiles(events)
    other_location_keys = [f"other_{part}" for part in LOCATION_KEYS]
    return (
        nearest_vectors(weights, k)
        .join(locations, "id")
        .join(locations.toDF("other", *other_location_keys), "other")
        .select(*LOCATION_KEYS, "place", *other_location_keys, "similarity")
    )
