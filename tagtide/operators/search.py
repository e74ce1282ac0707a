"""Run the photo search against a catalog for all areas at once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.operators import baskets
from tagtide.operators.events import filter_valid_time
from tagtide.operators.ordering import with_row_number
from tagtide.operators.spatial import with_covering_areas, join_within_radius
from tagtide.storage.scratch import materialize

_COORDINATE_COLUMNS = ("latitude", "longitude")
_DETAIL_COLUMNS = ("photo_id", "owner", "tags", "date_taken")


def find_matching_photos(catalog: DataFrame, areas: DataFrame) -> DataFrame:
    """Return photos matching each area's radius and geo context, taken at or after its ``cursor``."""
    # Once all cursors have advanced, this lower bound lets the scan skip most of the catalog.
    (min_cursor,) = areas.agg(F.min("cursor")).first()
    recent_photos = catalog.filter(F.col("date_taken") >= F.lit(min_cursor))
    photos = recent_photos.select(
        *_COORDINATE_COLUMNS,
        *_DETAIL_COLUMNS,
        F.col("geo_context").alias("own_context")
    )
    is_match = (F.col("own_context") == F.col("geo_context")) & (
        F.col("date_taken") >= F.col("cursor")
    )
    return join_within_radius(filter_valid_time(photos), areas).filter(is_match)


def with_result_number(matches: DataFrame) -> DataFrame:
    """Number each area's search matches as ``result_no``, oldest photo first."""
    results = matches.select("area_id", *_DETAIL_COLUMNS, "distance_km")
    numbered = with_row_number(
        results, ["area_id"], ["date_taken", "photo_id"], "result_no"
    )
    return numbered.select("area_id", "result_no", *_DETAIL_COLUMNS, "distance_km")


def shared_photos(catalog: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the shared photo count and Jaccard similarity for pairs of overlapping areas.

    Photos covered by the same set of areas are pre-aggregated before pairs are generated, so the
    number of pairs depends on how the circles overlap rather than on the number of photos.
    """
    covered_photos = with_covering_areas(catalog.select(*_COORDINATE_COLUMNS), areas)
    area_sets = materialize(baskets.build_baskets(covered_photos, F.col("area_ids")))
    pairs = baskets.with_item_counts(
        baskets.pair_counts(area_sets), baskets.item_counts(area_sets)
    )
    return pairs.select(
        F.col("a").alias("area_id"),
        F.col("b").alias("other_area_id"),
        F.col("together").alias("shared_photos"),
        (F.col("together") / baskets.union_weight()).alias("overlap_share"),
    )
