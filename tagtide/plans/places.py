"""Geospatial queries on the photo catalog and its coverage by search areas."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import map_cells, search, spatial
from tagtide.operators.cursors import with_cursor
from tagtide.sources.datasets import read_table


def search_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's search results since its cursor, numbered oldest first."""
    areas = with_cursor(
        _read_areas(spark, data_dir), read_table(spark, data_dir, "area_cursors")
    )
    return search.with_result_number(
        search.find_matching_photos(_read_catalog(spark, data_dir), areas)
    )


def area_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the photos shared by each pair of overlapping search areas."""
    return search.shared_photos(
        _read_catalog(spark, data_dir), _read_areas(spark, data_dir)
    )


def nearest_search_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each photo's nearest search centre and flag whether any area covers the photo."""
    return spatial.nearest_centres(
        _read_catalog(spark, data_dir), _read_areas(spark, data_dir)
    )


def grid_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top five tags per grid cell, using each photo's own coordinates."""
    return map_cells.cell_top_tags(_read_catalog(spark, data_dir))


def photo_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of photo-dense grid cells as candidate search areas."""
    return map_cells.hotspots(_read_catalog(spark, data_dir))


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "photo_catalog")


def _read_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_areas")
