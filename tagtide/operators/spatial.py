"""Exact spatial joins between photos and search areas.

Each join builds a grid index of candidate areas per cell, then joins the photos on the cell key, so
distances are computed only to the few nearby areas. The index is materialized so that Spark knows
its size and shuffles the photos only if the index is too large to broadcast.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions import grid
from tagtide.functions.evaluation import evaluate_once
from tagtide.functions.geo import (
    KM_PER_DEGREE,
    distance_km,
    max_longitude_delta,
    is_valid_coordinate,
    parse_degrees,
)
from tagtide.storage.scratch import Workspace, materialize, materialize_with_metric

_CELL_KEYS = ["row", "column"]
_CIRCLE_COLUMNS = ("area_id", "centre_lat", "centre_lon", "radius_km")
_ROUNDING_MARGIN_DEGREES = 1e-6
_FINEST_CIRCLE_LEVEL = 3
_MAX_CELLS_PER_CIRCLE = 1200
_FINEST_NEAREST_LEVEL = 6
_DISTANCES_PER_PHOTO = 8


def filter_valid_coordinates(photos: DataFrame) -> DataFrame:
    """Return the photos with a valid ``latitude`` and ``longitude``."""
    return photos.filter(is_valid_coordinate(F.col("latitude"), F.col("longitude")))


def join_within_radius(photos: DataFrame, areas: DataFrame) -> DataFrame:
    """Join photos to the areas that cover them, returning both sides' columns and ``distance_km``."""
    grid_index = _build_grid_index(areas)
    cell_size = F.explode(F.lit(grid_index.sizes).cast("array<double>"))
    probes = (
        filter_valid_coordinates(photos)
        .filter(grid_index.in_bounds)
        .withColumn("size", cell_size)
    )
    return (
        _with_cell(probes, F.col("size"))
        .join(grid_index.cells, ["size", *_CELL_KEYS])
        .withColumn("distance_km", _distance_to(F.struct(*_CIRCLE_COLUMNS)))
        .filter(F.col("distance_km") <= F.col("radius_km"))
        .select(*photos.columns, *areas.columns, "distance_km")
    )


def with_covering_areas(photos: DataFrame, areas: DataFrame) -> DataFrame:
    """Add the ``area_ids`` of all areas that cover each photo, dropping photos with none."""
    grid_index = _build_grid_index(areas)
    circles = _collect_circles_per_cell(grid_index.cells, ["size", *_CELL_KEYS])
    covering_circles = F.filter(
        "circles", lambda circle: _distance_to(circle) <= circle["radius_km"]
    )
    empty_ids = F.array().cast("array<bigint>")
    area_ids = F.concat("area_ids", F.coalesce(covering_circles["area_id"], empty_ids))
    photos_with_areas = (
        filter_valid_coordinates(photos)
        .filter(grid_index.in_bounds)
        .withColumn("area_ids", empty_ids)
    )
    for cell_size in grid_index.sizes:
        joined = _with_cell(photos_with_areas, cell_size).join(
            circles.filter(F.col("size") == cell_size), _CELL_KEYS, "left"
        )
        photos_with_areas = joined.select(
            *photos.columns, evaluate_once(area_ids).alias("area_ids")
        )
    return photos_with_areas.filter(F.size("area_ids") > 0)


def nearest_centres(photos: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each photo's nearest area at any distance, and whether it is ``covered`` by any area."""

    def to_distance_struct(circle: Column) -> Column:
        area_fields = (circle[field].alias(field) for field in ("area_id", "radius_km"))
        return F.struct(_distance_to(circle).alias("distance_km"), *area_fields)

    photos = filter_valid_coordinates(photos).select(
        "photo_id", "latitude", "longitude"
    )
    with Workspace() as workspace:
        candidates, cell_size = _candidate_areas_per_cell(
            photos, _parse_centres(areas), workspace
        )
        circles = _collect_circles_per_cell(candidates, _CELL_KEYS)
    is_covered = F.exists(
        "measured", lambda area: area["distance_km"] <= area["radius_km"]
    )
    return (
        _with_cell(photos, cell_size)
        .join(circles, _CELL_KEYS)
        .withColumn("measured", F.transform("circles", to_distance_struct))
        .withColumn("nearest", F.array_min("measured"))
        .select(
            "photo_id",
            "nearest.area_id",
            "nearest.distance_km",
            is_covered.alias("covered"),
        )
    )


class _GridIndex(NamedTuple):
    """The grid ``cells`` covering each area, the cell ``sizes``, and a bounding-box photo filter."""

    cells: DataFrame
    sizes: list[float]
    in_bounds: Column


def _build_grid_index(areas: DataFrame) -> _GridIndex:
    cell_size = F.col("size")
    grid_rows = F.sequence(
        grid.grid_row(F.col("south"), cell_size),
        grid.grid_row(F.col("north"), cell_size),
    )
    grid_columns = grid.grid_columns_between(F.col("west"), F.col("east"), cell_size)
    cells, (cell_sizes, south, north, west, east) = materialize_with_metric(
        _bounding_boxes(_parse_centres(areas))
        .withColumn("row", F.explode(grid_rows))
        .withColumn("column", F.explode(grid_columns)),
        F.struct(
            F.collect_set(cell_size),
            F.min("south"),
            F.max("north"),
            F.min("west"),
            F.max("east"),
        ),
    )
    in_bounds = F.col("latitude").between(south, north)
    if cell_sizes and west > -180 and east < 180:
        in_bounds &= F.col("longitude").between(west, east)
    return _GridIndex(cells, cell_sizes, in_bounds)


def _collect_circles_per_cell(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Collect ``circles`` into one row per cell to avoid regrouping the photos after the join."""
    return materialize(
        cells.groupBy(keys).agg(
            F.collect_list(F.struct(*_CIRCLE_COLUMNS)).alias("circles")
        )
    )


def _parse_centres(areas: DataFrame) -> DataFrame:
    centre_columns = {
        "centre_lat": parse_degrees(F.col("lat")),
        "centre_lon": parse_degrees(F.col("lon")),
    }
    return areas.withColumns(centre_columns).filter(
        is_valid_coordinate(F.col("centre_lat"), F.col("centre_lon"))
    )


def _distance_to(circle: Column) -> Column:
    centre = circle["centre_lat"], circle["centre_lon"]
    return distance_km(*centre, F.col("latitude"), F.col("longitude"))


def _with_cell(photos: DataFrame, cell_size: Column | float) -> DataFrame:
    return photos.withColumns(
        {
            "row": grid.grid_row(F.col("latitude"), cell_size),
            "column": grid.grid_column(F.col("longitude"), cell_size),
        }
    )


def _bounding_boxes(centres: DataFrame) -> DataFrame:
    """Add each circle's bounding box and the smallest cell ``size`` within the cell count limit."""
    latitude = F.col("centre_lat")
    longitude = F.col("centre_lon")
    lat_delta = F.least(
        F.col("radius_km") / KM_PER_DEGREE + _ROUNDING_MARGIN_DEGREES, F.lit(180.0)
    )
    lon_delta = max_longitude_delta(latitude, lat_delta)
    cell_sizes = [
        grid.cell_size_degrees(level) for level in range(_FINEST_CIRCLE_LEVEL, -1, -1)
    ]
    eligible_sizes = [
        F.when(
            (2 * lat_delta / cell_size + 1) * (2 * lon_delta / cell_size + 1)
            <= _MAX_CELLS_PER_CIRCLE,
            cell_size,
        )
        for cell_size in cell_sizes
    ]
    return centres.filter(F.col("radius_km") >= 0).withColumns(
        {
            "south": latitude - lat_delta,
            "north": latitude + lat_delta,
            "west": longitude - lon_delta,
            "east": longitude + lon_delta,
            "size": F.coalesce(*eligible_sizes),
        }
    )


def _candidate_areas_per_cell(
    photos: DataFrame, centres: DataFrame, workspace: Workspace
) -> tuple[DataFrame, float]:
    """Find the areas that could be nearest to, or cover, a point in each cell that has photos.

    All areas start as candidates for the whole globe. Cells are subdivided, inheriting only their
    parent's unpruned candidates, until few distance computations per photo remain. The photos are
    scanned once and aggregated into counts per finest-level cell.
    """
    photo_cells = _with_cell(photos, grid.cell_size_degrees(_FINEST_NEAREST_LEVEL))
    cell_counts = workspace.save(photo_cells.groupBy(*_CELL_KEYS).count())
    candidates = centres.select(*_CIRCLE_COLUMNS).withColumns(
        {"row": F.lit(0), "column": F.lit(0)}
    )
    num_rows = grid.TOP_LEVEL_ROWS
    num_columns = grid.TOP_LEVEL_COLUMNS
    for level in range(_FINEST_NEAREST_LEVEL + 1):
        cell_size, scale_factor = grid.cell_size_degrees(
            level
        ), grid.SUBDIVISION_FACTOR ** (_FINEST_NEAREST_LEVEL - level)
        cell_keys = (
            F.floor(F.col(axis) / scale_factor).alias(axis) for axis in _CELL_KEYS
        )
        occupied_cells = cell_counts.groupBy(*cell_keys).agg(
            F.sum("count").alias("photos")
        )
        child_candidates = _split_cells(
            candidates.drop("photos", "leads"), num_rows, num_columns
        )
        mean_candidate_count = F.sum("photos") / F.sum(
            F.when(F.col("leads"), F.col("photos"))
        )
        candidates, distances_per_photo = workspace.save_measured(
            _prune_candidate_areas(
                workspace.save(child_candidates.join(occupied_cells, _CELL_KEYS)),
                cell_size,
            ),
            mean_candidate_count,
        )
        if distances_per_photo is None or distances_per_photo <= _DISTANCES_PER_PHOTO:
            break
        num_rows = num_columns = grid.SUBDIVISION_FACTOR
    return candidates, cell_size


def _split_cells(cells: DataFrame, num_rows: int, num_columns: int) -> DataFrame:
    for axis, num_splits in zip(_CELL_KEYS, (num_rows, num_columns)):
        first_index = F.col(axis).cast("long") * num_splits
        cells = cells.withColumn(
            axis, F.explode(F.sequence(first_index, first_index + num_splits - 1))
        )
    return cells


def _prune_candidate_areas(candidates: DataFrame, cell_size: float) -> DataFrame:
    """Prune areas by the triangle inequality. ``leads`` flags the one nearest each cell's centre."""
    cell_radius = (cell_size / math.sqrt(2) + _ROUNDING_MARGIN_DEGREES) * KM_PER_DEGREE
    cell_centre = grid.cell_center(F.col("row"), F.col("column"), cell_size)
    centre_distance = distance_km(
        F.col("centre_lat"), F.col("centre_lon"), *cell_centre
    )
    with_distance = candidates.withColumn("gap", centre_distance)
    nearest_per_cell = with_distance.groupBy(*_CELL_KEYS).agg(
        F.min("gap").alias("best_gap"), F.min_by("area_id", "gap").alias("leader")
    )
    may_be_nearest = F.col("gap") <= F.col("best_gap") + 2 * cell_radius
    may_cover = F.col("gap") <= F.col("radius_km") + cell_radius
    return (
        with_distance.join(nearest_per_cell, _CELL_KEYS)
        .filter(may_be_nearest | may_cover)
        .select(
            *candidates.columns, (F.col("area_id") == F.col("leader")).alias("leads")
        )
    )
