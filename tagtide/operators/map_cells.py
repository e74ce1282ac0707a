"""Aggregate photos by their own coordinates on a 0.01-degree map grid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.times import to_utc_date
from tagtide.operators import graphs
from tagtide.operators.events import filter_valid_time, explode_tags
from tagtide.operators.ranking import top_tags
from tagtide.operators.spatial import filter_valid_coordinates
from tagtide.settings import TOP_K
from tagtide.storage.scratch import materialize

CELLS_PER_DEGREE = 100

_CELL_KEYS = ["cell_y", "cell_x"]
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def with_map_cell(
    photos: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Filter to photos with valid coordinates and add ``cell_y`` and ``cell_x``."""
    return filter_valid_coordinates(photos).withColumns(
        {
            cell_key: F.floor(F.col(coordinate) * cells_per_degree).cast("int")
            for cell_key, coordinate in zip(_CELL_KEYS, ("latitude", "longitude"))
        }
    )


def cell_top_tags(photos: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` most frequent tags per day and cell."""
    keys = ["taken_day", *_CELL_KEYS]
    dated_photos = filter_valid_time(with_map_cell(photos)).withColumn(
        "taken_day", to_utc_date(F.col("taken"))
    )
    counts = (
        explode_tags(dated_photos)
        .groupBy(*keys, "tag")
        .agg(F.count("*").alias("tag_count"))
    )
    return top_tags(counts, keys, k)


def hotspots(photos: DataFrame, min_photos: int = 5) -> DataFrame:
    """Cluster adjacent cells with at least ``min_photos`` each; return first cell, size and centroid."""
    sums = [F.sum(name).alias(name) for name in ("photos", "latitude", "longitude")]
    cells = (
        with_map_cell(photos)
        .withColumn("photos", F.lit(1))
        .groupBy(*_CELL_KEYS)
        .agg(*sums)
    )
    dense_cells = materialize(
        cells.filter(F.col("photos") >= min_photos).withColumn("node", _square_id())
    )
    components = graphs.connected_components(_link_adjacent_squares(dense_cells))
    clusters = (
        dense_cells.join(components, "node", "left")
        .groupBy(F.coalesce("component", "node"))
        .agg(
            F.min(F.struct(*_CELL_KEYS)).alias("first"),
            F.count("*").alias("cells"),
            *sums
        )
    )
    centroid = [
        (F.col(name) / F.col("photos")).alias(name)
        for name in ("latitude", "longitude")
    ]
    return clusters.select("first.*", "cells", "photos", *centroid)


def _square_id() -> Column:
    """Return the id of a cell's 2x2 square, whose cells are all adjacent and can share one node."""
    return F.shiftleft(F.shiftright("cell_y", 1).cast("long"), 32) + F.shiftright(
        "cell_x", 1
    )


def _link_adjacent_squares(dense_cells: DataFrame) -> DataFrame:
    y, x = map(F.col, _CELL_KEYS)
    neighbours = [
        F.struct((y + dy).alias("cell_y"), (x + dx).alias("cell_x"))
        for dy, dx in _FORWARD_NEIGHBOUR_OFFSETS
    ]
    return (
        dense_cells.select(F.col("node").alias("a"), F.inline(F.array(*neighbours)))
        .join(dense_cells.select(*_CELL_KEYS, F.col("node").alias("b")), _CELL_KEYS)
        .filter(F.col("a") != F.col("b"))
    )
