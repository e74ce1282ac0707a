"""Hierarchical spatial grid for turning distance predicates into equi-joins on cells.

Level 0 has 45-degree cells, and each subsequent level subdivides every cell into 8 by 8. Rows are
indexed from the south pole and columns from the antimeridian.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SUBDIVISION_FACTOR = 8
TOP_LEVEL_ROWS = 4
TOP_LEVEL_COLUMNS = 8


def cell_size_degrees(level: int) -> float:
    """Return the side length, in degrees, of a cell at ``level``."""
    return 180 / TOP_LEVEL_ROWS / SUBDIVISION_FACTOR**level


def grid_row(latitude: Column, size: Column | float) -> Column:
    """Return the row index for cells of ``size`` degrees, clamping latitudes beyond the poles."""
    last_row = F.floor(F.lit(180.0) / size) - 1
    return F.greatest(F.least(F.floor((latitude + 90) / size), last_row), F.lit(0))


def grid_column(longitude: Column, size: Column | float) -> Column:
    """Return the column index for cells of ``size`` degrees, wrapping at the antimeridian."""
    return F.pmod(F.floor((longitude + 180) / size), _num_grid_columns(size))


def grid_columns_between(west: Column, east: Column, size: Column | float) -> Column:
    """Return column indices from ``west`` to ``east``; either may lie past the antimeridian."""
    first = F.floor((west + 180) / size)
    last = F.floor((east + 180) / size)
    unwrapped_columns = F.sequence(
        first, F.least(last, first + _num_grid_columns(size) - 1)
    )
    return F.transform(
        unwrapped_columns, lambda column: F.pmod(column, _num_grid_columns(size))
    )


def cell_center(row: Column, column: Column, size: float) -> tuple[Column, Column]:
    """Return the latitude and longitude of a cell's center."""
    return (row + 0.5) * size - 90, (column + 0.5) * size - 180


def _num_grid_columns(size: Column | float) -> Column:
    return F.floor(F.lit(360.0) / size)
