"""Spatial joins, checked against a brute-force photo-to-centre distance matrix."""

from random import Random

import numpy as np
import pytest

from tagtide import schemas
from tagtide.functions.geo import EARTH_RADIUS_KM
from tagtide.operators.spatial import (
    nearest_centres,
    with_covering_areas,
    join_within_radius,
)
from tests.rows import make_df, collect_sorted

EDGE_CASE_COORDINATES = [
    (0, 0),
    (89.9, 0),
    (-89.9, 70),
    (-20, 180),
    (70, -180),
    (45, 45),
]


def make_random_coordinates(rng, count):
    coordinates = []
    for _ in range(count):
        (latitude, longitude), stddev = rng.choice(EDGE_CASE_COORDINATES), rng.choice(
            [0.05, 0.5, 60]
        )
        latitude = min(90, max(-90, rng.gauss(latitude, stddev)))
        coordinates.append(
            (latitude, (rng.gauss(longitude, 3 * stddev) + 180) % 360 - 180)
        )
    return coordinates


def to_unit_vectors(coordinates):
    lat, lon = np.radians(coordinates).T
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )


@pytest.fixture(scope="module")
def globe(spark):
    """Return photos, areas, their distance matrix and a mask of the pairs within the radius."""
    rng = Random(5)
    coordinates = make_random_coordinates(rng, 1500)
    centres = [
        centre for centre in make_random_coordinates(rng, 300) if abs(centre[0]) < 90
    ]
    radii = rng.choices([1, 10, 150, 3000], [20, 70, 9, 1], k=len(centres))
    photos_df = make_df(
        spark,
        [(photo_id, *point) for photo_id, point in enumerate(coordinates)],
        "photo_id int, latitude double, longitude double",
    )
    area_rows = [
        (area_id, *map(str, centre), radii[area_id], 2)
        for area_id, centre in enumerate(centres)
    ]
    chord_lengths = np.linalg.norm(
        to_unit_vectors(coordinates)[:, None] - to_unit_vectors(centres), axis=2
    )
    distances = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chord_lengths / 2, 1))
    return (
        photos_df,
        make_df(spark, area_rows, schemas.AREAS),
        distances,
        distances <= radii,
    )


def test_radius_join_matches_brute_force(globe):
    photos_df, areas_df, distances, within_radius = globe
    actual = collect_sorted(
        join_within_radius(photos_df, areas_df), "photo_id", "area_id", "distance_km"
    )
    assert actual == [
        (*pair, pytest.approx(distances[pair]))
        for pair in zip(*within_radius.nonzero())
    ]


def test_lists_all_covering_areas_regardless_of_radius(globe):
    photos_df, areas_df, _, within_radius = globe
    actual = collect_sorted(
        with_covering_areas(photos_df, areas_df), "photo_id", "area_ids"
    )
    expected = [
        (photo_id, list(row.nonzero()[0]))
        for photo_id, row in enumerate(within_radius)
        if row.any()
    ]
    assert [(photo_id, sorted(area_ids)) for photo_id, area_ids in actual] == expected


def test_assigns_nearest_centre_regardless_of_distance(globe):
    photos_df, areas_df, distances, within_radius = globe
    assert collect_sorted(nearest_centres(photos_df, areas_df)) == [
        (
            photo_id,
            row.argmin(),
            pytest.approx(row.min()),
            within_radius[photo_id].any(),
        )
        for photo_id, row in enumerate(distances)
    ]


def test_invalid_centre_matches_no_photos(spark, globe):
    photos_df = globe[0]
    areas_df = make_df(spark, [(1, "NaN", "1d", 10, 2)], schemas.AREAS)
    assert join_within_radius(photos_df, areas_df).isEmpty()
    assert with_covering_areas(photos_df, areas_df).isEmpty()
    assert nearest_centres(photos_df, areas_df).isEmpty()


def test_radius_larger_than_earth_matches_all_photos(spark, globe):
    photos_df = globe[0]
    areas_df = make_df(spark, [(1, "10", "10", 2_000_000, 2)], schemas.AREAS)
    assert join_within_radius(photos_df, areas_df).count() == photos_df.count()
