"""DuckDB SQL reference queries for ``plans.places``."""

from tagtide.plans.shared_sql import DISTANCES, MATCHES, to_timestamp, to_epoch_seconds

_GRIDDED_PHOTOS = """
    gridded AS (
        SELECT *, floor(latitude * 100)::INT AS cell_y, floor(longitude * 100)::INT AS cell_x
        FROM photo_catalog
        WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    )"""

SEARCH_RESULTS = f"""
    WITH {MATCHES}
    SELECT area_id,
        row_number() OVER (PARTITION BY area_id ORDER BY date_taken, photo_id) AS result_no,
        photo_id, owner, tags, date_taken, distance_km
    FROM matches
"""

SHARED_PHOTOS = f"""
    WITH {DISTANCES},
    inside AS (
        SELECT photo_id, area_id, count(*) OVER (PARTITION BY area_id) AS photos
        FROM distances
        WHERE distance_km <= radius_km
    )
    SELECT one.area_id, other.area_id AS other_area_id, count(*) AS shared_photos,
        count(*) / (one.photos + other.photos - count(*)) AS overlap_share
    FROM inside AS one JOIN inside AS other USING (photo_id)
    WHERE one.area_id < other.area_id
    GROUP BY one.area_id, other.area_id, one.photos, other.photos
"""

NEAREST_CENTRES = f"""
    WITH {DISTANCES}
    SELECT photo_id, arg_min(area_id, (distance_km, area_id)) AS area_id,
        min(distance_km) AS distance_km, bool_or(distance_km <= radius_km) AS covered
    FROM distances
    GROUP BY photo_id
"""

CELL_TOP_TAGS = f"""
    WITH {_GRIDDED_PHOTOS},
    counts AS (
        SELECT {to_timestamp(to_epoch_seconds("date_taken"))}::DATE AS taken_day, cell_y, cell_x, tag,
            count(*) AS tag_count
        FROM (SELECT *, unnest(string_split(tags, ' ')) AS tag FROM gridded)
        GROUP BY ALL
    )
    SELECT taken_day, cell_y, cell_x, row_number() OVER board::INT AS place, tag, tag_count
    FROM counts
    WHERE taken_day IS NOT NULL
    WINDOW board AS (PARTITION BY taken_day, cell_y, cell_x ORDER BY tag_count DESC, tag)
    QUALIFY place <= 5
"""

HOTSPOTS = f"""
    WITH RECURSIVE {_GRIDDED_PHOTOS},
    dense AS MATERIALIZED (
        SELECT [cell_y, cell_x] AS cell, count(*) AS photos,
            sum(latitude) AS latitudes, sum(longitude) AS longitudes
        FROM gridded
        GROUP BY ALL
        HAVING count(*) >= 5
    ),
    touching AS MATERIALIZED (
        SELECT one.cell, other.cell AS neighbour
        FROM dense AS one JOIN dense AS other
        ON abs(one.cell[1] - other.cell[1]) <= 1 AND abs(one.cell[2] - other.cell[2]) <= 1
    ),
    reachable (cell, origin) AS (
        SELECT cell, cell FROM dense
        UNION
        SELECT neighbour, origin FROM reachable JOIN touching USING (cell) WHERE origin < neighbour
    ),
    patches AS (SELECT cell, min(origin) AS patch FROM reachable GROUP BY cell)
    SELECT patch[1] AS cell_y, patch[2] AS cell_x, count(*) AS cells,
        sum(photos)::BIGINT AS photos, sum(latitudes) / sum(photos) AS latitude,
        sum(longitudes) / sum(photos) AS longitude
    FROM dense JOIN patches USING (cell)
    GROUP BY patch
"""
