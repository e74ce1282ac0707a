"""DuckDB reference queries for ``plans.counts``."""

from tagtide.plans.shared_sql import (
    ARCHIVE_EVENTS,
    MESSAGE_EVENTS,
    DEDUPLICATED_COUNTS,
    to_timestamp,
    select_counts,
    floor_to,
    to_epoch_seconds,
    text,
    window_counts,
)

MESSAGE_TOP_TAGS = f"""
    WITH {MESSAGE_EVENTS}, {window_counts()}
    SELECT {text("start")} AS window_start, lat, lon,
        row_number() OVER (PARTITION BY start, lat, lon ORDER BY tag_count DESC, tag)::INT AS place,
        tag, tag_count
    FROM counts
    QUALIFY place <= 5
"""

SLIDING_COUNTS = f"WITH {ARCHIVE_EVENTS}, {window_counts()} {select_counts()}"

TUMBLING_COUNTS = f"WITH {ARCHIVE_EVENTS}, {window_counts(slide=60)} {select_counts()}"

DEDUPLICATED_TOP_TAGS = f"""
    WITH events AS (
        SELECT *, {to_epoch_seconds("date_taken")} AS taken
        FROM photo_events
        QUALIFY photo_id IS NULL OR row_number() OVER (
            PARTITION BY photo_id ORDER BY arrived_at, date_taken, owner, tags, lat, lon
        ) = 1
    ),
    {window_counts()}
    SELECT {text("start")} AS window_start, lat, lon, tag, tag_count
    FROM counts
    QUALIFY row_number() OVER (PARTITION BY start, lat, lon ORDER BY tag_count DESC, tag) <= 5
"""

STORED_TOP_TAGS = """
    SELECT window_start, lat, lon, tag, tag_count
    FROM stored_tag_counts
    WINDOW board AS (PARTITION BY window_start, lat, lon ORDER BY tag_count DESC, tag)
    QUALIFY row_number() OVER board <= 5
"""

COMPACTED_COUNTS = f"""
    SELECT {to_timestamp(to_epoch_seconds("window_start"))}::DATE AS window_day, window_start, lat, lon, tag,
        max(tag_count) AS tag_count, count(*) AS copies
    FROM stored_tag_counts
    GROUP BY ALL
"""

MERGED_COUNTS = f"""
    WITH {DEDUPLICATED_COUNTS}, {MESSAGE_EVENTS}, {window_counts()},
    sides AS (
        SELECT window_start, lat, lon, tag, tag_count, 'kept' AS side FROM settled
        UNION ALL
        SELECT {text("start")}, lat, lon, tag, tag_count, 'inserted' FROM counts
    )
    SELECT window_start, lat, lon, tag, sum(tag_count)::BIGINT AS tag_count,
        if(count(*) = 2, 'updated', min(side)) AS outcome
    FROM sides
    GROUP BY ALL
"""

HOURLY_HISTORY = f"""
    WITH {DEDUPLICATED_COUNTS}
    SELECT {text(floor_to("start", 3600))} AS hour_start, lat, lon, tag,
        sum(if(start % 60 = 0, tag_count, 0))::BIGINT AS tag_count, max(tag_count) AS peak_count,
        first(window_start ORDER BY settled.tag_count DESC, start) AS peak_start
    FROM settled
    WHERE start IS NOT NULL
    GROUP BY ALL
"""

LATEST_LEADERBOARDS = f"""
    WITH {DEDUPLICATED_COUNTS}
    SELECT lat, lon, place, window_start, tag, tag_count, max(start) OVER () - start AS age_seconds
    FROM placed
    WHERE place <= 5
    QUALIFY start = max(start) OVER (PARTITION BY lat, lon)
"""

GLOBAL_LEADERBOARDS = f"""
    WITH {DEDUPLICATED_COUNTS},
    totals AS (
        SELECT window_start, tag, sum(tag_count)::BIGINT AS tag_count, count(*) AS locations
        FROM settled
        GROUP BY ALL
    )
    SELECT window_start,
        row_number() OVER (PARTITION BY window_start ORDER BY tag_count DESC, tag)::INT AS place,
        tag, tag_count, locations
    FROM totals
    QUALIFY place <= 5
"""

LEADERBOARD_CHANGES = f"""
    WITH {DEDUPLICATED_COUNTS},
    boards AS (SELECT start, [lat, lon] AS location, tag, place FROM placed WHERE place <= 5),
    compared AS (
        FROM (SELECT start, location, tag, place AS new_place FROM boards)
        FULL JOIN (SELECT start + 5 AS start, location, tag, place AS old_place FROM boards)
        USING (start, location, tag)
    )
    SELECT {text("start")} AS window_start, location[1] AS lat, location[2] AS lon, tag,
        old_place, new_place,
        CASE
            WHEN old_place IS NULL THEN 'entered' WHEN new_place IS NULL THEN 'left' ELSE 'moved'
        END AS movement
    FROM compared SEMI JOIN boards USING (start, location)
    WHERE old_place IS DISTINCT FROM new_place
"""

TOP_TAG_STREAKS = f"""
    WITH {DEDUPLICATED_COUNTS},
    leaders AS (
        SELECT *, (lag(tag) OVER in_time = tag AND lag(start) OVER in_time = start - 5) AS continues
        FROM placed
        WHERE place = 1 AND start IS NOT NULL
        WINDOW in_time AS (PARTITION BY lat, lon ORDER BY start)
    ),
    numbered AS (
        SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY lat, lon ORDER BY start) AS reign
        FROM leaders
    )
    SELECT lat, lon, min(window_start) AS first_start, max(window_start) AS last_start, tag,
        count(*) AS window_count, max(tag_count) AS peak_count
    FROM numbered
    GROUP BY lat, lon, reign, tag
"""
