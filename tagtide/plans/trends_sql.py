"""DuckDB SQL reference queries for ``plans.trends``, with exact values in place of estimates."""

from tagtide.plans.shared_sql import (
    ARCHIVE_EVENTS,
    DISTINCT_EVENT_TAGS,
    SCORED_TAGS,
    floor_to,
    tag_set,
    text,
)

_OCCURRENCES = f"""{ARCHIVE_EVENTS},
    occurrences AS (SELECT *, unnest(string_split(tags, ' ')) AS tag FROM events)"""

DAILY_ROLLUP = f"""
    WITH {_OCCURRENCES}
    SELECT
        CASE grouping(taken_day, lat, tag)
            WHEN 0 THEN 'tag' WHEN 1 THEN 'location' WHEN 3 THEN 'day' ELSE 'all'
        END AS grain,
        taken_day, lat, lon, tag, count(*) AS tag_count,
        count(DISTINCT photo_id) AS photos, count(DISTINCT owner) AS owners
    FROM occurrences
    WHERE taken IS NOT NULL
    GROUP BY ROLLUP (taken_day, (lat, lon), tag)
    HAVING count(*) > 0
"""

NEW_YORK_DAILY_TOP_TAGS = f"""
    WITH {_OCCURRENCES},
    counts AS (
        SELECT (to_timestamp(taken) AT TIME ZONE 'America/New_York')::DATE AS local_day,
            lat, lon, tag, count(*) AS tag_count
        FROM occurrences
        WHERE taken IS NOT NULL
        GROUP BY ALL
    )
    SELECT local_day, lat, lon, row_number() OVER board::INT AS place, tag, tag_count
    FROM counts
    WINDOW board AS (PARTITION BY local_day, lat, lon ORDER BY tag_count DESC, tag)
    QUALIFY place <= 5
"""

HOURLY_TAGS_BY_OWNERS = f"""
    WITH {ARCHIVE_EVENTS},
    counts AS (
        SELECT {text(floor_to("taken", 3600))} AS hour_start, lat, lon, tag,
            count(DISTINCT owner) AS owners
        FROM (SELECT *, unnest({tag_set("lower(tags)")}) AS tag FROM events)
        WHERE taken IS NOT NULL AND owner IS NOT NULL
        GROUP BY ALL
    )
    SELECT hour_start, lat, lon, row_number() OVER board::INT AS place, tag, owners
    FROM counts
    WINDOW board AS (PARTITION BY hour_start, lat, lon ORDER BY owners DESC, tag)
    QUALIFY place <= 5
"""

RISING_TAGS = f"""
    WITH {ARCHIVE_EVENTS}, {DISTINCT_EVENT_TAGS},
    daily AS (
        SELECT taken_day, lat, lon, tag, count(*) AS uses
        FROM carried
        WHERE taken IS NOT NULL
        GROUP BY ALL
    ),
    compared AS (
        SELECT *, coalesce(sum(uses) OVER week_before, 0)::BIGINT AS earlier_uses,
            7 * (uses + 1) / (earlier_uses + 7) AS growth
        FROM daily
        WINDOW week_before AS (
            PARTITION BY lat, lon, tag ORDER BY taken_day
            RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
        )
    )
    SELECT taken_day, lat, lon, row_number() OVER board::INT AS place,
        tag, uses, earlier_uses, growth
    FROM compared
    WHERE uses >= 3 AND growth > 1
    WINDOW board AS (PARTITION BY taken_day, lat, lon ORDER BY growth DESC, tag)
    QUALIFY place <= 5
"""

TOP_TAGS_BY_LIFT = f"""
    WITH events AS (
        SELECT *, count(*) OVER (PARTITION BY lat, lon) AS here, count(*) OVER () AS everywhere
        FROM photo_events
        WHERE len({tag_set("tags")}) > 0
    ), {DISTINCT_EVENT_TAGS},
    lifts AS (
        SELECT lat, lon, tag, count(*) AS uses,
            (count(*) * everywhere) / (here * sum(count(*)) OVER (PARTITION BY tag)) AS lift
        FROM carried
        GROUP BY lat, lon, tag, here, everywhere
    )
    SELECT lat, lon, row_number() OVER board::INT AS place, tag, uses, lift
    FROM lifts
    WHERE uses >= 5
    WINDOW board AS (PARTITION BY lat, lon ORDER BY lift DESC, uses DESC, tag)
    QUALIFY place <= 5
"""

TAG_ORIGINS = f"""
    WITH events AS (FROM photo_events WHERE lat IS NOT NULL AND lon IS NOT NULL), {DISTINCT_EVENT_TAGS},
    reached AS (
        SELECT tag, lat, lon, min(arrived_at) AS reached_at,
            min(min(arrived_at)) OVER (PARTITION BY tag) AS first_seen
        FROM carried
        GROUP BY tag, lat, lon
    )
    SELECT tag, first_seen,
        first(lat ORDER BY reached_at, lat, lon) AS origin_lat,
        first(lon ORDER BY reached_at, lat, lon) AS origin_lon,
        count(*) AS locations,
        count(*) FILTER (reached_at <= first_seen + INTERVAL 24 HOURS) AS early_locations
    FROM reached
    GROUP BY tag, first_seen
    HAVING count(*) >= 2
"""

HOURLY_SPIKES = f"""
    WITH {ARCHIVE_EVENTS},
    hourly AS (
        SELECT {floor_to("taken", 3600)} AS start, [lat, lon] AS location,
            count(DISTINCT photo_id) AS photos
        FROM events
        WHERE taken IS NOT NULL
        GROUP BY ALL
    ),
    history AS (
        SELECT start, location, photos, coalesce(earlier_photos, 0) AS earlier
        FROM (SELECT *, unnest(range(start - 86400, start, 3600)) AS earlier_start FROM hourly)
        LEFT JOIN (SELECT start AS earlier_start, location, photos AS earlier_photos FROM hourly)
        USING (earlier_start, location)
        WHERE photos >= 5
    )
    SELECT {text("start")} AS hour_start, location[1] AS lat, location[2] AS lon, photos,
        avg(earlier) AS usual, stddev_pop(earlier) AS spread
    FROM history
    GROUP BY start, location, photos
    HAVING photos > usual AND (24 * photos - sum(earlier)) * (24 * photos - sum(earlier))
        > 9 * (24 * sum(earlier * earlier) - sum(earlier) * sum(earlier))
"""

DAILY_MOODS = f"""
    WITH {ARCHIVE_EVENTS}, {SCORED_TAGS},
    days AS (
        SELECT taken_day, [lat, lon] AS location, count(*) AS event_count
        FROM events
        WHERE taken IS NOT NULL
        GROUP BY ALL
    ),
    moods AS (
        SELECT taken_day, [lat, lon] AS location, count(*) AS scored_tags, avg(score) AS mood
        FROM scored
        GROUP BY ALL
    )
    SELECT taken_day, location[1] AS lat, location[2] AS lon, event_count,
        coalesce(scored_tags, 0) AS scored_tags, mood, previous_mood,
        CASE sign(mood - previous_mood)
            WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'same'
        END AS shift
    FROM days
    LEFT JOIN moods USING (taken_day, location)
    LEFT JOIN (SELECT taken_day + 1 AS taken_day, location, mood AS previous_mood FROM moods)
    USING (taken_day, location)
"""

TAG_TOTALS_PER_LOCATION = f"""
    WITH {_OCCURRENCES}
    SELECT lat, lon, tag, count(*) AS tag_count,
        sum(count(*)) OVER (PARTITION BY lat, lon)::BIGINT AS total_count
    FROM occurrences
    GROUP BY lat, lon, tag
"""

WEEKLY_TAG_OWNERS = f"""
    WITH {ARCHIVE_EVENTS}, {DISTINCT_EVENT_TAGS}
    SELECT DISTINCT tag, taken_day, count(DISTINCT owner) OVER (
        PARTITION BY tag ORDER BY taken_day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
    ) AS owners
    FROM carried
    WHERE taken IS NOT NULL AND owner IS NOT NULL
"""

SORTED_DELAYS_PER_LOCATION = f"""
    WITH {ARCHIVE_EVENTS}
    SELECT lat, lon, list_sort(list((epoch_us(arrived_at) - taken * 1000000) / 1000000)) AS delays
    FROM events
    WHERE taken IS NOT NULL
    GROUP BY ALL
"""
