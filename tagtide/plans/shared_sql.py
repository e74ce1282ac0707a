"""DuckDB SQL fragments shared by the ``*_sql`` modules. The constants are CTE definitions."""


def to_epoch_seconds(time_expr: str) -> str:
    """Return SQL that parses a timestamp string to epoch seconds, or null if it is invalid."""
    return rf"""CASE
        WHEN regexp_full_match({time_expr}, '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d') AND {time_expr} >= '0001'
        THEN epoch(try_strptime({time_expr}, '%Y-%m-%d %H:%M:%S'))::BIGINT
    END"""


def to_timestamp(epoch_seconds: str) -> str:
    """Return SQL that converts epoch seconds to a UTC timestamp."""
    return f"make_timestamp(({epoch_seconds})::BIGINT * 1000000)"


def text(epoch_seconds: str) -> str:
    """Return SQL that converts epoch seconds to a timestamp string in the wire format."""
    return f"strftime({to_timestamp(epoch_seconds)}, '%Y-%m-%d %H:%M:%S')"


def floor_to(number: str, step: int) -> str:
    """Return SQL that rounds ``number`` down to a multiple of ``step``."""
    return f"(floor(({number}) / {step})::BIGINT * {step})"


def tag_set(tags: str) -> str:
    """Return SQL that splits ``tags`` into a list of distinct non-empty tags."""
    return (
        f"list_distinct([piece FOR piece IN string_split({tags}, ' ') IF piece <> ''])"
    )


def window_starts(length: int = 60, slide: int = 5) -> str:
    """Return SQL that emits the start of each window containing ``taken``, one per row."""
    latest_start = floor_to("taken", slide)
    return f"unnest(range({latest_start}, {latest_start} - {length}, -{slide}))"


def window_counts(length: int = 60, slide: int = 5) -> str:
    """Return the ``uses`` and ``counts`` CTEs, which count the tags in ``events`` per window."""
    return f"""
    uses AS (
        SELECT *, {window_starts(length, slide)} AS start
        FROM (SELECT *, unnest(string_split(tags, ' ')) AS tag FROM events WHERE taken IS NOT NULL)
    ),
    counts AS (SELECT start, lat, lon, tag, count(*) AS tag_count FROM uses GROUP BY ALL)"""


def select_counts(length: int = 60) -> str:
    """Return a SELECT that projects ``counts`` to the count table's schema."""
    return f"""
    SELECT {text("start")} AS window_start, {text(f"start + {length}")} AS window_end,
        lat, lon, tag, tag_count
    FROM counts"""


ARCHIVE_EVENTS = f"""
    events AS (
        SELECT *, {to_epoch_seconds("date_taken")} AS taken, {to_timestamp("taken")}::DATE AS taken_day
        FROM photo_events
    )"""

MESSAGE_EVENTS = f"""
    texts AS (SELECT message_id, arrived_at, try(decode(value)) AS body FROM photo_messages),
    objects AS (
        SELECT message_id, arrived_at,
            CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS event
        FROM texts
    ),
    events AS (
        SELECT message_id, arrived_at, event IS NOT NULL AS well_formed,
            event ->> 'photo_id' AS photo_id, event ->> 'owner' AS owner, event ->> 'tags' AS tags,
            event ->> 'lat' AS lat, event ->> 'lon' AS lon, event ->> 'date_taken' AS date_taken,
            {to_epoch_seconds("date_taken")} AS taken
        FROM objects
    )"""

DISTINCT_EVENT_TAGS = f"""
    carried AS (SELECT *, unnest({tag_set("tags")}) AS tag FROM events)"""

SCORED_TAGS = """
    scored AS (
        FROM (SELECT *, unnest(list_distinct(string_split(lower(tags), ' '))) AS tag FROM events)
        JOIN tag_moods USING (tag)
        WHERE taken IS NOT NULL
    )"""

DEDUPLICATED_COUNTS = f"""
    settled AS (
        SELECT window_start, {to_epoch_seconds("window_start")} AS start, lat, lon, tag,
            max(tag_count) AS tag_count
        FROM stored_tag_counts
        GROUP BY ALL
    ),
    placed AS (
        SELECT *, row_number() OVER (
            PARTITION BY window_start, lat, lon ORDER BY tag_count DESC, tag
        )::INT AS place
        FROM settled
    )"""

AREA_CURSORS = rf"""
    trimmed AS (
        SELECT area_id, regexp_replace(min_taken_date, '^\s+|\s+$', '', 'g') AS saved
        FROM search_areas LEFT JOIN area_cursors USING (area_id)
    ),
    cursors AS (
        SELECT area_id,
            CASE WHEN {to_epoch_seconds("saved")} IS NULL THEN '2011-01-01 00:00:00' ELSE saved END AS since
        FROM trimmed
    )"""

DISTANCES = """
    centres AS (
        SELECT area_id, lat, lon, radius_km, geo_context AS wanted_context,
            try_cast(lat AS DOUBLE) AS y, try_cast(lon AS DOUBLE) AS x
        FROM search_areas
        WHERE abs(y) <= 90 AND abs(x) <= 180
    ),
    distances AS (
        SELECT *, 2 * 6371 * asin(least(1, sqrt(
            sin(radians(latitude - y) / 2) ** 2
            + cos(radians(y)) * cos(radians(latitude)) * sin(radians(longitude - x) / 2) ** 2
        ))) AS distance_km
        FROM (FROM photo_catalog WHERE abs(latitude) <= 90 AND abs(longitude) <= 180), centres
    )"""

MATCHES = f"""{AREA_CURSORS}, {DISTANCES},
    matches AS (
        FROM distances JOIN cursors USING (area_id)
        WHERE distance_km <= radius_km AND geo_context = wanted_context
            AND date_taken >= since AND {to_epoch_seconds("date_taken")} IS NOT NULL
    )"""
