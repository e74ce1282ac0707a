"""DuckDB reference queries for ``plans.messages``."""

from tagtide.plans.shared_sql import MESSAGE_EVENTS, text, window_starts

_STREAM_TIMES = f"""{MESSAGE_EVENTS},
    timed AS (
        SELECT message_id, date_taken, taken, max(taken) OVER (
            ORDER BY arrived_at, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS latest
        FROM events
        WHERE taken IS NOT NULL AND tags IS NOT NULL
    )"""

FIRST_EVENT_PER_PHOTO = """
    SELECT *, count(*) OVER (PARTITION BY photo_id) AS copies
    FROM photo_events
    WHERE photo_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY photo_id ORDER BY arrived_at, date_taken, owner, tags, lat, lon
    ) = 1
"""

DECODED_MESSAGES = f"""
    WITH {MESSAGE_EVENTS}
    SELECT message_id, photo_id, owner, tags, lat, lon, date_taken FROM events
"""

INVALID_MESSAGES = f"""
    WITH {MESSAGE_EVENTS}
    SELECT message_id,
        CASE
            WHEN NOT well_formed THEN 'malformed'
            WHEN taken IS NULL THEN 'bad_date'
            WHEN tags IS NULL THEN 'no_tags'
            WHEN photo_id IS NULL THEN 'no_photo_id'
            WHEN lat IS NULL OR lon IS NULL THEN 'no_location'
        END AS reason,
        reason IN ('no_photo_id', 'no_location') AS countable
    FROM events
    WHERE reason IS NOT NULL
"""

TAG_OCCURRENCES = f"""
    WITH {MESSAGE_EVENTS}
    SELECT message_id, generate_subscripts(string_split(tags, ' '), 1)::INT AS tag_no, photo_id,
        lat, lon, to_timestamp(taken) AS event_time, unnest(string_split(tags, ' ')) AS tag
    FROM events
"""

LATE_MESSAGES = f"""
    WITH {_STREAM_TIMES}
    SELECT message_id, date_taken, {text("latest")} AS stream_time, latest - taken AS behind_seconds
    FROM timed
    WHERE latest - taken > 5
"""

WATERMARK_LOSS = f"""
    WITH {_STREAM_TIMES},
    allowances AS (SELECT unnest([5, 60, 300, 3600, 86400]) AS allowance_seconds),
    losses AS (
        SELECT allowance_seconds, message_id,
            count(*) FILTER (start + 60 + allowance_seconds <= latest) AS missed
        FROM (SELECT *, {window_starts()} AS start FROM timed), allowances
        GROUP BY ALL
    )
    SELECT allowance_seconds, count(*) FILTER (missed = 0) AS kept,
        count(*) FILTER (missed BETWEEN 1 AND 11) AS partly_lost,
        count(*) FILTER (missed = 12) AS fully_lost
    FROM allowances LEFT JOIN losses USING (allowance_seconds)
    GROUP BY ALL
"""
