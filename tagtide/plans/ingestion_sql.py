"""DuckDB reference queries for ``plans.ingestion``."""

from tagtide.plans.shared_sql import (
    AREA_CURSORS,
    MATCHES,
    MESSAGE_EVENTS,
    to_epoch_seconds,
    text,
    window_counts,
)

_PAGES = """
    replies AS (
        SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS reply
        FROM search_pages
    ),
    judged AS (
        SELECT *, reply IS NOT NULL AND (reply ->> 'stat') IS DISTINCT FROM 'fail' AS good,
            CASE WHEN good THEN json_extract(reply, '$.photos.photo[*]') END AS photos
        FROM replies
    ),
    entries AS (
        SELECT page_id, area_id, fetched_at, entry_no::INT AS entry_no,
            entry ->> 'id' AS photo_id, entry ->> 'owner' AS owner,
            coalesce(entry ->> 'tags', '') AS tags, lat, lon, entry ->> 'datetaken' AS date_taken,
            CASE WHEN photo_id IS NULL THEN 'no_id' WHEN owner IS NULL THEN 'no_owner' END AS fault
        FROM (
            SELECT page_id, area_id, fetched_at, unnest(photos) AS entry,
                generate_subscripts(photos, 1) AS entry_no
            FROM judged
        )
        LEFT JOIN search_areas USING (area_id)
    )"""


def _published_ctes(order_by: str = "fetched_at, page_id, entry_no") -> str:
    return f"""{_PAGES},
    published AS (
        FROM entries ANTI JOIN seen_photos USING (photo_id)
        WHERE fault IS NULL
        QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY {order_by}) = 1
    )"""


NEW_PHOTO_EVENTS = f"""
    WITH {_published_ctes()}
    SELECT photo_id, owner, tags, lat, lon, date_taken FROM published
"""

NEW_PHOTO_EVENTS_IN_LANDING_ORDER = f"""
    WITH {_published_ctes("page_id, entry_no")}
    SELECT photo_id, owner, tags, lat, lon, date_taken FROM published
"""

NEW_PHOTO_EVENTS_BY_RUN = f"""
    WITH {_published_ctes()}
    SELECT photo_id, owner, tags, lat, lon, date_taken,
        CASE WHEN fetched_at < TIMESTAMPTZ '2024-04-02 00:00:00+00' THEN 1 ELSE 2 END AS run_no
    FROM published
"""

NEW_CATALOG_EVENTS = f"""
    WITH {MATCHES}
    SELECT photo_id, owner, coalesce(tags, '') AS tags, lat, lon, date_taken
    FROM matches ANTI JOIN seen_photos USING (photo_id)
    QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY area_id) = 1
"""

TOP_TAGS_OF_NEW_PHOTOS = f"""
    WITH {_published_ctes()},
    events AS (SELECT *, {to_epoch_seconds("date_taken")} AS taken FROM published),
    {window_counts()}
    SELECT {text("start")} AS window_start, lat, lon, tag, tag_count
    FROM counts
    WHERE start + 60 + 5 <= (SELECT max(taken) FROM uses)
    QUALIFY row_number() OVER (PARTITION BY start, lat, lon ORDER BY tag_count DESC, tag) <= 5
"""

PAGE_ENTRIES = f"""
    WITH {_PAGES}
    SELECT page_id, entry_no, photo_id, owner, tags, lat, lon, date_taken, fault FROM entries
"""

PAGE_DISPOSITIONS = f"""
    WITH {_PAGES}
    SELECT page_id, area_id, attempt,
        CASE WHEN NOT good AND json_type(reply, 'code') LIKE '%BIGINT'
            THEN try_cast(reply ->> 'code' AS INT)
        END AS code,
        CASE
            WHEN good THEN 'ok'
            WHEN code IS NULL OR code IN (10, 105, 106) THEN if(attempt < 3, 'retry', 'exhausted')
            WHEN code IN (100, 111, 112, 114, 115, 116) THEN 'stop'
            ELSE 'unhandled'
        END AS disposition
    FROM judged
"""

OPEN_RETRIES = f"""
    SELECT pages.area_id, run_id, call_no, max(pages.attempt)::BIGINT + 1 AS next_attempt,
        max(fetched_at) + INTERVAL 5 SECOND AS due_at
    FROM search_pages AS pages JOIN ({PAGE_DISPOSITIONS}) USING (page_id)
    GROUP BY ALL
    HAVING count(*) FILTER (disposition <> 'retry') = 0
"""

CALL_OUTCOMES = f"""
    WITH {_PAGES},
    calls AS (
        SELECT area_id, run_id, call_no, bool_or(good AND attempt = 1) AS at_once,
            bool_or(good) AS succeeded, max(fetched_at) FILTER (good) AS succeeded_at
        FROM judged
        GROUP BY ALL
    )
    SELECT area_id, count(*) AS calls, count(*) FILTER (at_once) AS first_try,
        count(*) FILTER (succeeded AND NOT at_once) AS recovered,
        count(*) FILTER (NOT succeeded) AS lost, max(succeeded_at) AS last_success
    FROM calls
    GROUP BY ALL
"""

PAGE_YIELDS = f"""
    WITH {_published_ctes()}
    SELECT page_id, count(entries.entry_no) AS listed, count(entries.fault) AS rejected,
        count(published.photo_id) AS new_photos, listed - rejected - new_photos AS repeats
    FROM judged LEFT JOIN entries USING (page_id) LEFT JOIN published USING (page_id, entry_no)
    WHERE good
    GROUP BY page_id
"""

ADVANCED_CURSORS = f"""
    WITH {_PAGES}, {AREA_CURSORS}
    SELECT area_id, since AS old_cursor, greatest(since, max(date_taken)) AS new_cursor
    FROM cursors LEFT JOIN (FROM entries WHERE {to_epoch_seconds("date_taken")} IS NOT NULL) USING (area_id)
    GROUP BY area_id, since
"""

FUTURE_CURSORS = f"""
    WITH {_PAGES}, {AREA_CURSORS},
    clock AS (SELECT floor(epoch(max(fetched_at)))::BIGINT AS last_fetch FROM search_pages),
    times AS (
        SELECT area_id, {to_epoch_seconds("since")} AS claimed, last_fetch AS known_by FROM cursors, clock
        UNION ALL
        SELECT area_id, {to_epoch_seconds("date_taken")}, epoch(fetched_at)
        FROM entries SEMI JOIN search_areas USING (area_id)
    )
    SELECT area_id, {text("max(claimed)")} AS next_cursor,
        max(claimed) - last_fetch AS seconds_ahead,
        coalesce(
            {text("max(claimed) FILTER (claimed <= known_by)")}, '2011-01-01 00:00:00'
        ) AS safe_cursor
    FROM times, clock
    GROUP BY area_id, last_fetch
    HAVING seconds_ahead > 0
"""

MERGED_SEEN_SET = f"""
    WITH {_published_ctes()}
    SELECT photo_id, false AS added FROM seen_photos UNION SELECT photo_id, true FROM published
"""

POLLING_RUNS = rf"""
    WITH {_published_ctes()},
    per_page AS (
        SELECT page_id, count(published.photo_id) AS sent,
            max({to_epoch_seconds("entries.date_taken")}) AS latest
        FROM entries LEFT JOIN published USING (page_id, entry_no)
        GROUP BY page_id
    ),
    runs AS (
        SELECT area_id, run_id, max(fetched_at) AS finished_at,
            coalesce(sum(sent), 0)::BIGINT AS sent_photos, {text("max(latest)")} AS newest
        FROM search_pages LEFT JOIN per_page USING (page_id)
        GROUP BY area_id, run_id
    ),
    trimmed AS (
        SELECT area_id, regexp_replace(min_taken_date, '^\s+|\s+$', '', 'g') AS saved
        FROM area_cursors
    ),
    started AS (
        SELECT runs.*, coalesce(saved, '2011-01-01 00:00:00') AS since
        FROM runs LEFT JOIN (FROM trimmed WHERE {to_epoch_seconds("saved")} IS NOT NULL) USING (area_id)
    )
    SELECT area_id, run_id, finished_at, sent_photos,
        greatest(
            since, max(newest) OVER (in_turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        ) AS old_cursor,
        greatest(since, max(newest) OVER in_turn) AS new_cursor
    FROM started
    WINDOW in_turn AS (PARTITION BY area_id ORDER BY finished_at, run_id)
"""

SENT_PHOTOS_PER_AREA = f"""
    WITH {MESSAGE_EVENTS},
    sent AS (
        SELECT photo_id, lat, lon, taken, arrived_at FROM events
        UNION ALL
        SELECT photo_id, lat, lon, {to_epoch_seconds("date_taken")}, arrived_at FROM photo_events
    ),
    owners AS (SELECT lat, lon, min(area_id) AS area_id FROM search_areas GROUP BY lat, lon),
    owned AS (
        SELECT area_id, photo_id, CASE WHEN taken <= epoch(arrived_at) THEN taken END AS credible
        FROM sent LEFT JOIN owners USING (lat, lon)
        WHERE photo_id IS NOT NULL
        UNION ALL SELECT area_id, NULL, NULL FROM search_areas
        UNION ALL SELECT NULL, NULL, NULL
    )
    SELECT area_id, count(DISTINCT photo_id) AS sent_photos,
        count(DISTINCT photo_id) - count(DISTINCT known) AS restored_photos,
        CASE WHEN area_id IS NOT NULL
            THEN greatest('2011-01-01 00:00:00', {text("max(credible)")})
        END AS new_cursor
    FROM owned LEFT JOIN (SELECT DISTINCT photo_id AS known FROM seen_photos) ON known = photo_id
    GROUP BY area_id
"""
