"""DuckDB SQL reference queries for ``plans.streams``."""

from tagtide.plans.shared_sql import (
    DISTINCT_EVENT_TAGS,
    MESSAGE_EVENTS,
    SCORED_TAGS,
    DEDUPLICATED_COUNTS,
    select_counts,
    floor_to,
    text,
    window_counts,
    window_starts,
)

ALL_WINDOW_COUNTS = f"WITH {MESSAGE_EVENTS}, {window_counts()} {select_counts()}"

CLOSED_WINDOW_COUNTS = (
    f"{ALL_WINDOW_COUNTS} WHERE start + 60 + 5 <= (SELECT max(taken) FROM uses)"
)

CLOSED_WINDOW_COUNTS_AFTER_RESTART = f"""
    WITH {MESSAGE_EVENTS}, {window_counts()},
    runs AS (SELECT *, arrived_at < TIMESTAMPTZ '2024-04-02 00:00:00+00' AS in_first FROM uses),
    closing AS (SELECT max(taken) FILTER (in_first) AS first_end, max(taken) AS last_end FROM runs)
    SELECT {text("start")} AS window_start, {text("start + 60")} AS window_end, lat, lon, tag,
        count(*) AS tag_count
    FROM runs, closing
    WHERE start + 60 + 5 <= last_end AND (in_first OR (start + 60 + 5 <= first_end) IS NOT TRUE)
    GROUP BY ALL
"""

CLOSED_WINDOW_COUNT_BOUNDS = f"""
    WITH {MESSAGE_EVENTS}, {window_counts()},
    timed AS (
        SELECT message_id, max(taken) OVER (ORDER BY arrived_at, message_id) AS latest
        FROM events
        WHERE tags IS NOT NULL
    )
    SELECT {text("start")} AS window_start, lat, lon, tag,
        count(*) FILTER (start + 60 + 5 > latest) AS at_least, count(*) AS at_most
    FROM uses JOIN timed USING (message_id)
    WHERE start + 60 + 5 <= (SELECT max(taken) FROM uses)
    GROUP BY ALL
"""

DEDUPLICATED_CLOSED_WINDOW_COUNTS = f"""
    WITH {MESSAGE_EVENTS}, {window_counts(600, 120)},
    originals AS (
        SELECT min(message_id) AS message_id FROM events
        GROUP BY photo_id, owner, tags, lat, lon, date_taken
    )
    SELECT {text("start")} AS window_start, {text("start + 600")} AS window_end, lat, lon, tag,
        count(*) AS tag_count
    FROM uses SEMI JOIN originals USING (message_id)
    WHERE start + 600 + 300 <= (SELECT max(taken) FROM uses)
    GROUP BY ALL
"""

FIRST_MESSAGES = f"""
    WITH {MESSAGE_EVENTS}
    SELECT message_id, photo_id, owner, tags, lat, lon, date_taken
    FROM events
    WHERE photo_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY arrived_at, message_id) = 1
"""

LIVE_LEADERBOARD = f"""
    WITH {MESSAGE_EVENTS},
    recent AS (
        SELECT lat, lon, tags, taken,
            {floor_to("max(taken) OVER (PARTITION BY lat, lon)", 5)} + 5 AS ending
        FROM events
        WHERE tags IS NOT NULL
        QUALIFY taken >= ending - 60
    ),
    counts AS (
        SELECT lat, lon, ending, tag, count(*) AS tag_count
        FROM (SELECT *, unnest(string_split(tags, ' ')) AS tag FROM recent)
        GROUP BY ALL
    )
    SELECT lat, lon,
        row_number() OVER (PARTITION BY lat, lon ORDER BY tag_count DESC, tag)::INT AS place,
        {text("ending")} AS window_end, tag, tag_count
    FROM counts
    QUALIFY place <= 5
"""

DEDUPLICATED_RANKINGS = f"""
    WITH {DEDUPLICATED_COUNTS}
    SELECT window_start, lat, lon, place, tag, tag_count FROM placed WHERE place <= 5
"""

WINDOW_MOODS = f"""
    WITH {MESSAGE_EVENTS}, {SCORED_TAGS}
    SELECT {text("start")} AS window_start, lat, lon, count(*) AS scored_tags, avg(score) AS mood
    FROM (SELECT *, {window_starts()} AS start FROM scored)
    GROUP BY ALL
"""

BURSTS = f"""
    WITH {MESSAGE_EVENTS}, {DISTINCT_EVENT_TAGS},
    minutes AS (
        SELECT {floor_to("taken", 60)} AS start, lat, lon, tag, count(*) AS uses
        FROM carried
        GROUP BY ALL
    )
    SELECT {text("start")} AS minute_start, lat, lon, tag, uses,
        coalesce(max(uses) OVER (
            PARTITION BY lat, lon, tag ORDER BY start RANGE BETWEEN 60 PRECEDING AND 60 PRECEDING
        ), 0) AS previous_uses
    FROM minutes
    WHERE start + 60 + 5 <= (SELECT max(taken) FROM carried)
    QUALIFY uses >= 5 AND uses >= 3 * previous_uses
"""

EPISODES = f"""
    WITH {MESSAGE_EVENTS}, {DISTINCT_EVENT_TAGS},
    gaps AS (
        SELECT *, taken - lag(taken) OVER (PARTITION BY lat, lon, tag ORDER BY taken) AS gap
        FROM carried
        WHERE taken IS NOT NULL
    ),
    numbered AS (
        SELECT *,
            sum(if(gap <= 60, 0, 1)) OVER (PARTITION BY lat, lon, tag ORDER BY taken) AS episode
        FROM gaps
    )
    SELECT lat, lon, tag, min(date_taken) AS first_taken, max(date_taken) AS last_taken,
        count(*) AS uses
    FROM numbered
    GROUP BY lat, lon, tag, episode
"""

TOPIC_HEALTH = f"""
    WITH {MESSAGE_EVENTS},
    delays AS (SELECT *, epoch_us(arrived_at) - taken * 1000000 AS delay FROM events)
    SELECT {text(floor_to("epoch(arrived_at)", 60))} AS minute_start, count(*) AS messages,
        count(*) FILTER (NOT well_formed) AS malformed,
        count(*) FILTER (well_formed AND taken IS NULL) AS undated,
        count(*) FILTER (delay > 5000000) AS delayed,
        count(*) FILTER (delay <= 5000000) AS timely
    FROM delays
    GROUP BY ALL
"""
