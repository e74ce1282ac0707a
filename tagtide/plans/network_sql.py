"""DuckDB reference queries for ``plans.network``."""

from tagtide.plans.shared_sql import DISTINCT_EVENT_TAGS, tag_set


def _edge_ctes(tags_expr: str = "tags") -> str:
    return f"""
    events AS MATERIALIZED (SELECT row_number() OVER () AS event, {tags_expr} AS tags FROM photo_events),
    {DISTINCT_EVENT_TAGS},
    tag_uses AS (SELECT tag, count(*) AS uses FROM carried GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT one.tag, other.tag AS partner, count(*) AS together,
            count(*) / (one.uses + other.uses - count(*)) AS similarity
        FROM (FROM carried JOIN tag_uses USING (tag)) AS one
        JOIN (FROM carried JOIN tag_uses USING (tag)) AS other USING (event)
        WHERE one.tag <> other.tag
        GROUP BY one.tag, other.tag, one.uses, other.uses
        HAVING count(*) >= 3
    )"""


SIMILAR_TAGS = f"""
    WITH {_edge_ctes()}
    SELECT tag,
        row_number() OVER (PARTITION BY tag ORDER BY similarity DESC, partner)::INT AS place,
        partner, together, similarity
    FROM links
    QUALIFY place <= 5
"""

COOCCURRENCE_EDGES = f"WITH {_edge_ctes()} SELECT tag, partner, together FROM links"

FREQUENT_ITEMSETS = f"""
    WITH events AS MATERIALIZED (
        SELECT row_number() OVER () AS event, tags
        FROM photo_events
        WHERE len({tag_set("tags")}) > 0
    ), {DISTINCT_EVENT_TAGS},
    total AS (SELECT count(*) AS tagged, greatest(5, tagged / 5000) AS needed FROM events),
    frequent AS (SELECT event, tag FROM carried QUALIFY count(*) OVER (PARTITION BY tag) >= 5),
    pairs AS (
        SELECT event, one.tag AS first_tag, other.tag AS second_tag
        FROM frequent AS one JOIN frequent AS other USING (event)
        WHERE one.tag < other.tag
        QUALIFY count(*) OVER (PARTITION BY one.tag, other.tag) >= 5
    ),
    sets AS (
        SELECT [first_tag, second_tag] AS members FROM pairs
        UNION ALL
        SELECT [first_tag, second_tag, tag] FROM pairs JOIN frequent USING (event)
        WHERE second_tag < tag
    )
    SELECT array_to_string(members, ' ') AS tag_set, len(members)::INT AS set_size,
        count(*) AS uses, count(*) / tagged AS support
    FROM sets, total
    GROUP BY members, tagged, needed
    HAVING count(*) >= needed
"""

TAG_COMPONENTS = f"""
    WITH RECURSIVE {_edge_ctes()},
    strong AS (FROM links WHERE similarity >= 0.1),
    reachable (tag, origin) AS (
        SELECT tag, tag FROM strong
        UNION
        SELECT partner, origin FROM reachable JOIN strong USING (tag) WHERE origin < partner
    )
    SELECT tag, min(origin) AS group_tag, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reachable
    GROUP BY tag
"""

PROPAGATED_MOODS = f"""
    WITH RECURSIVE {_edge_ctes("lower(tags)")},
    moods (tag, hops, mood) USING KEY (tag) AS (
        SELECT tag, 0, score::DOUBLE FROM tag_moods
        UNION ALL
        SELECT partner, min(hops) + 1, sum(together * mood) / sum(together)
        FROM moods JOIN links USING (tag)
        WHERE partner NOT IN (SELECT tag FROM recurring.moods)
        GROUP BY partner
    )
    FROM moods
"""

SIMILAR_LOCATIONS = f"""
    WITH events AS (FROM photo_events WHERE lat IS NOT NULL AND lon IS NOT NULL), {DISTINCT_EVENT_TAGS},
    profiles AS (
        SELECT lat, lon, tag, count(*) AS uses,
            sqrt(sum(count(*) * count(*)) OVER (PARTITION BY lat, lon)) AS norm
        FROM carried
        GROUP BY lat, lon, tag
    ),
    cosines AS (
        SELECT one.lat, one.lon, other.lat AS other_lat, other.lon AS other_lon,
            sum(one.uses * other.uses) / one.norm / other.norm AS similarity
        FROM profiles AS one JOIN profiles AS other USING (tag)
        WHERE (one.lat, one.lon) <> (other.lat, other.lon)
        GROUP BY one.lat, one.lon, other.lat, other.lon, one.norm, other.norm
    )
    SELECT lat, lon, row_number() OVER nearest::INT AS place, other_lat, other_lon, similarity
    FROM cosines
    WINDOW nearest AS (
        PARTITION BY lat, lon ORDER BY round(similarity, 9) DESC, other_lat, other_lon
    )
    QUALIFY place <= 5
"""
