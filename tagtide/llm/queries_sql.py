"""DuckDB SQL equivalents of the corpus queries, limited to the columns expressible in SQL."""

LINE_DEDUP_SQL = r"""
WITH numbered AS (
    SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents)
),
filled AS (
    SELECT doc_id, number, regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS line
    FROM numbered WHERE regexp_matches(line, '[^ \x09-\x0D]')
),
triples AS (
    SELECT doc_id, number AS opening, lead(number, 2) OVER onward AS closing,
        line AS a, lead(line) OVER onward AS b, lead(line, 2) OVER onward AS c
    FROM filled WINDOW onward AS (PARTITION BY doc_id ORDER BY number)
),
later AS (
    SELECT * FROM triples WHERE closing IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY a, b, c ORDER BY doc_id, opening) > 1
),
removed AS (
    SELECT DISTINCT * FROM (SELECT doc_id, unnest(range(opening, closing + 1)) AS number FROM later)
),
rebuilt AS (
    SELECT numbered.doc_id, count(removed.number) AS n_removed_lines,
        coalesce(
            string_agg(line, chr(10) ORDER BY numbered.number) FILTER (removed.number IS NULL), ''
        ) AS text
    FROM numbered
    LEFT JOIN removed ON removed.doc_id = numbered.doc_id AND removed.number = numbered.number
    GROUP BY numbered.doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^ \x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split
),
shingles AS (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT doc_id, n, place, concat_ws(
            ' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward,
            lead(word, 3) OVER onward, lead(word, 4) OVER onward
        ) AS shingle
        FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    )
    WHERE place = 0 OR place + 5 <= n
),
sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
meetings AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
    GROUP BY x.doc_id, y.doc_id
),
links AS (
    SELECT a, b FROM meetings JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN sizes USING (doc_id)
"""

LISTED_URL_RULES_SQL = """
WITH listed(rule_host, rule_path) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'),
        ('net', '/es/'), ('net', '/fr/')
),
parts AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM parts
LEFT JOIN listed ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY page_id, host, path
"""

BASIC_TEXT_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^ \x09-\x0D]+') AS words,
        regexp_extract_all(text, '[^\n]*[^ \x09-\x0D][^\n]*') AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
),
triples AS (
    SELECT doc_id, place, word AS a, lead(word) OVER onward AS b, lead(word, 2) OVER onward AS c
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, place FROM triples WHERE c IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, a, b, c) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[ \x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(places, 0) AS n_repeat_words,
    len(words) < 50 OR 100 * coalesce(places, 0) > 50 * len(words) AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""
