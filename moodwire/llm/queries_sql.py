"""DuckDB reference SQL for the exactly specified columns of some `queries`. Tests compare it with the Spark output."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
)

LICENSE_MENTIONS = f"""
    WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
    places AS (
        SELECT doc_id, generate_subscripts(words, 1) - 1 AS place,
               unnest([array_to_string(words[i:i + 2], ' ') || ' ' FOR i IN range(1, len(words) + 1)]) AS ahead
        FROM texts
    ),
    mentions AS (
        SELECT doc_id, place,
               CASE WHEN ahead LIKE 'mit license %' THEN 'mit'
                    WHEN ahead LIKE 'apache license %' THEN 'apache'
                    WHEN ahead = 'general public license ' THEN 'gpl' END AS label
        FROM places WHERE label IS NOT NULL
    )
    SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
           coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM texts LEFT JOIN mentions USING (doc_id) GROUP BY 1, 2
"""

BENCHMARK_CONTAMINATION = f"""
    WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id, {_ALPHANUMERIC_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark WHERE n > 0),
    wanted AS (
        SELECT item_id, unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS gram
        FROM items
    ),
    seen AS (
        SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS place,
               unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS gram
        FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM items)) AS n FROM texts)
    ),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + n)) AS word
        FROM seen JOIN wanted USING (gram)
    )
    SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id) GROUP BY 1, 2
"""

NEAR_DUPLICATE_COMPONENTS = f"""
    WITH RECURSIVE texts AS (SELECT doc_id, {_WHITESPACE_WORDS_SQL} AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM texts WHERE len(words) > 0
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
    links AS (
        SELECT a.doc_id AS here, b.doc_id AS there FROM sized a JOIN sized b USING (shingle)
        GROUP BY 1, 2, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
    ),
    reachable AS (
        SELECT doc_id, doc_id AS here FROM documents UNION SELECT doc_id, there FROM reachable JOIN links USING (here)
    )
    SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(here) AS component_id, doc_id = component_id AS kept
    FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id) GROUP BY doc_id
"""
