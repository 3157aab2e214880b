"""DuckDB SQL equivalents of the queries in `plans.ingest`."""

from moodwire.plans.shared_sql import (
    ENRICHED_FIELDS,
    ENVELOPE_FIELDS,
    ENVELOPE_PAIRS,
    POST_FIELDS,
    VALID_POSTS,
    floor_timestamp,
    contains_keyword,
    extract_json_integer,
    items,
    extract_json_array,
    extract_json_number,
    parse_json_objects,
    parsed,
    format_timestamp,
    extract_json_string,
    to_utc,
)

READ_LANDED_STATUSES = f"""
    SELECT line_id, {extract_json_integer("$.id")} AS id, {extract_json_string("$.text")} AS text, {extract_json_string("$.lang")} AS lang,
           {parsed(extract_json_string("$.created_at"), zone="Z?")} AS created_at,
           {extract_json_number("$.coordinates.coordinates[0]")} AS lon, {extract_json_number("$.coordinates.coordinates[1]")} AS lat,
           {extract_json_array("$.entities.hashtags", extract_json_string("$.text", "e"))} AS hashtags,
           {extract_json_string("$.user.location")} AS user_location, {to_utc("fetched_at")} AS fetched_at
    FROM {parse_json_objects("status_lines")}
    WHERE id IS NOT NULL AND text IS NOT NULL
"""

TRACKED_STATUSES = f"""
    SELECT id, {to_utc("fetched_at")} AS fetched_at, text FROM statuses WHERE lang = 'en' AND {contains_keyword("'covid19'")}
"""

TRACKED_KEYWORD_VOLUME = f"""
    SELECT {to_utc("fetched_at")}::DATE AS fetched_day, keyword, lang,
           count(*) AS n, count(DISTINCT id) AS distinct_statuses
    FROM (SELECT *, unnest(['covid19', 'vaccine', 'lockdown', 'mask']) AS keyword FROM statuses)
    WHERE {contains_keyword("keyword")}
    GROUP BY ALL
"""

STATUSES_IN_BOX = f"""
    SELECT id, {to_utc("fetched_at")} AS fetched_at, text,
           coordinates.coordinates[1] AS lon, coordinates.coordinates[2] AS lat
    FROM statuses
    WHERE lang = 'en' AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
"""

FLATTEN_STATUSES = f"""
    SELECT id AS post_id, text, strftime({to_utc("created_at")}, '%Y-%m-%d %H:%M:%S') AS created_at,
           {format_timestamp("fetched_at", "%Y-%m-%dT")} AS fetched_at, geo.coordinates AS geo, coordinates,
           list_transform(entities.hashtags, lambda tag: tag.text) AS hashtags, author.location AS user_location
    FROM statuses
"""

DECODE_POST_MESSAGES = f"""
    SELECT message_id, text, {parsed(extract_json_string("$.created_at"))} AS created_at, {parsed("fetched_at")} AS fetched_at,
           {extract_json_array("$.geo", extract_json_number("$", "e"))} AS geo,
           CASE WHEN json_type(doc, '$.coordinates') = 'OBJECT' THEN {{
               'type': {extract_json_string("$.coordinates.type")},
               'coordinates': {extract_json_array("$.coordinates.coordinates", extract_json_number("$", "e"))}
           }} END AS coordinates,
           hashtags, user_location, polarity
    FROM {VALID_POSTS}
"""

REJECTED_MESSAGES = f"""
    SELECT source, message_id, payload,
           CASE WHEN coalesce(trim(payload, ' '), '') = '' THEN 'the payload is empty'
                WHEN doc IS NULL THEN 'the payload is not a complete JSON object' ELSE fault END AS reason
    FROM (
        SELECT 'post_messages' AS source, message_id, payload, doc,
               CASE WHEN text IS NULL THEN 'text is missing or not a string'
                    WHEN polarity IS NULL THEN 'polarity is missing or not a number' END AS fault
        FROM {POST_FIELDS}
        UNION ALL
        SELECT 'enriched_messages', message_id, payload, doc,
               CASE WHEN tweet IS NULL THEN 'tweet is missing or not a string'
                    WHEN polarity IS NULL THEN 'polarity is missing or not a number'
                    WHEN NOT contains(coalesce(fetched_at, ''), 'T')
                    THEN 'fetched_at is not a string with a T before the time' END
        FROM {ENRICHED_FIELDS}
        UNION ALL
        SELECT 'count_messages', message_id, payload, doc,
               CASE WHEN NOT known_topic THEN 'the topic is not a count topic'
                    WHEN pairs IS NULL THEN 'data is missing or not a list of pairs'
                    WHEN NOT good_pairs THEN 'a pair is not [string or null, positive integer]' END
        FROM {ENVELOPE_FIELDS}
    )
    WHERE fault IS NOT NULL
"""

PACK_COUNT_ENVELOPES = f"""
    WITH timed AS (SELECT *, {floor_timestamp("arrived_at", 0.8)} AS interval_start FROM posts),
    counts AS (SELECT interval_start, topic, item, count(*) AS n FROM {items("timed")} GROUP BY ALL),
    written AS (SELECT *, '[' || coalesce(to_json(item)::VARCHAR, 'null') || ',' || n || ']' AS pair FROM counts)
    SELECT interval_start, topic, '{{"data":[' || coalesce(string_agg(pair, ',' ORDER BY pair), '') || ']}}' AS payload,
           count(pair) AS pairs, coalesce(sum(n), 0)::BIGINT AS total
    FROM (
        SELECT DISTINCT interval_start,
               unnest(['word_counts', 'hashtag_counts', 'location_counts', 'sentiment_counts']) AS topic
        FROM timed
    ) LEFT JOIN written USING (interval_start, topic)
    GROUP BY interval_start, topic
"""

MERGE_COUNT_ENVELOPES = (
    f"SELECT topic, item, sum(n)::BIGINT AS n FROM {ENVELOPE_PAIRS} GROUP BY ALL"
)
