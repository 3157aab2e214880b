"""DuckDB SQL fragments shared by the `*_sql` modules. Timestamps are timezone-naive UTC."""

from moodwire.functions.text import (
    EMOJI_PATTERN,
    LINK_PREFIX_PATTERN,
    MENTION_PATTERN,
    STOP_WORDS,
)

# Unicode whitespace, for use inside a regex character class.
WHITE_SPACE = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
LINK = f"{LINK_PREFIX_PATTERN}[^{WHITE_SPACE}]+"
STOP_LIST = ", ".join("'" + word.replace("'", "''") + "'" for word in STOP_WORDS)
# DuckDB evaluates isnan() using Parquet statistics, which exclude NaN, so check the string representation instead.
IS_NAN = "(polarity::VARCHAR LIKE '%nan')"
SENTIMENT = f"""
    CASE WHEN {IS_NAN} OR polarity = 0.5 THEN 'Neutral'
         WHEN polarity > 0.5 THEN 'Negative' WHEN polarity < 0.5 THEN 'Positive' END
"""
SCORE = "printf('%.2f', (0.5::DOUBLE - polarity) / 0.5::DOUBLE)::DOUBLE + 0.0"
BREAKDOWN = """
    count(*) AS n,
    count(*) FILTER (sentiment = 'Negative') AS n_negative,
    count(*) FILTER (sentiment = 'Positive') AS n_positive,
    count(*) FILTER (sentiment = 'Neutral') AS n_neutral
"""
SCORED_POSTS = (
    f"(SELECT *, {SENTIMENT} AS sentiment FROM posts WHERE polarity IS NOT NULL)"
)
BOARD_SIZE = "CASE topic WHEN 'sentiment_counts' THEN 5 ELSE 100 END"
_BOARD_RANK = (
    "(row_number() OVER (PARTITION BY topic ORDER BY n DESC, item NULLS LAST))::INTEGER"
)

_WITHOUT_MENTIONS_AND_LINKS = f"regexp_replace(regexp_replace(text, '{MENTION_PATTERN}', '', 'g'), '{LINK}', '', 'g')"
CLEANED_FOR_COUNTS = f"replace(replace(replace({_WITHOUT_MENTIONS_AND_LINKS}, '#', ''), '_', ' '), 'RT', '')"
_WHITESPACE_NORMALIZED = f"trim(regexp_replace({_WITHOUT_MENTIONS_AND_LINKS}, '[{WHITE_SPACE}]+', ' ', 'g'), ' ')"
CLEANED_FOR_TRAINING = f"replace(replace(regexp_replace({_WHITESPACE_NORMALIZED}, '{EMOJI_PATTERN}', '', 'g'), '#', ''), '_', ' ')"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def floor_timestamp(timestamp: str, seconds: float) -> str:
    """Return SQL that rounds a timestamp down to a multiple of `seconds`."""
    interval_us = int(seconds * 1_000_000)
    return f"make_timestamp(epoch_us({timestamp}) - (epoch_us({timestamp}) % {interval_us} + {interval_us}) % {interval_us})"


def format_timestamp(timestamp: str, date_format: str) -> str:
    """Return SQL that formats a timestamp, including microseconds only when they are nonzero."""
    base_expr = f"strftime({to_utc(timestamp)}, '{date_format}%H:%M:%S')"
    return f"{base_expr} || CASE WHEN epoch_us({timestamp}) % 1000000 = 0 THEN '' ELSE strftime({to_utc(timestamp)}, '.%f') END"


def parsed(timestamp_str: str, zone: str = "") -> str:
    """Return SQL that parses a UTC timestamp string, yielding null if it is invalid."""
    pattern = rf"\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?{zone}"
    return f"CASE WHEN regexp_full_match({timestamp_str}, '{pattern}') THEN try_cast({timestamp_str} AS TIMESTAMP) END"


def contains_keyword(keyword_expr: str) -> str:
    """Return a SQL predicate that checks whether any lowercased token in `text` equals `keyword_expr`."""
    return f"list_contains(list_transform(regexp_extract_all(text, '[A-Za-z0-9_]+'), lambda w: lower(w)), {keyword_expr})"


def words(posts_table: str) -> str:
    """Return SQL that explodes posts into one row per `word`, excluding stop words."""
    tokens_sql = f"SELECT *, unnest(string_split({CLEANED_FOR_COUNTS}, ' ')) AS word FROM {posts_table}"
    return f"(SELECT * FROM ({tokens_sql}) WHERE word NOT IN ({STOP_LIST}))"


def tags(posts_table: str) -> str:
    """Return SQL that explodes posts into one row per `tag`, excluding COVID19."""
    return f"(SELECT * FROM (SELECT *, unnest(hashtags) AS tag FROM {posts_table}) WHERE tag <> 'COVID19')"


def items(posts_table: str) -> str:
    """Return SQL that explodes posts into one row per `topic` and `item` occurrence."""
    return f"""(
        SELECT * EXCLUDE (word), 'word_counts' AS topic, word AS item FROM {words(posts_table)}
        UNION ALL SELECT * EXCLUDE (tag), 'hashtag_counts', tag FROM {tags(posts_table)}
        UNION ALL SELECT *, 'location_counts', user_location FROM {posts_table}
        UNION ALL SELECT *, 'sentiment_counts', {SENTIMENT} FROM {posts_table} WHERE polarity IS NOT NULL
    )"""


def terms(docs_table: str, text: str = "lower(text)") -> str:
    """Return SQL that tokenizes documents on whitespace into one row per `term` occurrence."""
    return f"(SELECT *, unnest(regexp_extract_all({text}, '[^{WHITE_SPACE}]+')) AS term FROM {docs_table})"


def leaders(totals_table: str) -> str:
    """Return SQL that builds exact leaderboards from a `(topic, item, n)` table."""
    return f"""
        SELECT topic, {_BOARD_RANK} AS rank, item, n
        FROM {totals_table} QUALIFY rank <= {BOARD_SIZE}
    """


def parse_json_objects(messages_table: str) -> str:
    """Return SQL that adds a `doc` column with the parsed payload, or null if it is not a JSON object."""
    doc_expr = "CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*\\{') THEN payload END::JSON"
    return f"(SELECT *, {doc_expr} AS doc FROM {messages_table})"


def extract_json_string(path: str, doc: str = "doc") -> str:
    """Return SQL that extracts the JSON string at `path`, yielding null if it is missing or not a string."""
    return f"CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN json_extract_string({doc}, '{path}') END"


def extract_json_number(path: str, doc: str = "doc") -> str:
    """Return SQL that extracts the JSON number at `path`, yielding null if it is missing or not a number."""
    is_number = f"json_type({doc}, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_number} THEN try_cast(json_extract_string({doc}, '{path}') AS DOUBLE) END"


def extract_json_integer(path: str, doc: str = "doc") -> str:
    """Return SQL that extracts the JSON integer at `path`, yielding null if it is missing or not a valid BIGINT."""
    is_integer = f"json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(json_extract_string({doc}, '{path}') AS BIGINT) END"


def extract_json_array(path: str, element_expr: str) -> str:
    """Return SQL that applies `element_expr` to each element `e` of the JSON array at `path`, or null for a non-array."""
    array_expr = (
        f"list_transform(json_extract(doc, '{path}[*]'), lambda e: {element_expr})"
    )
    return f"CASE WHEN json_type(doc, '{path}') = 'ARRAY' THEN {array_expr} END"


POST_FIELDS = f"""(
    SELECT *, {extract_json_string("$.text")} AS text, {extract_json_string("$.fetched_at")} AS fetched_at,
           {extract_json_array("$.hashtags", extract_json_string("$", "e"))} AS hashtags,
           {extract_json_string("$.user_location")} AS user_location, {extract_json_number("$.polarity")} AS polarity
    FROM {parse_json_objects("post_messages")}
)"""
VALID_POSTS = (
    f"(SELECT * FROM {POST_FIELDS} WHERE text IS NOT NULL AND polarity IS NOT NULL)"
)

ENRICHED_FIELDS = f"""(
    SELECT *, {extract_json_string("$.tweet")} AS tweet, {extract_json_number("$.polarity")} AS polarity,
           {extract_json_string("$.fetched_at")} AS fetched_at, {extract_json_string("$.recv_time")} AS recv_time
    FROM {parse_json_objects("enriched_messages")}
)"""

_PAIR = f"""{{
    'item': {extract_json_string("$[0]", "e")},
    'n': CASE WHEN json_array_length(e) = 2 AND json_type(e, '$[0]') IN ('VARCHAR', 'NULL')
              THEN {extract_json_integer("$[1]", "e")} END
}}"""
ENVELOPE_FIELDS = f"""(
    SELECT *, topic IN ('word_counts', 'hashtag_counts', 'location_counts', 'sentiment_counts') AS known_topic,
           len(list_filter(pairs, lambda p: p.n > 0)) = len(pairs) AS good_pairs
    FROM (SELECT *, {extract_json_array("$.data", _PAIR)} AS pairs FROM {parse_json_objects("count_messages")})
)"""
ENVELOPE_PAIRS = f"""(
    SELECT topic, message_id, arrived_at, poll, pair.item AS item, arg_max(pair.n, place) AS n
    FROM (
        SELECT *, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS place
        FROM (
            SELECT topic, message_id, arrived_at, pairs,
                   (row_number() OVER (PARTITION BY topic ORDER BY arrived_at, message_id) - 1) // 50 AS poll
            FROM {ENVELOPE_FIELDS} WHERE known_topic AND good_pairs
        )
    )
    GROUP BY ALL
)"""

RECENT_FEED = f"""
    SELECT (row_number() OVER (ORDER BY arrived_at DESC, message_id DESC))::INTEGER AS rank, message_id, tweet,
           {SCORE} AS score, split_part(fetched_at, 'T', 2) AS fetched_time,
           strftime({to_utc("arrived_at")}, '%H:%M:%S') AS dashboard_time
    FROM {ENRICHED_FIELDS}
    WHERE tweet IS NOT NULL AND polarity IS NOT NULL AND contains(fetched_at, 'T')
    QUALIFY rank <= 50
"""


def board_history_sql(counts_table: str) -> str:
    """Return SQL for bounded leaderboard snapshots `(topic, step, rank, item, n)`. Steps must be contiguous from 0."""
    return f"""(
        WITH RECURSIVE counts AS MATERIALIZED (SELECT topic, step, item, n FROM {counts_table}),
        ends AS MATERIALIZED (SELECT topic, max(step) AS last_step FROM counts GROUP BY topic),
        boards AS (
            SELECT topic, -1::BIGINT AS step, 0 AS rank, NULL::VARCHAR AS item, 0::BIGINT AS n FROM ends
            UNION ALL
            SELECT topic, step, {_BOARD_RANK} AS rank, item, n
            FROM (
                SELECT topic, step, item, sum(n)::BIGINT AS n
                FROM (
                    SELECT topic, step + 1 AS step, item, n FROM boards
                    UNION ALL
                    SELECT counts.* FROM counts SEMI JOIN boards
                    ON counts.topic = boards.topic AND counts.step = boards.step + 1
                ) JOIN ends USING (topic)
                WHERE step <= last_step GROUP BY ALL
            )
            QUALIFY rank <= {BOARD_SIZE}
        )
        SELECT * FROM boards WHERE n > 0
    )"""


POLLED_BOARDS = f"""
    SELECT topic, rank, item, n FROM {board_history_sql(f"(SELECT *, poll AS step FROM {ENVELOPE_PAIRS})")}
    QUALIFY step = max(step) OVER (PARTITION BY topic)
"""
