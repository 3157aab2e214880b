"""DuckDB reference queries for `plans.counts`."""

from moodwire.plans.shared_sql import (
    CLEANED_FOR_COUNTS,
    SCORED_POSTS,
    STOP_LIST,
    items,
    leaders,
    tags,
    words,
)

CLEAN_TEXT_FOR_COUNTS = f"SELECT post_id, {CLEANED_FOR_COUNTS} AS cleaned FROM posts"

WORD_COUNTS = f"SELECT word, count(*) AS n FROM {words('posts')} GROUP BY word"

NORMALIZED_WORD_COUNTS = f"""
    SELECT word, count(*) AS n, count(DISTINCT line) AS n_posts
    FROM (
        SELECT line, unnest(string_split(lower({CLEANED_FOR_COUNTS}), ' ')) AS word
        FROM (SELECT row_number() OVER () AS line, text FROM posts)
    )
    WHERE word NOT IN ('', {STOP_LIST})
    GROUP BY word
"""

HASHTAG_COUNTS = f"SELECT tag, count(*) AS n FROM {tags('posts')} GROUP BY tag"

LOCATION_COUNTS = (
    "SELECT user_location, count(*) AS n FROM posts GROUP BY user_location"
)

SENTIMENT_COUNTS = f"""
    SELECT sentiment, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM {SCORED_POSTS} GROUP BY sentiment
"""

TOP_HASHTAGS = f"""
    SELECT (row_number() OVER (ORDER BY n DESC, tag))::INTEGER AS rank, tag, n
    FROM ({HASHTAG_COUNTS}) QUALIFY rank <= 100
"""

WORD_CLOUD_WEIGHTS = f"""
    SELECT *, CASE WHEN weight * 1000 > 1 THEN weight * 1000 END AS font_size, word || font_size::VARCHAR AS hover_text
    FROM (
        SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank, word, n, n / max(n) OVER () AS weight
        FROM ({WORD_COUNTS}) QUALIFY rank <= 100
    )
"""

ARCHIVE_LEADERBOARDS = leaders(
    f"(SELECT topic, item, count(*) AS n FROM {items('posts')} GROUP BY ALL)"
)
