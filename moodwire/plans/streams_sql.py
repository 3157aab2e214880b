"""DuckDB SQL equivalents of the `plans.streams` queries whose final results don't depend on a model or wall-clock time."""

from moodwire.plans.shared_sql import (
    BREAKDOWN,
    ENVELOPE_PAIRS,
    POLLED_BOARDS,
    RECENT_FEED,
    SCORED_POSTS,
    SENTIMENT,
    VALID_POSTS,
    floor_timestamp,
    items,
    leaders,
    format_timestamp,
    to_utc,
)

STREAM_ENRICHED_POSTS = f"""
    SELECT message_id, text AS tweet, length(text)::INTEGER AS length, polarity, {SENTIMENT} AS sentiment,
           {format_timestamp("arrived_at", "%Y-%m-%d ")} AS recv_time, fetched_at
    FROM {VALID_POSTS}
"""

STREAM_FAN_OUT_JOB = f"""
    WITH timed AS (SELECT *, {floor_timestamp("arrived_at", 0.8)} AS interval_start FROM {VALID_POSTS})
    SELECT interval_start, topic, item, count(*) AS n FROM {items("timed")} GROUP BY ALL
    UNION ALL
    SELECT interval_start, 'result', NULL, count(*) FROM timed GROUP BY interval_start
"""

DASHBOARD_LEADERBOARDS_JOB = POLLED_BOARDS

DASHBOARD_FEED_JOB = RECENT_FEED

DASHBOARD_SNAPSHOT_JOB = f"""
    WITH sized AS (
        SELECT *, n / max(n) OVER per_topic * 1000 AS font_size, n / sum(n) OVER per_topic AS share
        FROM ({POLLED_BOARDS}) WINDOW per_topic AS (PARTITION BY topic)
    )
    SELECT 'feed' AS panel, rank, tweet AS item, NULL::BIGINT AS n, score AS amount FROM ({RECENT_FEED})
    UNION ALL
    SELECT 'word_cloud', rank, item, n, CASE WHEN font_size > 1 THEN font_size END
    FROM sized WHERE topic = 'word_counts'
    UNION ALL
    SELECT 'hashtags', rank, item, n, NULL FROM sized WHERE topic = 'hashtag_counts'
    UNION ALL
    SELECT 'sentiment', rank, item, n, share FROM sized WHERE topic = 'sentiment_counts'
"""

MESSAGES_TO_LEADERBOARDS_JOB = leaders(
    f"(SELECT topic, item, count(*) AS n FROM {items(VALID_POSTS)} GROUP BY ALL)"
)

STREAM_EVENT_TIME_COUNTS = f"""
    SELECT {floor_timestamp("fetched_at", 0.8)} AS window_start, topic, item, count(*) AS n
    FROM {items("posts")}
    WHERE epoch_us(arrived_at) - epoch_us(fetched_at) <= 600000000
    GROUP BY ALL
"""

STREAM_RUNNING_TOTALS = f"""
    SELECT topic, item, sum(n)::BIGINT AS n, count(*) AS envelopes, max({to_utc("arrived_at")}) AS last_arrived_at
    FROM {ENVELOPE_PAIRS} GROUP BY ALL
"""

STREAM_SLIDING_SENTIMENT = f"""
    SELECT *, n_negative / n AS negative_share
    FROM (
        SELECT {floor_timestamp("arrived_at", 300)} - to_minutes(5 * slides) AS window_start, {BREAKDOWN}
        FROM (SELECT *, unnest(range(12)) AS slides FROM {SCORED_POSTS})
        GROUP BY ALL
    )
"""

STREAM_COUNTS_WITHOUT_REDELIVERIES = f"""
    WITH earliest AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY arrived_at) = 1)
    SELECT topic, item, count(*) AS n FROM {items("earliest")} GROUP BY ALL
"""

_USABLE_POSTS = "(SELECT * FROM posts WHERE text IS NOT NULL AND polarity IS NOT NULL)"
_LIVE_POSTS = f"(SELECT * FROM {VALID_POSTS} WHERE coalesce(arrived_at > (SELECT max(arrived_at) FROM posts), true))"
BACKFILL_THEN_STREAM_JOB = f"""
    SELECT topic, item, count(*) FILTER (NOT live) AS archive_n, count(*) FILTER (live) AS live_n, count(*) AS n
    FROM (
        SELECT topic, item, false AS live FROM {items(_USABLE_POSTS)}
        UNION ALL SELECT topic, item, true FROM {items(_LIVE_POSTS)}
    )
    GROUP BY ALL
"""
