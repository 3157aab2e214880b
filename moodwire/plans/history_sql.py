"""DuckDB SQL equivalents of the queries in `plans.history`."""

from moodwire.plans.shared_sql import (
    BOARD_SIZE,
    ENVELOPE_PAIRS,
    POLLED_BOARDS,
    board_history_sql,
    floor_timestamp,
    items,
    tags,
    to_utc,
)

UPSERT_POST_ARCHIVE = f"""
    SELECT post_id, text, {to_utc("fetched_at")} AS fetched_at, hashtags, user_location, polarity, arrived AS arrived_at,
           min(arrived) OVER (PARTITION BY post_id) AS first_arrived_at,
           count(DISTINCT arrived) OVER (PARTITION BY post_id) AS deliveries
    FROM (SELECT *, {to_utc("arrived_at")} AS arrived FROM posts)
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY arrived DESC) = 1
"""

INCREMENTAL_DAILY_COUNTS = f"""
    SELECT {to_utc("fetched_at")}::DATE AS fetched_day, topic, item, count(*) AS n
    FROM {items("posts")} WHERE fetched_at IS NOT NULL GROUP BY ALL
"""

_POSTS_WITH_STEP = f"""(
    SELECT *, 'hashtag_counts' AS topic, dense_rank() OVER (ORDER BY hour_start) - 1 AS step
    FROM (SELECT {floor_timestamp("arrived_at", 3600)} AS hour_start, hashtags FROM posts)
)"""
_HOURLY_TAG_COUNTS = f"""(
    SELECT topic, step, tag AS item, count(*) AS n FROM {tags(_POSTS_WITH_STEP)} GROUP BY ALL
    UNION ALL SELECT DISTINCT topic, step, NULL, 0 FROM {_POSTS_WITH_STEP}
)"""

BOUNDED_HASHTAG_LEADERBOARD = f"""
    SELECT hour_start, rank, item AS tag, n
    FROM {board_history_sql(_HOURLY_TAG_COUNTS)} JOIN (SELECT DISTINCT step, hour_start FROM {_POSTS_WITH_STEP}) USING (step)
"""

LEADERBOARD_LOSS_AUDIT = f"""
    SELECT topic, item, exact_rank, exact_n, board_rank, board_n, exact_n - coalesce(board_n, 0) AS lost
    FROM (
        SELECT topic, item, sum(n)::BIGINT AS exact_n,
               row_number() OVER (PARTITION BY topic ORDER BY sum(n) DESC, item NULLS LAST) AS exact_rank
        FROM {ENVELOPE_PAIRS} GROUP BY topic, item
    ) LEFT JOIN ({POLLED_BOARDS}) AS board (board_topic, board_rank, board_item, board_n)
    ON topic = board_topic AND item IS NOT DISTINCT FROM board_item
    WHERE board_rank IS NOT NULL OR exact_rank <= {BOARD_SIZE}
"""
