"""DuckDB SQL equivalents of the queries in `plans.feed`."""

from moodwire.plans.shared_sql import (
    ENRICHED_FIELDS,
    SCORE,
    SCORED_POSTS,
    floor_timestamp,
    parsed,
    format_timestamp,
    to_utc,
)

ENRICHED_POSTS = f"""
    SELECT post_id, text AS tweet, length(text)::INTEGER AS length, polarity, sentiment,
           {format_timestamp("arrived_at", "%Y-%m-%d ")} AS recv_time, {to_utc("fetched_at")} AS fetched_at
    FROM {SCORED_POSTS} WHERE text IS NOT NULL
"""

LATEST_FEED = f"""
    SELECT (row_number() OVER (ORDER BY fetched_at DESC, post_id DESC, arrived_at DESC))::INTEGER AS rank,
           post_id, text AS tweet, {SCORE} AS score, {format_timestamp("fetched_at", "")} AS fetched_time,
           strftime({to_utc("arrived_at")}, '%H:%M:%S') AS dashboard_time
    FROM posts WHERE text IS NOT NULL AND polarity IS NOT NULL AND fetched_at IS NOT NULL
    QUALIFY rank <= 50
"""

FEED_SEARCH = f"""
    SELECT row_number() OVER (ORDER BY score, fetched_at DESC NULLS LAST, post_id, arrived_at) AS rank,
           post_id, tweet, score, fetched_at
    FROM (SELECT post_id, text AS tweet, {SCORE} AS score, {to_utc("fetched_at")} AS fetched_at, arrived_at FROM posts)
    WHERE contains(tweet, 'vaccine') AND score <= -0.5
"""

STAGE_LATENCY = f"""
    SELECT minute_start, stage, count(*) AS n, avg(delay) AS mean_micros, max(delay) AS max_micros
    FROM (
        SELECT minute_start, unnest(['to_stream', 'to_dashboard', 'total']) AS stage,
               unnest([received - fetched, arrived - received, arrived - fetched]) AS delay
        FROM (
            SELECT {floor_timestamp("arrived_at", 60)} AS minute_start, epoch_us(arrived_at) AS arrived,
                   epoch_us({parsed("fetched_at")}) AS fetched, epoch_us({parsed("recv_time")}) AS received
            FROM {ENRICHED_FIELDS}
        )
        WHERE fetched IS NOT NULL AND received IS NOT NULL
    )
    GROUP BY ALL
"""

FEED_OUTAGES = """
    WITH receipts AS (SELECT id, min(epoch_us(fetched_at)) AS micros FROM statuses GROUP BY id)
    SELECT make_timestamp(lag(micros) OVER in_order) AS silent_from, make_timestamp(micros) AS silent_until,
           micros - lag(micros) OVER in_order AS silent_micros,
           lag(max(id)) OVER in_order AS last_id, min(id) AS next_id
    FROM receipts GROUP BY micros WINDOW in_order AS (ORDER BY micros) QUALIFY silent_micros > 300000000
"""
