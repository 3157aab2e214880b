"""DuckDB SQL equivalents of the queries in `plans.trends`."""

from moodwire.plans.shared_sql import (
    BREAKDOWN,
    IS_NAN,
    SCORED_POSTS,
    floor_timestamp,
    tags,
    to_utc,
    words,
)

_MEAN_POLARITY = f"avg(polarity) FILTER (NOT {IS_NAN}) AS mean_polarity"
_HOURLY_TAG_COUNTS = f"""(
    SELECT {floor_timestamp("fetched_at", 3600)} AS hour_start, tag, count(*) AS n
    FROM {tags("posts")} WHERE fetched_at IS NOT NULL GROUP BY ALL
)"""

HOURLY_SENTIMENT_TREND = f"""
    SELECT *, n_negative / n AS negative_share,
           sum(n_negative) OVER so_far / sum(n) OVER so_far AS running_negative_share
    FROM (
        SELECT {floor_timestamp("fetched_at", 3600)} AS hour_start, {BREAKDOWN}
        FROM {SCORED_POSTS} WHERE fetched_at IS NOT NULL GROUP BY ALL
    )
    WINDOW so_far AS (ORDER BY hour_start)
"""

HOURLY_TOP_HASHTAGS = f"""
    SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY n DESC, tag))::INTEGER AS rank, tag, n
    FROM {_HOURLY_TAG_COUNTS} QUALIFY rank <= 10
"""

RISING_HASHTAGS = f"""
    SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY gain DESC, tag))::INTEGER AS rank,
           tag, n, previous_n, gain
    FROM (
        SELECT this.*, coalesce(earlier.n, 0) AS previous_n, this.n - coalesce(earlier.n, 0) AS gain
        FROM {_HOURLY_TAG_COUNTS} AS this LEFT JOIN {_HOURLY_TAG_COUNTS} AS earlier
        ON earlier.tag = this.tag AND earlier.hour_start = this.hour_start - INTERVAL 1 HOUR
    )
    WHERE gain > 0 QUALIFY rank <= 10
"""

SENTIMENT_BY_HASHTAG = f"""
    SELECT tag, {BREAKDOWN}, {_MEAN_POLARITY}
    FROM {tags(f"(SELECT sentiment, polarity, list_distinct(hashtags) AS hashtags FROM {SCORED_POSTS})")}
    GROUP BY tag
"""

SENTIMENT_BY_LOCATION = f"""
    SELECT *, n_negative / n AS negative_share
    FROM (
        SELECT {to_utc("fetched_at")}::DATE AS fetched_day, user_location, {BREAKDOWN}, {_MEAN_POLARITY}
        FROM {SCORED_POSTS} WHERE fetched_at IS NOT NULL GROUP BY ALL
    )
"""

TOP_HASHTAGS_BY_LOCATION = f"""
    WITH busiest AS (
        SELECT (row_number() OVER (ORDER BY count(*) DESC, user_location NULLS LAST))::INTEGER AS location_rank,
               user_location, count(*) AS location_posts
        FROM posts GROUP BY user_location QUALIFY location_rank <= 100
    ),
    uses AS (SELECT user_location AS place, tag, count(*) AS n FROM {tags("posts")} GROUP BY ALL)
    SELECT busiest.*, (row_number() OVER (PARTITION BY location_rank ORDER BY n DESC, tag))::INTEGER AS tag_rank, tag, n
    FROM busiest JOIN uses ON place IS NOT DISTINCT FROM user_location
    QUALIFY tag_rank <= 10
"""

TOP_WORDS_BY_SENTIMENT = f"""
    SELECT sentiment, (row_number() OVER (PARTITION BY sentiment ORDER BY n DESC, word))::INTEGER AS rank, word, n,
           n / sum(n) OVER (PARTITION BY word) AS share_of_word
    FROM (SELECT sentiment, word, count(*) AS n FROM {words(SCORED_POSTS)} GROUP BY ALL)
    QUALIFY rank <= 100
"""

HASHTAG_PAIRS = f"""
    WITH carried AS MATERIALIZED (
        SELECT DISTINCT line, tag FROM {tags("(SELECT row_number() OVER () AS line, hashtags FROM posts)")}
    ),
    counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS carriers FROM carried)
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n, a.carriers AS n_a, b.carriers AS n_b
    FROM counted AS a JOIN counted AS b ON a.line = b.line AND a.tag < b.tag
    GROUP BY ALL
"""

SENTIMENT_MAP_CELLS = f"""
    SELECT floor(lon)::INTEGER AS cell_lon, floor(lat)::INTEGER AS cell_lat, {BREAKDOWN}
    FROM (SELECT sentiment, coordinates.coordinates[1] AS lon, coordinates.coordinates[2] AS lat FROM {SCORED_POSTS})
    WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
    GROUP BY ALL
"""

MOST_REPOSTED_TEXTS = f"""
    SELECT (row_number() OVER (ORDER BY n_posts DESC, text))::INTEGER AS rank, *
    FROM (
        SELECT text, count(DISTINCT post_id) AS n_posts, count(DISTINCT user_location) AS n_locations,
               min({to_utc("arrived_at")}) AS first_arrived_at, max({to_utc("arrived_at")}) AS last_arrived_at
        FROM posts WHERE starts_with(text, 'RT @') GROUP BY text
    )
    QUALIFY rank <= 100
"""
