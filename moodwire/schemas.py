"""Schema definitions and topic names."""

POSTS_TOPIC = "posts"
FEED_TOPIC = "result"
WORDS_TOPIC = "word_counts"
HASHTAGS_TOPIC = "hashtag_counts"
LOCATIONS_TOPIC = "location_counts"
SENTIMENTS_TOPIC = "sentiment_counts"
COUNT_TOPICS = (WORDS_TOPIC, HASHTAGS_TOPIC, LOCATIONS_TOPIC, SENTIMENTS_TOPIC)

POINT_TYPE = "struct<type: string, coordinates: array<double>>"
ENTITIES_TYPE = "struct<hashtags: array<struct<text: string>>>"
AUTHOR_TYPE = "struct<screen_name: string, location: string>"

# Schemas for messages read from or published to a topic, and for messages rejected by a consumer.
MESSAGE_SCHEMA = "topic string, message_id bigint, arrived_at timestamp, payload string"
REJECTED_MESSAGE_SCHEMA = (
    "message_id bigint, arrived_at timestamp, payload string, reason string"
)

# JSON payload schemas.
STATUS_SCHEMA = f"""
    id bigint, text string, lang string, created_at string, geo {POINT_TYPE}, coordinates {POINT_TYPE},
    entities {ENTITIES_TYPE}, `user` {AUTHOR_TYPE}
"""
POST_SCHEMA = f"""
    text string, created_at string, fetched_at string, geo array<double>, coordinates {POINT_TYPE},
    hashtags array<string>, user_location string, polarity double
"""
ENRICHED_POST_SCHEMA = """
    tweet string, length int, polarity double, sentiment string, recv_time string, fetched_at string
"""
ENVELOPE_SCHEMA = "data array<array<string>>"

# The 29 fields of the raw labelled corpus, in file order, and the three retained after cleaning.
RAW_CORPUS_SCHEMA = """
    row_id bigint, tweet_id bigint, user_id bigint,
    t1 int, t2 int, t3 int, t4 int, t5 int, t6 int, t7 int, t8 int, t9 int, t10 int,
    valence_intensity double, anger_intensity double, fear_intensity double,
    sadness_intensity double, joy_intensity double,
    sentiment_category string, emotion_category string, keyword_used string, country_region string,
    date_stamp string, text string, hashtags string, created_at string, coordinates string,
    geo string, lang string
"""
CORPUS = "row_id bigint, text string, sentiment_category string"

TABLE_SCHEMAS = {
    "posts": f"""
        post_id bigint, text string, created_at timestamp, fetched_at timestamp, geo array<double>,
        coordinates {POINT_TYPE}, hashtags array<string>, user_location string, polarity double,
        arrived_at timestamp
    """,
    "statuses": f"""
        id bigint, text string, lang string, created_at timestamp, geo {POINT_TYPE}, coordinates {POINT_TYPE},
        place struct<name: string, country: string>, entities {ENTITIES_TYPE}, author {AUTHOR_TYPE},
        fetched_at timestamp
    """,
    "status_lines": "line_id bigint, fetched_at timestamp, payload string",
    "post_messages": "message_id bigint, arrived_at timestamp, payload string",
    "enriched_messages": "message_id bigint, arrived_at timestamp, payload string",
    "count_messages": MESSAGE_SCHEMA,
    "labelled_posts": RAW_CORPUS_SCHEMA,
    "corpus_records": "record_id bigint, csv_record string",
    "training_corpus": CORPUS,
}
