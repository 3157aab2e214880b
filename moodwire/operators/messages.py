"""JSON message serialization, parsing and validation for posts and enriched posts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from moodwire import schemas
from moodwire.functions.clock import (
    parse_stamp,
    precise_stamp,
    format_timestamp_seconds,
)
from moodwire.functions.strict_json import (
    parse_json_object,
    build_typed_fields_sql,
    to_json_object,
)
from moodwire.operators.validation import check

_PAYLOAD_REJECTION_RULES = {
    "the payload is empty": "payload IS NULL OR trim(payload) = ''",
    "the payload is not a complete JSON object": "parsed IS NULL",
}
_POST_REJECTION_RULES = {
    "text is missing or not a string": "text IS NULL",
    "polarity is missing or not a number": "polarity IS NULL",
}
_ENRICHED_REJECTION_RULES = {
    "tweet is missing or not a string": "tweet IS NULL",
    "polarity is missing or not a number": "polarity IS NULL",
    "fetched_at is not a string with a T before the time": "fetched_at IS NULL OR NOT contains(fetched_at, 'T')",
}


def with_payload_fields(messages: DataFrame, schema: str) -> DataFrame:
    """Parse each `payload` into `parsed` and add the `schema` fields as columns; unparseable values become null."""
    fields = StructType.fromDDL(schema)
    parsed = with_columns_evaluated_once(
        messages,
        parse_json_object("payload", fields.names, VariantType()).alias("parsed"),
    )
    return parsed.selectExpr("*", *build_typed_fields_sql("parsed", fields))


def parse_payloads(messages: DataFrame, schema: str, *keep_cols: str) -> DataFrame:
    """Select `keep_cols` followed by the `schema` fields of each JSON `payload`, without validation."""
    return with_payload_fields(messages, schema).select(
        *keep_cols, *StructType.fromDDL(schema).names
    )


def validate_payload_fields(
    decoded: DataFrame, rejection_rules: Mapping[str, str]
) -> DataFrame:
    """Validate messages that have a `parsed` column. The raw `payload` is retained only for rejected messages."""
    validated = check(decoded, {**_PAYLOAD_REJECTION_RULES, **rejection_rules}).drop(
        "parsed"
    )
    return validated.withColumn("payload", F.expr("if(reason IS NULL, NULL, payload)"))


def with_columns_evaluated_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add expensive columns through a generator, so that predicate pushdown doesn't evaluate them again."""
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def decode_posts(messages: DataFrame) -> DataFrame:
    """Parse and validate post messages. A post requires a string `text` and a numeric `polarity`."""
    return validate_payload_fields(
        with_payload_fields(messages, schemas.POST_SCHEMA), _POST_REJECTION_RULES
    )


def decode_enriched(messages: DataFrame) -> DataFrame:
    """Parse enriched-post messages and validate the fields that the feed needs to display them."""
    return validate_payload_fields(
        with_payload_fields(messages, schemas.ENRICHED_POST_SCHEMA),
        _ENRICHED_REJECTION_RULES,
    )


def validate_stored_posts(posts: DataFrame) -> DataFrame:
    """Validate stored posts with the same rules as post messages."""
    return check(posts, _POST_REJECTION_RULES)


def with_parsed_timestamps(posts: DataFrame) -> DataFrame:
    """Parse the `created_at` and `fetched_at` strings of decoded posts into timestamps."""
    return posts.withColumns(
        {name: parse_stamp(name) for name in ("created_at", "fetched_at")}
    )


def with_formatted_timestamps(posts: DataFrame) -> DataFrame:
    """Format `created_at` and `fetched_at` as the timestamp strings used in messages."""
    return posts.withColumns(
        {
            "created_at": format_timestamp_seconds("created_at"),
            "fetched_at": precise_stamp("fetched_at"),
        }
    )


def encode(df: DataFrame, schema: str, topic: str) -> DataFrame:
    """Serialize the `schema` columns of each row as a JSON message for `topic`.

    The input must provide `message_id` and `arrived_at`, so a post can be traced through all stages.
    """
    payload = to_json_object(StructType.fromDDL(schema))
    return df.select(
        F.lit(topic).alias("topic"),
        "message_id",
        "arrived_at",
        payload.alias("payload"),
    )
