"""Count envelopes: the partial counts of one interval, serialized as `{"data": [["item", 2], [null, 3]]}`."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from moodwire import schemas
from moodwire.functions.clock import floor_time
from moodwire.functions.sql import quoted
from moodwire.functions.strict_json import build_json_sql, parse_json_object
from moodwire.operators.counts import (
    DEFAULT_EXCLUSIONS,
    CountExclusions,
    count_topic_items,
)
from moodwire.operators.messages import (
    validate_payload_fields,
    with_columns_evaluated_once,
)

INTERVAL = timedelta(milliseconds=800)
CHARACTERS_PER_PART = 200_000

_PART_ID_BITS = 20
_OPENING, _CLOSING = '{"data":[', "]}"
_COUNT_TOPICS_SQL = ", ".join(map(quoted, schemas.COUNT_TOPICS))
# Spark parses both elements of a pair as strings, so their JSON types are validated against the raw list text.
_PAIR_PATTERN = r'\[\s*+(?:null|"(?:[^"\\]++|\\.)*+")\s*+,\s*+[1-9][0-9]*+\s*+\]'
_PAIR_LIST_PATTERN = rf"\A\[(?:\s*+{_PAIR_PATTERN}\s*+,?)*+\s*+\]\z"
_REJECTION_RULES = {
    "the topic is not a count topic": f"topic NOT IN ({_COUNT_TOPICS_SQL})",
    "data is missing or not a list of pairs": "parsed.data IS NULL OR NOT startswith(parsed.data, '[')",
    "a pair is not [string or null, positive integer]": "pairs IS NULL OR exists(pairs, pair -> pair.n IS NULL)",
}
_PARSE_PAIRS_SQL = f"""
    if(parsed.data RLIKE {quoted(_PAIR_LIST_PATTERN)}, transform(
        from_json(payload, '{schemas.ENVELOPE_SCHEMA}').data,
        pair -> struct(pair[0] AS item, try_cast(pair[1] AS bigint) AS n)
    ), NULL)
"""
# Most envelopes have no duplicate items. Sort the rest by item and position, and keep each item's last pair.
_DEDUPLICATE_PAIRS_SQL = """
    if(size(array_distinct(pairs.item)) = size(pairs), pairs, flatten(transform(
        array(sort_array(transform(pairs, (pair, place) -> struct(pair.item AS item, place, pair.n AS n)))),
        sorted -> transform(
            filter(sorted, (pair, i) -> i = size(sorted) - 1 OR NOT pair.item <=> get(sorted, i + 1).item),
            pair -> struct(pair.item AS item, pair.n AS n)
        )
    )))
"""


def decode_envelopes(messages: DataFrame) -> DataFrame:
    """Parse and validate count messages, adding `pairs` and a `continues` flag for continuation parts.

    One invalid pair rejects the whole envelope.
    """
    parsed = with_columns_evaluated_once(
        messages,
        parse_json_object("payload", ["data", "continues"], StringType()).alias(
            "parsed"
        ),
    )
    decoded = with_columns_evaluated_once(
        parsed,
        F.expr(_PARSE_PAIRS_SQL).alias("pairs"),
        F.expr("parsed.continues <=> 'true' AS continues"),
    )
    return validate_payload_fields(decoded, _REJECTION_RULES)


def explode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Explode each valid envelope into one row per `item` with its count `n`, keeping the last of any duplicates."""
    return envelopes.select("*", F.inline(F.expr(_DEDUPLICATE_PAIRS_SQL))).drop("pairs")


def sum_counts(counts: DataFrame, *by: str) -> DataFrame:
    """Sum partial counts by topic, item and any additional `by` columns."""
    return counts.groupBy(*by, "topic", "item").agg(F.sum("n").alias("n"))


def build_interval_envelopes(
    posts: DataFrame,
    interval: timedelta = INTERVAL,
    exclusions: CountExclusions = DEFAULT_EXCLUSIONS,
    characters_per_part: int = CHARACTERS_PER_PART,
) -> DataFrame:
    """Count items per arrival-time interval and serialize them as envelopes, with a `pairs` count and `total`.

    Every interval with posts gets an envelope on every topic, even if it is empty. During a burst,
    items are hash-partitioned into one numbered `part` per `characters_per_part` of input, which bounds
    the size of each message and aggregation group. Consumers sum the parts like any other envelopes.
    """
    bucketed_posts = posts.withColumn(
        "interval_start", floor_time("arrived_at", interval)
    )
    counts = _with_part_id(
        count_topic_items(bucketed_posts, "interval_start", rules=exclusions),
        bucketed_posts,
        characters_per_part,
    )
    # Every post yields a location row, even if null, so use those rows to emit a part 0 placeholder for every topic.
    placeholder_topics_sql = f"if(topic = '{schemas.LOCATIONS_TOPIC}', array(NULL, {_COUNT_TOPICS_SQL}), array(NULL))"
    entries = counts.selectExpr(
        "*", f"explode({placeholder_topics_sql}) AS vouched"
    ).selectExpr(
        "interval_start",
        "nvl(vouched, topic) AS topic",
        "if(vouched IS NULL, part, 0) AS part",
        f"if(vouched IS NULL, concat('[', {build_json_sql('item', StringType())}, ',', n, ']'), NULL) AS pair",
        "if(vouched IS NULL, n, 0) AS n",
    )
    return entries.groupBy("interval_start", "topic", "part").agg(
        _serialize_payload("pair"),
        F.expr("count(pair) AS pairs"),
        F.expr("sum(n) AS total"),
    )


def merge_envelope_parts(envelopes: DataFrame) -> DataFrame:
    """Concatenate the parts, already serialized in parallel, into exactly one envelope per interval and topic."""
    pairs_sql = f"nullif(substring(payload, {len(_OPENING) + 1}, length(payload) - {len(_OPENING + _CLOSING)}), '')"
    count_aggs = F.sum("pairs").alias("pairs"), F.sum("total").alias("total")
    return envelopes.groupBy("interval_start", "topic").agg(
        F.min("part").alias("part"), _serialize_payload(pairs_sql), *count_aggs
    )


def _serialize_payload(pairs_sql: str) -> Column:
    """Aggregate a small group of pairs or parts into a JSON payload, sorted so task retries produce identical bytes."""
    return F.expr(
        f"concat('{_OPENING}', array_join(sort_array(collect_list({pairs_sql})), ','), '{_CLOSING}') AS payload"
    )


def envelopes_to_messages(envelopes: DataFrame, batch_id: int) -> DataFrame:
    """Convert serialized envelopes to messages, timestamped with the start of their interval.

    Continuation parts sort after the first part and are flagged with `continues`.
    """
    message_id_sql = f"shiftleft(xxhash64('{batch_id}', interval_start, topic), {_PART_ID_BITS}) + part AS message_id"
    payload_sql = """if(part > 0, concat('{"continues":true,', substring(payload, 2)), payload) AS payload"""
    return envelopes.selectExpr(
        "topic", message_id_sql, "interval_start AS arrived_at", payload_sql
    )


def _with_part_id(
    counts: DataFrame, posts: DataFrame, characters_per_part: int
) -> DataFrame:
    num_parts_sql = f"ceil(sum(octet_length(concat_ws(' ', text, hashtags, user_location)) + 1) / {characters_per_part})"
    # Join only the multi-part intervals, so that side is small enough for adaptive query execution to broadcast.
    burst_intervals = (
        posts.groupBy("interval_start")
        .agg(F.expr(f"{num_parts_sql} AS parts"))
        .filter("parts > 1")
    )
    joined = counts.join(burst_intervals, "interval_start", "left")
    return joined.selectExpr(
        *counts.columns, "pmod(xxhash64(item), nvl(parts, 1)) AS part"
    )
