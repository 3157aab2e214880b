"""Tests for column expressions, using edge cases and Python's string, number and JSON handling as a reference."""

import json
import math
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from moodwire import schemas
from moodwire.functions import clock, sentiment, text
from moodwire.functions.sql import is_one_of
from moodwire.functions.stemming import stem
from moodwire.operators.messages import decode_posts, encode, parse_payloads
from tests.helpers import assert_same_rows, at, create_df, records

FEW_LARGE_EXAMPLES = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)
NAN = float("nan")


def apply_column_function(spark, function, values, data_type="string"):
    df = create_df(spark, [{"value": value} for value in values], f"value {data_type}")
    return [
        row["result"] for row in records(df.select(function("value").alias("result")))
    ]


def test_clean_for_counts_and_clean_for_training(spark):
    cases = {
        "RT @bob: Stay #safe_now https://example.org/x": (
            " : Stay safe now ",
            "RT : Stay safe now",
        ),
        "@some_body hi": (" body hi", " body hi"),
        "ALERT The the the,": ("ALE The the the,", "ALERT The the the,"),
        "awwww ok ok": ("a ok ok", "a ok ok"),
        "me@example.org": ("me.org", "me.org"),
        "@_x htt://u z": ("  z", "z"),
        "x\nz  q": ("x\nz  q", "x z q"),
        "ok 😷 go": ("ok 😷 go", "ok  go"),
        "http://u\u00a0z": ("\u00a0z", "z"),
        "R#T RRTT": (" RT", "RT RRTT"),
        "ww@aw.x www @": ("ww.x www @", "ww.x www @"),
        "": ("", ""),
        None: (None, None),
    }
    actual = zip(
        apply_column_function(spark, text.clean_for_counts, cases),
        apply_column_function(spark, text.clean_for_training, cases),
    )
    assert dict(zip(cases, actual)) == cases


def test_whitespace_split_matches_python_str_split(spark):
    all_characters = "x".join(chr(code_point) for code_point in range(0xD800))
    samples = [all_characters, "", " ", " a", "a ", "a  b\n", "😷 𝐑", None]
    expected = [None if sample is None else sample.split() for sample in samples]
    assert apply_column_function(spark, text.split_on_white_space, samples) == expected


def test_keywords_match_whole_terms_ignoring_ascii_case_only(spark):
    cases = {
        "#COVID19": True,
        "covid19,": True,
        "écovid19": True,
        "a c++ b": True,
        "MASK": True,
        "covid19_update": False,
        "postcovid19": False,
        "COVID-19": False,
        "cc": False,
        "mas\u212a": False,
        None: None,
    }
    matches = apply_column_function(
        spark,
        lambda column: text.contains_keyword(column, ["covid19", "c++", "mask"]),
        cases,
    )
    assert dict(zip(cases, matches)) == cases


def test_stop_words_match_spark_english_list_with_contraction_changes(spark):
    added = """
        ain aren couldn d didn doesn hadn hasn haven isn ll m ma mightn mightn't mustn needn needn't o re shan
        should've shouldn that'll ve wasn weren won wouldn y
    """
    removed = """
        can't cannot could he'd he'll he's here's how's i'd i'll i'm i've let's ought she'd she'll that's there's
        they'd they'll they're they've we'd we'll we're we've what's when's where's who's why's would
    """
    expected = {
        *StopWordsRemover.loadDefaultStopWords("english"),
        *added.split(),
    } - set(removed.split())
    assert sorted(text.STOP_WORDS) == sorted(expected) and len(expected) == 179


def test_is_one_of_handles_special_characters(spark):
    words = ["it's", "back\\slash", "${spark.app.name}", '"', "\n", "\\u0041", ""]
    assert apply_column_function(
        spark, lambda column: is_one_of(column, words), [*words, "A"]
    ) == [True] * len(words) + [False]
    assert apply_column_function(
        spark, lambda column: is_one_of(column, []), ["a"]
    ) == [False]


def test_sentiment_labels(spark):
    labels = apply_column_function(
        spark,
        sentiment.sentiment_label,
        [0.0, 0.4999, 0.5, NAN, 0.501, 1.0, None],
        "double",
    )
    assert labels == [
        "Positive",
        "Positive",
        "Neutral",
        "Neutral",
        "Negative",
        "Negative",
        None,
    ]


def test_signed_score_matches_python_rounding_to_two_decimals(spark):
    polarities = [step / 10_000 for step in range(10_001)] + [-7000.0, math.inf, NAN]
    expected = [round((0.5 - polarity) / 0.5, 2) + 0.0 for polarity in polarities]
    assert list(
        map(
            repr,
            apply_column_function(spark, sentiment.signed_score, polarities, "double"),
        )
    ) == list(map(repr, expected))


def test_categories_are_normalized_and_only_negative_is_class_one(spark):
    categories = [
        "very negative",
        "negative",
        "very positive",
        "Negative",
        "negative ",
        None,
    ]
    normalized = apply_column_function(spark, sentiment.fold_category, categories)
    assert normalized == [
        "negative",
        "negative",
        "positive",
        "Negative",
        "negative ",
        None,
    ]
    assert apply_column_function(spark, sentiment.class_label, normalized) == [
        1,
        1,
        0,
        0,
        0,
        0,
    ]


def test_timestamps_stay_utc_across_session_dst_transitions(spark, setting):
    setting("spark.sql.session.timeZone", "America/New_York")
    timestamps = [
        datetime(2021, 11, 7, 5, 30, tzinfo=UTC),
        datetime(2021, 11, 7, 6, 30, 0, 1, tzinfo=UTC),
        datetime(2021, 3, 14, 2, 30, 4, 250_000, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    formatted = apply_column_function(
        spark, clock.precise_stamp, timestamps, "timestamp"
    )
    assert formatted == [ts.replace(tzinfo=None).isoformat() for ts in timestamps]
    assert apply_column_function(spark, clock.parse_stamp, formatted) == timestamps
    assert apply_column_function(spark, clock.utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    hours = apply_column_function(
        spark,
        lambda column: clock.floor_time(column, clock.HOUR),
        timestamps,
        "timestamp",
    )
    assert hours == [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]


def test_invalid_timestamps_parse_to_null(spark):
    invalid = [
        "2021",
        "2021-04-05",
        "10:00:00",
        "2021-02-30 10:00:00",
        "now",
        "2021-04-05T10:00:00Z",
        "",
        None,
    ]
    assert apply_column_function(spark, clock.parse_stamp, invalid) == [None] * len(
        invalid
    )
    instants = [
        "2021-04-05T02:00:00+02:00",
        "2021-04-05T00:00:00Z",
        "2021-04-05T00:00:00",
        "unknown",
    ]
    assert apply_column_function(spark, clock.parse_instant, instants) == [
        at(),
        at(),
        at(),
        None,
    ]
    assert apply_column_function(spark, clock.time_of_day, ["aTbTc", "T", "none"]) == [
        "b",
        "",
        None,
    ]


def test_floor_time_aligns_intervals_to_epoch(spark):
    timestamps = [at(), at(microseconds=799_999), at(milliseconds=800)]
    starts = apply_column_function(
        spark,
        lambda column: clock.floor_time(column, timedelta(milliseconds=800)),
        timestamps,
        "timestamp",
    )
    assert starts == [at(), at(), at(milliseconds=800)]


def test_stem_matches_porter_paper_examples():
    examples = """
        caresses caress, ponies poni, ties ti, caress caress, cats cat, feed feed, agreed agre, plastered plaster,
        bled bled, motoring motor, sing sing, conflated conflat, troubled troubl, sized size, hopping hop, tanned tan,
        falling fall, hissing hiss, fizzed fizz, failing fail, filing file, happy happi, sky sky, relational relat,
        conditional condit, rational ration, valenci valenc, digitizer digit, conformabli conform, radicalli radic,
        differentli differ, vileli vile, analogousli analog, vietnamization vietnam, predication predic,
        operator oper, feudalism feudal, decisiveness decis, hopefulness hope, callousness callous, formaliti formal,
        sensitiviti sensit, sensibiliti sensibl, triplicate triplic, formative form, formalize formal,
        electriciti electr, electrical electr, goodness good, revival reviv, allowance allow, inference infer,
        airliner airlin, gyroscopic gyroscop, adjustable adjust, defensible defens, irritant irrit,
        replacement replac, adjustment adjust, dependent depend, adoption adopt, homologou homolog, communism commun,
        activate activ, angulariti angular, effective effect, bowdlerize bowdler, probate probat, rate rate,
        cease ceas, controll control, roll roll, generalizations gener, oscillators oscil
    """
    expected = dict(pair.split() for pair in examples.split(","))
    assert {word: stem(word) for word in expected} == expected


@pytest.mark.parametrize(
    ("word", "expected"),
    [
        ("is", "is"),
        ("this", "thi"),
        ("masks,", "masks,"),
        ("ies", "i"),
        ("ing", "ing"),
        ("eed", "eed"),
        ("possibly", "possibli"),
        ("analogy", "analogi"),
        ("opinion", "opinion"),
        ("agreement", "agreement"),
        ("cafés", "café"),
        ("yyying", "yy"),
        ("a11ed", "a1"),
    ],
)
def test_stem_edge_cases_follow_original_porter_rules(word, expected):
    assert stem(word) == expected


NUMBERS = st.none() | st.floats()
NUMBER_LISTS = st.none() | st.lists(NUMBERS, max_size=3)
STRINGS = (
    st.none()
    | st.text()
    | st.sampled_from(["NaN", '"NaN"', "[x]", "null", '"polarity":"NaN"'])
)
POSTS = st.fixed_dictionaries(
    {
        "text": STRINGS,
        "created_at": STRINGS,
        "fetched_at": STRINGS,
        "geo": NUMBER_LISTS,
        "coordinates": st.none()
        | st.fixed_dictionaries({"type": STRINGS, "coordinates": NUMBER_LISTS}),
        "hashtags": st.none() | st.lists(STRINGS, max_size=3),
        "user_location": STRINGS,
        "polarity": NUMBERS,
    }
)


@FEW_LARGE_EXAMPLES
@given(posts=st.lists(POSTS, min_size=25, max_size=40))
def test_post_encoding_round_trip(spark, posts):
    posts_df = create_df(spark, posts, schemas.POST_SCHEMA).withColumns(
        {"message_id": F.lit(0), "arrived_at": F.lit(at())}
    )
    messages_df = encode(posts_df, schemas.POST_SCHEMA, schemas.POSTS_TOPIC)
    assert_same_rows(
        [json.loads(row["payload"]) for row in records(messages_df)], posts
    )
    decoded = records(parse_payloads(messages_df, schemas.POST_SCHEMA))
    for actual, expected in zip(decoded, posts, strict=True):
        assert_same_rows([actual], [expected])


def test_json_types_are_validated_without_coercion(spark):
    cases = {
        '{"text": "a", "polarity": NaN, "extra": {"x": [1]}}': None,
        ' {"text": 1, "polarity": 1, "text": ""}\n': None,
        '{"text": 5, "polarity": 0.5}': "text is missing or not a string",
        '{"text": "a", "polarity": "NaN"}': "polarity is missing or not a number",
        '{"text": "a", "polarity": 1}]': "the payload is not a complete JSON object",
        '{"text": "a", "polarity": 1}, {}': "the payload is not a complete JSON object",
        None: "the payload is empty",
    }
    decoded_df = decode_posts(
        create_df(spark, [{"payload": payload} for payload in cases], "payload string")
    )
    assert [row["reason"] for row in records(decoded_df)] == list(cases.values())
