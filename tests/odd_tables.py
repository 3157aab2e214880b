"""Small synthetic input tables in which nearly every row is an edge case."""

import csv
import io
import json
import random
from datetime import timedelta

from moodwire.schemas import COUNT_TOPICS
from tests.helpers import at, write_table

NAN = float("nan")

TEXT_FRAGMENTS = [
    "RT @vel:",
    "@some_body",
    "#safe_now",
    "ALERT",
    "awwww",
    "me@example.org",
    "https://example.org/a_b",
    "htt://u",
    "R#T",
    "the",
    "The",
    "the,",
    "this",
    "it's",
    "",
    " ",
    "\n",
    "\r\n",
    "\t",
    "\u00a0",
    "\u3000",
    "\x1f",
    "\u200b",
    "😷",
    "👍🏽",
    "❤️",
    "Велмор",
    "É",
    "e\u0301",
    "𝐑",
    "ＮＥＷ",
    '"',
    "\\",
    ",",
    "NA",
    "null",
    "NaN",
    "${x}",
    "covid19",
    "#COVID19",
    "covid19_update",
    "postcovid19",
    "vaccine",
    "Vaccine",
    "mask",
    "lockdown",
    "worries",
]
TAG_LISTS = [
    None,
    [],
    [None],
    ["COVID19"],
    ["COVID19", "covid19", "x", "x"],
    ["", "é", "𝐑", "Ｎ"],
    ["a", None, "b"],
    [f"tag{i}" for i in range(120)],
]
LOCATIONS = [None, None, "", "null", " Velmora", "Velmora", "velmora", 'a "b"\\\n']
POLARITIES = [None, NAN, 0.0, 0.0025, 0.25, 0.5, 0.501, 0.7475, 0.75, 0.9, 1.0, 1e-7]
POINTS = [
    None,
    None,
    [],
    [1.0],
    [-0.5, 0.5],
    [180.0, -90.0],
    [181.0, 0.0],
    [NAN, 1.0],
    [None, 2.0],
    [3.0, 4.0, 5.0],
]
TIMESTAMPS = [
    "2021-04-05T10:00:04.250000",
    "2021-04-05T10:00:04",
    "2021-04-05 10:00:04.5",
    "2021-02-30T10:00:00",
    "2021-04-05",
    "unknown",
    "aTbTc",
    None,
    5,
]
# Deliberately malformed payloads.
MALFORMED_PAYLOADS = [
    None,
    "",
    "  ",
    "hello",
    "null",
    "42",
    "[]",
    '"text"',
    "{",
    "{}",
    '{"text": "cut", "polarity": 0.5',
    '[{"text": "a", "polarity": 1}]',
    '{"text": "a", "polarity": 1} trailing',
    "{'text': 'a', 'polarity': 1}",
    '{"text":"a","polarity":0.5},null] junk',
    '{"text":"a","polarity":0.5},{}',
    '{"text":"a","polarity":0.5}]',
]
INVALID_PAIRS = [
    ["a"],
    ["a", None],
    ["a", 0],
    ["a", -1],
    ["a", "2"],
    ["a", 1.0],
    ["a", True],
    [5, 1],
    ["a", 1, 1],
    None,
]
CATEGORIES = [
    "very negative",
    "negative",
    "negative",
    "neutral",
    "positive",
    "very positive",
    "Negative",
    "NA",
    None,
]


def write_edge_case_tables(data_dir):
    """Write each of the nine tables as two files of randomly ordered rows and return the data directory."""
    for name, rows in make_edge_case_tables().items():
        random.Random(0).shuffle(rows)
        write_table(data_dir, name, rows[::2], part="0")
        write_table(data_dir, name, rows[1::2], part="1")
    return str(data_dir)


def make_edge_case_tables():
    """Return the records for each table, keyed by table name."""
    rng = random.Random(7)
    labelled_rows = [
        {
            "row_id": 3 * i,
            "text": _make_text(rng),
            "sentiment_category": rng.choice(CATEGORIES),
        }
        for i in range(120)
    ]
    return {
        "posts": _make_posts(rng),
        "statuses": _make_statuses(rng),
        "status_lines": [
            {
                "line_id": row["message_id"],
                "fetched_at": row["arrived_at"],
                "payload": row["payload"],
            }
            for row in _make_messages(
                rng,
                [_make_status_payload(rng) for _ in range(150)]
                + [{"limit": {"track": 3}}],
            )
        ],
        "post_messages": _make_messages(
            rng, [_make_post_payload(rng) for _ in range(200)]
        ),
        "enriched_messages": _make_messages(
            rng, [_make_enriched_payload(rng) for _ in range(250)]
        ),
        "count_messages": [
            {**row, "topic": rng.choice([*COUNT_TOPICS * 20, "result", "other"])}
            for row in _make_messages(rng, [_make_envelope(rng) for _ in range(700)])
        ],
        "labelled_posts": list(labelled_rows),
        "corpus_records": _make_csv_records(labelled_rows),
        "training_corpus": labelled_rows,
    }


def _make_text(rng):
    if rng.random() < 0.3:
        return rng.choice(
            [
                None,
                "",
                " ",
                "NA",
                "RT @vel: vaccine covid19",
                "RT @vel: vaccine covid19",
                "RT @x",
            ]
        )
    return rng.choice([" ", " ", " ", ""]).join(
        rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 14))
    )


def _make_point(rng):
    return rng.choice(
        [None, *({"type": "Point", "coordinates": point} for point in POINTS)]
    )


def _make_posts(rng):
    delays = [
        timedelta(seconds=seconds)
        for seconds in (0, 0, 0.05, 0.8, 600, 600.000001, 110_000, -5, -200_000)
    ]
    posts_by_key = {}
    for _ in range(240):
        arrived_at = at(
            hours=rng.choice([0, 1, 2, 5, 23, 24, 75]),
            milliseconds=rng.choice([0, 799, 800, 3_599_999]),
        )
        post_id = rng.choice([1, rng.randrange(150), rng.randrange(150)])
        posts_by_key[post_id, arrived_at] = {
            "post_id": post_id,
            "arrived_at": arrived_at,
            "text": _make_text(rng),
            "created_at": rng.choice([None, at(seconds=1.5)]),
            "fetched_at": rng.choice([None, *(arrived_at - delay for delay in delays)]),
            "geo": rng.choice(POINTS),
            "coordinates": _make_point(rng),
            "hashtags": rng.choice(TAG_LISTS),
            "user_location": rng.choice(LOCATIONS),
            "polarity": rng.choice(POLARITIES),
        }
    key_only_rows = [
        {"post_id": 999, "arrived_at": timestamp}
        for timestamp in (at(hours=3), at(days=20))
    ]
    rows = [*posts_by_key.values(), *key_only_rows]
    return rows + rows[:20] + rows[:1] * 30


def _make_statuses(rng):
    tag_objects = [
        None,
        [None],
        *([{"text": tag} for tag in tags] for tags in TAG_LISTS[1:-1]),
    ]
    rows = [
        {
            "id": i % 100,
            "fetched_at": at(minutes=17 * i, microseconds=rng.choice([0, 250_000])),
            "text": _make_text(rng),
            "lang": rng.choice(["en", "en", "en", "EN", "en-gb", None]),
            "created_at": rng.choice([None, at(seconds=1.5)]),
            "geo": _make_point(rng),
            "coordinates": _make_point(rng),
            "entities": rng.choice(
                [None, *({"hashtags": tags} for tags in tag_objects)]
            ),
            "author": rng.choice(
                [None, *({"location": location} for location in LOCATIONS)]
            ),
        }
        for i in range(150)
    ]
    return rows + rows[:15]


def _make_status_payload(rng):
    tags = [{"text": "x"}, {"text": 1}, None, {"text": "x"}]
    return {
        "id": rng.choice([2**62 + 1] * 12 + [None, "7", 7.5]),
        "text": _make_text(rng),
        "lang": rng.choice(["en", "en", "en", "EN", None, 3]),
        "created_at": rng.choice(["2021-04-05T06:54:27Z", *TIMESTAMPS]),
        "geo": _make_point(rng),
        "coordinates": rng.choice(
            [_make_point(rng), _make_point(rng), "here", {"coordinates": ["1", 2]}]
        ),
        "entities": rng.choice([None, [], {"hashtags": []}, {"hashtags": tags}]),
        "user": rng.choice(
            [
                None,
                "someone",
                {"location": 3},
                *({"location": location} for location in LOCATIONS),
            ]
        ),
    }


def _make_post_payload(rng):
    return {
        "text": rng.choice([_make_text(rng)] * 12 + [5, ["a"]]),
        "created_at": rng.choice(TIMESTAMPS),
        "fetched_at": rng.choice(TIMESTAMPS),
        "geo": rng.choice([*POINTS, "nowhere", [1, 2]]),
        "coordinates": rng.choice([_make_point(rng), _make_point(rng), [1.0, 2.0]]),
        "hashtags": rng.choice([*TAG_LISTS, "x", {"a": 1}]),
        "user_location": rng.choice([*LOCATIONS, 12, {"city": "x"}]),
        "polarity": rng.choice([*POLARITIES, 1, "0.5", "NaN", True]),
        "client": {"version": [2]},
    }


def _make_enriched_payload(rng):
    return {
        "tweet": rng.choice([_make_text(rng)] * 12 + [5]),
        "polarity": rng.choice([*POLARITIES, "unscored"]),
        "recv_time": rng.choice(TIMESTAMPS),
        "fetched_at": rng.choice(TIMESTAMPS),
    }


def _make_envelope(rng):
    items = [None, "", "null", "é", "𝐑", "Ｎ", *(f"item{i}" for i in range(200))]
    pairs = [
        [item, rng.randint(1, 3)]
        for item in rng.choices(items, k=rng.choice([0, 1, 5, 30]))
    ]
    edge_cases = [
        None,
        "many",
        [*pairs, rng.choice(INVALID_PAIRS)],
        [[None, 1], [None, 9]],
    ]
    return {"data": rng.choice([pairs] * 12 + edge_cases)}


def _make_messages(rng, payload_dicts):
    payloads = [json.dumps(fields) for fields in payload_dicts]
    return [
        {
            "message_id": i,
            "arrived_at": at(milliseconds=400 * rng.randrange(300)),
            "payload": payload,
        }
        for i, payload in enumerate(payloads + payloads[:10] + MALFORMED_PAYLOADS)
    ]


def _make_csv_records(labelled_rows):
    lines = [
        csv_record(row["row_id"], row["text"], row["sentiment_category"])
        for row in labelled_rows
    ]
    # Deliberately malformed records.
    malformed = [
        None,
        "",
        "1,2,3",
        lines[0] + ",extra",
        '1,"never closed',
        '"a"b' + "," * 28,
        ",tweet_ID" + ",x" * 27,
    ]
    return [
        {"record_id": i, "csv_record": line}
        for i, line in enumerate(lines + lines[:5] + malformed)
    ]


def csv_record(row_index, text, category):
    """Build a 29-field CSV record in the raw export format."""
    fields = [
        row_index,
        "odd id",
        *["0"] * 16,
        category,
        "joy",
        "mask",
        "",
        "",
        text,
        "['a', 'b']",
        "",
        "",
        "",
        "en",
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")
