"""Test source mixing: targets against a reference allocation, sampling rates, and rounding."""

import math
import random
from collections import Counter, defaultdict

import pytest

from moodwire.llm.mixing import SourceMixer
from tests.helpers import assert_same_rows, create_df, records
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, spaced_words

MIXER = SourceMixer((3, 1, 2), budget=1.5)
SOURCES = (
    ["hot"] * 600 + ["B"] * 150 + ["a"] * 200 + ["~"] * 10 + ["é"] * 250 + [None] * 200
)
_RNG = random.Random(0)
ROWS = [
    *(
        {"doc_id": n, "source": source, "text": "w " * _RNG.randint(1, 99)}
        for n, source in enumerate(SOURCES)
    ),
    *({"source": "hot", "text": text} for text in EDGE_CASE_TEXTS * 2),
    {"doc_id": -1, "source": "hot", "text": "w " * 20_000},
    {"doc_id": -2, "source": "wordless"},
]


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 2 * sizes[source]
            for source in weights
            if weights[source] * budget_per_weight > 2 * sizes[source]
        }
        if not capped:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        targets, weights = targets | capped, {
            source: weights[source] for source in weights.keys() - capped.keys()
        }


@pytest.fixture(scope="module")
def planned(spark):
    rows_by_source = defaultdict(list)
    for row in records(MIXER.plan(documents(spark, ROWS))):
        rows_by_source[row["source"]].append(row)
    return rows_by_source


def test_excess_over_cap_is_redistributed_by_weight(planned):
    assert sum(map(len, planned.values())) == len(ROWS)
    sizes = {
        source: sum(len(spaced_words(row["text"])) for row in rows)
        for source, rows in planned.items()
    }
    assert {source: rows[0]["source_size"] for source, rows in planned.items()} == sizes
    assert {
        source: rows[0]["target"] for source, rows in planned.items()
    } == pytest.approx(reference_targets(sizes))


def test_rates_follow_per_source_exponential_tilt_and_meet_target(planned):
    for rows in planned.values():
        assert sum(row["rate"] * row["size"] for row in rows) == pytest.approx(
            rows[0]["target"], abs=0.01
        )
        uncapped = [row for row in rows if row["size"] and row["rate"] < 2]
        tilt = math.log(uncapped[0]["rate"]) / uncapped[0]["size"] if uncapped else 1
        expected = [math.exp(min(tilt * row["size"], math.log(2))) for row in rows]
        assert [row["rate"] for row in rows] == pytest.approx(expected)


def test_copy_counts_round_rates_and_stay_within_half_a_document_of_target(planned):
    for rows in planned.values():
        assert all(
            math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"])
            for row in rows
        )
        max_size = max((row["size"] for row in rows if row["rate"] % 1), default=0)
        assert (
            abs(sum(row["copies"] * row["size"] for row in rows) - rows[0]["target"])
            <= max_size / 2
        )


def test_mix_matches_plan_with_reversed_input_and_auto_broadcast_disabled(
    spark, planned, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    actual = records(MIXER.mix(documents(spark, ROWS[::-1])))
    expected = [
        (row["doc_id"], n + 1)
        for rows in planned.values()
        for row in rows
        for n in range(row["copies"])
    ]
    assert Counter((row["doc_id"], row["copy"]) for row in actual) == Counter(expected)
    assert {row["size"] for row in actual} == {"mine"}


def test_accepts_dataframe_weights_and_unreachable_budget(spark):
    weights_df = create_df(
        spark,
        [{"source": "a", "weight": 1.0}, {"weight": 2.0}],
        "source string, weight double",
    )
    df = documents(
        spark,
        [
            {"doc_id": 1, "text": "two words", "source": source}
            for source in ("a", "b", None)
        ],
    )
    actual = records(
        SourceMixer(weights_df, budget=9, max_copies=3)
        .plan(df)
        .select("source", "copies")
    )
    assert_same_rows(
        actual,
        [
            {"source": source, "copies": n}
            for source, n in (("a", 3), ("b", 0), (None, 3))
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert records(MIXER.mix(documents(spark, []))) == []
