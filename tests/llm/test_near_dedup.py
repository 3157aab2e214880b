"""Test near-duplicate document clustering against an all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodwire.llm.minhash import MinHasher
from moodwire.llm.near_dedup import MinHashDedup
from tests.helpers import assert_same_rows, create_df, records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_document_records,
    generate_text,
    find_connected_components,
    spaced_words,
)


def shingles(text):
    words = spaced_words(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def make_shingle_text(start, n_shingles):
    """Build a text with `n_shingles` shingles. Texts with overlapping ranges share shingles."""
    return " ".join(f"w{i}" for i in range(start, start + n_shingles + 4))


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_corrected_jaccard_estimate_is_unbiased_with_expected_stddev(spark, bits):
    hasher = MinHasher(5, 30, 6, bits)
    pairs = [
        {
            "a": make_shingle_text(1000 * n, 90),
            "b": make_shingle_text(1000 * n + 30, 90),
        }
        for n in range(200)
    ]
    a, b = (hasher.sketch(F.col(side))["signature"] for side in "ab")
    estimates = (
        create_df(spark, pairs, "a string, b string")
        .select(hasher.estimate(a, b))
        .toArrow()[0]
        .to_numpy()
    )
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.015)
    assert np.std(estimates) == pytest.approx(hasher.deviation(0.5), rel=0.2)


def test_components_match_all_pairs_comparison(spark):
    large_cluster = [
        apply_random_edits(generate_text(0, 150), n, n % 5) for n in range(150)
    ]
    small_clusters = [
        apply_random_edits(generate_text(n // 3 + 1, 120), n, n % 3) for n in range(30)
    ]
    chain = [make_shingle_text(10_000 + 6 * n, 100) for n in (3, 0, 5, 1, 4, 2)]
    threshold_cases = [
        make_shingle_text(0, 100),
        make_shingle_text(0, 85),
        make_shingle_text(500, 100),
        make_shingle_text(500, 84),
    ]
    short_texts = [
        "One two",
        "one  TWO",
        "one two three",
        "a b c d e",
        "a a a a a a a",
        "a a a a a",
        "É",
        "é",
    ]
    texts = (
        large_cluster[::-1]
        + small_clusters
        + chain
        + threshold_cases
        + short_texts
        + EDGE_CASE_TEXTS * 2
    )
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(range(len(shingle_sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 85 * len(shingle_sets[a] | shingle_sets[b])
    ]
    expected = [
        {
            "doc_id": n,
            "n_shingles": len(shingle_sets[n]),
            "component_id": root,
            "kept": n == root,
        }
        for n, root in find_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    ]
    assert_same_rows(
        records(
            MinHashDedup(0.85).components(
                documents(spark, make_document_records(texts))
            )
        ),
        expected,
    )


def test_keeps_one_unchanged_row_per_component(spark):
    long_text = generate_text(0, 250_000)
    expected = [
        *make_document_records([long_text, None, None, "short text"]),
        {"text": "short text"},
        {"doc_id": 3, "text": "other"},
    ]
    duplicates = [
        {"doc_id": 7, "text": apply_random_edits(long_text, 0, 50)},
        {"doc_id": 8, "text": "SHORT text"},
        expected[3],
    ]
    actual_df = MinHashDedup().keep_first(documents(spark, duplicates + expected))
    assert_same_rows(records(actual_df), records(documents(spark, expected)))


def test_empty_input_returns_no_components(spark):
    assert records(MinHashDedup().components(documents(spark, []))) == []
