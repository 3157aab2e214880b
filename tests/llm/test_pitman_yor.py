"""Test the Pitman-Yor sampler against exact distributions and the model's scores against reference formulas."""

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from moodwire.llm.franchise import END, iter_token_pairs
from moodwire.llm.pitman_yor import PitmanYor
from moodwire.llm.seating import RestaurantParams, log_stirling_numbers
from tests.helpers import records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_document_records,
    spaced_words,
)

SETTINGS = PitmanYor(burn_in=0, samples=2, min_shards=3, shard_bytes=2**18)
WORDS = [f"w{i}" for i in range(12)]


def generate_markov_text(seed, length):
    """Generate text in which each word is usually followed by its successor in WORDS."""
    rng, index, words = random.Random(seed), seed, []
    for _ in range(length):
        index += rng.choice([1, 1, 1, 1, 2, 5])
        words.append(WORDS[index % len(WORDS)])
    return " ".join(words)


TRAINING_TEXTS = [
    *(generate_markov_text(seed, 100) for seed in range(30)),
    "rare W1",
    "twice twice",
    None,
    "",
]
TOKEN_COUNTS = Counter(
    token for text in TRAINING_TEXTS for token in [*spaced_words(text), None]
)


def scores(model, spark, texts, waves=1):
    return records(
        model.score(documents(spark, make_document_records(texts)), waves).orderBy(
            "doc_id"
        )
    )


def unpack_packets(packets_df):
    rows = records(packets_df)
    fields = packets_df.drop("shard").schema
    return {
        f.name: np.frombuffer(
            b"".join(row[f.name] for row in rows), f.metadata["dtype"]
        )
        for f in fields
    }


def token_keys(words):
    _, _, keys = next(
        iter_token_pairs(
            [pa.record_batch({"document": [0], "text": [" ".join(words)]})]
        )
    )
    return keys[:-1]


@pytest.fixture(scope="module")
def model(spark):
    return SETTINGS.fit(documents(spark, make_document_records(TRAINING_TEXTS)))


def test_stirling_numbers_match_summed_seating_weights():
    discount, seatings = 0.75, {(1,): 1.0}
    for _ in range(5):
        prev_seatings, seatings = seatings, Counter()
        for sizes, weight in prev_seatings.items():
            seatings[(*sizes, 1)] += weight
            for i, size in enumerate(sizes):
                seatings[(*sizes[:i], size + 1, *sizes[i + 1 :])] += weight * (
                    size - discount
                )
    expected = np.bincount(list(map(len, seatings)), list(seatings.values()))
    np.testing.assert_allclose(np.exp(log_stirling_numbers(discount, 6)[6]), expected)


@pytest.mark.parametrize("customers", [2, 40, 129, 1500])
@pytest.mark.parametrize("rate", [0.01, 1, 30, 3000])
def test_sampled_table_counts_match_conditional_distribution(customers, rate):
    tables = np.arange(customers + 1)
    log_weights = log_stirling_numbers(0.75, customers)[customers] + tables * math.log(
        rate
    )
    pmf = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = pmf @ tables
    std = math.sqrt(pmf @ (tables - pmf @ tables) ** 2)
    samples = RestaurantParams().draw_tables(
        np.full(20_000, customers), np.full(20_000, rate), np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(mean, abs=0.01 + 0.15 * std)
    assert samples.std() == pytest.approx(std, rel=0.1, abs=0.02)


def test_gibbs_sampler_converges_to_exact_posterior():
    restaurant = RestaurantParams()
    customers = np.array([6, 3])
    base_probs = np.array([0.7, 0.1])
    stirling = np.exp(log_stirling_numbers(restaurant.discount, 6))
    exact = np.zeros((7, 4))
    for a, b in np.ndindex(exact.shape):
        opening_weight = np.prod(
            restaurant.strength + restaurant.discount * np.arange(a + b)
        )
        exact[a, b] = (
            opening_weight
            * stirling[6, a]
            * stirling[3, b]
            * base_probs[0] ** a
            * base_probs[1] ** b
        )
    rng = np.random.default_rng(0)
    tables = np.ones((20_000, 2), int)
    for _ in range(15):
        rates = np.outer(
            restaurant.draw_opening_weight(tables.sum(axis=1), rng), base_probs
        )
        tables = restaurant.draw_tables(
            np.tile(customers, len(tables)), rates.ravel(), rng
        ).reshape(-1, 2)
    sampled = np.histogram2d(*tables.T, [np.arange(8), np.arange(5)])[0]
    np.testing.assert_allclose(sampled / sampled.sum(), exact / exact.sum(), atol=0.012)


def test_scores_match_closed_form_when_seating_is_unique(spark):
    bigrams = list(pairwise([None, "a", "b", "c", None]))
    texts = ["A b c", "c a", "a new b", "new newer", ""]
    for text, row in zip(
        texts,
        scores(
            SETTINGS.fit(documents(spark, make_document_records(["a b c"]))),
            spark,
            texts,
        ),
    ):
        expected = 0
        for context, word in pairwise([None, *spaced_words(text), None]):
            parent_prob = (0.25 * (word in dict(bigrams)) + (1 + 0.75 * 4) / 5) / (
                1 + 4
            )
            bigram_prob = (
                0.25 * ((context, word) in bigrams) + (1 + 0.75) * parent_prob
            ) / (1 + 1)
            expected += math.log10(
                bigram_prob if context in dict(bigrams) else parent_prob
            )
        assert row["score"] == pytest.approx(expected)


def test_probabilities_sum_to_one_for_each_context(spark, model):
    # An out-of-vocabulary word resets the context, so its probability and those after it can be divided out.
    vocab = sorted(TOKEN_COUNTS.keys() - {None})
    contexts = ["w1", "rare", "twice"]
    texts = ["?", "? ?", *(f"? {word} ?" for word in vocab)]
    texts += [
        text
        for c in contexts
        for text in (f"? {c}", *(f"? {c} {word} ?" for word in vocab))
    ]
    likelihood = {
        text: 10 ** row["score"]
        for text, row in zip(texts, scores(model, spark, texts, waves=2))
    }
    words = unpack_packets(model.words)
    masses = [
        np.append(words[f"mass_{n}"], 1 - SETTINGS.parent.discount)
        for n in range(SETTINGS.samples)
    ]
    sample_probs = [
        (mass + floor) / total
        for mass, (floor, total) in zip(masses, model.scorer.samples)
    ]
    parent_probs = dict(
        zip([*words["key"], *token_keys(["rare"])], np.mean(sample_probs, axis=0))
    )
    oov_prob = likelihood["? ?"] / likelihood["?"]
    assert len(parent_probs) == len(TOKEN_COUNTS) and sum(
        parent_probs.values()
    ) + oov_prob == pytest.approx(1)
    backoff_probs = dict(zip(vocab, (parent_probs[key] for key in token_keys(vocab))))
    for context in contexts:
        vocab_mass = sum(
            likelihood[f"? {context} {w} ?"] / likelihood[f"? {w} ?"] * backoff_probs[w]
            for w in vocab
        )
        oov_end_mass = (
            likelihood[f"? {context} ?"]
            + likelihood[f"? {context}"] * parent_probs[END]
        ) / likelihood["?"]
        assert (vocab_mass + oov_end_mass) / backoff_probs[context] == pytest.approx(1)


def test_edge_case_token_counts_are_exact_and_model_beats_unigram_baseline(
    spark, model
):
    rows = (
        make_document_records([generate_markov_text(99, 400_000), *EDGE_CASE_TEXTS])
        + [{"text": "w1 W2"}] * 2
        + [{"doc_id": 0, "text": "w3"}]
    )
    scored_rows = records(model.score(documents(spark, rows), waves=1))
    expected = []
    for row in rows:
        counts = [TOKEN_COUNTS[token] for token in [*spaced_words(row["text"]), None]]
        unigram_score = sum(
            math.log10(
                (count + 0.5) / (TOKEN_COUNTS.total() + 0.5 * (len(TOKEN_COUNTS) + 1))
            )
            for count in counts
        )
        expected.append(
            (
                row.get("doc_id"),
                len(counts),
                np.count_nonzero(counts),
                round(unigram_score, 3),
            )
        )
    actual = [
        (row["doc_id"], row["n_tokens"], row["n_known"], round(row["unigram_score"], 3))
        for row in scored_rows
    ]
    assert (
        Counter(actual) == Counter(expected)
        and model.training_tokens == TOKEN_COUNTS.total()
    )
    assert max(scored_rows, key=lambda row: row["n_tokens"])[
        "perplexity"
    ] == pytest.approx(2.38, rel=0.04)


def test_fit_is_independent_of_row_order_and_partitioning(spark, model):
    refitted = SETTINGS.fit(
        documents(spark, make_document_records(TRAINING_TEXTS[::-1])).repartition(3)
    )
    expected, actual = (
        sorted(zip(*unpack_packets(fitted.dishes).values()))
        for fitted in (model, refitted)
    )
    assert expected == actual and refitted.scorer.samples == model.scorer.samples


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    empty_model = replace(SETTINGS, samples=1).fit(documents(spark, []))
    assert [
        (row["n_known"], row["score"])
        for row in scores(empty_model, spark, ["any text"])
    ] == [(0, 0)]
    assert scores(empty_model, spark, []) == []
