"""Test quality signals against a pure Python reference and the classifier on held-out data."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.llm.quality import QualityModel, count_signals, fit_platt_scaling
from moodwire.llm.textblocks import TextBlock
from tests.helpers import create_df, records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_document_records,
    generate_text,
    spaced_words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def plain_signals(text):
    words = spaced_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + n
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for n in range(3)
            }
        ),
    }


def example(number):
    """Generate synthetic text that is low quality when `number` is a multiple of 3."""
    text = generate_text(number, 60)
    return text if number % 3 else text.upper().replace(" ", "!! ")


@given(st.lists(st.none() | st.text("aAé#  \n\r", max_size=40), min_size=1, max_size=5))
@settings(deadline=None, max_examples=300)
def test_signals_match_reference_implementation(texts):
    actual = pa.table(
        count_signals(TextBlock.of(pa.array(texts * 2, pa.string())))
    ).to_pylist()
    assert actual == list(map(plain_signals, texts * 2))


def test_platt_scaling_recovers_true_log_odds():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = rng.random(len(margins)) < 1 / (1 + np.exp(1 - 3 * margins))
    assert fit_platt_scaling(margins, labels) == pytest.approx((3, -1), abs=0.12)
    assert np.isfinite(fit_platt_scaling(np.zeros(2), np.array([0, 1]))).all()


def test_classifies_held_out_documents_by_quality(spark):
    labels = [{"doc_id": n, "quality": int(n % 3 > 0)} for n in range(90)]
    labels += [labels[0], {"doc_id": 91}, {"quality": 0}, {"doc_id": 92, "quality": 7}]
    docs_df = documents(
        spark,
        make_document_records(
            [
                *map(example, range(120)),
                generate_text(0, 250_000),
                "ka ki ko " * 30,
                *EDGE_CASE_TEXTS,
            ]
        ),
    )
    actual = records(
        QualityModel.fit(docs_df, create_df(spark, labels, LABELS_SCHEMA)).assess(
            docs_df
        )
    )
    assert [row["kept"] for row in actual[90:120]] == [
        n % 3 > 0 for n in range(90, 120)
    ]
    assert (
        not any(row["base_failed"] for row in actual[:120])
        and actual[120]["n_words"] == 250_000
    )
    assert all(
        row["base_failed"] and not row["kept"] and 0 < row["probability"] < 1
        for row in actual[121:]
    )


def test_applies_only_heuristic_rules_without_labels(spark):
    model = QualityModel.fit(documents(spark, []), create_df(spark, [], LABELS_SCHEMA))
    docs_df = documents(
        spark, [{"text": generate_text(0, 50)}] * 2 + [{"text": generate_text(0, 49)}]
    )
    assert [row["kept"] for row in records(model.assess(docs_df))] == [
        True,
        True,
        False,
    ]
    assert records(model.assess(documents(spark, []))) == []
