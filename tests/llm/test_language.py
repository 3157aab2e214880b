"""Test language identification against a byte-by-byte reference coder and on held-out texts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from moodwire.llm.language import ContextTree, LanguageModel, encode_byte_ngrams
from moodwire.llm.textblocks import TextBlock
from tests.helpers import records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    make_document_records,
    generate_text,
)

NGRAM_ORDER = 3
TRAINING_DOCS = [
    {"doc_id": n, "text": generate_text(n, 60, lang), "lang": lang}
    for lang in SYLLABLES
    for n in range(10)
]


def extract_byte_contexts(text):
    padded = b"\xff" * NGRAM_ORDER + text.encode()
    return [
        ([padded[start:i] for start in range(i - NGRAM_ORDER, i + 1)], padded[i])
        for i in range(NGRAM_ORDER, len(padded))
    ]


def reference_code_length(training_texts, text):
    counts_by_context, bits = defaultdict(Counter), 0
    for contexts, byte in (
        pair for example in training_texts for pair in extract_byte_contexts(example)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1
    for contexts, byte in extract_byte_contexts(text):
        excluded = set()
        for byte_counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits -= math.log2((byte_counts[byte] or len(byte_counts)) / total)
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        {"doc_id": 90, "text": "zzz"},
        {"doc_id": 91, "lang": "zz"},
        {"text": "", "lang": "zz"},
    ]
    return LanguageModel.fit(
        documents(spark, TRAINING_DOCS + ignored_rows), NGRAM_ORDER
    )


@pytest.mark.parametrize("context", ["ka ", "kiz", "zzz"])
def test_next_byte_probabilities_sum_to_one(context):
    ngrams = encode_byte_ngrams(
        TextBlock.of(pa.array([generate_text(0, 300)])), NGRAM_ORDER
    )
    tree = ContextTree(*np.unique(ngrams, return_counts=True), NGRAM_ORDER)
    assert np.exp2(
        -tree.bits(int.from_bytes(context.encode()) * 256 + np.arange(256))
    ).sum() == pytest.approx(1)


def test_code_lengths_match_reference(spark, model):
    texts = [
        generate_text(50, 30, "bb"),
        "ka",
        "le ge",
        "日本語",
        "x",
        f"{generate_text(51, 5, 'cc')}\n{generate_text(52, 6)}",
    ]
    for text, row in zip(
        texts, records(model.identify(documents(spark, make_document_records(texts))))
    ):
        examples_by_lang = {
            lang: [
                example["text"] for example in TRAINING_DOCS if example["lang"] == lang
            ]
            for lang in SYLLABLES
        }
        bits = {
            lang: reference_code_length(examples, text)
            for lang, examples in examples_by_lang.items()
        }
        assert row["lang_pred"] == min(bits, key=bits.get)
        assert row["bits_per_byte"] * len(text.encode()) == pytest.approx(
            min(bits.values())
        )
        assert row["score"] == pytest.approx(
            1 / sum(2 ** (min(bits.values()) - length) for length in bits.values())
        )


def test_prediction_uses_full_text_of_long_document(spark, model):
    long_text = f"{generate_text(1, 2000, 'bb')} {generate_text(2, 250_000)}"
    assert (
        model.identify(documents(spark, make_document_records([long_text], lang="bb")))
        .first()
        .lang_pred
        == "aa"
    )


def test_texts_without_letters_are_undetermined(spark, model):
    actual = records(
        model.identify(
            documents(spark, [{"text": text} for text in EDGE_CASE_TEXTS * 2])
        )
    )
    assert [(row["lang_pred"], row["score"]) for row in actual[:6]] == [("und", 0)] * 6
    assert all(
        row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1 for row in actual[6:9]
    )
    assert actual[:9] == actual[9:]


def test_filter_drops_unknown_scripts_and_preserves_recognized_rows(spark, model):
    df = documents(
        spark,
        make_document_records(
            [generate_text(70, 40, "cc"), "日本語の文章です", None, "123"]
        ),
    )
    assert records(model.keep_recognized(df)) == records(df)[:1]


def test_ties_are_broken_alphabetically(spark):
    df = documents(
        spark, [{"doc_id": 1, "text": "same", "lang": lang} for lang in ("yy", "xx")]
    )
    assert set(
        LanguageModel.fit(df).identify(df).select("lang_pred", "score").collect()
    ) == {("xx", 0.5)}


def test_model_fitted_on_empty_input_predicts_undetermined(spark, model):
    empty_df = documents(spark, [])
    df = documents(spark, make_document_records(["ka", "1"]))
    empty_model = LanguageModel.fit(empty_df)
    assert [row["lang_pred"] for row in records(empty_model.identify(df))] == [
        "und",
        "und",
    ]
    assert records(empty_model.keep_recognized(df)) == records(df)[:1]
    assert records(model.identify(empty_df)) == []


def test_context_trees_are_not_built_on_driver(spark, monkeypatch):
    init_calls = []
    original_init = ContextTree.__init__
    monkeypatch.setattr(
        ContextTree,
        "__init__",
        lambda *args: init_calls.append(1) or original_init(*args),
    )
    df = documents(spark, TRAINING_DOCS)
    assert (
        LanguageModel.fit(df, NGRAM_ORDER).keep_recognized(df).count()
        == len(TRAINING_DOCS)
        and not init_calls
    )
