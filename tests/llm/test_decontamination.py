"""Test benchmark decontamination against a brute-force n-gram search."""

import numpy as np
import pyarrow as pa
import pytest

from moodwire.llm.decontamination import BenchmarkIndex, Decontaminator
from moodwire.llm.textblocks import ByteSpans, TextBlock
from tests.helpers import create_df, records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_document_records,
    plain_words,
    generate_text,
)

QUESTION = generate_text("question", 30)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, f"{QUESTION.split(' ', 15)[-1]} {generate_text('more', 12)}"),
    (3, "Élan, vital!"),
    (3, "zebra"),
    (3, "zebra"),
    (None, "secret answer"),
    (4, None),
    (5, "?!"),
]
TEXTS = [
    f"é {QUESTION.upper()} {generate_text('more', 12)} end",
    apply_random_edits(QUESTION, 1, 1),
    " ".join(QUESTION.split()[:9]),
    " ".join(QUESTION.split()[9:18]),
    "zebra: Élan vital; élan vital",
    "the secret answer",
    f"{generate_text(0, 250_000)} zebra",
    *EDGE_CASE_TEXTS,
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_df(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in items],
        "item_id long, text string",
    )


def plain_hits(text):
    words = plain_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, plain_words(item_text))
        for item_id, item_text in BENCHMARK_ITEMS
        if plain_words(item_text)
    ):
        ngram_size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        }
        for start in (
            i for i in range(len(words)) if tuple(words[i : i + ngram_size]) in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    "max_index_bytes", [2**20, 150], ids=["one pass", "several passes"]
)
def test_hits_match_brute_force_search(spark, max_index_bytes):
    decontaminator = Decontaminator(benchmark(spark), max_index_bytes=max_index_bytes)
    actual = records(
        decontaminator.annotate(documents(spark, make_document_records(TEXTS))).orderBy(
            "doc_id"
        )
    )
    assert [(row["n_words"], row["n_hit"], row["items"]) for row in actual] == list(
        map(plain_hits, TEXTS)
    )
    assert actual[0]["items"] == ["10", "2"] and len(actual[0]["passages"]) == 1


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        ByteSpans, "hashes", lambda spans: np.zeros(len(spans.starts), np.uint64)
    )
    index = BenchmarkIndex(["1", "2"], pa.array(["a b", "c d"]), 10)
    assert index.scan(TextBlock.of(pa.array(["a d", "x c d"])))["items"] == [[], ["2"]]


def test_removes_contaminated_passages_or_documents(spark):
    clean_row = {"text": "clean é"}
    df = documents(
        spark,
        [{"text": f"é 😷 ({QUESTION}) or Zebra!"}, clean_row, clean_row, {"doc_id": 1}],
    )
    decontaminator = Decontaminator(benchmark(spark))
    actual = records(decontaminator.remove_passages(df))
    assert actual == [records(df)[0] | {"text": "é 😷 () or !"}, *records(df)[1:]]
    assert records(decontaminator.drop_documents(df)) == records(df)[1:]


def test_handles_empty_benchmark_or_corpus(spark):
    df = documents(spark, make_document_records(["zebra"]))
    assert records(Decontaminator(benchmark(spark, [])).drop_documents(df)) == records(
        df
    )
    assert (
        records(Decontaminator(benchmark(spark)).annotate(documents(spark, []))) == []
    )


def test_index_is_not_built_on_driver(spark, monkeypatch):
    init_calls = []
    original_init = BenchmarkIndex.__init__
    monkeypatch.setattr(
        BenchmarkIndex,
        "__init__",
        lambda *args: init_calls.append(1) or original_init(*args),
    )
    clean_df = Decontaminator(benchmark(spark)).drop_documents(
        documents(spark, make_document_records([QUESTION, "harmless"]))
    )
    assert [row["text"] for row in records(clean_df)] == ["harmless"] and not init_calls
