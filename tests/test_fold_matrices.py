"""Tests that cross-validation folds share term indexing work."""

import pytest
from pyspark.sql import functions as F

from moodwire import schemas
from moodwire.models.matrix import Features, build_term_matrix, vectorize
from moodwire.operators.corpus import with_folds, with_label
from moodwire.operators.lookup import LookupTable
from moodwire.operators.terms import Tokenizer
from tests.brute_force import make_small_corpus
from tests.helpers import create_df, records


def test_term_lookup_runs_once_for_all_folds(spark, monkeypatch):
    lookup_counts = []
    original_attach = LookupTable.attach
    monkeypatch.setattr(
        LookupTable,
        "attach",
        lambda self, df: lookup_counts.append(df.count()) or original_attach(self, df),
    )
    corpus = create_df(
        spark, [{"row_id": n, "text": f"glad w{n}"} for n in range(10)], schemas.CORPUS
    )
    rows = records(
        build_term_matrix(with_folds(with_label(corpus), 5), [Tokenizer()], 5).rows
    )
    assert lookup_counts == [20]
    assert len(rows) == 50 and all(
        len(row["entries"]) == 2 - row["held_out"] for row in rows
    )


@pytest.mark.parametrize("folds", [1, 3])
def test_large_vocabulary_matches_broadcast_without_per_term_join(
    spark, setting, monkeypatch, folds
):
    edge_cases = [
        {"row_id": -n, "text": text}
        for n, text in enumerate([None, " ", "the", "É é é 😷"], 1)
    ]
    examples = with_folds(
        with_label(create_df(spark, make_small_corpus() + edge_cases, schemas.CORPUS)),
        3,
    )
    tokenizers = [
        Tokenizer(lowercase=False),
        Tokenizer(drop_stop_words=True, stemmed=True),
    ]

    def collect_matrix_and_vectors():
        term_matrix = build_term_matrix(examples, tokenizers, folds)
        vectors = vectorize(
            examples,
            Features("tfidf", tokenizers[0]),
            term_matrix.vocabulary.filter("problem = 0"),
        )
        return [
            records(df.orderBy("problem", "row_id"))
            for df in (term_matrix.rows, vectors)
        ]

    broadcast_rows = collect_matrix_and_vectors()
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.delattr(LookupTable, "attach")
    assert collect_matrix_and_vectors() == broadcast_rows


def test_vectorize_reads_texts_once_with_large_vocabulary(spark, setting):
    read_count = spark.sparkContext.accumulator(0)
    docs = spark.range(20).select(
        F.col("id").alias("row_id"),
        F.udf(lambda _: read_count.add(1) or "a")("id").alias("text"),
    )
    vocabulary = create_df(
        spark,
        [{"term": "a", "index": 0, "idf": 1.0}],
        "term string, index bigint, idf double",
    )
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert [
        row["values"] for row in records(vectorize(docs, Features(), vocabulary))
    ] == [[1.0]] * 20
    assert read_count.value == 20
