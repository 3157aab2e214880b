"""End-to-end corpus pipeline tests and per-stage edge case tests. All text is synthetic."""

import pytest

import corpus_pipeline
from tests.helpers import assert_same_rows, create_df, records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_document_records,
    generate_text,
)


def document(doc_id, text, lang="aa", source="web"):
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


EMPTY_DOCS = [
    document(None, None, None, None),
    document(1, None),
    document(2, ""),
    document(3, " \n\t"),
]
DUPLICATE_DOC = document(4, generate_text(4, 60))
NON_EMPTY_DOCS = [
    DUPLICATE_DOC,
    document(None, generate_text(5, 60)),
    document(6, generate_text(6, 60), lang=None),
    document(7, generate_text(7, 60), source=None),
    document(8, generate_text(8, 30_000)),
]


def write_benchmark(spark, folder, items):
    create_df(spark, items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )


def run_stage(spark, folder, name):
    write_benchmark(
        spark,
        folder,
        [
            {"item_id": 1},
            {"item_id": 2, "text": ""},
            {"text": generate_text("question", 20)},
        ],
    )
    return records(
        dict(corpus_pipeline.STAGES)[name](
            spark,
            documents(spark, [*EMPTY_DOCS, *NON_EMPTY_DOCS, DUPLICATE_DOC]),
            folder,
        )
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [*NON_EMPTY_DOCS, DUPLICATE_DOC]),
        ("line_dedup", [*EMPTY_DOCS, *NON_EMPTY_DOCS, DUPLICATE_DOC]),
        ("near_dedup", [*EMPTY_DOCS, *NON_EMPTY_DOCS]),
        ("decontamination", [*EMPTY_DOCS, *NON_EMPTY_DOCS, DUPLICATE_DOC]),
    ],
)
def test_filter_stage_preserves_valid_edge_case_rows(spark, folder, name, kept):
    assert_same_rows(run_stage(spark, folder, name), records(documents(spark, kept)))


def test_source_mixing_emits_empty_docs_once_and_samples_duplicates_equally(
    spark, folder
):
    actual = run_stage(spark, folder, "source_mixing")

    def get_copy_numbers(doc):
        return sorted(row["copy"] for row in actual if row.items() >= doc.items())

    assert [get_copy_numbers(row) for row in EMPTY_DOCS] == [[1]] * len(EMPTY_DOCS)
    assert get_copy_numbers(DUPLICATE_DOC) in ([1, 1], [1, 1, 2, 2])
    assert [
        get_copy_numbers(row) for row in NON_EMPTY_DOCS if row["source"] is None
    ] == [[1, 2]]
    assert all(row["size"] == row["key"] == "mine" for row in actual)


def run_pipeline(spark, folder, rows, benchmark_items):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    write_benchmark(spark, folder, benchmark_items)
    return records(corpus_pipeline.run(spark, folder))


def test_pipeline_applies_every_stage(spark, folder):
    clean_texts = [generate_text(seed, 200) for seed in range(8)]
    banner = generate_text("banner", 9)
    question = generate_text("question", 20)
    texts = [
        *(f"{banner}\n{text}" for text in clean_texts),
        clean_texts[0],
        clean_texts[1].replace(" ", "\n", 1) + " more",
        f"{generate_text('leak', 80)} {question}",
        *EDGE_CASE_TEXTS[:6],
        # Rewrapped so that it is a near-duplicate at the document level but not at the line level.
        "\n".join(
            " ".join(clean_texts[3].split()[start : start + 50])
            for start in range(0, 200, 50)
        )
        + " more",
    ]
    rows = make_document_records(texts, lang="aa", source="web")
    actual = run_pipeline(
        spark, folder, [*rows, rows[2]], [{"item_id": 1, "text": question}]
    )
    first_copies = [row for row in actual if row["copy"] == 1]
    # Document 9's long line is dropped as a near-duplicate, leaving only its one-word first line.
    expected = [
        *enumerate([texts[0], *clean_texts[1:]]),
        (9, clean_texts[1].split()[0]),
    ]
    assert sorted((row["doc_id"], row["text"]) for row in first_copies) == expected
    assert len(actual) == 13 and all(
        row["n_chars"] == len(row["text"]) and row["row"] == "mine" for row in actual
    )


def test_deduplicates_documents_with_one_word_edits_in_several_lines(spark, folder):
    lines = [generate_text(seed, 30).split() for seed in range(6)]

    def make_near_duplicate(word_index):
        edited_lines = [
            [*line[:word_index], "kakikotatito", *line[word_index + 1 :]]
            for line in lines[:4]
        ]
        return [*edited_lines, *lines[4:]]

    texts = [
        "\n".join(map(" ".join, doc_lines))
        for doc_lines in (lines, *map(make_near_duplicate, (3, 14, 25)))
    ]
    actual = run_pipeline(
        spark, folder, make_document_records(texts, lang="aa", source="web"), []
    )
    assert {(row["doc_id"], row["text"]) for row in actual} == {(0, texts[0])}


def test_pipeline_handles_empty_corpus(spark, folder):
    assert run_pipeline(spark, folder, [], []) == []
