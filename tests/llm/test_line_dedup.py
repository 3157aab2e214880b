"""Test fuzzy line deduplication against an all-pairs comparison."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodwire.llm import line_dedup
from moodwire.llm.edit_candidates import NgramFilter
from moodwire.llm.grouping import connect_buckets
from moodwire.llm.line_dedup import (
    deduplicate_text,
    compute_line_fingerprints,
    remove_repeated_lines,
    encode_words_as_chars,
    within_edit_similarity,
)
from tests.helpers import assert_same_rows, create_df, records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_document_records,
    plain_words,
    generate_text,
    find_connected_components,
)


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b):
            costs.append(
                min(prev_costs[j] + (x != y), prev_costs[j + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


def is_similar(a, b):
    return 5 * edit_distance(a, b) <= max(len(a), len(b))


def compute_simhashes(spark, lines):
    """Return a 2 x 60-bit SimHash per tokenized line: the bitwise majority of its distinct word hashes."""
    words_df = create_df(
        spark,
        [{"word": word} for word in {word for line in lines for word in line}],
        "word string",
    )
    word_hashes = words_df.select(
        "word", F.xxhash64("word"), F.xxhash64(F.xxhash64("word"))
    ).collect()
    bits_by_word = {
        word: np.array([[low], [high]]) >> np.arange(60) & 1
        for word, low, high in word_hashes
    }
    return [
        np.mean([bits_by_word[word] for word in set(line)], axis=0) > 0.5
        for line in lines
    ]


def test_fingerprints_match_reference_simhash_and_long_lines_are_chunked(spark):
    lines = [
        ["one"],
        ["two", "words", "two"],
        generate_text(0, 90).split(),
        [f"w{n}" for n in range(2100)],
    ]
    actual = records(
        compute_line_fingerprints(
            documents(spark, make_document_records(map(" ".join, lines)))
        ).orderBy("doc_id", "part")
    )
    chunks = [*lines[:3], lines[3][:1000], lines[3][1000:2000], lines[3][2000:]]
    expected = [
        (bits @ (1 << np.arange(60))).tolist()
        for bits in compute_simhashes(spark, chunks)
    ]
    assert [[row["low"], row["high"]] for row in actual] == expected


def test_edit_similarity_matches_reference(spark):
    rng = random.Random(0)
    base_texts = [
        " ".join(rng.choices("abcé😷", k=rng.randint(6, 25))) for _ in range(300)
    ]
    pairs = [
        {"a": base.split(), "b": apply_random_edits(base, n, n % 6).split()}
        for n, base in enumerate(base_texts)
    ]
    pairs_df = create_df(spark, pairs, "a array<string>, b array<string>")
    encoded_df = pairs_df.select(
        F.struct("a", "b").alias("words"),
        *(encode_words_as_chars(F.col(side)).alias(side) for side in "ab"),
    )
    actual = records(within_edit_similarity(encoded_df, 0.8).select("words.*"))
    assert (
        actual == [pair for pair in pairs if is_similar(**pair)]
        and 100 < len(actual) < 280
    )


def test_keeps_first_line_of_each_connected_component(spark):
    rng = random.Random(2)
    passages = [generate_text(n, 70) for n in range(4)]
    lines = [apply_random_edits(passages[n % 4], n, n % 3) for n in range(48)] + [
        generate_text(n, 8) for n in range(100, 130)
    ]
    lines += [
        " ".join(rng.sample(passages[0].split(), 70)),
        "Sign up, now!",
        "SIGN  UP now",
        "sign up now",
    ]
    rng.shuffle(lines)
    words = [plain_words(line) for line in lines]
    edges = [
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if is_similar(words[a], words[b])
    ]
    root_by_line = find_connected_components(range(len(lines)), edges)
    assert sum(words[line] != words[root] for line, root in root_by_line.items()) >= 8

    spans = [
        range(start, min(start + 5, len(lines))) for start in range(0, len(lines), 5)
    ]
    df = documents(
        spark,
        make_document_records("\n".join(lines[i] for i in span) for span in spans),
    )
    actual = records(remove_repeated_lines(df).orderBy("doc_id"))
    expected_lines = [
        [lines[i] for i in span if root_by_line[i] == i] for span in spans
    ]
    assert [row["text"] for row in actual] == [
        "\n".join(doc_lines) for doc_lines in expected_lines
    ]
    assert [row["n_lines"] - row["n_removed"] for row in actual] == list(
        map(len, expected_lines)
    )


@pytest.mark.parametrize("percent", [80, 70, 50])
def test_finds_all_similar_pairs_regardless_of_edit_positions(spark, percent):
    rng, lines = random.Random(percent), []
    for size in (4, 5, 9, 10, 14, 25, 40):
        max_edits = size * (100 - percent) // 100
        for n_edits, replacement in product(
            (max_edits, max_edits + 1), ([], ["other"])
        ):
            base = [f"w{len(lines)}x{n}" for n in range(size)]
            edit_positions = {
                (2 * n + 1) * size // (2 * n_edits) for n in range(n_edits)
            }
            lines += [
                base,
                [
                    word
                    for i, original in enumerate(base)
                    for word in (replacement if i in edit_positions else [original])
                ],
            ]
    lines += [rng.choices("abc", k=rng.randint(1, 11)) for _ in range(100)]
    rng.shuffle(lines)
    edges = [
        (a, b)
        for (a, line_a), (b, line_b) in combinations(enumerate(lines), 2)
        if 100 * edit_distance(line_a, line_b)
        <= (100 - percent) * max(len(line_a), len(line_b))
    ]
    actual = records(
        deduplicate_text(
            documents(spark, make_document_records(map(" ".join, lines))), percent / 100
        )
    )
    assert {row["doc_id"] for row in actual} == set(
        find_connected_components(range(len(lines)), edges).values()
    )


def test_near_duplicates_use_few_buckets_despite_many_shared_ngrams(spark, monkeypatch):
    base = [f"w{n}" for n in range(100)]
    membership_counts = []
    variants = [[*base[:n], "other", *base[n + 1 :]] for n in range(100)]

    def spy_connect_buckets(members_df, *args):
        membership_counts.append(members_df.count())
        return connect_buckets(members_df, *args)

    monkeypatch.setattr(line_dedup, "connect_buckets", spy_connect_buckets)
    actual = records(
        deduplicate_text(
            documents(
                spark, make_document_records(map(" ".join, [base, base, *variants]))
            )
        )
    )
    assert [row["doc_id"] for row in actual] == [0]
    assert membership_counts[0] < 20 * len(variants)


def test_skips_similarity_search_for_lines_with_only_exact_duplicates(
    spark, monkeypatch
):
    searched_counts = []
    original_method = NgramFilter.rare_gram_members

    def spy_rare_gram_members(self, distinct_df, *args):
        searched_counts.append(distinct_df.count())
        return original_method(self, distinct_df, *args)

    monkeypatch.setattr(NgramFilter, "rare_gram_members", spy_rare_gram_members)
    lines = [" ".join(f"w{line}x{n}" for n in range(20)) for line in range(10)]
    actual = records(
        deduplicate_text(
            documents(spark, make_document_records([*lines, *lines, f"{lines[0]} end"]))
        )
    )
    assert sorted(row["doc_id"] for row in actual) == list(
        range(10)
    ) and searched_counts == [2]


def test_prunes_partially_overlapping_lines_before_computing_edit_distance(
    spark, monkeypatch
):
    passage = [f"w{n}" for n in range(60)]
    candidate_counts = []
    lines = [[*(f"own{line}x{n}" for n in range(30)), *passage] for line in range(40)]

    def spy_within_edit_similarity(pairs_df, min_similarity):
        candidate_counts.append(pairs_df.count())
        return within_edit_similarity(pairs_df, min_similarity)

    monkeypatch.setattr(
        line_dedup, "within_edit_similarity", spy_within_edit_similarity
    )
    actual = records(
        deduplicate_text(
            documents(
                spark, make_document_records(map(" ".join, [*lines, lines[7][18:]]))
            )
        )
    )
    assert sorted(row["doc_id"] for row in actual) == list(range(40)) and sum(
        candidate_counts
    ) < len(lines)


def test_unicode_punctuation_and_whitespace_separate_words(spark):
    # Synthetic test data.
    first = 'Say "good day"\n你好,世界\n• — •\ncafé'
    second = "Say “good\u00a0day”\n你好，世界。\n• — •\ncafè"
    actual = records(
        remove_repeated_lines(
            documents(spark, make_document_records([first, second]))
        ).orderBy("doc_id")
    )
    assert [row["text"] for row in actual] == [first, "• — •\ncafè"]


def test_preserves_edge_case_rows_and_drops_only_documents_emptied_by_dedup(spark):
    long_text = generate_text(0, 100_000)
    unchanged = [
        *make_document_records(EDGE_CASE_TEXTS),
        {"text": "menu\n\n---"},
        {"doc_id": 20, "text": long_text},
    ]
    changed = [{"doc_id": 21, "text": "Menu\n\n---\nnew"}] * 1200 + [
        {"doc_id": 22, "text": f"{long_text} end\ntail"}
    ]
    emptied = [{"doc_id": 23, "text": "new\n***"}]
    expected = (
        unchanged
        + [{"doc_id": 21, "text": "\n---\nnew"}] * 1200
        + [{"doc_id": 22, "text": "tail"}]
    )
    actual_df = deduplicate_text(documents(spark, unchanged + changed + emptied))
    assert_same_rows(records(actual_df), records(documents(spark, expected)))


def test_empty_input_returns_no_rows(spark):
    assert records(remove_repeated_lines(documents(spark, []))) == []
