"""Test the suffix automaton against brute-force search, and license scans on exact, edited and similar notices."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.llm.license_templates import NAMES, NOTICES
from moodwire.llm.licenses import LicenseMatcher, scan_licenses
from moodwire.llm.suffix_automaton import SuffixAutomaton
from tests.helpers import records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_document_records,
    plain_words,
    generate_text,
)

TOKEN_LISTS = st.lists(st.integers(0, 2), max_size=12)


def run_license_scan(spark, texts, matcher=None):
    return records(
        scan_licenses(documents(spark, make_document_records(texts)), matcher)
    )


def common_suffix_length(a, b):
    return next(
        (n for n, (x, y) in enumerate(zip(a[::-1], b[::-1])) if x != y),
        min(len(a), len(b)),
    )


@given(st.lists(TOKEN_LISTS, max_size=4), TOKEN_LISTS)
@settings(deadline=None, max_examples=300)
def test_matching_statistics_and_alignments_match_brute_force_search(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for end, (length, state) in enumerate(automaton.matching_statistics(text), 1):
        positions = [
            (seq_id, stop)
            for seq_id, sequence in enumerate(sequences)
            for stop in range(1, len(sequence) + 1)
        ]
        suffix_lengths = {
            (seq_id, stop): common_suffix_length(sequences[seq_id][:stop], text[:end])
            for seq_id, stop in positions
        }
        assert length == max(suffix_lengths.values(), default=0)
        assert automaton.alignments(length, state, 2) == {
            position: n for position, n in suffix_lengths.items() if n >= 2
        }


def test_finds_all_license_name_mentions(spark):
    texts = [
        "MIT-LICENSE mit\nlicense, the GNU Lesser General Public License and the apache_license",
        "submit license; general public general public license",
        "ends with mit",
        "license starts this one, mit license",
        f"{generate_text(0, 250_000)} Apache License",
        *EDGE_CASE_TEXTS * 2,
    ]
    for text, row in zip(texts, run_license_scan(spark, texts), strict=True):
        words, names = plain_words(text), [
            (label, plain_words(name)) for label, name in NAMES
        ]
        expected = [
            (label, n)
            for n in range(len(words))
            for label, name in names
            if words[n : n + len(name)] == name
        ]
        assert (
            row["n_words"],
            [tuple(mention.values()) for mention in row["mentions"]],
        ) == (len(words), expected)
        assert row["score"] == "mine" and bool(row["licenses"]) == bool(expected)


def test_each_notice_matches_only_its_own_license(spark):
    for (label, text), row in zip(
        NOTICES, run_license_scan(spark, [f"ka ki {text} ko" for _, text in NOTICES])
    ):
        assert row["licenses"] == [
            {
                "label": label,
                "first_word": 2,
                "end_word": row["n_words"] - 1,
                "coverage": 1,
            }
        ]


def test_matches_are_chained_across_edits_but_not_large_gaps_or_reordering(spark):
    words = [f"w{i}" for i in range(40)]
    matcher = LicenseMatcher(notices=[("made-up", " ".join(words))])
    variants = [
        [*words[:15], "changed", *words[17:28], "added", "words", *words[28:]],
        [*words[:20], *["far"] * 30, *words[20:]],
        [*words[20:], *words[:20]],
        words * 2,
    ]
    actual = [
        row["licenses"]
        for row in run_license_scan(spark, map(" ".join, variants), matcher)
    ]
    assert actual[0] == [
        {"label": "made-up", "first_word": 0, "end_word": 41, "coverage": 0.95}
    ]
    assert actual[1] == actual[2] == [] and [
        span["first_word"] for span in actual[3]
    ] == [0, 40]


def test_handles_empty_input_and_rejects_single_word_template(spark):
    assert run_license_scan(spark, []) == []
    with pytest.raises(ValueError, match="two words"):
        LicenseMatcher(notices=[("vague", "license")])
