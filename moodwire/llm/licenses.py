"""Detect licence names and notices in documents, including edited or truncated notices.

Texts are tokenized into words: runs of digits, lowercased ASCII letters and non-ASCII characters. A single suffix
automaton indexes all templates. Each task streams its documents through it and chains long matches that appear
in the same order in both the document and a template. The corpus is scanned once, with no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.llm.frames import with_struct_fields
from moodwire.llm.license_templates import NAMES, NOTICES
from moodwire.llm.scanning import scan_texts
from moodwire.llm.suffix_automaton import SuffixAutomaton
from moodwire.llm.textblocks import ALPHANUMERIC, ByteSpans, TextBlock, find

# Limits the size of the automaton sent to every executor. Enough for several hundred full licence texts.
MAX_TEMPLATE_WORDS = 500_000
_SCAN_RESULT_SCHEMA = """
    n_words long,
    mentions array<struct<label string, first_word long>>,
    licenses array<struct<label string, first_word long, end_word long, coverage double>>
"""


class Match(NamedTuple):
    """Alignment of text words `[first, end)` to `[template_first, template_end)`, with `covered` matching words."""

    first: int
    end: int
    template_first: int
    template_end: int
    covered: int


class LicenseMatcher:
    """Finds every mention of `names`, and the spans that match at least `min_coverage` of a name or notice.

    Templates are (label, text) pairs. A match must have at least `min_match` words or cover a whole template.
    Matches are chained across gaps of up to `max_gap` words in both the text and the template.
    """

    def __init__(
        self,
        names: Sequence[tuple[str, str]] = NAMES,
        notices: Sequence[tuple[str, str]] = NOTICES,
        min_match: int = 5,
        max_gap: int = 20,
        min_coverage: float = 0.6,
    ):
        templates = [*names, *notices]
        words = (
            TextBlock.of(pa.array([text for _, text in templates], pa.string()))
            .lowered()
            .words(ALPHANUMERIC)
        )
        self._labels = [label for label, _ in templates]
        self._names = len(names)
        self._lengths = words.counts().tolist()
        if (
            min(self._lengths, default=0) < 2
            or min_match < 2
            or sum(self._lengths) > MAX_TEMPLATE_WORDS
        ):
            raise ValueError(
                f"matches and templates need two words, and all templates at most {MAX_TEMPLATE_WORDS}"
            )
        encoded = words.strings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        tokens = encoded.indices.to_numpy()
        self._automaton = SuffixAutomaton(
            part.tolist() for part in np.split(tokens, words.bounds[1:-1])
        )
        self._pairs = np.unique(self._pair_codes(tokens[:-1], tokens[1:]))
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._shortest = min(min_match, *self._lengths)

    def scan(self, block: TextBlock) -> dict:
        """Compute the `scan_licenses` output columns for each text in a block."""
        words = block.lowered().words(ALPHANUMERIC)
        matches = [defaultdict(list) for _ in range(len(block))]
        for text_idx, start, tokens in self._promising_runs(words):
            for template_idx, match in self._maximal_matches(tokens, start):
                matches[text_idx][template_idx].append(match)
        return {
            "n_words": words.counts(),
            "mentions": [self._mentions(text_matches) for text_matches in matches],
            "licenses": [self._best_spans(text_matches) for text_matches in matches],
        }

    def _pair_codes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first.astype(np.int64) * len(self._vocabulary) + second

    def _promising_runs(self, words: ByteSpans) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (text index, start, tokens) for each run of template bigrams. Every match lies within one run."""
        tokens = pc.index_in(words.strings(), self._vocabulary).fill_null(-1).to_numpy()
        in_vocab_idx = np.flatnonzero((tokens[:-1] >= 0) & (tokens[1:] >= 0))
        continues_run = np.zeros(len(tokens) + 1, bool)
        continues_run[in_vocab_idx + 1] = find(
            self._pairs,
            self._pair_codes(tokens[in_vocab_idx], tokens[in_vocab_idx + 1]),
        )[0]
        continues_run[words.bounds] = False
        run_bounds = np.flatnonzero(continues_run[1:] != continues_run[:-1]).reshape(
            -1, 2
        )
        run_starts, run_ends = run_bounds[
            run_bounds[:, 1] - run_bounds[:, 0] + 1 >= self._shortest
        ].T
        text_indices = np.searchsorted(words.bounds, run_starts, "right") - 1
        for first, last, text_idx in zip(
            run_starts.tolist(), run_ends.tolist(), text_indices.tolist()
        ):
            yield text_idx, first - int(words.bounds[text_idx]), tokens[
                first : last + 1
            ].tolist()

    def _maximal_matches(
        self, tokens: list[int], start: int
    ) -> Iterator[tuple[int, Match]]:
        match_lengths = {}
        for end, (max_length, state) in enumerate(
            self._automaton.matching_statistics(tokens), start + 1
        ):
            for (template_idx, template_end), length in self._automaton.alignments(
                max_length, state, self._shortest
            ).items():
                match_lengths[template_idx, end - length, template_end - length] = (
                    length
                )
        for (template_idx, first, template_first), length in match_lengths.items():
            if length >= min(self._min_match, self._lengths[template_idx]):
                yield template_idx, Match(
                    first,
                    first + length,
                    template_first,
                    template_first + length,
                    length,
                )

    def _mentions(self, matches: dict[int, list[Match]]) -> list[tuple]:
        name_indices = [idx for idx in matches if idx < self._names]
        mentions = sorted(
            (match.first, self._labels[idx])
            for idx in name_indices
            for match in matches[idx]
        )
        return [(label, first) for first, label in mentions]

    def _chains(self, matches: list[Match]) -> Iterator[Match]:
        """For each match, yield the chain ending at that match with the highest template coverage."""
        active_chains: list[Match] = []
        for match in sorted(matches):
            active_chains = [
                chain
                for chain in active_chains
                if match.first - chain.end <= self._max_gap
            ]
            best = match
            for chain in active_chains:
                n_added = min(
                    match.covered,
                    match.end - chain.end,
                    match.template_end - chain.template_end,
                )
                can_extend = (
                    n_added > 0
                    and match.template_first - chain.template_end <= self._max_gap
                )
                if can_extend and chain.covered + n_added > best.covered:
                    best = chain._replace(
                        end=match.end,
                        template_end=match.template_end,
                        covered=chain.covered + n_added,
                    )
            active_chains.append(best)
            yield best

    def _best_spans(self, matches: dict[int, list[Match]]) -> list[tuple]:
        """Select licence spans, resolving overlaps (e.g. between related licences) by most matched words."""
        candidates = [
            (
                chain.covered,
                chain.covered / self._lengths[template_idx],
                self._labels[template_idx],
                chain,
            )
            for template_idx, template_matches in matches.items()
            for chain in self._chains(template_matches)
        ]
        covered_positions, spans = set(), []
        for _, coverage, label, chain in sorted(candidates, reverse=True):
            if coverage >= self._min_coverage and covered_positions.isdisjoint(
                range(chain.first, chain.end)
            ):
                covered_positions.update(range(chain.first, chain.end))
                spans.append((label, chain.first, chain.end, coverage))
        return sorted(spans, key=lambda span: span[1])


def scan_licenses(
    documents: DataFrame, matcher: LicenseMatcher | None = None
) -> DataFrame:
    """Add or replace `n_words`, the `mentions` of licence names, and the spans of the `licenses` found in `text`.

    Both arrays are ordered by position. Word offsets are zero-based and `end_word` is exclusive. `coverage` is the
    fraction of the template that a span matches. Null or empty text gives zero words and empty arrays. Each row,
    including duplicates, is scanned independently and in full, in time linear in its length.
    """
    return with_struct_fields(
        documents,
        scan_texts(
            F.col("text"), (matcher or LicenseMatcher()).scan, _SCAN_RESULT_SCHEMA
        ),
    )
