"""Detect benchmark passages in training documents and remove the passages or the documents.

Texts are tokenized into words: runs of digits, lowercased ASCII letters and non-ASCII characters. The
benchmark n-grams are broadcast as a hash set, so the corpus is scanned without a shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm.frames import Checkpoints, share, pack_row, unpack_row_with_results
from moodwire.llm.scanning import scan_texts
from moodwire.llm.textblocks import ALPHANUMERIC, ByteSpans, TextBlock, expand_runs

_PASSAGES_TYPE = (
    "array<struct<first_word long, end_word long, first_byte long, end_byte long>>"
)
_SCAN_RESULT_SCHEMA = f"n_words long, passages {_PASSAGES_TYPE}, items array<string>"
_FILTER_BITS = 24


class NgramSet:
    """The distinct benchmark n-grams of one length, sorted by hash, with their word ids and source items."""

    def __init__(self, hashes: np.ndarray, word_ids: np.ndarray, items: np.ndarray):
        order = np.lexsort((*word_ids.T, hashes))
        word_ids = word_ids[order]
        self.items = items[order]
        group_starts = np.flatnonzero(
            np.r_[True, (word_ids[1:] != word_ids[:-1]).any(axis=1)]
        )
        self.hashes = hashes[order][group_starts]
        self.word_ids = word_ids[group_starts]
        self.item_bounds = np.r_[group_starts, len(order)]

    def candidates(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position in `hashes` and the n-gram index of every hash match."""
        low = np.searchsorted(self.hashes, hashes)
        high = np.searchsorted(self.hashes, hashes, "right")
        positions, offsets = expand_runs(high - low)
        return positions, low[positions] + offsets

    def items_of(self, ngram_ids: np.ndarray) -> np.ndarray:
        """Return the benchmark items that contain any of the given n-grams."""
        ngram_ids = np.unique(ngram_ids)
        positions, offsets = expand_runs(
            self.item_bounds[ngram_ids + 1] - self.item_bounds[ngram_ids]
        )
        return self.items[self.item_bounds[ngram_ids][positions] + offsets]


class BenchmarkIndex:
    """An n-gram index of benchmark items. Hash matches are verified word by word to rule out collisions."""

    def __init__(self, item_ids: list[str | None], texts: pa.Array, ngram_size: int):
        words = TextBlock.of(texts).lowered().words(ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        hashes = words.hashes()
        text_indices = words.owners()
        lengths = np.minimum(words.counts(), ngram_size)
        self._item_ids = item_ids
        self._vocabulary = encoded.dictionary
        self._sets = {}
        self._in_use = np.zeros(2**_FILTER_BITS, bool)
        for length in np.unique(lengths[lengths > 0]).tolist():
            starts, ngram_hashes = words.windows(hashes, length)
            length_mask = lengths[text_indices[starts]] == length
            starts = starts[length_mask]
            ngram_hashes = ngram_hashes[length_mask]
            word_ids = encoded.indices.to_numpy()[starts[:, None] + np.arange(length)]
            self._sets[length] = NgramSet(ngram_hashes, word_ids, text_indices[starts])
            self._in_use[ngram_hashes >> (64 - _FILTER_BITS)] = True

    def scan(self, block: TextBlock) -> dict:
        """Return the word count, matched spans and matching benchmark item ids for each text."""
        words = block.lowered().words(ALPHANUMERIC)
        hashes = words.hashes()
        text_indices = words.owners()
        match_mask = np.zeros(len(hashes), bool)
        items = [set() for _ in range(len(block))]
        for length, ngrams in self._sets.items():
            starts, ngram_ids = self._occurrences(words, hashes, length)
            for offset in range(length):
                match_mask[starts + offset] = True
            matched_texts, group_starts = np.unique(
                text_indices[starts], return_index=True
            )
            for text_idx, text_ngram_ids in zip(
                matched_texts, np.split(ngram_ids, group_starts[1:])
            ):
                items[text_idx].update(
                    self._item_ids[item]
                    for item in np.unique(ngrams.items_of(text_ngram_ids))
                )
        return {
            "n_words": words.counts(),
            "passages": _find_matched_spans(words, match_mask),
            "items": [list(item_ids - {None}) for item_ids in items],
        }

    def _occurrences(
        self, words: ByteSpans, hashes: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        ngrams = self._sets[length]
        starts, ngram_hashes = words.windows(hashes, length)
        candidate_idx = np.flatnonzero(
            self._in_use[(ngram_hashes >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        positions, ngram_ids = ngrams.candidates(ngram_hashes[candidate_idx])
        starts = starts[candidate_idx[positions]]
        if not len(starts):
            return starts, ngram_ids
        word_ids = pc.index_in(
            words.strings((starts[:, None] + np.arange(length)).ravel()),
            self._vocabulary,
        )
        is_match = (
            word_ids.fill_null(-1).to_numpy().reshape(-1, length)
            == ngrams.word_ids[ngram_ids]
        ).all(axis=1)
        return starts[is_match], ngram_ids[is_match]


@dataclass(frozen=True)
class Decontaminator:
    """Detects n-gram overlap between documents and a `benchmark` (`item_id`, `text`).

    An n-gram is `window` consecutive words of an item, or the whole item if it is shorter. A document word matches
    if it is part of an occurrence of such an n-gram. Null and empty texts have no words, in either input. An item
    with a null id still matches but is not listed, and a duplicate id is listed once. Every document row is
    evaluated independently, including duplicates, regardless of its id or length.

    The benchmark size is computed first. If its text exceeds `max_index_bytes`, it is broadcast in chunks of about
    that size, with one pass over the corpus per chunk. An index is about twelve times the size of its text.
    """

    benchmark: DataFrame
    window: int = 10
    max_index_bytes: int = 2**23

    def annotate(self, documents: DataFrame) -> DataFrame:
        """Add or replace `n_words`, `n_hit`, the sorted matching `items`, and the `passages` of matched words.

        Each passage holds zero-based, half-open ranges of word and UTF-8 byte offsets.
        """
        n_hit = F.expr(
            "aggregate(passages, 0L, (words, passage) -> words + passage.end_word - passage.first_word)"
        )
        return unpack_row_with_results(
            self._scan(documents).withColumn("n_hit", n_hit),
            "n_words",
            "n_hit",
            "items",
            "passages",
        )

    def drop_documents(self, documents: DataFrame) -> DataFrame:
        """Drop contaminated documents and return the remaining rows unchanged."""
        return self._scan(documents).filter("size(passages) = 0").select("row.*")

    def remove_passages(self, documents: DataFrame) -> DataFrame:
        """Keep all rows, removing each passage from `text` from the start of its first word to the end of its last."""
        text_bytes = F.col("row.text").cast("binary")
        starts = F.concat(F.array(F.lit(0)), F.col("passages.end_byte"))
        ends = F.concat(F.col("passages.first_byte"), F.array(F.length(text_bytes)))
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: text_bytes.substr(start + 1, end - start).cast("string"),
        )
        cleaned = F.when(text_bytes.isNotNull(), F.array_join(segments, ""))
        return unpack_row_with_results(
            self._scan(documents).withColumn("text", cleaned), "text"
        )

    def _scan(self, documents: DataFrame) -> DataFrame:
        spark = documents.sparkSession
        items = self.benchmark.selectExpr(
            "CAST(item_id AS string)", "CAST(text AS string)"
        ).distinct()
        n_chunks = (
            1
            + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
            // self.max_index_bytes
        )
        result_df = documents.select(
            pack_row(),
            F.array().cast(_PASSAGES_TYPE).alias("passages"),
            F.array().alias("items"),
        )
        checkpoints = Checkpoints(spark)
        for chunk_id in range(n_chunks):
            chunk = items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_chunks)) == chunk_id
            ).toArrow()
            index = share(
                spark,
                BenchmarkIndex,
                chunk["item_id"].to_pylist(),
                chunk["text"],
                self.window,
            )
            scanned_df = result_df.withColumn(
                "new",
                scan_texts(
                    F.col("row.text"), partial(_scan_block, index), _SCAN_RESULT_SCHEMA
                ),
            )
            passages = (
                F.col("new.passages")
                if chunk_id == 0
                else _merged(F.concat("passages", "new.passages"))
            )
            all_items = F.sort_array(F.array_union("items", "new.items"))
            result_df = scanned_df.select(
                "row",
                "new.n_words",
                passages.alias("passages"),
                all_items.alias("items"),
            )
            if chunk_id < n_chunks - 1:
                result_df = checkpoints.save(result_df)
                index.destroy()
        return result_df


def _scan_block(index: Broadcast, block: TextBlock) -> dict:
    return index.value.scan(block)


def _find_matched_spans(words: ByteSpans, match_mask: np.ndarray) -> list[list[tuple]]:
    """Return the spans of consecutive matched words in each text."""
    continues_span = np.r_[False, match_mask[1:] & match_mask[:-1], False][
        : len(match_mask) + 1
    ]
    continues_span[words.bounds] = False
    first_words = np.flatnonzero(match_mask & ~continues_span[:-1])
    last_words = np.flatnonzero(match_mask & ~continues_span[1:])
    spans = [[] for _ in words.counts()]
    for first, last, text_idx in zip(
        first_words, last_words, np.searchsorted(words.bounds, first_words, "right") - 1
    ):
        word_offset = words.bounds[text_idx]
        byte_offset = words.block.offsets[text_idx]
        spans[text_idx].append(
            (
                first - word_offset,
                last + 1 - word_offset,
                words.starts[first] - byte_offset,
                words.ends[last] - byte_offset,
            )
        )
    return spans


def _merged(passages: Column) -> Column:
    """Sort passages and merge those that overlap or are adjacent."""

    def merge_passage(acc: Column, passage: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended_last = last
        for field in ("end_word", "end_byte"):
            extended_last = extended_last.withField(
                field, F.greatest(last[field], passage[field])
            )
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_last)
        return F.when(last["end_word"] >= passage["first_word"], merged).otherwise(
            F.array_append(acc, passage)
        )

    return F.aggregate(
        F.sort_array(passages), F.array().cast(_PASSAGES_TYPE), merge_passage
    )
