"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

Each language is modelled as a tree of byte contexts with next-byte counts. A text is assigned to the language
whose tree would compress it best. The model is static: counts are not updated during scoring.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm.frames import bounded_sample, share, with_struct_fields
from moodwire.llm.scanning import scan_texts
from moodwire.llm.textblocks import TextBlock, iter_text_blocks, find, segment_sums

UNDETERMINED = "und"
MAX_ORDER = 6


class ContextTree:
    """Static PPM model for one language, using escape method C and full exclusion.

    A context seen `n` times with `d` distinct next bytes assigns probability `c / (n + d)` to a byte seen `c`
    times, and escapes to the next shorter context with probability `d / (n + d)`. The shorter context excludes
    bytes that the longer one could have predicted. With static counts, exclusion is a constant factor per context
    and is folded into the escape probability. The empty context escapes to a uniform distribution over unseen bytes.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        self._levels = []
        backoff_nodes = np.arange(256)
        backoff_probs = np.full(256, 1 / 256)
        for depth in range(order + 1):
            nodes, node_idx = np.unique(
                grams & _low_bytes_mask(depth + 1), return_inverse=True
            )
            node_counts = np.bincount(node_idx, counts)
            contexts, context_idx, n_distinct = np.unique(
                nodes >> 8, return_inverse=True, return_counts=True
            )
            total = np.bincount(context_idx, node_counts) + n_distinct
            probs = node_counts / total[context_idx]
            backoff_idx = np.searchsorted(
                backoff_nodes, nodes & _low_bytes_mask(max(depth, 1))
            )
            excluded_mass = np.bincount(context_idx, backoff_probs[backoff_idx])
            self._levels.append(
                (
                    nodes,
                    -np.log2(probs),
                    contexts,
                    -np.log2(n_distinct / total / (1 - excluded_mass)),
                )
            )
            backoff_nodes, backoff_probs = nodes, probs

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the exact code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for depth, (nodes, node_bits, contexts, escape_bits) in reversed(
            list(enumerate(self._levels))
        ):
            suffixes = grams[pending] & _low_bytes_mask(depth + 1)
            predicted, idx = find(nodes, suffixes)
            bits[pending[predicted]] += node_bits[idx]
            pending = pending[~predicted]
            escaped, idx = find(contexts, suffixes[~predicted] >> 8)
            bits[pending[escaped]] += escape_bits[idx]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one `ContextTree` per training language."""

    trees: Broadcast
    order: int
    has_languages: bool

    @classmethod
    def fit(
        cls, documents: DataFrame, order: int = 4, sample_bytes: int = 2**24
    ) -> "LanguageModel":
        """Train on `text` and `lang` with contexts of up to `order` bytes. Rows missing either are ignored.

        Training uses a sample of whole documents totalling at most `sample_bytes`, split evenly across languages.
        This bounds the size of the broadcast trees, since each level has at most one node per sampled byte.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 0 to {MAX_ORDER}")
        labelled = documents.selectExpr(
            "doc_id", "text", "lang", "octet_length(text) AS n_bytes"
        ).filter("text != ''")
        sample = bounded_sample(labelled, sample_bytes, F.col("lang")).select(
            "lang", F.make_valid_utf8("text")
        )
        partial_counts = sample.mapInArrow(
            partial(_count_ngrams, order), "lang string, gram long, n long"
        )
        counts = (
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
        )
        return cls(
            share(documents.sparkSession, _build_context_trees, counts, order),
            order,
            len(counts) > 0,
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add `lang_pred`, its posterior probability `score` and `bits_per_byte`, based only on the full `text`.

        Texts that are null or contain no letters get `und`, score 0 and null bits, as do all texts if the model has
        no languages. Ties are broken by language name. Rows are scored independently, including duplicates.
        Existing columns with these three names are overwritten.
        """
        return with_struct_fields(documents, self._verdict())

    def keep_recognized(
        self, documents: DataFrame, min_score: float = 0.5, max_bits_per_byte: float = 8
    ) -> DataFrame:
        """Return the rows whose language prediction satisfies `min_score` and `max_bits_per_byte`, unchanged.

        If the model has no languages, every row whose text contains a letter is kept.
        """
        prediction = self._verdict()
        is_recognized = (prediction["score"] >= min_score) & (
            prediction["bits_per_byte"] <= max_bits_per_byte
        )
        return documents.filter(is_recognized if self.has_languages else _has_letter())

    def _verdict(self) -> Column:
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"),
            F.lit(0.0).alias("score"),
            F.lit(None).cast("double").alias("bits_per_byte"),
        )
        if not self.has_languages:
            return undetermined
        predict = partial(_predict_languages, self.trees, self.order)
        prediction = scan_texts(
            F.col("text"),
            predict,
            "lang_pred string, score double, bits_per_byte double",
        )
        return F.when(_has_letter(), prediction).otherwise(undetermined)


def encode_byte_ngrams(block: TextBlock, order: int) -> np.ndarray:
    """Pack each byte and the preceding `order` bytes into an integer. Texts are left-padded with 0xFF, unused in UTF-8."""
    padded = bytes(8) + block.data
    grams = np.ndarray(
        len(block.data), ">i8", padded, offset=1, strides=1
    ) & _low_bytes_mask(order + 1)
    for position in range(order):
        prefix_idx = block.offsets[:-1] + position
        grams[prefix_idx[prefix_idx < block.offsets[1:]]] |= _low_bytes_mask(
            order + 1
        ) - _low_bytes_mask(position + 1)
    return grams


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for languages, texts in (batch.columns for batch in batches):
        for language in languages.unique():
            for _, block in iter_text_blocks(
                texts.filter(pc.equal(languages, language))
            ):
                grams, counts = np.unique(
                    encode_byte_ngrams(block, order), return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(grams)),
                        "gram": grams,
                        "n": counts,
                    }
                )


def _build_context_trees(counts: pa.Table, order: int) -> dict[str, ContextTree]:
    trees = {}
    for language in sorted(counts["lang"].unique().to_pylist()):
        language_counts = counts.filter(pc.equal(counts["lang"], language))
        trees[language] = ContextTree(
            language_counts["gram"].to_numpy(), language_counts["n"].to_numpy(), order
        )
    return trees


def _predict_languages(trees: Broadcast, order: int, block: TextBlock) -> dict:
    encoded = pa.array(encode_byte_ngrams(block, order)).dictionary_encode()
    grams = encoded.dictionary.to_numpy()
    gram_idx = encoded.indices.to_numpy().astype(np.intp)
    bits = np.array(
        [
            segment_sums(tree.bits(grams)[gram_idx], block.offsets)
            for tree in trees.value.values()
        ]
    )
    min_bits = bits.min(axis=0)
    return {
        "lang_pred": np.array(list(trees.value), object)[bits.argmin(axis=0)],
        "score": 1 / np.exp2(min_bits - bits).sum(axis=0),
        "bits_per_byte": min_bits / np.maximum(np.diff(block.offsets), 1),
    }


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _low_bytes_mask(n_bytes: int) -> int:
    return 256**n_bytes - 1
