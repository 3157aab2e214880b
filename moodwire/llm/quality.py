"""Document quality filtering with count-based heuristics followed by a calibrated classifier on hashed n-grams."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm.frames import bounded_sample, store, with_struct_fields
from moodwire.llm.scanning import scan_texts
from moodwire.llm.textblocks import (
    NON_SPACE,
    TextBlock,
    lengths_to_offsets,
    build_byte_class_table,
    combine,
    segment_sums,
)
from moodwire.models.matrix import Matrix, MatrixShape
from moodwire.models.objective import INTERCEPT_INDEX, Objective
from moodwire.models.solver import fit_weights

_SYMBOLS = build_byte_class_table(rb"[#*$%&|<>]")
_FIRST_BYTES_IN_WORDS = build_byte_class_table(rb"[^\x20\x09-\x0D\x80-\xBF]")
_REPEAT_NGRAM_SIZE = 3
_CALIBRATION_MODULUS = 5
# Calibration rescales the weights anyway, so converging to within 1e-3 of the minimum is sufficient.
_TOLERANCES = {("logistic", "l2"): 1e-3}
_SIGNAL_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class NgramHasher:
    """Hashes case-sensitive word and character n-grams into `2 ** bits` features."""

    word_lengths: tuple[int, ...] = (1, 2)
    character_lengths: tuple[int, ...] = (3,)
    bits: int = 18

    def vectors(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return CSR offsets, indices and values, one row per text. Values are square roots of relative frequencies."""
        keys = []
        tokenizations = (block.words(NON_SPACE), self.word_lengths), (
            block.characters(),
            self.character_lengths,
        )
        for tokens, lengths in tokenizations:
            hashes = tokens.hashes()
            rows = tokens.owners() << self.bits
            for length in lengths:
                starts, ngram_hashes = tokens.windows(hashes, length)
                keys.append(
                    rows[starts] | (ngram_hashes >> (64 - self.bits)).view(np.int64)
                )
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        rows = keys >> self.bits
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(block)))
        return (
            offsets,
            keys & (2**self.bits - 1),
            np.sqrt(counts / segment_sums(counts, offsets)[rows]),
        )


@dataclass(frozen=True)
class Thresholds:
    """Inclusive limits on word count, repeated-word percentage and quality probability for keeping a document."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier on hashed n-grams: the calibrated log odds of good quality are `weights @ x + intercept`."""

    hasher: NgramHasher
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        hasher: NgramHasher = NgramHasher(),
        sample_bytes: int = 2**22,
        c: float = 10,
    ) -> "QualityModel":
        """Fit on the documents labelled 0 or 1 in `labels` (`doc_id`, `quality`); other labels are ignored.

        Samples whole labelled documents, up to `sample_bytes` of text. 80% of the sample trains a logistic regression
        with inverse L2 regularization strength `c` (the multiplier of the summed loss). The rest is used for Platt
        scaling (Platt, 1999). If the training split lacks either class, the model predicts the smoothed positive
        rate, which is 0.5 with no labels. If the calibration split lacks either class, calibration is skipped.
        """
        valid_labels = labels.where("quality IN (0, 1)").select(
            "doc_id", F.col("quality").cast("double").alias("label")
        )
        # Compute sizes before the join so that only the sampled texts are shuffled.
        texts = documents.selectExpr(
            "doc_id", "text", "octet_length(text) AS n_bytes"
        ).where("text IS NOT NULL")
        sample = bounded_sample(
            texts.join(valid_labels.distinct(), "doc_id"), sample_bytes, F.lit(0)
        )
        is_calibration = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_MODULUS)) == 0
        sample = store(
            sample.select("doc_id", "text", "label", is_calibration.alias("calibrates"))
        )

        training = sample.where("NOT calibrates")
        n_positive, n_rows = training.selectExpr(
            "count_if(label = 1)", "count(*)"
        ).first()
        if n_positive in (0, n_rows):
            return cls(
                hasher,
                np.zeros(2**hasher.bits),
                float(np.log((n_positive + 1) / (n_rows - n_positive + 1))),
            )
        features = scan_texts(
            F.col("text"),
            partial(_extract_sparse_features, hasher),
            "indices array<long>, values array<double>",
        )
        matrix_cols = (
            "0 AS problem",
            "doc_id AS row_id",
            "label",
            "false AS held_out",
            "entries.*",
        )
        examples = training.withColumn("entries", features).selectExpr(*matrix_cols)
        matrix = Matrix(examples, {0: MatrixShape(n_rows, 2**hasher.bits)})
        coefficients = fit_weights(
            matrix, [Objective("logistic", "l2", c)], _TOLERANCES
        ).toArrow()
        weights = np.zeros(2**hasher.bits + 1)
        weights[coefficients["index"].to_numpy()] = coefficients["weight"].to_numpy()
        return cls(
            hasher, weights[:INTERCEPT_INDEX], weights[INTERCEPT_INDEX]
        )._calibrated(sample.where("calibrates"))

    def assess(
        self, documents: DataFrame, thresholds: Thresholds = Thresholds()
    ) -> DataFrame:
        """Add or replace the `count_signals` columns, the `probability` of good quality, `base_failed` and `kept`.

        `base_failed` flags rows that fail a heuristic rule. Null or empty texts have all-zero counts, so they fail.
        Each row is scored independently on its full text, regardless of its id or any duplicates.
        """
        score_fn = partial(_score_quality, self.hasher, self.weights, self.intercept)
        scored = with_struct_fields(
            documents,
            scan_texts(
                F.col("text"), score_fn, f"{_SIGNAL_COUNTS_SCHEMA}, probability double"
            ),
        )
        is_repetitive = 100 * F.col(
            "n_repeat_words"
        ) > thresholds.max_repeat_percent * F.col("n_words")
        fails_rules = (F.col("n_words") < thresholds.min_words) | is_repetitive
        passes_classifier = F.col("probability") >= thresholds.min_probability
        return scored.withColumns(
            {"base_failed": fails_rules, "kept": ~fails_rules & passes_classifier}
        )

    def log_odds(self, text: Column) -> Column:
        """Return the log odds that a text is of good quality."""
        predict_fn = partial(
            _predict_log_odds, self.hasher, self.weights, self.intercept
        )
        return scan_texts(text, predict_fn, "log_odds double")["log_odds"]

    def _calibrated(self, held_out: DataFrame) -> "QualityModel":
        scored = held_out.select(self.log_odds(F.col("text")), "label").toArrow()
        margins, labels = (column.to_numpy() for column in scored.columns)
        if len(np.unique(labels)) < 2:
            return self
        slope, bias = fit_platt_scaling(margins, labels)
        return QualityModel(
            self.hasher, slope * self.weights, slope * self.intercept + bias
        )


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and bias that map margins to calibrated log odds. Label smoothing keeps both finite."""
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    design = np.column_stack([margins, np.ones(len(margins))])

    def loss(params):
        return np.sum(np.logaddexp(0, design @ params) - targets * (design @ params))

    params = np.zeros(2)
    while True:
        predicted = _sigmoid(design @ params)
        gradient = design.T @ (predicted - targets)
        hessian = design.T * (predicted * (1 - predicted)) @ design
        step = np.linalg.lstsq(hessian, gradient)[0]
        while loss(params - step) > loss(params):
            step /= 2
        params -= step
        if gradient @ step < 1e-9:
            return float(params[0]), float(params[1])


def count_signals(block: TextBlock) -> dict:
    """Count the words, code points in words, symbols, duplicate lines and repeated words in each text.

    A line is a duplicate if it is non-blank and equals an earlier line. A word is repeated if it is part of a
    trigram that occurs more than once in the text.
    """
    words = block.words(NON_SPACE)
    lines = block.lines()
    starts, ngram_hashes = words.windows(words.hashes(), _REPEAT_NGRAM_SIZE)
    repeat_starts = starts[
        _flag_duplicates(words.owners()[starts], ngram_hashes, keep=False)
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[repeat_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    return {
        "n_words": words.counts(),
        "word_chars": segment_sums(block.marks(_FIRST_BYTES_IN_WORDS), block.offsets),
        "n_symbols": segment_sums(block.marks(_SYMBOLS), block.offsets),
        "n_dup_lines": segment_sums(
            has_words & _flag_duplicates(lines.owners(), lines.hashes(), keep="first"),
            lines.bounds,
        ),
        "n_repeat_words": segment_sums(is_repeated, words.bounds),
    }


def _flag_duplicates(
    text_indices: np.ndarray, hashes: np.ndarray, keep: str | bool
) -> np.ndarray:
    return pd.Index(combine(text_indices.astype(np.uint64), hashes)).duplicated(keep)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _predict_log_odds(
    hasher: NgramHasher, weights: np.ndarray, intercept: float, block: TextBlock
) -> dict:
    offsets, indices, values = hasher.vectors(block)
    return {"log_odds": segment_sums(weights[indices] * values, offsets) + intercept}


def _score_quality(
    hasher: NgramHasher, weights: np.ndarray, intercept: float, block: TextBlock
) -> dict:
    return count_signals(block) | {
        "probability": _sigmoid(
            _predict_log_odds(hasher, weights, intercept, block)["log_odds"]
        )
    }


def _extract_sparse_features(hasher: NgramHasher, block: TextBlock) -> dict:
    offsets, indices, values = hasher.vectors(block)
    return {
        "indices": np.split(indices, offsets[1:-1]),
        "values": np.split(values, offsets[1:-1]),
    }
