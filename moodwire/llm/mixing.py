"""Source mixing to target weights by entropy balancing (Hainmueller, 2012), using only built-in Spark functions.

Finds the per-document sampling rates closest to 1 in relative entropy, subject to a target word count for each
source and a cap on the rate. The solution has the form `min(max_copies, exp(tilt * size))`, where `tilt` is the
Lagrange multiplier of the source's constraint, so long documents are upsampled or downsampled the most.

Per-source state stays in DataFrames throughout, so the number of sources is unbounded.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.llm.frames import (
    Checkpoints,
    store,
    hash_to_uniform,
    pack_row,
    unpack_row_with_results,
)
from moodwire.operators.lookup import LookupTable
from moodwire.operators.ranking import assign_row_numbers

# In Java regex, this matches a run of any characters except ASCII whitespace.
WORD = r"\S+"
_MAX_NEWTON_STEPS = 200


@dataclass(frozen=True)
class SourceMixer:
    """Resamples a corpus by source to `budget` times its word count, with at most `max_copies` of each document.

    `weights` is either a DataFrame of `source` and `weight` (missing sources get 0, duplicates are summed) or a
    sequence assigned cyclically to the sources in code point order, nulls last. Each target is capped at
    `max_copies` times the source's word count, and the excess is redistributed by weight.

    A null source is its own group. Null or empty texts have size 0, so they always get one copy. Rows with the
    same id, source and size get the same number of copies. Results are deterministic for a given `seed`.
    """

    weights: DataFrame | Sequence[float]
    budget: float = 1.0
    max_copies: int = 2
    seed: int = 0

    def plan(self, documents: DataFrame) -> DataFrame:
        """Add or replace the columns `size` (in words), `source_size` and `target` (per source), `rate` and `copies`.

        `copies` is `rate` rounded up or down so that each source is within half a document of its target.
        """
        return unpack_row_with_results(
            self._decide(documents), "size", "source_size", "target", "rate", "copies"
        )

    def mix(self, documents: DataFrame) -> DataFrame:
        """Return the resampled corpus with one row per copy, numbered from 1 in the `copy` column."""
        sampled = self._decide(documents).filter("copies > 0")
        return unpack_row_with_results(
            sampled.withColumn("copy", F.expr("explode(sequence(1L, copies))")), "copy"
        )

    def _decide(self, documents: DataFrame) -> DataFrame:
        word_count = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast(
            "long"
        )
        draw = hash_to_uniform("doc_id", F.lit(self.seed))
        keyed_docs = documents.select(
            pack_row(), _source_key(), word_count.alias("size"), draw.alias("draw")
        )
        doc_sizes = store(keyed_docs.drop("row"))
        histogram = store(
            doc_sizes.groupBy("key", "size").agg(F.sum("size").alias("words"))
        )
        sources = self._tilt(histogram, self._targets(histogram))
        rates = self._with_rates(keyed_docs, self._with_cutoffs(doc_sizes, sources))
        return rates.withColumn(
            "copies", F.expr("floor(rate) + if(priority <= cutoff, 1, 0)")
        )

    def _targets(self, histogram: DataFrame) -> DataFrame:
        """Allocate target word counts by water-filling, until the budget is used up or every source is capped."""
        min_size = F.min(F.nullif("size", F.lit(0))).alias("shortest")
        sources = self._weigh(
            histogram.groupBy("key").agg(F.sum("words").alias("source_size"), min_size)
        )
        max_words = F.col("source_size") * float(self.max_copies)
        words_per_weight = 0.0
        while True:
            is_capped = F.col("weight") * words_per_weight >= max_words
            remaining = F.sum(
                F.col("source_size") * self.budget
                - F.when(is_capped, max_words).otherwise(0)
            )
            updated = sources.agg(
                F.try_divide(remaining, F.sum(F.when(~is_capped, F.col("weight"))))
            ).first()[0]
            if updated is None or updated <= words_per_weight * (1 + 1e-12):
                return sources.withColumn(
                    "target", F.least(max_words, F.col("weight") * words_per_weight)
                )
            words_per_weight = updated

    def _weigh(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, DataFrame):
            weights = self.weights.groupBy(_source_key()).agg(
                F.sum("weight").alias("weight")
            )
            return store(
                sources.join(weights, "key", "left").withColumn(
                    "weight", F.greatest("weight", F.lit(0.0))
                )
            )
        weight_array = F.array(
            *(F.lit(max(0.0, float(weight))) for weight in self.weights)
        )
        ordered = assign_row_numbers(sources, ["key"]).rows
        return ordered.withColumn(
            "weight",
            F.get(weight_array, (F.col("position") % len(self.weights)).cast("int")),
        )

    def _tilt(self, histogram: DataFrame, sources: DataFrame) -> DataFrame:
        """Solve for every source's `tilt` in parallel using Newton's method on the convex dual.

        The gradient is each source's expected word count minus its target. Each document has one source, so the
        Hessian is diagonal. The rate cap makes it discontinuous, so steps outside the bracket fall back to bisection.
        """
        checkpoints = Checkpoints(histogram.sparkSession)
        max_tilt = F.coalesce(
            math.log(self.max_copies + 1) / F.col("shortest"), F.lit(0.0)
        )
        initial_tilt = F.when(
            F.col("target") >= F.col("source_size") * self.max_copies, max_tilt
        )
        initial_tilt = initial_tilt.when(F.col("target") == 0, -1e3).otherwise(0.0)
        fixed_cols = ["key", "source_size", "target"]
        state = sources.select(
            *fixed_cols,
            initial_tilt.alias("tilt"),
            F.lit(-1e3).alias("low"),
            max_tilt.alias("high"),
        )
        for _ in range(_MAX_NEWTON_STEPS):
            rates = (
                LookupTable(state, ["key"])
                .attach(histogram)
                .withColumn("rate", self._rate())
            )
            gradient = F.expr("sum(words * rate) - target AS gradient")
            hessian = F.expr(
                f"sum(if(rate < {self.max_copies} OR tilt = 0, rate * words * size, 0)) AS hessian"
            )
            derivatives = checkpoints.save(
                rates.groupBy(*state.columns).agg(gradient, hessian)
            )
            converged = "abs(gradient) <= greatest(1e-3, 1e-9 * target)"
            if derivatives.filter(f"NOT ({converged})").count() == 0:
                return derivatives.select(*fixed_cols, "tilt")
            bracketed = derivatives.withColumns(
                {
                    "low": F.expr("if(gradient < 0, tilt, low)"),
                    "high": F.expr("if(gradient > 0, tilt, high)"),
                    "newton": F.expr("tilt - try_divide(gradient, hessian)"),
                }
            )
            next_tilt = f"if({converged}, tilt, if(newton > low AND newton < high, newton, (low + high) / 2))"
            state = bracketed.selectExpr(
                *fixed_cols, f"{next_tilt} AS tilt", "low", "high"
            )
        raise ArithmeticError(
            f"the rates did not reach their targets in {_MAX_NEWTON_STEPS} steps"
        )

    def _with_cutoffs(self, doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
        """Add the priority `cutoff` for rounding rates up that brings each source closest to its target word count.

        Word counts are first aggregated by priority range. Only the range where the running total crosses the
        target is sorted, so no task processes more than about the square root of a source's word count.
        """
        rates = self._with_rates(doc_sizes, sources).withColumn(
            "range", F.expr("floor(priority * sqrt(source_size))")
        )
        ranges = rates.groupBy("key", "target", "range").agg(
            F.expr("sum(size * floor(rate)) AS certain"), F.sum("size").alias("words")
        )
        source_window = Window.partitionBy("key")
        prior_words = F.sum("words").over(
            source_window.orderBy(F.asc_nulls_last("range"))
        ) - F.col("words")
        deficits = ranges.withColumn(
            "missing",
            F.col("target") - F.sum("certain").over(source_window) - prior_words,
        )
        below_target = deficits.filter("range IS NOT NULL AND missing > 0").groupBy(
            "key"
        )
        boundary = store(
            below_target.agg(
                F.max("range").alias("range"), F.min("missing").alias("missing")
            )
        )

        boundary_sizes = (
            LookupTable(boundary, ["key", "range"])
            .attach(rates)
            .groupBy("key", "missing", "priority")
            .sum("size")
        )
        midpoint = (
            F.sum("sum(size)").over(source_window.orderBy("priority"))
            - F.col("sum(size)") / 2
        )
        rounded = boundary_sizes.withColumn("up", midpoint <= F.col("missing")).groupBy(
            "key"
        )
        cutoffs = rounded.agg(
            F.expr(
                "coalesce(max(if(up, priority, NULL)), min(priority) * (1 - 1e-15)) AS cutoff"
            )
        )
        return store(sources.join(cutoffs, "key", "left"))

    def _with_rates(self, doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
        """Add the sampling `rate` and its `priority` for rounding up (lowest first, null for integer rates).

        Selecting documents in priority order is Pareto sampling (Rosén, 1997): each rate is rounded up with
        probability approximately equal to its fractional part.
        """
        rates = (
            LookupTable(sources, ["key"])
            .attach(doc_sizes)
            .withColumn("rate", self._rate())
        )
        fraction = F.nullif(F.col("rate") % 1, F.lit(0.0))
        draw = F.col("draw")
        numerator = draw * (1 - fraction)
        return rates.withColumn(
            "priority", numerator / (numerator + (1 - draw) * fraction)
        )

    def _rate(self) -> Column:
        return F.least(
            F.exp(F.col("tilt") * F.col("size")), F.lit(float(self.max_copies))
        )


def _source_key() -> Column:
    """Return a non-null join key for `source` that preserves its sort order, with nulls last."""
    return F.coalesce(
        F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("~")
    ).alias("key")
