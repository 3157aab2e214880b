"""Logistic regression, and the model that it shares with the linear support vector classifier."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import ClassVar, Literal, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from moodwire.functions.sql import ColumnOrName, as_column
from moodwire.models.base import MARGIN, POLARITY, Model, deterministic_sum
from moodwire.models.matrix import Features, Matrix, TermMatrix, look_up_texts
from moodwire.models.objective import INTERCEPT_INDEX, Objective
from moodwire.models.solver import fit_weights, compute_margins
from moodwire.operators.lookup import LookupTable
from moodwire.sources.folders import materialize


@dataclass(frozen=True)
class LinearModel(Model):
    """An intercept and a table `(term, doc_freq, idf, weight)`. Scoring joins on term and sums per document."""

    terms: DataFrame
    intercept: float

    def weight_table(self) -> DataFrame:
        """Return `(term, doc_freq, weight)`. The null term is the intercept; weights > 0 mean negative sentiment."""
        intercept = self.terms.sparkSession.range(1, numPartitions=1).select(
            F.lit(self.intercept).alias("weight")
        )
        return self.terms.select("term", "doc_freq", "weight").unionByName(
            intercept, allowMissingColumns=True
        )

    def score(
        self,
        docs: DataFrame,
        key: str = "row_id",
        text: ColumnOrName = "text",
        drop: Sequence[str] = (),
    ) -> DataFrame:
        """Add a score column to `docs`. Input columns pass through the aggregation as a struct to avoid a join back."""
        passthrough = F.struct("*").dropFields(*drop) if drop else F.struct("*")
        texts = docs.select(
            F.col(key).alias("row_id"),
            passthrough.alias("row"),
            as_column(text).alias("text"),
        )
        sums = (
            _sum_by_row_id(self._parts_by_term(texts))
            if self._lookup.fits_broadcast
            else self._parts_by_text(texts)
        )
        dot_product = F.col("product")
        if self.features.weighting == "tfidf":
            dot_product /= F.sqrt("square")
        margin = F.coalesce(dot_product, F.lit(0.0)) + self.intercept
        score = _sigmoid(margin) if self.score_name == POLARITY else margin
        return sums.select(
            F.col("row").withField(self.score_name, score).alias("row")
        ).select("row.*")

    def _parts_by_term(self, texts: DataFrame) -> DataFrame:
        """Compute each term's `product` (value * weight) and `square` (value ** 2). Only the empty term keeps `row`."""
        counts = self.features.tokenizer.term_counts(
            texts, "row_id", "row", with_blank=True
        )
        joined = self._lookup.attach(
            counts.withColumn("row", F.expr("if(term = '', row, NULL)")), "left"
        )
        value = "n * idf" if self.features.weighting == "tfidf" else "n"
        return joined.selectExpr(
            "row_id",
            "row",
            f"{value} * weight AS product",
            f"{value} * {value} AS square",
        )

    def _parts_by_text(self, texts: DataFrame) -> DataFrame:
        """Sum `product` and `square` per key, looking up weights by chunk to avoid shuffling one row per term."""
        schema = texts.selectExpr(
            "row_id", "row", "0D AS product", "0D AS square"
        ).schema.toNullable()
        sum_chunk = partial(
            _compute_partial_sums,
            self.features.weighting == "tfidf",
            to_arrow_schema(schema),
        )
        return look_up_texts(
            texts, self.features.tokenizer, self._lookup.table, sum_chunk, schema
        )

    @cached_property
    def _lookup(self) -> LookupTable:
        return LookupTable(self.terms.select("term", "idf", "weight"), ["term"])


def fit_linear_model(
    terms: TermMatrix, features: Features, objective: Objective
) -> LinearModel:
    """Fit one weight per term of a matrix that has a single problem."""
    weights = fit_weights(terms.weighted(features.weighting), [objective]).select(
        "index", "weight"
    )
    weighted_vocab = terms.vocabulary.join(weights, "index", "left")
    table = materialize(
        weighted_vocab.selectExpr(
            "term", "doc_freq", "idf", "nvl(weight, 0D) AS weight"
        )
    )
    intercept = sum(
        (row.weight for row in weights.where(f"index = {INTERCEPT_INDEX}").collect()),
        0.0,
    )
    return LinearModel(
        features, POLARITY if objective.loss == "logistic" else MARGIN, table, intercept
    )


@dataclass(frozen=True)
class Logistic:
    """Logistic regression. A larger `c` means weaker regularization; `l1` produces sparse weights."""

    penalty: Literal["l1", "l2"] = "l2"
    c: float = 1
    score_name: ClassVar[str] = POLARITY

    def __post_init__(self) -> None:
        if self.penalty not in ("l1", "l2") or self.c <= 0:
            raise ValueError(f"{self} needs the penalty l1 or l2 and a positive c")

    @property
    def objective(self) -> Objective:
        """The objective minimized during training."""
        return Objective("logistic", self.penalty, self.c)

    def fit(self, terms: TermMatrix, features: Features) -> LinearModel:
        return fit_linear_model(terms, features, self.objective)

    @classmethod
    def held_out_scores(cls, matrix: Matrix, learners: Sequence[Self]) -> DataFrame:
        weights = fit_weights(matrix, [learner.objective for learner in learners])
        return compute_margins(matrix.held_out_rows, weights).withColumn(
            "score", _sigmoid(F.col("score"))
        )


def _sum_by_row_id(contributions: DataFrame) -> DataFrame:
    sums = (deterministic_sum(name).alias(name) for name in ("product", "square"))
    return contributions.groupBy("row_id").agg(
        F.first("row", ignorenulls=True).alias("row"), *sums
    )


def _compute_partial_sums(
    with_idf: bool,
    schema: pa.Schema,
    rows: pa.Table,
    known: pa.Table,
    row: np.ndarray,
    found: np.ndarray,
) -> pa.Table:
    """Sum `product` and `square` per key within one chunk, rounding addends as in `deterministic_sum`.

    Rows with the same key are always in the same chunk. Keys with no in-vocabulary terms get null sums.
    """
    width = max(len(known), 1)
    cells, n = np.unique(row * width + found, return_counts=True)
    row, term = np.divmod(cells, width)
    idf = known["idf"].to_numpy()[term] if with_idf else 1.0
    weight = known["weight"].to_numpy()[term]
    keys = (
        rows["row_id"]
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
    rows, row = rows.take(np.unique(keys, return_index=True)[1]), keys[row]
    is_unmatched = np.bincount(row, minlength=len(rows)) == 0
    sums = (
        np.bincount(row, np.rint(addends * 2**32), len(rows))
        for addends in (n * idf * weight, n * idf * n * idf)
    )
    columns = [
        rows["row_id"],
        rows["row"],
        *(pa.array(total / 2**32, mask=is_unmatched) for total in sums),
    ]
    return pa.table(columns, schema.names).cast(schema)


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))
