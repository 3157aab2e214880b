"""Base types and helpers shared by all classifier families."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.sql import ColumnOrName, as_column
from moodwire.models.matrix import Features, Matrix, TermMatrix

# Score types and their decision thresholds. A score above the threshold predicts label 1 (negative sentiment).
POLARITY, MARGIN = "polarity", "margin"
THRESHOLDS = {POLARITY: 0.5, MARGIN: 0.0}


@dataclass(frozen=True)
class Model:
    """A fitted classifier that takes raw text. State that scales with the corpus is stored in tables."""

    features: Features
    score_name: str

    def score(
        self,
        docs: DataFrame,
        key: str = "row_id",
        text: ColumnOrName = "text",
        drop: Sequence[str] = (),
    ) -> DataFrame:
        """Add the column `score_name` to `docs`, whose `key` must be unique. Null text is treated as empty.

        Columns in `drop`, such as text that is only needed for scoring, are removed before the shuffle.
        """
        scores = self._scores(
            docs.select(F.col(key).alias("row_id"), as_column(text).alias("text"))
        )
        renamed_scores = scores.select(
            F.col("row_id").alias(key), F.col("score").alias(self.score_name)
        )
        return docs.drop(self.score_name, *drop).join(renamed_scores, key, "left")

    def predict(
        self, docs: DataFrame, key: str = "row_id", drop: Sequence[str] = ()
    ) -> DataFrame:
        """Add the score column and a binary `prediction` column (1 or 0)."""
        above_threshold = F.col(self.score_name) > THRESHOLDS[self.score_name]
        return self.score(docs, key, drop=drop).withColumn(
            "prediction", above_threshold.cast("int")
        )

    def _scores(self, docs: DataFrame) -> DataFrame:
        """Map `(row_id, text)` to `(row_id, score)`, for models that score matrix rows and retain no other columns."""
        raise NotImplementedError


class Learner(Protocol):
    """A classifier family and its hyperparameters, implemented as a frozen dataclass."""

    score_name: ClassVar[str]

    def fit(self, terms: TermMatrix, features: Features) -> Model:
        """Fit a model to a matrix that contains a single training problem."""

    @classmethod
    def held_out_scores(cls, matrix: Matrix, learners: Sequence[Self]) -> DataFrame:
        """Fit every learner to every problem, sharing computation where possible, and score the held-out rows.

        Returns `(setting, problem, row_id, label, score)`, where `setting` is the index into `learners`.
        """


def deterministic_sum(sql_expr: str) -> Column:
    """Sum a SQL expression independently of row order, so that identical texts get identical scores.

    Values are rounded to multiples of 2^-32, for which double-precision addition is exact up to 2^21.
    """
    return F.expr(f"sum(rint(({sql_expr}) * {2**32}D)) / {2**32}D")
