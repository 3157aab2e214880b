"""Support vector classifiers with a linear, RBF or cubic polynomial kernel."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import ClassVar, Literal, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.models.base import MARGIN, Model
from moodwire.models.kernels import KernelMap, commonest_terms, scale_gammas
from moodwire.models.linear import fit_linear_model
from moodwire.models.matrix import Features, Matrix, TermMatrix, vectorize
from moodwire.models.objective import Objective
from moodwire.models.solver import fit_weights, compute_margins
from moodwire.session import run_in_parallel

Kernel = Literal["linear", "rbf", "poly"]
KERNELS: tuple[Kernel, ...] = ("linear", "rbf", "poly")


@dataclass(frozen=True)
class KernelModel(Model):
    """A fitted kernel SVM: vocabulary, kernel feature map, and linear weights for the mapped features."""

    vocabulary: DataFrame
    kernel: str
    gamma: float
    partners: Sequence[int]
    weights: DataFrame

    def _scores(self, docs: DataFrame) -> DataFrame:
        kernel_maps = {0: KernelMap(self.kernel, self.gamma, self.partners)}
        return compute_margins(
            vectorize(docs, self.features, self.vocabulary), self.weights, kernel_maps
        )


@dataclass(frozen=True)
class SupportVectorClassifier:
    """A support vector classifier; `rbf` is exp(-gamma * squared distance) and `poly` is (gamma * dot product)^3.

    Gamma is scaled to the variance of the training matrix. Both kernels are approximated with interaction features
    between each term and the `partners` most frequent terms. Increasing `partners` improves the approximation at
    the cost of more features per document; see `kernels`.
    """

    kernel: Kernel = "linear"
    c: float = 1
    partners: int = 64
    score_name: ClassVar[str] = MARGIN

    def __post_init__(self) -> None:
        if self.kernel not in KERNELS or self.c <= 0 or self.partners < 0:
            raise ValueError(
                f"{self} needs one of the kernels {KERNELS}, a positive c, and 0 or more partners"
            )

    @property
    def objective(self) -> Objective:
        """The training objective: hinge loss with L2 regularization."""
        return Objective("hinge", "l2", self.c)

    def fit(self, terms: TermMatrix, features: Features) -> Model:
        if self.kernel == "linear":
            return fit_linear_model(terms, features, self.objective)
        matrix = terms.stored().weighted(features.weighting)
        kernel_maps = self._maps(matrix)
        weights = fit_weights(matrix, [self.objective], maps=kernel_maps)
        return KernelModel(
            features,
            MARGIN,
            terms.vocabulary,
            self.kernel,
            kernel_maps[0].gamma,
            kernel_maps[0].partners,
            weights,
        )

    @classmethod
    def held_out_scores(cls, matrix: Matrix, learners: Sequence[Self]) -> DataFrame:
        """Score the held-out rows for each learner. Rows are mapped once per kernel for all values of `c`."""
        indices_by_kernel = defaultdict(list)
        for index, learner in enumerate(learners):
            indices_by_kernel[replace(learner, c=1)].append(index)

        def fit_and_score(learner: Self, indices: list[int]) -> DataFrame:
            kernel_maps = None if learner.kernel == "linear" else learner._maps(matrix)
            weights = fit_weights(
                matrix,
                [learners[index].objective for index in indices],
                maps=kernel_maps,
            )
            return compute_margins(
                matrix.held_out_rows, weights, kernel_maps
            ).withColumn("setting", F.get(F.lit(indices), "setting"))

        score_dfs = run_in_parallel(
            matrix.rows.sparkSession,
            [partial(fit_and_score, *group) for group in indices_by_kernel.items()],
        )
        return reduce(DataFrame.unionByName, score_dfs)

    def _maps(self, matrix: Matrix) -> dict[int, KernelMap]:
        jobs = [
            partial(scale_gammas, matrix),
            partial(commonest_terms, matrix, self.partners),
        ]
        gammas, top_terms = run_in_parallel(matrix.rows.sparkSession, jobs)
        return {
            problem: KernelMap(self.kernel, gammas[problem], sorted(top_terms[problem]))
            for problem in matrix.shapes
        }
