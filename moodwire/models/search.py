"""Model selection by cross-validated grid search."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import product
from statistics import fmean
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.models.base import THRESHOLDS, Learner, Model
from moodwire.models.evaluation import accuracy
from moodwire.models.forest import Forest
from moodwire.models.linear import Logistic
from moodwire.models.matrix import WEIGHTINGS, Features, TermMatrix, build_term_matrix
from moodwire.models.svm import KERNELS, SupportVectorClassifier
from moodwire.operators.corpus import NUM_FOLDS, with_folds
from moodwire.operators.terms import Tokenizer
from moodwire.session import run_in_parallel
from moodwire.sources.folders import scratch_scope
from moodwire.sources.tables import create_small_df


@dataclass(frozen=True)
class Candidate:
    """A feature extraction configuration paired with a learner."""

    features: Features
    learner: Learner

    def fit(self, examples: DataFrame) -> Model:
        """Fit the vocabulary and the model on all `(row_id, text, label)` examples."""
        return self.learner.fit(
            build_term_matrix(examples, [self.features.tokenizer]), self.features
        )

    def settings(self) -> dict[str, Any]:
        """Return all hyperparameters, keyed by name."""
        return {
            "weighting": self.features.weighting,
            **asdict(self.features.tokenizer),
            **asdict(self.learner),
        }

    def __str__(self) -> str:
        return ", ".join(f"{name}={value}" for name, value in self.settings().items())


def build_grid(learners: Iterable[Learner], lowercase: bool) -> tuple[Candidate, ...]:
    """Build a candidate for every combination of learner, weighting, stop word removal and stemming."""
    return tuple(
        Candidate(
            Features(
                weighting, Tokenizer(lowercase or stemmed, drop_stop_words, stemmed)
            ),
            learner,
        )
        for weighting, drop_stop_words, stemmed, learner in product(
            WEIGHTINGS, (False, True), (False, True), learners
        )
    )


# Hyperparameter grids: 48 logistic, 72 SVM and 72 forest candidates.
GRIDS = {
    "logistic": build_grid(
        (Logistic(penalty, c) for penalty in ("l1", "l2") for c in (1, 10, 100)),
        lowercase=True,
    ),
    "svm": build_grid(
        (
            SupportVectorClassifier(kernel, c)
            for kernel in KERNELS
            for c in (1, 10, 100)
        ),
        lowercase=False,
    ),
    "forest": build_grid(
        (Forest(trees, depth) for trees in (100, 150, 200) for depth in (5, 10, 15)),
        lowercase=False,
    ),
}

CASED_TFIDF = Features("tfidf", Tokenizer(lowercase=False))
# One default candidate per model family. The logistic one scores the live feed.
DEFAULT_CANDIDATES = {
    "logistic": Candidate(Features(), Logistic()),
    "svm": Candidate(CASED_TFIDF, SupportVectorClassifier()),
    "forest": Candidate(CASED_TFIDF, Forest()),
}


@dataclass(frozen=True)
class Trial:
    """A candidate with its accuracy on each fold (`None` for an empty fold)."""

    candidate: Candidate
    fold_accuracies: tuple[float | None, ...]

    @property
    def cv_accuracy(self) -> float | None:
        """The mean accuracy over the non-empty folds."""
        accuracies = [value for value in self.fold_accuracies if value is not None]
        return fmean(accuracies) if accuracies else None


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest mean accuracy, choosing the earliest on a tie."""
    return max(trials, key=lambda trial: trial.cv_accuracy or 0.0)


def cross_validate(
    examples: DataFrame, candidates: Sequence[Candidate], folds: int = NUM_FOLDS
) -> list[Trial]:
    """Evaluate all candidates on the same stratified folds and return one trial per candidate."""
    with scratch_scope(examples.sparkSession):
        accuracy_rows = accuracy(
            score_out_of_fold(examples, candidates, folds), "candidate", "fold"
        ).collect()
    accuracies = {(row.candidate, row.fold): row.accuracy for row in accuracy_rows}
    return [
        Trial(
            candidate,
            tuple(
                accuracies.get((candidates.index(candidate), fold))
                for fold in range(folds)
            ),
        )
        for candidate in candidates
    ]


def score_out_of_fold(
    examples: DataFrame, candidates: Sequence[Candidate], folds: int = NUM_FOLDS
) -> DataFrame:
    """Score every example with every candidate, using a vocabulary and model fitted on the other folds.

    Returns `(candidate, fold, row_id, label, score, prediction)`, where `candidate` is the index of its first
    occurrence in `candidates`. Candidates with the same model family and weighting are fitted in the same passes.
    """
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    tokenizers = list(
        dict.fromkeys(candidate.features.tokenizer for candidate in candidates)
    )
    term_matrix = build_term_matrix(
        with_folds(examples.select("row_id", "text", "label"), folds), tokenizers, folds
    ).stored()
    candidate_groups = defaultdict(dict)
    for index, candidate in enumerate(candidates):
        candidate_groups[
            type(candidate.learner), candidate.features.weighting
        ].setdefault(candidate, index)
    tasks = [
        partial(_score_candidate_group, term_matrix, tokenizers, folds, group)
        for group in candidate_groups.values()
    ]
    return reduce(DataFrame.unionByName, run_in_parallel(examples.sparkSession, tasks))


def _score_candidate_group(
    terms: TermMatrix,
    tokenizers: list[Tokenizer],
    folds: int,
    places: dict[Candidate, int],
) -> DataFrame:
    first = next(iter(places))
    learners = list(dict.fromkeys(candidate.learner for candidate in places))
    tokenizer_ids = {
        candidate: tokenizers.index(candidate.features.tokenizer)
        for candidate in places
    }
    problems = [
        problem
        for problem in terms.shapes
        if problem // folds in tokenizer_ids.values()
    ]
    scores = first.learner.held_out_scores(
        terms.weighted(first.features.weighting).only(problems), learners
    )

    lookup_rows = [
        (
            learners.index(candidate.learner),
            tokenizer_ids[candidate] * folds + fold,
            index,
            fold,
        )
        for candidate, index in places.items()
        for fold in range(folds)
    ]
    lookup_df = create_small_df(
        scores.sparkSession,
        lookup_rows,
        "setting int, problem int, candidate int, fold int",
    )
    prediction_expr = (
        f"int(score > {THRESHOLDS[first.learner.score_name]}) AS prediction"
    )
    candidate_scores = scores.join(F.broadcast(lookup_df), ["setting", "problem"])
    return candidate_scores.selectExpr(
        "candidate", "fold", "row_id", "label", "score", prediction_expr
    )
