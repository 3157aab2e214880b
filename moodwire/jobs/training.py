"""Training, tuning and evaluating sentiment models on a cleaned corpus (`schemas.CORPUS`)."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.jobs.corpus import write_clean_corpus
from moodwire.models.base import Model
from moodwire.models.evaluation import accuracy, confusion, scores_agree
from moodwire.models.search import (
    DEFAULT_CANDIDATES,
    GRIDS,
    Candidate,
    Trial,
    select_best_trial,
    cross_validate,
    score_out_of_fold,
)
from moodwire.models.storage import load_model, save_model
from moodwire.operators.corpus import (
    compute_class_balance,
    preview,
    with_label,
    with_split,
)
from moodwire.session import run_in_parallel
from moodwire.sources.folders import scratch_scope
from moodwire.sources.outputs import write_output
from moodwire.sources.tables import create_small_df

SCORING_CANDIDATE = DEFAULT_CANDIDATES["logistic"]

_TRIALS_SCHEMA = "family string, params string, fold_accuracies array<double>, cv_accuracy double, is_best boolean"
_COMPARISON_SCHEMA = """
    family string, candidates int, corpus_rows bigint, test_rows bigint, best_params string,
    cv_accuracy double, test_accuracy double
"""


class GridSearchResult(NamedTuple):
    """All trials of a grid search, the best trial, and its test set results after refitting."""

    trials: list[Trial]
    best: Trial
    test_rows: int
    test_accuracy: float | None


def train_scoring_model(
    corpus: DataFrame, path: str, candidate: Candidate = SCORING_CANDIDATE
) -> Model:
    """Fit a model on the full corpus, save it to `path`, and return the reloaded model."""
    return _fit_and_save(candidate, with_label(corpus), path)


def hold_out_and_score(corpus: DataFrame, candidate: Candidate) -> DataFrame:
    """Fit a model on the training split and return `label`, `split`, score and `prediction` for all rows."""
    labeled_df = with_split(with_label(corpus))
    model = candidate.fit(labeled_df.filter("split = 'train'"))
    return model.predict(
        labeled_df.select("row_id", "label", "split", "text"), drop=["text"]
    )


def compare_candidates(
    corpus: DataFrame, candidates: Mapping[str, Candidate] = DEFAULT_CANDIDATES
) -> DataFrame:
    """Return the errors and accuracy of each named `model` on the training and test splits."""

    def score_candidate(name: str) -> DataFrame:
        scored_df = hold_out_and_score(corpus, candidates[name])
        return scored_df.select(
            F.lit(name).alias("model"), "split", "label", "prediction"
        )

    prediction_dfs = run_in_parallel(
        corpus.sparkSession, [partial(score_candidate, name) for name in candidates]
    )
    metrics_df = confusion(
        reduce(DataFrame.unionByName, prediction_dfs), "model", "split"
    )
    return metrics_df.selectExpr(
        "model",
        "split",
        "sum(n) OVER (PARTITION BY model) AS corpus_rows",
        *metrics_df.columns[2:],
    )


def run_cross_validation(
    corpus: DataFrame, output_dir: str, candidate: Candidate
) -> DataFrame:
    """Compute out-of-fold scores for every row and write the `scores` and `accuracy` tables.

    `accuracy` has one row per fold, plus a row with a null fold that holds the mean accuracy.
    """
    scores_df = score_out_of_fold(with_label(corpus), [candidate])
    renamed_df = scores_df.select(
        "row_id",
        "label",
        "fold",
        F.col("score").alias(candidate.learner.score_name),
        "prediction",
    )
    saved_df = write_output(renamed_df, f"{output_dir}/scores")
    report_df = (
        accuracy(saved_df, "fold")
        .rollup("fold")
        .agg(F.sum("n").alias("n"), F.avg("accuracy").alias("accuracy"))
    )
    write_output(report_df, f"{output_dir}/accuracy")
    return saved_df


def train_from_raw_records(
    records: DataFrame, output_dir: str, candidate: Candidate = SCORING_CANDIDATE
) -> DataFrame:
    """Clean raw records, then train, save and evaluate a model. Return the corpus scored by that model.

    Writes `corpus`, `rejects`, `model`, `scores` and `accuracy` (one row per split).
    """
    labeled_df = with_split(
        with_label(write_clean_corpus(records, output_dir).accepted)
    ).drop("sentiment_category")
    model = _fit_and_save(
        candidate, labeled_df.filter("split = 'train'"), f"{output_dir}/model"
    )
    scores_df = write_output(model.predict(labeled_df), f"{output_dir}/scores")
    write_output(confusion(scores_df, "split"), f"{output_dir}/accuracy")
    return scores_df


def search_grids(
    corpus: DataFrame, output_dir: str, grids: Mapping[str, Sequence[Candidate]]
) -> dict[str, GridSearchResult]:
    """Cross-validate each named grid on the same training folds, then refit, save and test its best candidate.

    Each best model is saved as `models/<name>` and verified to give the same scores after reloading.
    """
    labeled_df = with_split(with_label(corpus))
    train_df = labeled_df.filter("split = 'train'")
    test_df = labeled_df.filter("split = 'test'")
    candidates = [candidate for grid in grids.values() for candidate in grid]
    trials = dict(zip(candidates, cross_validate(train_df, candidates)))

    def refit_and_evaluate(name: str) -> GridSearchResult:
        grid_trials = [trials[candidate] for candidate in dict.fromkeys(grids[name])]
        best = select_best_trial(grid_trials)
        model = _fit_and_save(
            best.candidate, train_df, f"{output_dir}/models/{name}", check_on=test_df
        )
        return GridSearchResult(
            grid_trials, best, *accuracy(model.predict(test_df)).first()
        )

    return dict(
        zip(
            grids,
            run_in_parallel(
                corpus.sparkSession,
                [partial(refit_and_evaluate, name) for name in grids],
            ),
        )
    )


def search_grid(
    corpus: DataFrame, output_dir: str, grid: Sequence[Candidate]
) -> DataFrame:
    """Search one model family's grid and save `models/best`. Return a row per candidate, a column per setting."""
    search = search_grids(corpus, output_dir, {"best": grid})["best"]
    is_best = [trial is search.best for trial in search.trials]
    results = {
        "corpus_rows": pa.array([corpus.count()] * len(is_best)),
        "fold_accuracies": pa.array(
            [trial.fold_accuracies for trial in search.trials], pa.list_(pa.float64())
        ),
        "cv_accuracy": pa.array(
            [trial.cv_accuracy for trial in search.trials], pa.float64()
        ),
        "is_best": pa.array(is_best),
        "test_accuracy": pa.array(
            [search.test_accuracy if best else None for best in is_best], pa.float64()
        ),
    }
    settings = pa.Table.from_pylist(
        [trial.candidate.settings() for trial in search.trials]
    )
    return corpus.sparkSession.createDataFrame(
        pa.table({**settings.to_pydict(), **results})
    )


def train_and_compare(
    corpus: DataFrame, output_dir: str, grids: Mapping[str, Sequence[Candidate]] = GRIDS
) -> DataFrame:
    """Run a grid search for every classifier family and return a comparison of their best models.

    Writes `preview`, `class_balance`, `trials`, `comparison`, and each best model as `models/<family>`.
    Use `models/logistic` to score the feed; it returns probabilities for raw text.
    """
    spark = corpus.sparkSession
    write_output(preview(corpus), f"{output_dir}/preview")
    corpus_rows = sum(
        row.n
        for row in write_output(
            compute_class_balance(corpus), f"{output_dir}/class_balance"
        ).collect()
    )
    searches = search_grids(corpus, output_dir, grids)
    trial_rows = [
        (
            family,
            str(trial.candidate),
            trial.fold_accuracies,
            trial.cv_accuracy,
            trial is search.best,
        )
        for family, search in searches.items()
        for trial in search.trials
    ]
    comparison_rows = [
        (
            family,
            len(grid_trials),
            corpus_rows,
            test_rows,
            str(best.candidate),
            best.cv_accuracy,
            test_accuracy,
        )
        for family, (grid_trials, best, test_rows, test_accuracy) in searches.items()
    ]
    write_output(
        create_small_df(spark, trial_rows, _TRIALS_SCHEMA).coalesce(1),
        f"{output_dir}/trials",
    )
    return write_output(
        create_small_df(spark, comparison_rows, _COMPARISON_SCHEMA).coalesce(1),
        f"{output_dir}/comparison",
    )


def _fit_and_save(
    candidate: Candidate,
    train_df: DataFrame,
    path: str,
    check_on: DataFrame | None = None,
) -> Model:
    """Fit, save and reload a model. If `check_on` is set, verify that reloading preserves its scores on those rows."""
    spark = train_df.sparkSession
    with scratch_scope(spark):
        fitted = candidate.fit(train_df)
        save_model(spark, fitted, path)
        loaded = load_model(spark, path)
        if check_on is not None and not scores_agree(fitted, loaded, check_on):
            raise RuntimeError(
                f"the model at {path} doesn't score like the one that was saved"
            )
    return loaded
