"""Holdout evaluation and cross-validation of binary classifiers.

Inputs are DataFrames produced by ``datasets.examples``. Independent fits run concurrently.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import Estimator, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, when

from orbitsift.ml.classifiers import fit_classifier, logistic_regression
from orbitsift.ml.datasets import (
    assemble_features,
    assign_folds,
    cached_for_fitting,
    is_training,
)
from orbitsift.session import run_concurrently, materialize, create_small_df


def _safe_divide(numerator: float, denominator: float) -> float:
    return numerator / denominator if denominator else 0.0


class ClassMetrics(NamedTuple):
    """Per-class classification metrics. A metric with a zero denominator is 0."""

    support: int
    precision: float
    recall: float
    f1: float


class Confusion(NamedTuple):
    """Binary confusion matrix and derived metrics, with label 1 as the positive class."""

    tp: int
    fp: int
    fn: int
    tn: int

    @classmethod
    def of(cls, df: DataFrame, actual: Column, predicted: Column) -> "Confusion":
        """Compute the matrix in one pass from two boolean columns, where true means positive."""
        counts_df = df.select(
            actual.alias("actual"), predicted.alias("predicted")
        ).selectExpr(
            "count_if(predicted AND actual)",
            "count_if(predicted AND NOT actual)",
            "count_if(NOT predicted AND actual)",
            "count_if(NOT predicted AND NOT actual)",
        )
        return cls(*counts_df.first())

    @property
    def rows(self) -> int:
        return sum(self)

    @property
    def correct(self) -> int:
        return self.tp + self.tn

    @property
    def accuracy(self) -> float:
        return _safe_divide(self.correct, self.rows)

    @property
    def majority_share(self) -> float:
        """The baseline accuracy of always predicting the majority class."""
        return _safe_divide(
            max(self.positive.support, self.negative.support), self.rows
        )

    @property
    def positive(self) -> ClassMetrics:
        tp, fp, fn, _ = self
        f1 = _safe_divide(2 * tp, 2 * tp + fp + fn)
        return ClassMetrics(
            tp + fn, _safe_divide(tp, tp + fp), _safe_divide(tp, tp + fn), f1
        )

    @property
    def negative(self) -> ClassMetrics:
        return Confusion(*reversed(self)).positive

    @property
    def weighted(self) -> ClassMetrics:
        """The support-weighted average of the per-class metrics."""
        pos, neg = self.positive, self.negative
        sums = [a * pos.support + b * neg.support for a, b in zip(pos[1:], neg[1:])]
        return ClassMetrics(
            self.rows, *[_safe_divide(total, self.rows) for total in sums]
        )


class TrialResult(NamedTuple):
    """A fitted model and its evaluation on the held-out rows."""

    model: Transformer
    train_rows: int
    confusion: Confusion

    @property
    def accuracy(self) -> float | None:
        """The test accuracy, or None if the training or test set is empty."""
        return (
            self.confusion.accuracy if self.train_rows and self.confusion.rows else None
        )


def run_trials(
    df: DataFrame, trials: Sequence[tuple[Estimator, Column]]
) -> list[TrialResult]:
    """For each estimator and filter, fit on the matching rows and evaluate on the rest.

    The examples are materialized once to truncate lineage; otherwise thousands of passes would each
    carry the full upstream plan. The pass that populates the cache also counts each trial's labels.
    """
    used_cols = {
        "label",
        "split",
        "fold",
        *[estimator.getFeaturesCol() for estimator, _ in trials],
    }
    projected_df = df.select(*[name for name in df.columns if name in used_cols])
    with cached_for_fitting(materialize(projected_df, "examples")) as cached_df:
        label = when(col("label").isin(0, 1), col("label").cast("int"))
        counts_df = cached_df.groupBy(label).agg(
            array(*[count_if(train_filter) for _, train_filter in trials])
        )
        counts = dict(counts_df.collect())
        if None in counts:
            raise ValueError("A classifier's label must be 0 or 1 in every row.")

        def run_trial(index: int) -> TrialResult:
            estimator, train_filter = trials[index]
            label_counts = {
                value: sizes[index] for value, sizes in counts.items() if sizes[index]
            }
            model = fit_classifier(
                estimator.copy(), cached_df.filter(train_filter), label_counts
            )
            predictions_df = model.transform(cached_df.filter(~train_filter))
            confusion = Confusion.of(
                predictions_df, col("label") == 1, col("prediction") == 1
            )
            return TrialResult(model, sum(label_counts.values()), confusion)

        return run_concurrently(
            df.sparkSession, *[partial(run_trial, n) for n in range(len(trials))]
        )


def _build_fold_trials(estimator: Estimator, k: int) -> list[tuple[Estimator, Column]]:
    return [(estimator, col("fold") != fold) for fold in range(k)]


def _mean_accuracy(results: Sequence[TrialResult]) -> float | None:
    accuracies = [result.accuracy for result in results]
    return fmean(accuracies) if accuracies and None not in accuracies else None


def compute_classification_metrics(
    df: DataFrame, actual: Column, predicted: Column, positive: str, negative: str
) -> DataFrame:
    """Compute per-class and support-weighted precision, recall and F1, plus overall accuracy."""
    labelled_df = df.filter(actual.isin(positive, negative))
    confusion = Confusion.of(
        labelled_df, actual == positive, predicted.eqNullSafe(positive)
    )
    metrics_by_scope = {
        positive: confusion.positive,
        negative: confusion.negative,
        "weighted": confusion.weighted,
    }
    return create_small_df(
        df.sparkSession,
        [
            (scope, *metrics, confusion.accuracy)
            for scope, metrics in metrics_by_scope.items()
        ],
        "scope string, support bigint, precision_score double, recall_score double, "
        "f1_score double, accuracy double",
    )


def run_iteration_sweep(
    df: DataFrame, max_iters: Sequence[int] = (1, 2, 3, 4, 5)
) -> DataFrame:
    """Fit logistic regression from scratch for each iteration limit and return holdout metrics."""
    results = run_trials(
        df, [(logistic_regression(n), is_training()) for n in max_iters]
    )
    rows = []
    for max_iter, (_, train_rows, confusion) in zip(max_iters, results):
        _, precision, recall, f1 = confusion.weighted
        metrics = (precision, recall, confusion.accuracy, f1)
        rows.append((max_iter, train_rows, confusion.rows, *confusion, *metrics))
    return create_small_df(
        df.sparkSession,
        rows,
        "max_iter int, train_rows bigint, test_rows bigint, "
        "tp bigint, fp bigint, fn bigint, tn bigint, "
        "weighted_precision double, weighted_recall double, accuracy double, weighted_f1 double",
    )


def cross_validate(df: DataFrame, estimator: Estimator, k: int = 4) -> DataFrame:
    """Return the cross-validation accuracy of each non-empty fold and their unweighted mean."""
    results = enumerate(
        run_trials(assign_folds(df, k), _build_fold_trials(estimator, k))
    )
    fold_results = {fold: result for fold, result in results if result.confusion.rows}
    mean_accuracy = _mean_accuracy(list(fold_results.values()))
    return create_small_df(
        df.sparkSession,
        [
            (
                fold,
                r.train_rows,
                r.confusion.rows,
                r.confusion.correct,
                r.accuracy,
                mean_accuracy,
            )
            for fold, r in fold_results.items()
        ],
        "fold int, train_rows bigint, test_rows bigint, correct bigint, "
        "accuracy double, mean_accuracy double",
    )


def compare_models(
    df: DataFrame, estimators: Mapping[str, Estimator], k: int = 4
) -> DataFrame:
    """Return each estimator's holdout and ``k``-fold accuracy, using the same split and folds."""
    trials = [
        trial
        for estimator in estimators.values()
        for trial in [(estimator, is_training()), *_build_fold_trials(estimator, k)]
    ]
    results = run_trials(assign_folds(df, k), trials)
    rows = []
    for n, name in enumerate(estimators):
        holdout_result, *fold_results = results[n * (k + 1) : (n + 1) * (k + 1)]
        test_rows = holdout_result.confusion.rows
        total_rows = holdout_result.train_rows + test_rows
        rows.append(
            (
                name,
                total_rows,
                test_rows,
                holdout_result.accuracy,
                _mean_accuracy(fold_results),
            )
        )
    return create_small_df(
        df.sparkSession,
        rows,
        "model string, bodies bigint, test_rows bigint, "
        "holdout_accuracy double, cv_accuracy double",
    )


def compare_features(
    df: DataFrame,
    estimators: Mapping[str, Estimator],
    feature_sets: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return the holdout accuracy of each estimator and feature set, using the same split."""
    vector_cols = {set_name: f"features_{n}" for n, set_name in enumerate(feature_sets)}
    for set_name, features in feature_sets.items():
        df = assemble_features(df, features, vector_cols[set_name])
    trials = {
        (set_name, name): (
            estimator.copy().setFeaturesCol(vector_cols[set_name]),
            is_training(),
        )
        for name, estimator in estimators.items()
        for set_name in feature_sets
    }
    rows = [
        (*names, r.confusion.rows, r.confusion.majority_share or None, r.accuracy)
        for names, r in zip(trials, run_trials(df, list(trials.values())))
    ]
    schema = "choice string, model string, test_rows bigint, majority_share double, accuracy double"
    return create_small_df(df.sparkSession, rows, schema)


def holdout(df: DataFrame, estimator: Estimator) -> TrialResult:
    """Fit on the training set and evaluate on the test set."""
    return run_trials(df, [(estimator, is_training())])[0]
