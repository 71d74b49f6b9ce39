"""Modelling experiments: each prepares the catalog, fits models and logs evaluation metrics."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit

from orbitsift.ml import classifiers, clustering, datasets, evaluation
from orbitsift.ml.datasets import CLUSTERING_FORMULA, VISIBILITY_FORMULA
from orbitsift.ml.formulas import Formula
from orbitsift.operators.catalog import is_complete, preview

log = logging.getLogger(__name__)


def build_visibility_dataset(
    catalog: DataFrame, non_negative: bool = False, formula: str = VISIBILITY_FORMULA
) -> DataFrame:
    """Build the classification dataset for ``formula`` and log how many rows are dropped.

    The formula may reference any column of the catalog or the training table. With
    ``non_negative``, rows with negative features, which naive Bayes rejects, are also dropped.
    """
    return _prepare_dataset(catalog, [formula], non_negative)[0]


def _prepare_dataset(
    catalog: DataFrame, formulas: Sequence[str], non_negative: bool
) -> tuple[DataFrame, list[Formula]]:
    """Return a dataset of the rows valid for every formula, along with the parsed formulas."""
    visibility_df = datasets.with_visibility(catalog)
    parsed_formulas = [
        Formula.parse(formula, visibility_df.columns) for formula in formulas
    ]
    label = parsed_formulas[0].label
    if label is None or any(formula.label != label for formula in parsed_formulas):
        raise ValueError("A classifier's formulas need a label, and the same one.")
    features = list(
        dict.fromkeys(name for formula in parsed_formulas for name in formula.features)
    )
    complete = is_complete([*datasets.REQUIRED_TRAINING_COLUMNS, label, *features])
    excluded = datasets.has_negative(features) if non_negative else lit(False)
    conditions = [complete & ~excluded, ~complete, complete & excluded]
    row_counts = visibility_df.agg(*map(count_if, conditions)).first()
    log.info("Bodies: %d kept, %d incomplete, %d set aside as negative.", *row_counts)
    return (
        datasets.examples(visibility_df.filter(complete & ~excluded), label, features),
        parsed_formulas,
    )


def _build_estimators() -> dict[str, Estimator]:
    # Start the slowest estimator first so the others keep the cluster busy while it iterates.
    return {
        "SVC": classifiers.linear_svc(),
        "Decision Tree": classifiers.decision_tree(),
        "Bayes": classifiers.naive_bayes(),
    }


def run_cross_validation(
    catalog: DataFrame,
    estimator: Estimator,
    formula: str = VISIBILITY_FORMULA,
    k: int = 4,
) -> DataFrame:
    """Run k-fold cross-validation for a classifier and formula, returning per-fold accuracy."""
    dataset = build_visibility_dataset(
        catalog, isinstance(estimator, NaiveBayes), formula
    )
    return evaluation.cross_validate(dataset, estimator, k)


def run_logistic_sweep(
    catalog: DataFrame, max_iter: int = 5, formula: str = VISIBILITY_FORMULA
) -> DataFrame:
    """Return logistic regression holdout metrics for 1 through ``max_iter`` iterations."""
    dataset = build_visibility_dataset(catalog, formula=formula)
    for row in preview(datasets.build_training_table(catalog)).collect():
        log.info("Prepared row: %s", row.asDict())
    return evaluation.run_iteration_sweep(dataset, range(1, max_iter + 1))


def run_model_comparison(
    catalog: DataFrame, formula: str = VISIBILITY_FORMULA
) -> DataFrame:
    """Compare holdout and 4-fold accuracy of naive Bayes, a linear SVC and a decision tree."""
    dataset = build_visibility_dataset(catalog, non_negative=True, formula=formula)
    return evaluation.compare_models(dataset, _build_estimators())


def run_feature_ablation(
    catalog: DataFrame, formulas: Mapping[str, str] = datasets.ABLATIONS
) -> DataFrame:
    """Return each classifier's holdout accuracy per formula, with the formula name in ``left_out``.

    All fits use the same rows and the same train/test split, so only the features differ.
    """
    dataset, parsed_formulas = _prepare_dataset(
        catalog, list(formulas.values()), non_negative=True
    )
    feature_sets = {
        name: formula.features for name, formula in zip(formulas, parsed_formulas)
    }
    results_df = evaluation.compare_features(dataset, _build_estimators(), feature_sets)
    return results_df.withColumnRenamed("choice", "left_out")


def predict_visibility(dataset: DataFrame, estimator: Estimator) -> DataFrame:
    """Fit on the training split of ``build_visibility_dataset`` and predict on the test split."""
    result = evaluation.holdout(dataset, estimator)
    log.info("Holdout accuracy of %s: %s.", type(estimator).__name__, result.accuracy)
    predictions = result.model.transform(dataset.filter(~datasets.is_training()))
    return predictions.withColumn("prediction", col("prediction").cast("int"))


def load_or_fit_visibility_tree(catalog: DataFrame, path: str) -> Transformer:
    """Load the decision tree saved at ``path``, fitting it on all complete rows on first use."""

    def fit() -> Transformer:
        dataset = datasets.examples(datasets.build_training_table(catalog))
        with datasets.cached_for_fitting(
            dataset.select("label", "features")
        ) as cached_df:
            return classifiers.fit_classifier(classifiers.decision_tree(), cached_df)

    return classifiers.load_or_fit_model(catalog.sparkSession, path, fit)


def _parse_clustering_features(catalog: DataFrame, formula: str) -> Sequence[str]:
    return Formula.parse(formula, [*catalog.columns, "size_category"]).features


def cluster_study(
    catalog: DataFrame,
    ks: Sequence[int] = clustering.CLUSTER_COUNTS,
    formula: str = CLUSTERING_FORMULA,
) -> DataFrame:
    """Compute k-means centroids of the formula's features for each k. The label is ignored."""
    features = _parse_clustering_features(catalog, formula)
    return clustering.compute_cluster_centers(
        datasets.build_clustering_table(catalog, features), ks, features
    )


def silhouette_study(
    catalog: DataFrame,
    ks: Sequence[int] = clustering.CLUSTER_COUNTS,
    formula: str = CLUSTERING_FORMULA,
) -> DataFrame:
    """Compute per-cluster silhouette scores for each k and log the k with the highest mean."""
    features = _parse_clustering_features(catalog, formula)
    clustering_df = datasets.build_clustering_table(catalog, features)
    scores_df = clustering.compute_cluster_silhouettes(clustering_df, ks, features)
    weighted_mean = F.sum(col("silhouette") * col("members") / col("bodies")).alias(
        "mean"
    )
    for best in (
        scores_df.groupBy("k").agg(weighted_mean).orderBy(desc("mean"), "k").take(1)
    ):
        log.info(
            "The highest mean silhouette, %.4f, is that of k = %d.",
            best["mean"],
            best["k"],
        )
    return scores_df
