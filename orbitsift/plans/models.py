"""Queries for feature preparation, model training and evaluation on the catalog."""

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from orbitsift.functions.categories import derive_hazard_flag
from orbitsift.jobs import studies
from orbitsift.ml import classifiers, clustering, datasets, evaluation, inference
from orbitsift.ml.datasets import VISIBILITY_FEATURES, VISIBILITY_LABEL
from orbitsift.operators import families, neighbours, profiling
from orbitsift.sources.tables import small_bodies


def _get_vector_element(vector_col: str, index: int) -> Column:
    return get(vector_to_array(col(vector_col)), index)


def _load_examples(
    spark: SparkSession, data_dir: str, non_negative: bool = False
) -> DataFrame:
    return studies.build_visibility_dataset(small_bodies(spark, data_dir), non_negative)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled training table for the visibility classifiers."""
    return datasets.build_training_table(small_bodies(spark, data_dir))


def clustering_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diameter, eccentricity and size band (one of four) for bodies with both measurements."""
    return datasets.build_clustering_table(small_bodies(spark, data_dir))


def split_and_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign complete records to a deterministic 70/30 train/test split and one of four folds."""
    split_df = datasets.train_test_split(training_table(spark, data_dir))
    return datasets.assign_folds(split_df).select("id", "split", "fold")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble labels and features for the visibility, albedo ablation and clustering formulas."""
    dfs_by_formula = {
        datasets.VISIBILITY_FORMULA: training_table(spark, data_dir),
        datasets.ABLATIONS["albedo"]: training_table(spark, data_dir),
        datasets.CLUSTERING_FORMULA: clustering_table(spark, data_dir),
    }
    feature_cols = [
        _get_vector_element("features", i).alias(f"feature_{i + 1}") for i in range(4)
    ]
    assembled_dfs = [
        datasets.apply_formula(df, formula).select(
            lit(formula).alias("formula"),
            "id",
            col("label").cast("string"),
            *feature_cols,
        )
        for formula, df in dfs_by_formula.items()
    ]
    return reduce(DataFrame.union, assembled_dfs)


def union_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four cross-validation training sets, each excluding one held-out fold."""
    training_df = training_table(spark, data_dir).drop("brightness")
    return datasets.build_fold_training_sets(training_df).select(
        "held_out_fold", "id", "fold", *training_df.columns[1:]
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature and label correlations to show collinearity and target leakage from albedo."""
    columns = [*VISIBILITY_FEATURES, VISIBILITY_LABEL]
    return profiling.compute_correlations(training_table(spark, data_dir), columns)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the standard MOID and magnitude rule against the catalog's hazard flag."""
    predicted_flag = derive_hazard_flag(col("moid"), col("h"))
    catalog_df = small_bodies(spark, data_dir)
    return evaluation.compute_classification_metrics(
        catalog_df, col("pha"), predicted_flag, "Y", "N"
    )


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the parameters of the naive Bayes visibility classifier."""
    training_df = _load_examples(spark, data_dir, non_negative=True).filter(
        datasets.is_training()
    )
    return classifiers.compute_bayes_parameters(
        training_df, VISIBILITY_LABEL, VISIBILITY_FEATURES
    )


def naive_bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return naive Bayes predictions and log-odds for the holdout set."""
    examples_df = _load_examples(spark, data_dir, non_negative=True)
    predictions_df = studies.predict_visibility(examples_df, classifiers.naive_bayes())
    log_odds = _get_vector_element("rawPrediction", 1) - _get_vector_element(
        "rawPrediction", 0
    )
    return predictions_df.select(
        "id", VISIBILITY_LABEL, "prediction", log_odds.alias("log_odds")
    )


def logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression predictions and visibility probabilities for the holdout set."""
    estimator = classifiers.logistic_regression()
    predictions_df = studies.predict_visibility(
        _load_examples(spark, data_dir), estimator
    )
    probability = _get_vector_element("probability", 1).alias("probability")
    return predictions_df.select("id", VISIBILITY_LABEL, probability, "prediction")


def linear_svc_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return linear SVC predictions and margins for the holdout set."""
    predictions_df = studies.predict_visibility(
        _load_examples(spark, data_dir), classifiers.linear_svc()
    )
    margin = _get_vector_element("rawPrediction", 1).alias("margin")
    return predictions_df.select("id", VISIBILITY_LABEL, margin, "prediction")


def decision_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decision tree predictions and leaf indices for the holdout set."""
    predictions_df = studies.predict_visibility(
        _load_examples(spark, data_dir), classifiers.decision_tree()
    )
    leaf_index = col("leaf").cast("int").alias("leaf_no")
    return predictions_df.select("id", VISIBILITY_LABEL, leaf_index, "prediction")


def cross_validate_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four-fold cross-validation of naive Bayes and report accuracy per fold."""
    return studies.run_cross_validation(
        small_bodies(spark, data_dir), classifiers.naive_bayes()
    )


def logistic_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate logistic regression on the holdout set after one to five training iterations."""
    return studies.run_logistic_sweep(small_bodies(spark, data_dir))


def model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout and four-fold accuracy of naive Bayes, a linear SVC and a decision tree."""
    return studies.run_model_comparison(small_bodies(spark, data_dir))


def feature_ablation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of each feature ablation on each classifier's accuracy."""
    return studies.run_feature_ablation(small_bodies(spark, data_dir))


def leak_free_visibility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a visibility model that excludes albedo to avoid target leakage."""
    return inference.fit_leak_free_visibility(
        small_bodies(spark, data_dir)
    ).coefficients


def hazard_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict hazard scores for the test set and for bodies with a missing hazard flag."""
    return inference.predict_hazard_scores(small_bodies(spark, data_dir))


def diameter_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict diameters for the test set and for bodies with no measured diameter."""
    return inference.predict_diameters(small_bodies(spark, data_dir))


def cluster_centers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute k-means centroids over diameter and eccentricity for k = 5, 10 and 20."""
    return studies.cluster_study(small_bodies(spark, data_dir))


def kmeans_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each body to one of five clusters and compute its distance to the centroid."""
    return clustering.assign_kmeans_clusters(clustering_table(spark, data_dir))


def kmeans_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute k-means silhouette scores for k = 5, 10 and 20."""
    return studies.silhouette_study(small_bodies(spark, data_dir))


def kmeans_from_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means with centroids initialised from the four predefined size bands."""
    return clustering.refine_size_bands(clustering_table(spark, data_dir))


def orbit_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group bodies with nearly identical orbits into families."""
    return families.find_orbit_families(small_bodies(spark, data_dir))


def nearest_orbits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each near-Earth object's five most similar orbits (possible fragments or duplicates)."""
    return neighbours.find_nearest_orbits(small_bodies(spark, data_dir))
