"""Tests for classifiers and regressions, using holdout data and reference implementations."""

import logging
import math

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from orbitsift.jobs import studies
from orbitsift.ml import classifiers, datasets, evaluation, inference
from orbitsift.ml.formulas import Formula
from orbitsift.plans import models, models_sql, get_area_queries
from orbitsift.session import create_small_df
from orbitsift.sources.tables import small_bodies
from tests.support import assert_frames_equal, bodies, collect_sorted_rows, run_sql

parametrize_partitioning = pytest.mark.parametrize(
    "data_dir", ["sample_dir", "split_dir"], indirect=True
)


@pytest.fixture(scope="module")
def catalog(spark, sample_dir):
    """Return the sample catalog with its train/test split as a pandas DataFrame."""
    return (
        datasets.train_test_split(small_bodies(spark, sample_dir))
        .toPandas()
        .set_index("id")
    )


@pytest.fixture(scope="module")
def held_out(catalog):
    complete_rows = catalog.dropna(
        subset=list(datasets.REQUIRED_TRAINING_COLUMNS)
    ).fillna({"albedo": 0})
    return complete_rows[complete_rows.split == "test"].sort_index()


def check_predictions(predictions_df, held_out, min_accuracy):
    rows = predictions_df.toPandas().set_index("id").sort_index()
    assert list(rows.index) == list(held_out.index)
    assert (rows.can_be_seen == (held_out.albedo >= 0.25)).all()
    assert (rows.prediction == rows.can_be_seen).mean() >= min_accuracy
    return rows


def assert_affine(values, features):
    design_matrix = features[["h", "diameter", "albedo"]].assign(one=1).to_numpy()
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, values, rcond=None)[0]
    assert np.allclose(fitted, values, atol=1e-6)


def create_bodies_with_albedos(spark, albedos):
    common_fields = {
        "h": 15.0,
        "epoch": 2459000.5,
        "diameter": 2.0,
        "diameter_sigma": 0.1,
    }
    return bodies(spark, [{**common_fields, "albedo": albedo} for albedo in albedos])


def test_training_table_for_well_known_asteroids(spark):
    # Inputs (albedo, magnitude, diameter, diameter uncertainty), then expected scaled magnitude and labels.
    asteroids = {
        "Ceres": (0.09, 3.4, 939.4, 0.2, 0.68, 0, "Can't be seen"),
        "Hebe": (0.2679, 5.8, 185.18, 2.9, 1.16, 1, "Moderately Bright"),
        "Juno": (0.214, 5.33, 246.596, 10.594, 1.066, 0, "Can't be seen"),
        "Vesta": (0.4228, 3.0, 525.4, 0.2, 0.6, 1, "Moderately Bright"),
    }
    input_columns = ["albedo", "h", "diameter", "diameter_sigma"]
    records = [
        dict(zip(input_columns, row), id=name, epoch=2459000.5)
        for name, row in asteroids.items()
    ]
    training_df = datasets.build_training_table(bodies(spark, records))
    rows = collect_sorted_rows(
        training_df, "id", *input_columns, "h_divd", "can_be_seen", "brightness"
    )
    assert rows == [pytest.approx((name, *row)) for name, row in asteroids.items()]


@parametrize_partitioning
def test_logistic_predictions(spark, data_dir, held_out):
    rows = check_predictions(
        models.logistic_predictions(spark, data_dir), held_out, 0.9
    )
    assert (rows.prediction == (rows.probability > 0.5)).all()
    unsaturated_probs = rows.probability[rows.probability.between(1e-6, 1 - 1e-6)]
    assert_affine(
        np.log(unsaturated_probs / (1 - unsaturated_probs)),
        held_out.loc[unsaturated_probs.index],
    )


@parametrize_partitioning
def test_linear_svc_predictions(spark, data_dir, held_out):
    rows = check_predictions(
        models.linear_svc_predictions(spark, data_dir), held_out, 0.95
    )
    assert (rows.prediction == (rows.margin > 0)).all()
    assert_affine(rows.margin, held_out)


@parametrize_partitioning
def test_decision_tree_predictions(spark, data_dir, held_out):
    rows = check_predictions(
        models.decision_tree_predictions(spark, data_dir), held_out, 0.95
    )
    assert rows.leaf_no.nunique() <= 32
    assert (rows.groupby("leaf_no").prediction.nunique() == 1).all()


def test_svc_uses_default_tolerance_and_max_iterations():
    svc = classifiers.linear_svc()
    default_svc = LinearSVC()
    assert (svc.getTol(), svc.getMaxIter()) == (
        default_svc.getTol(),
        default_svc.getMaxIter(),
    )


@pytest.mark.parametrize(("rows", "partitions"), [(10, 5), (300_000, 1)])
def test_training_partition_count_is_independent_of_row_count(spark, rows, partitions):
    with datasets.cached_for_fitting(spark.range(0, rows, 1, partitions)) as cached_df:
        assert cached_df.select(spark_partition_id()).distinct().count() == partitions


def test_formula_columns_are_case_insensitive():
    columns = ["seen", "h", "Spk.ID"]
    assert Formula.parse(" SEEN~H + spk.id+h ", columns) == ("seen", ("h", "Spk.ID"))
    assert Formula.parse("~ h", columns) == (None, ("h",))
    for invalid_formula in [
        "seen ~",
        "h + seen",
        "seen ~ h +",
        "seen ~ h ~ h",
        "seen ~ h * h",
        "x ~ h",
    ]:
        with pytest.raises(ValueError):
            Formula.parse(invalid_formula, columns)


def test_formula_accepts_other_catalog_columns(spark):
    catalog_df = create_bodies_with_albedos(spark, [0.1, 0.3, 0.5]).withColumn(
        "e", nullif("albedo", lit(0.5))
    )
    rows = studies.build_visibility_dataset(
        catalog_df, formula="can_be_seen ~ E + h_divd"
    ).collect()
    assert [(row.label, *row.features) for row in rows] == [(0, 0.1, 3), (1, 0.3, 3)]


def test_rejects_non_binary_label(spark):
    with pytest.raises(ValueError, match="0 or 1"):
        studies.run_model_comparison(
            create_bodies_with_albedos(spark, [0.1, 0.3]), "diameter ~ albedo"
        )


def test_feature_ablation(spark, sample_dir, held_out):
    rows = models.feature_ablation_job(spark, sample_dir).toPandas()
    accuracy = rows.pivot(index="left_out", columns="model", values="accuracy")
    predictions = run_sql(sample_dir, models_sql.NAIVE_BAYES_PREDICTIONS).to_pandas()
    majority_share = predictions.can_be_seen.value_counts(normalize=True).max()
    assert set(rows.test_rows) == {len(predictions)} and np.allclose(
        rows.majority_share, majority_share
    )
    assert accuracy.Bayes["none"] == pytest.approx(
        (predictions.prediction == predictions.can_be_seen).mean()
    )
    for model in ("SVC", "Decision Tree"):
        assert accuracy[model].drop("albedo").min() >= 0.93
        assert (
            majority_share - 0.05 <= accuracy[model]["albedo"] < accuracy[model]["none"]
        )


def test_holdout_labels_do_not_leak_into_training(spark, sample_dir):
    dataset_df = studies.build_visibility_dataset(small_bodies(spark, sample_dir))
    flipped_label = when(datasets.is_training(), col("label")).otherwise(
        1 - col("label")
    )
    baseline_result, flipped_result = (
        evaluation.holdout(df, classifiers.logistic_regression())
        for df in (dataset_df, dataset_df.withColumn("label", flipped_label))
    )
    assert np.allclose(
        baseline_result.model.coefficients, flipped_result.model.coefficients
    )
    assert baseline_result.accuracy == pytest.approx(1 - flipped_result.accuracy)


def test_logistic_sweep(spark, sample_dir, held_out):
    rows = models.logistic_sweep_job(spark, sample_dir).collect()
    assert [row.max_iter for row in rows] == [1, 2, 3, 4, 5]
    for row in rows:
        assert row.tp + row.fn == (held_out.albedo >= 0.25).sum()
        assert row.tp + row.fp + row.fn + row.tn == row.test_rows == len(held_out)
        assert row.weighted_recall == pytest.approx(row.accuracy)
    assert rows[-1].accuracy >= 0.9


@parametrize_partitioning
def test_model_comparison(spark, data_dir, sample_dir):
    rows_by_model = {
        row.model: row for row in models.model_comparison_job(spark, data_dir).collect()
    }
    folds = run_sql(sample_dir, models_sql.CROSS_VALIDATE_BAYES).to_pandas()
    predictions = run_sql(sample_dir, models_sql.NAIVE_BAYES_PREDICTIONS).to_pandas()
    assert {row[1:3] for row in rows_by_model.values()} == {
        (folds.test_rows.sum(), len(predictions))
    }
    expected_accuracies = (
        (predictions.prediction == predictions.can_be_seen).mean(),
        folds.accuracy.mean(),
    )
    assert rows_by_model["Bayes"][3:] == pytest.approx(expected_accuracies)
    assert min(*rows_by_model["SVC"][3:], *rows_by_model["Decision Tree"][3:]) >= 0.93
    assert (
        rows_by_model["Decision Tree"].cv_accuracy
        != rows_by_model["Decision Tree"].holdout_accuracy
    )


@pytest.mark.parametrize("counts", [(5, 2, 3, 11), (0, 0, 4, 6)])
def test_metrics_match_spark_ml_evaluator(spark, counts):
    outcomes = [(1.0, 1.0), (0.0, 1.0), (1.0, 0.0), (0.0, 0.0)]
    pairs = [pair for pair, count in zip(outcomes, counts) for _ in range(count)]
    df = create_small_df(spark, pairs, "label double, prediction double")
    confusion = evaluation.Confusion.of(df, col("label") == 1, col("prediction") == 1)
    metric_names = ["weightedPrecision", "weightedRecall", "f1", "accuracy"]
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(df)
        for name in metric_names
    ]
    assert confusion == counts
    assert [*confusion.weighted[1:], confusion.accuracy] == pytest.approx(expected)


@pytest.mark.parametrize("albedo", [0.1, 0.5])
def test_models_trained_on_single_class_predict_that_class(spark, albedo):
    comparison_df = studies.run_model_comparison(
        create_bodies_with_albedos(spark, [albedo] * 40)
    )
    assert set(
        collect_sorted_rows(comparison_df, "holdout_accuracy", "cv_accuracy")
    ) == {(1.0, 1.0)}


def test_metrics_are_null_with_insufficient_data(spark):
    comparison_df = studies.run_model_comparison(
        create_bodies_with_albedos(spark, [0.5])
    )
    assert set(
        collect_sorted_rows(comparison_df, "bodies", "holdout_accuracy", "cv_accuracy")
    ) == {(1, None, None)}


def test_dropped_row_counts_are_logged(spark, caplog):
    caplog.set_level(logging.INFO, "orbitsift")
    catalog_df = create_bodies_with_albedos(spark, [0.1, None, -0.1]).union(
        bodies(spark, [{"id": "bare"}])
    )
    assert studies.build_visibility_dataset(catalog_df, non_negative=True).count() == 2
    assert "2 kept, 1 incomplete, 1 set aside" in caplog.text


def test_union_of_folds_equals_full_dataset(spark):
    df = datasets.assign_folds(create_bodies_with_albedos(spark, [0.1] * 30), k=3).drop(
        "id"
    )
    fold_dfs = [df.where(col("fold") == fold) for fold in range(3)]
    assert_frames_equal(datasets.union_folds(*fold_dfs), df)


def test_leak_free_model_converges_to_maximum_likelihood(spark, sample_dir, catalog):
    train_rows = catalog.dropna(subset=["h", "albedo"]).query(
        "diameter > 0 and split == 'training'"
    )
    design_matrix = np.column_stack(
        [np.ones(len(train_rows)), train_rows.h / 5, np.log10(train_rows.diameter)]
    )
    weights = np.zeros(3)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = design_matrix.T @ (design_matrix * (probs * (1 - probs))[:, None])
        weights += np.linalg.solve(
            hessian, design_matrix.T @ ((train_rows.albedo >= 0.25) - probs)
        )

    fit = inference.fit_leak_free_visibility(small_bodies(spark, sample_dir))
    rows = fit.coefficients.collect()
    assert [row.coefficient for row in rows] == pytest.approx(weights, rel=1e-7)
    assert {row.train_rows for row in rows} == {len(train_rows)}
    assert fit.converged
    assert fit.holdout.accuracy > fit.holdout.majority_share


def test_leak_free_model_terminates_on_separable_data(spark):
    records = [
        {"h": float(n), "diameter": 1.0 + n % 7, "albedo": n / 200} for n in range(100)
    ]
    fit = inference.fit_leak_free_visibility(bodies(spark, records))
    assert fit.coefficients.count() == 3
    assert not fit.converged


def test_hazard_classifier(spark, sample_dir, catalog):
    rows = models.hazard_classifier(spark, sample_dir).toPandas().set_index("id")
    complete_rows = catalog.dropna(subset=list(inference.HAZARD_FEATURES))
    is_training = complete_rows.pha.isin(["Y", "N"]) & (
        complete_rows.split == "training"
    )
    assert sorted(rows.index) == sorted(complete_rows.index[~is_training])
    assert ((rows.role == "test") == rows.pha.isin(["Y", "N"])).all()
    assert rows.score.between(0, 1).all()
    positive_scores, negative_scores = (
        np.sort(rows.score[rows.pha == flag]) for flag in "YN"
    )
    ranks = [
        np.searchsorted(negative_scores, positive_scores, side)
        for side in ("left", "right")
    ]
    area_under_roc = np.mean(ranks) / len(negative_scores)
    assert area_under_roc >= 0.9


def test_diameter_regression(spark, sample_dir, catalog):
    rows = models.diameter_regression(spark, sample_dir).toPandas().set_index("id")
    complete_rows = catalog.dropna(subset="h")
    is_training = (complete_rows.diameter > 0) & (complete_rows.split == "training")
    assert sorted(rows.index) == sorted(complete_rows.index[~is_training])
    assert ((rows.role == "test") == (rows.diameter > 0)).all()
    assert rows.predicted_diameter.between(0, math.inf, inclusive="neither").all()
    test_rows = rows[rows.role == "test"]
    assert (
        test_rows.predicted_diameter / test_rows.diameter - 1
    ).abs().median() <= 0.25


@pytest.mark.parametrize("data_dir", ["awkward_dir", "empty_dir"], indirect=True)
@pytest.mark.parametrize(
    "name",
    [
        "logistic_predictions",
        "linear_svc_predictions",
        "decision_tree_predictions",
        "logistic_sweep_job",
        "leak_free_visibility_model",
        "hazard_classifier",
        "diameter_regression",
    ],
)
def test_outputs_are_finite_for_edge_case_catalogs(spark, data_dir, name):
    result = (
        get_area_queries("models")[name](spark, data_dir).drop("diameter").toPandas()
    )
    assert np.isfinite(result.select_dtypes("number").to_numpy(dtype=float)).all()
