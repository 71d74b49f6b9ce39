"""Models that predict missing catalog values from features without target leakage."""

import logging
import math
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    concat_ws,
    exp,
    greatest,
    least,
    lit,
    log10,
    percentile_approx,
    when,
)

from orbitsift.functions.categories import is_flagged, is_valid_flag, visibility_label
from orbitsift.functions.measures import photometric_diameter, scaled_magnitude
from orbitsift.ml.classifiers import ConstantClassifier, fit_classifier
from orbitsift.ml.datasets import (
    cached_for_fitting,
    examples,
    is_training,
    train_test_split,
)
from orbitsift.ml.evaluation import Confusion, holdout
from orbitsift.operators.catalog import drop_incomplete
from orbitsift.session import create_small_df

log = logging.getLogger(__name__)

HAZARD_FEATURES = ("h", "e", "q", "a", "i")
LEAK_FREE_FEATURES = ("h_divd", "log_diameter")

# Conventional default for bodies with no measured albedo.
ASSUMED_ALBEDO = 0.14


class VisibilityFit(NamedTuple):
    coefficients: DataFrame
    converged: bool
    holdout: Confusion


def fit_leak_free_visibility(catalog: DataFrame, max_iter: int = 200) -> VisibilityFit:
    """Fit a maximum-likelihood logistic regression of visibility on magnitude and diameter only."""
    measured_df = drop_incomplete(catalog, ["h", "albedo"]).filter(col("diameter") > 0)
    labelled_df = measured_df.select(
        "id",
        visibility_label(col("albedo")).alias("visible"),
        scaled_magnitude(col("h")).alias("h_divd"),
        log10("diameter").alias("log_diameter"),
    )
    estimator = LogisticRegression(family="binomial", maxIter=max_iter, tol=1e-10)
    model, train_rows, confusion = holdout(
        examples(labelled_df, "visible", LEAK_FREE_FEATURES), estimator
    )

    values, converged = [0.0, 0.0, 0.0], False
    if not isinstance(model, ConstantClassifier):
        values = [model.intercept, *model.coefficients.toArray()]
        losses = model.summary.objectiveHistory
        # A single misclassified row adds at least ln 2 to the log loss. A smaller total means the
        # classes are perfectly separable, so the likelihood has no maximum.
        converged = len(losses) <= max_iter and losses[-1] * train_rows >= math.log(2)
    log.info(
        "The fit %s. Holdout accuracy is %.4f; the majority label's share is %.4f.",
        "converged" if converged else "did not converge",
        confusion.accuracy,
        confusion.majority_share,
    )
    terms = zip(["intercept", *LEAK_FREE_FEATURES], values, strict=True)
    coefficients_df = create_small_df(
        catalog.sparkSession,
        [(term, value, train_rows) for term, value in terms],
        "term string, coefficient double, train_rows bigint",
    )
    return VisibilityFit(coefficients_df, converged, confusion)


def predict_hazard_scores(catalog: DataFrame) -> DataFrame:
    """Predict the hazard flag's probability without the Earth orbit distance that defines it.

    Scores every body outside the training set. ``role`` is ``test`` for bodies with a valid flag
    and ``unflagged`` otherwise.
    """
    pha = col("pha")
    has_label = is_valid_flag(pha).eqNullSafe(True)
    bodies_df = drop_incomplete(catalog, HAZARD_FEATURES).withColumn(
        "hazardous", is_flagged(pha)
    )
    examples_df = examples(bodies_df, "hazardous", HAZARD_FEATURES)
    train_filter = has_label & is_training()
    forest = RandomForestClassifier(
        numTrees=10, maxDepth=6, featureSubsetStrategy="all", seed=1
    )
    with cached_for_fitting(
        examples_df.filter(train_filter).select("label", "features")
    ) as train_df:
        model = fit_classifier(forest, train_df)

    scored_df = model.transform(examples_df.filter(~train_filter)).withColumns(
        {
            "role": when(has_label, "test").otherwise("unflagged"),
            "score": vector_to_array(col("probability"))[1],
        }
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
        scored_df.filter(has_label)
    )
    log.info("Area under the ROC curve of the test bodies: %.4f.", auc)
    return scored_df.select("id", "pha", "role", "score")


def predict_diameters(catalog: DataFrame) -> DataFrame:
    """Predict diameters from brightness and orbit for every body outside the training set.

    Magnitude and albedo determine diameter up to measurement error, so the model uses that value
    as a baseline and learns a log correction factor. When albedo is imputed, the factor depends on
    the orbital elements and orbit class, since surfaces darken with distance from the Sun.
    """
    albedo = col("albedo")
    diameter = col("diameter")
    albedo_missing = ~(albedo > 0).eqNullSafe(True)
    has_diameter = (diameter > 0).eqNullSafe(True)
    # asinh limits the influence of outlier orbits on the fit.
    orbit_features = {
        f"{name}_if_assumed": coalesce(when(albedo_missing, asinh(name)), lit(0.0))
        for name in ("e", "q", "a", "i")
    }
    clipped_h = least(greatest("h", lit(-100.0)), lit(100.0))
    bodies_df = train_test_split(drop_incomplete(catalog, ["h"])).withColumns(
        {
            "start": photometric_diameter(
                clipped_h, when(albedo_missing, ASSUMED_ALBEDO).otherwise(albedo)
            ),
            "surface": when(
                albedo_missing, concat_ws(" ", lit("class"), "class")
            ).otherwise("own"),
            **orbit_features,
        }
    )
    train_filter = has_diameter & is_training()
    train_df = bodies_df.filter(train_filter).withColumn(
        "label", F.log(diameter) - F.log("start")
    )
    inference_df = bodies_df.filter(~train_filter)
    if train_df.isEmpty():
        scored_df = inference_df.withColumn("prediction", lit(0.0))
    else:
        stages = [
            FeatureHasher(inputCols=["surface"], outputCol="surfaces", numFeatures=256),
            VectorAssembler(
                inputCols=["surfaces", *orbit_features], outputCol="features"
            ),
            LinearRegression(solver="normal", regParam=1e-4),
        ]
        scored_df = Pipeline(stages=stages).fit(train_df).transform(inference_df)

    predictions_df = scored_df.select(
        "id",
        diameter,
        when(has_diameter, "test").otherwise("unmeasured").alias("role"),
        (col("start") * exp("prediction")).alias("predicted_diameter"),
    )
    relative_error = F.abs(col("predicted_diameter") / diameter - 1)
    median_error = (
        predictions_df.filter(has_diameter)
        .agg(percentile_approx(relative_error, 0.5, 1000))
        .first()[0]
    )
    log.info("Median relative error of the test bodies: %s.", median_error)
    return predictions_df
