"""Binary classifiers, a fallback for insufficient training data, and model persistence."""

import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from orbitsift.session import create_small_df
from orbitsift.sources.folders import Folder


def logistic_regression(max_iter: int = 5) -> LogisticRegression:
    """Create an unregularised logistic regression with an intercept and a 0.5 threshold."""
    return LogisticRegression(family="binomial", maxIter=max_iter)


def naive_bayes() -> NaiveBayes:
    """Create a multinomial naive Bayes with Laplace smoothing. Features must be non-negative."""
    return NaiveBayes(modelType="multinomial", smoothing=1.0)


def linear_svc(max_iter: int = 100) -> LinearSVC:
    """Create an unregularised linear SVM with an intercept."""
    return LinearSVC(maxIter=max_iter)


def decision_tree(max_depth: int = 5, seed: int = 1) -> DecisionTreeClassifier:
    """Create a Gini decision tree that writes each row's leaf index to the ``leaf`` column."""
    return DecisionTreeClassifier(
        impurity="gini", maxDepth=max_depth, seed=seed, leafCol="leaf"
    )


class ConstantClassifier(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Fallback model that predicts one label and emits all other classifiers' output columns."""

    label = Param(
        Params._dummy(), "label", "The label given to every row.", TypeConverters.toInt
    )

    def __init__(self, label: int = 0):
        super().__init__()
        self._set(label=label)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        label = float(self.getOrDefault(self.label))
        return dataset.withColumns(
            {
                "rawPrediction": array_to_vector(lit([1 - 2 * label, 2 * label - 1])),
                "probability": array_to_vector(lit([1 - label, label])),
                "prediction": lit(label),
                "leaf": lit(0.0),
            }
        )


def count_labels(df: DataFrame) -> dict[int, int]:
    """Return the row count for each binary label present."""
    counts = df.agg(*[count_if(col("label") == label) for label in (0, 1)]).first()
    return {label: count for label, count in enumerate(counts) if count}


def fit_classifier(
    estimator: Estimator, train_df: DataFrame, labels: Collection[int] | None = None
) -> Transformer:
    """Fit a binary classifier. Pass the distinct training ``labels`` if they are already known.

    On single-class data, Spark's estimators fail or, for naive Bayes, index the label incorrectly,
    so a ``ConstantClassifier`` for that label is returned instead. On empty data, it predicts 0.
    """
    labels = count_labels(train_df) if labels is None else labels
    return estimator.fit(train_df) if len(labels) == 2 else ConstantClassifier(*labels)


def compute_bayes_parameters(
    train_df: DataFrame, label: str, features: Sequence[str]
) -> DataFrame:
    """Fit naive Bayes and return its log prior and log weight for each label and feature."""
    counts = count_labels(train_df)
    rows = []
    if counts:
        model = naive_bayes().fit(train_df)
        classes = zip(
            counts.items(), model.pi.toArray(), model.theta.toArray(), strict=True
        )
        for (label_value, count), prior, weights in classes:
            rows += [
                (label_value, name, count, prior, w)
                for name, w in zip(features, weights)
            ]
    schema = f"{label} int, feature string, class_rows bigint, log_prior double, log_weight double"
    return create_small_df(train_df.sparkSession, rows, schema)


def load_or_fit_model(
    spark: SparkSession, path: str, fit: Callable[[], Transformer]
) -> Transformer:
    """Load the model under ``path``, fitting and saving it first if none exists.

    Only directories with a ``_SUCCESS`` marker are used, so a partial write is never loaded.
    """
    folder = Folder(spark, path)
    name = next(
        (name for name in folder.last_names() if folder.has(f"{name}/_SUCCESS")), None
    )
    if name is None:
        name = uuid.uuid4().hex
        PipelineModel([fit()]).save(f"{folder.path}/{name}")
        folder.touch(f"{name}/_SUCCESS")
    return PipelineModel.load(f"{folder.path}/{name}")
