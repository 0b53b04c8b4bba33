"""Lightweight Spark ML models trained on arrays of string features."""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.session import run_concurrently
from leadflow.storage import Location

_NUM_FEATURES = 1 << 14
# Each iteration scans the full training set, and held-out accuracy plateaus after this many.
_MAX_ITERATIONS = 20


def hash_features(df: DataFrame) -> DataFrame:
    """Replace the ``features`` string array with a ``vector``. Hashing avoids collecting a vocabulary."""
    hashing_tf = HashingTF(
        inputCol="features", outputCol="vector", numFeatures=_NUM_FEATURES
    )
    return hashing_tf.transform(df).drop("features")


def train_classifier(
    training_df: DataFrame,
    num_classes: int,
    model_dir: Location,
    prior_strength: float = 30.0,
) -> None:
    """Fit and save a logistic regression on :func:`hash_features` output with zero-based ``target`` labels.

    ``prior_strength`` is divided by the row count to get the L2 penalty, so regularization weakens
    as the data grows. One placeholder row without features is added per class so that the fit is
    still defined when a class is missing or the input is empty.
    """
    placeholder_df = training_df.sparkSession.range(0, num_classes, 1, 1)
    placeholder_df = hash_features(
        placeholder_df.selectExpr(
            "CAST(array() AS array<string>) AS features", "id AS target"
        )
    )
    training_df = training_df.select("vector", "target").unionByName(placeholder_df)
    estimator = LogisticRegression(
        featuresCol="vector",
        labelCol="target",
        regParam=prior_strength / training_df.count(),
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    estimator.fit(training_df).write().save(model_dir.path)


def classify(df: DataFrame, model_dir: Location) -> DataFrame:
    """Add per-class ``probabilities`` to :func:`hash_features` output using the classifier in ``model_dir``."""
    scored_df = LogisticRegressionModel.load(model_dir.path).transform(df)
    # Gradients are summed in nondeterministic order, so round off the resulting floating-point noise.
    probabilities = F.transform(
        vector_to_array("probability"), lambda probability: F.round(probability, 6)
    )
    return scored_df.select(*df.columns, probabilities.alias("probabilities"))


def fit_segments(
    df: DataFrame, num_segments: int, num_restarts: int = 3, num_features: int = 1 << 13
) -> PipelineModel:
    """Fit k-means on L2-normalized ``terms`` vectors and return a pipeline that adds a ``segment`` column.

    K-means is sensitive to initialization, so several seeds are tried and the lowest-cost model is kept.
    """
    stages = [
        HashingTF(
            inputCol="terms", outputCol="_counts", numFeatures=num_features, binary=True
        ),
        Normalizer(inputCol="_counts", outputCol="_vector"),
    ]
    vectors_df = PipelineModel(stages).transform(df).select("_vector").persist()
    estimators = [
        KMeans(
            featuresCol="_vector",
            predictionCol="segment",
            k=num_segments,
            seed=seed,
            maxIter=15,
            tol=0.005,
        )
        for seed in range(num_restarts)
    ]
    try:
        models = run_concurrently(
            df.sparkSession,
            *[partial(estimator.fit, vectors_df) for estimator in estimators],
        )
    finally:
        vectors_df.unpersist()
    return PipelineModel(
        [*stages, min(models, key=lambda model: model.summary.trainingCost)]
    )
