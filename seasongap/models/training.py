"""Shared model utilities: the holdout split, logistic regression and evaluation metrics."""

import logging
from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasongap.folders import new_scratch_path
from seasongap.sources.store import publish

log = logging.getLogger(__name__)


def is_held_out(id_col: str, one_in: int = 5) -> Column:
    """Flag holdout rows by id, so the split is stable across runs as the tables grow."""
    return F.col(id_col) % one_in == 0


def fit_probability_column(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column
) -> Column:
    """Fit a logistic regression and return it as an expression over the feature columns.

    Falls back to the smoothed positive rate unless the training data contains both classes.
    """
    labelled = train_df.select(*feature_cols, label.cast("double").alias("label"))
    total, positives = labelled.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(labelled)
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(vectors)
    terms = (
        float(weight) * F.col(name)
        for weight, name in zip(model.coefficients, feature_cols)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def publish_with_metrics(
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    model_name: str,
    output_dir: str | None,
) -> DataFrame:
    """Publish the predictions and one row of holdout metrics; return the published predictions."""
    model_dir = f"{output_dir or new_scratch_path(predictions.sparkSession, 'models')}/{model_name}"
    published = publish(predictions, f"{model_dir}/predictions")
    metrics = publish(evaluate(published.filter("is_holdout")), f"{model_dir}/quality")
    log.info("%s on held-out rows: %s", model_name, metrics.first().asDict())
    return published
