"""Logistic regression training, scoring and evaluation for the renewal and dropout models."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolpulse import schemas
from schoolpulse.session import create_local_df

logger = logging.getLogger(__name__)

METRICS_SCHEMA = schemas.make_schema(
    labelled_rows=schemas.LONG,
    positive_share=schemas.DOUBLE,
    mean_probability=schemas.DOUBLE,
    brier_score=schemas.DOUBLE,
    area_under_roc=schemas.DOUBLE,
)

REGULARISATION = 0.005
# Round off floating-point noise caused by the order in which task gradients are summed.
PROBABILITY_DECIMALS = 6


def _assemble_features(feature_cols: Sequence[str]) -> Column:
    return array_to_vector(F.array(*feature_cols))


def train(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, path: str
) -> LogisticRegressionModel:
    """Fit a model on the boolean ``label_col``, save it to ``path`` and return the reloaded model.

    ``path`` must not exist. ``examples`` is scanned more than once and should be materialized.
    If there are no labelled examples, the model predicts a probability of 0.5.
    """
    train_df = examples.filter(F.isnotnull(label_col)).select(
        _assemble_features(feature_cols).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    if train_df.isEmpty():
        logger.warning("There are no examples of %s to learn from", label_col)
        train_df = examples.sparkSession.range(2).select(
            array_to_vector(F.lit([0.0] * len(feature_cols))).alias("features"),
            F.col("id").cast("double").alias("label"),
        )
    LogisticRegression(regParam=REGULARISATION, family="binomial").fit(train_df).save(
        path
    )
    return LogisticRegressionModel.load(path)


def predict(
    model: LogisticRegressionModel,
    df: DataFrame,
    feature_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Return ``df`` with the positive-class probability in ``output_col``."""
    predictions = model.transform(
        df.withColumn("features", _assemble_features(feature_cols))
    )
    probability = F.round(
        vector_to_array(F.col("probability"))[1], PROBABILITY_DECIMALS
    )
    return predictions.select(*df.columns, probability.alias(output_col))


def evaluate_predictions(
    predictions: DataFrame, probability_col: str, label_col: str
) -> DataFrame:
    """Return a ``METRICS_SCHEMA`` row for holdout data. AUC is null unless both classes occur."""
    labelled = predictions.filter(F.isnotnull(label_col)).select(
        probability_col, F.col(label_col).cast("double")
    )
    error = F.col(probability_col) - F.col(label_col)
    num_rows, positive_share, *calibration_metrics = labelled.agg(
        F.count("*"), F.avg(label_col), F.avg(probability_col), F.avg(error * error)
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=probability_col, labelCol=label_col
    )
    auc = evaluator.evaluate(labelled) if num_rows and 0 < positive_share < 1 else None
    logger.info(
        "Area under the ROC curve of %s on %d held-out rows: %s",
        probability_col,
        num_rows,
        auc,
    )
    return create_local_df(
        predictions.sparkSession,
        [(num_rows, positive_share, *calibration_metrics, auc)],
        METRICS_SCHEMA,
    )
