"""Reports based on machine learning models."""

from datetime import UTC, date, datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolpulse.functions.timestamps import DAY, timestamp_column
from schoolpulse.models import (
    anomalies,
    classifier,
    dropout,
    forecast,
    renewal,
    segments,
)
from schoolpulse.operators.activity import attendance_log
from schoolpulse.operators.ordering import union_by_name
from schoolpulse.queries.portfolio import DEFAULT_AS_OF, Portfolio, write_and_read_back
from schoolpulse.session import materialize, new_scratch_folder

# Default training cutoffs. Later data is held out for model evaluation.
RENEWAL_CUTOFF = datetime(2025, 10, 1, tzinfo=UTC)
DROPOUT_CUTOFF = date(2026, 1, 1)
FORECAST_CUTOFF = date(2026, 1, 26)


def _build_term_features(
    terms: DataFrame, tables: Portfolio, activity: DataFrame
) -> DataFrame:
    schools = tables["schools"]
    users = tables["app_users"]
    return materialize(renewal.build_term_features(terms, schools, users, activity))


def renewal_model(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = RENEWAL_CUTOFF,
    into: str | None = None,
) -> DataFrame:
    """Train a renewal model on terms ending before ``cutoff`` and score the held-out terms.

    The model and its holdout evaluation metrics are written to the new folder ``into``.
    """
    tables = Portfolio(spark, folder)
    into = into or new_scratch_folder(spark, "renewal")
    dated_outcomes = tables["renewal_outcomes"].filter(F.isnotnull("term_end"))
    features = _build_term_features(dated_outcomes, tables, tables.all_activity())
    model = renewal.train(features, cutoff, f"{into}/model")
    predictions = renewal.predict(
        model, features.filter(F.col("term_end") >= timestamp_column(cutoff))
    )
    write_and_read_back(
        classifier.evaluate_predictions(predictions, "renew_probability", "renewed"),
        f"{into}/quality",
    )
    return predictions.select(
        "outcome_id", "school_id", "term_end", "renew_probability"
    )


def _prepare_renewal_scoring(
    tables: Portfolio,
) -> tuple[LogisticRegressionModel, DataFrame]:
    """Return a model trained on all past outcomes, and the features of the schools to score.

    Each valid school's features are computed as if its term ended at the as-of time.
    """
    # Features exclude a term's last day, so add one day to include usage on the as-of date.
    current_terms = tables.kept_schools().select(
        "school_id", timestamp_column(tables.as_of + DAY).alias("term_end")
    )
    features = _build_term_features(
        union_by_name(tables["renewal_outcomes"], current_terms),
        tables,
        tables.activity(),
    )
    model = renewal.train(
        features,
        tables.as_of,
        new_scratch_folder(features.sparkSession, "renewal-model"),
    )
    return model, features.filter(F.isnull("outcome_id"))


def churn_explanations(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the three factors that most reduce each valid school's renewal probability."""
    return renewal.explain(*_prepare_renewal_scoring(Portfolio(spark, folder, as_of)))


def renewal_worklist(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rank contracts that expire soon by expected user loss, to prioritize outreach."""
    tables = Portfolio(spark, folder, as_of)
    predictions = renewal.predict(*_prepare_renewal_scoring(tables))
    users = tables["app_users"]
    logins = tables["login_records"]
    return renewal.build_worklist(predictions, tables.scored(), users, logins, as_of)


def user_dropout_model(
    spark: SparkSession,
    folder: str,
    cutoff: date = DROPOUT_CUTOFF,
    into: str | None = None,
) -> DataFrame:
    """Predict the dropout probability of users active in the eight weeks before ``cutoff``.

    The model and its evaluation metrics for the following eight weeks are written to the new
    folder ``into``.
    """
    tables = Portfolio(spark, folder)
    into = into or new_scratch_folder(spark, "dropout")
    features = materialize(
        dropout.build_user_features(tables["app_users"], tables.all_activity(), cutoff)
    )
    model = dropout.train(features, cutoff, f"{into}/model")
    predictions = dropout.predict(model, features, cutoff)
    write_and_read_back(
        classifier.evaluate_predictions(
            predictions, "dropout_probability", "dropped_out"
        ),
        f"{into}/quality",
    )
    return predictions.select(
        "user_id", "school_id", "active_days", "dropout_probability"
    )


def school_usage_segments(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    into: str | None = None,
) -> DataFrame:
    """Assign each school a usage segment, and write each segment's size and feature means."""
    segmented = segments.assign_usage_segments(Portfolio(spark, folder, as_of).scored())
    write_and_read_back(
        segments.segment_profiles(segmented),
        into or new_scratch_folder(spark, "segments"),
    )
    return segmented


def study_volume_forecast(
    spark: SparkSession, folder: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast study record counts per recently active school for four weeks from ``cutoff``."""
    tables = Portfolio(spark, folder)
    return forecast.forecast_study_volume(
        tables["app_users"], tables["study_records"], cutoff
    )


def _detect_anomalies(tables: Portfolio, activity: DataFrame) -> DataFrame:
    schools = tables.kept_schools()
    holidays = tables.source.read_or_empty("holidays")
    return anomalies.detect_usage_anomalies(
        schools, tables["app_users"], activity, holidays, tables.as_of
    )


def usage_anomaly_alerts(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Detect daily usage drops and spikes per school, given weekly and holiday seasonality."""
    tables = Portfolio(spark, folder, as_of)
    return _detect_anomalies(tables, tables.activity())


def attendance_anomaly_alerts(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Detect days with unusually low or high live-class attendance for each school."""
    tables = Portfolio(spark, folder, as_of)
    return _detect_anomalies(tables, attendance_log(tables["class_attendance"]))
