"""Predict which recently active users will stop logging in.

There are no explicit dropout labels, so they are derived at historical cutoffs from whether each
user logged in during the following period.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolpulse.functions.arithmetic import floor_div, sum_or_zero
from schoolpulse.functions.timestamps import utc_date
from schoolpulse.models import classifier
from schoolpulse.operators.rollups import filter_eligible_users
from schoolpulse.operators.skew import with_group_aggregates
from schoolpulse.session import materialize, estimate_num_partitions

# Must not exceed 64, because a period's days are stored as a bitmask in a single long.
PERIOD_DAYS = 56
RECENT_DAYS = 21
TRAINING_PERIODS = 2
LONGEST_TENURE_DAYS = 365
# Feature aggregation uses a few hundred bytes of task memory per user.
USERS_PER_TASK = 250_000

_COUNTS = (
    "active_days",
    "recent_days",
    "previous_days",
    "older_days",
    "study_days",
    "idle_days",
    "tenure_days",
    "school_users",
    "school_recent_users",
)
FEATURES = tuple(f"log_{count}" for count in _COUNTS)


def build_user_features(
    users: DataFrame, activity: DataFrame, cutoff: date
) -> DataFrame:
    """Build one feature row per cutoff and eligible user who logged in during the preceding period.

    The cutoffs are the start of the UTC day ``cutoff`` and of the periods before it. ``FEATURES``
    use only earlier days; ``dropped_out`` is true if the period after the cutoff has no login.
    """
    snapshots = [
        _usage_features_at(cutoff, offset) for offset in range(TRAINING_PERIODS + 1)
    ]
    candidates = materialize(
        _aggregate_user_periods(activity, cutoff)
        .repartition(
            estimate_num_partitions(users.sparkSession, users.count(), USERS_PER_TASK),
            "user_id",
        )
        .groupBy("user_id")
        .agg(F.array(*snapshots).alias("habits"))
        .join(filter_eligible_users(users), "user_id")
        .select("user_id", "school_id", F.inline("habits"))
        .filter(F.col("active_days") > 0)
    )
    school_aggs = [
        F.count("*").alias("school_users"),
        F.count_if(F.col("recent_days") > 0).alias("school_recent_users"),
    ]
    features_df = with_group_aggregates(
        candidates, ["school_id", "cutoff"], school_aggs, "user_id"
    )
    return features_df.withColumns(dict(zip(FEATURES, map(F.log1p, _COUNTS))))


def _aggregate_user_periods(activity: DataFrame, cutoff: date) -> DataFrame:
    """Count active days per user and ``period``: 0 ends at ``cutoff``, 1 precedes it, and so on.

    A bitmask with one bit per day counts distinct days without needing a row for each.
    ``newest`` and ``oldest`` are the days from the period's last and first login to ``cutoff``.
    """
    age, is_login = F.col("age"), F.col("is_login")
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(age - 1, F.lit(PERIOD_DAYS))
    )
    login_mask, study_mask = (
        F.bit_or(F.when(cond, day_bit)) for cond in (is_login, ~is_login)
    )
    return (
        activity.withColumn("age", F.datediff(F.lit(cutoff), utc_date("at")))
        .groupBy("user_id", floor_div(age - 1, PERIOD_DAYS).alias("period"))
        .agg(
            F.bit_count(login_mask).alias("login_days"),
            F.bit_count(login_mask.bitwiseAND((1 << RECENT_DAYS) - 1)).alias(
                "recent_days"
            ),
            F.bit_count(study_mask).alias("study_days"),
            F.min(F.when(is_login, age)).alias("newest"),
            F.max(F.when(is_login, age)).alias("oldest"),
        )
    )


def _usage_features_at(cutoff: date, offset: int) -> Column:
    """Aggregate a user's usage features and label as of ``offset`` periods before ``cutoff``."""
    period = F.col("period") - offset
    offset_days = PERIOD_DAYS * offset

    def sum_days(name: str, condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col(name)))

    last_login_age, first_login_age = (
        F.when(period >= 0, F.col(name) - offset_days) for name in ("newest", "oldest")
    )
    return F.struct(
        F.lit(cutoff - timedelta(offset_days)).alias("cutoff"),
        sum_days("login_days", period == 0).cast("int").alias("active_days"),
        sum_days("recent_days", period == 0).alias("recent_days"),
        sum_days("login_days", period == 1).alias("previous_days"),
        sum_days("login_days", period > 1).alias("older_days"),
        sum_days("study_days", period == 0).alias("study_days"),
        F.min(last_login_age).alias("idle_days"),
        F.least(F.max(first_login_age), F.lit(LONGEST_TENURE_DAYS)).alias(
            "tenure_days"
        ),
        (sum_days("login_days", period == -1) == 0).alias("dropped_out"),
    )


def train(features_df: DataFrame, cutoff: date, path: str) -> LogisticRegressionModel:
    """Train on the periods completed by ``cutoff`` and save the model."""
    train_df = features_df.filter(F.col("cutoff") < cutoff)
    return classifier.train(train_df, FEATURES, "dropped_out", path)


def predict(
    model: LogisticRegressionModel, features_df: DataFrame, cutoff: date
) -> DataFrame:
    """Return the user feature rows at ``cutoff`` with their ``dropout_probability``."""
    current_df = features_df.filter(F.col("cutoff") == cutoff)
    return classifier.predict(model, current_df, FEATURES, "dropout_probability")
