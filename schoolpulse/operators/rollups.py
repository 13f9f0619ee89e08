"""Per-school rollups of user accounts, logins and study records.

Records are pre-aggregated to one row per user before the join to users. Each task therefore
shuffles at most one row for a heavily shared account, and distinct user counts become row counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_school_users(users: DataFrame) -> DataFrame:
    """Return the users that belong to a school."""
    return users.filter(F.col("school_id") > 0)


def filter_eligible_users(users: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``user_id``, ``school_id`` and any extra columns for users whose activity counts.

    A school's user is eligible if ``dummy`` is explicitly false, whether active or not.
    """
    real_users = filter_school_users(users).filter(~F.col("dummy"))
    return real_users.select(F.col("id").alias("user_id"), "school_id", *extra_columns)


def user_counts(users: DataFrame) -> DataFrame:
    """Count total, active and dummy accounts per school and user type."""
    return (
        filter_school_users(users)
        .groupBy("school_id", "user_type_id")
        .agg(
            F.count("*").alias("user_count"),
            F.count_if("active").alias("active_count"),
            F.count_if("dummy").alias("dummy_count"),
            F.max("last_active").alias("last_active_max"),
        )
    )


def login_rollup(users: DataFrame, logins: DataFrame) -> DataFrame:
    """Aggregate logins per school: distinct users and the latest and earliest login times."""
    per_user = logins.groupBy("user_id").agg(
        F.max("last_active").alias("latest"), F.min("last_active").alias("earliest")
    )
    return (
        per_user.join(filter_eligible_users(users), "user_id")
        .groupBy("school_id")
        .agg(
            F.count("*").alias("users_tracked"),
            F.max("latest").alias("school_last_active"),
            F.min("earliest").alias("school_first_active"),
        )
    )


def aggregate_study_by_user(users: DataFrame, study_records: DataFrame) -> DataFrame:
    """Compute study seconds, non-null duration count and latest timestamp per eligible user."""
    per_user = study_records.groupBy("user_id").agg(
        F.sum("duration").alias("seconds"),
        F.count("duration").alias("timed_records"),
        F.max("created_at").alias("latest"),
    )
    return per_user.join(filter_eligible_users(users), "user_id")


def study_rollup(users: DataFrame, study_records: DataFrame) -> DataFrame:
    """Aggregate study records per school: distinct users, total and mean duration, latest date."""
    return (
        aggregate_study_by_user(users, study_records)
        .groupBy("school_id")
        .agg(
            F.count("*").alias("users_with_study"),
            F.sum("seconds").alias("total_duration_seconds"),
            F.try_divide(F.sum("seconds"), F.sum("timed_records")).alias(
                "avg_duration_seconds"
            ),
            F.max("latest").alias("last_study_date"),
        )
    )
