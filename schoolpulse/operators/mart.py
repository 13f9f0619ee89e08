"""Build the mart: one wide, cleaned and scored row per school.

Every table is reduced to one row per school before it is joined, so the joins share one
partitioning and have no hot keys. Spark prunes the joins whose columns a query does not use.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse import schemas
from schoolpulse.functions.arithmetic import percent, sum_or_zero
from schoolpulse.functions.timestamps import (
    elapsed_days,
    timestamp_column,
    format_iso_timestamp,
)
from schoolpulse.operators import cleaning, scoring
from schoolpulse.operators.snapshots import Snapshots
from schoolpulse.rules import DEFAULT_RULES, Rules


def summarize_user_counts(
    user_counts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Clean the per-type user counts and compute overall, student and teacher totals per school."""
    user_types_by_role = {"siswa": rules.student_types, "guru": rules.teacher_types}
    role_aggs = [
        sum_or_zero(
            F.when(F.col("user_type_id").isin(*type_ids), F.col(count_column))
        ).alias(f"{prefix}_{role}")
        for role, type_ids in user_types_by_role.items()
        for prefix, count_column in (("real", "real_users"), ("total", "user_count"))
    ]
    total_users = sum_or_zero("user_count")
    total_dummy = sum_or_zero("dummy_count")
    return (
        cleaning.clean_user_counts(user_counts)
        .groupBy("school_id")
        .agg(
            total_users.alias("total_users"),
            sum_or_zero("real_users").alias("total_real_users"),
            total_dummy.alias("total_dummy"),
            percent(total_dummy, total_users).alias("dummy_pct"),
            *role_aggs,
        )
    )


def with_user_summary(
    schools: DataFrame, user_counts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Left join the user count summary. Its columns are null for schools without users."""
    return schools.join(summarize_user_counts(user_counts, rules), "school_id", "left")


def with_activity(
    schools: DataFrame,
    login_rollup: DataFrame,
    study_rollup: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Join the cleaned login and study metrics to cleaned schools and add their recency in days."""
    as_of_ts = timestamp_column(as_of)
    study_metrics = cleaning.clean_study_rollup(study_rollup).drop(
        "avg_duration_seconds"
    )
    return (
        schools.join(
            cleaning.clean_login_rollup(login_rollup, as_of), "school_id", "left"
        )
        .join(study_metrics, "school_id", "left")
        .withColumns(
            {
                "users_ever_login": F.zeroifnull("users_tracked"),
                "study_hours": F.zeroifnull("study_hours"),
                "days_since_last_active": elapsed_days("school_last_active", as_of_ts),
                "days_since_last_study": elapsed_days("last_study_date", as_of_ts),
            }
        )
    )


def mart_rows(
    clean_schools: DataFrame,
    snapshots: Snapshots,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the mart rows for the given cleaned schools, which may be a subset."""
    with_users = with_user_summary(clean_schools, snapshots.user_counts, rules)
    with_usage = with_activity(
        with_users, snapshots.login_rollup, snapshots.study_rollup, as_of
    )
    scored = scoring.score(with_usage, as_of, rules)
    return scored.withColumn(
        "mart_updated_at", F.lit(format_iso_timestamp(as_of))
    ).select(*schemas.MART.names)


def build_mart(
    snapshots: Snapshots, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the full mart as of the given timestamp."""
    schools = cleaning.clean_schools(snapshots.school_master, rules)
    return mart_rows(schools, snapshots, as_of, rules)
