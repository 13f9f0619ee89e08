"""Standalone reports for each pipeline step from the source tables to scored schools."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from schoolpulse.operators import cleaning, mart, rollups
from schoolpulse.operators.ordering import contract_start_order, with_global_row_number
from schoolpulse.queries.portfolio import DEFAULT_AS_OF, Portfolio, write_and_read_back
from schoolpulse.session import new_scratch_folder


def school_master_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full school master with a global row number ordered by contract start."""
    return with_global_row_number(
        Portfolio(spark, folder)["schools"], contract_start_order("id")
    )


def user_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count total, enabled and dummy accounts per school and user type."""
    return rollups.user_counts(Portfolio(spark, folder)["app_users"])


def login_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the logins of non-dummy users by school."""
    tables = Portfolio(spark, folder)
    return rollups.login_rollup(tables["app_users"], tables["login_records"])


def study_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the study records of non-dummy users by school."""
    tables = Portfolio(spark, folder)
    return rollups.study_rollup(tables["app_users"], tables["study_records"])


def clean_schools(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid customer schools, flagging duplicate national school IDs (NPSN)."""
    return cleaning.clean_schools(Portfolio(spark, folder)["schools"])


def clean_user_counts(
    spark: SparkSession, folder: str, into: str | None = None
) -> DataFrame:
    """Clean the user counts reported by schools.

    The input, dropped, clamped and retained row counts are written to ``into``.
    """
    rosters = Portfolio(spark, folder)["roster_reports"].drop("reported_at")
    write_and_read_back(
        cleaning.build_user_count_report(rosters),
        into or new_scratch_folder(spark, "head-count-report"),
    )
    return cleaning.clean_user_counts(rosters)


def clean_login_rollup(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the login rollup, excluding schools with a login after ``as_of``."""
    return cleaning.clean_login_rollup(login_rollup(spark, folder), as_of)


def clean_study_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Add study hours to the study rollup, dropping schools with a non-positive total duration."""
    return cleaning.clean_study_rollup(study_rollup(spark, folder))


def user_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize users per school: totals, real users, dummy percentage, students and teachers."""
    return mart.summarize_user_counts(user_counts(spark, folder))


def school_activity(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each valid school's login and study metrics, including recency in days."""
    usage = Portfolio(spark, folder, as_of).usage()
    return usage.select(
        "school_id",
        "users_tracked",
        "school_last_active",
        "school_first_active",
        "users_with_study",
        "total_duration_seconds",
        "last_study_date",
        "users_ever_login",
        "study_hours",
        "days_since_last_active",
        "days_since_last_study",
    )


def contract_metrics(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each valid school's contract metrics.

    These cover status, days to expiry, customer age, cohort, education level and renewal risk.
    """
    contracts = Portfolio(spark, folder, as_of).contracts()
    return contracts.select(
        "school_id",
        "contract_status",
        "days_to_expire",
        "customer_age_days",
        "acquisition_year",
        "acquisition_month",
        "degree",
        "renewal_risk_flag",
    )


def engagement_tiers(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each valid school's engagement tier and size, flagging unused active contracts."""
    scored = Portfolio(spark, folder, as_of).scored()
    return scored.select(
        "school_id", "engagement_tier", "is_ghost_school", "school_size"
    )


def churn_risk_levels(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each valid school's churn-risk level and the columns it is derived from."""
    scored = Portfolio(spark, folder, as_of).scored()
    return scored.select(
        "school_id",
        "school_name",
        "has_package",
        "contract_status",
        "days_to_expire",
        "engagement_tier",
        "churn_risk",
    )
