"""User activity and engagement reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from schoolpulse.operators import peers, sketches, study_time, usage
from schoolpulse.queries.portfolio import DEFAULT_AS_OF, Portfolio, write_and_read_back
from schoolpulse.session import new_scratch_folder


def rolling_active_users(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count daily, weekly and monthly active users per school."""
    tables = Portfolio(spark, folder, as_of)
    return usage.rolling_active_users(tables["app_users"], tables.activity())


def user_cohort_retention(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the retention rate of each monthly user cohort in subsequent months."""
    tables = Portfolio(spark, folder, as_of)
    return usage.cohort_retention(tables["app_users"], tables.activity())


def activation_funnel(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count each school's users by funnel stage: registered, logged in, studied, returned."""
    tables = Portfolio(spark, folder, as_of)
    return usage.activation_funnel(
        tables.kept_schools(), tables["app_users"], tables.activity()
    )


def study_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Group each user's study records into sessions."""
    tables = Portfolio(spark, folder)
    return usage.sessionize_study_records(tables["app_users"], tables["study_records"])


def net_study_time(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute net study time and peak concurrent users per school.

    Net study time excludes invalid durations, duplicate records and overlaps.
    """
    tables = Portfolio(spark, folder, as_of)
    schools = tables.kept_schools()
    users = tables["app_users"]
    return study_time.net_study_time(schools, users, tables["study_records"], as_of)


def engagement_decline(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find paying schools whose active user count fell by at least half month over month."""
    tables = Portfolio(spark, folder, as_of)
    schools = tables.kept_schools()
    users = tables["app_users"]
    return usage.engagement_decline(schools, users, tables.activity(), as_of)


def top_students_per_school(spark: SparkSession, folder: str) -> DataFrame:
    """Return each school's top students, ranked by total study time."""
    tables = Portfolio(spark, folder)
    return usage.top_students(tables["app_users"], tables["study_records"])


def usage_outside_contract(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize usage before a contract starts (revenue leakage) or after it ends (sales lead)."""
    tables = Portfolio(spark, folder, as_of)
    schools = tables.kept_schools()
    users = tables["app_users"]
    return usage.usage_outside_contract(schools, users, tables.activity())


def peer_benchmark(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Benchmark each school's study hours against schools of the same education level and size."""
    return peers.peer_benchmark(Portfolio(spark, folder, as_of).scored())


def approx_active_users(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    into: str | None = None,
) -> DataFrame:
    """Write active user sketches by month and education level, then estimate totals from them."""
    tables = Portfolio(spark, folder, as_of)
    schools = tables.kept_schools()
    users = tables["app_users"]
    monthly_sketches = sketches.build_active_user_sketches(
        schools, users, tables.activity()
    )
    into = into or new_scratch_folder(spark, "user-sketches")
    return sketches.estimate_active_users(write_and_read_back(monthly_sketches, into))


def approx_duration_quantiles(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate study duration quantiles by month and education level, as outliers skew the mean."""
    tables = Portfolio(spark, folder, as_of)
    schools = tables.kept_schools()
    users = tables["app_users"]
    return sketches.estimate_duration_quantiles(
        schools, users, tables["study_records"], as_of
    )


def approx_heavy_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find shared or scripted accounts with a disproportionate share of all study records."""
    tables = Portfolio(spark, folder)
    return sketches.find_heavy_hitters(tables["app_users"], tables["study_records"])
