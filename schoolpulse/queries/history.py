"""Historical reports on the school portfolio."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from schoolpulse.operators import history
from schoolpulse.plans.backfill import SnapshotArchive, monthly_as_of_times
from schoolpulse.queries.portfolio import DEFAULT_AS_OF, Portfolio
from schoolpulse.session import new_scratch_folder


def mart_backfill(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, months: int = 12
) -> DataFrame:
    """Backfill monthly engagement and risk snapshots, and read them back from the archive."""
    tables = Portfolio(spark, folder, as_of)
    as_of_times = monthly_as_of_times(as_of, months)
    archive = SnapshotArchive(spark, new_scratch_folder(spark, "backfill"))
    archive.backfill(
        tables.kept_schools(), tables["app_users"], tables.activity(), as_of_times
    )
    return archive.read()


def risk_transitions(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, months: int = 12
) -> DataFrame:
    """Count schools' month-over-month transitions between churn-risk levels."""
    tables = Portfolio(spark, folder, as_of)
    as_of_times = monthly_as_of_times(as_of, months)
    schools = tables.kept_schools()
    users = tables["app_users"]
    snapshots = history.build_historical_snapshots(
        schools, users, tables.activity(), as_of_times
    )
    return history.risk_transitions(snapshots, as_of_times[0])


def renewal_rate_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the renewal rate by engagement tier at the end of the contract term."""
    tables = Portfolio(spark, folder)
    schools = tables.kept_schools()
    users = tables["app_users"]
    activity = tables.all_activity()
    return history.renewal_rate_by_tier(
        schools, users, activity, tables["renewal_outcomes"]
    )


def contract_survival(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate survival curves for private and state schools, right-censoring active contracts."""
    return history.contract_survival(Portfolio(spark, folder).kept_schools(), as_of)
