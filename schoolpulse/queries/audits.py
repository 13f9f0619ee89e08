"""Reports on data quality and likely duplicate schools."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from schoolpulse import schemas
from schoolpulse.operators import audits, cleaning, duplicates, rollups
from schoolpulse.queries.portfolio import DEFAULT_AS_OF, Portfolio
from schoolpulse.sources.files import FileSource


def source_quality_audit(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Validate the four sources against their schemas and count invalid rows."""
    read_table = FileSource(spark, folder).open()
    return audits.source_quality(*map(read_table, schemas.EXTRACTED_SOURCES), as_of)


def dropped_schools(spark: SparkSession, folder: str) -> DataFrame:
    """Return schools dropped by cleaning with reasons, flagging substring-only keyword matches."""
    return cleaning.get_dropped_schools(Portfolio(spark, folder)["schools"])


def false_ghost_audit(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find schools whose login history is invalidated by a future-dated login.

    Includes the engagement tier each school would have without its future-dated logins.
    """
    portfolio = Portfolio(spark, folder, as_of)
    users = portfolio["app_users"]
    study = rollups.study_rollup(users, portfolio["study_records"])
    return audits.false_ghosts(
        portfolio.kept_schools(), users, portfolio["login_records"], study, as_of
    )


def false_churn_audit(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find schools at critical churn risk that likely renewed under a new record.

    Records are matched on the national school ID (NPSN).
    """
    return audits.false_churn(Portfolio(spark, folder).kept_schools(), as_of)


def roster_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each school's reported user counts with its actual account counts."""
    portfolio = Portfolio(spark, folder)
    return audits.roster_reconciliation(
        portfolio["app_users"], portfolio["roster_reports"]
    )


def linked_school_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of schools linked by a shared NPSN, email or phone number."""
    return duplicates.find_linked_groups(Portfolio(spark, folder).kept_schools())


def similar_school_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate schools by fuzzy name matching."""
    return duplicates.find_similar_names(Portfolio(spark, folder).kept_schools())
