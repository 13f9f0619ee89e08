"""Row-level rules that derive status, engagement tier and churn risk from contracts and usage."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolpulse.functions.text import first_match, map_labels
from schoolpulse.functions.timestamps import (
    elapsed_days,
    timestamp_column,
    format_month,
    utc_date,
)
from schoolpulse.rules import (
    ACTIVE,
    DEFAULT_RULES,
    DEGREE_LABELS,
    EXPIRED,
    OTHER_DEGREE,
    Rules,
)


def degree() -> Column:
    """Map ``degree_id`` to its education level label."""
    return map_labels(F.col("degree_id"), DEGREE_LABELS, OTHER_DEGREE)


def is_active() -> Column:
    """Return whether a scored school's contract is active."""
    return F.col("contract_status") == ACTIVE


def expires_within(days: int) -> Column:
    """Return whether a scored school's contract is active and expires within ``days`` days."""
    return F.col("days_to_expire").between(0, days)


def has_lapsed() -> Column:
    """Return whether a scored school bought a package and its contract has expired."""
    return ~is_active() & F.col("has_package")


def with_contract_metrics(
    schools: DataFrame, as_of: datetime | Column, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add status, days to expiry, customer age, acquisition cohort, degree label and renewal flag.

    A contract without an end date counts as expired; one that has not started counts as active.
    """
    as_of_ts = timestamp_column(as_of)
    is_unexpired = F.col("expired_date") >= as_of_ts
    start_date = utc_date("active_date")
    return schools.withColumns(
        {
            "contract_status": F.when(is_unexpired, ACTIVE).otherwise(EXPIRED),
            "days_to_expire": elapsed_days(as_of_ts, "expired_date"),
            "customer_age_days": elapsed_days("active_date", as_of_ts),
            "acquisition_year": F.year(start_date),
            "acquisition_month": format_month(start_date),
            "degree": degree(),
        }
    ).withColumn("renewal_risk_flag", is_active() & expires_within(rules.warning_days))


def engagement_tier(
    study_time: Column,
    has_logged_in: Column,
    days_since_login: Column,
    rules: Rules = DEFAULT_RULES,
) -> Column:
    """Return High for any study time, Medium for a recent login, Low for any login, else Ghost."""
    return (
        F.when(study_time > 0, "High")
        .when(has_logged_in & (days_since_login <= rules.recent_login_days), "Medium")
        .when(has_logged_in, "Low")
        .otherwise("Ghost")
    )


def with_engagement(schools: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the engagement tier, size band and ghost school flag (active contract with no usage)."""
    user_count = F.col("users_ever_login")
    tier = engagement_tier(
        F.col("study_hours"), user_count > 0, F.col("days_since_last_active"), rules
    )
    size_band = first_match(
        (user_count >= min_users, label) for min_users, label in rules.size_bands
    )
    is_ghost = is_active() & (F.col("engagement_tier") == "Ghost")
    classified = schools.withColumns(
        {"engagement_tier": tier, "school_size": size_band}
    )
    return classified.withColumn("is_ghost_school", is_ghost)


def with_churn_risk(schools: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the churn risk level, which rises as a contract nears expiry and as usage declines."""
    tier = F.col("engagement_tier")
    risk = (
        F.when(has_lapsed(), "Critical")
        .when(expires_within(rules.urgent_days) & tier.isin("Low", "Ghost"), "High")
        .when(F.col("renewal_risk_flag") | F.col("is_ghost_school"), "Medium")
        .otherwise("Low")
    )
    return schools.withColumn("churn_risk", risk)


def score(
    schools: DataFrame, as_of: datetime | Column, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply all scoring rules. ``schools`` must already include the usage metrics."""
    with_contract = with_contract_metrics(schools, as_of, rules)
    return with_churn_risk(with_engagement(with_contract, rules), rules)
