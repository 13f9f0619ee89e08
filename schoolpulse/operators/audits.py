"""Data quality checks on source tables and audits for false positives in the business rules."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolpulse.functions.arithmetic import sum_or_zero
from schoolpulse.functions.timestamps import elapsed_days, timestamp_column
from schoolpulse.operators import cleaning, rollups, scoring
from schoolpulse.operators.ordering import union_by_name
from schoolpulse.operators.skew import with_group_aggregates
from schoolpulse.rules import DEFAULT_RULES, SCHOOL_TYPES, Rules


def _aggregate_checks(
    table: str, df: DataFrame, total_rows: Column, checks: Mapping[str, Column]
) -> DataFrame:
    """Aggregate the total and failing row counts, then unpivot them to one row per check."""
    counts = df.agg(
        total_rows.alias("total_rows"),
        *(count.alias(name) for name, count in checks.items()),
    )
    return counts.unpivot("total_rows", list(checks), "check_name", "bad_rows").select(
        F.lit(table).alias("table_name"), "check_name", "bad_rows", "total_rows"
    )


def _count_rows_where(condition: Column) -> Column:
    return sum_or_zero(F.when(condition, F.col("rows")))


def _audit_schools(schools: DataFrame) -> DataFrame:
    is_known_type = F.col("school_type").isin(*SCHOOL_TYPES).eqNullSafe(True)
    checks = {
        "null_name": F.count_if(F.isnull("name")),
        "null_date": F.count_if(F.isnull("active_date") | F.isnull("expired_date")),
        "unknown_type": F.count_if(~is_known_type),
    }
    return _aggregate_checks("schools", schools, F.count("*"), checks)


def _audit_users(users: DataFrame, schools: DataFrame) -> DataFrame:
    per_school = users.groupBy("school_id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.isnull("active") | F.isnull("dummy")).alias("null_flag"),
    )
    joined = per_school.join(
        schools.select("id"), F.col("school_id") == F.col("id"), "left"
    )
    has_school = F.zeroifnull("school_id") > 0
    checks = {
        "no_school": _count_rows_where(~has_school),
        "unknown_school": _count_rows_where(has_school & F.isnull("id")),
        "null_flag": sum_or_zero("null_flag"),
    }
    return _aggregate_checks("app_users", joined, sum_or_zero("rows"), checks)


def _audit_records(
    table: str,
    records: DataFrame,
    users: DataFrame,
    failure_conditions: Mapping[str, Column],
) -> DataFrame:
    per_user = (
        records.groupBy(*records.columns)
        .agg(F.count("*").alias("rows"))
        .groupBy("user_id")
        .agg(
            F.sum("rows").alias("user_rows"),
            F.sum(F.col("rows") - 1).alias("repeat"),
            *(
                _count_rows_where(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
        )
        .withColumnRenamed("user_rows", "rows")
    )
    joined = per_user.join(users.select("id"), F.col("user_id") == F.col("id"), "left")
    checks = {
        "unknown_user": _count_rows_where(F.isnull("id")),
        **{name: sum_or_zero(name) for name in (*failure_conditions, "repeat")},
    }
    return _aggregate_checks(table, joined, sum_or_zero("rows"), checks)


def source_quality(
    schools: DataFrame,
    users: DataFrame,
    logins: DataFrame,
    study: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Count rows that the rollups would drop, duplicate or misdate, per source table and check."""

    def timestamp_checks(column: str) -> dict[str, Column]:
        return {
            "null_time": F.isnull(column),
            "future_time": F.col(column) > timestamp_column(as_of),
        }

    study_checks = {
        **timestamp_checks("created_at"),
        "bad_duration": F.zeroifnull("duration") <= 0,
    }
    return union_by_name(
        _audit_schools(schools),
        _audit_users(users, schools),
        _audit_records("login_records", logins, users, timestamp_checks("last_active")),
        _audit_records("study_records", study.drop("synced_at"), users, study_checks),
    )


def false_ghosts(
    schools: DataFrame,
    users: DataFrame,
    logins: DataFrame,
    study_rollup: DataFrame,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find valid schools whose login rollup is dropped by cleaning for a future-dated login.

    Each row has the engagement tier in the mart and the tier if only future logins are excluded.
    """
    as_of_ts = timestamp_column(as_of)
    is_future = (F.col("last_active") > as_of_ts).eqNullSafe(True)
    affected_schools = (
        logins.groupBy("user_id")
        .agg(
            F.count_if(is_future).alias("future"),
            F.bool_or(~is_future).alias("remains"),
            F.max(F.when(~is_future, F.col("last_active"))).alias("last_login"),
        )
        .join(rollups.filter_eligible_users(users), "user_id")
        .groupBy("school_id")
        .agg(
            F.sum("future").alias("future_logins"),
            F.count_if(F.col("future") > 0).alias("future_users"),
            F.count_if("remains").alias("repaired_users"),
            F.max("last_login").alias("last_login"),
        )
        .filter(F.col("future_logins") > 0)
    )

    def compute_tier(has_logins: Column) -> Column:
        idle_days = elapsed_days("last_login", as_of_ts)
        return scoring.engagement_tier(
            F.col("study_hours"), has_logins, idle_days, rules
        )

    return (
        affected_schools.join(schools.select("school_id"), "school_id")
        .join(cleaning.clean_study_rollup(study_rollup), "school_id", "left")
        .select(
            "school_id",
            "future_logins",
            "future_users",
            compute_tier(F.lit(False)).alias("mart_tier"),
            "repaired_users",
            compute_tier(F.col("repaired_users") > 0).alias("repaired_tier"),
        )
    )


def false_churn(schools: DataFrame, as_of: datetime) -> DataFrame:
    """Find valid, lapsed schools that share an NPSN (national school ID) with an active school.

    The likely successor is the active school that expires last. Placeholder NPSNs are excluded.
    """
    schools_with_npsn = scoring.with_contract_metrics(
        schools.filter(F.col("npsn").rlike("[1-9]")), as_of
    )
    is_active = scoring.is_active()
    latest_expiry_first = F.struct(
        (-F.unix_micros("expired_date")).alias("rank"), "school_id"
    )
    with_npsn_stats = with_group_aggregates(
        schools_with_npsn,
        ["npsn"],
        [
            F.count_if(is_active).alias("active_twins"),
            F.min(F.when(is_active, latest_expiry_first)).school_id.alias(
                "successor_id"
            ),
            F.bool_or(scoring.has_lapsed()).alias("any_lapsed"),
        ],
        spread_by="school_id",
        having=F.col("any_lapsed"),
    )
    false_positives = with_npsn_stats.filter(
        scoring.has_lapsed() & (F.col("active_twins") > 0)
    )
    return false_positives.select("school_id", "npsn", "active_twins", "successor_id")


def roster_reconciliation(users: DataFrame, reports: DataFrame) -> DataFrame:
    """Reconcile the latest reported user count with actual accounts, per school and user type."""
    keys = ["school_id", "user_type_id"]
    has_valid_keys = (F.col("school_id") > 0) & F.col("user_type_id").isNotNull()
    # Nulls sort first, so an undated report is treated as the oldest.
    latest_report = F.max(F.struct("reported_at", "report_id", "user_count"))
    reported_counts = (
        reports.filter(has_valid_keys & (F.col("user_count") > 0))
        .groupBy(*keys)
        .agg(
            latest_report.report_id.alias("report_id"),
            latest_report.user_count.alias("reported_users"),
        )
    )
    actual_counts = rollups.user_counts(users.filter(has_valid_keys))
    reported = F.col("reported_users")
    actual = F.zeroifnull("user_count")
    status = (
        F.when(reported.isNull(), "unreported")
        .when(reported > actual, "over")
        .when(reported < actual, "under")
        .otherwise("match")
    )
    return reported_counts.join(actual_counts, keys, "full").select(
        *keys,
        "report_id",
        reported,
        actual.alias("actual_users"),
        status.alias("verdict"),
    )
