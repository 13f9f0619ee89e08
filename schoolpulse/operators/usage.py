"""Usage metrics: active users, retention, activation funnel, sessions and out-of-contract usage.

``schools`` holds the schools retained by ``cleaning`` and ``activity`` is an ``activity_log``.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse.functions.arithmetic import sum_or_zero
from schoolpulse.functions.timestamps import (
    elapsed_days,
    elapsed_micros,
    timestamp_column,
    to_micros,
    format_month,
    time_bucket,
    utc_month,
)
from schoolpulse.operators.activity import user_days
from schoolpulse.operators.ordering import union_by_name
from schoolpulse.operators.rollups import filter_eligible_users, aggregate_study_by_user
from schoolpulse.operators.skew import fetch_records, lookup_join
from schoolpulse.rules import DEFAULT_RULES, Rules
from schoolpulse.session import materialize


def rolling_active_users(
    users: DataFrame, activity: DataFrame, windows: Sequence[int] = (7, 30)
) -> DataFrame:
    """Count exact distinct users per school for each active day and its trailing windows.

    A user emits +1 on their first day or after a gap at least as long as the window, and -1 when
    their last active day leaves the window. Running sums of these deltas give the counts without
    replicating each day into every window that contains it.
    """
    day = F.col("day")
    user_window = Window.partitionBy("user_id").orderBy("day")
    active_days = (
        user_days(activity)
        .withColumns(
            {
                "since_last": F.datediff(day, F.lag(day).over(user_window)),
                "until_next": F.datediff(F.lead(day).over(user_window), day),
            }
        )
        .join(filter_eligible_users(users), "user_id")
    )

    def make_delta(date: Column, window: int, delta: int) -> Column:
        return F.struct(
            date.alias("on"), F.lit(window).alias("window"), F.lit(delta).alias("by")
        )

    def has_gap(gap_column: str, window: int) -> Column:
        return F.col(gap_column).isNull() | (F.col(gap_column) >= window)

    sizes = sorted({1, *windows})
    deltas = [make_delta(day, 1, 1)]
    for size in sizes[1:]:
        deltas.append(F.when(has_gap("since_last", size), make_delta(day, size, 1)))
        deltas.append(
            F.when(has_gap("until_next", size), make_delta(day + size, size, -1))
        )

    names = {size: f"users_{size}d" for size in sizes}
    delta_sums = (
        sum_or_zero(F.when(F.col("window") == size, F.col("by"))).alias(name)
        for size, name in names.items()
    )
    running_window = Window.partitionBy("school_id").orderBy("activity_date")
    return (
        active_days.select("school_id", F.inline(F.array(*deltas)))
        .filter(F.col("on").isNotNull())
        .groupBy("school_id", F.col("on").alias("activity_date"))
        .agg(*delta_sums)
        .withColumns(
            {names[size]: F.sum(names[size]).over(running_window) for size in sizes[1:]}
        )
        .filter(F.col(names[1]) > 0)
    )


def cohort_retention(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by each user's first active month."""
    user_months = activity.select("user_id", utc_month("at").alias("month")).distinct()
    active_counts = (
        user_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("user_id"))
        )
        .join(filter_eligible_users(users), "user_id")
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_users"))
    )
    cohort_users = F.first("active_users").over(
        Window.partitionBy("cohort").orderBy("month")
    )
    return active_counts.select(
        format_month("cohort").alias("cohort_month"),
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        cohort_users.alias("cohort_users"),
        "active_users",
    ).withColumn("retention", F.col("active_users") / F.col("cohort_users"))


def activation_funnel(
    schools: DataFrame,
    users: DataFrame,
    activity: DataFrame,
    return_after: timedelta = timedelta(days=7),
) -> DataFrame:
    """Count users per school who registered, logged in, then studied, and later studied again."""
    accounts = filter_eligible_users(users)
    progress = _compute_funnel_progress(activity, return_after).join(
        accounts, "user_id"
    )
    stages = {
        "registered": F.count("user_id"),
        "logged_in": F.count("first_login"),
        "studied": F.count_if("has_studied"),
        "returned": F.count_if("came_back"),
    }
    funnel = (
        union_by_name(accounts, progress.drop("user_id"))
        .groupBy("school_id")
        .agg(
            *(count.alias(stage) for stage, count in stages.items()),
            F.min("first_login").alias("first_login"),
        )
    )
    return schools.join(funnel, "school_id", "left").select(
        "school_id",
        *(F.zeroifnull(stage).alias(stage) for stage in stages),
        elapsed_days("active_date", "first_login").alias("days_to_first_login"),
    )


def _compute_funnel_progress(activity: DataFrame, return_after: timedelta) -> DataFrame:
    """Compute each active user's ``first_login``, whether they studied since, and ``came_back``.

    A user has returned if a lesson falls between their first login and ``return_after`` before
    their last lesson. Checking the first lesson is enough unless it precedes the login, so
    individual records are fetched only in that case.
    """
    event_time = F.col("at")
    first_login = F.col("first_login")
    deadline = F.col("deadline")
    lesson_time = F.when(~F.col("is_login"), event_time)
    first_lesson = F.col("first_lesson")
    deadline_expr = F.timestamp_micros(
        F.unix_micros(F.max(lesson_time)) - to_micros(return_after)
    )
    summaries = materialize(
        activity.groupBy("user_id").agg(
            F.min(F.when(F.col("is_login"), event_time)).alias("first_login"),
            F.min(lesson_time).alias("first_lesson"),
            F.max(lesson_time).alias("last_lesson"),
            deadline_expr.alias("deadline"),
            F.count(lesson_time).alias("count"),
        )
    )
    lessons = activity.filter(~F.col("is_login")).select("user_id", event_time)
    unresolved_users = summaries.filter(
        (first_lesson < first_login) & (first_login <= deadline)
    )
    records = fetch_records(lessons, unresolved_users, ["user_id"])
    returned = (
        records.filter(event_time.between(first_login, deadline))
        .select("user_id")
        .distinct()
    )
    progress = summaries.select(
        "user_id",
        first_login,
        (F.col("last_lesson") >= first_login).alias("has_studied"),
        first_lesson.between(first_login, deadline).alias("came_back"),
    )
    return union_by_name(progress, returned.withColumn("came_back", F.lit(True)))


def sessionize_study_records(
    users: DataFrame, study: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each eligible user's distinct study records, splitting at gaps over ``max_gap``.

    Records in the same ``max_gap`` time bucket always share a session, so they are pre-aggregated.
    Each user's window partition is then bounded by the time range rather than the record count.
    """
    buckets = (
        study.select("user_id", "created_at", "duration")
        .dropna(subset=["user_id", "created_at"])
        .distinct()
        .groupBy("user_id", time_bucket("created_at", max_gap))
        .agg(
            F.min("created_at").alias("first"),
            F.max("created_at").alias("last"),
            F.count("*").alias("records"),
            F.sum(F.greatest("duration", F.lit(0))).alias("seconds"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("first")
    is_new_session = elapsed_micros(
        F.lag("last").over(user_window), "first"
    ) > to_micros(max_gap)
    return (
        buckets.withColumn("opens", is_new_session)
        .withColumn("session", F.count_if("opens").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("records").alias("records"),
            F.sum("seconds").alias("study_seconds"),
        )
        .join(filter_eligible_users(users), "user_id")
        .select(
            "user_id",
            "school_id",
            "session_start",
            "session_end",
            "records",
            "study_seconds",
        )
    )


def engagement_decline(
    schools: DataFrame,
    users: DataFrame,
    activity: DataFrame,
    as_of: datetime,
    period: timedelta = timedelta(days=30),
    remaining_share: float = 0.5,
) -> DataFrame:
    """Find paying schools with at most ``remaining_share`` of the prior period's active users."""
    event_time = F.col("at")
    as_of_ts = timestamp_column(as_of)
    is_recent = event_time > timestamp_column(as_of - period)
    counts = (
        activity.filter(
            (event_time > timestamp_column(as_of - 2 * period))
            & (event_time <= as_of_ts)
        )
        .groupBy("user_id")
        .agg(
            F.bool_or(~is_recent).alias("earlier"), F.bool_or(is_recent).alias("recent")
        )
        .join(filter_eligible_users(users), "user_id")
        .groupBy("school_id")
        .agg(
            *(F.count_if(name).alias(f"{name}_users") for name in ("earlier", "recent"))
        )
    )
    earlier_users = F.col("earlier_users")
    recent_users = F.col("recent_users")
    return (
        counts.filter(
            (earlier_users > 0) & (recent_users <= earlier_users * remaining_share)
        )
        .join(schools.filter(F.col("expired_date") >= as_of_ts), "school_id")
        .select(
            "school_id",
            earlier_users,
            recent_users,
            (1 - recent_users / earlier_users).alias("drop_share"),
            elapsed_days(as_of_ts, "expired_date").alias("days_to_expire"),
        )
    )


def top_students(
    users: DataFrame, study: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each school's top students by study time, with their share of its student total.

    Spark also applies the rank filter within each task before the shuffle, so a large school
    shuffles only a few candidates per task for ranking.
    """
    students = users.filter(F.col("user_type_id").isin(*rules.student_types))
    user_totals = aggregate_study_by_user(students, study).filter(F.col("seconds") > 0)
    rank_window = Window.partitionBy("school_id").orderBy(F.desc("seconds"), "user_id")
    school_totals = user_totals.groupBy("school_id").agg(
        F.sum("seconds").alias("school_seconds")
    )
    return (
        user_totals.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= rules.leaderboard_size)
        .join(school_totals, "school_id")
        .select(
            "school_id",
            "position",
            "user_id",
            F.col("seconds").alias("total_seconds"),
            (F.col("seconds") / F.col("school_seconds")).alias("school_share"),
        )
    )


def usage_outside_contract(
    schools: DataFrame, users: DataFrame, activity: DataFrame
) -> DataFrame:
    """Aggregate each school's activity ``before`` its contract began and ``after`` it ended.

    Records are aggregated per user before the join to contracts. Individual records are fetched
    only for users whose activity spans a contract's start or end.
    """
    contracts = schools.select("school_id", "active_date", "expired_date")
    accounts = lookup_join(filter_eligible_users(users), contracts, ["school_id"])
    records = activity.select("user_id", "at", "is_login")
    aggregates = [
        F.count("*").alias("count"),
        F.count_if("is_login").alias("logins"),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
    ]

    def phase(column: str) -> Column:
        before = F.col(column) < F.col("active_date")
        after = F.col(column) > F.col("expired_date")
        return F.when(before, "before").when(after, "after").alias("phase")

    spans = materialize(
        records.groupBy("user_id")
        .agg(*aggregates)
        .join(accounts, "user_id")
        .filter(F.coalesce(phase("first_at"), phase("last_at")).isNotNull())
    )
    same_phase = phase("first_at").eqNullSafe(phase("last_at"))
    split_spans = (
        fetch_records(records, spans.filter(~same_phase), ["user_id"])
        .groupBy("school_id", "user_id", phase("at"))
        .agg(*aggregates)
        .filter(F.isnotnull("phase"))
    )
    return (
        union_by_name(
            spans.filter(same_phase).withColumn("phase", phase("first_at")), split_spans
        )
        .groupBy("school_id", "phase")
        .agg(
            F.sum("logins").alias("logins"),
            F.sum(F.col("count") - F.col("logins")).alias("study_count"),
            F.count_distinct("user_id").alias("users"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )
