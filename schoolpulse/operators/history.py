"""Portfolio history: point-in-time snapshots, risk transitions, renewal rates and survival curves.

``schools`` is the set of schools retained by ``cleaning`` and ``activity`` is an ``activity_log``.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse import schemas
from schoolpulse.functions.arithmetic import seconds_to_hours
from schoolpulse.functions.text import first_match
from schoolpulse.functions.timestamps import (
    elapsed_days,
    timestamp_column,
    format_month,
    utc_date,
)
from schoolpulse.operators import scoring
from schoolpulse.operators.activity import with_prior_totals
from schoolpulse.operators.rollups import filter_eligible_users
from schoolpulse.operators.skew import lookup_join
from schoolpulse.rules import DEFAULT_RULES, SCHOOL_TYPES, Rules
from schoolpulse.session import materialize

HISTORICAL_SNAPSHOTS_SCHEMA = schemas.make_schema(
    as_of=schemas.TIMESTAMP,
    school_id=schemas.LONG,
    users_ever_login=schemas.LONG,
    study_hours=schemas.DOUBLE,
    contract_status=schemas.STRING,
    engagement_tier=schemas.STRING,
    churn_risk=schemas.STRING,
)


def build_historical_snapshots(
    schools: DataFrame,
    users: DataFrame,
    activity: DataFrame,
    snapshot_times: Iterable[datetime],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each school's point-in-time usage, tier and risk at each snapshot time.

    Schools are excluded from snapshots that precede their contract start. Activity is scanned
    once regardless of the number of snapshots: each record is assigned to the earliest snapshot
    that includes it, and running totals carry it forward.
    """
    cutoffs = [
        timestamp_column(snapshot_time) for snapshot_time in sorted(set(snapshot_times))
    ]
    event_time, as_of = F.col("at"), F.col("as_of")
    first_snapshot = first_match((event_time <= cutoff, cutoff) for cutoff in cutoffs)
    login_snapshot = F.when(F.col("last_login").isNotNull(), as_of)
    increments = (
        activity.filter(event_time <= cutoffs[-1])
        .groupBy("user_id", first_snapshot.alias("as_of"))
        .agg(
            F.max(F.when(F.col("is_login"), event_time)).alias("last_login"),
            F.sum("duration").alias("seconds"),
        )
        .withColumn(
            "is_new", as_of == F.min(login_snapshot).over(Window.partitionBy("user_id"))
        )
        .join(filter_eligible_users(users), "user_id")
        .groupBy("school_id", "as_of")
        .agg(
            F.count_if("is_new").alias("new_users"),
            F.max("last_login").alias("last_login"),
            F.sum("seconds").alias("seconds"),
        )
    )
    running_window = Window.partitionBy("school_id").orderBy("as_of")
    usage = (
        schools.withColumn("as_of", F.explode(F.array(*cutoffs)))
        .join(increments, ["school_id", "as_of"], "left")
        .withColumns(
            {
                "users_ever_login": F.zeroifnull(
                    F.sum("new_users").over(running_window)
                ),
                "study_hours": seconds_to_hours(
                    F.greatest(F.sum("seconds").over(running_window), F.lit(0))
                ),
                "days_since_last_active": elapsed_days(
                    F.max("last_login").over(running_window), as_of
                ),
            }
        )
        .filter(F.col("active_date").isNull() | (F.col("active_date") <= as_of))
    )
    return scoring.score(usage, as_of, rules).select(*HISTORICAL_SNAPSHOTS_SCHEMA.names)


def risk_transitions(snapshots: DataFrame, first_snapshot_time: datetime) -> DataFrame:
    """Count schools per risk level transition between consecutive snapshots.

    ``from_risk`` is ``New`` in a school's first snapshot. ``share`` is the fraction of all schools
    with the same ``from_risk`` in that snapshot.
    """
    previous_risk = F.lag("churn_risk", 1, "New").over(
        Window.partitionBy("school_id").orderBy("as_of")
    )
    from_risk_total = F.sum("n").over(Window.partitionBy("as_of", "from_risk"))
    return (
        snapshots.withColumn("from_risk", previous_risk)
        .filter(F.col("as_of") > timestamp_column(first_snapshot_time))
        .groupBy("as_of", "from_risk", F.col("churn_risk").alias("to_risk"))
        .agg(F.count("*").alias("n"))
        .withColumn("share", F.col("n") / from_risk_total)
    )


def renewal_rate_by_tier(
    schools: DataFrame,
    users: DataFrame,
    activity: DataFrame,
    outcomes: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute monthly renewal rates by engagement tier as of the end of each contract term."""
    terms = (
        outcomes.dropna(subset=["school_id", "term_end", "renewed"])
        .groupBy(
            "school_id",
            utc_date("term_end").alias("day"),
            F.col("term_end").alias("at"),
        )
        .agg(F.count("*").alias("terms"), F.count_if("renewed").alias("renewals"))
    )
    return (
        _with_tier_before(terms, schools, users, activity, rules)
        .groupBy(format_month("day").alias("term_month"), "engagement_tier")
        .agg(F.sum("terms").alias("terms"), F.sum("renewals").alias("renewals"))
        .withColumn("renewal_rate", F.col("renewals") / F.col("terms"))
    )


def _with_tier_before(
    cutoffs: DataFrame,
    schools: DataFrame,
    users: DataFrame,
    activity: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Add the engagement tier just before each cutoff (``school_id, day, at``) of a cleaned school.

    Usage before a cutoff is the total of all prior days plus the earlier events on the same day.
    Individual events are fetched only for days on which they can change the tier, and are only
    sorted within a single school and day.
    """
    user_day_keys = ["user_id", "day"]
    school_day_keys = ["school_id", "day"]
    agg_funcs = {"duration": F.sum, "login": F.max}
    usage_aggs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    daily_aggs = [
        *usage_aggs,
        F.sum("negative").alias("negative"),
        F.count("*").alias("count"),
    ]

    events = activity.withColumns(
        {"day": utc_date("at"), "login": F.when(F.col("is_login"), F.col("at"))}
    ).drop("is_login")
    user_daily = materialize(
        events.withColumn("negative", F.least("duration", F.lit(0)))
        .groupBy(*user_day_keys)
        .agg(*daily_aggs)
        .join(filter_eligible_users(users), "user_id")
    )
    school_daily = materialize(user_daily.groupBy(*school_day_keys).agg(*daily_aggs))
    cutoff_days = (
        cutoffs.select(*school_day_keys)
        .distinct()
        .join(schools.select("school_id"), "school_id")
    )
    prior_totals = materialize(
        with_prior_totals(
            school_daily, cutoff_days, ["school_id"], "day", agg_funcs
        ).select(
            *school_day_keys,
            F.zeroifnull("duration").alias("earlier_duration"),
            F.col("login").alias("earlier_login"),
        )
    )

    # A school stays High all day if its prior total is still positive after adding all of that
    # day's negative durations.
    stays_high = F.col("earlier_duration") + F.col("negative") > 0
    candidate_days = prior_totals.join(school_daily, school_day_keys).filter(
        ~stays_high
    )
    candidate_user_days = lookup_join(
        user_daily.select("user_id", *school_day_keys),
        candidate_days,
        school_day_keys,
        "left_semi",
        key_counts=school_daily,
    )
    candidate_events = lookup_join(
        events, candidate_user_days, user_day_keys, key_counts=user_daily
    )
    intraday_usage = candidate_events.groupBy(*school_day_keys, "at").agg(*usage_aggs)
    usage = with_prior_totals(
        intraday_usage, cutoffs, school_day_keys, "at", agg_funcs
    ).join(prior_totals, school_day_keys)

    study_seconds = F.zeroifnull("duration") + F.col("earlier_duration")
    last_login = F.coalesce("login", "earlier_login")
    tier = scoring.engagement_tier(
        study_seconds, last_login.isNotNull(), elapsed_days(last_login, "at"), rules
    )
    return usage.select(*cutoffs.columns, tier.alias("engagement_tier"))


def contract_survival(schools: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of customer tenure per business type.

    Active contracts are right-censored: they are at risk up to their current tenure and never
    count as ended.
    """
    as_of_ts = timestamp_column(as_of)
    expiry = F.col("expired_date")
    observed = schools.filter(
        F.col("school_type").isin(*SCHOOL_TYPES)
        & (F.col("active_date") <= as_of_ts)
        & expiry.isNotNull()
    )
    tenure = elapsed_days("active_date", F.least(expiry, as_of_ts)).alias("tenure_days")
    type_window = Window.partitionBy("school_type")
    conditional_survival = 1 - F.col("ended") / F.col("at_risk")
    return (
        observed.groupBy("school_type", tenure)
        .agg(
            F.count("*").alias("schools"), F.count_if(expiry < as_of_ts).alias("ended")
        )
        .withColumn(
            "at_risk", F.sum("schools").over(type_window.orderBy(F.desc("tenure_days")))
        )
        .filter(F.col("ended") > 0)
        .select("school_type", "tenure_days", "at_risk", "ended")
        .withColumn(
            "survival",
            F.product(conditional_survival).over(type_window.orderBy("tenure_days")),
        )
    )
