"""Combine logins and study records into a timestamped activity log and aggregate it by day.

The aggregates have at most one row per user or school per calendar day, regardless of record
volume, so joins and windows over them have no hot keys.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse.functions.timestamps import timestamp_column, utc_date
from schoolpulse.operators.ordering import union_by_name
from schoolpulse.operators.rollups import filter_eligible_users


def activity_log(
    logins: DataFrame, study: DataFrame, until: datetime | None = None
) -> DataFrame:
    """Return ``user_id, at, is_login, duration`` for records timestamped at or before ``until``."""
    records = union_by_name(
        logins.select(
            "user_id", F.col("last_active").alias("at"), F.lit(True).alias("is_login")
        ),
        study.select(
            "user_id",
            F.col("created_at").alias("at"),
            F.lit(False).alias("is_login"),
            "duration",
        ),
    )
    event_time = F.col("at")
    return records.filter(
        event_time.isNotNull()
        if until is None
        else event_time <= timestamp_column(until)
    )


def attendance_log(attendance: DataFrame) -> DataFrame:
    """Convert timestamped live-class attendance to an activity log, treating each row as a login."""
    events = attendance.select("user_id", F.col("joined_at").alias("at"))
    return events.filter(F.isnotnull("at")).withColumn("is_login", F.lit(True))


def user_days(activity: DataFrame) -> DataFrame:
    """Count ``logins`` and ``lessons`` (study records) per user and UTC ``day``."""
    return activity.groupBy("user_id", utc_date("at").alias("day")).agg(
        F.count_if("is_login").alias("logins"),
        F.count_if(~F.col("is_login")).alias("lessons"),
    )


def school_days(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Count eligible ``active_users`` and their logins and lessons per school and UTC ``day``."""
    return (
        user_days(activity)
        .join(filter_eligible_users(users), "user_id")
        .groupBy("school_id", "day")
        .agg(
            F.count("*").alias("active_users"),
            F.sum("logins").alias("logins"),
            F.sum("lessons").alias("lessons"),
        )
    )


def with_prior_totals(
    events: DataFrame,
    cutoffs: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """For each cutoff row, aggregate events with matching keys and a strictly earlier ``time_col``.

    ``aggregations`` maps event columns to aggregate functions. Cutoffs and events are unioned into
    one timeline to avoid the fan-out of a range join. Null keys form their own window partition.
    """
    timeline = union_by_name(
        cutoffs.withColumn("_is_event", F.lit(False)),
        events.select(*keys, time_col, *aggregations, F.lit(True).alias("_is_event")),
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(time_col, "_is_event")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: agg_fn(name).over(window) for name, agg_fn in aggregations.items()
    }
    return (
        timeline.withColumns(running_totals)
        .filter(~F.col("_is_event"))
        .drop("_is_event")
    )
