"""Forecast each school's weekly study record count.

A school's level is an exponentially weighted average of its recent weeks, adjusted for holidays
using portfolio-wide seasonal factors. Study activity is bursty, so a typical week is below the
mean and a constant offset is subtracted. The decay factor and offset are chosen by grid search to
minimize absolute error on the most recent observed weeks. The forecast therefore represents a
school's typical week, and summing it across schools underestimates the portfolio total.

Weeks are indexed relative to the cutoff, so week -1 is the last observed week.
"""

from collections.abc import Mapping
from datetime import UTC, date, datetime, time, timedelta
from itertools import product
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolpulse.functions.arithmetic import floor_div, sum_or_zero
from schoolpulse.functions.timestamps import elapsed_micros, timestamp_column, to_micros
from schoolpulse.operators.rollups import filter_eligible_users
from schoolpulse.session import materialize

Seasonality = Mapping[int, float]

WEEK = timedelta(weeks=1)
HISTORY_WEEKS = 12
YEAR_WEEKS = 52
SURROUNDING_WEEKS = 4
# Additive smoothing for weekly user counts and their median, to dampen dips in small samples.
SEASON_PRIOR_USERS = 25

DISCOUNTS = (0.6, 0.7, 0.8, 0.9, 1.0)
DEDUCTIONS = (0.0, 0.5, 1.0, 2.0, 3.0)


def forecast_study_volume(
    users: DataFrame, study: DataFrame, cutoff: date, horizon: int = 4
) -> DataFrame:
    """Forecast ``horizon`` weeks from the UTC day ``cutoff`` for recently active schools."""
    weekly_usage = materialize(_aggregate_school_weeks(users, study, cutoff))
    seasonality = estimate_weekly_seasonality(
        dict(weekly_usage.groupBy("week").sum("users").collect()), horizon
    )
    school_history = (
        weekly_usage.filter(F.col("week") >= -HISTORY_WEEKS - horizon)
        .groupBy("school_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", "records"))).alias(
                "history"
            )
        )
    )
    decay, offset = _tune_hyperparameters(school_history, seasonality, horizon)

    weeks_ahead = F.col("ahead")
    level = F.col("level")
    seasonal_factor = F.lit([seasonality[week] for week in range(horizon)])[weeks_ahead]
    return (
        school_history.withColumn("level", _deseasonalized_level(0, decay, seasonality))
        .filter(level > 0)
        .withColumn("ahead", F.explode(F.lit(list(range(horizon)))))
        .select(
            "school_id",
            F.date_add(F.lit(cutoff), weeks_ahead * WEEK.days).alias("week_start"),
            _weekly_record_count(-1).alias("last_week_records"),
            _forecast(level, seasonal_factor, offset).alias("forecast_records"),
        )
    )


def _aggregate_school_weeks(
    users: DataFrame, study: DataFrame, cutoff: date
) -> DataFrame:
    end = datetime.combine(cutoff, time(), UTC)
    start = end - (YEAR_WEEKS + SURROUNDING_WEEKS) * WEEK
    created_at = F.col("created_at")
    week = floor_div(
        elapsed_micros(timestamp_column(end), created_at), to_micros(WEEK)
    ).cast("int")
    return (
        study.filter(
            (created_at >= timestamp_column(start))
            & (created_at < timestamp_column(end))
        )
        .groupBy("user_id", week.alias("week"))
        .count()
        .join(filter_eligible_users(users), "user_id")
        .groupBy("school_id", "week")
        .agg(F.sum("count").alias("records"), F.count("*").alias("users"))
    )


def estimate_weekly_seasonality(
    weekly_users: Mapping[int, int], horizon: int
) -> Seasonality:
    """Return weekly ratios to the rolling median, capped at 1. Future weeks reuse last year's."""
    past_weeks = range(-YEAR_WEEKS - SURROUNDING_WEEKS, 0)
    smoothed = {
        week: weekly_users.get(week, 0) + SEASON_PRIOR_USERS for week in past_weeks
    }
    seasonality = {}
    for week in past_weeks:
        baseline = median(
            smoothed[other]
            for other in past_weeks
            if abs(other - week) <= SURROUNDING_WEEKS
        )
        seasonality[week] = min(smoothed[week] / baseline, 1.0)
    return seasonality | {
        week: seasonality[week - YEAR_WEEKS] for week in range(horizon)
    }


def _weekly_record_count(week: int | Column) -> Column:
    return F.zeroifnull(F.col("history")[week])


def _deseasonalized_level(
    origin: int, decay: float, seasonality: Seasonality
) -> Column:
    """Estimate seasonally adjusted records per week from the weeks before ``origin``."""
    past_weeks = range(origin - HISTORY_WEEKS, origin)
    total_weight = sum(
        seasonality[week] * decay ** (past_weeks[-1] - week) for week in past_weeks
    )
    weighted_sum = F.aggregate(
        F.sequence(F.lit(past_weeks[0]), F.lit(past_weeks[-1])),
        F.lit(0.0),
        lambda acc, week: acc * decay + _weekly_record_count(week),
    )
    return weighted_sum / total_weight


def _forecast(level: Column, seasonal_factor: Column, offset: float) -> Column:
    return F.greatest(level * seasonal_factor - offset, F.lit(0.0))


def _tune_hyperparameters(
    school_history: DataFrame, seasonality: Seasonality, horizon: int
) -> tuple[float, float]:
    """Grid-search the decay and offset in one pass, holding out the last ``horizon`` weeks."""
    levels = (
        _deseasonalized_level(-horizon, decay, seasonality) for decay in DISCOUNTS
    )
    holdout_weeks = (
        F.struct(
            _weekly_record_count(week).alias("actual"),
            F.lit(seasonality[week]).alias("season"),
        )
        for week in range(-horizon, 0)
    )
    validation_df = school_history.withColumn("levels", F.array(*levels)).select(
        "levels", F.inline(F.array(*holdout_weeks))
    )
    param_grid = list(product(DISCOUNTS, DEDUCTIONS))

    def total_absolute_error(decay: float, offset: float) -> Column:
        level = F.col("levels")[DISCOUNTS.index(decay)]
        return sum_or_zero(
            F.abs(_forecast(level, F.col("season"), offset) - F.col("actual"))
        )

    errors = validation_df.agg(
        *(total_absolute_error(*params) for params in param_grid)
    ).first()
    return min(zip((round(error, 3) for error in errors), param_grid))[1]
