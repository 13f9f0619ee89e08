"""Detect days on which a school's usage collapses or surges relative to its own baseline.

Usage is the number of distinct active users, which one scripted account cannot inflate. A school's
baseline is its mean usage over the non-holiday days of the last eight weeks, times its weekday
factor, which is shrunk towards the portfolio's when data is sparse. On a listed holiday the
baseline is scaled by that day's portfolio-wide drop and by the school's usage on past holidays.
Other portfolio-wide drops are not adjusted for: they are reported and marked as portfolio-wide.

The same rule applies to every school over trailing windows of one day, one week and four weeks, so
schools too small for a significant daily signal are covered by a longer window. The score is based
on Poisson deviance, scaled down for overdispersed schools. Results never depend on later days.
"""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from schoolpulse.functions.arithmetic import sum_or_zero
from schoolpulse.functions.timestamps import DAY, to_utc, utc_date
from schoolpulse.operators.activity import school_days
from schoolpulse.session import materialize, estimate_num_partitions

BASELINE_WEEKS = 8
BASELINE_DAYS = 7 * BASELINE_WEEKS
# Non-holiday days of history required to score a school that is new or was long inactive.
MIN_BASELINE_DAYS = 21
PERIODS = (1, 7, 28)
# Prior weights, in expected users. Above these, a school's own weekday and holiday data dominates.
WEEKDAY_PRIOR_USERS = 10.0
HOLIDAY_PRIOR_USERS = 3.0
# Cap on a school's contribution to daily portfolio usage, as a multiple of its baseline.
MAX_VOTE = 4.0
# Cap on a single day's deviance when estimating a school's dispersion.
MAX_USUAL_DEVIANCE = 9.0
# Target school-days sorted per task, including inactive days (tens of megabytes).
DAYS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class AnomalyThresholds:
    """Thresholds a period must meet to be flagged as anomalous."""

    # Minimum distance from expected usage, in standard deviations.
    min_score: float = 4.0
    # Minimum ratio between observed and expected usage, in either direction.
    min_ratio: float = 2.0


DEFAULT_SENSITIVITY = AnomalyThresholds()


def detect_usage_anomalies(
    schools: DataFrame,
    users: DataFrame,
    activity: DataFrame,
    holidays: DataFrame,
    as_of: datetime,
    thresholds: AnomalyThresholds = DEFAULT_SENSITIVITY,
) -> DataFrame:
    """Return one row per school in ``schools`` and full UTC day with a ``collapse`` or ``surge``.

    ``period_days`` is the shortest anomalous period ending on that day, and user counts are summed
    over that period. A longer period is suppressed if a day within it was already flagged.
    """
    last_day = to_utc(as_of).date() - DAY
    days = materialize(
        school_days(users, activity)
        .filter(F.col("day") <= last_day)
        .select("school_id", "day", "active_users")
    )
    # Both broadcast tables are small: one row per calendar day.
    calendar = F.broadcast(_build_calendar(days, holidays, last_day))
    # Inactive days far outnumber active ones, so they are recomputed within each school's
    # partition for both uses of ``baseline`` and are never shuffled or persisted.
    baseline = _with_baseline(
        _fill_inactive_days(_repartition_by_school(days), last_day).join(
            calendar, "day"
        )
    )
    expected = _with_expected_users(
        baseline.join(F.broadcast(_normalized_daily_usage(baseline)), "day")
    )

    anomaly = F.col("found")
    under_contract = F.col("day").between(
        utc_date("active_date"), utc_date("expired_date")
    )
    # Smooth both totals with MAX_VOTE so that no single school triggers the portfolio-wide flag.
    smoothed_totals = (F.col(name) + MAX_VOTE for name in ("votes", "usual_votes"))
    is_portfolio_wide = ~F.col("is_holiday") & _meets_min_ratio(
        *smoothed_totals, thresholds
    )
    return (
        _flag_anomalies(expected, thresholds)
        .join(schools, "school_id")
        .select(
            "school_id",
            "school_name",
            F.col("day").alias("activity_date"),
            "is_holiday",
            F.when(anomaly.score < 0, "collapse").otherwise("surge").alias("anomaly"),
            "found.*",
            is_portfolio_wide.alias("portfolio_wide"),
            under_contract.eqNullSafe(True).alias("under_contract"),
        )
    )


def _window_ordered_by_day(*keys: Column | str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("day")


def _school_history_window() -> WindowSpec:
    """Return a per-school window in date order. Ordering by ``spell`` first avoids a re-sort."""
    return Window.partitionBy("school_id").orderBy("spell", "day")


def _cumulative_sum(value: Column, window: WindowSpec, offset: int = 1) -> Column:
    """Sum up to ``offset`` rows back. Subtracting two such sums is cheaper than a sliding sum."""
    return F.zeroifnull(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -offset))
    )


def _build_calendar(days: DataFrame, holidays: DataFrame, last_day: date) -> DataFrame:
    """Build a date spine from the first activity, with holiday flags and recent weekday factors."""
    daily_usage = days.groupBy("day").agg(F.sum("active_users").alias("users"))
    holiday_dates = holidays.select(
        F.col("holiday_date").alias("day"), F.lit(True).alias("listed")
    )
    non_holiday_users = F.when(F.isnull("listed"), F.zeroifnull("users"))
    weekday_avg = F.avg(non_holiday_users).over(
        _window_ordered_by_day(F.weekday("day")).rowsBetween(-BASELINE_WEEKS, -1)
    )
    daily_avg = F.avg(non_holiday_users).over(
        _window_ordered_by_day().rowsBetween(-BASELINE_DAYS, -1)
    )
    return (
        daily_usage.agg(
            F.explode(F.sequence(F.min("day"), F.lit(last_day))).alias("day")
        )
        .join(daily_usage, "day", "left")
        .join(holiday_dates.distinct(), "day", "left")
        .select(
            "day",
            F.isnotnull("listed").alias("is_holiday"),
            F.coalesce(F.try_divide(weekday_avg, daily_avg), F.lit(1.0)).alias(
                "weekday_share"
            ),
        )
    )


def _repartition_by_school(days: DataFrame) -> DataFrame:
    """Repartition by school, sizing partitions for the row count after filling inactive days."""
    fill_span = BASELINE_DAYS + 1
    max_days = F.least(
        F.count("*") * fill_span, F.datediff(F.max("day"), F.min("day")) + fill_span
    )
    num_rows = (
        days.groupBy("school_id")
        .agg(max_days.alias("days"))
        .agg(sum_or_zero("days"))
        .first()[0]
    )
    return days.repartition(
        estimate_num_partitions(days.sparkSession, num_rows, DAYS_PER_TASK), "school_id"
    )


def _fill_inactive_days(days: DataFrame, last_day: date) -> DataFrame:
    """Fill date gaps with zero-user rows for up to ``BASELINE_DAYS`` after each active day.

    Activity after a longer gap starts a new ``spell`` (a run of consecutive days).
    """
    day = F.col("day")
    window = _window_ordered_by_day("school_id")
    fill_end = F.least(
        F.lead(day).over(window) - 1, day + BASELINE_DAYS, F.lit(last_day)
    )
    is_reactivated = F.datediff(day, F.lag(day).over(window)) > BASELINE_DAYS
    return (
        days.withColumns({"last_silent": fill_end, "is_back": is_reactivated})
        .withColumn("spell", F.count_if("is_back").over(window))
        .withColumn("on", F.explode(F.sequence(day, "last_silent")))
        .select(
            "school_id",
            "spell",
            F.col("on").alias("day"),
            F.when(F.col("on") == day, F.col("active_users"))
            .otherwise(0)
            .alias("active_users"),
        )
    )


def _with_baseline(days: DataFrame) -> DataFrame:
    """Add the non-holiday baseline user count as ``usual``, dropping days with too little history."""
    spell_window = _window_ordered_by_day("school_id", "spell")
    weeks = range(1, BASELINE_WEEKS + 1)

    def weekly_lags(name: str) -> dict[str, Column]:
        # A spell has no date gaps, so a lag of seven rows gives the same weekday.
        return {
            f"{name}_{week}": F.lag(name, 7 * week).over(spell_window) for week in weeks
        }

    def trailing_sum(value: Column) -> Column:
        return _cumulative_sum(value, spell_window) - _cumulative_sum(
            value, spell_window, BASELINE_DAYS + 1
        )

    def non_null_flag(name: str) -> Column:
        return F.isnotnull(name).cast("int")

    # Cap surges so they do not inflate the baseline and make later normal days look like collapses.
    cap = 2 * F.greatest(*weekly_lags("active_users").values()) + 3
    non_holiday_users = F.when(~F.col("is_holiday"), F.least("active_users", cap))
    totals = {
        "users": trailing_sum(F.col("ordinary")),
        "followed": trailing_sum(non_null_flag("ordinary")),
    }
    lags = weekly_lags("ordinary")
    weekday_users, weekday_count = (
        sum(map(fn, lags)) for fn in (F.zeroifnull, non_null_flag)
    )
    level = F.try_divide("users", "followed")
    prior = WEEKDAY_PRIOR_USERS
    weekday_factor = (weekday_users + prior * F.col("weekday_share")) / (
        weekday_count * level + prior
    )
    baseline = F.when(
        F.col("followed") >= MIN_BASELINE_DAYS, level * weekday_factor
    ).alias("usual")
    return (
        days.withColumn("ordinary", non_holiday_users)
        .withColumns(totals | lags)
        .select("school_id", "spell", "day", "is_holiday", "active_users", baseline)
        .filter(F.isnotnull("usual"))
    )


def _normalized_daily_usage(days: DataFrame) -> DataFrame:
    """Sum observed and baseline usage per day, normalizing each school by its baseline."""
    observed, baseline = (
        F.col(name) / (1 + F.col("usual")) for name in ("active_users", "usual")
    )
    observed_total = F.sum(F.least(observed, F.lit(MAX_VOTE))).alias("votes")
    return days.groupBy("day").agg(observed_total, F.sum(baseline).alias("usual_votes"))


def _with_expected_users(days: DataFrame) -> DataFrame:
    """Add ``expected`` users and ``doubt``, the variance due to limited holiday history."""
    is_holiday = F.col("is_holiday")
    scaled_baseline = F.col("usual") * F.zeroifnull(
        F.try_divide("votes", "usual_votes")
    )
    holiday_totals = {
        name: _cumulative_sum(F.when(is_holiday, value), _school_history_window())
        + HOLIDAY_PRIOR_USERS
        for name, value in (
            ("seen", F.col("active_users")),
            ("foreseen", scaled_baseline),
        )
    }
    observed, predicted = map(F.col, holiday_totals)
    holiday_estimate = scaled_baseline * observed / predicted
    return days.withColumns(holiday_totals).withColumns(
        {
            "expected": F.when(is_holiday, holiday_estimate).otherwise(F.col("usual")),
            "doubt": F.when(
                is_holiday, holiday_estimate * holiday_estimate / observed
            ).otherwise(0.0),
        }
    )


def _flag_anomalies(days: DataFrame, thresholds: AnomalyThresholds) -> DataFrame:
    """Return the days to report, with metrics for their shortest flagged period in ``found``."""
    window = _school_history_window()

    def period_totals(length: int) -> Column:
        sums = (
            (
                _cumulative_sum(F.col(name), window, 0)
                - _cumulative_sum(F.col(name), window, length)
            ).alias(name)
            for name in ("active_users", "expected", "doubt")
        )
        return F.struct(*sums)

    def period_deviance(length: int) -> Column:
        period = F.col(f"last_{length}")
        # Add 0.5 to both counts so the deviance stays finite when expected usage is zero.
        observed = period.active_users + 0.5
        expected = period.expected + 0.5
        poisson_deviance = F.abs(
            2 * (observed * F.log(observed / expected) - observed + expected)
        )
        return poisson_deviance / (1 + period.doubt / expected)

    def period_anomaly(length: int) -> Column:
        period = F.col(f"last_{length}")
        deviance = F.col(f"deviance_{length}")
        prior_window = window.rowsBetween(Window.unboundedPreceding, -length)
        dispersion = F.avg(F.least(deviance, F.lit(MAX_USUAL_DEVIANCE))).over(
            prior_window
        )
        abs_score = F.sqrt(deviance / F.greatest(dispersion, F.lit(1.0)))
        metrics = F.struct(
            F.lit(length).alias("period_days"),
            period.active_users.alias("active_users"),
            F.round(period.expected, 2).alias("expected_users"),
            F.round(
                F.signum(period.active_users - period.expected) * abs_score, 2
            ).alias("score"),
        )
        meets_ratio = _meets_min_ratio(period.active_users, period.expected, thresholds)
        return F.when(meets_ratio & (abs_score >= thresholds.min_score), metrics)

    flagged_day = F.when(F.isnotnull("found"), F.col("day"))
    last_flagged = F.max(flagged_day).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        days.withColumns(
            {f"last_{length}": period_totals(length) for length in PERIODS}
        )
        .withColumns(
            {f"deviance_{length}": period_deviance(length) for length in PERIODS}
        )
        .withColumn("found", F.coalesce(*map(period_anomaly, PERIODS)))
        .withColumn(
            "is_known", F.datediff("day", last_flagged) < F.col("found.period_days")
        )
        .filter(F.isnotnull("found") & ~F.col("is_known").eqNullSafe(True))
    )


def _meets_min_ratio(
    observed: Column, expected: Column, thresholds: AnomalyThresholds
) -> Column:
    return (
        F.greatest(observed, expected)
        >= F.least(observed, expected) * thresholds.min_ratio
    )
