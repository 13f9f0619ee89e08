"""Net study time and peak concurrent users per school.

Each record is an interval of ``duration`` seconds ending at ``created_at``. Intervals are split at
hour boundaries, so overlap removal and concurrency counts are partitioned by school and hour,
regardless of the school's total volume.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse.functions.arithmetic import floor_div, sum_or_zero
from schoolpulse.functions.timestamps import DAY, timestamp_column, to_micros
from schoolpulse.operators.rollups import filter_eligible_users
from schoolpulse.operators.skew import lookup_join
from schoolpulse.session import materialize, estimate_num_partitions

# A task uses about 250 bytes per interval while sorting intervals and their endpoints.
STRETCHES_PER_TASK = 250_000

_SECOND = to_micros(timedelta(seconds=1))
_HOUR = to_micros(timedelta(hours=1))


def net_study_time(
    schools: DataFrame,
    users: DataFrame,
    study: DataFrame,
    as_of: datetime,
    max_duration: timedelta = DAY,
) -> DataFrame:
    """Compute recorded, plausible and net seconds and peak concurrency per school.

    Only schools retained by cleaning that have study records are included. A record is plausible
    if it lasts between one second and ``max_duration`` and is not dated after ``as_of``.
    Net time counts each instant once per user, even with duplicate or overlapping records.
    ``peak_users`` is the maximum concurrent user count, first reached at ``peak_at``.
    """
    duration = F.col("duration")
    plausible = duration.between(1, to_micros(max_duration) // _SECOND)
    plausible &= F.col("created_at") <= timestamp_column(as_of)
    students = materialize(
        study.groupBy("user_id")
        .agg(
            sum_or_zero(duration).alias("recorded_seconds"),
            sum_or_zero(F.when(plausible, duration)).alias("plausible_seconds"),
            F.count("*").alias("count"),
        )
        .join(filter_eligible_users(users), "user_id")
        # A duplicated account counts twice in every metric, consistent with the totals.
        .withColumn("student", F.monotonically_increasing_id())
    )
    school_totals = students.groupBy("school_id").agg(
        *(F.sum(name).alias(name) for name in ("recorded_seconds", "plausible_seconds"))
    )
    intervals = _split_intervals_by_hour(
        _get_student_records(students, study.filter(plausible))
    )
    # A single shuffle serves both per-student overlap removal and per-school concurrency counts.
    trimmed = _covered(
        intervals.repartition(_estimate_num_partitions(students), "school_id", "hour")
    )
    return (
        school_totals.join(schools, "school_id", "left_semi")
        .join(_sweep_intervals(trimmed), "school_id", "left")
        .fillna(0, ["net_seconds", "peak_users"])
    )


def _estimate_num_partitions(students: DataFrame) -> int:
    """Estimate the partition count, assuming one interval per record plus one per hour studied."""
    hours = sum_or_zero("plausible_seconds") / (_HOUR // _SECOND)
    num_intervals = students.agg(sum_or_zero("count") + F.ceil(hours)).first()[0]
    return estimate_num_partitions(
        students.sparkSession, num_intervals, STRETCHES_PER_TASK
    )


def _get_student_records(students: DataFrame, study: DataFrame) -> DataFrame:
    """Return the students' study records with ``school_id`` and ``student`` added."""
    student_lookup = students.select("user_id", "school_id", "student", "count")
    durations = study.select("user_id", "duration", "created_at")
    records = lookup_join(durations, student_lookup, ["user_id"], key_counts=students)
    # Partitioning by hour cannot spread duplicates of a record. Deduplication uses memory for each
    # distinct record, so apply it only to hot accounts that could overload a task.
    is_hot = F.col("count") > STRETCHES_PER_TASK
    regular, hot = (
        records.filter(mask).drop("user_id", "count") for mask in (~is_hot, is_hot)
    )
    return regular.unionByName(hot.distinct())


def _split_intervals_by_hour(records: DataFrame) -> DataFrame:
    """Split records into one interval per ``hour``, as microsecond offsets from its start."""
    end = F.unix_micros("created_at")
    hour = F.col("hour")
    start = end - F.col("duration") * _SECOND
    hours = F.sequence(floor_div(start, _HOUR), floor_div(end - 1, _HOUR))
    return records.withColumn("hour", F.explode_outer(hours)).select(
        "school_id",
        hour,
        "student",
        F.greatest(start - hour * _HOUR, F.lit(0)).alias("start"),
        F.least(end - hour * _HOUR, F.lit(_HOUR)).alias("end"),
    )


def _covered(stretches: DataFrame) -> DataFrame:
    """Trim each student's intervals to remove overlaps, dropping any that become empty."""
    hour_window = Window.partitionBy("school_id", "hour", "student").orderBy("start")
    prev_max_end = F.max("end").over(
        hour_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed = stretches.withColumn("start", F.greatest("start", prev_max_end))
    return trimmed.filter(F.col("start") < F.col("end"))


def _sweep_intervals(trimmed: DataFrame) -> DataFrame:
    offset = F.col("at")
    delta = F.col("change")
    hour = F.col("hour")
    # The range frame includes all deltas at an instant, so adjacent intervals are not concurrent.
    concurrent_users = F.sum(delta).over(
        Window.partitionBy("school_id", hour).orderBy(offset)
    )
    peak = F.max(F.struct("present", (-(hour * _HOUR + offset)).alias("earliness")))
    net_micros = F.sum((-delta * offset).cast("decimal(28, 0)"))
    return (
        trimmed.select(
            "school_id", hour, F.posexplode(F.array("start", "end")).alias("ends", "at")
        )
        .withColumn("change", 1 - 2 * F.col("ends"))
        .withColumn("present", concurrent_users)
        .groupBy("school_id")
        .agg(
            (net_micros.cast("double") / _SECOND).alias("net_seconds"),
            peak.present.alias("peak_users"),
            F.timestamp_micros(-peak.earliness).alias("peak_at"),
        )
    )
