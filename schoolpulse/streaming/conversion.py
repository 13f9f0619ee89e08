"""Join the login and study streams to measure login-to-study conversion."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse import schemas
from schoolpulse.functions.timestamps import (
    DAY,
    elapsed_micros,
    to_micros,
    time_bucket,
    utc_date,
)
from schoolpulse.operators.activity import activity_log
from schoolpulse.operators.rollups import filter_eligible_users
from schoolpulse.plans.totals import MAX_BROADCAST_KEYS, accumulate, add
from schoolpulse.session import cached
from schoolpulse.sources.tables import MAX_CHANGES, DatedTable, PartitionedTable
from schoolpulse.streaming.job import StreamJob


def _find_hot_days(spans_per_day: Mapping[date, int]) -> list[date]:
    """Return the days that do not fit in the broadcast limit when added by ascending span count."""
    hot_days, total_spans = [], 0
    for day in sorted(spans_per_day, key=lambda day: (spans_per_day[day], day)):
        total_spans += spans_per_day[day]
        if total_spans > MAX_BROADCAST_KEYS:
            hot_days.append(day)
    return hot_days


class LoginConversionStream(StreamJob):
    """Count logins, and logins followed by study within ``window``, per school and UTC day.

    Start the job with the login stream and the study stream, in that order. Study records are
    grouped into time buckets the size of the window. Each bucket converts the logins from one
    window before its first record up to its last, so a single time-ordered pass over a user's day
    evaluates all of that day's logins.

    The job stores each login and each bucket's first and last study time as spans. It evaluates
    the affected days with and without the current batch and adds the delta to the daily totals.
    Either stream may therefore arrive first, with no limit on lateness.
    """

    _SPANS = schemas.make_schema(
        user_id=schemas.LONG,
        is_login=schemas.BOOLEAN,
        first=schemas.TIMESTAMP,
        last=schemas.TIMESTAMP,
    )
    _DAYS = schemas.make_schema(
        school_id=schemas.LONG,
        login_date=schemas.DATE,
        logins=schemas.LONG,
        converted=schemas.LONG,
    )

    def __init__(
        self, users: DataFrame, folder: str, window: timedelta = timedelta(minutes=30)
    ):
        super().__init__(folder)
        spark = users.sparkSession
        self.accounts = filter_eligible_users(users)
        self.window = window
        self.spans = PartitionedTable(
            spark, f"{folder}/spans", self._SPANS, utc_date("first")
        )
        keys = ["school_id", "login_date"]
        self.days = DatedTable(
            spark, f"{folder}/days", self._DAYS, keys, day="login_date"
        )

    def prepare(self, logins: DataFrame, study: DataFrame) -> DataFrame:
        return (
            activity_log(logins, study).filter(F.isnotnull("user_id")).drop("duration")
        )

    def apply(self, rows: DataFrame, batch: int) -> None:
        with cached(self._spans_of(rows)) as new_spans:
            user_days = self._days_near(new_spans)
            # Safe to collect: there is at most one row per calendar day.
            spans_per_day = dict(user_days.groupBy("day").count().collect())
            self.spans.compact(spans_per_day, MAX_CHANGES)
            hot_days = _find_hot_days(spans_per_day)
            stored_spans = self._affected(
                self.spans.read(spans_per_day), user_days, hot_days
            )
            increments = self._increments(
                new_spans, stored_spans, is_small=not hot_days
            )
            # Update the totals first: the increments are only valid until the new spans are stored.
            accumulate(self.days, increments, {"logins": add, "converted": add}, batch)
            self.spans.append(new_spans, batch)

    def _days_near(self, spans: DataFrame) -> DataFrame:
        """Pair each span's ``user_id`` with each ``day`` covering its own or an adjacent bucket."""
        first = F.unix_micros("first")
        margin = to_micros(2 * self.window)
        bounds = (
            time_bucket(F.timestamp_micros(first + offset), DAY)
            for offset in (-margin, margin)
        )
        user_days = spans.select("user_id", F.explode(F.sequence(*bounds)).alias("day"))
        return user_days.withColumn("day", F.date_from_unix_date("day"))

    def _affected(
        self, stored_spans: DataFrame, user_days: DataFrame, hot_days: list[date]
    ) -> DataFrame:
        """Return the stored spans that match ``user_days`` or fall on one of ``hot_days``.

        Late records affect many past days but few users per day. Filtering a hot day by user would
        require an extra shuffle, and including extra spans does not change the result.
        """
        day = utc_date("first")
        affected_keys = user_days.filter(~F.col("day").isin(hot_days)).select(
            F.xxhash64("user_id", "day")
        )
        is_affected = F.xxhash64("user_id", day).isin(F.broadcast(affected_keys))
        return stored_spans.filter(day.isin(hot_days) | is_affected)

    def _spans_of(self, records: DataFrame) -> DataFrame:
        """Aggregate records into one span per distinct login and one per user and study bucket."""
        bucket = time_bucket("at", self.window)
        span_key = F.when(F.col("is_login"), F.unix_micros("at")).otherwise(bucket)
        return (
            records.groupBy("user_id", "is_login", span_key)
            .agg(F.min("at").alias("first"), F.max("at").alias("last"))
            .select(*self._SPANS.names)
        )

    def _by_day(self, spans: DataFrame, known: bool) -> DataFrame:
        """Assign logins to their day and study spans to every day on which they can convert one.

        Each row covers ``length`` microseconds from ``start``. ``length`` is null for logins.
        """
        is_study = ~F.col("is_login")
        window_micros = to_micros(self.window)
        start = F.unix_micros("first") - F.when(is_study, window_micros).otherwise(0)
        first_day, last_day = (
            time_bucket(ts, DAY) for ts in (F.timestamp_micros(start), "last")
        )
        return spans.select(
            "user_id",
            F.explode(F.sequence(first_day, last_day)).alias("day"),
            start.alias("start"),
            F.when(is_study, elapsed_micros("first", "last") + window_micros).alias(
                "length"
            ),
            F.lit(known).alias("known"),
        )

    def _changes(self, timeline: DataFrame) -> DataFrame:
        """Count new ``logins`` and newly ``converted`` logins per user and day."""
        start = F.col("start")
        known = F.col("known")
        is_login = F.isnull("length")
        # On timestamp ties, study sorts first and a stored login sorts before its duplicates.
        preceding_rows = (
            Window.partitionBy("user_id", "day")
            .orderBy(start, F.desc_nulls_last("length"), known.desc())
            .rowsBetween(Window.unboundedPreceding, -1)
        )

        def is_covered_by(end: Column) -> Column:
            return (F.max(end).over(preceding_rows) >= start).eqNullSafe(True)

        study_end = start + F.col("length")
        flags = {
            "is_repeat": is_covered_by(F.when(is_login, start)),
            "now": is_covered_by(study_end),
            "before": known & is_covered_by(F.when(known, study_end)),
        }
        newly_converted = F.col("now") & ~F.col("before")
        return (
            timeline.withColumns(flags)
            .filter(is_login & ~F.col("is_repeat") & (~known | newly_converted))
            .groupBy("user_id", "day")
            .agg(
                F.count_if(~known).alias("logins"),
                F.count_if(newly_converted).alias("converted"),
            )
        )

    def _increments(
        self, new_spans: DataFrame, stored_spans: DataFrame, is_small: bool
    ) -> DataFrame:
        accounts = self.accounts
        # For a small batch, prefilter the accounts to its users to reduce the shuffle.
        if is_small:
            batch_users = F.broadcast(new_spans.select("user_id").distinct())
            accounts = accounts.join(batch_users, "user_id", "left_semi")
        new = self._by_day(new_spans, known=False)
        stored = self._by_day(stored_spans, known=True)
        return (
            self._changes(new.unionByName(stored))
            .join(accounts, "user_id")
            .groupBy("school_id", F.date_from_unix_date("day").alias("login_date"))
            .agg(F.sum("logins").alias("logins"), F.sum("converted").alias("converted"))
        )

    def result(self) -> DataFrame:
        return self.days.read()
