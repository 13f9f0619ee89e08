"""Login stream jobs: per-school rollups and school inactivity detection."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse import schemas
from schoolpulse.functions.timestamps import (
    DAY,
    elapsed_days,
    timestamp_column,
    format_path_timestamp,
    time_bucket,
)
from schoolpulse.operators.rollups import filter_eligible_users
from schoolpulse.plans.totals import accumulate, add
from schoolpulse.rules import DEFAULT_RULES, Rules
from schoolpulse.session import cached
from schoolpulse.sources.tables import KeyedTable
from schoolpulse.streaming.job import StreamJob


class LoginRollupStream(StreamJob):
    """Maintain the login rollup incrementally.

    Spark's state store holds one small row per user. Each batch emits the users who logged in,
    flags those seen for the first time, and updates their schools' rollup rows.
    """

    _COMBINE = {
        "users_tracked": add,
        "school_last_active": F.greatest,
        "school_first_active": F.least,
    }

    def __init__(self, users: DataFrame, folder: str):
        super().__init__(folder)
        self.accounts = filter_eligible_users(users)
        self.rollup = KeyedTable(
            users.sparkSession, f"{folder}/rollup", schemas.LOGIN_ROLLUP, ["school_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # In a stream, current_timestamp() is fixed per batch and is unchanged on replay.
        timestamped = stream.withColumn("batch_time", F.current_timestamp())
        return timestamped.groupBy("user_id").agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            F.max("last_active").alias("latest"),
            F.min("last_active").alias("earliest"),
        )

    def apply(self, rows: DataFrame, batch: int) -> None:
        with cached(rows):
            # State is committed only for fully consumed partitions. The upsert does not guarantee
            # that: it skips replayed batches, and a join may stop early.
            rows.count()
            accumulate(self.rollup, self._increments(rows), self._COMBINE, batch)

    def _increments(self, active_users: DataFrame) -> DataFrame:
        return (
            active_users.join(self.accounts, "user_id")
            .groupBy("school_id")
            .agg(
                F.count_if("is_new").alias("users_tracked"),
                F.max("latest").alias("school_last_active"),
                F.min("earliest").alias("school_first_active"),
            )
        )

    def result(self) -> DataFrame:
        return self.rollup.read_or_empty()


class SilenceStream(StreamJob):
    """Maintain a table of long gaps in each school's login activity.

    Logins are bucketed into periods too short to contain such a gap, so only each period's first
    and last login are stored. Gaps are recomputed for the schools in each batch, so a late login
    can shorten, split or remove a previously reported gap. A login dated after ``as_of`` is stored
    separately and counts once the job is restarted with an ``as_of`` past it.
    """

    _COMBINE = {"first": F.least, "last": F.greatest}
    _PERIODS = schemas.make_schema(
        school_id=schemas.LONG,
        period=schemas.LONG,
        first=schemas.TIMESTAMP,
        last=schemas.TIMESTAMP,
    )
    _SILENCES = schemas.make_schema(
        school_id=schemas.LONG,
        silent_from=schemas.TIMESTAMP,
        resumed_at=schemas.TIMESTAMP,
        silent_days=schemas.LONG,
    )

    def __init__(
        self,
        users: DataFrame,
        folder: str,
        as_of: datetime,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(folder)
        spark = users.sparkSession
        self.accounts = filter_eligible_users(users)
        self.as_of = as_of
        self.tolerated_days = rules.recent_login_days
        self.periods = KeyedTable(
            spark, f"{folder}/periods", self._PERIODS, ["school_id", "period"]
        )
        self.silences = KeyedTable(
            spark, f"{folder}/silences", self._SILENCES, ["school_id", "silent_from"]
        )

    def set_up(self) -> None:
        """Recompute all gaps once per new ``as_of``, since inactive schools appear in no batch."""
        gaps = self._silences(self.periods.read_or_empty())
        self.silences.replace(gaps, batch=format_path_timestamp(self.as_of))

    def apply(self, rows: DataFrame, batch: int) -> None:
        accumulate(self.periods, self._increments(rows), self._COMBINE, batch)
        updated_schools = self.periods.upserted_by(batch).select("school_id")
        self.silences.upsert(
            self._silences(
                self.periods.read().join(updated_schools, "school_id", "left_semi")
            ),
            removed=self.silences.read_or_empty().join(
                updated_schools, "school_id", "left_semi"
            ),
            batch=batch,
        )

    def _period(self, timestamp: Column) -> Column:
        return time_bucket(timestamp, (self.tolerated_days + 1) * DAY)

    def _increments(self, logins: DataFrame) -> DataFrame:
        login_at = F.col("last_active")
        period = F.when(
            login_at <= timestamp_column(self.as_of), self._period(login_at)
        ).otherwise(F.unix_micros(login_at))
        return (
            logins.filter(login_at.isNotNull())
            .groupBy("user_id", period.alias("period"))
            .agg(
                F.min("last_active").alias("first"), F.max("last_active").alias("last")
            )
            .join(self.accounts, "user_id")
            .groupBy(*self.periods.keys)
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        )

    def _silences(self, periods: DataFrame) -> DataFrame:
        next_login = F.lead("first").over(
            Window.partitionBy("school_id").orderBy("period")
        )
        gaps = (
            periods.filter(F.col("first") <= timestamp_column(self.as_of))
            .groupBy("school_id", self._period(F.col("first")).alias("period"))
            .agg(F.min("first").alias("first"), F.max("last").alias("silent_from"))
            .select("school_id", "silent_from", next_login.alias("resumed_at"))
        )
        gap_days = elapsed_days(
            "silent_from", F.coalesce("resumed_at", timestamp_column(self.as_of))
        )
        return gaps.withColumn("silent_days", gap_days).filter(
            gap_days > self.tolerated_days
        )

    def result(self) -> DataFrame:
        return self.silences.read_or_empty()
