"""Study stream jobs: deduplicated ingestion and daily totals per school."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from schoolpulse import schemas
from schoolpulse.functions.arithmetic import sum_or_zero
from schoolpulse.functions.timestamps import (
    DAY,
    elapsed_micros,
    timestamp_column,
    to_micros,
    utc_date,
)
from schoolpulse.operators.ordering import union_by_name
from schoolpulse.operators.rollups import filter_eligible_users
from schoolpulse.operators.skew import MAX_HOT_KEYS, ROWS_PER_SALT, lookup_join
from schoolpulse.plans.totals import MAX_BROADCAST_KEYS, accumulate, add
from schoolpulse.session import cached, run_concurrently, create_local_df
from schoolpulse.sources.tables import MAX_CHANGES, DatedTable, PartitionedTable
from schoolpulse.streaming.job import StreamJob

_RECORD_SCHEMA = schemas.EXTRACTED_SOURCES["study_records"]
_REJECTED_SCHEMA = schemas.make_schema(
    **schemas.get_column_types(_RECORD_SCHEMA), verdict=schemas.STRING
)
_HOT_USERS_SCHEMA = schemas.make_schema(count=schemas.LONG, user_id=schemas.LONG)


def _period(pattern: str) -> Column:
    return F.coalesce(F.date_format(utc_date("created_at"), pattern), F.lit("undated"))


def _with_null_safe_key(records: DataFrame) -> DataFrame:
    """Wrap each record in a struct for null-safe equality, with a leading hash for fast sorting."""
    key_columns = {
        "hash": F.xxhash64(*_RECORD_SCHEMA.names),
        "record": F.struct(*_RECORD_SCHEMA.names),
    }
    return records.withColumns(key_columns).select(*key_columns)


def _prefilter_by_hash(df: DataFrame, small_df: DataFrame, *columns: str) -> DataFrame:
    """Filter ``df`` with a broadcast semi join against ``small_df`` on the hash of ``columns``."""
    key = F.xxhash64(*columns)
    return df.join(
        F.broadcast(small_df.select(key.alias("_key"))),
        key == F.col("_key"),
        "left_semi",
    )


class StudyIngestStream(StreamJob):
    """Deduplicate study records, append the valid ones to the lake and quarantine the rest.

    A duplicate has the same timestamp as the original, so it falls in the same partition: daily
    for the lake, monthly for the much smaller quarantine. Each batch is therefore compared only
    with the partitions it touches, and no other state is needed.
    """

    def __init__(self, users: DataFrame, folder: str, as_of: datetime):
        super().__init__(folder)
        self.spark = users.sparkSession
        self.accounts = users.select(
            F.col("id").alias("user_id"), F.lit(True).alias("known")
        )
        self.clock = timestamp_column(as_of)
        by_day = _period("yyyy-MM-dd")
        by_month = _period("yyyy-MM")
        self.accepted = PartitionedTable(
            self.spark, f"{folder}/accepted", _RECORD_SCHEMA, by_day
        )
        self.quarantine = PartitionedTable(
            self.spark, f"{folder}/quarantine", _REJECTED_SCHEMA, by_month
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Spark cannot prune columns inside foreachBatch, so every scan would decode all of them.
        return stream.select(*_RECORD_SCHEMA.names)

    def apply(self, rows: DataFrame, batch: int) -> None:
        is_valid = F.col("verdict") == "ok"
        with cached(self._fresh(rows)) as new_records:
            run_concurrently(
                self.spark,
                lambda: self.accepted.append(new_records.filter(is_valid), batch),
                lambda: self.quarantine.append(new_records.filter(~is_valid), batch),
            )

    def _fresh(self, rows: DataFrame) -> DataFrame:
        """Return the batch's distinct records not yet in either table, with their ``verdict``."""
        row_count, days, months, hot_users = self._tally(rows)
        incoming = _with_null_safe_key(rows).distinct()
        stored = self._stored_in(days, months)
        accounts = self.accounts
        # For a small batch, prefilter so that only matching records and accounts are shuffled. For
        # a large batch, prefiltering would cost as much as the joins that follow.
        if row_count <= MAX_BROADCAST_KEYS:
            records = incoming.select("record.*")
            stored = _prefilter_by_hash(stored, records, *_RECORD_SCHEMA.names)
            accounts = _prefilter_by_hash(accounts, records, "user_id")
        new_records = incoming.join(
            _with_null_safe_key(stored), incoming.columns, "left_anti"
        ).select("record.*")
        return self._with_verdict(
            new_records,
            accounts,
            create_local_df(self.spark, hot_users, _HOT_USERS_SCHEMA),
        )

    def _tally(self, rows: DataFrame) -> Row:
        """Compute a batch's row count, partitions in both tables and hot users in one pass."""
        with_day = rows.withColumn("day", utc_date("created_at"))
        group_counts = with_day.groupingSets(
            [["user_id"], ["day"]], "user_id", "day"
        ).agg(
            (F.grouping("user_id") == 1).alias("is_day"),
            F.count("*").alias("count"),
            F.min("created_at").alias("created_at"),
        )
        is_day, count = F.col("is_day"), F.col("count")
        hot_user = F.when(
            ~is_day & (count > ROWS_PER_SALT), F.struct(*_HOT_USERS_SCHEMA.names)
        )
        return group_counts.agg(
            sum_or_zero(F.when(is_day, count)),
            F.collect_set(F.when(is_day, self.accepted.partition)),
            F.collect_set(F.when(is_day, self.quarantine.partition)),
            F.slice(F.sort_array(F.collect_list(hot_user), asc=False), 1, MAX_HOT_KEYS),
        ).first()

    def _stored_in(self, days: list[str], months: list[str]) -> DataFrame:
        """Read the given lake and quarantine partitions, compacting them first if fragmented."""
        self.accepted.compact(days, MAX_CHANGES)
        self.quarantine.compact(months, MAX_CHANGES)
        return union_by_name(self.accepted.read(days), self.quarantine.read(months))

    def _with_verdict(
        self, records: DataFrame, accounts: DataFrame, hot_users: DataFrame
    ) -> DataFrame:
        validation_status = (
            F.when(F.isnull("known"), "unknown_user")
            .when(
                F.isnull("created_at") | (F.col("created_at") > self.clock), "bad_time"
            )
            .when(F.zeroifnull("duration") <= 0, "bad_duration")
            .otherwise("ok")
        )
        joined = lookup_join(
            records, accounts, ["user_id"], "left", key_counts=hot_users
        )
        return joined.select(*_RECORD_SCHEMA.names, validation_status.alias("verdict"))

    def result(self) -> DataFrame:
        accepted = self.accepted.read().withColumn("verdict", F.lit("ok"))
        return accepted.unionByName(self.quarantine.read())


class DailyStudyStream(StreamJob):
    """Maintain study totals per school and UTC day, updating past days as late records arrive."""

    _COMBINE = {"records": add, "total_seconds": add, "late_records": add}
    _DAYS = schemas.make_schema(
        school_id=schemas.LONG,
        study_date=schemas.DATE,
        **dict.fromkeys(_COMBINE, schemas.LONG),
    )

    def __init__(self, users: DataFrame, folder: str, late_after: timedelta = DAY):
        super().__init__(folder)
        spark = users.sparkSession
        self.accounts = filter_eligible_users(users)
        self.late_after = late_after
        keys = ["school_id", "study_date"]
        self.days = DatedTable(
            spark, f"{folder}/days", self._DAYS, keys, day="study_date"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_late = elapsed_micros("created_at", "synced_at") > to_micros(self.late_after)
        return stream.filter(F.isnotnull("created_at")).select(
            "user_id",
            "duration",
            utc_date("created_at").alias("study_date"),
            is_late.alias("late"),
        )

    def apply(self, rows: DataFrame, batch: int) -> None:
        day = F.col("study_date")
        increments = (
            rows.groupBy("user_id", day)
            .agg(
                F.count("*").alias("records"),
                sum_or_zero("duration").alias("total_seconds"),
                F.count_if("late").alias("late_records"),
            )
            .join(self.accounts, "user_id")
            .groupBy("school_id", day)
            .agg(*(F.sum(metric).alias(metric) for metric in self._COMBINE))
        )
        accumulate(self.days, increments, self._COMBINE, batch)

    def result(self) -> DataFrame:
        return self.days.read()
