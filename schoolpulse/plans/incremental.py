"""Incremental jobs that apply changes to stored tables without a full rebuild."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolpulse import schemas
from schoolpulse.functions.timestamps import format_iso_timestamp, format_path_timestamp
from schoolpulse.operators import changes as edits
from schoolpulse.operators.alerts import ALERT_STATE, merge_alert_state
from schoolpulse.operators.cleaning import clean_schools
from schoolpulse.operators.mart import mart_rows
from schoolpulse.operators.rollups import aggregate_study_by_user
from schoolpulse.operators.snapshots import Snapshots
from schoolpulse.plans import publish
from schoolpulse.plans.stores import Lake, Outputs
from schoolpulse.plans.totals import accumulate, add
from schoolpulse.rules import DEFAULT_RULES, Rules
from schoolpulse.session import run_concurrently, materialize
from schoolpulse.sources.tables import BatchId, KeyedTable, Table


class SchoolMaster:
    """The school master table, maintained by upserts from the change feed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table = KeyedTable(
            spark, f"{folder}/master", edits.EDITED_MASTER, ["school_id"]
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", edits.QUARANTINED_CHANGES, ["change_id"]
        )

    def start_from(self, schools: DataFrame) -> None:
        """Initialize the master table from ``schools`` if it does not exist."""
        if not self.table.exists():
            self.table.replace(edits.build_initial_master(schools))

    def merge(self, changes: DataFrame, batch: BatchId = None) -> None:
        """Upsert valid changes and quarantine invalid ones.

        The result does not depend on how the changes are ordered or batched.
        """
        newer_edits = edits.get_newer_edits(self.table.read(), changes)
        run_concurrently(
            self.spark,
            lambda: self.table.upsert(newer_edits, batch=batch),
            lambda: self.quarantine.upsert(
                edits.find_invalid_changes(changes), batch=batch
            ),
        )


class StudyRollup:
    """The per-school study rollup, updated incrementally from numbered batches of records.

    Sums and counts are added to the stored totals. Distinct user counts are not additive, so a
    second table tracks the users already counted. Earlier batches are never reread.
    """

    _COMBINE = {
        "users_with_study": add,
        "total_duration_seconds": add,
        "timed_records": add,
        "last_study_date": F.greatest,
        "last_batch": F.greatest,
    }
    _TOTALS = schemas.make_schema(
        school_id=schemas.LONG,
        users_with_study=schemas.LONG,
        total_duration_seconds=schemas.LONG,
        timed_records=schemas.LONG,
        last_study_date=schemas.TIMESTAMP,
        last_batch=schemas.INT,
    )
    # One row per user: how many batches they appeared in, and their aggregates from the last one.
    _CONTRIBUTIONS = schemas.make_schema(
        user_id=schemas.LONG,
        school_id=schemas.LONG,
        batches=schemas.INT,
        seconds=schemas.LONG,
        timed_records=schemas.LONG,
        latest=schemas.TIMESTAMP,
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.totals = KeyedTable(spark, f"{folder}/totals", self._TOTALS, ["school_id"])
        self.users = KeyedTable(
            spark, f"{folder}/users", self._CONTRIBUTIONS, ["user_id"]
        )

    def merge(self, users: DataFrame, records: DataFrame, batch: int) -> bool:
        """Merge a batch and return whether it was new. Replay the batch if interrupted."""
        if self.totals.has_batch(batch):
            return False
        contributions = aggregate_study_by_user(users, records).withColumn(
            "batches", F.lit(1)
        )
        accumulate(self.users, contributions, {"batches": add}, batch)
        increments = (
            self.users.upserted_by(batch)
            .groupBy("school_id")
            .agg(
                F.count_if(F.col("batches") == 1).alias("users_with_study"),
                F.sum("seconds").alias("total_duration_seconds"),
                F.sum("timed_records").alias("timed_records"),
                F.max("latest").alias("last_study_date"),
                F.lit(batch).alias("last_batch"),
            )
        )
        accumulate(self.totals, increments, self._COMBINE, batch)
        return True

    def read(self) -> DataFrame:
        """Return the rollup with the highest batch ID that contributed to each school."""
        avg_duration = F.try_divide("total_duration_seconds", "timed_records")
        rollup = self.totals.read().withColumn("avg_duration_seconds", avg_duration)
        return rollup.select(*schemas.STUDY_ROLLUP.names, "last_batch")


def refresh_mart(
    mart: KeyedTable,
    snapshots: Snapshots,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Refresh the stored mart from an updated master and return the action taken per school.

    ``snapshots`` holds the updated master and the rollups from which the mart was built. Only
    schools whose cleaned row or as-of timestamp differs from the stored one are scored and
    upserted. This includes schools whose duplicate flag changes because another school was edited.
    """
    previous_mart = mart.read()
    schools = clean_schools(snapshots.school_master, rules)
    tracked_cols = F.struct(*schemas.CLEAN_SCHOOLS.names[1:], "mart_updated_at")
    incoming = schools.withColumn("mart_updated_at", F.lit(format_iso_timestamp(as_of)))
    diff = materialize(
        incoming.select("school_id", tracked_cols.alias("now"))
        .join(
            previous_mart.select("school_id", tracked_cols.alias("stored")),
            "school_id",
            "full",
        )
        .filter(~F.col("now").eqNullSafe(F.col("stored")))
        .drop("stored")
    )
    upserts = diff.filter(F.isnotnull("now")).select("school_id", "now.*")
    deletes = diff.filter(F.isnull("now"))
    mart.upsert(mart_rows(upserts, snapshots, as_of, rules), deletes)
    return edits.diff_marts(previous_mart, mart.read())


class AlertState:
    """Tracks whether each alert is new, open or resolved across runs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(spark, folder, ALERT_STATE)

    def merge(self, alerts: DataFrame, as_of: datetime) -> None:
        """Merge the alerts from the run at ``as_of``, unless that run was already merged."""
        run_id = format_path_timestamp(as_of)
        if self.table.has_batch(run_id):
            return
        if run_id < (self.table.last_batch() or run_id):
            raise ValueError(
                f"A run after {format_iso_timestamp(as_of)} has been merged already."
            )
        self.table.replace(
            merge_alert_state(self.table.read_or_empty(), alerts, as_of), batch=run_id
        )


def apply_edits(
    changes: DataFrame,
    lake: Lake,
    outputs: Outputs,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Propagate changes since the last extraction to the mart, alerts and digest.

    This is a lightweight refresh between daily runs: it reuses the lake's rollups and reads no
    activity data. Returns the action taken for each school in the mart.
    """
    snapshots = lake.snapshots()
    master = edits.apply_changes(snapshots.school_master, changes)
    actions = refresh_mart(
        outputs.mart, snapshots._replace(school_master=master), as_of, rules
    )
    outputs.mart_csv.replace(outputs.mart.read())
    publish.publish_alerts(outputs, as_of, rules)
    publish.publish_digest(outputs, as_of, rules)
    return actions
