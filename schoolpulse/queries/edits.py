"""Reports on the school master change feed and its downstream effects."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from schoolpulse.operators import changes
from schoolpulse.operators.alerts import generate_alerts
from schoolpulse.operators.mart import build_mart
from schoolpulse.operators.snapshots import Snapshots
from schoolpulse.plans.incremental import AlertState, SchoolMaster, refresh_mart
from schoolpulse.plans.publish import store_mart
from schoolpulse.queries.portfolio import (
    DEFAULT_AS_OF,
    FOLLOW_UP_AS_OF,
    Portfolio,
    write_and_read_back,
)
from schoolpulse.queries.publishing import extract_to_scratch_lake
from schoolpulse.session import new_scratch_folder


def _apply_school_changes(
    snapshots: Snapshots, spark: SparkSession, folder: str
) -> Snapshots:
    change_feed = Portfolio(spark, folder)["school_changes"]
    return snapshots._replace(
        school_master=changes.apply_changes(snapshots.school_master, change_feed)
    )


def parse_contract_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each change's contract dates as UTC timestamps, counting and nulling invalid values."""
    return changes.parse_contract_dates(Portfolio(spark, folder)["school_changes"])


def school_master_upsert(
    spark: SparkSession, folder: str, into: str | None = None
) -> DataFrame:
    """Initialize the school master, upsert the changes and return the stored table."""
    portfolio = Portfolio(spark, folder)
    master = SchoolMaster(spark, into or new_scratch_folder(spark, "master"))
    master.start_from(portfolio["schools"])
    master.merge(portfolio["school_changes"])
    return master.table.read().drop("last_changed_at")


def school_contract_history(
    spark: SparkSession, folder: str, into: str | None = None
) -> DataFrame:
    """Write every version of each school's contract terms and return the stored history."""
    portfolio = Portfolio(spark, folder)
    history = changes.contract_history(
        portfolio["schools"], portfolio["school_changes"]
    )
    return write_and_read_back(
        history, into or new_scratch_folder(spark, "contract-history")
    )


def contract_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily renewals, extensions, shortenings and cancellations in the change feed."""
    portfolio = Portfolio(spark, folder)
    return changes.contract_movements(portfolio["schools"], portfolio["school_changes"])


def incremental_mart_refresh(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write the mart, refresh it from the change feed and return the action taken per school."""
    snapshots, outputs = extract_to_scratch_lake(spark, folder)
    store_mart(snapshots, outputs, as_of)
    return refresh_mart(
        outputs.mart, _apply_school_changes(snapshots, spark, folder), as_of
    )


def alert_state_merge(
    spark: SparkSession,
    folder: str,
    first_run: datetime = DEFAULT_AS_OF,
    second_run: datetime = FOLLOW_UP_AS_OF,
) -> DataFrame:
    """Track alert state (new, open or resolved) across runs before and after the changes."""
    initial, outputs = extract_to_scratch_lake(spark, folder)
    state = AlertState(spark, f"{outputs.folder}/alert_state")
    for as_of, snapshots in (
        (first_run, initial),
        (second_run, _apply_school_changes(initial, spark, folder)),
    ):
        state.merge(generate_alerts(build_mart(snapshots, as_of), as_of), as_of)
    return state.table.read()
