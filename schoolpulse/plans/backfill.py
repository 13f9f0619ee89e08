"""Backfill point-in-time snapshots of portfolio engagement and risk."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolpulse.functions.timestamps import to_utc, to_micros
from schoolpulse.operators.history import (
    HISTORICAL_SNAPSHOTS_SCHEMA,
    build_historical_snapshots,
)
from schoolpulse.rules import DEFAULT_RULES, Rules
from schoolpulse.sources.tables import PartitionedTable

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def monthly_as_of_times(end: datetime, months: int) -> list[datetime]:
    """Return the first day of the last ``months`` UTC months up to ``end``, at its time of day."""
    end = to_utc(end)
    end_month = end.year * 12 + end.month - 1
    year_months = (
        divmod(month, 12) for month in range(end_month - months + 1, end_month + 1)
    )
    return [
        end.replace(year=year, month=month + 1, day=1) for year, month in year_months
    ]


class SnapshotArchive:
    """Historical snapshots, stored with one partition per as-of time."""

    def __init__(self, spark: SparkSession, folder: str):
        partition = F.unix_micros("as_of").cast("string")
        self.table = PartitionedTable(
            spark, folder, HISTORICAL_SNAPSHOTS_SCHEMA, partition
        )

    def backfill(
        self,
        schools: DataFrame,
        users: DataFrame,
        activity: DataFrame,
        as_of_times: Sequence[datetime],
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        """Compute snapshots for ``as_of_times`` in one pass and overwrite only their partitions."""
        snapshots = build_historical_snapshots(
            schools, users, activity, as_of_times, rules
        )
        self.table.replace_partitions(snapshots, _partition_values(as_of_times))

    def read(self, as_of_times: Sequence[datetime] | None = None) -> DataFrame:
        """Read the snapshots for ``as_of_times``, or all stored snapshots by default."""
        return self.table.read(
            None if as_of_times is None else _partition_values(as_of_times)
        )


def _partition_values(as_of_times: Sequence[datetime]) -> list[str]:
    return [str(to_micros(to_utc(as_of) - _EPOCH)) for as_of in as_of_times]
