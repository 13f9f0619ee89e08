"""The four school-level snapshots that feed the mart, and the queries that build them."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from schoolpulse.operators import rollups

ReadTable = Callable[[str], DataFrame]

# One query per snapshot. Each takes a function that reads a source table by name.
SNAPSHOT_QUERIES: dict[str, Callable[[ReadTable], DataFrame]] = {
    "school_master": lambda read: read("schools"),
    "user_counts": lambda read: rollups.user_counts(read("app_users")),
    "login_rollup": lambda read: rollups.login_rollup(
        read("app_users"), read("login_records")
    ),
    "study_rollup": lambda read: rollups.study_rollup(
        read("app_users"), read("study_records")
    ),
}


class Snapshots(NamedTuple):
    """The raw snapshots, either stored in a lake or computed on the fly."""

    school_master: DataFrame
    user_counts: DataFrame
    login_rollup: DataFrame
    study_rollup: DataFrame

    @classmethod
    def of_sources(cls, read: ReadTable) -> "Snapshots":
        """Build the snapshots as lazy queries over the source tables."""
        return cls(**{name: query(read) for name, query in SNAPSHOT_QUERIES.items()})
