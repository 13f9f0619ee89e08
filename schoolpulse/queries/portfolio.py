"""Access to a folder's source tables and the derived tables shared by most reports."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from schoolpulse.operators import cleaning, rollups, scoring
from schoolpulse.operators.activity import activity_log
from schoolpulse.operators.alerts import generate_alerts
from schoolpulse.operators.mart import with_activity, with_user_summary
from schoolpulse.sources.files import FileSource
from schoolpulse.sources.tables import Table

# The default as-of time for reports, and the follow-up time one month later at which changes to
# the school master are evaluated.
DEFAULT_AS_OF = datetime(2026, 3, 1, 12, tzinfo=UTC)
FOLLOW_UP_AS_OF = datetime(2026, 4, 1, 12, tzinfo=UTC)


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


class Portfolio:
    """Lazy views of the school data in a folder, each performing only the joins it needs."""

    def __init__(
        self, spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
    ):
        self.source = FileSource(spark, folder)
        self.as_of = as_of

    def __getitem__(self, table_name: str) -> DataFrame:
        return self.source.read(table_name)

    def kept_schools(self) -> DataFrame:
        """Return the valid schools, meaning those that pass the cleaning rules."""
        return cleaning.kept_schools(self["schools"])

    def contracts(self) -> DataFrame:
        """Return valid schools with their contract metrics, without reading activity data."""
        return scoring.with_contract_metrics(self.kept_schools(), self.as_of)

    def usage(self) -> DataFrame:
        """Return valid schools with their login and study metrics."""
        users = self["app_users"]
        logins = rollups.login_rollup(users, self["login_records"])
        study = rollups.study_rollup(users, self["study_records"])
        return with_activity(self.kept_schools(), logins, study, self.as_of)

    def scored(self) -> DataFrame:
        """Return the mart without the user summary and duplicate flag."""
        return scoring.score(self.usage(), self.as_of)

    def scored_with_users(self) -> DataFrame:
        """Return the mart without the duplicate flag."""
        return with_user_summary(self.scored(), rollups.user_counts(self["app_users"]))

    def alerts(self) -> DataFrame:
        """Return all alerts, including their sort key columns."""
        return generate_alerts(self.scored_with_users(), self.as_of)

    def activity(self) -> DataFrame:
        """Return login and study records up to ``as_of``."""
        return activity_log(self["login_records"], self["study_records"], self.as_of)

    def all_activity(self) -> DataFrame:
        """Return all timestamped login and study records, regardless of ``as_of``."""
        return activity_log(self["login_records"], self["study_records"])
