"""Renewal and churn alerts driven by the school master's change stream."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse import schemas
from schoolpulse.functions.timestamps import format_path_timestamp
from schoolpulse.operators.alerts import contract_alert_type, severity
from schoolpulse.operators.cleaning import kept_schools
from schoolpulse.operators.scoring import with_contract_metrics
from schoolpulse.plans.incremental import SchoolMaster
from schoolpulse.rules import DEFAULT_RULES, Rules
from schoolpulse.sources.tables import KeyedTable
from schoolpulse.streaming.job import StreamJob


class RenewalAlertStream(StreamJob):
    """Merge changes into the school master, then upsert or delete the changed schools' alerts."""

    _ALERTS = schemas.make_schema(
        school_id=schemas.LONG,
        alert_type=schemas.STRING,
        severity=schemas.STRING,
        days_to_expire=schemas.LONG,
        last_change_id=schemas.LONG,
    )

    def __init__(
        self,
        schools: DataFrame,
        folder: str,
        as_of: datetime,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(folder)
        spark = schools.sparkSession
        self.schools = schools
        self.as_of = as_of
        self.rules = rules
        self.master = SchoolMaster(spark, folder)
        self.alerts = KeyedTable(spark, f"{folder}/alerts", self._ALERTS, ["school_id"])

    def set_up(self) -> None:
        """Initialize the master if it is missing and recompute all alerts once per new ``as_of``."""
        self.master.start_from(self.schools)
        self.alerts.replace(
            self._alerts_of(self.master.table.read()),
            batch=format_path_timestamp(self.as_of),
        )

    def apply(self, rows: DataFrame, batch: int) -> None:
        self.master.merge(rows, batch)
        updated_schools = self.master.table.upserted_by(batch)
        self.alerts.upsert(
            self._alerts_of(updated_schools), removed=updated_schools, batch=batch
        )

    def _alerts_of(self, master: DataFrame) -> DataFrame:
        return (
            with_contract_metrics(
                kept_schools(master, self.rules), self.as_of, self.rules
            )
            .withColumn("alert_type", contract_alert_type(self.rules))
            .filter(F.isnotnull("alert_type"))
            .withColumn("severity", severity())
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
