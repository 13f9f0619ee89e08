"""Storage layout for the daily jobs: the lake and the output tables."""

from pyspark.sql import DataFrame, SparkSession

from schoolpulse import schemas
from schoolpulse.operators.cleaning import REPORT_SCHEMA
from schoolpulse.operators.digest import digest_schema
from schoolpulse.operators.snapshots import Snapshots
from schoolpulse.rules import DEFAULT_RULES, Rules
from schoolpulse.session import create_local_df
from schoolpulse.sources.files import conform_to_schema
from schoolpulse.sources.formats import CSV, JSON, TEXT
from schoolpulse.sources.tables import KeyedTable, Table


class Lake:
    """The four snapshot tables written by extraction and used to build the mart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.catalog = Table(spark, f"{folder}/catalog", schemas.VIEWS, JSON)
        self.tables = {
            name: Table(spark, f"{folder}/{name}", schema)
            for name, schema in schemas.SNAPSHOTS.items()
        }

    def register_views(self) -> None:
        """Register each snapshot as a temp view of the same name and in the stored catalog.

        If a snapshot does not exist, any temp view with its name is dropped.
        """
        views = []
        for name, table in self.tables.items():
            if table.exists():
                table.read().createOrReplaceTempView(name)
                views.append((name, name, table.schema.toDDL()))
            else:
                self.spark.catalog.dropTempView(name)
        self.catalog.replace(
            create_local_df(self.spark, views, schemas.VIEWS).coalesce(1)
        )

    def read_checked(self, name: str) -> DataFrame:
        """Read a snapshot conformed to its schema. Raises if the table or a column is missing."""
        table = self.tables[name]
        return conform_to_schema(
            self.spark.read.parquet(table.current_path()), table.schema, name
        )

    def snapshots(self) -> Snapshots:
        """Read all four snapshots with schema validation."""
        return Snapshots(**{name: self.read_checked(name) for name in self.tables})


class Outputs:
    """Daily output tables: Parquet for downstream jobs; CSV, JSON and text for external tools."""

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        self.spark = spark
        self.folder = folder
        self.mart = KeyedTable(spark, f"{folder}/mart", schemas.MART, ["school_id"])
        self.survivors = Table(spark, f"{folder}/survivors", schemas.SURVIVORS)
        self.customer_mart = Table(
            spark, f"{folder}/customer_mart", schemas.CUSTOMER_MART
        )
        self.alerts = Table(spark, f"{folder}/alerts", schemas.ORDERED_ALERTS)
        self.mart_csv = Table(spark, f"{folder}/mart_csv", schemas.MART, CSV)
        self.alerts_csv = Table(spark, f"{folder}/alerts_csv", schemas.ALERTS, CSV)
        self.digest = Table(spark, f"{folder}/digest", digest_schema(rules), JSON)
        self.report = Table(spark, f"{folder}/cleaning_report", REPORT_SCHEMA, JSON)
        self.message = Table(spark, f"{folder}/message", schemas.MESSAGE, TEXT)
        self._history_path = f"{folder}/run_history"

    def append_history(self, attempts: DataFrame) -> None:
        """Append one extraction's attempts to the run history as a single file."""
        CSV.writer(attempts.hint("rebalance")).mode("append").save(self._history_path)

    def run_history(self) -> DataFrame:
        """Return the snapshot write attempts from all runs."""
        return CSV.read(self.spark, schemas.RUN_HISTORY, [self._history_path])
