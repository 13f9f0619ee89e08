"""Persistent named views over the lake's snapshots.

The catalog is a small table inside the lake, so it needs no metastore and moves with the lake.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from schoolpulse.plans.stores import Lake
from schoolpulse.sources.tables import Table


class LakeCatalog:
    """SQL access to a lake's views, each pinned to its latest snapshot when the catalog is opened.

    Views are registered in an isolated session, where no other temporary views are visible. Raises
    ``MissingTable`` if nothing has been extracted to ``location``.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._session = spark.newSession()
        definitions = Lake(self._session, location).catalog.read().collect()
        for name, folder, schema_ddl in definitions:
            snapshot = Table(
                self._session, f"{location}/{folder}", StructType.fromDDL(schema_ddl)
            )
            snapshot.read().createOrReplaceTempView(name)
        self.views = sorted(definition.view_name for definition in definitions)

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query against the views."""
        return self._session.sql(query)
