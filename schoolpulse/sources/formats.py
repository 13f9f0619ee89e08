"""File formats, with options that let text with special characters round-trip unchanged."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

# Multiline CSV files are not splittable, so cap each file at a size that one task can read.
CSV_ROWS_PER_FILE = 500_000


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and the options shared by its readers and writers."""

    name: str
    options: Mapping[str, object] = field(default_factory=dict)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for ``df`` configured with this format and its options."""
        return df.write.format(self.name).options(**self.options)

    def read(
        self, spark: SparkSession, schema: StructType, paths: Sequence[str]
    ) -> DataFrame:
        """Read ``paths`` with the given schema."""
        return (
            spark.read.format(self.name)
            .options(**self.options)
            .schema(schema)
            .load(list(paths))
        )


PARQUET = FileFormat("parquet")
CSV = FileFormat(
    "csv",
    {
        "header": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "encoding": "UTF-8",
        "multiLine": True,
        "lineSep": "\n",
        "escape": '"',
        # The default is the NUL character, which would then be dropped from quoted values.
        "charToEscapeQuoteEscaping": '"',
        "quoteAll": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
        "maxRecordsPerFile": CSV_ROWS_PER_FILE,
    },
)
JSON = FileFormat(
    "json", {"ignoreNullFields": False, "mode": "FAILFAST", "timeZone": "UTC"}
)
TEXT = FileFormat("text", {"wholetext": True})
