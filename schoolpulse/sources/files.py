"""Parquet source tables, each stored as a ``<table>.parquet`` file or directory."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DateType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from schoolpulse import schemas
from schoolpulse.functions.timestamps import parse_timestamp
from schoolpulse.session import create_local_df
from schoolpulse.sources.folders import Folder

_TIME_TYPES = (StringType, DateType, TimestampNTZType)


class SchemaMismatch(ValueError):
    """Raised when an expected column is missing or has an incompatible type."""


def conform_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select and cast columns to match ``schema``, or raise ``SchemaMismatch``.

    Column matching is case-insensitive. Dates, timezone-naive timestamps and timestamp strings
    are parsed as UTC, and invalid values become null. Casts between numeric types convert NaN to
    null. Any atomic type can be cast to string.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    if missing := [name for name in schema.names if name not in source_types]:
        raise SchemaMismatch(f"{table} lacks the columns {', '.join(missing)}")
    return df.select(
        *(
            _cast_field(field, source_types[field.name], table).alias(field.name)
            for field in schema
        )
    )


def _cast_field(field: StructField, source_type: DataType, table: str) -> Column:
    column = F.col(field.name)
    target_type = field.dataType
    if source_type == target_type:
        return column
    if target_type == schemas.TIMESTAMP and isinstance(source_type, _TIME_TYPES):
        return parse_timestamp(column.cast("string"))
    if isinstance(target_type, NumericType) and isinstance(source_type, NumericType):
        return F.when(~F.isnan(column), column).cast(target_type)
    if source_type == NullType() or (
        target_type == schemas.STRING and isinstance(source_type, AtomicType)
    ):
        return column.cast(target_type)
    raise SchemaMismatch(
        f"{table}.{field.name} is {source_type.simpleString()}, not {target_type.simpleString()}"
    )


@dataclass(frozen=True)
class FileSource:
    """Reader for the Parquet source tables in a directory."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read a table lazily with its declared schema, skipping schema inference."""
        return self.spark.read.schema(schemas.SOURCES[table]).parquet(self._path(table))

    def read_or_empty(self, table: str) -> DataFrame:
        """Read an optional table, returning an empty DataFrame if it does not exist."""
        if Folder(self.spark, self.folder).holds(f"{table}.parquet"):
            return self.read(table)
        return create_local_df(self.spark, [], schemas.SOURCES[table])

    def read_checked(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read a table, validate its columns and cast them to the expected schema."""
        raw_df = self.spark.read.parquet(self._path(table))
        return conform_to_schema(raw_df, schema or schemas.SOURCES[table], table)

    def open(self) -> Callable[[str], DataFrame]:
        """Return a memoized table reader for a single extraction run."""
        return cache(
            lambda table: self.read_checked(table, schemas.EXTRACTED_SOURCES[table])
        )

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
