"""Versioned tables with atomic commits and idempotent batch writes.

Spark's ``overwrite`` mode clears its target before it computes anything, so a failure loses the
existing data. Here each write goes to a new version directory, such as ``00000007-whole``, and is
committed once its ``_SUCCESS`` marker exists. A write may specify a batch ID. The ID is part of
the directory name, so the data and its batch ID are committed atomically.

Nothing is deleted: readers of an older version are unaffected by new writes, and expiring old
versions is left to the storage retention policy. Concurrent writes to a table are not supported.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache
from itertools import chain

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from schoolpulse import schemas
from schoolpulse.session import create_local_df
from schoolpulse.sources.folders import Folder
from schoolpulse.sources.formats import PARQUET, FileFormat

BatchId = int | str | None

# Compact a table or partition once it has accumulated this many incremental writes.
MAX_CHANGES = 16

_WHOLE, _CHANGES = "whole", "changes"
_VERSION_NAME_PATTERN = re.compile(rf"(\d{{8}})-({_WHOLE}|{_CHANGES})(?:-([\w.-]+))?")


class MissingTable(FileNotFoundError):
    """Raised when a table or a requested batch has no committed version."""


@dataclass(frozen=True)
class _Version:
    name: str
    number: int
    kind: str
    batch: str | None


def _parse_versions_desc(names: Iterable[str]) -> list[_Version]:
    matches = filter(
        None, map(_VERSION_NAME_PATTERN.fullmatch, sorted(names, reverse=True))
    )
    return [_Version(match[0], int(match[1]), match[2], match[3]) for match in matches]


class _VersionedTable:
    """Base class for tables stored as a directory of numbered versions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.file_format = file_format

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return any(self._complete_versions())

    def has_batch(self, batch: BatchId) -> bool:
        """Return whether ``batch`` has been committed."""
        return batch is not None and self._version_of(batch) is not None

    def last_batch(self) -> str | None:
        """Return the ID of the latest committed batch, if any."""
        return next(
            filter(None, (version.batch for version in self._complete_versions())), None
        )

    def _attempts(self) -> list[_Version]:
        """List all versions, including uncommitted ones, newest first."""
        return _parse_versions_desc(self.folder.names())

    def _is_complete(self, version: _Version) -> bool:
        return self.folder.holds(f"{version.name}/_SUCCESS")

    def _complete_versions(self) -> Iterator[_Version]:
        return filter(self._is_complete, self._attempts())

    def _version_of(self, batch: BatchId) -> _Version | None:
        attempts = (
            version for version in self._attempts() if version.batch == str(batch)
        )
        return next(filter(self._is_complete, attempts), None)

    def _next_name(self, kind: str, batch: BatchId) -> str:
        number = 1 + max((version.number for version in self._attempts()), default=0)
        name = f"{number:08d}-{kind}" + ("" if batch is None else f"-{batch}")
        if not _VERSION_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"Batch name {batch!r} may hold only letters, digits and . _ -"
            )
        return name

    def _save(self, writer: DataFrameWriter, subdir: str) -> None:
        marker_writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        marker_writer.mode("append").save(self.folder / subdir)

    def _scan(
        self, subdirs: Iterable[str], schema: StructType | None = None
    ) -> DataFrame:
        paths = [self.folder / subdir for subdir in subdirs]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return self.file_format.read(self.spark, schema or self.schema, paths)

    def _missing(self) -> MissingTable:
        return MissingTable(
            f"Nothing is stored in {self.folder.path}; run the job that writes it."
        )


class Table(_VersionedTable):
    """A table in which each write is a full snapshot."""

    def replace(self, df: DataFrame, batch: BatchId = None) -> None:
        """Replace the table's contents with ``df``, unless ``batch`` is already committed."""
        if not self.has_batch(batch):
            writer = self.file_format.writer(df.select(*self.schema.names))
            self._save(writer, self._next_name(_WHOLE, batch))

    def read(self) -> DataFrame:
        """Read the latest snapshot. Later writes do not affect the returned DataFrame."""
        return self.file_format.read(self.spark, self.schema, [self.current_path()])

    def read_or_empty(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has no committed version."""
        return self.read() if self.exists() else self._scan([])

    def current_path(self) -> str:
        """Return the path of the latest full snapshot, for use by external readers."""
        for version in self._complete_versions():
            if version.kind == _WHOLE:
                return self.folder / version.name
        raise self._missing()


class KeyedTable(Table):
    """A merge-on-read table with one row per key that supports upserts and deletes.

    An upsert writes only a delta of changed rows, which readers merge with the latest snapshot.
    After ``max_changes`` upserts the table is compacted to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_changes: float = MAX_CHANGES,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.max_changes = max_changes
        self._change_schema = schemas.make_schema(
            **schemas.get_column_types(schema),
            _sequence=schemas.INT,
            _present=schemas.BOOLEAN,
        )

    def upsert(
        self, df: DataFrame, removed: DataFrame | None = None, batch: BatchId = None
    ) -> None:
        """Delete the keys in ``removed``, then upsert ``df``, in a single atomic commit.

        Keys must not be null. A ``batch`` that is already committed is skipped.
        """
        if self.has_batch(batch):
            return
        _, delta_dirs = self._current_versions()
        changes = df.select(*self.schema.names, F.lit(True).alias("_present"))
        if removed is not None:
            tombstones = removed.select(*self.keys, F.lit(False).alias("_present"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        writer = self.file_format.writer(
            changes.withColumn("_sequence", F.lit(len(delta_dirs)))
        )
        self._save(writer, self._next_name(_CHANGES, batch))
        if len(delta_dirs) + 1 >= self.max_changes:
            self.compact()

    def compact(self) -> None:
        """Rewrite the current rows as a single full snapshot."""
        self.replace(self.read())

    def pending_changes(self) -> int:
        """Return the number of deltas committed since the latest snapshot."""
        return len(self._current_versions()[1])

    def read(self) -> DataFrame:
        """Read the latest snapshot merged with its deltas, unaffected by later writes."""
        snapshot_dirs, delta_dirs = self._current_versions()
        if not delta_dirs:
            return super().read()
        changes = self._scan(delta_dirs, self._change_schema)
        value_columns = [
            name for name in (*self.schema.names, "_present") if name not in self.keys
        ]
        # Within one delta, an upserted row takes precedence over a tombstone for the same key.
        precedence = 2 * F.col("_sequence") + F.col("_present").cast("int")
        merged = (
            changes.groupBy(*self.keys)
            .agg(*(F.max_by(name, precedence).alias(name) for name in value_columns))
            .filter("_present")
            .drop("_present")
        )
        if snapshot_dirs:
            unchanged = self._scan(snapshot_dirs).join(
                changes.select(*self.keys), self.keys, "left_anti"
            )
            merged = merged.unionByName(unchanged)
        return merged.select(*self.schema.names)

    def upserted_by(self, batch: BatchId) -> DataFrame:
        """Return the rows inserted or updated by a committed batch."""
        version = self._version_of(batch)
        if version is None:
            raise MissingTable(
                f"Batch {batch} has not been applied to {self.folder.path}"
            )
        changes = self._scan([version.name], self._change_schema)
        return changes.filter("_present").select(*self.schema.names)

    def _current_versions(self) -> tuple[list[str], list[str]]:
        """Return the directory names of the latest snapshot, if any, and of subsequent deltas."""
        delta_dirs = []
        for version in self._complete_versions():
            if version.kind == _WHOLE:
                return [version.name], delta_dirs
            delta_dirs.append(version.name)
        return [], delta_dirs


class PartitionedTable(_VersionedTable):
    """A table that supports appends, partition overwrites and partition-pruned reads.

    ``partition`` is the partition expression. It must evaluate to a non-null date or path-safe
    string. Data is stored under ``rows/part=<partition>/version=<version>``, so reading a partition
    lists only the versions that modified it. Top-level version directories contain only commit
    markers.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition: Column
    ):
        super().__init__(spark, path, schema)
        self.partition = partition

    def append(self, df: DataFrame, batch: BatchId = None) -> None:
        """Append ``df``, unless ``batch`` is already committed."""
        if not self.has_batch(batch):
            self._write(df, self._next_name(_CHANGES, batch))

    def replace_partitions(self, df: DataFrame, partitions: Iterable[object]) -> None:
        """Overwrite ``partitions`` with ``df``. Those with no rows in ``df`` become empty."""
        self._write(df, self._next_name(_WHOLE, None), partitions)

    def compact(self, partitions: Iterable[object], min_writes: int = 2) -> None:
        """Compact each of ``partitions`` whose data spans at least ``min_writes`` versions."""
        partition_paths = self._current_writes(partitions)
        if fragmented := [
            name for name, paths in partition_paths.items() if len(paths) >= min_writes
        ]:
            self.replace_partitions(self.read(fragmented), fragmented)

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without scanning the others."""
        return self._scan(
            chain.from_iterable(self._current_writes(partitions).values())
        )

    def _current_writes(
        self, partitions: Iterable[object] | None
    ) -> dict[str, list[str]]:
        names = (name.partition("=") for name in self.folder.names("rows"))
        partition_values = {value for column, _, value in names if column == "part"}
        if partitions is not None:
            partition_values &= set(map(str, partitions))
        is_complete = cache(self._is_complete)
        partition_paths = {name: [] for name in sorted(partition_values)}
        listings = self.folder.names_in_each(
            "rows", (f"part={name}" for name in partition_values)
        )
        for partition, paths in partition_paths.items():
            names = listings[f"part={partition}"]
            versions = _parse_versions_desc(
                name.removeprefix("version=") for name in names
            )
            for version in filter(is_complete, versions):
                paths.append(f"rows/part={partition}/version={version.name}")
                if version.kind == _WHOLE:
                    break
        return partition_paths

    def _write(
        self, df: DataFrame, version_name: str, partitions: Iterable[object] = ()
    ) -> None:
        self.folder.make(version_name)
        for partition in partitions:
            self.folder.make(f"rows/part={partition}/version={version_name}")
        with_partition = df.select(*self.schema.names, self.partition.alias("part"))
        # Rebalancing coalesces small partitions into few files and splits large ones across tasks.
        rebalanced = with_partition.hint("rebalance", "part").withColumn(
            "version", F.lit(version_name)
        )
        self._save(
            self.file_format.writer(rebalanced).partitionBy("part", "version"), "rows"
        )
        self.folder.make(f"{version_name}/_SUCCESS")


class DatedTable:
    """A growing history table with one row per key, where the key includes the date column ``day``.

    Upserts are buffered in a small ``recent`` table. After ``max_changes`` upserts they are flushed
    to the date-partitioned ``settled`` table. Only changed partitions are rewritten, and large ones
    are split across several tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        day: str,
        max_changes: int = MAX_CHANGES,
    ):
        self.keys = list(keys)
        self.day = day
        self.max_changes = max_changes
        self.recent = KeyedTable(
            spark, f"{path}/recent", schema, keys, max_changes=math.inf
        )
        self.settled = PartitionedTable(
            spark, f"{path}/settled", schema, F.col(day).cast("string")
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.recent.exists()

    def has_batch(self, batch: BatchId) -> bool:
        """Return whether ``batch`` has been committed."""
        return self.recent.has_batch(batch)

    def upsert(self, df: DataFrame, batch: BatchId = None) -> None:
        """Upsert ``df``, unless ``batch`` is already committed."""
        self.recent.upsert(df.sortWithinPartitions(self.day), batch=batch)
        if self.recent.pending_changes() >= self.max_changes:
            # A crash between the two writes leaves rows in both tables, but reads deduplicate them.
            changed_days = self.recent.read().agg(F.collect_set(self.day)).first()[0]
            self.settled.replace_partitions(self.read(changed_days), changed_days)
            self.recent.replace(self.settled.read([]))

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the given days (all by default). The result is empty before the first write."""
        recent = self.recent.read_or_empty()
        if days is not None:
            recent = recent.filter(F.col(self.day).isin(days))
        unchanged = self.settled.read(days).join(recent, self.keys, "left_anti")
        return recent.unionByName(unchanged)
