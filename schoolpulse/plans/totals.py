"""Helpers for merging a batch's partial aggregates into stored totals."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolpulse.session import cached
from schoolpulse.sources.tables import BatchId, DatedTable, KeyedTable

CombineFn = Callable[[Column, Column], Column]
TotalsTable = KeyedTable | DatedTable

# Each key is a few IDs and dates, so this limits the broadcast to tens of megabytes.
MAX_BROADCAST_KEYS = 500_000


def add(left: Column, right: Column) -> Column:
    """Add two partial sums with SQL ``sum`` semantics: null only if both are null."""
    return F.coalesce(left + right, left, right)


def accumulate(
    table: TotalsTable,
    increments: DataFrame,
    combiners: Mapping[str, CombineFn],
    batch: BatchId,
) -> None:
    """Upsert one row per key, merging the columns in ``combiners`` with their stored values.

    A ``batch`` that has already been applied is skipped.
    """
    if table.has_batch(batch):
        return
    if not table.exists():
        table.upsert(increments, batch=batch)
        return
    totals = {
        name: merge(F.col(name), F.col("_before")[name])
        for name, merge in combiners.items()
    }
    with cached(increments):
        stored = _read_affected_rows(table, increments)
        previous = stored.select(*table.keys, F.struct(*combiners).alias("_before"))
        table.upsert(
            increments.join(previous, table.keys, "left").withColumns(totals),
            batch=batch,
        )


def _read_affected_rows(table: TotalsTable, increments: DataFrame) -> DataFrame:
    """Read the rows a batch may update, to avoid shuffling a large table for a small batch."""
    if isinstance(table, DatedTable):
        key_count, partition_dates = increments.agg(
            F.count("*"), F.collect_set(table.day)
        ).first()
        stored = table.read(partition_dates)
    else:
        key_count = increments.count()
        stored = table.read()
    if key_count <= MAX_BROADCAST_KEYS:
        stored = stored.join(
            F.broadcast(increments.select(*table.keys)), table.keys, "left_semi"
        )
    return stored
