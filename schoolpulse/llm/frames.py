"""DataFrame helpers for document keys, materializing intermediate tables and lookup joins."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolpulse.operators.skew import lookup_join
from schoolpulse.session import new_scratch_folder

DOCUMENT = "struct<doc_id: long, text_hash: long>"

# A table is broadcast only if its measured size is within both limits.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 16 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows can be megabytes in size, so Parquet must check its buffer sizes often to limit memory use.
_PARQUET_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Build the ``document`` key, which distinguishes texts even with a null or duplicate ``doc_id``.

    Rows with the same id and text count as one document. Keys sort by id, nulls first.
    """
    return (
        F.struct(doc_id(), F.xxhash64(text_or_empty())).cast(DOCUMENT).alias("document")
    )


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared scratch storage, so they survive executor loss."""
    spark = rows.sparkSession
    path = new_scratch_folder(spark, "corpus")
    with _shuffle_cleanup(spark):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table that is materialized by ``stored`` and unique on ``key``.

    A small table is broadcast to avoid shuffling ``rows``. A large one uses a skew-aware shuffle
    join that spreads hot keys across tasks.
    """
    if _is_broadcastable(lookup_df):
        return rows.join(F.broadcast(lookup_df), key, how)
    return lookup_join(rows, lookup_df, [key], how)


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Nest each row of ``docs`` in a ``row`` struct and join materialized findings on ``document``.

    Nesting avoids column name collisions. Only duplicate rows share a join key, so no salting is
    needed when the findings are too large to broadcast.
    """
    nested_df = docs.select(F.struct("*").alias("row"), document_key())
    return nested_df.join(
        F.broadcast(findings) if _is_broadcastable(findings) else findings,
        "document",
        how,
    )


def _is_broadcastable(df: DataFrame) -> bool:
    file_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return file_bytes <= MAX_BROADCAST_BYTES and df.count() <= MAX_BROADCAST_ROWS
