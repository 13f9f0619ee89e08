"""Helpers for running vectorized code in Spark tasks on size-limited batches of text."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[Sequence]

# Intermediate arrays use tens of bytes of memory per byte of text.
SLICE_BYTES = 2 << 20

# Soft limit: Spark includes the row that exceeds it, so longer texts are not truncated.
BATCH_BYTES = 1 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``BATCH_BYTES`` unless a limit is already set.

    By default a batch holds tens of megabytes of text. Each task keeps several copies of it outside
    the executor heap, where Spark neither tracks nor spills them.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def release_memory() -> None:
    """Release freed memory to the OS, since a reused worker would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``. It must yield plain columns in ``schema`` order."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    limit_arrow_batch_size(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            arrays = [
                pa.array(*column)
                for column in zip(columns, arrow_schema.types, strict=True)
            ]
            yield from pa.table(arrays, schema=arrow_schema).to_batches()
        release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each size-limited batch of ``df``, whose ``text`` must be non-null."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, max_bytes)), schema
    )


def slice_batches(batches: Batches, max_bytes: int = SLICE_BYTES) -> Batches:
    """Rebatch rows to at most ``max_bytes`` of ``text``. An oversized row gets its own batch.

    An output batch may span several input batches, so it does not depend on their size.
    """
    pending, remaining_bytes = [], max_bytes
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]))
        start = 0
        while start < len(batch):
            fit_end = (
                np.searchsorted(offsets, offsets[start] + remaining_bytes, "right") - 1
            )
            end = max(fit_end, start if pending else start + 1)
            pending.append(batch.slice(start, end - start))
            remaining_bytes = remaining_bytes - (offsets[end] - offsets[start])
            start = end
            if start < len(batch):
                output_batch = _concat_batches(pending)
                pending = []
                remaining_bytes = max_bytes
                yield output_batch
    if pending:
        yield _concat_batches(pending)


def _concat_batches(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    columns = zip(*(batch.columns for batch in batches))
    return pa.record_batch(
        list(map(pa.concat_arrays, columns)), schema=batches[0].schema
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert an Arrow string array to a list of UTF-8 byte strings."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def split_at_offsets(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of ``data`` sliced between consecutive byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``, given ``offsets`` from ``lengths_to_offsets``."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums
