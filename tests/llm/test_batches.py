"""Tests for the batch size limits that bound how much text a task holds in memory."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from schoolpulse.llm.batches import SLICE_BYTES, map_partitions, slice_batches


@pytest.mark.parametrize("own_bound", [None, 100_000])
def test_map_partitions_passes_all_rows_in_bounded_batches(spark, own_bound):
    session = spark.newSession()
    if own_bound:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_bound)
    docs = session.range(2000, numPartitions=1).select(
        F.lit("word " * 2000).alias("text")
    )

    def measure_batches(batches):
        return (([len(batch)], [batch.nbytes]) for batch in batches)

    sizes = map_partitions(docs, measure_batches, "texts long, bytes long").collect()
    assert sum(size.texts for size in sizes) == 2000
    assert max(size.bytes for size in sizes) <= (
        2 * own_bound if own_bound else SLICE_BYTES
    )


@pytest.mark.parametrize("rows_per_batch", [1, 2, 3, 100])
def test_slices_are_independent_of_input_batch_size(rows_per_batch):
    expected_slices = [
        ["aa", "", "bbb"],
        ["c"],
        ["a longer text"],
        ["", "dddd"],
        ["ee", "f"],
    ]
    batches = pa.table({"text": sum(expected_slices, [])}).to_batches(rows_per_batch)
    assert [
        chunk["text"].to_pylist() for chunk in slice_batches(iter(batches), 5)
    ] == expected_slices
