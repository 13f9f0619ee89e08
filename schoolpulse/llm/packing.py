"""Pack documents into training sequences with sum-of-squares bin packing.

Let ``N(g)`` be the number of open sequences with a gap (remaining capacity) of exactly ``g`` tokens.
Each chunk is assigned to minimise the sum of ``N(g)**2`` (Csirik et al., "On the Sum-of-Squares
Algorithm for Bin Packing", 2006). This keeps gaps of every size available for later chunks to fill
exactly. Since a corpus is finite, chunks are processed longest first, and a new sequence is opened
only when the chunk fits in no open one.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.llm.batches import (
    Batches,
    Columns,
    as_bytes,
    split_at_offsets,
    map_partitions,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_batches,
)
from schoolpulse.llm.encoding import ID_TYPE, Encoder, broadcast_tokenizer
from schoolpulse.llm.frames import doc_id, text_or_empty

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Smaller than the default, because each task also holds the tokenizer and its encoded segments.
_SLICE_BYTES = 512 << 10


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    eos_token_id: int = 0,
    tokenizer_path: str | None = None,
    docs_per_pool: int = 16_384,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    ``eos_token_id`` is appended to each document. Only documents longer than ``capacity`` are
    split: the first chunk holds the remainder and the rest are full. Returns one row per chunk with
    ``doc_id, piece, start, length, ids_crc32, ids, sequence_id, offset``. ``ids`` holds little-endian
    32-bit token ids; if ``keep_ids`` is false, it is dropped and only chunk metadata is shuffled.

    Chunks are hash-partitioned into pools that are packed independently, so the result does not
    depend on input partitioning. A null or empty text yields just the EOS token. Rows with a null
    or duplicate id are packed normally, length ties are broken by id, other columns are ignored,
    and empty input gives empty output.
    """
    chunks = _tokenize_and_chunk(docs, capacity, eos_token_id, tokenizer_path)
    key_cols = ["doc_id", "piece", "start", "length", "ids_crc32"]
    num_pools = max(math.ceil(docs.count() / docs_per_pool), 1)
    partitioned_df = (
        chunks.withColumn("ids_crc32", F.crc32("ids"))
        .select(*key_cols, *(["ids"] if keep_ids else []))
        .withColumn("pool", F.pmod(F.xxhash64(*key_cols), F.lit(num_pools)))
        .repartition("pool")
        .sortWithinPartitions("pool", F.desc("length"), *key_cols)
    )

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def assign_sequences(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current_pool = None
        for batch in batches:
            assignments = []
            for pool, length in zip(*(field.to_pylist() for field in batch.flatten())):
                if pool != current_pool:
                    current_pool = pool
                    sequences = OpenSequences(capacity, first_id=pool << 32)
                assignments.append(sequences.place(length))
            yield pa.array(
                assignments,
                pa.struct({"sequence_id": pa.int64(), "offset": pa.int64()}),
            )

    # Only pool ids and lengths are sent to Python. Assignments depend on preceding rows, so mark
    # the UDF nondeterministic to stop Spark from dropping the sort or pushing a filter below it.
    assignment = assign_sequences.asNondeterministic()(F.struct("pool", "length"))
    return partitioned_df.withColumn("place", assignment).select(
        *partitioned_df.drop("pool").columns, "place.*"
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and each chunk's ``offset``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    sequences = chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select("sequence_id", ids.alias("ids"), "pieces.offset")


class OpenSequences:
    """The partially filled sequences of one pool, indexed by gap (remaining capacity)."""

    def __init__(self, capacity: int, first_id: int = 0):
        self._capacity, self._next_id = capacity, first_id
        self._by_gap: list[list[int]] = [[] for _ in range(capacity)]
        # Change in the sum of squares from adding or removing one sequence at each gap size.
        self._entering = np.minimum(np.arange(capacity), 1.0)
        self._leaving = np.full(capacity + 1, np.inf)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk and return its sequence id and offset. Ties are broken by best fit."""
        cost_deltas = (
            self._leaving[length:] + self._entering[: self._capacity - length + 1]
        )
        best_index = int(cost_deltas.argmin())
        if cost_deltas[best_index] < np.inf:
            gap = best_index + length
            sequence_id = self._by_gap[gap].pop()
            self._recount(gap)
        else:
            gap, sequence_id = self._capacity, self._next_id
            self._next_id += 1
        if gap > length:
            self._by_gap[gap - length].append(sequence_id)
            self._recount(gap - length)
        return sequence_id, self._capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._by_gap[gap])
        self._entering[gap] = 2 * count + 1
        self._leaving[gap] = 1 - 2 * count if count else np.inf


def _tokenize_and_chunk(
    docs: DataFrame, capacity: int, eos_token_id: int, tokenizer_path: str | None
) -> DataFrame:
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def generate_chunks(batches: Batches) -> Iterator[Columns]:
        encoder = Encoder(tokenizer)
        for batch in slice_batches(batches, _SLICE_BYTES):
            encoded = encoder.encode(as_bytes(batch["text"]))
            offsets = encoded.id_bounds[encoded.text_bounds]
            ids = np.insert(encoded.ids, offsets[1:], eos_token_id)
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = (doc_lengths + capacity - 1) // capacity
            doc_index = parent_indices(chunk_counts)
            chunk_index = concat_ranges(0, chunk_counts)
            end = (
                doc_lengths[doc_index]
                - (chunk_counts[doc_index] - 1 - chunk_index) * capacity
            )
            start = np.maximum(end - capacity, 0)
            chunk_bytes = split_at_offsets(
                ids, lengths_to_offsets(end - start) * ID_TYPE.itemsize
            )
            yield batch["doc_id"].take(
                doc_index
            ), chunk_index, start, end - start, chunk_bytes

    return map_partitions(
        docs.select(doc_id(), text_or_empty()), generate_chunks, _CHUNK_SCHEMA
    )
