"""Detect and remove benchmark passages in training documents using FM-indexes.

The corpus is split into shards of whole documents, each stored as one row of an index table. The
table can be reused for other benchmarks without rereading the texts. Words are delimited by ASCII
punctuation, control characters and spaces, with A-Z lowercased.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.llm.batches import (
    Batches,
    Columns,
    as_bytes,
    map_partitions,
    map_texts,
    lengths_to_offsets,
)
from schoolpulse.llm.fm_index import FMIndex, RankedBits
from schoolpulse.llm.frames import (
    DOCUMENT,
    join_lookup,
    document_key,
    stored,
    text_or_empty,
)
from schoolpulse.llm.spans import SPANS, count_covered_words, merge_spans, remove_spans
from schoolpulse.llm.words import ASCII_SEPARATOR_CLASS, Words, split_normalized_words

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 32 << 20

# Symbol 0 terminates a shard and 1 a document, so matches cannot cross their boundaries.
_DOCUMENT_END, _FIRST_WORD = 1, 2

_SHARDS = (
    f"documents array<{DOCUMENT}>, word_counts array<int>, vocabulary binary,"
    " levels array<binary>, sampled binary, samples binary"
)
_OCCURRENCES = f"document {DOCUMENT}, start int, end int, item_ids array<string>"


def index_corpus(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build and materialize one FM-index per ``shard_bytes`` of text, without shuffling text."""

    def index_shard(shard: pa.RecordBatch) -> Columns:
        words = split_normalized_words(as_bytes(shard["text"]))
        encoded_words = words.values().dictionary_encode()
        symbols = encoded_words.indices.to_numpy() + _FIRST_WORD
        index = FMIndex.of(np.insert(symbols, words.bounds[1:], _DOCUMENT_END))
        return (
            pa.ListArray.from_arrays([0, len(shard)], shard["document"]),
            [words.counts.tolist()],
            [b" ".join(as_bytes(encoded_words.dictionary))],
            [[level.packed for level in index.levels]],
            [index.sampled.packed],
            [index.samples.astype("<i4").tobytes()],
        )

    texts = docs.select(document_key(), text_or_empty())
    return stored(map_texts(texts, index_shard, _SHARDS, shard_bytes))


def find_benchmark_matches(
    shards: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Materialize each contaminated ``document`` with its merged ``spans`` and ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text``. Every n-gram of ``window_words`` words is searched,
    or the whole item if it is shorter. Items without words match nothing. Items with a null id
    contribute spans but are omitted from ``item_ids``, which is deduplicated and sorted as strings.
    The n-grams are broadcast in blocks of about ``block_bytes``, based on their measured size.
    """
    ngrams = stored(_build_benchmark_windows(benchmark, window_words))
    row_bytes = F.octet_length("phrase") + F.octet_length(F.array_join("item_ids", ","))
    num_blocks = max(
        math.ceil((ngrams.agg(F.sum(row_bytes)).first()[0] or 0) / block_bytes), 1
    )
    block_id = F.pmod(F.xxhash64("phrase"), F.lit(num_blocks))
    block_matches = (
        _search_shards(shards, ngrams.filter(block_id == i)) for i in range(num_blocks)
    )
    doc_matches = (
        reduce(DataFrame.unionByName, block_matches)
        .select(
            "document",
            F.struct("start", "end").alias("span"),
            F.explode_outer("item_ids"),
        )
        .groupBy("document")
        .agg(
            F.collect_set("span").alias("spans"), F.collect_set("col").alias("item_ids")
        )
    )
    normalized_cols = {
        "spans": merge_spans(F.col("spans")),
        "item_ids": F.sort_array("item_ids"),
    }
    return stored(doc_matches.withColumns(normalized_cols))


def summarize_contamination(shards: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, item_ids, spans`` for every indexed row.

    Null and empty texts have no words, and long texts are indexed in full. Rows with null or
    duplicate ids are evaluated by their own text. Other columns are ignored, and empty input
    produces empty output.
    """
    indexed_docs = shards.select(F.inline(F.arrays_zip("documents", "word_counts")))
    spans = F.coalesce("spans", F.array().cast(SPANS))
    return join_lookup(
        indexed_docs.toDF("document", "n_words"), matches, "document", "left"
    ).select(
        "document.doc_id",
        F.col("n_words").cast("long"),
        count_covered_words(spans).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        spans.alias("spans"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the words covered by benchmark n-gram matches from ``docs``.

    All columns are kept. Documents that lose all their words are dropped; clean ones are unchanged.
    """
    matches = find_benchmark_matches(index_corpus(docs), benchmark, window_words)
    return remove_spans(docs, matches, ASCII_SEPARATOR_CLASS)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct benchmark n-gram as ``phrase`` with the ``item_ids`` containing it."""
    words = F.regexp_extract_all(
        text_or_empty(), F.lit(f"[^{ASCII_SEPARATOR_CLASS}]+"), 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    ngrams = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window_words), " ")
    )
    return (
        benchmark.select(F.col("item_id").cast("string"), words.alias("words"))
        .select("item_id", F.explode_outer(ngrams).alias("phrase"))
        .filter(F.col("phrase") != "")
        .groupBy("phrase")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _search_shards(shards: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Broadcast one block of n-grams and materialize all their occurrences in the shards."""
    phrases, item_ids = (column.combine_chunks() for column in ngrams.toArrow().columns)
    words = split_normalized_words(as_bytes(phrases))
    sc = shards.sparkSession.sparkContext
    ngram_broadcast = sc.broadcast(
        (words.values().dictionary_encode(), words.bounds, item_ids)
    )

    def search_partition(batches: Batches) -> Iterator[Columns]:
        query_words, ngram_offsets, ngram_item_ids = ngram_broadcast.value
        for shard in (row for batch in batches for row in batch.to_struct_array()):
            vocabulary = Words([shard["vocabulary"].as_py()]).values()
            symbols = pc.add(
                pc.index_in(query_words.dictionary, vocabulary), _FIRST_WORD
            ).fill_null(0)
            doc_offsets = lengths_to_offsets(shard["word_counts"].values.to_numpy() + 1)
            index = FMIndex(
                doc_offsets[-1] + 1,
                [RankedBits(level) for level in shard["levels"].as_py()],
                RankedBits(shard["sampled"].as_py()),
                np.frombuffer(shard["samples"].as_py(), "<i4"),
            )
            ngram_idx, positions = index.find(
                symbols.take(query_words.indices).to_numpy(), ngram_offsets
            )
            doc_idx = np.searchsorted(doc_offsets, positions, "right") - 1
            starts = positions - doc_offsets[doc_idx]
            ends = starts + np.diff(ngram_offsets)[ngram_idx]
            yield shard["documents"].values.take(
                doc_idx
            ), starts, ends, ngram_item_ids.take(ngram_idx)

    occurrences = stored(map_partitions(shards, search_partition, _OCCURRENCES))
    ngram_broadcast.destroy()
    return occurrences
