"""Deduplicate passages across documents using MinHash LSH on paragraphs.

Paragraphs that collide in a band are verified by the exact Jaccard similarity of their shingles.
Verified pairs form connected components, and each component is kept only in its first document.

Paragraph matching misses passages embedded in a longer paragraph or split over short lines. To
catch these, every sliding window of ``min_words`` words is also hashed with a single band, and
colliding windows are verified by exact word match.

Detection never shuffles full texts, only keys and the distinct passages that collide.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolpulse.llm.batches import (
    Batches,
    Columns,
    as_bytes,
    map_partitions,
    slice_batches,
)
from schoolpulse.llm.frames import (
    DOCUMENT,
    join_lookup,
    document_key,
    stored,
    text_or_empty,
    join_findings,
)
from schoolpulse.llm.groups import find_connected_components
from schoolpulse.llm.minhash import Banding, hash_runs, find_window_runs
from schoolpulse.llm.spans import merge_spans, remove_spans
from schoolpulse.llm.words import WHITESPACE_CLASS, Words, shingle_hashes
from schoolpulse.operators.skew import lookup_join, with_group_aggregates

# Shingle size for window keys, long enough that chance matches are very rare.
_WINDOW_SHINGLE_WORDS = 13

_PASSAGE_SCHEMA = f"document {DOCUMENT}, start int, end int, is_paragraph boolean, digest long, keys array<long>"
_COMPARISON_SCHEMA = "key long, tile long, digest long, root long"
_COMPARISON_ROWS_PER_BATCH = 50_000


@dataclass(frozen=True)
class PassageRules:
    """Configuration for duplicate passage detection.

    Each line is a paragraph, and words are split on ASCII whitespace. Passages shorter than
    ``min_words`` are never removed. ``recall`` is the probability of detecting a paragraph pair at
    exactly the ``similarity`` threshold. ``tile_size`` limits how many paragraphs are compared
    together and does not affect the result.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.995
    tile_size: int = 256

    def __post_init__(self) -> None:
        if self.min_words < max(self.shingle_words, 2):
            raise ValueError(
                "A passage needs at least two words and one whole shingle."
            )


def find_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return a materialized table of each ``document`` with ``spans`` duplicated from earlier ones.

    Documents are ordered by ``doc_id``, nulls first, with ties broken by text hash. All occurrences
    of a passage are kept in the first document containing it and marked for removal in later ones.
    Rows with the same id and text count as one document. Null, empty and short texts have no
    passages, and long texts are not truncated. Other columns are ignored, and empty input gives
    empty output. Exact matches are detected by comparing 64-bit hashes.
    """
    collisions = _find_bucket_collisions(stored(_extract_passages(docs, rules)))
    candidates = _find_candidate_passages(collisions)
    passage_texts = _extract_passage_texts(docs, candidates)
    edges = _link_similar_paragraphs(
        candidates.filter("is_paragraph"), passage_texts, rules
    )
    roots = find_connected_components(edges).toDF("digest", "root")

    occurrences = join_lookup(collisions, roots, "digest", "left").select(
        "document", "start", "end", F.coalesce("root", "digest").alias("group")
    )
    windows = _explode_windows(
        passage_texts.filter(~F.col("is_paragraph")), rules.min_words
    )
    duplicates = _find_later_duplicates(occurrences).unionByName(
        _expand_to_all_occurrences(_find_later_duplicates(windows), collisions)
    )
    spans = duplicates.groupBy("document").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return stored(spans.withColumn("spans", merge_spans(F.col("spans"))))


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove the spans found by ``find_repeated_passages`` from ``docs``.

    All columns are preserved. Documents left with no words after removal are dropped, and
    documents without duplicate spans are unchanged.
    """
    return remove_spans(docs, find_repeated_passages(docs, rules), WHITESPACE_CLASS)


def _extract_passages(docs: DataFrame, rules: PassageRules) -> DataFrame:
    """Extract every long paragraph and window run, with its position, digest and band keys."""
    banding = Banding.tuned(rules.similarity, rules.recall)
    window_shingle_words = min(_WINDOW_SHINGLE_WORDS, rules.min_words)

    def hash_paragraphs(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        line_offsets = words.line_bounds()
        is_long = np.diff(line_offsets) >= rules.min_words
        starts = line_offsets[:-1][is_long]
        ends = line_offsets[1:][is_long]
        shingles = shingle_hashes(hashes, rules.shingle_words)
        return (
            starts,
            ends,
            banding.keys(shingles, starts, ends - starts - rules.shingle_words + 1),
        )

    def generate_passages(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            words = Words(as_bytes(batch["text"]))
            hashes = words.hashes()
            runs = find_window_runs(
                words, hashes, rules.min_words, window_shingle_words
            )
            passage_types = (
                (True, banding.bands, hash_paragraphs(words, hashes)),
                (False, 1, runs),
            )
            for is_paragraph, bands, (starts, ends, keys) in passage_types:
                doc_index = np.searchsorted(words.bounds, starts, "right") - 1
                yield (
                    batch["document"].take(doc_index),
                    starts - words.bounds[doc_index],
                    ends - words.bounds[doc_index],
                    np.full(len(starts), is_paragraph),
                    hash_runs(hashes, starts, ends, seed=int(is_paragraph)).view(
                        np.int64
                    ),
                    pa.FixedSizeListArray.from_arrays(
                        keys.ravel().view(np.int64), bands
                    ),
                )

    return map_partitions(
        docs.select(document_key(), text_or_empty()), generate_passages, _PASSAGE_SCHEMA
    )


def _find_bucket_collisions(passages: DataFrame) -> DataFrame:
    """Return one row per passage and band ``key``, for keys shared by multiple passages."""
    exploded_df = passages.withColumn("key", F.explode("keys")).drop("keys")
    shared_keys = stored(exploded_df.groupBy("key").count().filter(F.col("count") > 1))
    return stored(
        lookup_join(
            exploded_df, shared_keys.select("key"), ["key"], "left_semi", shared_keys
        )
    )


def _find_candidate_passages(collisions: DataFrame) -> DataFrame:
    """Return the ``first`` occurrence of each passage in buckets with multiple distinct passages.

    A bucket's ``pivot`` is its most frequent passage. Buckets with identical members are
    deduplicated.
    """
    buckets = (
        collisions.groupBy("key", "digest")
        .count()
        .groupBy("key")
        .agg(
            F.count("*").alias("size"),
            F.max(F.struct("count", "digest"))["digest"].alias("pivot"),
            F.bit_xor("digest").alias("members"),
        )
        .filter(F.col("size") > 1)
        .groupBy("size", "pivot", "members")
        .agg(F.min("key").alias("key"))
    )
    return stored(
        join_lookup(collisions, stored(buckets.drop("members")), "key")
        .groupBy("key", "size", "pivot", "digest", "is_paragraph")
        .agg(F.min(F.struct("document", "start", "end")).alias("first"))
    )


def _extract_passage_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract the ``text`` of each candidate passage, normalizing whitespace to single spaces."""
    passage = F.struct("digest", "is_paragraph", "first.start", "first.end")
    passages_by_doc = candidates.groupBy("first.document").agg(
        F.collect_set(passage).alias("passages")
    )
    words = F.regexp_extract_all("row.text", F.lit(f"[^{WHITESPACE_CLASS}]+"), 0)

    def add_text(passage: Column) -> Column:
        passage_words = F.slice(
            "words", passage["start"] + 1, passage["end"] - passage["start"]
        )
        return passage.withField("text", F.array_join(passage_words, " "))

    return stored(
        join_findings(docs.select("doc_id", "text"), stored(passages_by_doc), "inner")
        .select("document", "passages", F.explode(F.array(words)).alias("words"))
        .select("document", F.inline_outer(F.transform("passages", add_text)))
        .distinct()
    )


def _explode_windows(runs: DataFrame, window_size: int) -> DataFrame:
    """Explode runs into windows, with run-relative offsets and a content hash as ``group``."""
    words = F.col("words")
    starts = F.sequence(F.lit(1), F.size(words) - window_size + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, window_size))
    )
    return (
        runs.select("document", "digest", F.split("text", " ").alias("words"))
        .select(
            "document", "digest", F.posexplode_outer(hashes).alias("start", "group")
        )
        .withColumn("end", F.col("start") + window_size)
    )


def _find_later_duplicates(passages: DataFrame) -> DataFrame:
    """Return the passages whose ``group`` also occurs in an earlier document."""
    aggregates = [F.min("document").alias("first"), F.max("document").alias("last")]
    in_multiple_docs = F.col("first") != F.col("last")
    annotated_df = with_group_aggregates(
        passages, ["group"], aggregates, "document", in_multiple_docs
    )
    return annotated_df.filter(F.col("document") > F.col("first")).drop(
        "group", "first", "last"
    )


def _expand_to_all_occurrences(windows: DataFrame, collisions: DataFrame) -> DataFrame:
    """Map ``windows`` to spans in every occurrence of their run, not just the one that was hashed."""
    runs = windows.groupBy("digest").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    run_spans = stored(runs.withColumn("spans", merge_spans(F.col("spans"))))
    occurrences = join_lookup(
        collisions.select("document", "start", "digest"), run_spans, "digest"
    )
    span_cols = (
        (F.col("start") + F.col("span")[field]).alias(field)
        for field in ("start", "end")
    )
    return occurrences.withColumn("span", F.explode("spans")).select(
        "document", *span_cols
    )


def _link_similar_paragraphs(
    candidates: DataFrame, passage_texts: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return verified edges connecting all similar paragraphs that share a bucket.

    Large buckets are hash-partitioned into tiles, with the pivot replicated to each tile. This
    resolves a large cluster of near-duplicates in one pass. A second pass compares paragraphs that
    are not connected to the pivot against the other tiles.
    """
    digest = F.col("digest")
    pivot = F.col("pivot")
    num_tiles = F.col("tiles")
    base_tile = F.pmod(digest, num_tiles)
    all_tiles = F.sequence(F.lit(0), num_tiles - 1)
    tiled_df = candidates.select(
        "key", digest, pivot, F.ceil(F.col("size") / rules.tile_size).alias("tiles")
    )
    target_tiles = F.when(digest == pivot, all_tiles).otherwise(F.array(base_tile))
    first_pass = stored(
        _compare_within_tiles(
            tiled_df.withColumn("tile", F.explode(target_tiles)), passage_texts, rules
        )
    )
    edges = first_pass.select(digest, "root")
    multi_tile_df = tiled_df.filter((num_tiles > 1) & (digest != pivot))
    if multi_tile_df.isEmpty():
        return edges.filter(digest != F.col("root"))

    is_unmatched = F.col("root") != pivot
    num_blocks = F.ceil(F.count_if(is_unmatched) / rules.tile_size).alias("parties")
    compared_df = multi_tile_df.withColumn("tile", base_tile).join(
        first_pass, ["key", "tile", "digest"]
    )
    unresolved_df = with_group_aggregates(
        compared_df, ["key"], [num_blocks], "digest"
    ).filter(F.col("parties") > 0)
    # Hash unmatched paragraphs into blocks, and create a tile for each (block, original tile) pair.
    block_id = F.pmod(F.xxhash64(digest), F.col("parties"))
    replica_tiles = F.transform(
        F.sequence(F.lit(0), F.col("parties") - 1), lambda n: n * num_tiles + base_tile
    )
    probe_tiles = F.transform(all_tiles, lambda tile: block_id * num_tiles + tile)
    target_tiles = F.when(
        is_unmatched, F.array_union(replica_tiles, probe_tiles)
    ).otherwise(replica_tiles)
    second_pass = _compare_within_tiles(
        unresolved_df.withColumn("tile", F.explode_outer(target_tiles)),
        passage_texts,
        rules,
    )
    return edges.unionByName(second_pass.select(digest, "root")).filter(
        digest != F.col("root")
    )


def _compare_within_tiles(
    tiled_df: DataFrame, passage_texts: DataFrame, rules: PassageRules
) -> DataFrame:
    """Cluster the paragraphs within each tile and label each with its cluster's ``root``."""

    def assign_roots(batches: Batches) -> Iterator[tuple]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for (key, tile, pivot), tile_rows in groupby(rows, lambda row: row[:3]):
            shingles = {
                row[3]: _build_shingles(row[4], rules.shingle_words)
                for row in tile_rows
            }
            for cluster in _cluster_by_jaccard(shingles, rules.similarity):
                root = pivot if pivot in cluster else min(cluster)
                yield from ((key, tile, digest, root) for digest in cluster)

    def compare_partition(batches: Batches) -> Iterator[Columns]:
        return (
            list(zip(*rows))
            for rows in batched(assign_roots(batches), _COMPARISON_ROWS_PER_BATCH)
        )

    with_text_df = tiled_df.join(
        passage_texts.filter("is_paragraph").select("digest", "text"), "digest"
    )
    partitioned_df = with_text_df.select(
        "key", "tile", "pivot", "digest", "text"
    ).repartition("key", "tile")
    return map_partitions(
        partitioned_df.sortWithinPartitions("key", "tile"),
        compare_partition,
        _COMPARISON_SCHEMA,
    )


def _build_shingles(text: str, shingle_words: int) -> set[str]:
    words = text.split(" ")
    return set(map(" ".join, zip(*(words[offset:] for offset in range(shingle_words)))))


def _cluster_by_jaccard(
    shingles: dict[int, set[str]], threshold: float
) -> list[list[int]]:
    """Group shingle sets into connected components by exact Jaccard similarity.

    Each set is represented as its symmetric difference from the shingles found in a majority of
    sets. This preserves pairwise distances and makes near-duplicates cheap to compare.
    """
    counts = Counter(chain.from_iterable(shingles.values()))
    majority_shingles = {
        shingle for shingle, count in counts.items() if 2 * count > len(shingles)
    }
    deltas = {
        digest: shingle_set ^ majority_shingles
        for digest, shingle_set in shingles.items()
    }

    def is_similar(left: int, right: int) -> bool:
        total_size = len(shingles[left]) + len(shingles[right])
        distance = len(deltas[left] ^ deltas[right])
        return (total_size - distance) / (total_size + distance) >= threshold

    clusters: list[list[int]] = []
    for digest in sorted(shingles, key=lambda digest: len(deltas[digest])):
        matched, unmatched = [], []
        for cluster in clusters:
            (
                matched
                if any(is_similar(digest, member) for member in cluster)
                else unmatched
            ).append(cluster)
        clusters = [[*chain.from_iterable(matched), digest], *unmatched]
    return clusters
