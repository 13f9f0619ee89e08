"""Near-duplicate detection using SimHash and a meet-in-the-middle neighbour search.

Two fingerprints within a given Hamming radius share a bit-flipped variant halfway between them.
Each distinct fingerprint therefore emits all variants within half the radius, and the variant is
used as the shuffle key. The number of fingerprints per variant is bounded by the size of the
Hamming ball, so there are no hot keys regardless of how often a text is duplicated.
"""

import math
from itertools import batched, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.llm.batches import Columns, as_bytes, map_texts
from schoolpulse.llm.frames import (
    DOCUMENT,
    join_lookup,
    document_key,
    stored,
    text_or_empty,
    join_findings,
)
from schoolpulse.llm.groups import find_connected_components

BITS, SEED = 64, 42

# Limits the hash table size in each join task.
_VARIANTS_PER_TASK = 400_000

# Per-batch bit counts must fit in a uint16.
_SHINGLES_PER_STEP = 60_000


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint``, ``component_id`` and ``group_size``.

    Documents are linked if their fingerprints differ in at most ``radius`` bits, with no false
    negatives. ``component_id`` is the lowest ``doc_id`` in the document's connected component.
    ``group_fingerprint`` is a representative fingerprint that identifies the group even when ids
    are not unique.

    Null, empty and blank texts have fingerprint zero and are linked like any other text. Texts are
    never truncated, and duplicate rows are retained. ``component_id`` ignores null ids and is null
    only if all ids in the group are. Other columns are ignored, and empty input gives empty output.
    """

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        values = [fingerprint(text, shingle_words) for text in as_bytes(batch["text"])]
        return batch["document"], np.array(values, np.uint64).view(np.int64)

    texts = docs.select(document_key(), text_or_empty())
    fingerprints = stored(
        map_texts(texts, hash_batch, f"document {DOCUMENT}, fingerprint long")
    )
    roots = find_connected_components(
        find_similar_fingerprints(fingerprints, radius)
    ).toDF("fingerprint", "root")
    members = join_lookup(fingerprints, roots, "fingerprint", "left").select(
        "document", "fingerprint", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = members.groupBy("root").agg(
        F.min("document.doc_id").alias("lowest"), F.count("*").alias("size")
    )
    return join_lookup(
        members, stored(groups.filter(F.col("size") > 1)), "root", "left"
    ).select(
        "document",
        "fingerprint",
        F.coalesce("lowest", "document.doc_id").alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        F.col("root").alias("group_fingerprint"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep one row of ``docs`` per ``find_near_duplicate_groups`` group, preserving all columns.

    The row with the lowest id is kept (nulls last), with ties broken by text hash.
    """
    duplicates = find_near_duplicate_groups(docs, shingle_words, radius).filter(
        F.col("group_size") > 1
    )
    sort_key = F.struct(F.col("document.doc_id").isNull(), "document")
    canonical = duplicates.groupBy("group_fingerprint").agg(
        F.min_by("document", sort_key).alias("first")
    )
    key_counts = (
        join_lookup(duplicates, stored(canonical), "group_fingerprint")
        .groupBy("document", (F.col("document") == F.col("first")).alias("stays"))
        .count()
    )
    # Only rows with the same id and text need a shuffle, since their keys are identical.
    dedup_keys = stored(key_counts.filter(~F.col("stays") | (F.col("count") > 1)))
    unique_docs = join_findings(docs, dedup_keys, "left_anti")
    repeated_keys = dedup_keys.filter("stays")
    if repeated_keys.isEmpty():
        return unique_docs.select("row.*")
    deduplicated = join_findings(docs, repeated_keys, "left_semi").dropDuplicates(
        ["document"]
    )
    return unique_docs.unionByName(deduplicated).select("row.*")


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash of a text: the bits set in more than half of its shingle hashes.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    for batch in batched(hashes, _SHINGLES_PER_STEP):
        bits = np.unpackbits(np.frombuffer(b"".join(batch), np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        n_shingles += len(batch)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes())


def find_similar_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return distinct fingerprint pairs verified to be within Hamming distance ``radius``.

    The result is a subset of all such pairs with the same connected components. Fingerprints that
    share a variant are paired only with the one nearest to it. Pairs whose masks flip a common bit
    are skipped, because they also share a closer variant.
    """
    inner_masks = _bit_flip_masks(range(BITS), *range(radius // 2 + 1))
    # At an odd radius, one fingerprint in a pair needs an extra bit flip. Their popcounts then
    # differ in parity, and most differing bits lie in one half of the word, so it is enough to
    # apply the larger masks to the lower half for even parity and the upper half for odd parity.
    halves = (range(BITS // 2), range(BITS // 2, BITS))
    lower_masks, upper_masks = (
        _bit_flip_masks(half, radius // 2 + 1) if radius % 2 else [] for half in halves
    )
    signed_masks = np.array(inner_masks + lower_masks + upper_masks, np.uint64).view(
        np.int64
    )
    masks = F.expr(f"array({', '.join(f'{mask}L' for mask in signed_masks)})")

    fp, mask_id = F.col("fingerprint"), F.col("way")
    inner_mask_ids = F.sequence(F.lit(0), F.lit(len(inner_masks) - 1))
    all_mask_ids = F.sequence(F.lit(0), F.lit(len(signed_masks) - 1))
    even_mask_ids = F.slice(all_mask_ids, 1, len(inner_masks + lower_masks))
    odd_mask_ids = F.concat(inner_mask_ids, F.array_except(all_mask_ids, even_mask_ids))
    probe_mask_ids = F.when(F.bit_count(fp) % 2 == 0, even_mask_ids).otherwise(
        odd_mask_ids
    )

    min_partitions = math.ceil(
        fingerprints.count() * len(inner_masks) / _VARIANTS_PER_TASK
    )
    n_partitions = max(
        min_partitions, fingerprints.sparkSession.sparkContext.defaultParallelism
    )
    distinct_fps = fingerprints.select(fp).distinct().repartition(n_partitions, fp)
    variant = fp.bitwiseXOR(masks[mask_id])
    inner_variants, probe_variants = (
        distinct_fps.select(fp, F.explode(mask_ids).alias("way"))
        .repartition(n_partitions, variant)
        .select(fp, mask_id, variant.alias("variant"))
        for mask_ids in (inner_mask_ids, probe_mask_ids)
    )
    nearest = inner_variants.groupBy("variant").agg(F.min(mask_id).alias("shortest"))
    nearest_mask = masks[F.col("shortest")]
    return (
        probe_variants.join(nearest.hint("shuffle_hash"), "variant")
        .filter(
            (mask_id != F.col("shortest"))
            & (masks[mask_id].bitwiseAND(nearest_mask) == 0)
        )
        .select(fp, F.col("variant").bitwiseXOR(nearest_mask).alias("other"))
        .select(
            F.least(fp, "other").alias("one"), F.greatest(fp, "other").alias("other")
        )
        .distinct()
        .filter(F.bit_count(F.col("one").bitwiseXOR(F.col("other"))) <= radius)
    )


def _bit_flip_masks(positions: range, *bit_counts: int) -> list[int]:
    """Return every mask over ``positions`` whose number of set bits is in ``bit_counts``."""
    subsets = (bits for count in bit_counts for bits in combinations(positions, count))
    return [sum(1 << bit for bit in bits) for bits in subsets]
