"""Per-language interpolated modified Kneser-Ney language models, trained with Spark.

Follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling"
(1998). N-grams are built from UTF-8 bytes, so no word is out of vocabulary, and misspelt or
garbled words are scored byte by byte. All n-grams of all texts are counted, without pruning.

An n-gram is encoded as a long: a length marker bit followed by its bytes. The model is a table of
shards, each with a sorted array of hashes. An n-gram's hash maps to its adjusted count, and the
hash of a context's bitwise complement maps to that context's total count and back-off mass.
The shard key is the two bytes before the last, so a whole back-off chain resolves in one shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse.llm.batches import (
    Batches,
    Columns,
    as_bytes,
    map_partitions,
    lengths_to_offsets,
    segment_sums,
    slice_batches,
)
from schoolpulse.llm.frames import join_lookup, stored, text_or_empty
from schoolpulse.llm.words import xxhash64
from schoolpulse.operators.skew import lookup_join

ORDER = 5
NGRAMS_PER_SHARD = 100_000

# Limits the broadcast part of the model to 32 MB. Rarer n-grams are looked up with a join.
MAX_BROADCAST_NGRAMS = 2_000_000

# Start-of-text padding. This byte never occurs in valid UTF-8.
_START_SYMBOL = b"\xff"

# Discounts for counts of 1, 2 and 3+, used when the counts of counts give no valid estimate.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_MAX_PENDING_COUNTS = 1_500_000
_ARRAYS = ("hashes", "counts", "freed")


def language_or_empty() -> Column:
    """Return ``lang`` with nulls replaced by the empty string, treated as a separate language."""
    return F.coalesce("lang", F.lit("")).alias("lang")


@dataclass(frozen=True)
class LanguageModel:
    """Materialized model tables: highest-order ``counts``, ``shards`` and per-language metadata.

    Set ``leave_one_out`` when scoring the training data. Each n-gram is then scored with that
    occurrence excluded from the counts; otherwise unique noise would inflate its own probability.
    """

    counts: DataFrame
    shards: DataFrame
    languages: DataFrame
    leave_one_out: bool = False

    def log_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Compute ``log_p`` of the last byte given its context for distinct ``lang, ngram`` rows."""
        leave_one_out = self.leave_one_out

        def score_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
            probability = _interpolate(
                shard, queries["ngram"].to_numpy(), leave_one_out
            )
            return queries.select(["lang", "ngram"]).append_column(
                "log_p", [np.log(probability)]
            )

        sharded_df = join_lookup(ngrams, self.languages, "lang", "left").select(
            "lang", "ngram", _shard_id()
        )
        cogrouped = sharded_df.groupBy("lang", "shard").cogroup(
            self.shards.groupBy("lang", "shard")
        )
        return cogrouped.applyInArrow(
            score_shard, "lang string, ngram long, log_p double"
        )

    def frequent(
        self, limit: int = MAX_BROADCAST_NGRAMS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collect sorted hashes and log probabilities for up to ``limit`` most frequent n-grams."""
        running_total = F.sum("ngrams").over(Window.orderBy(F.desc("count")))
        # The unpartitioned window is safe: n bytes of text give fewer than sqrt(2n) distinct counts.
        histogram = self.counts.groupBy("count").agg(F.count("*").alias("ngrams"))
        cutoffs = histogram.select(
            F.when(running_total <= limit, F.col("count")).alias("count")
        )
        frequent_df = self.counts.filter(
            F.col("count") >= F.lit(cutoffs.agg(F.min("count")).first()[0])
        )
        scored_df = self.log_probabilities(frequent_df).select(
            F.xxhash64("lang", "ngram"), "log_p"
        )
        hashes, log_p = (column.to_numpy() for column in scored_df.toArrow().columns)
        sort_indices = np.argsort(hashes)
        return hashes[sort_indices], log_p[sort_indices]

    def score_rare(self, rare_df: DataFrame, key: str) -> DataFrame:
        """Sum ``log_p`` per ``key`` over the n-grams that ``score_frequent_ngrams`` left unscored."""
        queries = rare_df.select(key, "lang", F.explode("rare").alias("ngram"))
        scores = stored(
            self.log_probabilities(queries.select("lang", "ngram").distinct())
        )
        scored_df = lookup_join(queries, scores, ["lang", "ngram"])
        return scored_df.groupBy(key).agg(F.sum("log_p").alias("log_p"))


def train_language_model(
    docs: DataFrame, ngrams_per_shard: int = NGRAMS_PER_SHARD
) -> LanguageModel:
    """Train one model per ``lang`` on the full text of every document. Null texts are ignored."""
    partial_counts = map_partitions(
        docs.select(language_or_empty(), text_or_empty()),
        _count_ngrams,
        "lang string, ngram long, count long",
    )
    counts = stored(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    )
    adjusted_counts = counts.withColumn("order", F.lit(ORDER)).unionByName(
        stored(_count_continuations(counts))
    )
    languages = stored(_estimate_discounts(adjusted_counts, ngrams_per_shard))
    shards = join_lookup(
        _build_shards(join_lookup(adjusted_counts, languages, "lang")),
        languages,
        "lang",
    )
    return LanguageModel(counts, stored(shards), languages)


def score_frequent_ngrams(
    batch: pa.RecordBatch, frequent_scores: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each text's total log probability over frequent n-grams, and its unscored n-grams."""
    sums = np.zeros(len(batch))
    rare_ngrams = [None] * len(batch)
    for lang, rows, ngrams, offsets in _ngrams_by_language(batch):
        encoded = pa.array(ngrams).dictionary_encode()
        scores = _lookup_by_hash(
            *frequent_scores,
            _hash_ngrams(lang, encoded.dictionary.to_numpy()),
            missing=np.nan,
        )
        log_p = scores[encoded.indices.to_numpy()]
        missing = np.flatnonzero(np.isnan(log_p))
        log_p[missing] = 0
        sums[rows] = segment_sums(log_p, offsets)
        for row, row_ngrams in zip(
            rows, np.split(ngrams[missing], np.searchsorted(missing, offsets[1:]))
        ):
            rare_ngrams[row] = row_ngrams
    return sums, rare_ngrams


def _interpolate(
    shard: pa.Table, ngrams: np.ndarray, held_out: np.ndarray | bool, order: int = ORDER
) -> np.ndarray:
    """Interpolate probabilities from the last ``order`` bytes, or return uniform ones if no shard."""
    if not order or not len(shard):
        return np.full(len(ngrams), 1 / 256)
    hashes, counts, backoff_masses = (
        shard[name][0].values.to_numpy() for name in _ARRAYS
    )
    discounts = np.array([0, *dict(shard["discounts"][0].as_py())[order]])
    lang = shard["lang"][0].as_py()
    suffix = ngrams % 256**order + 256**order
    observed = _lookup_by_hash(hashes, counts, _hash_ngrams(lang, suffix), missing=0)
    total, mass = _lookup_by_hash(
        hashes,
        np.stack([counts, backoff_masses]),
        _hash_ngrams(lang, ~(suffix >> 8)),
        missing=0,
    )

    count = np.maximum(observed - held_out, 0)
    discount = discounts[np.minimum(count, 3)]
    total = total - observed + count
    mass = mass - discounts[np.minimum(observed, 3)] + discount
    # The lower-order continuation count drops only if this n-gram's sole occurrence is held out.
    backoff_p = _interpolate(shard, ngrams, (observed > 0) & (count == 0), order - 1)
    return np.where(
        total > 0,
        (count - discount + mass * backoff_p) / np.maximum(total, 1),
        backoff_p,
    )


def _ngrams_by_language(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield each language with its row indices, the n-gram ending at each byte, and text offsets."""
    languages = batch["lang"].dictionary_encode()
    padding = _START_SYMBOL * (ORDER - 1)
    for lang_index, lang in enumerate(languages.dictionary.to_pylist()):
        rows = np.flatnonzero(languages.indices.to_numpy() == lang_index)
        texts = [
            text.replace(_START_SYMBOL, b"?")
            for text in as_bytes(batch["text"].take(rows))
        ]
        data = padding.join([_START_SYMBOL * 7, *texts])
        byte_windows = np.ndarray(len(data) - 7, ">i8", data, strides=(1,)).astype(
            np.int64
        )
        in_text = np.frombuffer(data, np.uint8, offset=7) != _START_SYMBOL[0]
        ngrams = byte_windows[in_text] & (256**ORDER - 1) | 256**ORDER
        yield lang, rows, ngrams, lengths_to_offsets([len(text) for text in texts])


def _count_ngrams(batches: Batches) -> Iterator[Columns]:
    """Pre-aggregate a partition's n-gram counts in a bounded buffer, yielding partial counts."""
    pending: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def flush() -> Iterator[Columns]:
        while pending:
            lang, (ngrams, counts) = pending.popitem()
            yield pa.repeat(lang, len(ngrams)), ngrams, counts

    for batch in slice_batches(batches):
        for lang, _, ngrams, _ in _ngrams_by_language(batch):
            ngram_counts = np.unique(ngrams, return_counts=True)
            if lang in pending:
                ngrams, counts = map(np.concatenate, zip(pending[lang], ngram_counts))
                sort_indices = np.argsort(ngrams, kind="stable")
                starts = np.flatnonzero(np.diff(ngrams[sort_indices], prepend=0))
                ngram_counts = ngrams[sort_indices[starts]], np.add.reduceat(
                    counts[sort_indices], starts
                )
            pending[lang] = ngram_counts
        if sum(len(ngrams) for ngrams, _ in pending.values()) > _MAX_PENDING_COUNTS:
            yield from flush()
    yield from flush()


def _count_continuations(counts: DataFrame) -> DataFrame:
    """Count the distinct bytes that precede each lower-order n-gram."""

    def ngram_suffix(order: Column) -> Column:
        length_marker = F.call_function("shiftleft", F.lit(1).cast("long"), 8 * order)
        return (F.col("ngram") % length_marker + length_marker).alias("ngram")

    order = F.col("order")
    return (
        counts.withColumn("order", F.explode(F.sequence(F.lit(1), F.lit(ORDER - 1))))
        .select("lang", order, ngram_suffix(order + 1))
        .distinct()
        .groupBy("lang", order, ngram_suffix(order))
        .count()
    )


def _estimate_discounts(adjusted_counts: DataFrame, ngrams_per_shard: int) -> DataFrame:
    """Compute each language's three discounts per order and its number of shards."""
    count_freq = {k: F.count_if(F.col("count") == k) for k in range(1, 5)}
    scale = F.try_divide(count_freq[1], count_freq[1] + 2 * count_freq[2])
    estimates = (
        k - (k + 1) * scale * F.try_divide(count_freq[k + 1], count_freq[k])
        for k in (1, 2, 3)
    )
    discounts = (
        F.when((estimate > 0) & (estimate < k), estimate).otherwise(fallback)
        for k, estimate, fallback in zip((1, 2, 3), estimates, _FALLBACK_DISCOUNTS)
    )
    return (
        adjusted_counts.groupBy("lang", "order")
        .agg(F.array(*discounts).alias("discounts"), F.count("*").alias("ngrams"))
        .groupBy("lang")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("order", "discounts"))).alias(
                "discounts"
            ),
            F.ceil(F.sum("ngrams") / ngrams_per_shard).alias("shards"),
        )
    )


def _build_shards(adjusted_counts: DataFrame) -> DataFrame:
    count = F.col("count")
    discount = F.col("discount")
    context = F.shiftright("ngram", 8)
    # Orders 1 and 2 (at most 65,792 n-grams) are replicated to every shard of their language.
    all_shards = F.sequence(F.lit(0), F.col("shards") - 1)
    target_shards = F.when(F.col("order") < 3, all_shards).otherwise(
        F.array(_shard_id())
    )
    sharded_df = adjusted_counts.select(
        "lang",
        "ngram",
        count,
        F.col("discounts")[F.col("order")][F.least(count, F.lit(3)) - 1].alias(
            "discount"
        ),
        F.explode(target_shards).alias("shard"),
    )
    context_window = Window.partitionBy("lang", "shard", context)
    totals_df = sharded_df.repartition("lang", "shard").withColumns(
        {
            "total": F.sum(count).over(context_window),
            "freed": F.sum(discount).over(context_window),
            "speaks_for_context": F.col("ngram") == F.min("ngram").over(context_window),
        }
    )

    def build_entry(key: Column, *stats: Column) -> Column:
        fields = zip((F.xxhash64("lang", key), *stats), _ARRAYS, strict=True)
        return F.struct(*(value.alias(name) for value, name in fields))

    ngram_entry = build_entry(F.col("ngram"), count, discount)
    context_entry = build_entry(F.bitwise_not(context), F.col("total"), F.col("freed"))
    entries = F.explode(
        F.array(ngram_entry, F.when(F.col("speaks_for_context"), context_entry))
    )
    return (
        totals_df.select("lang", "shard", entries.alias("entry"))
        .groupBy("lang", "shard")
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .select("lang", "shard", *(f"entries.{name}" for name in _ARRAYS))
    )


def _shard_id() -> Column:
    shard_key = F.shiftright("ngram", 8).bitwiseAND(0xFFFF)
    return F.pmod(F.xxhash64(shard_key), F.col("shards")).alias("shard")


def _hash_ngrams(lang: str, ngrams: np.ndarray) -> np.ndarray:
    """Compute hashes that match Spark's ``xxhash64(lang, ngram)``."""
    return xxhash64(ngrams, xxhash.xxh64_intdigest(lang.encode(), 42)).view(np.int64)


def _lookup_by_hash(
    hashes: np.ndarray, values: np.ndarray, queries: np.ndarray, missing: float
) -> np.ndarray:
    """Look up values by binary search in sorted ``hashes``, defaulting to ``missing``."""
    if not len(hashes):
        return np.full(len(queries), missing, float)
    indices = np.minimum(np.searchsorted(hashes, queries), len(hashes) - 1)
    return np.where(hashes[indices] == queries, values[..., indices], missing)
