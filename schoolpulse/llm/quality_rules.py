"""Rule-based quality filtering on document length, repetition and perplexity.

Garbled text has higher perplexity than ordinary prose in the same language, and templated text has
lower perplexity, so each language has both an upper and a lower bound.
"""

import math
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse.llm.batches import Columns, as_bytes, map_texts
from schoolpulse.llm.frames import join_lookup, doc_id, stored, text_or_empty
from schoolpulse.llm.kneser_ney import (
    MAX_BROADCAST_NGRAMS,
    LanguageModel,
    language_or_empty,
    score_frequent_ngrams,
    train_language_model,
)
from schoolpulse.llm.text_statistics import SYMBOLS, TextStatistics

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Histogram bins per unit of log perplexity. Quartiles are exact at this resolution.
_GRID = 200

_METRICS_SCHEMA = (
    "doc_id long, lang string, wording struct<lang: string, low: long, high: int>, "
    f"{' long, '.join(COUNTS)} long, frequent_log_p double, rare array<long>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    Each language's log perplexity bounds extend ``fence`` interquartile ranges beyond its
    quartiles, and at least ``log(margin)``, so that nothing is dropped from a uniform or tiny corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 2.5
    margin: float = 1.05


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: LanguageModel | None = None,
) -> DataFrame:
    """Return each row's ``measure_documents`` metrics and quality filter result.

    If ``model`` is omitted, one is trained on ``docs`` and applied with leave-one-out scoring. It
    also learns any noise that is common in ``docs``, so a model trained on trusted text rejects more.

    ``base_failed`` flags rows with too few words or too many repeated words. The distinct texts
    that pass determine their language's ``lower_bound`` and ``upper_bound``, and are marked
    ``kept`` if they fall within those bounds, inclusive. Null or empty text fails. Every row is
    evaluated regardless of its id, other columns are ignored, and empty input gives empty output.
    """
    model = model or replace(train_language_model(docs), leave_one_out=True)
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    metrics = measure_documents(docs, model).withColumn(
        "base_failed", (n_words < rules.min_words) | is_repetitive
    )
    bounds = stored(
        compute_perplexity_bounds(metrics.filter(~F.col("base_failed")), rules)
    )
    in_bounds = F.col("log_perplexity").between(
        F.col("lower_bound"), F.col("upper_bound")
    )
    passes_rules = ~F.col("base_failed") & F.coalesce(in_bounds, F.lit(False))
    return join_lookup(metrics, bounds, "lang", "left").withColumn("kept", passes_rules)


def measure_documents(
    docs: DataFrame, model: LanguageModel, max_broadcast: int = MAX_BROADCAST_NGRAMS
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``COUNTS`` and per-word ``log_perplexity``.

    ``log_perplexity`` is null for rows with no words. The text itself is never shuffled: frequent
    n-grams are scored against a broadcast of at most ``max_broadcast`` entries, and the rest are
    sent to the model's shards. The result does not depend on this split.
    """
    frequent_ngrams = docs.sparkSession.sparkContext.broadcast(
        model.frequent(max_broadcast)
    )

    def measure_batch(batch: pa.RecordBatch) -> Columns:
        statistics = TextStatistics(as_bytes(batch["text"]))
        return (
            *batch.columns[:-1],
            statistics.words.counts,
            statistics.word_chars(),
            statistics.count(SYMBOLS),
            statistics.duplicate_lines(),
            statistics.repeated_words(),
            *score_frequent_ngrams(batch, frequent_ngrams.value),
        )

    text = text_or_empty()
    text_key = F.struct(
        language_or_empty(), F.xxhash64(text).alias("low"), F.hash(text).alias("high")
    )
    texts = docs.select(doc_id(), language_or_empty(), text_key.alias("wording"), text)
    metrics = stored(map_texts(texts, measure_batch, _METRICS_SCHEMA))
    frequent_ngrams.destroy()

    log_p = F.col("frequent_log_p")
    partially_scored = metrics.filter(F.size("rare") > 0)
    if not partially_scored.isEmpty():
        rare_scores = model.score_rare(
            partially_scored.dropDuplicates(["wording"]), "wording"
        )
        metrics = join_lookup(metrics, stored(rare_scores), "wording", "left")
        log_p += F.coalesce("log_p", F.lit(0))
    log_perplexity = F.try_divide(-log_p, "n_words").alias("log_perplexity")
    return metrics.select("doc_id", "lang", *COUNTS, log_perplexity)


def compute_perplexity_bounds(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``lower_bound`` and ``upper_bound`` per language, counting duplicate texts once."""
    bin_index, n_texts = F.col("step"), F.col("count")
    histogram = (
        metrics.select("lang", "log_perplexity")
        .dropna()
        .distinct()
        .groupBy("lang", F.round(F.col("log_perplexity") * _GRID).alias("step"))
        .count()
    )
    lang_window = Window.partitionBy("lang")
    cdf = F.sum(n_texts).over(lang_window.orderBy(bin_index)) / F.sum(n_texts).over(
        lang_window
    )
    q1, q3 = (
        F.min(F.when(F.col("share") >= q, bin_index / _GRID)) for q in (0.25, 0.75)
    )
    fence_width = F.greatest(rules.fence * (q3 - q1), F.lit(math.log(rules.margin)))
    bounds = (q1 - fence_width).alias("lower_bound"), (q3 + fence_width).alias(
        "upper_bound"
    )
    return histogram.withColumn("share", cdf).groupBy("lang").agg(*bounds)
