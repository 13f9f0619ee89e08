"""Toxicity scoring with a chain of linear classifiers.

Categories are predicted sequentially. Each model uses a text's words and the probabilities of the
preceding categories as features (Read et al., "Classifier Chains for Multi-label Classification",
2011). During training those probabilities are out-of-fold predictions, so that downstream models
learn how reliable the upstream ones are on unseen text.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolpulse.llm.batches import (
    Columns,
    as_bytes,
    limit_arrow_batch_size,
    map_texts,
    lengths_to_offsets,
    parent_indices,
    release_memory,
    slice_batches,
)
from schoolpulse.llm.frames import stored, text_or_empty
from schoolpulse.llm.linear import minimise, sigmoid
from schoolpulse.llm.words import Words, split_normalized_words

MAX_EXAMPLES = 20_000
MAX_EXAMPLE_BYTES = 100 << 20
MAX_VOCABULARY = 200_000

# A word is selected as a feature for a category if it occurs in at least _MIN_POSITIVES positive
# examples and a likelihood-ratio test finds it overrepresented in them at roughly p < 0.0001.
_MIN_POSITIVES, _MIN_EVIDENCE = 3, 15.0
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class Presence:
    """A sparse binary document-term matrix for ``size`` texts, as (text, word) index pairs."""

    size: int
    texts: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, words: Words, vocabulary: pa.Array) -> "Presence":
        word_ids = pc.index_in(words.values(), vocabulary).fill_null(-1).to_numpy()
        matches = np.flatnonzero(word_ids >= 0)
        pairs = np.sort(
            (np.searchsorted(words.bounds, matches, "right") - 1) << 32
            | word_ids[matches]
        )
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        return cls(len(words.counts), pairs >> 32, pairs & 0xFFFFFFFF)

    def among(self, word_ids: np.ndarray) -> "Presence":
        """Filter to the sorted ``word_ids``, reindexing words by their position in that array."""
        is_selected = np.isin(np.arange(self.words.max(initial=0) + 1), word_ids)
        mask = is_selected[self.words]
        return Presence(
            self.size, self.texts[mask], np.searchsorted(word_ids, self.words[mask])
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of word weights for each text."""
        return np.bincount(self.texts, weights[self.words], self.size)


@dataclass(frozen=True)
class CategoryModel:
    """A logistic regression model for one category.

    ``chain_weights`` holds the intercept, followed by one weight per preceding category.
    """

    words: np.ndarray
    word_weights: np.ndarray
    chain_weights: np.ndarray

    def predict(self, presence: Presence, upstream_probs: np.ndarray) -> np.ndarray:
        scores = presence.among(self.words).sums(self.word_weights)
        return sigmoid(
            scores + self.chain_weights[0] + upstream_probs @ self.chain_weights[1:]
        )


@dataclass(frozen=True)
class ClassifierChain:
    """Fitted models for ``categories``, in prediction order."""

    categories: Sequence[str]
    vocabulary: pa.Array
    links: Sequence[CategoryModel]

    def probabilities(self, text: Column) -> Column:
        """Return a struct of category probabilities for the full text, treating null as empty."""

        @F.arrow_udf(
            f"struct<{', '.join(f'`{name}`: double' for name in self.categories)}>"
        )
        def predict(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in arrays:
                batches = slice_batches(iter([pa.record_batch({"text": texts})]))
                probs = np.concatenate(
                    [self._predict(batch["text"]) for batch in batches]
                )
                yield pa.StructArray.from_arrays(list(probs.T), self.categories)
            release_memory()

        return predict(F.coalesce(text, F.lit("")))

    def _predict(self, texts: pa.Array) -> np.ndarray:
        presence = Presence.of(_words(texts), self.vocabulary)
        probs = np.empty((len(texts), 0))
        for model in self.links:
            probs = np.column_stack([probs, model.predict(presence, probs)])
        return probs


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return the ``text`` and labels of up to ``max_examples`` labelled ids, sampled by hash.

    Labels with a null id are ignored. If an id has conflicting labels, the positive one is used.
    """
    sample = (
        labels.dropna(subset=["doc_id"])
        .dropna("all", subset=list(categories))
        .groupBy("doc_id")
        .agg(*(F.max(name).alias(name) for name in categories))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", text_or_empty())
        .join(F.broadcast(sample), "doc_id")
        .drop("doc_id")
    )


def with_seeded_categories(
    examples: DataFrame, label_col: str, seeds: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Derive category labels for examples annotated only with an overall label in ``label_col``.

    A positive example is assigned to every category for which it contains a seed word.
    """

    def derive_label(words: Sequence[str]) -> Column:
        has_seed_word = F.col("text").rlike(
            rf"(?iU)\b({'|'.join(map(re.escape, words))})\b"
        )
        overall_label = F.col(label_col).cast("int")
        return F.when(overall_label > 0, has_seed_word.cast("int")).otherwise(
            overall_label
        )

    return examples.withColumns(
        {name: derive_label(words) for name, words in seeds.items()}
    )


def fit_chain(
    examples: DataFrame,
    categories: Sequence[str],
    num_folds: int = 3,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    max_vocabulary: int = MAX_VOCABULARY,
) -> ClassifierChain:
    """Fit a classifier chain on rows with ``text`` and a 0/1 column for each of ``categories``.

    Training uses a hash-based sample of at most ``max_examples`` distinct texts and ``max_bytes``
    of text. Spark encodes them with the ``max_vocabulary`` most frequent words in positive
    examples, so the driver collects word ids rather than text. Duplicate texts are merged into one
    example, which is positive if any of them is. A null label excludes an example from that
    category. With no examples, every probability is 0.5.
    """
    sample = _bounded_sample(examples, categories, max_examples, max_bytes)
    vocabulary = _build_vocabulary(
        sample.filter(F.array_max("labels") > 0), max_vocabulary
    )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        features = Presence.of(_words(batch["text"]), vocabulary)
        offsets = lengths_to_offsets(
            np.bincount(features.texts, minlength=features.size)
        )
        return (
            batch["key"],
            batch["labels"],
            pa.ListArray.from_arrays(offsets, features.words),
        )

    encoded = map_texts(
        sample, encode_batch, "key long, labels array<double>, words array<int>"
    )
    rows = encoded.toArrow().sort_by("key")
    words = rows["words"].combine_chunks()
    presence = Presence(
        len(rows), parent_indices(words.value_lengths()), words.flatten().to_numpy()
    )
    labels = (
        pc.list_flatten(rows["labels"]).to_numpy().reshape(len(rows), len(categories))
    )
    models = fit_category_models(presence, labels, rows["key"].to_numpy() % num_folds)

    used_ids = np.unique(np.concatenate([model.words for model in models]))
    reindexed_models = [
        CategoryModel(
            np.searchsorted(used_ids, model.words),
            model.word_weights,
            model.chain_weights,
        )
        for model in models
    ]
    return ClassifierChain(
        list(categories), vocabulary.take(used_ids), reindexed_models
    )


def fit_category_models(
    presence: Presence, labels: np.ndarray, fold_ids: np.ndarray
) -> list[CategoryModel]:
    """Fit one model per ``labels`` column, using upstream out-of-fold predictions as features."""
    models = []
    upstream_probs = np.empty((presence.size, 0))
    for label in labels.T:
        models.append(_fit_category_model(presence, upstream_probs, label))
        if len(models) < labels.shape[1]:
            oof_probs = np.empty(presence.size)
            for held_out in (fold_ids == fold for fold in np.unique(fold_ids)):
                model = _fit_category_model(
                    presence, upstream_probs, np.where(held_out, np.nan, label)
                )
                oof_probs[held_out] = model.predict(presence, upstream_probs)[held_out]
            upstream_probs = np.column_stack([upstream_probs, oof_probs])
    return models


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose probability for the chain's last category is at most ``threshold``.

    Each row is scored independently on its full text, regardless of its id, and all columns are
    preserved. Null or empty text is scored as having no in-vocabulary words.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(
        chain.probabilities(F.col("text"))[chain.categories[-1]] <= threshold
    )


def _words(texts: pa.Array) -> Words:
    """Split texts into lowercase words made of Unicode letters and digits."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return split_normalized_words(as_bytes(pc.utf8_lower(cleaned)))


def _bounded_sample(
    examples: DataFrame, categories: Sequence[str], max_examples: int, max_bytes: int
) -> DataFrame:
    labels = F.array(
        *(F.max((F.col(name).cast("int") > 0).cast("double")) for name in categories)
    )
    deduplicated = examples.groupBy(text_or_empty()).agg(labels.alias("labels"))
    sampling_cols = {"key": F.xxhash64("text"), "size": F.octet_length("text")}
    keyed = stored(deduplicated.withColumns(sampling_cols))
    candidates = (
        keyed.select("key", "size").orderBy("key").limit(max_examples).toArrow()
    )
    keys = candidates["key"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= max_bytes
    ]
    in_sample = F.col("key") <= int(keys[-1]) if len(keys) else F.lit(False)
    return keyed.filter(in_sample).select("key", "labels", "text")


def _build_vocabulary(positives: DataFrame, limit: int) -> pa.Array:
    """Return the top ``limit`` words that occur in enough positive examples to be features."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> Columns:
        words = _words(batch["text"])
        unique_words = words.values().unique()
        return unique_words, np.bincount(Presence.of(words, unique_words).words)

    frequent_words = (
        map_texts(
            positives.select("text"), count_doc_frequencies, "word binary, texts long"
        )
        .groupBy("word")
        .agg(F.sum("texts").alias("texts"))
        .filter(F.col("texts") >= _MIN_POSITIVES)
        .orderBy(F.desc("texts"), "word")
        .limit(limit)
    )
    return frequent_words.toArrow()["word"].combine_chunks().cast(pa.large_binary())


def _fit_category_model(
    presence: Presence, upstream_probs: np.ndarray, label: np.ndarray
) -> CategoryModel:
    """Fit an L2-regularized logistic regression on the examples whose label is not NaN."""
    is_labelled = ~np.isnan(label)
    is_positive = label == 1
    words = _select_discriminative_words(presence, is_positive, label == 0)
    sparse = presence.among(words)
    dense = np.column_stack([np.ones(len(label)), upstream_probs])

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = sparse.sums(weights) + dense @ weights[len(words) :]
        residuals = is_labelled * (sigmoid(logits) - is_positive)
        word_gradient = np.bincount(sparse.words, residuals[sparse.texts], len(words))
        log_loss = is_labelled @ (np.logaddexp(0, logits) - is_positive * logits)
        gradient = np.concatenate([word_gradient, residuals @ dense])
        return (
            log_loss + _L2_PENALTY / 2 * weights @ weights,
            gradient + _L2_PENALTY * weights,
        )

    return CategoryModel(
        words, *np.split(minimise(loss, len(words) + dense.shape[1]), [len(words)])
    )


def _select_discriminative_words(
    presence: Presence, is_positive: np.ndarray, is_negative: np.ndarray
) -> np.ndarray:
    vocab_size = presence.words.max(initial=-1) + 1
    classes = (is_positive, is_negative)
    doc_freq = np.array(
        [
            np.bincount(presence.words[c[presence.texts]], None, vocab_size)
            for c in classes
        ]
    )
    totals = np.sum(classes, axis=1, keepdims=True)
    observed = np.stack([doc_freq, totals - doc_freq])
    expected = observed.sum(axis=1, keepdims=True) * totals / max(totals.sum(), 1)
    llr_terms = observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
    is_significant = (2 * llr_terms.sum(axis=(0, 1)) >= _MIN_EVIDENCE) & (
        doc_freq[0] > expected[0, 0]
    )
    return np.flatnonzero(is_significant & (doc_freq[0] >= _MIN_POSITIVES))
