"""Text quality classifier trained with positive-unlabelled (PU) learning.

Trusted documents are the positives, and unlabelled text is a mixture of both classes. Given the
class prior, the negative-class loss can be estimated without negative examples: it is the loss on
the mixture minus the positives' contribution. The model minimises this unbiased risk, with the
estimate constrained to be non-negative (Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator", 2017). The prior is estimated as in Garg et al., "Mixture Proportion
Estimation and PU Learning" (2021).
"""

import math
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolpulse.llm.batches import (
    Batches,
    Columns,
    as_bytes,
    map_partitions,
    map_texts,
    segment_sums,
)
from schoolpulse.llm.frames import doc_id, stored, text_or_empty
from schoolpulse.llm.linear import sigmoid
from schoolpulse.llm.text_statistics import SYMBOLS, TextStatistics

MAX_EXAMPLES = 30_000

_CHARACTER_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"\"'()[]{}/\\=_@-",
    b"\n",
    SYMBOLS,
)
_NUM_FEATURES = len(_CHARACTER_CLASSES) + 6

_L2_PENALTY = 1e-3
_TOLERANCE = 1e-10
_SCORE_BINS = 1000

# An in-memory feature matrix, or a DataFrame of any size with a ``features`` column.
Examples = np.ndarray | DataFrame


@dataclass(frozen=True)
class QualityModel:
    """Logistic model over ``extract_text_features`` output, with its positive-class prior."""

    weights: Sequence[float]
    intercept: float
    prior: float

    def score(self) -> Column:
        """Return the probability that a row is high quality, given its ``features`` column."""
        terms = (F.col("features")[i] * weight for i, weight in enumerate(self.weights))
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


@dataclass(frozen=True)
class _Loss:
    """A loss value with its gradient (``slope``) and Hessian (``curvature``) at given weights."""

    value: float
    slope: np.ndarray
    curvature: np.ndarray

    def __add__(self, other: "_Loss") -> "_Loss":
        return _Loss(
            self.value + other.value,
            self.slope + other.slope,
            self.curvature + other.curvature,
        )

    def __mul__(self, factor: float) -> "_Loss":
        return _Loss(self.value * factor, self.slope * factor, self.curvature * factor)

    def after(self, step: np.ndarray) -> float:
        """Return the second-order approximation of the loss after taking ``step``."""
        return self.value + self.slope @ step + step @ self.curvature @ step / 2


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return a materialised DataFrame of each row's ``doc_id`` and full-text ``features``.

    Features cover character-class and word-length ratios, repetition and length, and depend only
    on the text. Null text is treated as empty. Rows with null or duplicate ids are retained, other
    columns are ignored, and empty input gives empty output.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        features = _compute_features(as_bytes(batch["text"])).ravel()
        return batch["doc_id"], pa.FixedSizeListArray.from_arrays(
            features, _NUM_FEATURES
        )

    texts = docs.select(doc_id(), text_or_empty())
    return stored(
        map_texts(texts, extract_batch, "doc_id long, features array<double>")
    )


def fit_quality_model(
    positives: DataFrame, unlabelled: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit a model on positive and unlabelled DataFrames, each deduplicated on ``features``.

    At most ``max_examples`` positives are used, sampled by hash. All unlabelled rows contribute to
    the scaling, the prior and the weights, and only their aggregates are collected to the driver.
    With fewer than two positives or no unlabelled rows, the returned model scores every row 0.5.
    """
    mixture = stored(unlabelled.select("features").distinct())
    x_pos = _sample_features(positives.select("features").distinct(), max_examples)
    if len(x_pos) < 2 or mixture.isEmpty():
        return QualityModel([0.0] * _NUM_FEATURES, 0.0, 0.5)
    features = [F.col("features")[i] for i in range(_NUM_FEATURES)]
    moments = mixture.agg(
        F.array(*map(F.avg, features)), F.array(*map(F.stddev_pop, features))
    )
    mean, stddev = np.array(moments.first())
    scale = np.maximum(stddev, 0.01)
    scaled = ((x - m) / s for x, m, s in zip(features, mean.tolist(), scale.tolist()))
    scaled_mixture = mixture.select(F.array(*scaled, F.lit(1.0)).alias("features"))
    x_pos = np.column_stack([(x_pos - mean) / scale, np.ones(len(x_pos))])

    def to_model(weights: np.ndarray, prior: float) -> QualityModel:
        unscaled = weights[:-1] / scale
        return QualityModel(
            unscaled.tolist(), float(weights[-1] - unscaled @ mean), prior
        )

    ranker = _fit_positive_vs_unlabelled(x_pos[::2], scaled_mixture)
    prior = _estimate_prior(
        sigmoid(x_pos[1::2] @ ranker), mixture, to_model(ranker, 0.5).score()
    )
    return to_model(minimise_risk(x_pos, scaled_mixture, prior), prior)


def minimise_risk(
    positives: np.ndarray, unlabelled: Examples, prior: float
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk under the logistic loss.

    This risk is the maximum of the unbiased risk and the positive-class risk, both convex. A
    negative estimate of the negative-class loss at the optimum indicates overfitting, so the model
    is refitted with an increasing penalty until the non-negativity constraint holds.
    """

    def compute_risks(factor: float, weights: np.ndarray) -> tuple[_Loss, _Loss]:
        pos_risk = _negative_class_loss(-positives, weights) * prior + _l2_loss(weights)
        unlabelled_risk = _negative_class_loss(unlabelled, weights)
        if factor < 0:
            # This term is concave when negated, so linearise it for the Newton step.
            unlabelled_risk = replace(
                unlabelled_risk, curvature=np.zeros_like(unlabelled_risk.curvature)
            )
        return (
            pos_risk
            + (unlabelled_risk + _negative_class_loss(positives, weights) * -prior)
            * factor,
            pos_risk,
        )

    factor = 1.0
    while True:
        weights = _minimise_max_loss(partial(compute_risks, factor), positives.shape[1])
        violation = (
            prior * _negative_class_loss(positives, weights).value
            - _negative_class_loss(unlabelled, weights).value
        )
        if violation <= math.sqrt(_TOLERANCE):
            return weights
        factor = -2 * abs(factor)


def _compute_features(texts: Sequence[bytes]) -> np.ndarray:
    statistics = TextStatistics(texts)
    words = statistics.words
    word_chars = statistics.word_chars()
    n_words = np.maximum(words.counts, 1)
    word_lengths = words.ends - words.starts
    ratios = [
        *(
            statistics.count(chars) / np.diff(words.text_bounds)
            for chars in _CHARACTER_CLASSES
        ),
        segment_sums(word_lengths == 1, words.bounds) / n_words,
        segment_sums((word_lengths > 1) & (word_lengths <= 3), words.bounds) / n_words,
        statistics.repeated_words() / n_words,
        statistics.duplicate_lines() / (statistics.count(b"\n") + 1),
        1 / n_words,
    ]
    return np.column_stack([*np.sqrt(ratios), np.log1p(word_chars / n_words)])


def _sample_features(df: DataFrame, limit: int) -> np.ndarray:
    sample = df.orderBy(F.xxhash64("features")).limit(limit).toArrow()["features"]
    return pc.list_flatten(sample).to_numpy().reshape(-1, _NUM_FEATURES)


def _fit_positive_vs_unlabelled(
    positives: np.ndarray, unlabelled: Examples
) -> np.ndarray:
    """Fit a positive-vs-unlabelled logistic regression. It ranks well but is not calibrated."""

    def compute_losses(weights: np.ndarray) -> tuple[_Loss, _Loss]:
        loss = (
            _negative_class_loss(-positives, weights)
            + _negative_class_loss(unlabelled, weights)
            + _l2_loss(weights)
        )
        return loss, loss

    return _minimise_max_loss(compute_losses, positives.shape[1])


def _l2_loss(weights: np.ndarray) -> _Loss:
    return _Loss(weights @ weights / 2, weights, np.eye(len(weights))) * _L2_PENALTY


def _negative_class_loss(examples: Examples, weights: np.ndarray) -> _Loss:
    """Return the mean logistic loss with every example labelled negative.

    Negate the examples to get the positive-class loss.
    """
    dim = len(weights)

    def sum_loss_terms(rows: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum is single-threaded, so it stays within the task's one core.
        logits = np.einsum("ri,i->r", rows, weights)
        scores = sigmoid(logits)
        gradient = np.einsum("r,ri->i", scores, rows)
        hessian = np.einsum("ri,rj->ij", rows * (scores * (1 - scores))[:, None], rows)
        return np.r_[
            len(rows), np.logaddexp(0, logits).sum(), gradient, hessian.ravel()
        ]

    def sum_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            terms = sum_loss_terms(
                pc.list_flatten(batch["features"]).to_numpy().reshape(-1, dim)
            )
            yield np.arange(len(terms)), terms

    if isinstance(examples, DataFrame):
        partial_sums = map_partitions(examples, sum_batches, "place long, term double")
        totals = np.array(sorted(partial_sums.groupBy("place").sum("term").collect()))[
            :, 1
        ]
    else:
        totals = sum_loss_terms(examples)
    means = totals[1:] / totals[0]
    return _Loss(means[0], means[1 : dim + 1], means[dim + 1 :].reshape(dim, dim))


def _minimise_max_loss(
    loss_fn: Callable[[np.ndarray], tuple[_Loss, _Loss]], dim: int
) -> np.ndarray:
    """Return the weights that minimise the maximum of two losses, using Newton's method.

    Each ``loss_fn`` call scans the corpus. Using the Hessians, which must be positive definite,
    keeps the number of scans low.
    """
    weights = np.zeros(dim)
    losses = loss_fn(weights)
    while True:
        objective, step = max(loss.value for loss in losses), _minimax_newton_step(
            *losses
        )
        expected_decrease = objective - max(loss.after(step) for loss in losses)
        while expected_decrease > _TOLERANCE:
            losses = loss_fn(weights + step)
            if (
                max(loss.value for loss in losses)
                <= objective - 1e-4 * expected_decrease
            ):
                break
            step, expected_decrease = step / 2, expected_decrease / 2
        else:
            return weights + step
        weights = weights + step


def _minimax_newton_step(loss: _Loss, other: _Loss) -> np.ndarray:
    """Bisect over convex combinations of two losses for the Newton step minimising their maximum."""
    low, high = 0.0, 1.0
    while high - low > np.finfo(float).eps:
        alpha = (low + high) / 2
        combined = loss * alpha + other * (1 - alpha)
        step = -np.linalg.solve(combined.curvature, combined.slope)
        low, high = (
            (alpha, high) if loss.after(step) >= other.after(step) else (low, alpha)
        )
    return step


def _estimate_prior(
    held_out_scores: np.ndarray, mixture: DataFrame, score: Column
) -> float:
    """Estimate the prior as the ratio of mixture to positive tail mass above a score threshold.

    Assumes only positives score above the threshold, which is chosen to minimise the ratio's upper
    confidence bound.
    """
    histogram = (
        mixture.groupBy(F.floor(score * _SCORE_BINS).alias("bin")).count().toArrow()
    )
    mix_hist = np.bincount(
        *(column.to_numpy() for column in histogram.columns), _SCORE_BINS + 1
    )
    pos_hist = np.bincount(
        (held_out_scores * _SCORE_BINS).astype(int), None, _SCORE_BINS + 1
    )
    mix_tail, pos_tail = (
        np.cumsum(hist[::-1]) / hist.sum() for hist in (mix_hist, pos_hist)
    )
    margin = sum(
        math.sqrt(math.log(4 / 0.1) / (2 * hist.sum())) for hist in (mix_hist, pos_hist)
    )
    best_idx = np.argmax(pos_tail / (mix_tail + margin))
    return float(np.clip(mix_tail[best_idx] / pos_tail[best_idx], 0.01, 0.99))
