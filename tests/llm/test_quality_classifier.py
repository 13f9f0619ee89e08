"""Test the positive-unlabelled (PU) quality classifier. The low-quality texts are synthetic."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from schoolpulse.llm.quality_classifier import (
    extract_text_features,
    fit_quality_model,
    minimise_risk,
)
from schoolpulse.llm.queries import quality_scores, read_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text, table
from tests.rows import collect_dicts, collect_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def make_mixed_quality_rows(size, good_tenths):
    """Build rows whose text is high quality if the ID's last digit is below ``good_tenths``."""
    separators = [" "] * good_tenths + ["$$$ "] * (10 - good_tenths)
    return [
        (
            doc_id,
            generate_text(doc_id, 40 + doc_id % 47).replace(
                " ", separators[doc_id % 10]
            ),
        )
        for doc_id in range(size)
    ]


def run_quality_scoring(spark, folder, rows, labels):
    make_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    table(spark, LABELS_SCHEMA, labels).write.parquet(f"{folder}/labels.parquet")
    return quality_scores(spark, str(folder))


def test_classifies_held_out_documents(spark, sample_folder):
    held_out_df = quality_scores(spark, sample_folder).filter("held_out")
    labelled_df = held_out_df.join(read_table(spark, sample_folder, "labels"), "doc_id")
    positive_rates = dict(
        collect_tuples(labelled_df.groupBy("quality").avg("predicted"))
    )
    assert positive_rates[1] > 0.97 and positive_rates[0] < 0.15


@pytest.mark.parametrize("good_tenths", [3, 8])
def test_estimates_class_prior_without_negative_labels(spark, good_tenths):
    features_df = extract_text_features(
        make_documents_df(spark, make_mixed_quality_rows(3000, good_tenths))
    )
    is_positive = F.col("doc_id") % 10 < good_tenths
    model = fit_quality_model(
        features_df.filter(is_positive & (F.col("doc_id") < 1500)), features_df
    )
    assert model.prior == pytest.approx(good_tenths / 10, abs=0.03)
    assert features_df.filter((model.score() >= 0.5) != is_positive).count() < 30


def test_max_examples_does_not_limit_unlabelled_rows(spark, like_a_cluster):
    features_df = extract_text_features(
        make_documents_df(spark, make_mixed_quality_rows(600, 7))
    )
    positives = features_df.filter((F.col("doc_id") % 10 < 7) & (F.col("doc_id") < 100))
    capped_model = fit_quality_model(positives, features_df, max_examples=70)
    full_model = fit_quality_model(positives, features_df, max_examples=600)
    assert capped_model.weights == pytest.approx(full_model.weights, abs=1e-6)
    assert (capped_model.intercept, capped_model.prior) == pytest.approx(
        (full_model.intercept, full_model.prior)
    )


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_distributed_training_matches_in_memory_weights(spark, prior):
    positives, unlabelled = np.random.default_rng(2).normal(1, size=(2, 200, 3))
    unlabelled[100:] -= 3
    unlabelled_df = table(
        spark, "features array<double>", [(row,) for row in unlabelled.tolist()]
    )
    expected = minimise_risk(positives, unlabelled, prior)
    assert minimise_risk(
        positives, unlabelled_df.repartition(3), prior
    ) == pytest.approx(expected, abs=1e-6)


def test_negative_class_risk_estimate_stays_non_negative():
    """With more features than examples, the uncorrected unbiased risk is unbounded below."""
    positives, unlabelled = np.random.default_rng(1).normal(size=(2, 20, 100))
    weights = minimise_risk(positives, unlabelled, prior=0.5)
    negative_class_losses = [
        np.logaddexp(0, examples @ weights).mean()
        for examples in (unlabelled, positives)
    ]
    assert negative_class_losses[0] - 0.5 * negative_class_losses[1] > -0.05


def test_scores_edge_cases_and_ignores_held_out_labels(spark, tmp_path):
    rows = make_mixed_quality_rows(300, 7) + edge_case_rows()
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(300)
    }
    labels = [(doc_id, int(doc_id % 10 < 7)) for doc_id in range(300)]
    corrupted_labels = [
        (doc_id, label ^ held_out[doc_id]) for doc_id, label in labels
    ] + [(None, 1), (901, None)]
    scored_df = run_quality_scoring(spark, tmp_path / "true", rows, labels)
    assert_same_rows(
        run_quality_scoring(
            spark, tmp_path / "spoiled", rows[::-1], corrupted_labels * 2
        ),
        scored_df,
    )
    actual = collect_dicts(scored_df)
    assert len(actual) == len(rows)
    for row in actual:
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        assert row["held_out"] == held_out.get(row["doc_id"], row["held_out"])


@pytest.mark.parametrize("size", [0, 3])
def test_scores_default_to_one_half_without_positives(spark, tmp_path, size):
    assert (
        collect_tuples(
            run_quality_scoring(spark, tmp_path, make_mixed_quality_rows(size, 5), []),
            "score",
        )
        == [(0.5,)] * size
    )
