"""Test the Kneser-Ney model against a reference implementation, and the quality rules using it."""

import math
import random
import string
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from schoolpulse.llm.kneser_ney import ORDER, train_language_model
from schoolpulse.llm.quality_rules import COUNTS, evaluate_quality, measure_documents
from schoolpulse.llm.queries import quality_verdicts, read_table
from schoolpulse.llm.queries_sql import QUALITY_COUNTS
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    run_sql,
    table,
)
from tests.rows import collect_dicts, collect_tuples

TRAINING_TEXTS = {
    "aa": [generate_text(seed, 60) for seed in range(30)],
    None: ["ab ab ac 🌱", "b"],
}


def ngrams(text):
    data = b"\xff" * (ORDER - 1) + text.encode()
    return [data[end - ORDER : end] for end in range(ORDER, len(data) + 1)]


def adjusted_counts(highest_order_counts):
    counts = {ORDER: highest_order_counts}
    for order in range(ORDER - 1, 0, -1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
    return counts


def compute_discounts(counts):
    n, discounts = Counter(counts.values()), [0]
    for k in (1, 2, 3):
        is_defined = n[k] and n[1] + n[2]
        estimate = (
            is_defined and k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
        )
        discounts.append(estimate if 0 < estimate < k else k / 2)
    return discounts


def reference_score(training_texts, text, leave_one_out=False):
    full_counts = adjusted_counts(
        Counter(ngram for doc in training_texts for ngram in ngrams(doc))
    )
    discounts = {
        order: compute_discounts(counts) for order, counts in full_counts.items()
    }

    def compute_probability(ngram):
        counts, prob = full_counts, 1 / 256
        if leave_one_out:
            counts = adjusted_counts(full_counts[ORDER] - Counter([ngram]))
        for order, discount in sorted(discounts.items()):
            next_byte_counts = [
                counts[order][ngram[-order:-1] + bytes([byte])] for byte in range(256)
            ]
            if any(next_byte_counts):
                count = next_byte_counts[ngram[-1]]
                discounted_mass = sum(
                    discount[min(c, 3)] for c in next_byte_counts if c
                )
                prob = (count - discount[min(count, 3)] + discounted_mass * prob) / sum(
                    next_byte_counts
                )
        return prob

    return -sum(math.log(compute_probability(ngram)) for ngram in ngrams(text)) / len(
        text.split()
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(0, text, lang) for lang, texts in TRAINING_TEXTS.items() for text in texts]
    return train_language_model(
        make_documents_df(spark, [*rows, (0, None, "aa")]), ngrams_per_shard=500
    )


@pytest.mark.parametrize("max_broadcast", [0, 300, 10**6])
def test_perplexity_matches_reference_for_any_broadcast_limit(
    spark, model, max_broadcast
):
    rows = [
        (1, generate_text(1, 60), "aa"),
        (1, generate_text(1, 60), "aa"),
        (2, f"{generate_text(99)} XYZ?", "aa"),
        (3, "ab ad", None),
        (4, "unknown language", "zz"),
    ]
    metrics_df = measure_documents(
        make_documents_df(spark, [*rows, (5, "", "aa")]), model, max_broadcast
    )
    expected = [
        reference_score(TRAINING_TEXTS.get(lang, []), text) for _, text, lang in rows
    ]
    actual = [
        perplexity
        for _, perplexity in collect_tuples(metrics_df, "doc_id", "log_perplexity")
    ]
    assert actual[:-1] == pytest.approx(expected, rel=1e-9)
    assert actual[-1] is None


def test_leave_one_out_matches_recomputed_counts(spark, model):
    rows = [
        (doc_id, texts[0], lang)
        for doc_id, (lang, texts) in enumerate(TRAINING_TEXTS.items())
    ]
    metrics_df = measure_documents(
        make_documents_df(spark, rows), replace(model, leave_one_out=True)
    )
    expected = {
        doc_id: reference_score(TRAINING_TEXTS[lang], text, True)
        for doc_id, text, lang in rows
    }
    assert dict(
        collect_tuples(metrics_df, "doc_id", "log_perplexity")
    ) == pytest.approx(expected, rel=1e-9)


def test_conditional_probabilities_sum_to_one(spark, model):
    contexts = (b"\xff" * 4, b"a ka", b"??ka", b"????")
    encoded_contexts = [int.from_bytes(b"\1" + context) for context in contexts]
    rows = [
        ("aa", context << 8 | byte)
        for context in encoded_contexts
        for byte in range(256)
    ]
    scored_df = model.log_probabilities(table(spark, "lang string, ngram long", rows))
    totals = collect_tuples(
        scored_df.groupBy(F.shiftright("ngram", 8)).agg(F.sum(F.exp("log_p")))
    )
    assert [total for _, total in totals] == pytest.approx([1] * len(contexts))
    assert all(
        row["hashes"] == sorted(row["hashes"]) for row in collect_dicts(model.shards)
    )


def test_applies_perplexity_bounds_per_language(spark):
    rng = random.Random(1)

    def generate_gibberish():
        return " ".join(
            "".join(rng.choices(string.ascii_letters, k=5)) for _ in range(80)
        )

    rows = [(doc_id, generate_text(doc_id, 200), "aa") for doc_id in range(100, 400)]
    rows += [(doc_id, generate_gibberish(), "bb") for doc_id in range(400, 440)]
    templated_text = " ".join(word[:2] for word in generate_text(2, 60).split())
    rows += [
        (1, generate_gibberish(), "aa"),
        (2, templated_text, "aa"),
        (3, "a b c\n" * 30, "aa"),
    ]
    docs = make_documents_df(spark, rows + edge_case_rows())
    verdicts = evaluate_quality(docs).cache()
    assert verdicts.count() == len(rows + edge_case_rows())
    exceeds_upper_bound = F.col("log_perplexity") > F.col("upper_bound")
    outliers = verdicts.filter("NOT kept AND NOT base_failed AND lang <> ''")
    assert collect_tuples(outliers, "doc_id", exceeds_upper_bound) == [
        (1, True),
        (2, False),
    ]
    assert verdicts.filter("kept AND base_failed").isEmpty()

    has_unique_id = F.col("doc_id") < 909
    counts = verdicts.filter(has_unique_id).select("doc_id", *COUNTS, "base_failed")
    assert_same_rows(
        counts, run_sql(QUALITY_COUNTS, documents=docs.filter(has_unique_id))
    )


def test_sample_matches_reference_sql_and_retains_high_quality_documents(
    spark, sample_folder
):
    verdicts = quality_verdicts(spark, sample_folder)
    expected = run_sql(
        QUALITY_COUNTS, documents=read_table(spark, sample_folder, "documents")
    )
    assert_same_rows(verdicts.select(*expected.column_names), expected)
    labelled_df = verdicts.join(read_table(spark, sample_folder, "labels"), "doc_id")
    by_quality = labelled_df.filter("NOT base_failed").groupBy("quality")
    retention_rates = dict(
        collect_tuples(by_quality.agg(F.avg(F.col("kept").cast("int"))))
    )
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.75


def test_empty_input_returns_no_verdicts(spark):
    assert evaluate_quality(make_documents_df(spark)).collect() == []
