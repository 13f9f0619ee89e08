"""Test the toxicity classifier chain. All abusive words are synthetic."""

import numpy as np
from pyspark.sql import functions as F

from schoolpulse.llm import toxicity
from schoolpulse.llm.queries import read_table, toxicity_chain, toxicity_scores
from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text, table
from tests.rows import collect_dicts, collect_tuples

CATEGORIES = ["rude", "violent", "toxic"]
EXAMPLES_SCHEMA = (
    "text string, rude int, violent int, toxic int, key string, labels string"
)


def make_example_rows():
    rows = [(generate_text(seed, 30), 0, 0, 0) for seed in range(200)]
    rows += [(f"{generate_text(seed, 30)} Blörg!", 1, 0, 1) for seed in range(200, 230)]
    rows += [
        (f"smashify {generate_text(seed, 30)}", None, 1, 1) for seed in range(230, 260)
    ]
    return [*rows, *rows[:5], (None, 0, 0, 0), ("", None, None, None)]


def test_classifies_held_out_documents(spark, large_folder):
    docs, labels = (
        read_table(spark, large_folder, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    chain = toxicity_chain(docs, labels.filter(~is_held_out))
    # Exclude low-quality documents: they keep their label even if garbling removed the abusive words.
    held_out_df = docs.join(
        labels.filter(is_held_out & (F.col("quality") == 1)), "doc_id"
    )
    total_counts = dict(collect_tuples(held_out_df.groupBy("toxic").count()))
    retained_counts = dict(
        collect_tuples(toxicity.drop_toxic(held_out_df, chain).groupBy("toxic").count())
    )
    assert retained_counts[0] > 0.99 * total_counts[0]
    assert retained_counts.get(1, 0) < 0.1 * total_counts[1]


def test_distinguishes_categories_in_full_texts_and_preserves_edge_cases(spark):
    chain = toxicity.fit_chain(
        table(spark, EXAMPLES_SCHEMA, make_example_rows()), CATEGORIES
    )
    rows = [(1, f"{generate_text(1, 12_000)} “BLÖRG”"), (2, "smashify")]
    docs = make_documents_df(spark, rows + edge_case_rows())
    scores = docs.filter("doc_id < 3").select(
        "doc_id", chain.probabilities(F.col("text"))
    )
    flagged = [
        [name for name in CATEGORIES if row[1][name] > 0.5]
        for row in collect_tuples(scores)
    ]
    assert flagged == [["rude", "toxic"], ["violent", "toxic"]]
    assert collect_tuples(toxicity.drop_toxic(docs, chain)) == collect_tuples(
        make_documents_df(spark, edge_case_rows())
    )


def test_chain_weights_are_fit_on_out_of_fold_predictions():
    """A word unique to one fold's positives cannot be learned from the other folds."""
    is_positive = np.arange(300) < 60
    folds = np.arange(300) % 3
    labels = np.column_stack([is_positive, is_positive]).astype(float)

    def fit_chain_weight(word_ids):
        presence = toxicity.Presence(300, np.flatnonzero(is_positive), word_ids)
        return toxicity.fit_category_models(presence, labels, folds)[1].chain_weights[1]

    assert fit_chain_weight(np.zeros(60, int)) > 3
    assert fit_chain_weight(folds[is_positive]) < 0.5


def test_training_sample_respects_row_and_byte_limits(spark):
    labelled_df = table(spark, EXAMPLES_SCHEMA, make_example_rows())
    assert (
        len(toxicity.fit_chain(labelled_df, CATEGORIES, max_examples=3).vocabulary) == 0
    )
    assert (
        len(toxicity.fit_chain(labelled_df, CATEGORIES, max_bytes=500).vocabulary) == 0
    )


def test_keeps_all_documents_when_no_labels_are_usable(spark, tmp_path):
    make_documents_df(spark, edge_case_rows()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = table(spark, "doc_id long, toxic int", [(None, 1), (901, None), (5, 1)])
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    rows = collect_dicts(toxicity_scores(spark, str(tmp_path)))
    assert [(row["score"], row["kept"]) for row in rows] == [(0.5, True)] * len(
        edge_case_rows()
    )
