"""Test incremental token counts against fully re-encoding edited texts. All edits are synthetic."""

import random

from schoolpulse.llm.frames import stored
from schoolpulse.llm.token_trees import apply_edits, build_trees, token_count
from tests.llm.corpus import (
    make_documents_df,
    apply_text_edits,
    edge_case_rows,
    generate_text,
    table,
    tokenizer,
)
from tests.rows import collect_dicts, collect_tuples

EDITS_SCHEMA = "doc_id long, start long, end long, replacement string"


def test_counts_and_sums_stay_exact_across_edit_batches(spark):
    rng, ref_tokenizer = random.Random(3), tokenizer()
    fragments = [
        *"   \n.,'sé🌱1\N{NO-BREAK SPACE}",
        "the",
        "ing",
        "'ll",
        "<|endoftext|>",
    ]

    def make_random_text(max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    def make_random_edit(text):
        start = rng.randint(-2, len(text) + 2)
        return (
            start,
            start + rng.choice([0, 1, 3, 40]),
            make_random_text(rng.choice([0, 2, 2, 60])),
        )

    texts = {doc_id: make_random_text(120) for doc_id in range(300)}
    trees = build_trees(make_documents_df(spark, texts.items()), leaf_segments=2)
    for _ in range(3):
        edits = {
            doc_id: [make_random_edit(text) for _ in range(doc_id % 6)]
            for doc_id, text in texts.items()
        }
        rows = [
            (doc_id, *edit) for doc_id, doc_edits in edits.items() for edit in doc_edits
        ]
        trees = stored(
            apply_edits(trees, table(spark, EDITS_SCHEMA, rows), leaf_segments=2)
        )
        texts = {
            doc_id: apply_text_edits(text, edits[doc_id])
            for doc_id, text in texts.items()
        }
        for row in collect_dicts(trees):
            text = texts[row["doc_id"]]
            assert row["text"] == text
            assert row["char_sums"][1] == len(text)
            assert row["token_sums"][1] == len(
                ref_tokenizer.encode(text, add_special_tokens=False)
            )
            for sums in (row["char_sums"], row["token_sums"]):
                internal_nodes = range(1, len(sums) // 2)
                assert all(
                    sums[node] == sums[2 * node] + sums[2 * node + 1]
                    for node in internal_nodes
                )


def test_small_edit_to_long_text_reencodes_few_characters(spark):
    trees = build_trees(make_documents_df(spark, [(1, generate_text(1, 20_000))]))
    [row] = collect_dicts(
        apply_edits(trees, table(spark, EDITS_SCHEMA, [(1, 50_000, 50_003, "new")]))
    )
    assert 0 < row["reencoded_chars"] < 500


def test_handles_edge_case_documents_and_edits(spark):
    ref_tokenizer = tokenizer()
    edits = [
        (901, 5, None, "from nothing"),
        (904, 0, 99, None),
        (909, 0, -7, "twice "),
        (909, 0, 0, "twice "),
        (905, None, 3, "no start"),
        (None, 0, 3, "no id"),
        (77, 0, 3, "unknown id"),
    ]
    expected_changes = {
        901: lambda _: "from nothing",
        904: lambda _: "",
        909: "twice ".__add__,
    }

    def count_tokens(text):
        return len(ref_tokenizer.encode(text, add_special_tokens=False))

    expected = []
    for doc_id, text in edge_case_rows():
        edited_text = expected_changes.get(doc_id, str)(text or "")
        expected.append(
            (edited_text, count_tokens(text or ""), count_tokens(edited_text))
        )
    result = apply_edits(
        build_trees(make_documents_df(spark, edge_case_rows())),
        table(spark, EDITS_SCHEMA, edits),
    )
    assert collect_tuples(result, "text", "previous_tokens", token_count()) == sorted(
        expected
    )


def test_empty_input_returns_no_trees(spark):
    assert (
        apply_edits(
            build_trees(make_documents_df(spark)), table(spark, EDITS_SCHEMA)
        ).collect()
        == []
    )
