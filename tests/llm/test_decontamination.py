"""Test the FM-index against a linear scan and contamination detection against reference SQL."""

import random

import numpy as np
import pytest

from schoolpulse.llm import decontamination
from schoolpulse.llm.batches import lengths_to_offsets
from schoolpulse.llm.fm_index import FMIndex, suffix_array
from schoolpulse.llm.queries import benchmark_contamination, read_table
from schoolpulse.llm.queries_sql import BENCHMARK_CONTAMINATION
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    run_sql,
    table,
)
from tests.rows import collect_tuples

ITEMS_SCHEMA = "item_id long, text string, phrase string"


@pytest.mark.parametrize("alphabet", [1, 2, 5, 300, 2**30])
@pytest.mark.parametrize("size", [0, 1, 63, 64, 500])
def test_fm_index_matches_linear_scan(alphabet, size):
    rng = random.Random(size)
    text = [rng.randint(1, alphabet) for _ in range(size)]
    terminated = [*text, 0]
    expected_order = sorted(range(size + 1), key=lambda start: terminated[start:])
    assert suffix_array(np.array(terminated)).tolist() == expected_order

    substrings = [text[rng.randrange(size) :][: rng.randint(1, 10)] for _ in text[:30]]
    phrases = [*substrings, *(rng.choices(terminated, k=3) for _ in range(30))]
    offsets = lengths_to_offsets([len(phrase) for phrase in phrases])
    matches = FMIndex.of(np.array(text)).find(np.concatenate(phrases), offsets)
    assert sorted(zip(*matches)) == [
        (phrase_index, start)
        for phrase_index, phrase in enumerate(phrases)
        for start in range(size)
        if text[start : start + len(phrase)] == phrase
    ]


def test_sample_contamination_matches_reference_sql(spark, tiny_folder):
    tables = {
        name: read_table(spark, tiny_folder, name)
        for name in ("documents", "benchmark")
    }
    expected = run_sql(BENCHMARK_CONTAMINATION, **tables)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, tiny_folder), expected)


def test_handles_short_items_and_edge_cases_across_shards_and_blocks(spark):
    words = generate_text(1, 14).split()
    items = [
        (10, " ".join(words)),
        (9, "Élan-X"),
        (9, "élan"),
        (None, "one"),
        (3, "?!"),
        (4, None),
    ]
    rows = [
        (1, "_".join(words[:9])),
        (2, ", ".join(words[9:])),
        (3, f"ÉLAN x {'; '.join(words[2:]).replace('k', 'K')} Élan X"),
        (3, "élan"),
    ]
    shards = decontamination.index_corpus(
        make_documents_df(spark, rows + edge_case_rows()), shard_bytes=600
    )
    matches = decontamination.find_benchmark_matches(
        shards, table(spark, ITEMS_SCHEMA, items), block_bytes=150
    )
    actual = collect_tuples(
        decontamination.summarize_contamination(shards, matches).drop("spans")
    )
    assert actual[:9] == [
        (1, 9, 0, []),
        (2, 5, 0, []),
        (3, 1, 1, ["9"]),
        (3, 16, 16, ["10", "9"]),
        (901, 0, 0, []),
        (902, 0, 0, []),
        (903, 0, 0, []),
        (904, 1, 1, []),
        (905, 6, 0, []),
    ]
    assert [row[1:3] for row in actual[9:]] == [(12_000, 0)] + [(80, 0)] * 5


def test_removes_only_contaminated_passages(spark, nothing_broadcast):
    item = generate_text(1, 12)
    rows = [
        (1, f"Ask: {item}?\nThen {item}, twice."),
        (2, f"({item})"),
        (None, f"{item} left"),
    ]
    docs = make_documents_df(spark, rows + edge_case_rows())
    cleaned_df = decontamination.decontaminate(
        docs, table(spark, ITEMS_SCHEMA, [(1, item)])
    )
    expected = [(1, "Ask:\nThen twice.", None, None, 16), (None, "left", None, None, 4)]
    assert_same_rows(cleaned_df, make_documents_df(spark, expected + edge_case_rows()))


def test_empty_benchmark_leaves_documents_unchanged(spark):
    docs = make_documents_df(spark, edge_case_rows()[:4])
    assert_same_rows(
        decontamination.decontaminate(docs, table(spark, ITEMS_SCHEMA)), docs
    )
