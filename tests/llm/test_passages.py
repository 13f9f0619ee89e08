"""Test substring deduplication against a brute-force comparison of paragraphs and windows."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from schoolpulse.llm.minhash import Banding
from schoolpulse.llm.passages import (
    PassageRules,
    find_repeated_passages,
    remove_repeated_passages,
)
from schoolpulse.llm.queries import deduplicated_passages, read_table
from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text
from tests.llm.test_simhash import reference_components
from tests.rows import collect_dicts, collect_tuples


def repeated_words(texts, length=50):
    """Return each document's word offsets that duplicate or nearly duplicate an earlier document."""
    removed = defaultdict(set)
    first_doc_by_window = {}
    paragraphs = {}
    for doc_id, text in sorted(texts.items()):
        words, start = text.split(), 0
        for offset in range(len(words) - length + 1):
            if (
                first_doc_by_window.setdefault(
                    " ".join(words[offset : offset + length]), doc_id
                )
                != doc_id
            ):
                removed[doc_id].update(range(offset, offset + length))
        for line in map(str.split, text.split("\n")):
            if len(line) >= length:
                paragraphs[doc_id, start, start + len(line)] = set(
                    zip(*(line[i:] for i in range(5)))
                )
            start += len(line)
    similar_pairs = (
        (left, right)
        for (left, a), (right, b) in combinations(paragraphs.items(), 2)
        if not a.isdisjoint(b) and len(a & b) / len(a | b) >= 0.8
    )
    for (doc_id, start, end), (first_doc_id, _, _) in reference_components(
        paragraphs, similar_pairs
    ).items():
        if doc_id != first_doc_id:
            removed[doc_id].update(range(start, end))
    return removed


def covered_offsets(spans):
    return {offset for span in spans for offset in range(span["start"], span["end"])}


def test_tuned_banding_meets_target_recall_at_threshold():
    banding = Banding.tuned(0.8, 0.995)
    num_pairs = 4000
    shingles = np.random.default_rng(1).integers(0, 2**64, 100 * num_pairs, np.uint64)
    starts = 100 * np.arange(num_pairs)
    counts = np.full(num_pairs, 90)
    left_keys, right_keys = (
        banding.keys(shingles, starts + shift, counts) for shift in (0, 10)
    )
    assert (left_keys == right_keys).any(axis=1).mean() > 0.99
    assert banding.recall(0.8) >= 0.995 and banding.recall(0.2) < 0.02


def test_sample_deduplication_matches_brute_force(spark, tiny_folder):
    texts = dict(
        collect_tuples(read_table(spark, tiny_folder, "documents"), "doc_id", "text")
    )
    expected = repeated_words(texts)
    rows = collect_dicts(deduplicated_passages(spark, tiny_folder))
    assert expected and len(rows) == len(texts)
    for row in rows:
        text, removed = texts[row["doc_id"]], expected[row["doc_id"]]
        assert (covered_offsets(row["removed_spans"]), row["removed_words"]) == (
            removed,
            len(removed),
        )
        assert row["text"].split() == [
            w for i, w in enumerate(text.split()) if i not in removed
        ]
        assert removed or row["text"] == text


def test_clusters_near_duplicates_across_small_tiles(spark):
    rng, texts = random.Random(4), {}
    for cluster_id in range(3):
        versions = [generate_text(cluster_id, 70).split()]
        for revision in range(40):
            words = list(rng.choice(versions))
            for offset in rng.sample(range(20, 50), rng.choice([1, 1, 2])):
                words[offset] = f"new{revision}"
            versions.append(words)
        rng.shuffle(versions)
        for words in versions:
            texts[len(texts)] = (
                f"{generate_text(100 + len(texts), 10)}\n{' '.join(words)}"
            )
    rules = PassageRules(recall=0.999999, tile_size=6)
    matches = collect_dicts(
        find_repeated_passages(make_documents_df(spark, texts.items()), rules)
    )
    removed = {
        row["document"]["doc_id"]: covered_offsets(row["spans"]) for row in matches
    }
    assert removed == repeated_words(texts)


def test_removes_duplicate_passages_at_any_offset_and_preserves_edge_cases(
    spark, nothing_broadcast
):
    passage = generate_text(1, 50)
    too_short = generate_text(2, 49)
    prefix_a = generate_text(4, 30)
    prefix_b = generate_text(5, 30)
    rows = [
        (1, f"first {passage} holder {passage} again\n{too_short}"),
        (2, f"{prefix_a} before {passage} after"),
        (3, f"title {passage.replace(' ', chr(10), 30)}\nnext  line"),
        (4, passage),
        (5, f"{too_short} only"),
        (6, f"{prefix_b} same id {passage}"),
        (6, f"other text {generate_text(3)}"),
    ]
    cleaned_texts = {
        1: f"{prefix_a} before after",
        2: "title\nnext  line",
        5: f"{prefix_b} same id ",
    }
    docs = make_documents_df(spark, [*rows, *edge_case_rows()])
    result = remove_repeated_passages(docs)
    expected = [
        (
            doc_id,
            cleaned_texts.get(i, text),
            len(cleaned_texts[i]) if i in cleaned_texts else None,
        )
        for i, (doc_id, text) in enumerate([*rows, *edge_case_rows()])
        if doc_id != 4
    ]
    assert result.columns == docs.columns
    assert Counter(collect_tuples(result, "doc_id", "text", "n_chars")) == Counter(
        expected
    )


@pytest.mark.parametrize("joins", ["like_a_cluster", "nothing_broadcast"])
def test_finds_every_copy_of_earlier_passage_within_one_line(spark, request, joins):
    request.getfixturevalue(joins)
    # The spam text is synthetic.
    passage = generate_text(1, 55)
    unique_text = generate_text(2, 55)
    texts = {
        1: f"{generate_text(3, 30)} before {passage} after {generate_text(4, 30)}",
        2: " ".join([passage] * 10),
        3: " ".join([f"{passage} {unique_text}"] * 4),
    }
    matches = collect_dicts(
        find_repeated_passages(make_documents_df(spark, texts.items()))
    )
    removed = {
        row["document"]["doc_id"]: covered_offsets(row["spans"]) for row in matches
    }
    assert {doc_id: len(offsets) for doc_id, offsets in removed.items()} == {
        2: 550,
        3: 220,
    }
    assert removed == repeated_words(texts)


def test_rejects_min_words_below_shingle_size():
    with pytest.raises(ValueError, match="shingle"):
        PassageRules(min_words=4)
