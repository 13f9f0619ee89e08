"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from schoolpulse.llm.groups import find_connected_components
from schoolpulse.llm.queries import read_table, simhash_groups
from schoolpulse.llm.simhash import (
    find_similar_fingerprints,
    drop_near_duplicates,
    fingerprint,
)
from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text, table
from tests.rows import collect_tuples


def plain_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def test_fingerprints_match_reference_for_edge_cases_and_bit_ties():
    texts = [text or "" for _, text in edge_case_rows()] + [
        "two words",
        "a b c d",
        "ab " * 70_000,
    ]
    assert [fingerprint(text.encode()) for text in texts] == list(
        map(plain_fingerprint, texts)
    )


def test_sample_groups_match_brute_force(spark, tiny_folder):
    texts = collect_tuples(
        read_table(spark, tiny_folder, "documents"), "doc_id", "text"
    )
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts}
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    roots = reference_components(fingerprints, similar_pairs)
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert similar_pairs
    assert collect_tuples(simhash_groups(spark, tiny_folder)) == expected


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_hamming_search_preserves_connected_components(spark, radius):
    rng = random.Random(radius)
    fingerprints = {0, 2**63, 2**64 - 1}
    for cluster_size in [2] * 250 + [40] * 3:
        centre = rng.getrandbits(64)
        variable_bits = rng.sample(range(64), 10)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(variable_bits, rng.randint(0, 3))
            fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    signed_df = table(
        spark,
        "fingerprint long",
        [(value - (value >> 63 << 64),) for value in fingerprints],
    )
    actual_pairs = [
        (a % 2**64, b % 2**64)
        for a, b in collect_tuples(find_similar_fingerprints(signed_df, radius))
    ]
    expected_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= radius
    ]
    assert all((a ^ b).bit_count() <= radius for a, b in actual_pairs)
    assert reference_components(fingerprints, actual_pairs) == reference_components(
        fingerprints, expected_pairs
    )


def test_merges_connected_components_across_blocks(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(-60, 60), rng.randrange(-60, 60)) for _ in range(70)]
    roots = reference_components(range(-60, 60), edges)
    components_df = find_connected_components(
        table(spark, "a long, b long", edges), links_per_block=10
    )
    assert dict(collect_tuples(components_df)) == {
        node: root for node, root in roots.items() if node != root
    }


def test_keeps_one_row_per_near_duplicate_group(spark, nothing_broadcast):
    long_text = generate_text(906, 12_000)
    duplicates = [
        (doc_id, generate_text(1).upper().replace("É", "é")) for doc_id in range(20, 60)
    ]
    rows = [
        *edge_case_rows(),
        (1, generate_text(1)),
        (None, generate_text(1)),
        (950, f"{long_text} more"),
        *duplicates,
    ]
    docs = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    doc_ids = [doc_id for (doc_id,) in collect_tuples(deduplicated_df, "doc_id")]
    assert doc_ids == [1, 901, 904, 905, 906, 909, 909, None, None]
