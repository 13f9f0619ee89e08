"""Tests for connected components and fuzzy name matching against brute-force results."""

import random
from itertools import pairwise, product

import pytest

from schoolpulse import schemas
from schoolpulse.operators import duplicates
from schoolpulse.operators.components import connected_components
from tests.rows import make_df, collect_tuples

LINKS_SCHEMA = schemas.make_schema(one=schemas.LONG, other=schemas.LONG)


def brute_force_roots(edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_connected_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(3)
    edges = [
        *pairwise(range(-150, 150)),
        *pairwise(rng.sample(range(1000, 1300), 300)),
        *((2999, leaf) for leaf in range(2000, 2400)),
        *((rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(220)),
        (5000, 5000),
        (2**62, 5001),
        (5001, 2**62),
    ]
    assert collect_tuples(
        connected_components(make_df(spark, LINKS_SCHEMA, edges))
    ) == brute_force_roots(edges)


def test_schools_link_only_on_matches_in_same_column(spark):
    schools = [
        {"school_id": 1, "npsn": "123", "email": "-", "phone_number": "000"},
        {"school_id": 2, "npsn": "0", "email": "-", "phone_number": "1-2-3"},
        {
            "school_id": 3,
            "npsn": "0",
            "email": " A@x.example",
            "phone_number": "(12) 3",
        },
        {"school_id": 4, "npsn": None, "email": "a@X.example ", "phone_number": "000"},
    ]
    groups = duplicates.find_linked_groups(
        make_df(spark, schemas.CLEAN_SCHOOLS, schools)
    )
    assert collect_tuples(groups) == [(1, 1, 1), (2, 2, 3), (3, 2, 3), (4, 2, 3)]


def bounded_edit_distance(left, right):
    """Return the Levenshtein distance if it is at most 1, otherwise None."""
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        differences = sum(a != b for a, b in zip(left, right))
        return differences if differences <= 1 else None
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return 1 if len(longer) == len(shorter) + 1 and shorter in deletions else None


def collect_similar_names(spark, names):
    rows = [
        {"school_id": school_id, "school_name": name}
        for school_id, name in enumerate(names)
    ]
    return collect_tuples(
        duplicates.find_similar_names(make_df(spark, schemas.CLEAN_SCHOOLS, rows))
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("block_length", [1, 3, duplicates.BLOCK_LENGTH])
def test_no_match_is_missed_or_counted_twice(spark, monkeypatch, block_length):
    monkeypatch.setattr(duplicates, "BLOCK_LENGTH", block_length)
    words = [
        "".join(chars)
        for length in range(1, 9)
        for chars in product("a1", repeat=length)
    ]
    names = random.Random(4).choices(words, k=300) + ["a", "1", "b", "zzzz"]

    expected = []
    for school_id, name in enumerate(names):
        candidates = (
            (bounded_edit_distance(name, other), i)
            for i, other in enumerate(names)
            if i != school_id
        )
        if matches := sorted(match for match in candidates if match[0] is not None):
            expected.append(
                (school_id, name, len(matches), matches[0][1], matches[0][0])
            )
    assert collect_similar_names(spark, names) == expected


def test_long_names_are_compared_without_truncation(spark):
    name = "".join(random.Random(5).choices("abcdef", k=20_000))
    names = [name, name[:-1] + "z", name[:9_000] + name[9_001:], "y" + name[1:-1] + "y"]
    actual = [
        (school_id, *match_stats)
        for school_id, _, *match_stats in collect_similar_names(spark, names)
    ]
    assert actual == [(0, 2, 1, 1), (1, 1, 0, 1), (2, 1, 0, 1)]
