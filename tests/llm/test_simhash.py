"""Test SimHash fingerprints, the trie self-join and clustering against brute-force references."""

import itertools
import random
import re

import pytest
import xxhash

from tallyfold.llm.simhash import drop_near_duplicates, simhash, cluster_by_simhash
from tallyfold.llm.trie_join import find_hamming_pairs
from tests.llm.corpus import (
    LONG_TEXT,
    assert_passed_through,
    documents,
    brute_force_components,
    make_numbered_documents,
    prose,
)
from tests.support import get_executed_plan, make_df, collect_sorted_tuples


def plain_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "a B",
        "a b c d",
        "É\xa0é\x1cx\x0by z",
        "a a a a b",
        prose(1),
        LONG_TEXT,
    ],
    ids=lambda text: text[:9],
)
def test_fingerprint_matches_reference(text):
    assert simhash(text.encode()) % 2**64 == plain_simhash(text)


@pytest.mark.parametrize(
    "budget, max_leaves", [(0, 1000), (1, 1000), (2, 1000), (2, 60), (5, 200)]
)
def test_trie_join_finds_exactly_the_pairs_within_hamming_distance(
    spark, budget, max_leaves
):
    rng = random.Random(budget)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]

    def flip_random_bits(centre):
        bits = rng.sample([*range(0, 64, 5), 31, 32, 63], rng.randrange(4))
        return (centre ^ sum(1 << bit for bit in bits)) - 2**63

    # Skew the data by clustering a third of the values around one centre.
    values = [
        flip_random_bits(rng.choice(centres) if n % 3 else centres[2])
        for n in range(900)
    ]
    pairs = itertools.combinations(sorted(set(values)), 2)
    df = make_df(spark, [(value,) for value in [*values, None]], value="bigint")
    actual = collect_sorted_tuples(find_hamming_pairs(df, budget, max_leaves))
    assert actual == [pair for pair in pairs if distance(*pair) <= budget]


def test_trie_join_splits_values_with_long_common_prefix(spark):
    actual = collect_sorted_tuples(
        find_hamming_pairs(spark.range(64), budget=2, max_leaves=16)
    )
    assert actual == [
        pair for pair in itertools.combinations(range(64), 2) if distance(*pair) <= 2
    ]


def test_clusters_match_brute_force(spark, as_if_large):
    texts = [
        f"{prose(n % 9 if n % 3 else 0, 400)} {prose(n, n % 11)}" for n in range(120)
    ]
    fingerprints = list(map(plain_simhash, texts))
    expected = brute_force_components(fingerprints, lambda a, b: distance(a, b) <= 2)
    assert any(
        distance(fingerprints[n], fingerprints[root]) > 2
        for n, root in enumerate(expected)
    )
    clusters_df = cluster_by_simhash(make_numbered_documents(spark, texts)).drop(
        "fingerprint"
    )
    assert collect_sorted_tuples(clusters_df) == list(enumerate(expected))


def test_handles_edge_case_rows(odd):
    clusters = collect_sorted_tuples(cluster_by_simhash(odd).drop("fingerprint"))
    assert clusters[2:-1] == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 5),
        (6, 6),
        (6, 6),
        (7, 6),
    ]
    assert clusters[0] == (None, None)
    deduped_df = drop_near_duplicates(odd)
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        -(2**63),
        1,
        4,
        5,
        6,
        2**63 - 1,
    ]
    assert deduped_df.columns == odd.columns
    assert_passed_through(deduped_df)


def test_keeps_one_row_per_cluster_when_key_has_multiple_texts(spark):
    a, b, c, d = map(prose, "abcd")
    rows = [(1, a), (2, a), (2, b), (2, b), (2, c), (3, c), (3, d), (None, d)]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert collect_sorted_tuples(deduped_df) == sorted([(1, a), (2, b), (2, c), (3, d)])


def test_unique_keys_skip_rehashing_and_ranking(spark):
    deduped_df = drop_near_duplicates(
        make_numbered_documents(spark, [prose(1), prose(2), prose(1)])
    )
    assert collect_sorted_tuples(deduped_df) == [(0, prose(1)), (1, prose(2))]
    assert not re.search("Window|by_chunk", get_executed_plan(deduped_df))


def test_handles_empty_input(empty):
    assert (
        cluster_by_simhash(empty).collect()
        == drop_near_duplicates(empty).collect()
        == []
    )
