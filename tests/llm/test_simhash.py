"""Tests for SimHash, near-duplicate search and connected components against brute-force references."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from geodispatch.llm.components import connected_components
from geodispatch.llm.simhash import (
    drop_near_duplicates,
    hamming_components,
    find_near_duplicates,
    simhash_components,
)
from geodispatch.llm.vantage_points import iter_leaves, find_spanning_edges
from geodispatch.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    INVALID_ID_ROWS,
    ascii_lower,
    table,
    split_words,
)


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, radius):
    ids = np.array(sorted(fingerprints))
    values = np.array(
        [fingerprints[doc_id] for doc_id in sorted(fingerprints)], np.uint64
    )
    labels = {}
    for root in range(len(ids)):
        stack = [] if root in labels else [root]
        while stack:
            neighbours = np.flatnonzero(
                np.bitwise_count(values ^ values[stack.pop()]) <= radius
            ).tolist()
            stack += [neighbour for neighbour in neighbours if neighbour not in labels]
            labels |= dict.fromkeys(neighbours, root)
    return {int(ids[member]): int(ids[root]) for member, root in labels.items()}


def generate_skewed_fingerprints(seed, n_rows):
    """Generate uniformly random fingerprints, chains of near-duplicates, and a dense cluster with a third of the rows."""
    rng = random.Random(seed)
    centre = rng.getrandbits(64)
    fingerprints = [0, 2**64 - 1]

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    while len(fingerprints) < n_rows:
        fingerprints += [
            flip_random_bits(centre, rng.randint(0, 5)),
            rng.getrandbits(64),
        ]
        fingerprints.append(
            flip_random_bits(rng.choice(fingerprints[-6:]), rng.randint(1, 3))
        )
    return fingerprints


def to_signed_int64(values):
    return np.array(values, np.uint64).view(np.int64).tolist()


def test_edge_case_texts_match_reference_fingerprints_and_components(many_tasks):
    expected = {row[0]: reference_simhash(row[1]) for row in EDGE_CASE_ROWS}
    actual = find_near_duplicates(table(many_tasks, EDGE_CASE_ROWS)).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in actual} == expected
    assert {row.doc_id: row.component_id for row in actual} == reference_components(
        expected, 2
    )


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_leaves_cover_all_pairs_within_radius_and_prune_most_others(radius):
    points = np.unique(np.array(generate_skewed_fingerprints(radius, 3000), np.uint64))
    shares_leaf = np.zeros((len(points), len(points)), bool)
    for leaf in iter_leaves(points, radius, len(points), 32):
        shares_leaf[np.ix_(leaf, leaf)] = True
    assert (
        shares_leaf[np.bitwise_count(points[:, None] ^ points) <= radius].all()
        and shares_leaf.mean() < 0.4
    )


def test_small_shards_preserve_components(spark):
    values = generate_skewed_fingerprints(7, 6000)
    fingerprints_df = materialize(
        spark.createDataFrame(
            list(enumerate(to_signed_int64(values))),
            "doc_id bigint, fingerprint bigint",
        )
    )
    actual = hamming_components(fingerprints_df, 2, shard_rows=150).collect()
    assert {row.doc_id: row.component_id for row in actual} == reference_components(
        dict(enumerate(values)), 2
    )


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    cluster = to_signed_int64([1 << a | 1 << b for a, b in combinations(range(64), 2)])
    points = materialize(
        spark.createDataFrame(
            list(enumerate(cluster)), "node bigint, fingerprint bigint"
        )
    )
    assert len(cluster) - 1 <= find_spanning_edges(points, 2).count() < 5 * len(cluster)


def test_long_shuffled_chain_and_star_form_two_components(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *map(sorted, pairwise(chain)),
        *([leaf, 9999] for leaf in range(1000, 1500)),
    ]
    roots = connected_components(
        materialize(spark.createDataFrame(edges, "low bigint, high bigint"))
    ).collect()
    assert Counter(row.root for row in roots) == {0: 299, 1000: 500}


def test_deduplication_keeps_one_row_per_component_and_preserves_schema(spark):
    documents = table(spark, INVALID_ID_ROWS)
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -3,
        0,
        1,
        2,
        3,
        4,
    ]
    assert drop_near_duplicates(table(spark, [])).collect() == []


def test_query_matches_brute_force_reference(spark, corpus):
    documents = pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    fingerprints = {row["doc_id"]: reference_simhash(row["text"]) for row in documents}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in sorted(reference_components(fingerprints, 2).items())
    ]
    assert sorted(map(tuple, simhash_components(spark, corpus).collect())) == expected
