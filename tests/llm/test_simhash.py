"""Tests for SimHash near-duplicate grouping and the pigeonhole join against a brute-force reference."""

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from orderloom.llm import pigeonhole, queries, simhash
from orderloom.llm.tables import read_corpus_table
from tests.llm.corpus import create_documents_df, generate_text, with_extra_columns
from tests.support import assert_rows_equal, create_df


def compute_reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def find_reference_components(fingerprints, max_distance):
    return find_connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ),
    )


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_connected_components_match_brute_force(spark, distance):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(40)] + [0, 2**64 - 1]
    for _ in range(700):
        values.append(
            rng.choice(values)
            ^ sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
            )
        )
    values += [rng.getrandbits(24) for _ in range(200)]
    fingerprints = dict(enumerate(set(values)))
    nodes_df = create_df(
        spark,
        "fingerprint bigint, node bigint",
        [(to_signed_int64(value), node) for node, value in fingerprints.items()],
    )
    edges = pigeonhole.find_hamming_edges(
        nodes_df.repartition(3), distance, tile_side=8
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_reference_components(
        fingerprints, distance
    )


def test_dense_component_has_linear_edge_count(spark):
    values = [to_signed_int64(1 << a | 1 << b) for a, b in combinations(range(64), 2)]
    edges = pigeonhole.find_hamming_edges(
        create_df(spark, "fingerprint bigint, node bigint", zip(values, values)), 4
    ).collect()
    assert len(set(find_connected_components(values, edges).values())) == 1
    assert len(edges) < 20 * len(values)


def test_allocates_lowest_cost_valid_thresholds():
    costs = np.random.default_rng(1).random((3, 4, 50)).cumsum(axis=1)
    thresholds = pigeonhole.allocate_thresholds(costs, 4)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 3), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    for row in range(50):
        assert tuple(thresholds[:, row]) == min(
            valid_allocations,
            key=lambda allocation: costs[range(3), np.add(allocation, 1), row].sum(),
        )


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(2).integers(0, 2, (5000, 64))
    bits[:, ::4] = bits[:, :1]
    partitions = pigeonhole.partition_bits(bits.T @ bits / len(bits), 3)
    assert sorted(bit for partition in partitions for bit in partition) == list(
        range(64)
    )
    assert set(range(0, 64, 4)) <= set(partitions[0])


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 70_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r"),
        (4, "One TWO"),
        (5, "one\ntwo "),
        (6, "É a b c"),
        (7, "é a b c"),
    ]
    rows += [
        (8, long_text),
        (9, long_text + " more"),
        (9, long_text + " more"),
        (None, long_text),
        (10, "one\u00a0two"),
    ]
    docs_df = with_extra_columns(
        create_documents_df(spark, rows), "id", "node", "fingerprint", "component_id"
    )
    component_ids = {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10}
    expected = [
        (
            doc_id,
            to_signed_int64(compute_reference_simhash(text)),
            component_ids[doc_id],
        )
        for doc_id, text in rows
        if doc_id
    ]
    assert_rows_equal(simhash.group_near_duplicates(docs_df), expected)


def test_empty_table(spark):
    assert simhash.group_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_job_matches_brute_force_on_sample_corpus(spark, small_dir):
    fingerprints = {
        doc.doc_id: compute_reference_simhash(doc.text)
        for doc in read_corpus_table(spark, small_dir, "documents").collect()
    }
    component_ids = find_reference_components(fingerprints, 4)
    assert_rows_equal(
        queries.find_near_duplicates(spark, small_dir),
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
            for doc_id in fingerprints
        ],
    )
