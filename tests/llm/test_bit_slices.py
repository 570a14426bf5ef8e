"""Tests for bit-sliced vector search against a brute-force reference."""

import math
import random

import pytest

from orderloom.llm import bit_slices, queries
from orderloom.llm.tables import read_corpus_table
from tests.llm.corpus import with_extra_columns
from tests.support import assert_rows_equal

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(rows, is_query, k):
    vectors = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in rows
    }
    for query_id in filter(is_query, vectors):
        scores = [
            (
                -sum(a * b for a, b in zip(vectors[query_id], vectors[candidate_id])),
                candidate_id,
            )
            for candidate_id in vectors
            if candidate_id != query_id
        ]
        yield from (
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(sorted(scores)[:k], 1)
        )


def search_all(spark, rows, k, rows_per_block=70):
    embeddings_df = with_extra_columns(
        spark.createDataFrame(rows, SCHEMA), "id", "vector", "score"
    )
    vectors_df = bit_slices.quantise(embeddings_df)
    return bit_slices.search(
        bit_slices.build_index(vectors_df, rows_per_block), vectors_df, k
    )


@pytest.mark.parametrize("size, spread", [(3, 0.001), (21, 1.0), (5, 1e6)])
def test_search_is_exact_for_ties_negatives_and_large_values(spark, size, spread):
    rng = random.Random(size)
    rows = [
        (vec_id, [rng.uniform(-spread, spread) for _ in range(size)])
        for vec_id in range(-20, 180)
    ]
    assert_rows_equal(
        search_all(spark, rows, 7), brute_force_top_k(rows, lambda _: True, 7)
    )


def test_excludes_invalid_vectors(spark):
    valid_rows = [
        (1, [0.5, -1.0]),
        (2, [-0.0001]),
        (3, []),
        (4, [1.0, 2.0, 3.0, 4.0, 5.0]),
        (5, [0.5, -1.0]),
        (11, [1e12]),
    ]
    invalid_rows = [
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan]),
        (9, [math.inf]),
        (10, [-math.inf]),
    ]
    result_df = search_all(
        spark,
        [*valid_rows, *invalid_rows, valid_rows[0], (None, [1.0])],
        10,
        rows_per_block=2,
    )
    assert_rows_equal(result_df, brute_force_top_k(valid_rows, lambda _: True, 10))


def test_scores_saturate_on_int64_overflow(spark):
    result_df = search_all(
        spark, [(1, [1e30]), (2, [1e20]), (3, [-1e308]), (4, [0.0])], 3
    ).filter("query_id = 1")
    assert_rows_equal(
        result_df, [(1, 1, 2, 2**63 - 1), (1, 2, 4, 0), (1, 3, 3, -(2**63))]
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert search_all(spark, rows, 10).count() == 0


def test_job_matches_brute_force_on_sample_vectors(spark, small_dir):
    rows = read_corpus_table(spark, small_dir, "embeddings").collect()
    assert_rows_equal(
        queries.find_nearest_vectors(spark, small_dir),
        brute_force_top_k(rows, lambda vec_id: vec_id % 100 == 0, 10),
    )
