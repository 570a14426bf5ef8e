"""Tests for sequence packing, using exact round trips and known Karmarkar-Karp differencing results."""

import random

import numpy as np
import pytest

from orderloom.llm import packing, queries
from orderloom.llm.tables import read_corpus_table
from orderloom.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    validate_packing_and_get_lengths,
    create_documents_df,
    get_reference_token_ids,
    generate_text,
    with_extra_columns,
)


@pytest.mark.parametrize(
    "windows, loads", [(2, [14, 16]), (3, [8, 11, 11]), (1, [30]), (5, [4, 5, 6, 7, 8])]
)
def test_differencing_matches_known_partitions(windows, loads):
    lengths = [8, 7, 6, 5, 4]
    assert (
        sorted(np.bincount(packing.balance_windows(lengths, windows), lengths)) == loads
    )


@pytest.mark.parametrize(
    "lengths, windows",
    [([6] * 10, 10), ([5] * 10, 5), ([10, 10, 1], 3), ([4] * 9, 5), ([10], 1)],
)
def test_adds_windows_until_none_exceeds_capacity(lengths, windows):
    window_lengths = np.bincount(packing.assign_windows(np.array(lengths), 10), lengths)
    assert (
        len(window_lengths) == windows
        and 0 < window_lengths.min()
        and window_lengths.max() <= 10
    )


@pytest.mark.parametrize(
    "sizes", [[1100] * 500, [700] * 500, [3] * 30_000, [2048 + 1500] * 100]
)
def test_splits_documents_to_limit_padding(sizes):
    doc_indices, chunk_lengths, window_indices = packing.plan_packing(
        np.array(sizes), 2048, max_padding=0.02
    )
    window_lengths = np.bincount(window_indices, chunk_lengths)
    assert np.bincount(doc_indices, chunk_lengths).tolist() == sizes
    assert window_lengths.max() <= 2048 and window_lengths.mean() > 0.97 * 2048


def test_packs_edge_case_texts_across_many_pools(spark):
    rng = random.Random(1)
    texts = dict(
        enumerate(
            [
                None,
                "",
                " \n",
                "<|endoftext|>",
                generate_text(0, 400_000),
                "a " * 15,
                "a " * 16,
            ]
        )
    )
    texts |= {
        doc_id: generate_text(doc_id, rng.randint(1, 12)) for doc_id in range(10, 600)
    }
    docs_df = with_extra_columns(
        create_documents_df(spark, texts.items()), "id", "start", "ids"
    )
    chunks_df = packing.pack_documents(
        docs_df, resolve_tokenizer_path(queries.PACKING_TOKENIZER), capacity=64
    )
    validate_packing_and_get_lengths(
        queries.with_checksums(chunks_df).collect(), texts, 64
    )


def test_packs_duplicates_and_null_ids_and_skips_padding_for_power_of_two_lengths(
    spark,
):
    [[token_id]] = get_reference_token_ids(queries.PACKING_TOKENIZER, ["a"])
    docs_df = create_documents_df(
        spark, [(1, "a a a a"), (1, "a a a a"), (None, "a a a")], partitions=1
    )
    chunks_df = packing.pack_documents(
        docs_df, resolve_tokenizer_path(queries.PACKING_TOKENIZER), capacity=8
    )
    sequences = [
        np.frombuffer(row.ids, "<u4").tolist()
        for row in packing.assemble_sequences(chunks_df, 8).collect()
    ]
    assert sorted(sequences) == [
        [token_id, token_id, token_id, 1],
        *[[token_id, token_id, token_id, token_id, 1, 0, 0, 0]] * 2,
    ]


def test_empty_table(spark):
    assert (
        packing.pack_documents(
            create_documents_df(spark, []),
            resolve_tokenizer_path(queries.PACKING_TOKENIZER),
        ).count()
        == 0
    )


def test_job_packs_sample_corpus_with_low_padding(spark, medium_dir):
    texts = dict(
        read_corpus_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    chunks = queries.pack_sequences(spark, medium_dir).collect()
    assert np.mean(validate_packing_and_get_lengths(chunks, texts, 2048)) > 0.99 * 2048
    assert all(
        chunk.length == chunk.doc_tokens for chunk in chunks if chunk.doc_tokens <= 2048
    )
