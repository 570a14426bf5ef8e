"""Tests for benchmark leak detection, using injected copies and paraphrases of synthetic items."""

import random

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import decontamination, latent, queries
from orderloom.llm.decontamination import LeakRules, find_leaks
from orderloom.llm.passages import Passages
from orderloom.llm.tables import SCHEMAS, read_corpus_table
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_extra_columns,
    words,
)
from tests.support import assert_rows_equal, create_df


def create_benchmark_df(spark, texts):
    return create_df(spark, SCHEMAS["benchmark"], enumerate(texts))


def make_contaminated_text(seed, passage):
    return f"{generate_text(f'before {seed}', seed % 70)} {passage} {generate_text(f'after {seed}', seed % 45)}"


def replace_every_nth_word(text, n):
    """Replace one in every ``n`` words with a placeholder."""
    return " ".join(
        "other" if i % n == 1 else word for i, word in enumerate(text.split())
    )


def test_lcs_length_matches_dynamic_programming_reference():
    rng = random.Random(1)
    for _ in range(200):
        left, right = (rng.choices(range(5), k=rng.randint(0, 80)) for _ in range(2))
        row = [0] * (len(right) + 1)
        for a in left:
            prev_row = row[:]
            for j, b in enumerate(right):
                row[j + 1] = prev_row[j] + 1 if a == b else max(row[j], prev_row[j + 1])
        assert decontamination.common_subsequence_length(left, right) == row[-1]


def test_randomised_svd_approximates_exact_svd(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(words(i % 6, 25), k=32)) for i in range(300)]
    idf, count = latent.compute_idf(create_documents_df(spark, texts), 32)
    term_counts = Passages.cut(pa.array(texts), 32, 32).term_counts()
    tfidf = latent.TfIdf.over(idf, term_counts.columns)
    focus_vectors = tfidf.unit_vectors(
        Passages.cut(pa.array(texts[:1]), 32, 32).term_counts()
    )
    basis = latent.randomised_svd(
        create_documents_df(spark, texts),
        32,
        tfidf,
        focus_vectors,
        0.0,
        rank=6,
        power_passes=1,
    )
    matrix = tfidf.unit_vectors(term_counts).times(np.eye(len(basis)))
    assert count == 300 and np.allclose(basis.T @ basis, np.eye(6), atol=1e-5)
    assert ((matrix @ basis) ** 2).sum() > 0.999 * (
        np.linalg.svd(matrix).S[:6] ** 2
    ).sum()


@pytest.mark.parametrize("items, shard_bytes", [(1500, 10**6), (60, 6_000)])
def test_detects_copies_and_paraphrases_without_false_positives(
    spark, items, shard_bytes
):
    texts = [generate_text(f"item {i}", 12 + i % 100) for i in range(items)]
    docs = [
        make_contaminated_text(
            i,
            (
                text.upper().replace(" ", ",\n")
                if i % 2
                else replace_every_nth_word(text, 5)
            ),
        )
        for i, text in enumerate(texts)
    ]
    docs += [
        make_contaminated_text(i, " ".join(reversed(text.split())))
        for i, text in enumerate(texts)
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, docs),
        create_benchmark_df(spark, texts),
        shard_bytes=shard_bytes,
    )
    expected = [(i, i, "verbatim" if i % 2 else "paraphrase") for i in range(items)]
    assert_rows_equal(leaks_df.select("doc_id", "item_id", "kind"), expected)


def test_flags_only_excerpts_of_at_least_thirteen_words(spark):
    items = [words(f"item {i}", 60) for i in range(100)]
    docs = [
        make_contaminated_text(i, f"1 {' '.join(item[20 : 32 + i % 2])} 2")
        for i, item in enumerate(items)
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, docs),
        create_benchmark_df(spark, map(" ".join, items)),
    )
    assert_rows_equal(
        leaks_df.select("doc_id", "item_id"), [(i, i) for i in range(1, 100, 2)]
    )


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    question = generate_text("question", 30)
    benchmark_df = create_df(
        spark,
        "item_id bigint, text string, solution string",
        [(7, question, "Forty-two")],
    )
    docs_df = create_documents_df(
        spark,
        [
            make_contaminated_text(11, replace_every_nth_word(question, 3) + suffix)
            for suffix in (": forty two", ": nine")
        ],
    )
    assert_rows_equal(
        find_leaks(docs_df, benchmark_df, LeakRules(), "solution").select(
            "doc_id", "answer_found"
        ),
        [(0, True)],
    )


def test_handles_edge_case_rows_and_high_frequency_item(spark):
    common_item = generate_text("common", 15)
    short_item = generate_text("short", 5)
    rows = [
        (doc_id, make_contaminated_text(doc_id, common_item)) for doc_id in range(200)
    ]
    rows += [
        rows[0],
        (None, common_item),
        (200, None),
        (201, ""),
        (202, "?!"),
        (203, f"{generate_text(1, 200_000)} “{short_item}”"),
    ]
    docs_df = with_extra_columns(
        create_documents_df(spark, rows), "id", "item_id", "answer"
    )
    benchmark_df = create_benchmark_df(
        spark, [common_item, short_item, None, "", "..."]
    )
    leaks_df = find_leaks(
        docs_df,
        with_extra_columns(benchmark_df.union(benchmark_df), "answer", "doc_id"),
    )
    assert_rows_equal(
        leaks_df.select("doc_id", "item_id"),
        [*((doc_id, 0) for doc_id in range(200)), (203, 1)],
    )


@pytest.mark.parametrize(
    "texts, items", [([], ["a b"]), (["a b"], []), (["a b"], ["?"]), ([None], ["a b"])]
)
def test_empty_tables(spark, texts, items):
    assert (
        find_leaks(
            create_documents_df(spark, texts), create_benchmark_df(spark, items)
        ).count()
        == 0
    )


def test_job_finds_expected_leaks_in_sample_corpus(spark, medium_dir):
    docs, items = (
        read_corpus_table(spark, medium_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    expected = [
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    ]
    assert expected
    assert_rows_equal(
        queries.find_benchmark_leaks(spark, medium_dir).select("doc_id", "item_id"),
        expected,
    )
