"""Tests for suffix sorting and repeated passage removal against a brute-force reference."""

import hashlib
import random
import re
from collections import Counter
from itertools import groupby

import pytest

from orderloom.llm import queries, repeats, suffix_array
from orderloom.llm.tables import read_corpus_table
from tests.llm.corpus import create_documents_df, generate_text, with_extra_columns
from tests.support import assert_rows_equal, session_setting


@pytest.fixture
def many_slices(spark):
    """Disable partition coalescing so that equal keys span partition boundaries even in small sorts."""
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


def brute_force_deduplicate(texts, min_bytes):
    """Yield the repeated spans and remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[start : start + min_bytes])
        for data in encoded
        for start in range(len(data) - min_bytes + 1)
    )
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if counts[hash(data[start : start + min_bytes])] > 1:
                repeat_mask[start : start + min_bytes] = b"\1" * min_bytes
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(data)), repeat_mask.__getitem__)
            if is_repeated
        ]
        yield [(run[0], run[-1] + 1) for run in runs], bytes(
            b for b, is_repeated in zip(data, repeat_mask) if not is_repeated
        )


def find_repeated_word_byte_offsets(texts, min_words):
    """For each text, yield the byte offsets in word runs covered by repeated n-grams of ``min_words`` words."""
    matches_by_doc = [
        list(re.finditer(rb"\S+", (text or "").encode())) for text in texts
    ]
    ngrams_by_doc = [
        list(
            zip(*([word[0] for word in matches[shift:]] for shift in range(min_words)))
        )
        for matches in matches_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for matches, doc_ngrams in zip(matches_by_doc, ngrams_by_doc):
        starts = [start for start, ngram in enumerate(doc_ngrams) if counts[ngram] > 1]
        repeated_indices = {
            start + shift for start in starts for shift in range(min_words)
        }
        runs = [
            list(run)
            for is_repeated, run in groupby(
                range(len(matches)), repeated_indices.__contains__
            )
            if is_repeated
        ]
        yield {
            offset
            for run in runs
            for offset in range(matches[run[0]].start(), matches[run[-1]].end())
        }


def assert_matches_brute_force(spark, texts, min_bytes):
    result = repeats.remove_repeats(
        create_documents_df(spark, texts), min_bytes
    ).collect()
    actual = {
        row.row.doc_id: ([tuple(span) for span in row.spans], bytes(row.kept_bytes))
        for row in result
    }
    assert actual == dict(enumerate(brute_force_deduplicate(texts, min_bytes)))


@pytest.mark.parametrize("depth", [3, 30])
def test_ranks_order_suffixes_to_the_given_depth(spark, many_slices, depth):
    rng = random.Random(depth)
    sequences = [
        rng.choices([0, 1], [5, 1], k=rng.randint(1, 45)) for _ in range(60)
    ] + [[7] * 40] * 5
    sequences_df = spark.createDataFrame(
        list(enumerate(sequences)), "seq bigint, symbols array<bigint>"
    )
    ranked_rows = suffix_array.sort_suffixes(sequences_df, depth).collect()
    sorted_suffixes = sorted(
        (rank, rng.random(), row.symbols[pos : pos + depth])
        for row in ranked_rows
        for pos, rank in enumerate(row.ranks)
    )
    assert [prefix for *_, prefix in sorted_suffixes] == sorted(
        s[pos : pos + depth] for s in sequences for pos in range(len(s))
    )


@pytest.mark.parametrize("size", [20, 64, 400])
def test_overlapping_excerpts_match_brute_force(spark, many_slices, size):
    rng = random.Random(size)
    source = generate_text(size, 6 * size)

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(size // 2, 2 * size)] + rng.choice(
            ["", " ", "x", "ka"]
        )

    assert_matches_brute_force(
        spark,
        [
            "".join(sample_excerpt() for _ in range(rng.randint(1, 3)))
            for _ in range(45)
        ],
        size,
    )


@pytest.mark.parametrize("count", [3, 50])
def test_spans_are_union_of_word_and_byte_repeats(spark, many_slices, count):
    rng = random.Random(count)
    source = [word[:4] for word in generate_text(count, 60 * count).split()]

    def sample_excerpt():
        start = rng.randrange(len(source))
        excerpt_words = source[start : start + rng.randint(count // 2, 2 * count)]
        return "".join(
            word + rng.choice([" ", " ", " ", "\n", "\t ", "\r\n"])
            for word in excerpt_words
        )

    texts = [
        "".join(sample_excerpt() for _ in range(rng.randint(1, 3))) for _ in range(45)
    ]
    texts += [
        None,
        "",
        " " * 300,
        "a " * count,
        "b " * (count + 1),
        "c d " * 9000,
        "é" * 300,
    ]
    texts += [
        generate_text(10, 70_000),
        "start " + generate_text(10, 70_000),
        generate_text(10, count),
        generate_text(10, count - 1),
    ]
    result = repeats.find_repeats(
        create_documents_df(spark, texts), 400, min_words=count
    ).collect()
    expected = {}
    for doc_id, ((spans, _), offsets) in enumerate(
        zip(
            brute_force_deduplicate(texts, 400),
            find_repeated_word_byte_offsets(texts, count),
        )
    ):
        if offsets := offsets.union(*(range(*span) for span in spans)):
            boundaries = sorted(offsets ^ {offset + 1 for offset in offsets})
            expected[doc_id] = list(zip(boundaries[::2], boundaries[1::2]))
    assert {
        row.doc_id: [tuple(span) for span in row.spans] for row in result
    } == expected


def test_edge_case_texts_match_brute_force(spark):
    passage = generate_text(1, 90)
    ascii_text = generate_text(2, 400).encode("ascii", "ignore").decode()
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 400,
        "b" * 401,
        "cd" * 700,
        "é" * 300,
        (generate_text(3, 9) + "\n") * 30,
    ]
    texts += [
        f"1{ascii_text[:399]}2",
        f"3{ascii_text[:399]}4",
        f"5{ascii_text[500:900]}6",
        ascii_text[500:900],
    ]
    texts += [ascii_text[1000:1250], ascii_text[1250:1500], ascii_text[1000:1500]]
    texts += [
        f"{generate_text(seed, seed % 7)} {passage} {generate_text(-seed, seed % 5)}"
        for seed in range(100, 160)
    ]
    texts += [
        generate_text(4, 30_000),
        "start " + generate_text(4, 30_000),
        generate_text(5, 100) + "|" + generate_text(5, 100),
    ]
    assert_matches_brute_force(spark, texts, 400)


def test_long_texts_match_brute_force_across_chunk_boundaries(spark):
    long_text = generate_text(8, 100_000).encode("ascii", "ignore").decode()
    boundary_excerpts = [
        long_text[start : start + 400]
        for start in (repeats.STEP_BYTES - 1, repeats.STEP_BYTES + 500)
    ]
    assert_matches_brute_force(
        spark,
        [long_text, *boundary_excerpts, generate_text(9, 100_000), "ab " * 400_000],
        400,
    )


def test_handles_split_characters_duplicates_null_ids_and_column_collisions(spark):
    shared_text = generate_text(6, 100)
    duplicate_text = generate_text(7, 100)
    rows = [
        (1, f"aé{shared_text}éa"),
        (2, f"bĩ{shared_text}èb"),
        (3, duplicate_text),
        (3, duplicate_text),
        (None, shared_text),
    ]
    docs_df = with_extra_columns(
        create_documents_df(spark, rows), "doc", "spans", "row", "kept_text"
    )
    result_df = repeats.remove_repeats(docs_df).selectExpr(
        "row.doc_id", "hex(kept_bytes)", "kept_text", "row.spans"
    )
    expected = [(1, "61C3A961", "aa"), (2, "62C4A862", "bb"), (3, "", ""), (3, "", "")]
    assert_rows_equal(
        result_df,
        [
            (*row, "extra")
            for row in [
                *expected,
                (None, shared_text.encode().hex().upper(), shared_text),
            ]
        ],
    )


def test_empty_table(spark):
    assert repeats.remove_repeats(create_documents_df(spark, [])).count() == 0


def test_job_matches_brute_force_on_sample_corpus(spark, medium_dir):
    docs = read_corpus_table(spark, medium_dir, "documents").collect()
    expected = [
        (
            doc.doc_id,
            len(doc.text.encode()),
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (spans, kept_bytes) in zip(
            docs, brute_force_deduplicate([doc.text for doc in docs], 400)
        )
    ]
    assert_rows_equal(queries.find_repeated_passages(spark, medium_dir), expected)
