"""Tests that token counts and IDs match the tokenizers library."""

import random
from unittest.mock import Mock

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from orderloom.llm import queries, tokens
from orderloom.llm.tables import read_corpus_table
from tests.llm.corpus import (
    create_documents_df,
    get_reference_token_ids,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_rows_equal

TEXT_FRAGMENTS = [
    *" \n\t\r\v\x1c\x85\u00a0\u2003\u2028\u3000\u180e\0'sS.,1٣éàİΣ漢😀\u0301",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]


def awkward_texts(count):
    rng = random.Random(count)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 14))) for _ in range(count)
    ]


def test_token_counts_match_reference_on_edge_cases(spark):
    texts = [
        None,
        "",
        " ",
        "x" * 50_000,
        generate_text(1, 50_000),
        *awkward_texts(4000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (2, " ")]
    docs_df = with_extra_columns(create_documents_df(spark, rows), "id", "n_tokens")
    reference_ids = get_reference_token_ids(
        queries.COUNTING_TOKENIZER, [text for _, text in rows]
    )
    expected = [
        (doc_id, len((text or "").encode()), len(token_ids))
        for (doc_id, text), token_ids in zip(rows, reference_ids)
    ]
    assert_rows_equal(
        tokens.count_tokens(
            docs_df, tokens.resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "name", [queries.PACKING_TOKENIZER, queries.COUNTING_TOKENIZER]
)
def test_token_ids_match_reference_across_cache_evictions(name, monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 200_000)
    encoder = tokens.Encoder.from_file(tokens.resolve_tokenizer_path(name))
    for texts in ([""], *map(awkward_texts, range(2000, 2005))):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == get_reference_token_ids(name, texts)


def test_plain_words_skip_normalisation_and_pre_tokenization(monkeypatch):
    path = tokens.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    encoder = tokens.Encoder.from_file(path)
    tokenizer = Mock(wraps=Tokenizer.from_file(path))
    monkeypatch.setattr(tokens, "_load", lambda _: tokenizer)
    text = "Plain WORDS, then?!\n  it's naïve unheardofword."
    assert [encoder.encode(pa.array([text]))[0].tolist()] == get_reference_token_ids(
        queries.PACKING_TOKENIZER, [text]
    )
    assert [call.args[0].split() for call in tokenizer.encode.call_args_list[1:]] == [
        ["it's", "naïve"]
    ]


def test_matches_added_token_inside_plain_word(tmp_path):
    tokenizer = Tokenizer.from_file(
        tokens.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    tokenizer.add_tokens(["zqz"])
    tokenizer.save(path := str(tmp_path / "added.json"))
    assert (
        tokens.Encoder.from_file(path).encode(pa.array(["azqzb"]))[0].tolist()
        == tokenizer.encode("azqzb").ids
    )


def test_single_token_fast_path_excludes_unreachable_vocabulary_entries(
    spark, tmp_path
):
    vocabulary = {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4, "abc": 5}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(path := str(tmp_path / "tiny.json"))
    assert tokens.find_single_token_strings(tokenizer) == vocabulary.keys() - {"abc"}
    assert_rows_equal(
        tokens.count_tokens(create_documents_df(spark, ["abc", "ab"]), path),
        [(0, 3, 2), (1, 2, 1)],
    )


def test_count_tokens_rejects_normalising_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokens.count_tokens(
            create_documents_df(spark, ["a"]),
            tokens.resolve_tokenizer_path(queries.PACKING_TOKENIZER),
        )


def test_empty_table(spark):
    assert (
        tokens.count_tokens(
            create_documents_df(spark, []),
            tokens.resolve_tokenizer_path(queries.COUNTING_TOKENIZER),
        ).count()
        == 0
    )


def test_job_counts_tokens_in_sample_corpus(spark, small_dir):
    docs = read_corpus_table(spark, small_dir, "documents").collect()
    counts = map(
        len,
        get_reference_token_ids(queries.COUNTING_TOKENIZER, [doc.text for doc in docs]),
    )
    expected = [
        (doc.doc_id, len(doc.text.encode()), count, count > 512)
        for doc, count in zip(docs, counts)
    ]
    assert_rows_equal(queries.count_document_tokens(spark, small_dir), expected)
