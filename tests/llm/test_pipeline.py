"""Tests for the corpus pipeline, using synthetic documents with injected cases for each stage."""

import random
import string

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from orderloom.llm.batches import store
from orderloom.llm.tables import SCHEMAS
from tests.llm.corpus import (
    validate_packing_and_get_lengths,
    generate_text,
    with_extra_columns,
)
from tests.support import create_arrow_table, assert_rows_equal, create_df

ITEM, PASSAGE = generate_text("item", 30), "#" + generate_text("passage", 100) + "#"


def row(doc_id, text, lang="xx", source="s"):
    return doc_id, text, lang, source, None if text is None else len(text)


def write_corpus(output_dir, rows):
    pq.write_table(
        create_arrow_table(SCHEMAS["documents"], rows), output_dir / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table(SCHEMAS["benchmark"], [(1, ITEM)]),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean_texts = {
        doc_id: generate_text(doc_id, random.Random(doc_id).randint(5, 400))
        for doc_id in range(20)
    } | {20: generate_text(20, 60_000)}
    injected_texts = {
        30: None,
        31: "",
        32: "1234 5678",
        40: clean_texts[1],
        41: clean_texts[20] + " more",
        60: f"{generate_text(60, 50)} {ITEM}",
    }
    injected_texts |= {
        50: f"{generate_text(50, 300)}1{PASSAGE}1 ka",
        51: f"{generate_text(51, 300)}2{PASSAGE}2 lo",
        52: PASSAGE,
    }
    rows = [row(*entry) for entry in (clean_texts | injected_texts).items()]
    rows += [
        rows[2],
        row(None, generate_text("no id", 40)),
        row(33, "漢字の文章", None),
        row(21, generate_text(21, 50), None, None),
    ]
    sf_dir, texts = write_corpus(tmp_path, rows), {
        doc_id: text for doc_id, text, *_ in rows
    }
    docs_df = with_extra_columns(
        create_df(spark, SCHEMAS["documents"], rows),
        "row",
        "spans",
        "component_id",
        "accepted",
    )

    expected_dtypes = docs_df.dtypes
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{None, 30, 31, 32, 33}, {40, 41}, {52}, {60}]
    ):
        docs_df = store(stage(spark, docs_df, sf_dir), "test")
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        assert (
            docs_df.dtypes == expected_dtypes
            and {doc.doc_id for doc in docs_df.collect()} == texts.keys()
        )
    texts = {doc_id: text.replace(PASSAGE, "") for doc_id, text in texts.items()}
    assert sorted(
        (doc.doc_id, doc.text, doc.n_chars) for doc in docs_df.collect()
    ) == sorted((doc_id, text, len(text)) for doc_id, text in texts.items())
    validate_packing_and_get_lengths(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, sf_dir).collect(), texts, 2048
    )


def test_removes_fifty_word_repeats_regardless_of_byte_length(spark, tmp_path):
    at_threshold = " ".join(string.ascii_letters[:50])
    below_threshold = " ".join(string.ascii_letters[:-50:-1])
    texts = {
        1: f"één {at_threshold} ka",
        2: f"lo\n{at_threshold}\nmi",
        3: at_threshold,
        4: f"ne {below_threshold} ru",
        5: f"sa {below_threshold} ti",
    }
    docs_df = create_df(
        spark, SCHEMAS["documents"], [row(*entry) for entry in texts.items()]
    )
    expected = {1: "één  ka", 2: "lo\n\nmi", 4: texts[4], 5: texts[5]}
    result_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, str(tmp_path))
    assert_rows_equal(result_df, [row(*entry) for entry in expected.items()])


@pytest.mark.parametrize(
    "texts", [{}, {1: generate_text(1, 100), 2: generate_text(2, 3000)}]
)
def test_pipeline_runs_end_to_end(spark, tmp_path, texts):
    chunks = corpus_pipeline.run(
        spark, write_corpus(tmp_path, [row(*entry) for entry in texts.items()])
    ).collect()
    assert {chunk.doc_id for chunk in chunks} == texts.keys()


def test_drops_contaminated_documents_even_if_item_was_removed_as_repeat(
    spark, tmp_path
):
    leaked_passage = f"{ITEM} {generate_text('comment', 20)}"
    rows = [
        row(
            doc_id,
            f"{generate_text(doc_id, 200)} {leaked_passage} {generate_text(doc_id + 10, 200)}",
        )
        for doc_id in (1, 2)
    ] + [row(3, generate_text(3, 200))]
    assert {
        chunk.doc_id
        for chunk in corpus_pipeline.run(spark, write_corpus(tmp_path, rows)).collect()
    } == {3}
