"""Tests for language identification: held-out accuracy and each type of evidence on synthetic languages."""

import pytest
from pyspark.sql.functions import col

from orderloom.llm import addresses, language, queries
from orderloom.llm.tables import SCHEMAS, read_corpus_table
from orderloom.llm.trigram_model import fit_trigram_model
from tests.llm.corpus import with_extra_columns
from tests.support import assert_rows_equal, create_df

GERMAN = "zug zeit platz " * 5
FRENCH = "eau beau peau. " * 5
EITHER = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (f"zug zeit platz {EITHER}", "de"),
        (f"eau beau peaux {EITHER}", "fr"),
        (None, "fr"),
        ("unlabelled", None),
    ]
    return fit_trigram_model(
        create_df(spark, "text string, lang string", rows), id_col="text"
    )


def test_accuracy_on_held_out_documents(spark, medium_dir):
    docs_df = read_corpus_table(spark, medium_dir, "documents")
    trained_model = fit_trigram_model(docs_df.filter("doc_id % 2 = 0"), 40)
    held_out_df = docs_df.filter("doc_id % 2 = 1")
    predictions_df = language.identify_languages(
        language.compute_text_evidence(held_out_df, trained_model),
        trained_model.languages,
    )
    assert (
        predictions_df.join(docs_df, "doc_id")
        .selectExpr("avg(int(language = lang))")
        .first()[0]
        > 0.99
    )


def test_page_metadata_determines_language_only_for_ambiguous_text(spark, model):
    def make_page(host, text, declared_lang=None):
        return f"http://{host}/", (
            f'<html lang="{declared_lang}"><p>{text}' if declared_lang else f"<p>{text}"
        )

    background_pages = [
        make_page("a.one.com", GERMAN),
        make_page("a.two.com", FRENCH),
        make_page("b.two.com", GERMAN),
    ] * 30
    background_pages += [make_page("a.three.com", FRENCH)] * 30
    cases = {
        make_page("a.two.com", EITHER): "fr",
        make_page("b.two.com", EITHER): "de",
        make_page("new.one.com", EITHER): "de",
        make_page("new.three.com", EITHER): "fr",
        make_page("new.at", EITHER): "de",
        make_page("new.fr", EITHER): "fr",
        make_page("new.org", EITHER, "FR-ca"): "fr",
        make_page("new.net", EITHER, "xx"): "und",
        make_page("a.one.com", FRENCH, "de"): "fr",
    }
    pages_df = create_df(
        spark,
        SCHEMAS["pages"],
        [(page_id, *row) for page_id, row in enumerate([*cases, *background_pages])],
    )
    predictions_df = language.identify_languages(
        language.compute_page_evidence(pages_df, model), model.languages
    )
    assert_rows_equal(
        predictions_df.filter(col("page_id") < len(cases)).select(
            "page_id", "language"
        ),
        enumerate(cases.values()),
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None, "s", "und"),
        (2, "", "s", "und"),
        (3, "12 + 34", None, "und"),
        (4, "漢字の文章", "s", "und"),
    ]
    rows += [
        (5, GERMAN.upper() * 20_000, None, "de"),
        (None, FRENCH, "", "fr"),
        *[(6, FRENCH, "s", "fr")] * 2,
    ]
    docs_df = with_extra_columns(
        create_df(spark, "doc_id bigint, text string, source string", rows),
        "id",
        "host",
        "language",
    )
    predictions_df = language.identify_languages(
        language.compute_text_evidence(docs_df, model), model.languages
    )
    assert_rows_equal(
        predictions_df.select("doc_id", "language", "accepted"),
        [(row[0], row[3], row[3] != "und") for row in rows],
    )


@pytest.mark.parametrize("rows", [[], [(1, "text", None, "s", 4)]])
def test_rejects_all_documents_without_training_labels(spark, rows):
    docs_df = create_df(spark, SCHEMAS["documents"], rows)
    untrained_model = fit_trigram_model(docs_df)
    predictions_df = language.identify_languages(
        language.compute_text_evidence(docs_df, untrained_model),
        untrained_model.languages,
    )
    assert_rows_equal(predictions_df.select("accepted"), [(False,)] * len(rows))


def test_extracts_host_domain_and_tld_from_url(spark):
    cases = {
        "HTTPS://me@WWW.Example.co.uk:8080/a@b?c": (
            "www.example.co.uk",
            "example.co.uk",
            "uk",
        ),
        "//a.b.example.org#top": ("a.b.example.org", "example.org", "org"),
        "src7": ("src7", "src7", ""),
        None: ("", "", ""),
    }
    host = addresses.extract_host(col("url"))
    url_parts_df = create_df(spark, "url string", zip(cases)).select(
        host, addresses.extract_registered_domain(host), addresses.extract_tld(host)
    )
    assert_rows_equal(url_parts_df, cases.values())


def test_job_covers_documents_and_pages(spark, small_dir):
    predictions_df = queries.identify_languages(spark, small_dir)
    expected_counts = [
        read_corpus_table(spark, small_dir, name).count()
        for name in ("documents", "pages", "pages")
    ]
    assert_rows_equal(
        predictions_df.selectExpr(
            "count(doc_id)", "count(page_id)", "count_if(language = declared)"
        ),
        [expected_counts],
    )
