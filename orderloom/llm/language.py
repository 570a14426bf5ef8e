"""Bayesian language identification that combines text, declared language and URL-based priors.

    P(language | row)  ~  P(text | language) * P(declared | language) * P(language | host, domain, suffix)

The last two factors need no labels: they are aggregated from the text likelihoods of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    element_at,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    transform,
    when,
    zip_with,
)

from orderloom.llm.addresses import extract_registered_domain, extract_host, extract_tld
from orderloom.llm.article import extract_article_text
from orderloom.llm.batches import map_batches, store, sanitize_utf8
from orderloom.llm.html_blocks import parse_page
from orderloom.llm.trigram_model import TrigramModel

UNDETERMINED = "und"

# Country-code TLDs, grouped by their dominant language.
COUNTRY_SUFFIXES = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}
SUFFIX_TRUST = 0.5
DECLARATION_TRUST = 0.8
# Smoothing pseudo-count: the weight, in rows, of a parent level's prior and of the default declaration likelihoods.
PRIOR_ROWS = 10.0

_DECLARATION_PATTERNS = (
    r"""(?i)<html\s(?:[^<>]*?[\s:])?lang\s*=\s*["']?\s*([a-z]+)""",
    r"""(?i)<meta\s(?=[^<>]*content-language)[^<>]*?\bcontent\s*=\s*["']?\s*([a-z]+)""",
)
_EVIDENCE_SCHEMA = "id bigint, host string, declared string, likelihoods array<double>, familiar double"


def compute_text_evidence(
    docs: DataFrame,
    model: TrigramModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    address_col: str = "source",
) -> DataFrame:
    """Compute language evidence for plain texts, with ``declared`` null. ``address_col`` holds a URL or source name."""
    columns = (
        col(id_col),
        extract_host(col(address_col)),
        lit(None).cast("string"),
        sanitize_utf8(text_col),
    )
    return _compute_evidence(
        docs.select(*columns), model, is_html=False
    ).withColumnRenamed("id", id_col)


def compute_page_evidence(pages: DataFrame, model: TrigramModel) -> DataFrame:
    """Compute language evidence for web pages from their article text, HTML language declaration and URL."""
    declared = coalesce(
        *(
            nullif(regexp_extract("html", pattern, 1), lit(""))
            for pattern in _DECLARATION_PATTERNS
        )
    )
    columns = (
        "page_id",
        extract_host(col("url")),
        lower(declared),
        sanitize_utf8("html"),
    )
    return _compute_evidence(
        pages.select(*columns), model, is_html=True
    ).withColumnRenamed("id", "page_id")


def identify_languages(
    evidence: DataFrame,
    languages: Sequence[str],
    min_confidence: float = 0.6,
    min_trigram_coverage: float = 0.5,
) -> DataFrame:
    """Predict each row's language from ``compute_text_evidence``, ``compute_page_evidence`` or their union.

    ``languages`` must be the languages of the model that produced the evidence.

    A row is rejected as ``und`` if its text has no letters (including null and empty texts), if the
    fraction of its trigrams known from any language is below ``min_trigram_coverage``, or if no language
    reaches ``min_confidence``. Ties go to the first language. Rows without an address are grouped as one
    host, and missing or unknown language declarations are ignored. Each input row produces one output
    row, including duplicates and null ids.

    Returns:
        The id columns, ``language``, its ``confidence``, ``accepted``, and the ``text_language`` and
        ``declared`` language that contributed to the prediction.
    """
    id_cols = [
        name
        for name in evidence.columns
        if name not in ("host", "declared", "likelihoods", "familiar")
    ]
    has_coverage = (col("familiar") >= min_trigram_coverage) & (col("familiar") > 0)
    votes_df = evidence.withColumn(
        "votes", transform("likelihoods", lambda prob: prob * has_coverage.cast("int"))
    )
    enriched_df = votes_df.join(
        _estimate_host_priors(votes_df, languages), "host", "left"
    )
    enriched_df = enriched_df.join(
        broadcast(_estimate_declaration_likelihoods(votes_df, languages)),
        "declared",
        "left",
    )

    prior = _smooth_votes(
        _subtract_votes(col("host_votes"), col("votes")), col("domain_prior")
    )
    declaration_likelihoods = coalesce(
        "declaration_odds", array_repeat(lit(1.0), len(languages))
    )
    joint = zip_with(
        zip_with("likelihoods", prior, lambda a, b: a * b),
        declaration_likelihoods,
        lambda a, b: a * b,
    )
    confidence = array_max("joint") / _array_sum(col("joint"))
    scored_df = enriched_df.withColumn("joint", joint).withColumn(
        "confidence", when(has_coverage, confidence).otherwise(0.0)
    )
    is_accepted = has_coverage & (col("confidence") >= min_confidence)
    return scored_df.select(
        *id_cols,
        when(is_accepted, _most_likely_language("joint", languages))
        .otherwise(UNDETERMINED)
        .alias("language"),
        "confidence",
        is_accepted.alias("accepted"),
        when(has_coverage, _most_likely_language("likelihoods", languages))
        .otherwise(UNDETERMINED)
        .alias("text_language"),
        "declared",
    )


def _compute_evidence(df: DataFrame, model: TrigramModel, is_html: bool) -> DataFrame:
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Sequence:
        texts = batch["text"]
        if is_html:
            texts = pa.array(
                [extract_article_text(parse_page(html)) for html in texts.to_pylist()]
            )
        likelihoods, trigram_coverage = broadcast_model.value.score(texts)
        return *batch.columns[:3], list(likelihoods), trigram_coverage

    return store(
        map_batches(
            df.toDF("id", "host", "declared", "text"), score_batch, _EVIDENCE_SCHEMA
        ),
        "language-evidence",
    )


def _estimate_host_priors(votes_df: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return each host's vote totals and the prior derived from its domain, its TLD and the whole corpus.

    Each level is smoothed towards its parent and excludes the votes of the child being estimated
    (leave-one-out), so no row is counted twice or contributes to its own prior.
    """
    hosts = votes_df.groupBy("host").agg(
        _sum_votes("votes", languages).alias("host_votes")
    )
    hosts = store(
        hosts.withColumns(
            {
                "domain": extract_registered_domain(col("host")),
                "suffix": extract_tld(col("host")),
            }
        ),
        "hosts",
    )
    domains = hosts.groupBy("domain").agg(
        _sum_votes("host_votes", languages).alias("domain_votes")
    )
    suffixes = hosts.groupBy("suffix").agg(
        _sum_votes("host_votes", languages).alias("suffix_votes")
    )

    global_prior = 1 + np.array(
        hosts.agg(_sum_votes("host_votes", languages)).first()[0]
    )
    global_prior /= global_prior.sum()
    prior = lit(global_prior.tolist())
    for language, one_hot in zip(languages, np.eye(len(languages))):
        country_prior = lit(
            (SUFFIX_TRUST * one_hot + (1 - SUFFIX_TRUST) * global_prior).tolist()
        )
        if language in COUNTRY_SUFFIXES:
            prior = when(
                col("suffix").isin(COUNTRY_SUFFIXES[language].split()), country_prior
            ).otherwise(prior)

    hierarchy_df = hosts.join(store(domains, "domains"), "domain").join(
        store(suffixes, "suffixes"), "suffix"
    )
    hierarchy_df = hierarchy_df.withColumn(
        "suffix_prior",
        _smooth_votes(_subtract_votes(col("suffix_votes"), col("domain_votes")), prior),
    )
    domain_prior = _smooth_votes(
        _subtract_votes(col("domain_votes"), col("host_votes")), col("suffix_prior")
    )
    return store(
        hierarchy_df.select("host", "host_votes", domain_prior.alias("domain_prior")),
        "host-priors",
    )


def _estimate_declaration_likelihoods(
    votes_df: DataFrame, languages: Sequence[str]
) -> DataFrame:
    """Estimate P(declared | language), returning one row per declared language."""
    num_languages = len(languages)
    votes = PRIOR_ROWS * (
        DECLARATION_TRUST * np.eye(num_languages)
        + (1 - DECLARATION_TRUST) / num_languages
    )
    declared_votes_df = (
        votes_df.filter(col("declared").isin(*languages))
        .groupBy("declared")
        .agg(_sum_votes("votes", languages))
    )
    for declared, observed_votes in declared_votes_df.collect():
        votes[languages.index(declared)] += observed_votes
    likelihood_table = pa.table(
        {
            "declared": list(languages),
            "declaration_odds": (votes / votes.sum(axis=0)).tolist(),
        }
    )
    return votes_df.sparkSession.createDataFrame(likelihood_table)


def _sum_votes(votes_col: str, languages: Sequence[str]) -> Column:
    return array(
        *(coalesce(F.sum(col(votes_col)[i]), lit(0.0)) for i in range(len(languages)))
    )


def _subtract_votes(votes: Column, excluded_votes: Column) -> Column:
    return zip_with(
        votes,
        excluded_votes,
        lambda total, excluded: greatest(total - excluded, lit(0.0)),
    )


def _smooth_votes(votes: Column, prior: Column) -> Column:
    return zip_with(
        votes,
        prior,
        lambda count, prob: (count + PRIOR_ROWS * prob)
        / (_array_sum(votes) + PRIOR_ROWS),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _most_likely_language(scores_col: str, languages: Sequence[str]) -> Column:
    return element_at(
        lit(list(languages)),
        array_position(scores_col, array_max(scores_col)).cast("int"),
    )
