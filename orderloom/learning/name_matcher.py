"""Entity matching for restaurant names, trained on pairs labelled by data stewards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    concat,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sqrt,
    struct,
    substr,
    substring_index,
    trim,
    try_divide,
    zeroifnull,
)

from orderloom.functions.text import strip_branch_suffix
from orderloom.learning.logistic import LogisticModel, fit_logistic
from orderloom.learning.scores import Scores, compute_classification_metrics
from orderloom.sources.scratch import materialize

PAIR_FEATURES = (
    "bigram_overlap",
    "trigram_overlap",
    "first_word_changes",
    "later_word_changes",
    "unshared_letters",
)
MATCHER_PENALTY = 1e-3


def _normalize_name(name: Column) -> Column:
    """Lowercase the name, expand ``&`` to ``and``, remove the branch suffix and punctuation, and collapse whitespace."""
    expanded = replace(strip_branch_suffix(name), lit("&"), lit(" and "))
    cleaned = regexp_replace(
        regexp_replace(expanded, r"(?U)[^\p{L}\p{M}\p{N}\s]+", ""), r"(?U)\s+", " "
    )
    return trim(cleaned)


def _char_ngrams(text: Column, size: int) -> Column:
    """Return the character n-grams of length ``size``, padding the text with a space at each end."""
    return regexp_extract_all(
        concat(lit(" "), text, lit(" ")), lit(f"(?=(.{{{size}}}))."), 1
    )


def with_pair_features(pairs: DataFrame) -> DataFrame:
    """Add ``PAIR_FEATURES`` for ``name_a`` and ``name_b``. All features are symmetric in the two names.

    The features compare n-grams of the full names, in time linear in their length.
    """

    def build_ngram_struct(name_col: str) -> Column:
        first_word = substring_index(name_col, " ", 1)
        compact = replace(name_col, lit(" "))
        return struct(
            _char_ngrams(first_word, 2).alias("first"),
            _char_ngrams(substr(compact, length(first_word) + 1), 2).alias("later"),
            *(
                _char_ngrams(compact, size).alias(name)
                for size, name in enumerate(("letters", "bigrams", "trigrams"), 1)
            ),
        )

    names = ("name_a", "name_b")
    normalized = pairs.withColumns(
        {"_a": _normalize_name(least(*names)), "_b": _normalize_name(greatest(*names))}
    )
    a, b = col("_a"), col("_b")

    def intersection_size(field: str) -> Column:
        return F.size(array_intersect(a[field], b[field]))

    def union_size(field: str) -> Column:
        return F.size(array_union(a[field], b[field]))

    features = {
        "bigram_overlap": zeroifnull(
            try_divide(intersection_size("bigrams"), union_size("bigrams"))
        ),
        "trigram_overlap": zeroifnull(
            try_divide(intersection_size("trigrams"), union_size("trigrams"))
        ),
        "first_word_changes": sqrt(union_size("first") - intersection_size("first")),
        "later_word_changes": sqrt(union_size("later") - intersection_size("later")),
        "unshared_letters": sqrt(union_size("letters") - intersection_size("letters")),
    }
    return (
        normalized.withColumns(
            {"_a": build_ngram_struct("_a"), "_b": build_ngram_struct("_b")}
        )
        .withColumns(features)
        .drop("_a", "_b")
    )


def train_matcher(reviews: DataFrame) -> LogisticModel:
    """Fit the matcher on the labelled pairs. Duplicate and conflicting labels are all included."""
    labelled = reviews.filter(col("same_restaurant").isin(0, 1))
    return fit_logistic(
        with_pair_features(labelled), PAIR_FEATURES, "same_restaurant", MATCHER_PENALTY
    )


def score_pairs(pairs: DataFrame, matcher: LogisticModel) -> DataFrame:
    """Add ``match_probability`` to pairs of names."""
    return with_pair_features(pairs).select(
        *pairs.columns, matcher.probability().alias("match_probability")
    )


def score_newer_reviews(reviews: DataFrame, train_before: date) -> Scores:
    """Train on the pairs queued before ``train_before`` and score the later ones, including unlabelled pairs."""
    is_training = col("queued_at") < train_before
    matcher = train_matcher(reviews.filter(is_training))
    scored = score_pairs(reviews.filter(~is_training), matcher)
    scored = materialize(
        scored.select("review_id", "same_restaurant", "match_probability"), "scores"
    )
    metrics = compute_classification_metrics(
        scored, "same_restaurant", "match_probability"
    )
    return Scores(scored, metrics | {"converged": matcher.converged})
