"""Match model-generated SQL against analyst-approved templates without executing it.

Queries are compared as tokens, ignoring case and whitespace outside string literals. A ``?`` in a
template matches one literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_join,
    array_min,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    struct,
    transform,
    when,
    zip_with,
)

from orderloom.operators.joins import join_dimension
from orderloom.operators.ordered import with_running_total
from orderloom.plans import calls
from orderloom.settings import DEFAULT_PRICES, TokenPrices
from orderloom.sources.scratch import materialize

# Matches a quoted string, a number, a keyword or identifier, or any other character except ASCII whitespace.
TOKEN = r"(?:'[^']*+')++|[0-9]+(?:\.[0-9]+)?|[A-Za-z_][A-Za-z0-9_]*|[^ \t-\r]"
PLACEHOLDER = "?"
RANKED_DECIMALS = 7


def match_templates(ledger_df: DataFrame, approved_df: DataFrame) -> DataFrame:
    """Match the ledger against the approved templates, returning one row per distinct ``sql_text``.

    Each row has the call ``count``, the ``calls.with_screening`` checks and the query ``shape``. If any
    template matches, it also has the lowest matching ``approval_id``, that ``sql_template`` and the
    ``literals`` bound to its placeholders.
    """
    queries_df = calls.with_screening(ledger_df.groupBy("sql_text").count())
    queries_df = queries_df.withColumn("tokens", _tokenize("sql_text")).withColumn(
        "shape", _query_shape("tokens")
    )
    templates_df = approved_df.withColumn("wanted", _tokenize("sql_template")).groupBy(
        _query_shape("wanted").alias("shape")
    )
    templates_df = templates_df.agg(
        collect_list(struct("approval_id", "sql_template", "wanted")).alias("templates")
    )

    def matches_template(template: Column) -> Column:
        token_matches = zip_with(
            "tokens",
            template["wanted"],
            lambda token, expected: when(
                expected == PLACEHOLDER, _is_literal(token)
            ).otherwise(token == expected),
        )
        return ~array_contains(token_matches, False)

    matched_df = queries_df.join(templates_df, "shape", "left").withColumn(
        "fit", array_min(F.filter("templates", matches_template))
    )
    literals = array_compact(
        zip_with(
            "tokens",
            "fit.wanted",
            lambda token, expected: when(expected == PLACEHOLDER, token),
        )
    )
    result_df = matched_df.select(
        *queries_df.columns,
        "fit.approval_id",
        "fit.sql_template",
        literals.alias("literals"),
    )
    return materialize(result_df.drop("tokens"), "sql-texts")


def build_approval_queue(
    call_log_df: DataFrame, approved_df: DataFrame, prices: TokenPrices = DEFAULT_PRICES
) -> DataFrame:
    """Group queries that match no approved template by shape, and rank the shapes by total call cost."""
    ledger_df = materialize(
        calls.build_ledger(call_log_df, ["sql_text", "user_id", "cost_usd"], prices),
        "ledger",
    )
    unmatched_df = match_templates(ledger_df, approved_df).filter(
        (col("sql_text") != "") & col("approval_id").isNull()
    )
    pending_df = join_dimension(
        ledger_df,
        unmatched_df.select("sql_text", "shape", "passes"),
        ["sql_text"],
        "inner",
        key_counts=unmatched_df,
    )
    shapes_df = pending_df.groupBy("shape").agg(
        count("*").alias("calls"),
        count_if(~col("passes")).alias("refused_calls"),
        count_distinct("user_id").alias("users"),
        F.sum("cost_usd").alias("cost_usd"),
        min_by("sql_text", "call_id").alias("example_sql"),
    )
    shapes_df = materialize(
        shapes_df.withColumn("cheapness", -F.round("cost_usd", RANKED_DECIMALS)),
        "shapes",
    )
    cumulative_counts_df = with_running_total(
        shapes_df.groupBy("cheapness").count(), [], ["cheapness"], "count", "up_to_here"
    )
    ranks_df = cumulative_counts_df.select(
        "cheapness", (col("up_to_here") - col("count") + 1).alias("queue_rank")
    )
    return join_dimension(
        shapes_df, materialize(ranks_df, "ranks"), ["cheapness"], "inner"
    ).drop("cheapness")


def _tokenize(text_col: str) -> Column:
    tokens = regexp_extract_all(text_col, lit(TOKEN), 0)
    return transform(
        tokens,
        lambda token: when(token.rlike("^[A-Za-z_]"), lower(token)).otherwise(token),
    )


def _is_literal(token: Column) -> Column:
    return token.rlike("(?s)^(?:[0-9]|'.)")


def _query_shape(tokens_col: str) -> Column:
    masked_tokens = transform(
        tokens_col, lambda token: when(_is_literal(token), PLACEHOLDER).otherwise(token)
    )
    return array_join(masked_tokens, " ")
