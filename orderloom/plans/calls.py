"""Parse the assistant's raw call log into a call ledger. Logged SQL is treated as text and never executed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, regexp_replace, try_add, when

from orderloom.functions import replies
from orderloom.functions.text import match_key
from orderloom.plans.model import MODEL_VIEW
from orderloom.settings import DEFAULT_PRICES, TokenPrices

NO_REPLY = "no_reply"
QUERY_FAILED = "query_failed"
ANSWERED = "answered"

# Keywords that are not allowed in a read-only query.
WRITE_KEYWORDS = (
    "INSERT",
    "UPDATE",
    "DELETE",
    "MERGE",
    "DROP",
    "CREATE",
    "ALTER",
    "TRUNCATE",
    "COPY",
)

_WORD_CHARACTER = "[A-Za-z0-9_]"


def parse_responses(
    call_log_df: DataFrame, prices: TokenPrices = DEFAULT_PRICES
) -> DataFrame:
    """Add the reply, SQL, status, token counts, cost and ``question_key`` to a batch or streaming call log.

    Cost is computed for every call, regardless of status.
    """
    body = col("body")
    response_fields = col("picked")
    parsed_df = (
        call_log_df.withColumn("parsed", replies.parse_body(body))
        .withColumn(
            "picked",
            replies.extract_response_fields(col("backend"), body, col("parsed")),
        )
        .withColumn("reply", replies.extract_reply_text(response_fields))
        .withColumns(
            {
                name: replies.parse_token_count(response_fields[name])
                for name in ("tokens_in", "tokens_out")
            }
        )
    )
    tokens_in = col("tokens_in")
    tokens_out = col("tokens_out")
    status = (
        when(col("reply").isNull(), NO_REPLY)
        .when(col("query_error").isNotNull(), QUERY_FAILED)
        .otherwise(ANSWERED)
    )
    return parsed_df.drop("body", "parsed", "picked").withColumns(
        {
            "status": status,
            "sql_text": replies.extract_sql(col("reply")),
            "tokens_total": try_add(tokens_in, tokens_out),
            "cost_usd": replies.token_cost(
                tokens_in, tokens_out, prices.price_in, prices.price_out
            ),
            "question_key": match_key("question"),
        }
    )


def build_ledger(
    call_log_df: DataFrame, columns: Sequence[str], prices: TokenPrices = DEFAULT_PRICES
) -> DataFrame:
    """Return one row per call, with ``call_id`` and the requested columns from ``parse_responses``.

    Redelivered rows are exact duplicates, so they can be deduplicated after parsing. The shuffle
    then carries only the requested columns rather than the response bodies.
    """
    return parse_responses(call_log_df, prices).select("call_id", *columns).distinct()


def screen_sql(call_log_df: DataFrame) -> DataFrame:
    """Return each distinct SQL text with its ``calls`` count and the ``with_screening`` checks."""
    queries_df = (
        build_ledger(call_log_df, ["sql_text"])
        .groupBy("sql_text")
        .agg(count("sql_text").alias("calls"))
    )
    return with_screening(queries_df.filter(col("calls") > 0))


def with_screening(queries_df: DataFrame) -> DataFrame:
    """Add checks that ``sql_text`` is a single read-only query referencing the clean model view.

    Single-quoted strings are ignored. These checks are keyword-based and do not guarantee that the SQL is safe.
    """
    code = col("code")

    def build_word_pattern(*words: str) -> str:
        return f"(?<!{_WORD_CHARACTER})(?i:{'|'.join(words)})(?!{_WORD_CHARACTER})"

    checks: dict[str, Column] = {
        "starts_as_query": code.rlike(rf"\A\W*+{build_word_pattern('SELECT', 'WITH')}"),
        "several_statements": code.contains(";"),
        "has_write_word": code.rlike(build_word_pattern(*WRITE_KEYWORDS)),
        "names_model": code.rlike(build_word_pattern(MODEL_VIEW)),
    }
    stripped_df = queries_df.withColumn(
        "code", regexp_replace("sql_text", "'[^']*+'", " ")
    )
    passes_checks = (
        col("starts_as_query")
        & col("names_model")
        & ~col("several_statements")
        & ~col("has_write_word")
    )
    return (
        stripped_df.withColumns(checks).drop("code").withColumn("passes", passes_checks)
    )
