"""Answer logged questions by running their approved SQL templates against the ``orders_clean`` view.

The logged SQL is never executed: only its literals are substituted into a template, as plain values.

Many queries differ only in their string lookup keys, as in ``customer_id = ?``. These are batched:
the template becomes a lateral subquery over a table of the keys, which Spark plans as an equi-join.
Other parameters, such as in ``LIMIT ?``, require a separate run per value.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    getbit,
    length,
    lit,
    replace,
    sha2,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from orderloom.concurrency import run_concurrently
from orderloom.operators.joins import join_dimension
from orderloom.plans import adhoc, approvals, calls
from orderloom.plans.calls import ANSWERED, NO_REPLY
from orderloom.settings import DEFAULT_PRICES, TokenPrices
from orderloom.sources.scratch import materialize

log = logging.getLogger(__name__)

NO_SQL = "no_sql"
REFUSED = "refused"
AWAITING_APPROVAL = "awaiting_approval"
FAILED = "failed"

# Skips quoted strings and captures each placeholder along with its preceding equals sign, if any.
_PLACEHOLDER = re.compile(r"'[^']*'|((?<![<>!])=\s*)?(\?)")


def answer_calls(
    call_log_df: DataFrame, approved_df: DataFrame, prices: TokenPrices = DEFAULT_PRICES
) -> DataFrame:
    """Return each call with its status and cost, with one row per result row.

    A call with a missing or empty result produces a single row. ``error`` holds the failure reason.
    """
    spark = call_log_df.sparkSession
    ledger_df = materialize(
        calls.build_ledger(
            call_log_df, ["sql_text", "tokens_total", "cost_usd"], prices
        ),
        "ledger",
    )
    queries_df = approvals.match_templates(ledger_df, approved_df)
    is_runnable = col("passes") & col("approval_id").isNotNull()
    queries_df = queries_df.withColumn(
        "statement",
        when(is_runnable, sha2(to_json(struct("approval_id", "literals")), 256)),
    )
    statements_df = (
        queries_df.filter(is_runnable)
        .select("statement", "approval_id", "sql_template", "literals")
        .distinct()
    )

    results_df = spark.createDataFrame(
        [], "statement string, answer string, error string"
    ).limit(0)
    results_df = reduce(DataFrame.union, _run_templates(statements_df), results_df)
    row_counts_df = results_df.groupBy("statement").agg(F.count("answer").alias("size"))
    status = (
        when(col("sql_text").isNull(), NO_REPLY)
        .when(~col("starts_as_query") & ~col("has_write_word"), NO_SQL)
        .when(~col("passes"), REFUSED)
        .when(~is_runnable, AWAITING_APPROVAL)
        .when(col("error").isNotNull(), FAILED)
        .otherwise(ANSWERED)
    )
    outcomes_df = join_dimension(
        queries_df, results_df.join(row_counts_df, "statement"), ["statement"]
    ).select(
        "sql_text",
        status.alias("status"),
        when(is_runnable, col("approval_id")).alias("approval_id"),
        when(status == ANSWERED, zeroifnull("size")).alias("result_rows"),
        "answer",
        "error",
    )
    answered_df = join_dimension(
        ledger_df, outcomes_df, ["sql_text"], "inner", key_counts=queries_df
    )
    return answered_df.select(
        "call_id", *outcomes_df.columns[:-1], "tokens_total", "cost_usd", "error"
    )


def _run_templates(statements_df: DataFrame) -> list[DataFrame]:
    """Run one batch per template and combination of ``constants``, the literals that are not lookup keys."""
    constants = col("literals")
    for approval_id, template in (
        statements_df.select("approval_id", "sql_template").distinct().collect()
    ):
        equality_flags = lit(
            [bool(match[1]) for match in _PLACEHOLDER.finditer(template) if match[2]]
        )
        template_constants = zip_with(
            "literals",
            equality_flags.cast("array<boolean>"),
            lambda literal, is_equality: when(
                ~(is_equality & literal.startswith("'")), literal
            ),
        )
        constants = when(
            col("approval_id") == approval_id, template_constants
        ).otherwise(constants)
    statements_df = statements_df.withColumn("constants", constants)
    statements_df = statements_df.withColumn(
        "run", sha2(to_json(struct("approval_id", "constants")), 256)
    )
    statements_df = materialize(statements_df, "statements")

    def run_batch(batch: Row) -> DataFrame:
        return _run_with_bisection(
            statements_df.filter(col("run") == batch.run), batch, batch.size
        )

    example = F.min(struct(*statements_df.columns)).alias("example")
    batches_df = (
        statements_df.groupBy("run")
        .agg(example, F.count("*").alias("size"))
        .select("example.*", "size")
    )
    return run_concurrently(
        statements_df.sparkSession, run_batch, batches_df.toLocalIterator()
    )


def _run_with_bisection(
    statements_df: DataFrame, example: Row, count: int, bit_index: int = 0
) -> DataFrame:
    """Run a batch of statements, recursively bisecting it on error to isolate the failing ones."""
    spark = statements_df.sparkSession
    example_sql = _fill_template(
        example.sql_template, [*map(_to_sql_literal, example.literals)]
    )
    outcome = adhoc.try_query(lambda: adhoc.build_validated_query(spark, example_sql))
    if outcome.error is None and count == 1:
        outcome = adhoc.run_query(spark, example_sql, lit(example.statement))
    elif outcome.error is None:
        outcome = adhoc.try_query(
            lambda: materialize(_run_lateral_join(statements_df, example), "answers")
        )
        if outcome.error is not None:
            halves = [
                statements_df.filter(
                    getbit(xxhash64("statement"), lit(bit_index)) == bit_value
                )
                for bit_value in (0, 1)
            ]
            result_dfs = [
                _run_with_bisection(half_df, half_df.first(), size, bit_index + 1)
                for half_df in halves
                if (size := half_df.count())
            ]
            return reduce(DataFrame.union, result_dfs)
    if outcome.error is None:
        return outcome.rows.withColumn("error", lit(None))
    log.warning("approved query %d failed: %s", example.approval_id, outcome.error)
    return statements_df.select("statement", lit(None), lit(outcome.error))


def _run_lateral_join(statements_df: DataFrame, example: Row) -> DataFrame:
    spark = statements_df.sparkSession
    view_name = f"asked_{uuid.uuid4().hex}"
    values, lookup_cols = [], {}
    for index, constant in enumerate(example.constants):
        values.append(
            f"{view_name}._value_{index}"
            if constant is None
            else _to_sql_literal(constant)
        )
        quoted = col("literals")[index]
        lookup_cols[f"_value_{index}"] = replace(
            substring(quoted, 2, length(quoted) - 2), lit("''"), lit("'")
        )
    statements_df.withColumns(lookup_cols).select(
        col("statement").alias("_statement"), *lookup_cols
    ).createTempView(view_name)
    try:
        subquery = _fill_template(example.sql_template, values)
        joined_df = spark.sql(
            f"SELECT _statement, struct(result.*) AS row FROM {view_name}, LATERAL ({subquery}\n) result"
        )
    finally:
        spark.catalog.dropTempView(view_name)
    return joined_df.select("_statement", adhoc.as_json(col("row")))


def _fill_template(template: str, values: Sequence[str]) -> str:
    value_iter = iter(values)
    return _PLACEHOLDER.sub(
        lambda match: f"{match[1] or ''} {next(value_iter)} " if match[2] else match[0],
        template,
    )


def _to_sql_literal(literal: str) -> str:
    """Render a logged literal as Spark SQL. Strings have all but ASCII alphanumerics and spaces escaped to prevent injection."""
    if not literal.startswith("'"):
        return literal
    text = literal[1:-1].replace("''", "'")
    return "'{}'".format(
        re.sub("[^A-Za-z0-9 ]", lambda match: f"\\U{ord(match[0]):08X}", text)
    )
