"""Run analysts' ad hoc Spark SQL against the ``orders_clean`` view or any Parquet path.

``spark.sql`` executes writes eagerly, and keyword checks cannot reliably tell what a statement does.
The SQL must therefore first parse as a single query, and its analyzed plan must read only the
allowed view. This guards against mistakes; it does not replace the cluster's access control.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from functools import reduce

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import lit, struct, to_json

from orderloom.concurrency import run_concurrently
from orderloom.plans.model import MODEL_VIEW
from orderloom.sources.scratch import materialize

log = logging.getLogger(__name__)

OK, FAILED = "ok", "failed"

# Leaf plan nodes that generate rows instead of reading a table.
_GENERATED_RELATION_NODES = {
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "Range",
    "CTERelationRef",
    "UnionLoopRef",
}

# Plan nodes and expressions that run shell commands or arbitrary Java methods.
_EXTERNAL_CODE_NODES = {"ScriptTransformation", "CallMethodViaReflection", "TryReflect"}

# SQLSTATE classes for query and data errors, as opposed to storage or cluster failures.
_QUERY_ERROR_SQLSTATE_CLASSES = ("0A", "21", "22", "42", "54", "P0")


class QueryRejectedError(ValueError):
    """Raised when the SQL is not a single read-only query over the allowed tables."""


@dataclass(frozen=True)
class QueryOutcome:
    """The result of a query: materialized ``rows`` on success, or an ``error`` message on failure."""

    rows: DataFrame | None = None
    error: str | None = None


def build_validated_query(
    spark: SparkSession,
    sql_text: str | None,
    allowed_tables: Collection[str] = (MODEL_VIEW,),
) -> DataFrame:
    """Validate the query and return it as a lazy DataFrame.

    ``allowed_tables`` lists view names and fully qualified table names (with catalog and database).
    Raises ``QueryRejectedError``, or Spark's own parse or analysis error.
    """
    if sql_text is None:
        raise QueryRejectedError("there is no SQL text")
    if not _is_single_query(spark, sql_text):
        raise QueryRejectedError("only a read-only query may be run")
    query_df = spark.sql(sql_text)
    _validate_plan(
        query_df._jdf.queryExecution().analyzed(),
        [name.lower() for name in allowed_tables],
    )
    return query_df


def query_parquet(
    spark: SparkSession, path: str, view_name: str, sql_text: str | None
) -> DataFrame:
    """Register a Parquet file or directory (flat or partitioned) as a temp view and run a validated query on it."""
    spark.read.parquet(path, mergeSchema=True).createOrReplaceTempView(view_name)
    return build_validated_query(spark, sql_text, [view_name])


def _is_single_query(spark: SparkSession, sql_text: str) -> bool:
    """Return whether the SQL parses as a single query, without executing it. Syntax errors propagate."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    parser.parsePlan(sql_text)
    try:
        # DESCRIBE QUERY accepts exactly one query, allowing comments and trailing semicolons.
        return (
            parser.parsePlan(f"DESCRIBE QUERY {sql_text}").nodeName()
            == "DescribeQueryCommand"
        )
    except ParseException:
        return False


def _iter_scala_seq(sequence) -> Iterator:
    return (sequence.apply(index) for index in range(sequence.size()))


def _validate_plan(plan, allowed_tables: Collection[str]) -> None:
    """Reject an analyzed plan if it or any subquery reads a disallowed table or runs external code."""
    nodes, expressions = [plan], []
    while nodes:
        node = nodes.pop()
        node_type = _validate_node_type(node)
        if _get_relation_name(node, node_type) in allowed_tables:
            continue
        if node_type == "View" or (
            node.children().isEmpty() and node_type not in _GENERATED_RELATION_NODES
        ):
            raise QueryRejectedError(f"only {', '.join(allowed_tables)} may be read")
        nodes += [
            *_iter_scala_seq(node.children()),
            *_iter_scala_seq(node.subqueries()),
        ]
        expressions += _iter_scala_seq(node.expressions())
    while expressions:
        expression = expressions.pop()
        _validate_node_type(expression)
        expressions += _iter_scala_seq(expression.children())


def _get_relation_name(node, node_type: str) -> str | None:
    if node_type == "LogicalRelation" and node.catalogTable().isDefined():
        return node.catalogTable().get().qualifiedName().lower()
    return (
        node.desc().identifier().unquotedString().lower()
        if node_type == "View"
        else None
    )


def _validate_node_type(node) -> str:
    node_type = node.nodeName()
    if node_type in _EXTERNAL_CODE_NODES:
        raise QueryRejectedError("a query may not run outside code")
    return node_type


def as_json(row: Column) -> Column:
    """Serialize a result row to a JSON ``answer`` column, keeping null fields."""
    return to_json(row, {"ignoreNullFields": "false"}).alias("answer")


def run_query(
    spark: SparkSession, sql_text: str | None, *label_cols: Column
) -> QueryOutcome:
    """Execute a query and return ``label_cols`` with each row as JSON. Query errors are returned, not raised.

    The result is materialized to scratch storage, so it can be any size and runtime errors surface here.
    """
    answer = as_json(struct("*"))
    return try_query(
        lambda: materialize(
            build_validated_query(spark, sql_text).select(*label_cols, answer),
            "answers",
        )
    )


def try_query(query_fn: Callable[[], DataFrame]) -> QueryOutcome:
    """Call ``query_fn`` and capture query errors in the outcome. Storage and cluster failures propagate."""
    try:
        return QueryOutcome(rows=query_fn())
    except (QueryRejectedError, PySparkException) as error:
        message = str(error)
    except Py4JJavaError as error:
        cause = error.java_exception
        while cause.getCause() is not None:
            cause = cause.getCause()
        if not _is_query_error(cause):
            raise
        message = cause.toString()
    return QueryOutcome(error=message.strip().partition("\n")[0])


def _is_query_error(cause) -> bool:
    gateway = SparkContext._gateway
    if is_instance_of(gateway, cause, "org.apache.spark.SparkThrowable"):
        return (cause.getSqlState() or "").startswith(_QUERY_ERROR_SQLSTATE_CLASSES)
    return any(
        is_instance_of(gateway, cause, f"java.lang.{error_type}Exception")
        for error_type in ("Arithmetic", "IllegalArgument")
    )


def run_saved(saved_queries_df: DataFrame) -> DataFrame:
    """Run a manually maintained list of queries as separate Spark jobs, continuing past failed queries.

    Returns:
        ``query_id``, ``status``, ``result_rows``, ``answer`` and ``error``, with one row per result
        row. A failed query or an empty result produces a single row with a null answer.
    """
    spark = saved_queries_df.sparkSession
    null_answer_df = spark.range(1, numPartitions=1).select(
        lit(None).cast("string").alias("answer")
    )

    def format_outcome(query_id: int | None, outcome: QueryOutcome) -> DataFrame:
        row_count = None if outcome.rows is None else outcome.rows.count()
        return (outcome.rows if row_count else null_answer_df).select(
            lit(query_id).cast("bigint").alias("query_id"),
            lit(FAILED if row_count is None else OK).alias("status"),
            lit(row_count).cast("bigint").alias("result_rows"),
            "answer",
            lit(outcome.error).cast("string").alias("error"),
        )

    def run_saved_query(saved_query: Row) -> DataFrame:
        outcome = run_query(spark, saved_query.sql_text)
        if outcome.error is not None:
            log.warning(
                "saved query %d failed: %s", saved_query.query_id, outcome.error
            )
        return format_outcome(saved_query.query_id, outcome)

    result_dfs = run_concurrently(
        spark,
        run_saved_query,
        saved_queries_df.select("query_id", "sql_text").toLocalIterator(),
    )
    return reduce(
        DataFrame.union, result_dfs, format_outcome(None, QueryOutcome()).limit(0)
    )
