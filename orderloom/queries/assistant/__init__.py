"""Ad hoc SQL on the published model, plus cost and quality reports for the text-to-SQL assistant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans import adhoc, answers, approvals, calls, model, publishing, spend
from orderloom.settings import DEFAULT_PRICES, DEFAULT_USAGE, TokenPrices, UsagePlan
from orderloom.sources.tables import read_orders_and_aliases, read_table
from orderloom.sources.warehouse import Warehouse

DELIVERY_TIME_BY_AREA_AND_MONTH = """
SELECT area, date_format(order_date, 'yyyy-MM') AS order_month,
       count(*) AS orders, avg(delivery_minutes) AS avg_delivery_min
FROM typed_orders
GROUP BY area, order_month
"""


def _read_call_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_calls")


def _open_or_publish_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    """Register the published model as a view, publishing it first if it does not exist."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    if not publishing.model_table(warehouse).exists():
        publishing.publish_untested(
            model.clean_orders(*read_orders_and_aliases(spark, data_dir)), warehouse
        )
    return publishing.open_model(warehouse)


def run_saved_queries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the analysts' saved queries. A failing query is logged and flagged without stopping the others."""
    _open_or_publish_model(spark, data_dir, warehouse_dir)
    return adhoc.run_saved(read_table(spark, data_dir, "saved_queries")).drop("error")


def answer_questions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    prices: TokenPrices = DEFAULT_PRICES,
) -> DataFrame:
    """Return each logged question with its generated SQL, its result on the published model, and its cost.

    No LLM is called and no logged SQL is executed; the matching ``approved_queries`` template runs instead.
    """
    _open_or_publish_model(spark, data_dir, warehouse_dir)
    approved_queries = read_table(spark, data_dir, "approved_queries")
    return answers.answer_calls(
        _read_call_log(spark, data_dir), approved_queries, prices
    ).drop("error")


def unapproved_sql_shapes(
    spark: SparkSession, data_dir: str, prices: TokenPrices = DEFAULT_PRICES
) -> DataFrame:
    """Build the approval queue: generated SQL that matches no template, grouped by query shape, highest cost first."""
    return approvals.build_approval_queue(
        _read_call_log(spark, data_dir),
        read_table(spark, data_dir, "approved_queries"),
        prices,
    )


def query_parquet_path(
    spark: SparkSession, data_dir: str, sql_text: str = DELIVERY_TIME_BY_AREA_AND_MONTH
) -> DataFrame:
    """Run an ad hoc query directly on the app's Parquet files. Defaults to delivery time by area and month."""
    return adhoc.query_parquet(
        spark, f"{data_dir}/typed_orders.parquet", "typed_orders", sql_text
    )


def parse_model_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each call's reply and token counts, regardless of backend."""
    return calls.build_ledger(
        _read_call_log(spark, data_dir), ["reply", "tokens_in", "tokens_out"]
    )


def extract_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the SQL from each call's reply, stripping reasoning, code fences and leading prose."""
    return calls.build_ledger(_read_call_log(spark, data_dir), ["sql_text"])


def account_model_calls(
    spark: SparkSession, data_dir: str, prices: TokenPrices = DEFAULT_PRICES
) -> DataFrame:
    """Build the ledger of each call's status, SQL, token counts and cost."""
    columns = [
        "status",
        "sql_text",
        "tokens_in",
        "tokens_out",
        "tokens_total",
        "cost_usd",
    ]
    return calls.build_ledger(_read_call_log(spark, data_dir), columns, prices)


def screen_generated_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate generated SQL against the assistant's rules without executing it."""
    return calls.screen_sql(_read_call_log(spark, data_dir))


def project_spend(
    spark: SparkSession, data_dir: str, usage: UsagePlan = DEFAULT_USAGE
) -> DataFrame:
    """Project each model's cost per question, day and year under each price plan."""
    return spend.project_bill(
        _read_call_log(spark, data_dir),
        read_table(spark, data_dir, "price_plans"),
        usage,
    )


def question_reliability(
    spark: SparkSession, data_dir: str, min_calls: int = 5
) -> DataFrame:
    """Count failures and distinct SQL texts for each model's frequently asked questions."""
    return spend.question_reliability(_read_call_log(spark, data_dir), min_calls)


def model_scorecard(
    spark: SparkSession, data_dir: str, prices: TokenPrices = DEFAULT_PRICES
) -> DataFrame:
    """Compare models and backends by failures, latency and cost per answer."""
    return spend.model_scorecard(_read_call_log(spark, data_dir), prices)


def user_monthly_spend(
    spark: SparkSession, data_dir: str, prices: TokenPrices = DEFAULT_PRICES
) -> DataFrame:
    """Return each user's share of monthly cost and the number of days they exceeded planned usage."""
    return spend.user_monthly_spend(_read_call_log(spark, data_dir), prices)


def repeat_question_savings(
    spark: SparkSession, data_dir: str, prices: TokenPrices = DEFAULT_PRICES
) -> DataFrame:
    """Estimate savings from a dashboard or daily cache as the cost of questions already answered that day."""
    return spend.repeat_question_savings(_read_call_log(spark, data_dir), prices)
