"""Cost and quality metrics for the assistant. All reports take the raw call log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    nullifzero,
    struct,
    try_divide,
    try_sum,
    when,
)

from orderloom.functions.measures import percent
from orderloom.functions.parsing import month_key
from orderloom.functions.replies import token_cost
from orderloom.operators.joins import join_dimension
from orderloom.operators.ordered import with_running_total
from orderloom.plans.calls import ANSWERED, NO_REPLY, QUERY_FAILED, build_ledger
from orderloom.settings import DEFAULT_PRICES, DEFAULT_USAGE, TokenPrices, UsagePlan
from orderloom.sources.scratch import materialize


def _has_status(status: str) -> Column:
    return col("status") == status


def _filter_has_question(call_log: DataFrame) -> DataFrame:
    return call_log.filter(col("question").isNotNull())


def project_bill(
    call_log: DataFrame, price_plans: DataFrame, usage: UsagePlan = DEFAULT_USAGE
) -> DataFrame:
    """Project the cost of ``usage`` per model and price plan from the mean token counts of calls with a reply.

    ``price_plans`` is a small, manually maintained table, so it is sent to the tasks as a single array value.
    """
    has_reply = ~_has_status(NO_REPLY)
    model_stats = (
        build_ledger(call_log, ["model_name", "status", "tokens_in", "tokens_out"])
        .groupBy("model_name")
        .agg(
            count_if(has_reply).alias("calls"),
            avg(when(has_reply, col("tokens_in"))).alias("mean_in"),
            avg(when(has_reply, col("tokens_out"))).alias("mean_out"),
        )
    )
    plans = price_plans.agg(
        collect_list(struct("plan_id", "price_in", "price_out", "usd_inr"))
    ).scalar()
    model_prices = (
        model_stats.filter(col("calls") > 0)
        .withColumn("plans", plans)
        .select(*model_stats.columns, inline("plans"))
    )
    question_cost = token_cost(
        col("mean_in"), col("mean_out"), col("price_in"), col("price_out")
    )
    daily_cost = question_cost * usage.users * usage.questions_per_day
    yearly_cost = daily_cost * usage.days_per_year
    return model_prices.select(
        "model_name",
        "plan_id",
        "calls",
        question_cost.alias("question_usd"),
        daily_cost.alias("daily_usd"),
        yearly_cost.alias("yearly_usd"),
        (yearly_cost * nullifzero("usd_inr")).alias("yearly_inr"),
    )


def question_reliability(call_log: DataFrame, min_calls: int = 5) -> DataFrame:
    """Count failures and distinct successful SQL texts per question and model with at least ``min_calls`` calls."""
    is_answered = _has_status(ANSWERED)
    question_stats = (
        build_ledger(
            _filter_has_question(call_log),
            ["question_key", "model_name", "status", "sql_text"],
        )
        .groupBy("question_key", "model_name")
        .agg(
            count("*").alias("calls"),
            count_if(~is_answered).alias("failures"),
            count_distinct(when(is_answered, col("sql_text"))).alias("distinct_sql"),
        )
    )
    return question_stats.filter(col("calls") >= min_calls).withColumn(
        "never_fails", col("failures") == 0
    )


def model_scorecard(
    call_log: DataFrame, prices: TokenPrices = DEFAULT_PRICES
) -> DataFrame:
    """Compute outcome counts, exact latency percentiles and cost per answer for each backend and model.

    Percentiles come from cumulative counts over distinct latencies, so no task holds all of a model's calls.
    """
    group_cols = ["backend", "model_name"]
    latency_counts = (
        build_ledger(
            call_log, [*group_cols, "latency_ms", "status", "cost_usd"], prices
        )
        .groupBy(*group_cols, "latency_ms")
        .agg(
            count("*").alias("calls"),
            count("latency_ms").alias("timed"),
            *(
                count_if(_has_status(status)).alias(status)
                for status in (NO_REPLY, QUERY_FAILED, ANSWERED)
            ),
            F.sum("cost_usd").alias("cost_usd"),
        )
    )
    latency_counts = materialize(latency_counts, "latencies")
    group_totals = latency_counts.groupBy(*group_cols).agg(
        F.sum("timed").alias("all_timed")
    )
    cumulative_counts = with_running_total(
        latency_counts, group_cols, ["latency_ms"], "timed", "no_slower"
    )

    def latency_percentile(pct: int) -> Column:
        reaches_percentile = 100 * col("no_slower") >= pct * col("all_timed")
        return F.min(when(reaches_percentile, col("latency_ms"))).alias(
            f"p{pct}_latency_ms"
        )

    return (
        join_dimension(
            cumulative_counts,
            group_totals,
            group_cols,
            "inner",
            key_counts=latency_counts.groupBy(*group_cols).count(),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("calls").alias("calls"),
            F.sum(NO_REPLY).alias("no_reply_calls"),
            F.sum(QUERY_FAILED).alias("query_failed_calls"),
            percent(F.sum(ANSWERED), F.sum("calls")).alias("answered_pct"),
            latency_percentile(50),
            latency_percentile(95),
            try_divide(F.sum("cost_usd"), F.sum(ANSWERED)).alias("usd_per_answer"),
        )
    )


def user_monthly_spend(
    call_log: DataFrame,
    prices: TokenPrices = DEFAULT_PRICES,
    usage: UsagePlan = DEFAULT_USAGE,
) -> DataFrame:
    """Aggregate calls, cost, days over planned usage, share of monthly cost and cumulative cost per user and month."""
    daily_spend = (
        build_ledger(call_log, ["user_id", "ts", "tokens_total", "cost_usd"], prices)
        .groupBy("user_id", col("ts").cast("date").alias("day"))
        .agg(
            count("*").alias("calls"),
            try_sum("tokens_total").alias("tokens"),
            F.sum("cost_usd").alias("usd"),
        )
    )
    monthly_spend = daily_spend.groupBy(
        "user_id", month_key("day").alias("call_month")
    ).agg(
        F.sum("calls").alias("calls"),
        try_sum("tokens").alias("tokens_total"),
        F.sum("usd").alias("cost_usd"),
        count("*").cast("int").alias("active_days"),
        count_if(col("calls") > usage.questions_per_day)
        .cast("int")
        .alias("days_over_plan"),
    )
    monthly_spend = materialize(monthly_spend, "spend")
    # Safe to broadcast: one row per calendar month.
    monthly_totals = broadcast(
        monthly_spend.groupBy("call_month").agg(F.sum("cost_usd").alias("bill_usd"))
    )
    return monthly_spend.join(monthly_totals, "call_month").select(
        *monthly_spend.columns,
        percent("cost_usd", "bill_usd").alias("share_pct"),
        F.sum("cost_usd")
        .over(Window.partitionBy("user_id").orderBy("call_month"))
        .alias("cumulative_usd"),
    )


def repeat_question_savings(
    call_log: DataFrame, prices: TokenPrices = DEFAULT_PRICES
) -> DataFrame:
    """Return the count and cost of calls made after each question's first successful answer of the day."""
    calls = build_ledger(
        _filter_has_question(call_log),
        ["question_key", "user_id", "ts", "status", "cost_usd"],
        prices,
    )
    calls = materialize(calls.withColumn("day", col("ts").cast("date")), "calls")
    sort_key = struct("ts", "call_id")
    first_answers = (
        calls.filter(_has_status(ANSWERED))
        .groupBy("question_key", "day")
        .agg(F.min(sort_key).alias("first"))
    )
    is_repeat = sort_key > col("first")
    return (
        join_dimension(calls, first_answers, ["question_key", "day"])
        .groupBy("question_key")
        .agg(
            count("*").alias("calls"),
            count_if(is_repeat).alias("repeat_calls"),
            count_distinct("user_id").alias("users"),
            F.sum("cost_usd").alias("cost_usd"),
            F.sum(col("cost_usd") * when(is_repeat, 1).otherwise(0)).alias(
                "repeat_usd"
            ),
        )
    )
