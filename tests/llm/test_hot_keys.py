"""Data skew tests: with broadcast joins disabled, a hot key with half of all rows must be split across tasks."""

from collections import Counter
from contextlib import ExitStack

import pytest
from pyspark.sql.functions import col, format_string, lit, spark_partition_id, when

from orderloom.llm import batches, language, simhash, templates, tool_calls, warc
from orderloom.llm.trigram_model import fit_trigram_model
from tests.support import get_executed_plan, create_df, session_setting

ROWS = 6000
# Lower the AQE thresholds so that a partition of a few kilobytes can count as skewed.
SMALL_SCALE_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture
def pages(spark, no_broadcasts):
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    columns = (
        col("id").alias("page_id"),
        format_string("//%d.org", skewed_key),
        format_string("<p>page %d", skewed_key),
    )
    with ExitStack() as stack:
        for name, value in SMALL_SCALE_CONF.items():
            stack.enter_context(session_setting(spark, name, value))
        yield spark.range(ROWS, numPartitions=8).select(*columns).toDF(
            "page_id", "url", "html"
        )


def get_max_partition_fraction(df):
    return (
        max(
            Counter(
                row.task
                for row in df.withColumn("task", spark_partition_id()).collect()
            ).values()
        )
        / ROWS
    )


def test_hot_host_is_spread_across_partitions(pages):
    model = fit_trigram_model(
        pages.withColumn("lang", lit("en")), 10, "page_id", "html"
    )
    predictions_df = language.identify_languages(
        language.compute_page_evidence(pages, model), model.languages
    )
    assert get_max_partition_fraction(predictions_df) < 0.25
    assert get_max_partition_fraction(templates.extract_main_text(pages)) < 0.25


def test_large_duplicate_group_uses_skew_join(pages, monkeypatch, tmp_path):
    plans = {}

    def capture_plan_and_store(df, purpose):
        plans[purpose] = get_executed_plan(df)
        return batches.store(df, purpose)

    monkeypatch.setattr(warc, "store", capture_plan_and_store)
    monkeypatch.setattr(
        simhash,
        "store_outcome",
        lambda _, build, purpose: capture_plan_and_store(build(), purpose),
    )
    warc.write_archives(pages, str(tmp_path))
    groups_df = simhash.group_near_duplicates(pages, id_col="page_id", text_col="html")
    assert groups_df.filter("component_id = 0").count() == ROWS / 2
    assert "skew=true" in plans["revisits"] and "skew=true" in plans["near-duplicates"]


def test_long_conversation_is_spread_across_partitions(spark, pages):
    turns_df = pages.select(lit(1), "page_id", lit("user"), "html", *[lit(None)] * 3)
    events_df = turns_df.toDF(
        "conv_id", "turn", "role", "text", "call_id", "tool", "arguments"
    )
    messages_df = tool_calls.format_chats(
        events_df, create_df(spark, tool_calls.TOOLS_SCHEMA, [])
    ).filter("position = turn + 1")
    assert (
        messages_df.count() == ROWS and get_max_partition_fraction(messages_df) < 0.25
    )
