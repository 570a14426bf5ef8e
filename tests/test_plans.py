"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from itertools import combinations

import pytest

from orderloom.plans import mastering, model, stewardship
from orderloom.queries import (
    assistant,
    delivery,
    feed,
    orders,
    plain_sql,
    restaurants,
    retention,
)
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import read_orders_and_aliases
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    create_df,
    load,
    generate_raw_rows,
    measure_shuffle_bytes,
    write_tables,
)


def find_raw_scans(plan):
    return re.findall(r"FileScan parquet \[order_id#", plan)


def measure_shuffle_bytes_per_row(spark, directory, job, num_rows=10_000):
    """Run a job, check the result against its reference SQL and return the shuffle bytes per raw row."""
    data_dir = write_tables(directory, orders_raw=generate_raw_rows(num_rows))
    sql = plain_sql.load(job.__name__)
    return (
        measure_shuffle_bytes(
            spark, lambda: assert_matches_sql(job(spark, data_dir), data_dir, sql)
        )
        / num_rows
    )


def test_publishing_two_versions_stays_within_shuffle_budget(spark, tmp_path):
    assert (
        0 < measure_shuffle_bytes_per_row(spark, tmp_path, orders.gated_publish) < 260
    )


def test_dashboard_avoids_shuffling_aggregates_per_customer_and_grain(spark, tmp_path):
    assert (
        0
        < measure_shuffle_bytes_per_row(spark, tmp_path, orders.dashboard_summary)
        < 200
    )


@pytest.mark.parametrize(
    "job",
    [orders.clean_orders, retention.reorder_by_lateness, orders.dashboard_summary],
)
def test_model_scans_and_shuffles_full_rows_once(spark, small_dir, job):
    plan = get_executed_plan(job(spark, small_dir))
    assert len(find_raw_scans(plan)) == 1 and plan.count("ReusedExchange") == 1
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(restaurant_name)]" in plan
    assert len(re.findall(r"- Exchange hashpartitioning\(key_hash", plan)) == 2


def test_stored_master_is_joined_after_deduplication_without_forced_broadcast(
    spark, small_dir, no_broadcasts
):
    raw_df, aliases_df = read_orders_and_aliases(spark, small_dir)
    master_df = materialize(mastering.build_master(raw_df, aliases_df), "test")
    plan = get_executed_plan(model.clean_orders_from_complete_master(raw_df, master_df))
    assert len(find_raw_scans(plan)) == 1
    assert plan.index(
        "Exchange hashpartitioning(coalesce(restaurant_name"
    ) < plan.index("WindowGroupLimit")
    assert all(
        "_busy_hash" in line
        for line in plan.splitlines()
        if "BroadcastHashJoin" in line
    )


def test_duplicates_are_dropped_before_shuffle(spark, small_dir):
    plan = get_executed_plan(delivery.lateness_by_area(spark, small_dir))
    assert re.search(
        r"Exchange hashpartitioning\(key_hash.*\n.*WindowGroupLimit .*Partial", plan
    )
    assert "Join" not in plan


def test_revenue_scan_is_pruned_to_two_columns(spark, small_dir):
    plan = get_executed_plan(restaurants.revenue_by_golden_name(spark, small_dir))
    assert "ReadSchema: struct<restaurant_name:string,amount:string>" in plan


def test_response_bodies_are_parsed_once(spark, small_dir):
    assert (
        get_executed_plan(assistant.account_model_calls(spark, small_dir)).count(
            "from_json("
        )
        == 1
    )


@pytest.mark.parametrize(
    "job", [feed.approx_column_profile, feed.approx_frequent_values]
)
def test_sketches_scan_once_and_shuffle_only_partial_aggregates(spark, small_dir, job):
    plan = get_executed_plan(job(spark, small_dir))
    assert len(find_raw_scans(plan)) == 1
    shuffle_keys = re.findall(
        r"Exchange .*\n.*ObjectHashAggregate\(keys=\[(\w*)[#\d]*\], functions=\[partial_",
        plan,
    )
    assert len(shuffle_keys) == plan.count("Exchange ")
    assert set(shuffle_keys) <= {"", "merge_group", "column_name"}


def test_tiling_skewed_name_emits_each_pair_exactly_once(spark):
    names = sorted(
        f"{chain} - Branch {number}"
        for chain in ("Fig Tree", "Fig Tre")
        for number in range(12)
    )
    raw_df = create_df(spark, "orders_raw", [load("1", name=name) for name in names])
    aliases_df = create_df(spark, "restaurant_aliases", [])
    expected = [
        (a, b, int(a.split(" - ")[0] != b.split(" - ")[0]))
        for a, b in combinations(names, 2)
    ]
    assert_rows_equal(
        stewardship.similar_pairs(raw_df, aliases_df, names_per_tile=3), expected
    )
