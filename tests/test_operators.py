"""Tests comparing the generic operators with brute-force results and checking partition balance under key skew."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, groupby, pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from orderloom.operators.blocks import rebalance_by
from orderloom.operators.dedup import repeat_rows
from orderloom.operators.edit_distance import find_one_edit_pairs
from orderloom.operators.gaps import find_last_events_before_gap
from orderloom.operators.graphs import connected_components, resolve_roots
from orderloom.operators.joins import join_dimension
from orderloom.operators.ordered import with_row_number_and_lead, with_running_total
from orderloom.operators.sampling import flag_one_in, sample_rows
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    collect_rows,
    session_setting,
)


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE partition coalescing so partition sizes can be measured on small test data."""
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


def get_max_partition_fraction(df):
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_dimension_matches_null_safe_join(spark, no_broadcasts, how):
    keys = ["hot"] * 50 + [None] * 30 + ["unknown"] * 20 + ["", "cold"]
    values = {"hot": 1, None: 2, "cold": 3, "unused": 4}
    expected = {
        "left": [(key, values.get(key)) for key in keys],
        "inner": [(key, values[key]) for key in keys if key in values],
        "left_semi": [(key,) for key in keys if key in values],
        "left_anti": [(key,) for key in keys if key not in values],
    }
    fact_df = create_df(spark, "key string", zip(keys))
    dimension_df = create_df(spark, "key string, value int", values.items())
    assert_rows_equal(
        join_dimension(
            fact_df.repartition(6), dimension_df, ["key"], how, rows_per_lane=4
        ),
        expected[how],
    )


def test_join_dimension_spreads_identical_hot_key_rows_across_partitions(
    spark, no_broadcasts, fixed_partitions
):
    fact_df = spark.range(12_000, numPartitions=32).select(
        when(col("id") % 3 == 0, col("id")).alias("id")
    )
    dimension_df = spark.range(12_000).withColumn("value", lit(1))
    assert get_max_partition_fraction(fact_df.join(dimension_df, "id", "left")) > 0.66
    assert (
        get_max_partition_fraction(
            join_dimension(fact_df, dimension_df, ["id"], rows_per_lane=100)
        )
        < 0.25
    )


def test_join_dimension_forces_broadcast_only_for_bounded_hot_key_list(
    spark, no_broadcasts
):
    plan = get_executed_plan(
        join_dimension(
            spark.range(1000), spark.range(3).withColumn("value", col("id")), ["id"]
        )
    )
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    assert all(
        "_busy_hash" in line
        for line in plan.splitlines()
        if "BroadcastHashJoin" in line
    )


def test_repeat_rows_spreads_large_counts_across_partitions(spark, fixed_partitions):
    counts = {"many": 5_000, "exact": 20, "one": 1, "none": 0}
    repeated_df = repeat_rows(
        create_df(spark, "name string, copies bigint", counts.items()),
        "copies",
        chunk=10,
    )
    assert Counter(row.name for row in repeated_df.collect()) == +Counter(counts)
    assert get_max_partition_fraction(repeated_df) < 0.25


def test_ordered_windows_span_partition_boundaries(spark, fixed_partitions):
    rng = random.Random(3)
    keys = ["hot"] * 900 + [None] * 400 + [f"k{number // 3}" for number in range(200)]
    rows = [
        (key, step, rng.choice([None, step]), rng.randrange(5))
        for step, key in enumerate(keys)
    ]
    expected_numbered, expected_totals = [], []
    for _, group in groupby(rows, key=lambda row: row[0]):
        total = 0
        for row_number, (row, next_row) in enumerate(
            pairwise([*group, (None,) * 4]), start=1
        ):
            total += row[3]
            expected_numbered.append((*row, row_number, next_row[2]))
            expected_totals.append((*row, total))

    df = create_df(
        spark,
        "owner string, step int, value int, weight int",
        rng.sample(rows, len(rows)),
    )
    numbered_df = with_row_number_and_lead(
        df, ["owner"], ["step"], "value", "position", "following"
    )
    assert_rows_equal(numbered_df, expected_numbered)
    assert get_max_partition_fraction(numbered_df) < 0.2
    assert_rows_equal(
        with_running_total(df, ["owner"], ["step"], "weight", "total"), expected_totals
    )


@pytest.mark.parametrize("gap_days", [0, 7, 30])
def test_find_last_events_before_gap(spark, gap_days):
    rng = random.Random(gap_days)
    days = [
        None,
        *(date(1969, 10, 1) + timedelta(days=offset) for offset in range(200)),
    ]
    events = [
        (rng.choice([None, *"abcdefghijklmnopqrstuvwxyz"]), rng.choice(days), n)
        for n in range(300)
    ]
    dated_events = [event for event in events if event[1]]
    expected = [
        (event_id,)
        for key, day, event_id in dated_events
        if not any(
            k == key and (d, n) > (day, event_id) and (d - day).days <= gap_days
            for k, d, n in dated_events
        )
    ]
    events_df = create_df(spark, "owner string, day date, number int", events)
    assert_rows_equal(
        find_last_events_before_gap(events_df, "owner", "day", ["number"], gap_days),
        expected,
    )


def test_resolve_roots_handles_long_chains_and_cycles(spark):
    targets = {node: max(node - 1, 0) for node in range(40)} | {
        100: 101,
        101: 102,
        102: 100,
        103: 100,
        200: 200,
    }
    expected = [(node, 0, node) for node in range(40)] + [
        (node, None, None) for node in range(100, 104)
    ]
    assert_rows_equal(
        resolve_roots(create_df(spark, "node int, target int", targets.items())),
        [*expected, (200, 200, 0)],
    )


def test_connected_components(spark):
    rng = random.Random(5)
    path = rng.sample(range(60), 60)
    star = range(100, 130)
    clique = range(200, 205)
    edges = [
        *pairwise(path),
        *((129, node) for node in star),
        *product(clique, clique),
        (300, 300),
    ]
    expected = [
        (node, min(nodes))
        for nodes in (path, star, clique)
        for node in nodes
        if node != min(nodes)
    ]
    assert_rows_equal(
        connected_components(create_df(spark, "a int, b int", edges)), expected
    )


def edit_distance(left, right):
    if not left or not right:
        return len(left) + len(right)
    substitution_cost = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost,
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


@pytest.mark.parametrize("block_length", [1, 2, 3, 512])
def test_one_edit_pairs_match_brute_force(spark, monkeypatch, block_length):
    monkeypatch.setattr("orderloom.operators.edit_distance.BLOCK_LENGTH", block_length)
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("aé𠮷", repeat=length)
    ]
    texts = sorted(random.Random(2).sample(words, 80))
    pairs_df = find_one_edit_pairs(create_df(spark, "text string", zip(texts)))
    assert_rows_equal(
        pairs_df, [pair for pair in combinations(texts, 2) if edit_distance(*pair) == 1]
    )
    assert "Cartesian" not in get_executed_plan(pairs_df)


def test_finds_single_edit_at_any_position_in_long_string(spark):
    text = "".join(random.Random(1).choices("abcé", k=50_000))
    variants = [
        "z" + text,
        text[:512] + text[513:],
        text[:30_000] + "z" + text[30_001:],
        text + "z",
    ]
    pairs_df = find_one_edit_pairs(
        create_df(spark, "text string", zip([text, *variants]))
    )
    assert_rows_equal(pairs_df, [sorted([text, variant]) for variant in variants])


def test_sample_depends_on_rows_and_seed_only(spark):
    df = create_df(
        spark, "a int, b int", [(None, 1), (1, None), *((n, n) for n in range(200))]
    )
    sample = collect_rows(sample_rows(df, 10, seed=7))
    assert len(set(sample)) == 10
    assert_rows_equal(sample_rows(df.repartition(5), 10, seed=7), sample)
    assert set(collect_rows(sample_rows(df, 10, seed=8))) != set(sample)


def test_sample_prefilter_limits_shuffle_without_changing_result(spark, monkeypatch):
    df = spark.range(300_000).select(when(col("id") % 3 > 0, col("id")).alias("value"))
    shuffle_record_counts = []

    def record_shuffle_metrics(selected_df, _):
        selected_df.collect()
        plan_nodes = [selected_df._jdf.queryExecution().executedPlan().executedPlan()]
        while plan_nodes:
            node = plan_nodes.pop()
            if node.nodeName() == "Exchange":
                shuffle_record_counts.append(
                    node.metrics().apply("shuffleRecordsWritten").value()
                )
            children = node.children()
            plan_nodes += (
                [node.plan()]
                if "QueryStage" in node.nodeName()
                else map(children.apply, range(children.size()))
            )
        return selected_df

    unfiltered_sample = collect_rows(sample_rows(df, 10, seed=7, heavy_share=1.0))
    monkeypatch.setattr(
        "orderloom.operators.sampling.materialize", record_shuffle_metrics
    )
    assert_rows_equal(sample_rows(df, 10, seed=7), unfiltered_sample)
    assert 0 < sum(shuffle_record_counts) < 300_000 / 10


def test_sample_returns_all_rows_when_size_exceeds_row_count(spark):
    rows = [(None, 1), (1, None), (None, None), (None, None), (2, 2), (2, 2), (2, 2)]
    assert_rows_equal(
        sample_rows(create_df(spark, "a int, b int", rows), 10, seed=7), rows
    )


def test_sample_is_uniform_over_rows_including_duplicates(spark):
    values = (
        [0] * 10_000
        + [1 + n // 4 for n in range(10_000)]
        + [-n for n in range(1, 10_001)]
    )
    sample = [
        row.value
        for row in sample_rows(
            create_df(spark, "value int", zip(values)), 900, seed=1
        ).collect()
    ]
    counts_by_sign = Counter((value > 0) - (value < 0) for value in sample)
    assert len(sample) == 900 and all(
        240 < counts_by_sign[sign] < 360 for sign in (-1, 0, 1)
    )


@pytest.mark.parametrize(
    ("count", "one_in"), [(0, 50), (49, 50), (50, 50), (149, 50), (7, 1), (400_003, 3)]
)
def test_flag_one_in_is_exact_and_deterministic(spark, monkeypatch, count, one_in):
    def summarize_flagged_rows(num_partitions):
        flagged_df = flag_one_in(
            spark.range(count, numPartitions=num_partitions),
            ["id"],
            one_in,
            42,
            "chosen",
        )
        return flagged_df.filter("chosen").agg(F.count("*"), F.sum("id")).first()

    baseline = summarize_flagged_rows(1)
    monkeypatch.setattr("orderloom.operators.sampling.MAX_SAMPLE_ROWS", 1)
    assert baseline[0] == count // one_in and summarize_flagged_rows(7) == baseline


@pytest.mark.parametrize("count, held_bytes", [(0, 1), (50_000, 1), (500, 10**6)])
def test_rebalance_by_preserves_rows_and_colocates_keys(spark, count, held_bytes):
    # The invalid UTF-8 string is synthetic test data.
    text_expr = "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN '' WHEN 2 THEN string(X'FF41') ELSE string(id % 70) END AS text"
    df = spark.range(count, numPartitions=2).selectExpr(
        "nullif(id % 3, 0) AS part", text_expr, "struct(id % 9) AS cells"
    )
    rebalanced_df = rebalance_by(df, "part", "text", held_bytes)
    assert rebalanced_df.dtypes == df.dtypes
    comparison_exprs = "part", "hex(text)", "cells.*"
    assert_rows_equal(
        rebalanced_df.selectExpr(*comparison_exprs),
        df.selectExpr(*comparison_exprs).collect(),
    )
    assert rebalanced_df.selectExpr(
        "part", "spark_partition_id()"
    ).distinct().count() == min(count, 3)
