"""Tests that the incrementally merged model matches a full rebuild after every batch."""

import random
from datetime import date, timedelta
from pathlib import Path

import pytest

from orderloom.plans import incremental, mastering, model
from orderloom.plans.model import LABEL
from orderloom.queries import plain_sql
from orderloom.settings import ModelRules
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    load,
    generate_raw_rows,
    make_alias_rule,
    measure_shuffle_bytes,
    write_tables,
)

ALIAS_RULES = [make_alias_rule(1, "fig tre", "Fig Tree")]


def list_stored_files(warehouse):
    return set(Path(warehouse.path("orders_merged")).rglob("*.parquet"))


def parse_week_partition(path):
    return int(path.parent.name.partition("=")[2])


def test_initial_batch_avoids_shuffling_full_width_rows(spark, tmp_path, warehouse):
    raw_rows = generate_raw_rows(10_000)
    table = incremental.incremental_model_table(warehouse)
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: incremental.merge_loads(
            table, create_df(spark, "orders_raw", raw_rows), None
        ),
    )
    labels_df = table.read().select("source_id", "customer_id", "order_date", LABEL)
    assert_matches_sql(
        labels_df,
        write_tables(tmp_path / "in", orders_raw=raw_rows),
        plain_sql.load("stream_reorder_labels"),
    )
    assert 0 < shuffle_bytes < 1_450_000


def test_correction_relabels_both_customers_and_clears_old_partition(spark, warehouse):
    initial_batch = [
        load("loses", "2026-01-01", "C2"),
        load("moved", "2026-01-31", "C2"),
        load("too far", "2026-02-01", "C2"),
        load("gains", "2026-01-01", "C1"),
        load("context", "2026-03-02", "C1"),
        load("beyond", "2026-03-20", "C1"),
        load("undated", None, "C4"),
    ]
    table = incremental.incremental_model_table(warehouse)
    for batch in (
        initial_batch,
        [load("moved", "2026-01-31", "C1"), load("undated", "2026-01-02", "C5")],
    ):
        incremental.merge_loads(table, create_df(spark, "orders_raw", batch), None)
    expected_labels = {
        "loses": 0,
        "moved": 1,
        "too far": 0,
        "gains": 1,
        "context": 1,
        "beyond": 0,
        "undated": 0,
    }
    assert_rows_equal(table.read().select("source_id", LABEL), expected_labels.items())


def test_single_day_merge_reads_and_writes_only_nearby_week_partitions(
    spark, warehouse
):
    history = [
        load(f"K{n}", (date(2026, 1, 1) + timedelta(days=n)).isoformat(), f"C{n % 40}")
        for n in range(180)
    ]
    table = incremental.incremental_model_table(warehouse)
    week = (date(2026, 4, 1) - date(1970, 1, 1)).days // 7
    incremental.merge_loads(table, create_df(spark, "orders_raw", history), None)
    files_before = list_stored_files(warehouse)
    # Corrupt the files in partitions that should be pruned, so the merge fails if it reads them.
    pruned_files = {
        path: path.read_bytes()
        for path in files_before
        if abs(parse_week_partition(path) - week) > 5
    }
    for path in pruned_files:
        path.write_bytes(b"unreadable")
    incremental.merge_loads(
        table, create_df(spark, "orders_raw", [load("new", "2026-04-01", "C30")]), None
    )
    assert len(pruned_files) > 10
    assert {
        parse_week_partition(path)
        for path in files_before ^ list_stored_files(warehouse)
    } == set(range(week - 5, week + 1))
    for path, content in pruned_files.items():
        path.write_bytes(content)
    assert_rows_equal(
        table.read().filter(f"{LABEL} = 1").select("source_id"), [("K70",), ("new",)]
    )


@pytest.mark.parametrize(
    "rules, alias_rules",
    [
        (ModelRules(late_over_minutes=20, reorder_days=7), []),
        (ModelRules(label_cutoff=date(2026, 6, 30)), []),
        (ModelRules(), ALIAS_RULES),
    ],
)
def test_merge_with_changed_rules_matches_full_rebuild(
    spark, warehouse, rules, alias_rules
):
    raw_rows = [
        load("K", name="Fig Tre"),
        *odd_tables.generate_raw_orders(random.Random(8)),
    ]
    table = incremental.incremental_model_table(warehouse)
    aliases_df = create_df(spark, "restaurant_aliases", alias_rules)
    incremental.merge_loads(
        table, create_df(spark, "orders_raw", raw_rows[:-1]), aliases_df.limit(0)
    )
    incremental.merge_loads(
        table, create_df(spark, "orders_raw", raw_rows[-1:]), aliases_df, rules
    )
    rebuilt_df = model.clean_orders(
        create_df(spark, "orders_raw", raw_rows), aliases_df, rules
    )
    assert_rows_equal(table.read().select(*rebuilt_df.columns), rebuilt_df.collect())
    assert not incremental.restate_if_rules_changed(table, aliases_df, rules)


def test_previous_values_match_current_when_rules_are_unchanged(spark, warehouse):
    table = incremental.incremental_model_table(warehouse)
    aliases_df = create_df(spark, "restaurant_aliases", ALIAS_RULES)
    incremental.merge_loads(
        table, create_df(spark, "orders_raw", [load("K", name=" Fig Tre")]), None
    )
    for previous_name in ("Fig Tre", "Fig Tree"):
        restated_df = incremental.restate_with_previous_values(table, aliases_df)
        assert_rows_equal(
            restated_df.select("restaurant", "previous.*"),
            [("Fig Tree", previous_name, 0, 0)],
        )


def test_merge_requires_fixed_label_cutoff(spark, warehouse):
    table = incremental.incremental_model_table(warehouse)
    raw_df = create_df(spark, "orders_raw", [])
    with pytest.raises(ValueError, match="fixed label cutoff"):
        incremental.merge_loads(table, raw_df, None, ModelRules(label_cutoff=None))


def test_master_upsert_updates_existing_names_and_is_idempotent(spark, warehouse):
    table = mastering.master_table(warehouse)

    def upsert(names, alias_rules):
        raw_df = create_df(
            spark, "orders_raw", [load("1", name=name) for name in names]
        )
        changes_df = mastering.upsert_master(
            table, raw_df, create_df(spark, "restaurant_aliases", alias_rules)
        )
        return dict(changes_df.select("source_name", "change_kind").collect())

    assert upsert(["Fig Tre", None], []) == {"Fig Tre": "inserted", None: "inserted"}
    assert upsert(["New ", None], ALIAS_RULES) == {
        "Fig Tre": "updated",
        None: "unchanged",
        "New ": "inserted",
    }
    assert set(upsert(["New ", None], ALIAS_RULES).values()) == {"unchanged"}
    assert_rows_equal(
        table.read(), [("Fig Tre", "Fig Tree"), (None, None), ("New ", "New")]
    )
