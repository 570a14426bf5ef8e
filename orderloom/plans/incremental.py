"""Incrementally update a stored clean model as new batches arrive and rules change.

The model stores the raw fields of each deduplicated row and the rules it was built with, so raw
history is never rescanned. Merging a batch is idempotent. Each call commits its changes atomically,
so an interruption leaves the model in either its old or its new state.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    nullif,
    struct,
    trim,
    when,
    xxhash64,
)

from orderloom.operators.blocks import rebalance_by
from orderloom.operators.dedup import KEY_HASH
from orderloom.operators.joins import sort_and_flag_matches
from orderloom.plans import mastering, model, weekly
from orderloom.plans.model import LABEL, MODEL_SCHEMA
from orderloom.plans.weekly import PREVIOUS, WEEK, WeeklyOrders, Weeks, week_of
from orderloom.settings import DEFAULT_RULES, ModelRules
from orderloom.sources.scratch import materialize, scratch_scope
from orderloom.sources.warehouse import Warehouse

# The columns that depend on aliases and rules.
RULE_DEPENDENT_COLUMNS = ("restaurant", "is_late", LABEL)
_RULE_DEPENDENT_TYPE = f"struct<restaurant: string, is_late: int, {LABEL}: int>"


def incremental_model_table(
    warehouse: Warehouse, name: str = "orders_merged"
) -> WeeklyOrders:
    """Return the target table for incremental merges."""
    return WeeklyOrders.at(
        warehouse, name, f"{MODEL_SCHEMA}, {PREVIOUS} {_RULE_DEPENDENT_TYPE}"
    )


@scratch_scope()
def merge_loads(
    stored: WeeklyOrders,
    loads: DataFrame,
    aliases: DataFrame | None,
    rules: ModelRules = DEFAULT_RULES,
) -> None:
    """Upsert raw rows into a stored model, so that it matches a full rebuild from all rows merged so far.

    If the rules or aliases differ from the stored ones, the model is restated first. Without aliases,
    restaurant names are only trimmed.

    Adding an order to a week or removing one can change labels within the preceding reorder horizon. Those
    partitions are rewritten, the following horizon is read, and all other partitions are left untouched.
    """
    if not stored.table.exists():
        resolved = _apply_aliases(
            _to_raw_rows(model.labelled_orders(loads, rules), LABEL), aliases, loads
        )
        stored.create(
            model.parse_raw_columns(rebalance_by(resolved, WEEK, "order_id"), rules),
            _build_rules_metadata(aliases, rules),
        )
        return
    restate_if_rules_changed(stored, aliases, rules)
    upserts = stored.winners(
        model.parsed_orders(loads, rules).select("source_id", "order_date", "cells"),
        loads,
    )
    if changed_weeks := weekly.count_changes_by_week(upserts):
        _rewrite_affected_weeks(
            stored,
            upserts,
            changed_weeks,
            stored.crowded_weeks(changed_weeks),
            aliases,
            rules,
        )


def _rewrite_affected_weeks(
    stored: WeeklyOrders,
    upserts: DataFrame,
    changed_weeks: Weeks,
    heavily_changed_weeks: Weeks,
    aliases: DataFrame | None,
    rules: ModelRules,
) -> None:
    """Rewrite the changed weeks and their preceding horizon, applying upserts and recomputing labels.

    Weeks with a heavily changed week in their horizon are rebuilt in one shuffle. In the other weeks only
    the customers of a few changed orders can be affected, so their orders are patched as files are rewritten.
    """
    horizon_weeks = math.ceil(rules.reorder_days / weekly.DAYS_PER_WEEK)
    rebuild_weeks = weekly.expand_weeks(heavily_changed_weeks, back=horizon_weeks)
    patch_weeks = weekly.expand_weeks(changed_weeks, back=horizon_weeks) - rebuild_weeks
    patch_keys = weekly.get_changed_keys(upserts).filter(
        weekly.in_weeks(col(WEEK), set(changed_weeks) - set(heavily_changed_weeks))
    )
    superseded_ids = weekly.get_superseded_ids(upserts)
    new_rows = _to_raw_rows(upserts)

    full_scan_weeks = weekly.expand_weeks(rebuild_weeks, ahead=horizon_weeks)
    affected_orders = _filter_affected_customers(
        stored.read(
            weekly.expand_weeks(patch_weeks, ahead=horizon_weeks) - full_scan_weeks
        ),
        patch_keys,
    )
    history_cols = "customer_id", "order_date", *model.SAME_DAY_SORT_KEYS
    history = (
        stored.read(full_scan_weeks)
        .union(affected_orders)
        .select(*history_cols)
        .join(superseded_ids, "source_id", "left_anti")
    )
    history = history.unionByName(
        model.parse_raw_columns(new_rows, rules).select(*history_cols)
    )
    without_reorder = materialize(
        model.find_orders_without_reorder(history, rules), "unrepeated"
    )

    retained = _to_raw_rows(stored.read(rebuild_weeks), "restaurant").join(
        superseded_ids.toDF("order_id"), "order_id", "left_anti"
    )
    orders = _rebuild_orders(
        retained.unionByName(_apply_aliases(new_rows, aliases, new_rows)),
        without_reorder,
        rules,
    )
    if patch_weeks:
        orders = orders.unionByName(
            _patch_orders(stored.read(patch_weeks), patch_keys, without_reorder, rules)
        )
    stored.rewrite(orders, rebuild_weeks | patch_weeks, upserts)


def _to_raw_rows(orders: DataFrame, *extra_cols: str) -> DataFrame:
    """Project orders to their raw fields and week. This halves the row size, and the rest can be re-parsed."""
    return orders.select(
        week_of().alias(WEEK),
        col("source_id").alias("order_id"),
        "cells.*",
        *extra_cols,
    )


def _rebuild_orders(
    loads: DataFrame, without_reorder: DataFrame, rules: ModelRules
) -> DataFrame:
    """Build typed, labelled orders from the output of ``_to_raw_rows``, sorted by week and id."""
    no_reorder_keys = without_reorder.select(
        week_of().alias(WEEK), col("source_id").alias("order_id")
    )
    trimmed_name = trim("restaurant_name")
    compact_rows = loads.withColumn("restaurant", nullif("restaurant", trimmed_name))
    orders = model.parse_raw_columns(
        sort_and_flag_matches(
            compact_rows, no_reorder_keys, [WEEK, "order_id"], "_unrepeated"
        ),
        rules,
    )
    label = model.reorder_label(col("_unrepeated"), lit(rules.label_cutoff))
    orders = orders.withColumns(
        {LABEL: label, "restaurant": coalesce("restaurant", trimmed_name)}
    )
    return orders.drop(WEEK, "restaurant_name", "_unrepeated")


def _patch_orders(
    orders: DataFrame,
    changed_keys: DataFrame,
    without_reorder: DataFrame,
    rules: ModelRules,
) -> DataFrame:
    """Drop a bounded set of changed orders and relabel the rest. Each change affects at most one other label."""
    no_reorder_flags = without_reorder.select(
        "source_id", lit(True).alias("_unrepeated")
    )
    label = model.reorder_label(col("_unrepeated"), lit(rules.label_cutoff))
    stale_orders = (
        _filter_affected_customers(orders, changed_keys)
        .join(no_reorder_flags, "source_id", "left")
        .filter(label != col(LABEL))
    )
    label_updates = materialize(
        stale_orders.select("source_id", label.alias("_label")), "labels"
    )
    retained = orders.join(
        broadcast(changed_keys.select("source_id")), "source_id", "left_anti"
    )
    relabelled = retained.join(broadcast(label_updates), "source_id", "left")
    return relabelled.withColumn(LABEL, coalesce("_label", LABEL)).drop("_label")


def _filter_affected_customers(orders: DataFrame, changed_keys: DataFrame) -> DataFrame:
    """Return all orders of the customers in ``changed_keys`` (null-safe). Hash collisions may add other customers."""
    customer_hashes = broadcast(
        changed_keys.select(xxhash64("customer_id").alias("_customer"))
    )
    return orders.join(
        customer_hashes, xxhash64("customer_id") == col("_customer"), "left_semi"
    )


def restate_if_rules_changed(
    stored: WeeklyOrders, aliases: DataFrame | None, rules: ModelRules = DEFAULT_RULES
) -> bool:
    """Restate a stored model if it was built with different aliases or rules. Return whether it was restated."""
    metadata = _build_rules_metadata(aliases, rules)
    if stored.table.notes() == metadata:
        return False
    orders = stored.read()
    # Most golden names equal the trimmed raw name, so null those out to avoid shuffling the value twice.
    trimmed_name = trim("cells.restaurant_name")
    old_name = col(PREVIOUS)["restaurant"]
    previous = struct(*RULE_DEPENDENT_COLUMNS).withField(
        "restaurant", nullif("restaurant", trimmed_name)
    )
    loads = _to_raw_rows(orders.withColumn(PREVIOUS, previous), PREVIOUS)
    restated = _rebuild_orders(
        _apply_aliases(loads, aliases, loads),
        model.find_orders_without_reorder(orders, rules),
        rules,
    )
    previous = col(PREVIOUS).withField("restaurant", coalesce(old_name, trimmed_name))
    stored.restate(restated.withColumn(PREVIOUS, previous), metadata)
    return True


def restate_with_previous_values(
    stored: WeeklyOrders, aliases: DataFrame | None, rules: ModelRules = DEFAULT_RULES
) -> DataFrame:
    """Call ``restate_if_rules_changed`` and return the orders with prior ``RULE_DEPENDENT_COLUMNS`` in ``PREVIOUS``."""
    if restate_if_rules_changed(stored, aliases, rules):
        return stored.table.read().drop(WEEK)
    return stored.read().withColumn(PREVIOUS, struct(*RULE_DEPENDENT_COLUMNS))


def _build_rules_metadata(aliases: DataFrame | None, rules: ModelRules) -> dict:
    if rules.label_cutoff is None:
        raise ValueError("a merged model needs a fixed label cutoff")
    return {
        "rules": rules.to_json(),
        "aliases": None if aliases is None else mastering.rules_digest(aliases),
    }


def _apply_aliases(
    orders: DataFrame, aliases: DataFrame | None, frequency_source: DataFrame
) -> DataFrame:
    if aliases is None:
        return orders.withColumn("restaurant", trim("restaurant_name"))
    return mastering.with_golden_name(orders, aliases, frequency_source)


def find_restatements(
    previous_raw: DataFrame,
    current_raw: DataFrame,
    aliases: DataFrame,
    rules: ModelRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the orders that were ``added``, ``corrected`` or only ``relabelled`` between two raw snapshots.

    Both models are co-partitioned by order, so the comparison needs no shuffle. Golden names are
    looked up only for the few orders whose spelling changed.
    """

    def build_snapshot(loads: DataFrame, side: str) -> DataFrame:
        values = struct(
            "order_date", "customer_id", "area", "amount_inr", "delivery_minutes"
        ).alias("values")
        order_struct = struct(
            values, "order_month", "restaurant_name", col(LABEL).alias("label")
        )
        return model.labelled_orders(loads, rules).select(
            KEY_HASH, "source_id", order_struct.alias(side)
        )

    change_kind = (
        when(col("old").isNull(), "added")
        .when(col("old.values") != col("new.values"), "corrected")
        .when(~col("old.label").eqNullSafe(col("new.label")), "relabelled")
    )
    joined = build_snapshot(current_raw, "new").join(
        build_snapshot(previous_raw, "old").hint("merge"),
        [KEY_HASH, "source_id"],
        "left",
    )
    has_change = col("change_kind").isNotNull()
    spelling_changed = col("respelled")
    flagged = joined.withColumns(
        {
            "change_kind": change_kind,
            "respelled": (
                col("old.restaurant_name") != col("new.restaurant_name")
            ).eqNullSafe(True),
        }
    )
    diffs = materialize(flagged.filter(has_change | spelling_changed), "restated")

    resolved = diffs.filter(spelling_changed)
    for side in ("old", "new"):
        resolved = mastering.with_golden_name(
            resolved, aliases, spelling=f"{side}.restaurant_name", name=f"{side}_name"
        )
    resolved_kind = when(col("old_name") != col("new_name"), "corrected").otherwise(
        col("change_kind")
    )
    changes = diffs.filter(~spelling_changed).unionByName(
        resolved.withColumn("change_kind", resolved_kind).select(*flagged.columns)
    )
    label_cols = (
        col(f"{side}.label").alias(f"{side}_label") for side in ("old", "new")
    )
    return changes.filter(has_change).select(
        "source_id", "change_kind", "new.order_month", *label_cols
    )
