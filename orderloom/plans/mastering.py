"""Restaurant master data: map every spelling in the feed to one golden name.

Alias rules are matched once, on the trimmed and lowercased name. If no rule matches, the golden
name defaults to the trimmed spelling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    length,
    lit,
    min_by,
    trim,
    when,
    xxhash64,
)

from orderloom.functions.text import match_key
from orderloom.operators.joins import join_dimension
from orderloom.sources.scratch import materialize
from orderloom.sources.stored import StoredTable
from orderloom.sources.warehouse import Warehouse

MASTER_TABLE = "restaurant_master"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def master_table(warehouse: Warehouse) -> StoredTable:
    """Return the restaurant master table."""
    return warehouse.table(
        MASTER_TABLE, "source_name string, golden_name string", key=["source_name"]
    )


def get_effective_rules(aliases: DataFrame) -> DataFrame:
    """Return the rule with the lowest id per ``match_key``, as ``winning_rule_id`` and ``ruled_name``."""
    return aliases.groupBy(match_key("alias_name").alias("match_key")).agg(
        F.min("rule_id").alias("winning_rule_id"),
        min_by("golden_name", "rule_id").alias("ruled_name"),
    )


def resolve_spellings(spellings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``golden_name`` to a table that has one row per ``source_name``."""
    joined = spellings.withColumn("match_key", match_key("source_name")).join(
        get_effective_rules(aliases), "match_key", "left"
    )
    return joined.select(
        *spellings.columns, _golden_name("source_name").alias("golden_name")
    )


def with_golden_name(
    orders: DataFrame,
    aliases: DataFrame,
    traffic: DataFrame | None = None,
    spelling: str = "restaurant_name",
    name: str = "restaurant",
) -> DataFrame:
    """Add a column ``name`` holding the golden name for the column ``spelling``, for input of any size.

    The rules are joined directly, which avoids building the master first. Skewed keys are spread across
    tasks. Key frequencies come from ``orders``, or from the raw rows passed as ``traffic`` when ``orders``
    is expensive to compute.
    """
    if traffic is None:
        traffic = orders.select(col(spelling).alias("restaurant_name"))
    spelling_counts = traffic.groupBy("restaurant_name").count()
    key_counts = spelling_counts.groupBy(
        match_key("restaurant_name").alias("match_key")
    ).agg(F.sum("count").alias("count"))
    keyed = orders.withColumn("match_key", match_key(spelling))
    rules = get_effective_rules(aliases).drop("winning_rule_id")
    joined = join_dimension(
        keyed, rules, ["match_key"], key_counts=key_counts, store_dimension=True
    )
    return joined.select(*orders.columns, _golden_name(spelling).alias(name))


def _golden_name(spelling: str) -> Column:
    return coalesce("ruled_name", trim(spelling))


def build_master(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return ``source_name`` and ``golden_name`` for each distinct raw spelling, including null."""
    return resolve_spellings(
        raw.select(col("restaurant_name").alias("source_name")).distinct(), aliases
    )


def sort_master(master: DataFrame) -> DataFrame:
    """Sort the master by golden name, then source name, so each restaurant's spellings appear together."""
    return master.orderBy(asc_nulls_last("golden_name"), asc_nulls_last("source_name"))


def apply_master(
    df: DataFrame, master: DataFrame, spelling_counts: DataFrame | None = None
) -> DataFrame:
    """Add ``restaurant`` from a master with one row per spelling, dropping rows with null or unmatched spellings.

    ``spelling_counts`` optionally provides a precomputed approximate ``count`` per ``restaurant_name``.
    """
    lookup = master.filter(col("source_name").isNotNull()).select(
        col("source_name").alias("restaurant_name"),
        col("golden_name").alias("restaurant"),
    )
    return join_dimension(df, lookup, ["restaurant_name"], "inner", spelling_counts)


def rules_digest(aliases: DataFrame) -> str:
    """Return a checksum that changes whenever the rules would map any spelling to a different golden name."""
    checksum = bit_xor(xxhash64("match_key", length("match_key"), "ruled_name"))
    return "{} rules, {}".format(
        *get_effective_rules(aliases).agg(count("*"), checksum).first()
    )


def upsert_master(
    table: StoredTable, new_rows: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Upsert the spellings in ``new_rows`` into a stored master, applying the full, current set of rules.

    Earlier batches are not rescanned. Their stored spellings are resolved again, so a new rule also
    applies to spellings that are absent from the new batch.

    Returns:
        Every spelling with its ``golden_name``, ``previous_golden_name`` and ``change_kind``.
    """
    source_names = new_rows.select(
        col("restaurant_name").alias("source_name"),
        lit(None).cast("string").alias("golden_name"),
        lit(False).alias("stored"),
    )
    if table.exists():
        source_names = source_names.distinct().unionByName(
            table.read().withColumn("stored", lit(True))
        )
    spellings = source_names.groupBy("source_name").agg(
        F.max("golden_name").alias("previous_golden_name"),
        bool_or("stored").alias("stored"),
    )
    change_kind = (
        when(~col("stored"), INSERTED)
        .when(col("golden_name").eqNullSafe(col("previous_golden_name")), UNCHANGED)
        .otherwise(UPDATED)
    )
    resolved = resolve_spellings(spellings, aliases)
    result = materialize(
        resolved.select(
            "source_name",
            "golden_name",
            "previous_golden_name",
            change_kind.alias("change_kind"),
        ),
        "master",
    )
    table.replace(result.select("source_name", "golden_name"))
    return result
