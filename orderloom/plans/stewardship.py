"""Alias rule maintenance: audit rules, resolve rename chains and suggest missing rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from orderloom.functions.text import match_key, name_core
from orderloom.operators.edit_distance import find_one_edit_edges, find_one_edit_pairs
from orderloom.operators.graphs import connected_components, resolve_roots
from orderloom.operators.joins import join_dimension, get_shuffle_partitions
from orderloom.plans import mastering
from orderloom.sources.scratch import materialize

NAMES_PER_BLOCK = 1_000


def audit_rules(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each rule's status and the usage counts for its match key.

    The effective rule for a key is ``active`` or ``unused``. The others are ``redundant`` if they map to
    the same golden name, and ``contradicting`` otherwise.
    """
    usage = (
        raw.groupBy("restaurant_name")
        .count()
        .groupBy(match_key("restaurant_name").alias("match_key"))
        .agg(count("*").alias("spellings"), F.sum("count").alias("loads"))
    )
    key_stats = (
        mastering.get_effective_rules(aliases)
        .join(usage, "match_key", "left")
        .fillna(0, ["spellings", "loads"])
    )
    is_effective = col("rule_id") == col("winning_rule_id")
    status = (
        when(is_effective & (col("loads") > 0), "active")
        .when(is_effective, "unused")
        .when(col("golden_name") == col("ruled_name"), "redundant")
        .otherwise("contradicting")
    )
    rule_stats = join_dimension(
        aliases.withColumn("match_key", match_key("alias_name")),
        key_stats,
        ["match_key"],
        "inner",
    )
    return rule_stats.select(
        "rule_id",
        "match_key",
        "winning_rule_id",
        status.alias("status"),
        "spellings",
        "loads",
    )


def resolve_chains(aliases: DataFrame) -> DataFrame:
    """Resolve each match key to its final name by applying the rules until the name stops changing.

    ``hops`` counts the renames after the first rule. If a chain reaches a cycle, ``loops`` is true and
    ``final_name`` and ``hops`` are null.
    """
    rules = materialize(
        mastering.get_effective_rules(aliases).select("match_key", "ruled_name"),
        "rules",
    )
    with_next_key = rules.withColumn("next_key", match_key("ruled_name"))
    edges = join_dimension(
        with_next_key, rules.toDF("next_key", "next_name"), ["next_key"]
    )
    # Include the name in each node to avoid another join to look up the root's name.
    node = struct("match_key", "ruled_name")
    next_node = struct(
        col("next_key").alias("match_key"), col("next_name").alias("ruled_name")
    )
    target = when(col("next_name") != col("ruled_name"), next_node).otherwise(node)
    return resolve_roots(
        edges.select(node.alias("node"), target.alias("target"))
    ).select(
        col("node.match_key").alias("match_key"),
        col("node.ruled_name").alias("first_name"),
        col("root.ruled_name").alias("final_name"),
        col("hops").cast("int"),
        col("hops").isNull().alias("loops"),
    )


def _count_resolved_spellings(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each non-null ``source_name`` with its raw row ``count`` and its ``golden_name``."""
    named_rows = raw.filter(col("restaurant_name").isNotNull())
    return mastering.resolve_spellings(
        named_rows.groupBy(col("restaurant_name").alias("source_name")).count(), aliases
    )


def _count_golden_names(spellings: DataFrame) -> DataFrame:
    """Return each golden name in use with its raw row count (``loads``) and normalized name (``core``)."""
    names = spellings.groupBy("golden_name").agg(F.sum("count").alias("loads"))
    return materialize(names.withColumn("core", name_core("golden_name")), "names")


def similar_pairs(
    raw: DataFrame, aliases: DataFrame, names_per_tile: int = NAMES_PER_BLOCK
) -> DataFrame:
    """Find all pairs of golden names whose cores are equal (distance 0) or one edit apart (distance 1).

    Matching runs on distinct cores and yields no false positives; names are joined back only to expand
    the result. Names that share a skewed core, such as the branches of a chain, are salted into blocks
    to spread the output across tasks. ``similar_cores`` and ``cluster_names`` give the same
    suggestions with linear output size.
    """
    names = _count_golden_names(_count_resolved_spellings(raw, aliases)).filter(
        col("core") != ""
    )
    cores = names.groupBy("core").agg(
        ceil(count("*") / names_per_tile).alias("tiles"), count("*").alias("names")
    )
    cores = materialize(cores, "cores")
    self_pairs = cores.filter(col("names") > 1).select(
        col("core").alias("a"), col("core").alias("b")
    )
    matches = find_one_edit_pairs(cores.select(col("core").alias("text"))).unionByName(
        self_pairs
    )
    for side in "ab":
        with_block_counts = matches.join(
            cores.select(col("core").alias(side), "tiles"), side
        )
        matches = with_block_counts.withColumn(
            f"tile_{side}", explode(sequence(lit(0), col("tiles") - 1))
        ).drop("tiles")

    block_id = pmod(xxhash64("golden_name"), col("tiles"))
    salted_names = join_dimension(names, cores, ["core"], "inner").select(
        "core", block_id, "golden_name"
    )
    # An explicit partition count stops AQE from coalescing these few rows, each of which fans out heavily.
    pairs = matches.repartition(get_shuffle_partitions(matches), *matches.columns)
    for side in "ab":
        pairs = pairs.join(
            salted_names.toDF(side, f"tile_{side}", f"name_{side}"),
            [side, f"tile_{side}"],
        )
    cores_differ = col("a") != col("b")
    return pairs.filter(cores_differ | (col("name_a") < col("name_b"))).select(
        least("name_a", "name_b").alias("name_a"),
        greatest("name_a", "name_b").alias("name_b"),
        cores_differ.cast("int").alias("distance"),
    )


def similar_cores(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the ``similar_pairs`` matches as one row per pair of cores, however many names share a core.

    A core shared by several names is paired with itself. Each side has its name count, its raw row
    count, and its most frequent name as an example.
    """
    names = _count_golden_names(_count_resolved_spellings(raw, aliases)).filter(
        col("core") != ""
    )
    most_frequent_name = F.min(struct(-col("loads"), "golden_name"))["golden_name"]
    cores = names.groupBy("core").agg(
        count("*").alias("names"),
        F.sum("loads").alias("loads"),
        most_frequent_name.alias("example"),
    )
    cores = materialize(cores, "cores")
    self_pairs = cores.filter(col("names") > 1).select("core", "core")
    pairs = find_one_edit_pairs(cores.select(col("core").alias("text"))).select(
        least("a", "b"), greatest("a", "b")
    )
    pairs = pairs.union(self_pairs).toDF("core_a", "core_b")
    for side in "ab":
        pairs = pairs.join(
            cores.toDF(*(f"{name}_{side}" for name in cores.columns)), f"core_{side}"
        )
    distance = (col("core_a") != col("core_b")).cast("int").alias("distance")
    return pairs.select(
        "core_a",
        "core_b",
        distance,
        *(f"{name}_{side}" for name in cores.columns[1:] for side in "ab"),
    )


def audit_matching(reviews: DataFrame, raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Evaluate the alias rules against data stewards' labels, with one row per reviewed pair of spellings."""
    label = col("same_restaurant")
    name_cols = ("name_a", "name_b")
    votes = (
        reviews.filter(label.isin(0, 1))
        .groupBy(
            least(*name_cols).alias("name_a"), greatest(*name_cols).alias("name_b")
        )
        .agg(
            count_if(label == 1).alias("yes_votes"),
            count_if(label == 0).alias("no_votes"),
        )
    )
    pairs = votes = materialize(votes, "votes")
    reviewed_names = (
        votes.select(explode(array(*name_cols)).alias("source_name"))
        .groupBy("source_name")
        .count()
    )
    row_counts = raw.groupBy(col("restaurant_name").alias("source_name")).agg(
        count("*").alias("loads")
    )
    spellings = materialize(
        mastering.resolve_spellings(
            reviewed_names.join(row_counts, "source_name", "left"), aliases
        ),
        "spellings",
    )
    for side in "ab":
        lookup = spellings.toDF(
            f"name_{side}", "count", f"loads_{side}", f"golden_{side}"
        )
        pairs = join_dimension(
            pairs, lookup.drop("count"), [f"name_{side}"], "inner", key_counts=lookup
        )
    is_merged = col("golden_a") == col("golden_b")
    vote_margin = col("yes_votes") - col("no_votes")
    outcome = (
        when(vote_margin == 0, "disputed")
        .when(vote_margin > 0, when(is_merged, "right_merge").otherwise("missed_merge"))
        .otherwise(when(is_merged, "wrong_merge").otherwise("right_split"))
    )
    pair_row_count = zeroifnull("loads_a") + zeroifnull(
        when(col("name_a") != col("name_b"), col("loads_b"))
    )
    return pairs.select(
        *votes.columns,
        "golden_a",
        "golden_b",
        outcome.alias("outcome"),
        pair_row_count.alias("loads"),
    )


def cluster_names(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Cluster similar golden names into connected components and propose each cluster's most frequent name.

    Name pairs are never enumerated: names with the same core share a cluster, and cores are linked
    by a sparse set of edges that preserves connectivity.
    """
    return _assign_clusters(
        _count_golden_names(_count_resolved_spellings(raw, aliases))
    )


def _assign_clusters(names: DataFrame) -> DataFrame:
    cores = names.filter(col("core") != "").select(col("core").alias("text")).distinct()
    components = connected_components(find_one_edit_edges(cores)).withColumnRenamed(
        "node", "core"
    )
    # A name with an empty core forms a singleton cluster keyed by the name, which cannot collide with any core.
    cluster_id = coalesce("component", nullif("core", lit("")), "golden_name")
    members = join_dimension(names, components, ["core"]).select(
        "golden_name", "loads", cluster_id.alias("cluster")
    )
    members = materialize(members, "clusters")
    clusters = members.groupBy("cluster").agg(
        F.min(struct(-col("loads"), "golden_name"))["golden_name"].alias(
            "proposed_name"
        ),
        count("*").alias("cluster_names"),
        F.sum("loads").alias("cluster_loads"),
    )
    return join_dimension(members, clusters, ["cluster"], "inner").drop("cluster")


def propose_rules(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Propose alias rules that map each spelling directly to its cluster's proposed name.

    Rules are not applied transitively, so each match key in the feed needs its own. ``replaces_rule_id`` is
    the existing rule to edit, if any, and ``loads`` counts the rows that would be remapped.
    """
    spellings = materialize(_count_resolved_spellings(raw, aliases), "spellings")
    clusters = _assign_clusters(_count_golden_names(spellings)).select(
        "golden_name", "proposed_name"
    )
    remapped = join_dimension(
        spellings,
        clusters.filter(col("golden_name") != col("proposed_name")),
        ["golden_name"],
        "inner",
    )
    proposals = remapped.groupBy(match_key("source_name").alias("match_key")).agg(
        F.min("proposed_name").alias("golden_name"), F.sum("count").alias("loads")
    )
    return proposals.join(
        mastering.get_effective_rules(aliases), "match_key", "left"
    ).select(
        col("match_key").alias("alias_name"),
        "golden_name",
        col("winning_rule_id").alias("replaces_rule_id"),
        "loads",
    )
