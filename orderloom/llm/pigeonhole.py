"""An exact Hamming distance self-join using the generalised pigeonhole principle.

Split the 64 bits into ``m`` partitions and assign them thresholds, each at least -1, that sum to
``max_distance - m + 1``. Two fingerprints within ``max_distance`` then differ by no more than the
threshold in at least one partition. Thresholds are chosen per fingerprint to minimise cost, so
partitions in which it has many candidates can be skipped (Qin et al., "GPH: Similarity Search
in Hamming Space", 2018). Cost estimates affect only performance, never correctness.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    broadcast,
    ceil,
    col,
    collect_list,
    expr,
    pmod,
    struct,
    xxhash64,
)

from orderloom.llm.batches import (
    Batches,
    expand_counts,
    items_and_offsets,
    map_batches,
    map_partitions,
    store,
    sum_arrays,
)

FINGERPRINT_BITS = 64
HISTOGRAM_BITS = 11
# Each probe shuffles one row, which costs about as much as verifying this many candidates.
PROBE_COST = 50
TILE_SIDE = 512
PAIRS_PER_STEP = 1 << 19
# Beyond this many fingerprints, a third of the bits is no longer a selective join key, so halves are used.
SKEW_THRESHOLD = 1 << 28

Partitions = Sequence[Sequence[int]]


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``max_distance`` bits.

    ``nodes`` has one row per ``fingerprint`` with its ``node``, and is scanned several times. Buckets of
    any size are verified in tiles of about ``tile_side`` fingerprints per side. Tiles emit a spanning
    forest of their matches instead of every matching pair.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}")
    num_nodes = nodes.count()
    co_occurrences = sum_arrays(
        nodes,
        lambda batch: _count_co_occurrences(_unpack_bits(batch)),
        (FINGERPRINT_BITS, FINGERPRINT_BITS),
    )
    partitions = partition_bits(
        co_occurrences / max(num_nodes, 1),
        max_distance // 2 + (num_nodes < SKEW_THRESHOLD or max_distance < 4),
    )
    entries = _with_thresholds(nodes, partitions, max_distance)
    large_buckets = store(
        entries.groupBy("part", "key").count().filter(col("count") > tile_side),
        "large-buckets",
    )
    salt = pmod(xxhash64("fingerprint"), ceil(col("count") / tile_side))
    salted_entries = entries.join(large_buckets, ["part", "key"], "left").withColumn(
        "tile", salt
    )

    probe_tiles = _group_into_tiles(
        salted_entries.filter(col("threshold") >= 0), "threshold"
    )
    probes = probe_tiles.join(
        broadcast(_build_flip_masks(nodes.sparkSession, partitions, max_distance)),
        ["part", "threshold"],
    )
    probes = probes.withColumn("key", col("key").bitwiseXOR(col("flip"))).alias("probe")
    # Probe each pair from its larger fingerprint, and prune tile pairs using the bits on which they always differ.
    join_condition = expr(
        "probe.part = bucket.part AND probe.key = bucket.key AND probe.greatest > bucket.least AND "
        f"bit_count(probe.in_all & ~bucket.in_any | bucket.in_all & ~probe.in_any) <= {max_distance}"
    )
    candidates = probes.join(
        _group_into_tiles(salted_entries).alias("bucket"), join_condition
    ).repartition("probe.least", "bucket.least")
    tile_pairs = candidates.select(
        col("probe.members").alias("asking"), col("bucket.members").alias("found")
    )

    def verify_batches(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            yield from _verify_candidate_pairs(batch, max_distance)

    # A retried task may pick a different spanning forest, so no shuffle may mix the output of two attempts.
    return store(
        map_partitions(tile_pairs, verify_batches, "a bigint, b bigint"), "links"
    )


def partition_bits(
    co_occurrence_rates: np.ndarray, num_partitions: int
) -> list[list[int]]:
    """Split the bits into ``num_partitions`` partitions of near-equal size, keeping correlated bits together.

    This concentrates skew in a few partitions, which threshold allocation can then avoid.
    ``co_occurrence_rates[i, j]`` is the fraction of fingerprints with both bits ``i`` and ``j`` set.
    """
    bit_means = np.diag(co_occurrence_rates)
    bit_stds = np.sqrt(bit_means * (1 - bit_means)) + 1e-9
    correlation = np.abs(
        co_occurrence_rates - np.outer(bit_means, bit_means)
    ) / np.outer(bit_stds, bit_stds)
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for remaining_partitions in range(num_partitions, 0, -1):
        partition: list[int] = []
        for _ in range(math.ceil(len(unassigned) / remaining_partitions)):
            partition.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, partition or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(partition)
    return partitions


def allocate_thresholds(costs: np.ndarray, max_distance: int) -> np.ndarray:
    """Return each row's minimum-cost valid thresholds as ``[partition, row]``, using dynamic programming.

    ``costs[partition, t + 1, row]`` is the cost of threshold ``t``, which consumes ``t + 1`` units of the
    ``max_distance + 1`` budget shared by all partitions.
    """
    budget = max_distance + 1
    rows = np.arange(costs.shape[2])
    min_costs = np.full((budget + 1, len(rows)), np.inf)
    min_costs[0], choices = 0, []
    for partition_costs in costs:
        option_costs = np.full((len(partition_costs), *min_costs.shape), np.inf)
        for units in range(len(partition_costs)):
            option_costs[units, units:] = (
                min_costs[: budget + 1 - units] + partition_costs[units]
            )
        min_costs = option_costs.min(axis=0)
        choices.append(option_costs.argmin(axis=0))
    remaining_budget = np.full(len(rows), budget)
    thresholds = []
    for choice in reversed(choices):
        thresholds.insert(0, choice[remaining_budget, rows] - 1)
        remaining_budget = remaining_budget - choice[remaining_budget, rows]
    return np.stack(thresholds)


def _with_thresholds(
    nodes: DataFrame, partitions: Partitions, max_distance: int
) -> DataFrame:
    """Return one row per fingerprint and bit partition, with the masked bits as ``key`` and the allocated threshold."""
    segments_by_partition = [
        np.array_split(bits, math.ceil(len(bits) / HISTOGRAM_BITS))
        for bits in partitions
    ]
    all_segments = [
        segment for segments in segments_by_partition for segment in segments
    ]
    max_threshold = _max_threshold(partitions, max_distance)

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        bits = _unpack_bits(batch)
        return np.stack(
            [
                np.bincount(_bits_to_int(bits, segment), minlength=1 << HISTOGRAM_BITS)
                for segment in all_segments
            ]
        )

    histograms = iter(
        sum_arrays(nodes, compute_histograms, (len(all_segments), 1 << HISTOGRAM_BITS))
    )
    distance_tables = [
        [
            (segment, _count_by_distance(next(histograms), max_threshold))
            for segment in segments
        ]
        for segments in segments_by_partition
    ]
    masks = np.array([_bit_mask(bits) for bits in partitions])

    def allocate_batch(batch: pa.RecordBatch) -> Sequence:
        bits = _unpack_bits(batch)
        fingerprints = batch["fingerprint"].to_numpy()
        num_partitions = len(partitions)
        thresholds = allocate_thresholds(
            np.stack(
                [_estimate_threshold_costs(bits, tables) for tables in distance_tables]
            ),
            max_distance,
        )
        partition_idx = np.repeat(np.arange(num_partitions), len(fingerprints))
        keys = fingerprints & masks[:, None]
        return (
            partition_idx,
            keys.ravel(),
            thresholds.ravel(),
            np.tile(fingerprints, num_partitions),
            np.tile(batch["node"].to_numpy(), num_partitions),
        )

    schema = "part int, key bigint, threshold int, fingerprint bigint, node bigint"
    return store(map_batches(nodes, allocate_batch, schema), "thresholds")


def _estimate_threshold_costs(
    bits: np.ndarray, distance_tables: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Estimate the probe and verification cost of each threshold from -1, assuming independent bit segments."""
    num_distances = len(distance_tables[0][1])
    num_fingerprints = distance_tables[0][1][0].sum()
    candidate_counts = np.zeros((num_distances, len(bits)))
    candidate_counts[0] = num_fingerprints
    for segment, counts_by_distance in distance_tables:
        probs = counts_by_distance[:, _bits_to_int(bits, segment)] / num_fingerprints
        candidate_counts = np.stack(
            [
                (candidate_counts[: d + 1] * probs[d::-1]).sum(axis=0)
                for d in range(num_distances)
            ]
        )
    probe_counts = np.array(
        [
            math.comb(sum(len(segment) for segment, _ in distance_tables), d)
            for d in range(num_distances)
        ]
    )
    return np.vstack(
        [
            np.zeros(len(bits)),
            np.cumsum(candidate_counts + PROBE_COST * probe_counts[:, None], axis=0),
        ]
    )


def _count_by_distance(histogram: np.ndarray, max_threshold: int) -> np.ndarray:
    """Count the fingerprints at each Hamming distance from each value of a bit segment."""
    values = np.arange(len(histogram))
    masks_by_distance = [
        values[np.bitwise_count(values) == distance]
        for distance in range(max_threshold + 1)
    ]
    return np.stack(
        [histogram[values ^ masks[:, None]].sum(axis=0) for masks in masks_by_distance]
    )


def _max_threshold(partitions: Partitions, max_distance: int) -> int:
    """Return the threshold cap, one above an even allocation.

    It is at most 3, which limits the flip mask table to a few thousand rows.
    """
    return min(max_distance // len(partitions) + 1, max_distance)


def _build_flip_masks(
    spark: SparkSession, partitions: Partitions, max_distance: int
) -> DataFrame:
    rows = [
        {"part": partition_idx, "threshold": threshold, "flip": _bit_mask(flipped_bits)}
        for partition_idx, bits in enumerate(partitions)
        for threshold in range(_max_threshold(partitions, max_distance) + 1)
        for num_flips in range(threshold + 1)
        for flipped_bits in combinations(bits, num_flips)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows), "part int, threshold int, flip bigint"
    )


def _group_into_tiles(entries: DataFrame, *extra_group_cols: str) -> DataFrame:
    return entries.groupBy("part", "key", "tile", *extra_group_cols).agg(
        collect_list(struct("fingerprint", "node")).alias("members"),
        F.min("fingerprint").alias("least"),
        F.max("fingerprint").alias("greatest"),
        bit_and("fingerprint").alias("in_all"),
        bit_or("fingerprint").alias("in_any"),
    )


def _verify_candidate_pairs(
    batch: pa.RecordBatch, max_distance: int
) -> Iterator[Sequence]:
    (probe_members, probe_offsets), (bucket_members, bucket_offsets) = map(
        items_and_offsets, batch.columns
    )
    (probe_fingerprints, probe_nodes), (bucket_fingerprints, bucket_nodes) = (
        map(np.asarray, members.flatten())
        for members in (probe_members, bucket_members)
    )
    bucket_sizes = np.diff(bucket_offsets)
    pair_counts = np.diff(probe_offsets) * bucket_sizes
    split_points = np.flatnonzero(np.diff(np.cumsum(pair_counts) // PAIRS_PER_STEP)) + 1
    for chunk in np.split(np.arange(len(pair_counts)), split_points):
        local_idx, pair_idx = expand_counts(pair_counts[chunk])
        tile_idx = chunk[local_idx]
        probe_idx = probe_offsets[tile_idx] + pair_idx // bucket_sizes[tile_idx]
        bucket_idx = bucket_offsets[tile_idx] + pair_idx % bucket_sizes[tile_idx]
        is_match = (
            np.bitwise_count(
                (probe_fingerprints[probe_idx] ^ bucket_fingerprints[bucket_idx]).view(
                    np.uint64
                )
            )
            <= max_distance
        )
        yield _spanning_forest(
            probe_nodes[probe_idx[is_match]], bucket_nodes[bucket_idx[is_match]]
        )


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to one per non-root node, pointing to the smallest node in its connected component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]


def _unpack_bits(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS) & 1


def _count_co_occurrences(bits: np.ndarray) -> np.ndarray:
    return bits.T.astype(np.float64) @ bits.astype(np.float64)


def _bits_to_int(bits: np.ndarray, segment: np.ndarray) -> np.ndarray:
    return bits[:, segment] @ (1 << np.arange(len(segment)))


def _bit_mask(bits: Sequence[int]) -> int:
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)
