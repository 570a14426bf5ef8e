"""Exact top-k inner-product search on a bit-sliced index.

A block of rows is stored as one bitmap per bit of each quantised attribute. An array of such bitmaps,
least significant first along axis 0, represents one two's-complement integer per row, so a few
bitwise operations on a machine word add the integers of 64 rows at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
)

from orderloom.llm.batches import (
    Batches,
    expand_counts,
    items_and_offsets,
    map_partitions,
    store,
)
from orderloom.operators.joins import get_shuffle_partitions

ROWS_PER_BLOCK = 4096
BLOCK_BYTES = 16 * 1024**2
BLOCKS_PER_LANE = 64
QUERIES_PER_GROUP = 1024
QUERIES_PER_STEP = 48
ATTRIBUTES_PER_TABLE = 4

NONE, ALL = np.uint64(0), ~np.uint64(0)


def quantise(
    df: DataFrame,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Quantise each vector component ``x`` to ``floor(scale * x)``, returning ``id`` and ``vector`` columns.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Values are
    clamped to the int64 range. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Other columns are ignored.
    """
    vector = col(vector_col).cast("array<double>").alias("vector")
    vectors = df.select(col(id_col).cast("bigint").alias("id"), vector)
    valid_df = vectors.filter(
        col("id").isNotNull() & forall("vector", lambda x: F.abs(x) < math.inf)
    )
    return valid_df.groupBy("id").agg(
        transform(F.min("vector"), lambda x: floor(scale * x)).alias("vector")
    )


def build_index(vectors: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Build a bit-sliced index of quantised vectors, one row per block, that can be saved as a regular table."""

    def encode_blocks(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows_per_block):
                block = batch.slice(start, rows_per_block).sort_by("id")
                values = _to_padded_matrix(block["vector"]).T
                slices = np.stack(
                    [
                        _pack_bitmaps(values >> bit & 1)
                        for bit in range(_bit_depth(values))
                    ]
                )
                yield [block["id"].to_numpy()], [len(slices)], [len(values)], [
                    slices.tobytes()
                ]

    schema = "ids array<bigint>, depth int, attributes int, slices binary"
    return store(
        map_partitions(
            vectors.select("id", "vector"), encode_blocks, schema, BLOCK_BYTES
        ),
        "bit-slices",
    )


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` indexed rows with the highest integer inner product for each quantised query.

    A row with the same id as the query is excluded. Ties are broken by the smaller id, and a query with
    fewer than ``k`` candidates returns all of them. Shorter vectors are zero-padded, and scores are
    clamped to the int64 range. The result is empty if either input is empty.

    Query groups are joined to index blocks to form tiles, so neither side is broadcast, and each tile
    emits only its local top ``k`` rows per query.

    Returns:
        ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """
    queries = store(queries.select("id", "vector"), "queries")
    num_groups = max(1, math.ceil(queries.count() / QUERIES_PER_GROUP))
    num_lanes = max(
        math.ceil(index.count() / BLOCKS_PER_LANE),
        math.ceil(get_shuffle_partitions(index) / num_groups),
    )
    query_groups = (
        queries.groupBy(pmod(F.hash("id"), lit(num_groups)).alias("group"))
        .agg(collect_list(struct("id", "vector")).alias("queries"))
        .withColumn("lane", explode(sequence(lit(0), lit(num_lanes - 1))))
    )
    blocks = index.withColumns(
        {
            "lane": pmod(F.hash("ids"), lit(num_lanes)),
            "group": explode(sequence(lit(0), lit(num_groups - 1))),
        }
    )

    def search_tiles(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            for tile in batch.to_struct_array():
                yield from _search_tile(tile, k)

    tiles = blocks.join(query_groups, ["group", "lane"])
    candidates = map_partitions(
        tiles, search_tiles, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_tile(tile: pa.StructScalar, k: int) -> Iterator[Sequence]:
    ids = tile["ids"].values.to_numpy()
    queries = tile["queries"].values
    num_dims = tile["attributes"].as_py()
    slices = np.frombuffer(tile["slices"].as_py(), np.uint64).reshape(
        tile["depth"].as_py(), num_dims, -1
    )
    tables = _subset_sums(slices)
    for start in range(0, len(queries), QUERIES_PER_STEP):
        batch = queries.slice(start, QUERIES_PER_STEP)
        query_ids = batch.field("id").to_numpy()
        weights = _to_padded_matrix(batch.field("vector"), num_dims)[:, :num_dims]
        scores = _weighted_sums(tables, weights)
        query_idx, row_idx = _select_top_k(
            scores, _pack_bitmaps(ids != query_ids[:, None]), k
        )
        yield query_ids[query_idx], ids[row_idx], _decode_scores(
            scores, query_idx, row_idx
        )


def _ripple_carry_add(
    left: np.ndarray, right: np.ndarray, depth: int, carry: np.uint64 = NONE
) -> np.ndarray:
    """Add two bit-sliced operands into ``depth`` slices, sign-extending operands with fewer slices."""
    total = np.empty(
        (depth, *np.broadcast_shapes(left.shape[1:], right.shape[1:])), np.uint64
    )
    for bit in range(depth):
        a = left[min(bit, len(left) - 1)]
        b = right[min(bit, len(right) - 1)]
        partial = a ^ b
        np.bitwise_xor(partial, carry, out=total[bit])
        partial &= carry
        partial |= a & b
        carry = partial
    return total


def _subset_sums(slices: np.ndarray) -> np.ndarray:
    """Build a lookup table of all subset sums for each attribute group, indexed as ``[bit, group, subset, word]``."""
    depth = len(slices) + (ATTRIBUTES_PER_TABLE - 1).bit_length()
    groups = slices.reshape(len(slices), -1, ATTRIBUTES_PER_TABLE, slices.shape[-1])
    sums = np.zeros((depth, groups.shape[1], 1, groups.shape[3]), np.uint64)
    for attribute in range(ATTRIBUTES_PER_TABLE):
        sums = np.concatenate(
            [sums, _ripple_carry_add(sums, groups[:, :, attribute, None], depth)],
            axis=2,
        )
    return sums


def _weighted_sums(tables: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the inner product of every row with each query's weights, indexed as ``[bit, query, word]``.

    Uses shift-and-add: for each weight bit, sum the attributes whose weight has that bit set, then
    shift and accumulate the partial sums. The partial sum for the sign bit is subtracted.
    """
    num_groups = tables.shape[1]
    weight_depth = _bit_depth(weights)
    weight_bits = weights >> np.arange(weight_depth)[:, None, None] & 1
    subsets = weight_bits.reshape(weight_depth, len(weights), num_groups, -1) @ (
        1 << np.arange(ATTRIBUTES_PER_TABLE)
    )
    sums = tables[:, 0].take(subsets[..., 0], axis=1)
    for group in range(1, num_groups):
        sums = _ripple_carry_add(
            sums,
            tables[:, group].take(subsets[..., group], axis=1),
            len(tables) + group.bit_length(),
        )
    zero = np.zeros_like(sums[:1, 0])
    scores = _ripple_carry_add(zero, ~sums[:, -1], len(sums) + 1, carry=ALL)
    for bit in reversed(range(weight_depth - 1)):
        scores = _ripple_carry_add(
            np.concatenate([zero, scores]), sums[:, bit], len(scores) + 1
        )
    return scores


def _select_top_k(
    scores: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of the top ``k`` scores, scanning from the most significant slice.

    Rows still tied after the last slice have exactly the cutoff score and fill the remaining ranks in row order.
    """
    selected, tied = np.zeros_like(candidates), candidates
    for higher in [~scores[-1], *scores[-2::-1]]:
        tentative = selected | (tied & higher)
        exceeds_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) > k
        selected, tied = np.where(exceeds_k, selected, tentative), tied & np.where(
            exceeds_k, higher, ~higher
        )
    selected, tied = (
        np.unpackbits(mask.view(np.uint8), axis=1, bitorder="little").view(bool)
        for mask in (selected, tied)
    )
    return np.nonzero(
        selected
        | (
            tied
            & (
                tied.cumsum(axis=1, dtype=np.int32)
                <= k - selected.sum(axis=1, keepdims=True)
            )
        )
    )


def _decode_scores(
    scores: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    bits = scores[:, query_idx, row_idx // 64].view(np.int64) >> (row_idx % 64) & 1
    bits[-1] *= -1
    values = np.array([1 << bit for bit in range(len(scores))], object) @ bits
    return values.clip(-(2**63), 2**63 - 1).astype(np.int64)


def _to_padded_matrix(vectors: pa.ListArray, min_width: int = 1) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padding the width to a multiple of ``ATTRIBUTES_PER_TABLE``."""
    values, offsets = items_and_offsets(vectors)
    width = max(min_width, np.diff(offsets).max())
    matrix = np.zeros((len(vectors), width + -width % ATTRIBUTES_PER_TABLE), np.int64)
    matrix[expand_counts(np.diff(offsets))] = values.to_numpy()
    return matrix


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    padded = np.pad(flags.astype(bool), [(0, 0), (0, -flags.shape[1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        np.uint64
    )


def _bit_depth(values: np.ndarray) -> int:
    return int(max(values.max(), ~values.min())).bit_length() + 1
