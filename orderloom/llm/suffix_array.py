"""Distributed suffix array construction using the DC3 difference-cover algorithm (Kärkkäinen and Sanders).

The input is a table of sequences: ``seq``, a non-negative id, and ``symbols``, a non-empty array of
non-negative integers. Suffixes never extend past the end of their sequence. They are ordered by their first
``depth`` symbols, which takes about log3(depth) levels of recursion. Every sort range-partitions on a key
that ends in the suffix's ``seq`` and ``pos``, which spreads equal suffixes across tasks and avoids skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    lit,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
)

from orderloom.llm.batches import Batches, map_partitions, store, store_outcome

# Pads symbols and ranks past the end of a sequence. Sorts before all other values.
END_SENTINEL = -1

# Scanning a sorted partition (``slice``) gives each suffix a partition-local count. Each partition also
# emits one summary row with no suffix; only these rows are collected to the driver.
_COUNTS_SCHEMA = (
    "seq bigint, pos int, slice int, kind int, local bigint, summary array<bigint>"
)
_COMPARISONS_SCHEMA = "seq bigint, pos int, common int, same_before boolean, slice int, context array<bigint>"


def sort_suffixes(sequences: DataFrame, depth: int) -> DataFrame:
    """Add ``ranks``, one per symbol, ordering the suffixes lexicographically by their first ``depth`` symbols."""
    return store_outcome(
        sequences.sparkSession,
        lambda: _attach_ranks(sequences, _compute_partial_ranks(sequences, depth)),
        "suffixes",
    )


def compare_adjacent(ranked_sequences: DataFrame, depth: int) -> DataFrame:
    """Compare each suffix from ``sort_suffixes`` with its neighbours in the suffix array.

    Returns:
        One row per suffix and neighbour with a common prefix: ``seq``, ``pos``, ``common`` (the longest
        common prefix length, capped at ``depth``) and ``same_before`` (whether the same symbol precedes
        both). The first and last suffix of each partition are also compared as if they were adjacent.
    """
    padded = concat(
        array(lit(END_SENTINEL)), "symbols", array_repeat(lit(END_SENTINEL), depth)
    ).alias("padded")
    suffixes = ranked_sequences.select("seq", "ranks", padded).select(
        "seq", "padded", posexplode("ranks").alias("pos", "rank")
    )
    suffixes = suffixes.select(
        "rank",
        "seq",
        "pos",
        F.slice("padded", col("pos") + 1, depth + 1).alias("context"),
    )
    comparisons = store(
        map_partitions(
            _range_partition_and_sort(suffixes, "rank"),
            _compare_partition,
            _COMPARISONS_SCHEMA,
        ),
        "adjacent-suffixes",
    )
    # Use the first and last row of each partition to compare across partition boundaries.
    boundary_rows = (
        comparisons.filter(col("context").isNotNull())
        .repartition(1)
        .sortWithinPartitions("slice", "common")
    )
    boundary_comparisons = map_partitions(
        boundary_rows, _compare_partition, _COMPARISONS_SCHEMA
    )
    return (
        comparisons.union(boundary_comparisons)
        .filter(col("context").isNull())
        .select("seq", "pos", "common", "same_before")
    )


def _compute_partial_ranks(sequences: DataFrame, depth: int) -> DataFrame:
    """Return rows of ``seq``, ``pos`` and ``share``. A suffix's rank is the sum of its ``share`` values."""
    sample_ranks, all_distinct = _rank_triples(sequences)
    if depth > 3 and not all_distinct:
        seq, pos = col("seq"), col("pos")
        # The triple ranks at positions 1, 4, 7, ... and at 2, 5, 8, ... each form a sequence one third as long.
        triple_ranks = sample_ranks.select(
            (2 * seq + pos % 3 - 1).alias("seq"), "pos", "share"
        )
        reduced_sequences = store(
            triple_ranks.groupBy("seq").agg(
                _collect_by_position("share").alias("symbols")
            ),
            "names",
        )
        partial_ranks = _compute_partial_ranks(reduced_sequences, -(-depth // 3))
        sample_ranks = partial_ranks.select(
            shiftright(seq, 1), (3 * pos + seq % 2 + 1).cast("int"), "share"
        ).toDF(*partial_ranks.columns)
    return _merge_suffixes(
        store(_attach_ranks(sequences, sample_ranks), "sample-ranks")
    )


def _rank_triples(sequences: DataFrame) -> tuple[DataFrame, bool]:
    """Rank each sample suffix by how many start with a smaller triple, and report whether all ranks are unique."""
    triple_cols = [
        _get_or_sentinel("symbols", col("pos") + offset).alias(name)
        for offset, name in enumerate("abc")
    ]
    triples = (
        _explode_symbols(sequences)
        .filter(col("pos") % 3 != 0)
        .select(*triple_cols, "seq", "pos")
    )
    local_counts = store(
        map_partitions(
            _range_partition_and_sort(triples, *"abc"),
            _rank_partition_triples,
            _COUNTS_SCHEMA,
        ),
        "triples",
    )
    partition_offsets = {}
    row_offset = 0
    last_triple = None
    last_rank = 0
    all_distinct = True
    for partition_id, (
        num_rows,
        num_distinct,
        last_run_start,
        *boundary_symbols,
    ) in _collect_partition_summaries(local_counts):
        continues_run = boundary_symbols[:3] == last_triple
        partition_offsets[partition_id] = [
            last_rank if continues_run else row_offset,
            row_offset,
        ]
        all_distinct &= num_rows == num_distinct and not continues_run
        last_triple = boundary_symbols[3:]
        last_rank = (
            row_offset + last_run_start
            if last_run_start
            else partition_offsets[partition_id][0]
        )
        row_offset += num_rows
    return _add_partition_offsets(local_counts, partition_offsets), all_distinct


def _rank_partition_triples(batches: Batches) -> Iterator[Sequence]:
    """Yield the start of each row's run of equal triples. The first run (kind 0) may begin in an earlier partition."""
    num_rows = 0
    num_distinct = 0
    last_run_start = 0
    first_triple = None
    last_triple = np.full(3, END_SENTINEL)
    for batch in batches:
        triples = np.column_stack([batch[name] for name in "abc"])
        is_run_start = (triples != np.vstack([last_triple, triples[:-1]])).any(axis=1)
        run_starts = np.maximum.accumulate(
            np.where(is_run_start, num_rows + np.arange(len(triples)), last_run_start)
        )
        yield _build_count_rows(batch, np.sign(run_starts), run_starts)
        first_triple = triples[0] if first_triple is None else first_triple
        last_triple = triples[-1]
        num_rows = num_rows + len(triples)
        num_distinct = num_distinct + is_run_start.sum()
        last_run_start = run_starts[-1]
    if num_rows:
        yield _build_summary_row(
            [num_rows, num_distinct, last_run_start, *first_triple, *last_triple]
        )


def _merge_suffixes(sequences: DataFrame) -> DataFrame:
    """Merge the non-sample suffixes (at multiples of three) with the sample suffixes, whose ``ranks`` are known.

    Comparing them with suffixes at 1, 4, 7, ... takes one symbol and a rank; comparing with those at
    2, 5, 8, ... takes two symbols and a rank. No single sort key does both, so they are sorted into both
    lists. A sample suffix's rank then increases by the number of non-sample suffixes before it in its list.
    A non-sample suffix's rank is the number of suffixes before it in the first list plus the number of
    sample suffixes before it in the second.
    """
    pos, side = col("pos"), col("side")

    def get_rank_at(position: Column) -> Column:
        return _get_or_sentinel("ranks", position - floor(position / 3).cast("int") - 1)

    sides = when(pos % 3 == 0, array(lit(1), lit(2))).otherwise(array(pos % 3))
    suffixes = _explode_symbols(sequences).withColumn("side", explode(sides))
    keyed_suffixes = suffixes.select(
        "side",
        "symbol",
        when(side == 2, _get_or_sentinel("symbols", pos + 1))
        .otherwise(END_SENTINEL)
        .alias("next_symbol"),
        get_rank_at(pos + side).alias("later_rank"),
        "seq",
        "pos",
        when(pos % 3 != 0, get_rank_at(pos)).otherwise(0).alias("own_rank"),
    )
    local_counts = store(
        map_partitions(
            _range_partition_and_sort(keyed_suffixes, *keyed_suffixes.columns[:4]),
            _merge_partition,
            _COUNTS_SCHEMA,
        ),
        "merged",
    )
    partition_offsets = {}
    running_totals = np.zeros(4, np.int64)
    for partition_id, totals in _collect_partition_summaries(local_counts):
        partition_offsets[partition_id], running_totals = (
            running_totals.tolist(),
            running_totals + totals,
        )
    return _add_partition_offsets(local_counts, partition_offsets)


def _merge_partition(batches: Batches) -> Iterator[Sequence]:
    """Yield partition-local counts for four kinds of row: non-sample or sample, in the first or second list."""
    # Row ``k`` flags the kinds that count towards the rank of a row of kind ``k``.
    kind_mask = np.array([[1, 1, 0, 0], [1, 0, 0, 0], [0, 0, 0, 1], [0, 0, 1, 0]])
    totals = np.zeros(4, np.int64)
    for batch in batches:
        kind = 2 * (batch["side"].to_numpy() - 1) + (batch["pos"].to_numpy() % 3 != 0)
        increments = kind_mask[:, kind]
        prefix_sums = totals[:, None] + increments.cumsum(axis=1) - increments
        yield _build_count_rows(
            batch,
            kind,
            prefix_sums[kind, np.arange(len(kind))] + batch["own_rank"].to_numpy(),
        )
        totals += increments.sum(axis=1)
    yield _build_summary_row(totals)


def _compare_partition(batches: Batches) -> Iterator[Sequence]:
    """Compare consecutive rows. Also emit the first and last row with their context, tagged ``common`` 0 and 1."""
    first_row = last_row = None
    for batch in batches:
        batch = batch if last_row is None else pa.concat_batches([last_row, batch])
        first_row = batch.take([0]) if first_row is None else first_row
        last_row = batch.take([batch.num_rows - 1])
        context = batch["context"].flatten().to_numpy().reshape(batch.num_rows, -1)
        is_equal = (context[1:] == context[:-1]) & (context[1:] != END_SENTINEL)
        prefix_lengths = np.logical_and.accumulate(is_equal[:, 1:], axis=1).sum(axis=1)
        match_idx = np.flatnonzero(prefix_lengths)
        pair_idx = np.tile(match_idx, 2)
        row_idx = np.concatenate([match_idx, match_idx + 1])
        nulls = pa.nulls(2 * len(match_idx))
        yield batch["seq"].take(row_idx), batch["pos"].take(row_idx), prefix_lengths[
            pair_idx
        ], is_equal[pair_idx, 0], nulls, nulls
    if first_row is not None:
        boundary_rows = pa.concat_batches([first_row, last_row])
        yield boundary_rows["seq"], boundary_rows["pos"], [0, 1], pa.nulls(2), [
            TaskContext.get().partitionId()
        ] * 2, boundary_rows["context"]


def _attach_ranks(sequences: DataFrame, partial_ranks: DataFrame) -> DataFrame:
    ranks = (
        partial_ranks.repartition("seq")
        .groupBy("seq", "pos")
        .agg(F.sum("share").alias("rank"))
    )
    ranks_by_seq = ranks.groupBy("seq").agg(_collect_by_position("rank").alias("ranks"))
    return sequences.select("seq", "symbols").join(ranks_by_seq, "seq", "left")


def _collect_by_position(value_col: str) -> Column:
    return sort_array(collect_list(struct("pos", value_col)))[value_col]


def _explode_symbols(sequences: DataFrame) -> DataFrame:
    return sequences.select("*", posexplode("symbols").alias("pos", "symbol"))


def _get_or_sentinel(array_col: str, index: Column) -> Column:
    return coalesce(get(array_col, index), lit(END_SENTINEL))


def _range_partition_and_sort(suffixes: DataFrame, *sort_cols: str) -> DataFrame:
    return suffixes.repartitionByRange(*sort_cols, "seq", "pos").sortWithinPartitions(
        *sort_cols, "seq", "pos"
    )


def _build_count_rows(
    batch: pa.RecordBatch, kind: np.ndarray, local_counts: np.ndarray
) -> Sequence:
    partition_ids = np.full(len(kind), TaskContext.get().partitionId())
    return (
        batch["seq"],
        batch["pos"],
        partition_ids,
        kind,
        local_counts,
        pa.nulls(len(kind)),
    )


def _build_summary_row(summary: Sequence[int]) -> Sequence:
    return (
        [None],
        [None],
        [TaskContext.get().partitionId()],
        [None],
        [None],
        [list(map(int, summary))],
    )


def _collect_partition_summaries(
    local_counts: DataFrame,
) -> list[tuple[int, list[int]]]:
    return sorted(
        local_counts.filter(col("seq").isNull()).select("slice", "summary").collect()
    )


def _add_partition_offsets(
    local_counts: DataFrame, partition_offsets: dict[int, Sequence[int]]
) -> DataFrame:
    """Add the per-kind offset from preceding partitions to each local count (at most four offsets per partition)."""
    rows = [
        (partition_id, kind, offset)
        for partition_id, by_kind in partition_offsets.items()
        for kind, offset in enumerate(by_kind)
    ]
    table = pa.table(
        list(np.array(rows, np.int64).reshape(-1, 3).T), ["slice", "kind", "base"]
    )
    offsets = broadcast(
        local_counts.sparkSession.createDataFrame(
            table, "slice int, kind int, base bigint"
        )
    )
    partial_rank = (col("local") + col("base")).alias("share")
    return local_counts.join(offsets, ["slice", "kind"]).select(
        "seq", "pos", partial_rank
    )
