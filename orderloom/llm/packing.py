"""Packing documents into training sequences by Karmarkar-Karp multiway differencing."""

from __future__ import annotations

import heapq
import math
from bisect import insort
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from orderloom.llm.batches import Batches, expand_counts, map_partitions, text_or_empty
from orderloom.llm.tokens import TEXT_BATCH_BYTES, Encoder

# Approximate number of sequences or documents a task balances at a time, which bounds its memory use.
SEQUENCES_PER_POOL = 1024
DOCUMENTS_PER_POOL = 32_768
# Minimum fraction by which the window count grows after an overflow.
MIN_WINDOW_GROWTH = 0.001
PIECES_SCHEMA = "id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"

# Document ids, concatenated token ids, and the token count of each document.
EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_id: int = 1,
    max_padding: float = 0.02,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    Long documents are split every ``capacity`` tokens. A document that fits in one sequence is split only
    if padding in its pool would otherwise exceed ``max_padding``. Each task packs its own partition, one
    pool at a time, so no text or tokens are shuffled. Rows are sorted within each partition first, so a
    task retry produces the same layout.

    Every row is packed, including duplicates and null ids. A null or empty text yields only the EOS token.
    Other columns are ignored, and an empty input yields no pieces.

    Returns:
        One row per piece: ``id_col``, ``start`` (token offset in the document), ``length``,
        ``doc_tokens``, ``sequence_id`` (unique, but not consecutive), ``offset`` in that sequence, and
        ``ids`` as little-endian unsigned 32-bit integers.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        Encoder.from_file(tokenizer_path)
    )

    def encode_batch(batch: pa.RecordBatch) -> EncodedBatch:
        tokens, offsets = broadcast_encoder.value.encode(batch["text"])
        return batch["id"], np.insert(tokens, offsets[1:], eos_id), np.diff(offsets) + 1

    def pack_partition(batches: Batches) -> Iterator[Sequence]:
        next_sequence_id = TaskContext.get().partitionId() << 32
        for doc_ids, tokens, doc_lengths in _pool_batches(
            map(encode_batch, batches), SEQUENCES_PER_POOL * capacity
        ):
            doc_idx, lengths, window_ids = plan_packing(
                doc_lengths, capacity, max_padding
            )
            buffers = [
                None,
                pa.py_buffer(4 * np.append(0, np.cumsum(lengths))),
                pa.py_buffer(tokens),
            ]
            piece_tokens = pa.Array.from_buffers(
                pa.large_binary(), len(lengths), buffers
            )
            starts = _offsets_within_group(doc_idx, lengths)
            offsets = _offsets_within_group(window_ids, lengths)
            yield doc_ids.take(doc_idx), starts, lengths, doc_lengths[
                doc_idx
            ], next_sequence_id + window_ids, offsets, piece_tokens
            next_sequence_id += int(window_ids.max()) + 1

    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    pieces = map_partitions(
        texts.sortWithinPartitions("id", "text"),
        pack_partition,
        PIECES_SCHEMA,
        TEXT_BATCH_BYTES,
    )
    return pieces.withColumnRenamed("id", id_col)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with ``sequence_id``, ``n_tokens`` and ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two, which can be batched as is.
    """
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), ordered_ids.alias("ids")
    )
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    concatenated_ids = aggregate("ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences.withColumn(
        "ids",
        call_function(
            "rpad",
            concatenated_ids,
            4 * padded_length,
            lit(pad_id.to_bytes(4, "little")),
        ),
    )


def plan_packing(
    doc_lengths: np.ndarray, capacity: int, max_padding: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split documents into pieces and return each piece's document index, length and window id.

    The remainder after a document's full windows is split at half the capacity, then a quarter, and so on,
    but only while padding exceeds ``max_padding`` by more than one window.
    """
    full_windows, remainders = np.divmod(doc_lengths, capacity)
    max_piece_length = capacity
    while True:
        doc_idx, piece_idx = expand_counts(
            full_windows - (-remainders // max_piece_length)
        )
        remainder_idx = piece_idx - full_windows[doc_idx]
        lengths = np.where(
            remainder_idx < 0,
            capacity,
            np.minimum(
                remainders[doc_idx] - remainder_idx * max_piece_length, max_piece_length
            ),
        )
        window_ids = assign_windows(lengths, capacity)
        if window_ids.max() <= math.ceil(
            (1 + max_padding) * doc_lengths.sum() / capacity
        ):
            return doc_idx, lengths, window_ids
        max_piece_length //= 2


def assign_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return the zero-based window id of each piece.

    Full-length pieces get their own window. The others are balanced over the fewest windows that could
    hold them. While any window exceeds the capacity, more windows are added and the pieces are rebalanced.
    """
    is_partial = lengths < capacity
    partial_lengths = lengths[is_partial]
    window_ids = np.empty(len(lengths), np.int64)
    num_windows = math.ceil(partial_lengths.sum() / capacity)
    while num_windows:
        window_ids[is_partial] = _rebalance_overfull_windows(
            np.array(balance_windows(partial_lengths.tolist(), num_windows)),
            partial_lengths,
            capacity,
        )
        overflow = np.maximum(
            np.bincount(window_ids[is_partial], partial_lengths) - capacity, 0
        ).sum()
        if not overflow:
            break
        num_windows = min(
            len(partial_lengths),
            num_windows
            + math.ceil(overflow / capacity + num_windows * MIN_WINDOW_GROWTH),
        )
    window_ids[~is_partial] = num_windows + np.arange(np.count_nonzero(~is_partial))
    return window_ids


def balance_windows(lengths: Sequence[int], num_windows: int) -> list[int]:
    """Assign pieces to ``num_windows`` windows of near-equal load using the largest differencing method.

    Each piece starts as its own partial partition. The two partitions with the largest difference between
    their maximum and minimum loads are merged, pairing the fullest windows with the emptiest, until one
    remains. A partition is a sorted list of its non-empty windows, each a ``(load, pieces)`` tuple.
    """
    heap = [
        (-length, piece, [(length, [piece])]) for piece, length in enumerate(lengths)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, target), (_, _, source) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        if len(target) < len(source):
            target, source = source, target
        overlap = max(0, len(target) + len(source) - num_windows)
        merged = [
            (a[0] + b[0], a[1] + b[1])
            for a, b in zip(target[:overlap], reversed(source[:overlap]))
        ]
        del target[:overlap]
        for window in merged + source[overlap:]:
            insort(target, window)
        min_load = target[0][0] if len(target) == num_windows else 0
        heapq.heappush(heap, (min_load - target[-1][0], tiebreaker, target))
    window_by_piece = {
        piece: window_id
        for *_, partition in heap
        for window_id, (_, pieces) in enumerate(partition)
        for piece in pieces
    }
    return [window_by_piece[piece] for piece in range(len(lengths))]


def _rebalance_overfull_windows(
    window_ids: np.ndarray, lengths: np.ndarray, capacity: int
) -> np.ndarray:
    """Swap pieces in overfull windows for slightly shorter pieces from other windows.

    Differencing leaves loads about a hundred tokens apart, and that gap would otherwise become padding.
    A target window with enough free space for the difference is preferred. Otherwise, the overflow moves
    to a window with shorter pieces, which has more possible swaps.
    """
    free_space = capacity - np.bincount(window_ids, lengths).astype(np.int64)
    max_lengths = np.zeros_like(free_space)
    np.maximum.at(max_lengths, window_ids, lengths)
    for source in np.argsort(-max_lengths):
        while free_space[source] < 0:
            source_pieces = np.flatnonzero(window_ids == source)
            source_pieces = source_pieces[
                np.unique(lengths[source_pieces], return_index=True)[1]
            ]
            gains = lengths[source_pieces, None] - lengths
            is_feasible = (gains > 0) & (gains <= free_space[window_ids])
            cost = np.abs(gains + free_space[source])
            if not is_feasible.any():
                is_feasible = (gains >= -free_space[source]) & (
                    max_lengths[window_ids] < max_lengths[source]
                )
                cost = cost + max_lengths[window_ids]
            if not is_feasible.any():
                break
            source_idx, target_piece = divmod(
                np.where(is_feasible, cost, np.inf).argmin(), len(lengths)
            )
            target = window_ids[target_piece]
            free_space[[source, target]] += (
                gains[source_idx, target_piece],
                -gains[source_idx, target_piece],
            )
            window_ids[[source_pieces[source_idx], target_piece]] = target, source
            source = source if free_space[source] < 0 else target
    return window_ids


def _pool_batches(
    batches: Iterable[EncodedBatch], min_tokens: int
) -> Iterator[EncodedBatch]:
    """Concatenate batches into pools of at least ``min_tokens`` tokens or ``DOCUMENTS_PER_POOL`` documents.

    Leftover batches are merged into the last pool.
    """
    completed_pool: list[EncodedBatch] = []
    current_pool: list[EncodedBatch] = []
    for batch in batches:
        current_pool.append(batch)
        doc_lengths = np.concatenate(
            [doc_lengths for _, _, doc_lengths in current_pool]
        )
        if doc_lengths.sum() >= min_tokens or len(doc_lengths) >= DOCUMENTS_PER_POOL:
            if completed_pool:
                yield _concat_batches(completed_pool)
            completed_pool, current_pool = current_pool, []
    if completed_pool or current_pool:
        yield _concat_batches(completed_pool + current_pool)


def _concat_batches(batches: Sequence[EncodedBatch]) -> EncodedBatch:
    doc_ids, tokens, doc_lengths = zip(*batches)
    return (
        pa.concat_arrays(doc_ids),
        np.concatenate(tokens),
        np.concatenate(doc_lengths),
    )


def _offsets_within_group(group_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each piece's offset within its group: the total length of the group's preceding pieces."""
    order = np.argsort(group_ids, kind="stable")
    prefix_sums = np.cumsum(lengths[order]) - lengths[order]
    offsets = np.empty_like(prefix_sums)
    offsets[order] = (
        prefix_sums - prefix_sums[np.searchsorted(group_ids[order], group_ids[order])]
    )
    return offsets
