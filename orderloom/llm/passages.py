"""Word hashing, sparse term counts over sliding windows of words, and sparse matrix products."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.batches import bytes_and_offsets, expand_counts

TERM_BITS = 18
TERMS = 1 << TERM_BITS
# Number of dense matrix rows gathered at once, small enough to stay in the CPU cache.
ENTRIES_PER_STEP = 512
PASSAGES_PER_STEP = 6000

_WORD_BYTE_TABLE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix with ``height`` rows in coordinate (COO) format, with entries sorted by row."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Return ``self @ dense``. Rows with the same number of non-zero entries are multiplied in batches."""
        product = np.zeros((self.height, dense.shape[1]), dense.dtype)
        row_nnz = np.bincount(self.rows, minlength=self.height)
        row_starts = np.cumsum(row_nnz) - row_nnz
        for nnz in np.unique(row_nnz[row_nnz > 0]):
            rows = np.flatnonzero(row_nnz == nnz)
            chunk_size = max(1, ENTRIES_PER_STEP // nnz)
            entry_idx = row_starts[rows, None] + np.arange(nnz)
            values = self.values[entry_idx][:, None]
            columns = self.columns[entry_idx]
            for start in range(0, len(rows), chunk_size):
                chunk = slice(start, start + chunk_size)
                product[rows[chunk]] = (
                    values[chunk] @ dense.take(columns[chunk], axis=0)
                )[:, 0]
        return product

    def row_products(
        self, rows: np.ndarray, other: SparseMatrix, other_rows: np.ndarray
    ) -> np.ndarray:
        """Return the dot product of each pair from ``rows`` and ``other_rows``. ``other`` must be non-empty."""
        row_starts = np.searchsorted(self.rows, rows)
        pair_idx, entry_offsets = expand_counts(
            np.searchsorted(self.rows, rows, side="right") - row_starts
        )
        entry_idx, (cell_keys, other_values) = (
            row_starts[pair_idx] + entry_offsets,
            other._by_cell,
        )
        lookup_keys = other_rows[pair_idx] * TERMS + self.columns[entry_idx]
        match_idx = np.minimum(
            np.searchsorted(cell_keys, lookup_keys), len(cell_keys) - 1
        )
        return np.bincount(
            pair_idx,
            self.values[entry_idx]
            * other_values[match_idx]
            * (cell_keys[match_idx] == lookup_keys),
            len(rows),
        )

    @cached_property
    def _by_cell(self) -> tuple[np.ndarray, np.ndarray]:
        cell_keys, inverse = np.unique(
            self.rows * TERMS + self.columns, return_inverse=True
        )
        return cell_keys, np.bincount(inverse, self.values)

    def gram_times(self, dense: np.ndarray) -> np.ndarray:
        """Return ``self.T @ self @ dense``."""
        order = np.argsort(self.columns, kind="stable")
        return SparseMatrix(
            len(dense), self.columns[order], self.rows[order], self.values[order]
        ).times(self.times(dense))


@dataclass(frozen=True)
class Passages:
    """Sliding windows over the words of a batch of texts.

    Attributes:
        words: Concatenated word hashes of all texts.
        offsets: Start offset of each text in ``words``, followed by the final end offset.
        text: Index of the text that each passage belongs to.
        start: Start offset of each passage in ``words`` (inclusive).
        end: End offset of each passage in ``words`` (exclusive).
    """

    words: np.ndarray
    offsets: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def cut(cls, texts: pa.Array, width: int, stride: int) -> Passages:
        """Split texts into passages covering every word. A text's last passage is shifted back to keep its full width."""
        words, offsets = hash_words(texts)
        word_counts = np.diff(offsets)
        max_starts = np.maximum(word_counts - width, 0)
        text_idx, passage_idx = expand_counts(
            (word_counts > 0) - (-max_starts // stride)
        )
        starts = offsets[text_idx] + np.minimum(
            passage_idx * stride, max_starts[text_idx]
        )
        return cls(
            words,
            offsets,
            text_idx,
            starts,
            np.minimum(starts + width, offsets[text_idx + 1]),
        )

    def in_steps(self) -> Iterator[Passages]:
        """Yield the passages in chunks whose matrices fit in memory, regardless of text length."""
        for start in range(0, max(len(self.text), 1), PASSAGES_PER_STEP):
            chunk = slice(start, start + PASSAGES_PER_STEP)
            yield replace(
                self,
                text=self.text[chunk],
                start=self.start[chunk],
                end=self.end[chunk],
            )

    def term_counts(self) -> SparseMatrix:
        """Return the term frequency matrix, with one row per passage and ``TERMS`` hashed term columns."""
        width = int((self.end - self.start).max(initial=1))
        terms = np.append(
            (self.words >> np.uint64(64 - TERM_BITS)).astype(np.int32),
            np.full(width, TERMS, np.int32),
        )
        windows = np.lib.stride_tricks.sliding_window_view(terms, width)[self.start]
        windows[np.arange(width) >= (self.end - self.start)[:, None]] = TERMS
        windows.sort(axis=1)
        is_run_start = np.ones(windows.shape, bool)
        is_run_start[:, 1:] = windows[:, 1:] != windows[:, :-1]
        run_starts = np.flatnonzero(is_run_start)
        columns = windows.ravel()[run_starts]
        counts = np.diff(run_starts, append=windows.size).astype(np.float32)
        is_term = columns < TERMS
        return SparseMatrix(
            len(windows),
            run_starts[is_term] // width,
            columns[is_term],
            counts[is_term],
        )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return case-insensitive hashes of all alphanumeric words, and the offsets delimiting each text's words.

    A word is hashed by its length and its first and last eight bytes.
    """
    data, offsets = bytes_and_offsets(
        pc.binary_join_element_wise(pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    padded_bytes = data.tobytes() + b" " * 8
    in_word = np.frombuffer(
        b"\0" + padded_bytes.translate(_WORD_BYTE_TABLE), bool
    ).copy()
    # U+0080 to U+00BF and U+2000 to U+2FFF are spaces, punctuation and symbols.
    for lead_byte, num_bytes in ((0xC2, 2), (0xE2, 3)):
        in_word[
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(1, num_bytes + 1)
        ] = False
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T.copy()
    word_lengths = ends - starts
    ngrams = np.ndarray(len(padded_bytes) - 7, "<u8", padded_bytes, strides=1)
    mask = _LOW_BYTE_MASKS[np.minimum(word_lengths, 8)]
    hashes = (ngrams[starts] & mask) * _HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(29)
    hashes += (ngrams[np.maximum(starts, ends - 8)] & mask) + (
        word_lengths.view(np.uint64) << np.uint64(56)
    )
    return hashes * _HASH_MULTIPLIER, np.searchsorted(starts, offsets)
