"""Content-defined landmarks: positions selected by their surrounding bytes, so identical passages share them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

NGRAM_BYTES = 8
# Small enough for the working arrays to stay in the CPU cache.
TILE_BYTES = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_closed_syncmers(data: np.ndarray, span: int) -> np.ndarray:
    """Return the start offsets of ``span``-byte windows whose first or last n-gram has the minimum hash.

    Every range of ``2 * span`` bytes fully contains at least one such window.
    """
    num_ngrams = span - NGRAM_BYTES + 1

    def is_closed_syncmer(hashes: np.ndarray) -> np.ndarray:
        min_hashes = _sliding_min(hashes, num_ngrams)
        return (hashes[: len(min_hashes)] == min_hashes) | (
            hashes[num_ngrams - 1 :] == min_hashes
        )

    return _scan_landmarks(data, span, is_closed_syncmer)


def find_local_minima(data: np.ndarray, radius: int) -> np.ndarray:
    """Return the start offsets of windows whose middle n-gram has the unique minimum hash.

    Windows are ``2 * radius + NGRAM_BYTES`` bytes long. The offsets are more than ``radius`` bytes apart,
    and about twice that on average.
    """

    def is_local_minimum(hashes: np.ndarray) -> np.ndarray:
        min_hashes = _sliding_min(hashes, radius)
        middle_hashes = hashes[radius:-radius]
        return (middle_hashes < min_hashes[: len(middle_hashes)]) & (
            middle_hashes < min_hashes[radius + 1 :]
        )

    return _scan_landmarks(data, 2 * radius + NGRAM_BYTES, is_local_minimum)


def filter_within_texts(
    starts: np.ndarray, span: int, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop windows that cross a boundary between concatenated texts; return the remaining starts and text indices."""
    text_idx = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts + span <= offsets[text_idx + 1]
    return starts[in_bounds], text_idx[in_bounds]


def _scan_landmarks(
    data: np.ndarray, span: int, predicate: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    positions = [np.empty(0, np.int64)]
    for start in range(0, len(data) - span + 1, TILE_BYTES):
        tile = data[start : start + TILE_BYTES + span - 1]
        ngrams = np.ndarray(len(tile) - NGRAM_BYTES + 1, "<u8", tile, strides=1)
        positions.append(
            start
            + np.flatnonzero(
                predicate(
                    (ngrams * _HASH_MULTIPLIER >> np.uint64(32)).astype(np.uint32)
                )
            )
        )
    return np.concatenate(positions)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
