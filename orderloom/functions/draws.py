"""Deterministic pseudorandom sampling.

Each value is a hash of a seed, a salt and the row key. Unlike ``rand(seed)``, it is stable across
row ordering, partitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, when, xxhash64


def random_bits(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return 64 pseudorandom bits per key. Different salts produce independent values."""
    return xxhash64(lit(f"{seed}/{salt}"), *key_cols)


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(random_bits(seed, salt, *key_cols), 11) / float(2**53)


def weighted_choice(
    uniform_sample: Column, options: Sequence[tuple[Column, float]]
) -> Column:
    """Select a weighted option using ``uniform_sample``. Weights are relative and need not sum to 1."""
    if any(weight < 0 for _, weight in options) or not any(
        weight for _, weight in options
    ):
        raise ValueError("weights must not be negative, and one must be positive")
    values, weights = zip(*((value, weight) for value, weight in options if weight))
    *bounds, total = accumulate(weights)
    choice = values[-1]
    for value, bound in reversed(list(zip(values, bounds))):
        choice = when(uniform_sample < bound / total, value).otherwise(choice)
    return choice
