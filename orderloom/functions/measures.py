"""Flags, rates and monetary totals shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, rint, try_divide, when


def threshold_flag(value: Column, threshold: Column | int) -> Column:
    """Return 1 if the value is strictly above the threshold, else 0. Null values return 0."""
    return when(value > threshold, 1).otherwise(0)


def flag_pct(flag: Column | str) -> Column:
    """Aggregate a 0/1 column into the percentage of ones, ignoring nulls."""
    return 100 * avg(flag)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return 100 * try_divide(part, total)


def to_paise(rupees: Column) -> Column:
    """Convert rupees to paise (hundredths of a rupee), as a double.

    Doubles add whole numbers exactly. Sums of paise are therefore independent of row order, and
    a total that ends in fifty paise is rounded as an exact half. Fractions of a paisa are
    preserved.
    """
    scaled = rupees * 100
    return when(rint(scaled) / 100 == rupees, rint(scaled)).otherwise(scaled)


def sum_rupees(amount_col: str) -> Column:
    """Sum a rupee column, exact to the paisa. Return null if every amount is null."""
    return F.sum(to_paise(col(amount_col))) / 100


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
