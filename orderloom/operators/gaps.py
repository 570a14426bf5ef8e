"""Detect inactivity gaps in event data without sorting each entity's full history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, floor, lead, struct, unix_date


def gap_bucket(date_col: Column | str, gap_days: int) -> Column:
    """Return the date's bucket index. Dates in the same bucket are at most ``gap_days`` apart."""
    return floor(unix_date(date_col) / (gap_days + 1))


def find_last_events_before_gap(
    events_df: DataFrame,
    entity_col: str,
    date_col: str,
    tiebreak_cols: Sequence[str],
    gap_days: int,
    with_day: bool = False,
) -> DataFrame:
    """Return ``tiebreak_cols`` for each dated event whose entity has no later event within ``gap_days``.

    Set ``with_day`` to include the date. Events are ordered by date, then ``tiebreak_cols``.
    Null entity keys are treated as a single entity.

    Only the last event in a ``gap_bucket`` can qualify, and it only needs comparing with the first
    date of the next non-empty bucket. Both are plain aggregates, so the window processes one row
    per bucket even for a heavily skewed entity.
    """
    bucket = gap_bucket(date_col, gap_days)
    buckets_df = events_df.groupBy(entity_col, bucket.alias("_period")).agg(
        F.min(date_col).alias("_first_day"),
        F.max(struct(date_col, *tiebreak_cols)).alias("_last"),
    )
    next_event_date = lead("_first_day").over(
        Window.partitionBy(entity_col).orderBy("_period")
    )
    days_to_next_event = datediff(next_event_date, col("_last")[date_col])
    return (
        buckets_df.filter(col("_first_day").isNotNull())
        .withColumn("_silence", days_to_next_event)
        .filter(col("_silence").isNull() | (col("_silence") > gap_days))
        .select(
            *(
                col("_last")[name].alias(name)
                for name in ([*tiebreak_cols, date_col] if with_day else tiebreak_cols)
            )
        )
    )
