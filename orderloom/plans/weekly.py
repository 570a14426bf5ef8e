"""Order storage partitioned by week, so a batch processes only the affected partitions, not the full history."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, struct, unix_date
from pyspark.sql.types import StructType

from orderloom.operators.blocks import rebalance_by
from orderloom.operators.dedup import nulls_last_key
from orderloom.plans.model import TIEBREAK_COLUMNS
from orderloom.sources.scratch import materialize
from orderloom.sources.stored import StoredTable
from orderloom.sources.warehouse import Warehouse

WEEK = "order_week"
PREVIOUS = "previous"
DAYS_PER_WEEK = 7
RAW_VALUES_TYPE = "struct<{}>".format(
    ", ".join(f"{name}: string" for name in TIEBREAK_COLUMNS)
)

# A week is heavily changed when its added and removed orders exceed this fraction of its row count.
HEAVY_CHANGE_RATIO = 0.05
# Caps the total changes broadcast for the other weeks. Weeks that do not fit also count as heavily changed.
MAX_PATCH_CHANGES = 500_000

# Weeks are numbered from the Unix epoch. ``None`` is the partition for orders with a null date.
Weeks = Collection[int | None]


def week_of(date_col: str = "order_date") -> Column:
    """Return a date's week number, counted from the Unix epoch."""
    return floor(unix_date(date_col) / DAYS_PER_WEEK).cast("int")


def in_weeks(week: Column, weeks: Weeks) -> Column:
    """Return a predicate that tests whether ``week`` is in ``weeks``, where ``None`` matches null."""
    return week.isin([number for number in weeks if number is not None]) | (
        week.isNull() & lit(None in weeks)
    )


@dataclass(frozen=True)
class WeeklyOrders:
    """A table with one row per ``source_id``, its ``order_date`` and the retained row's raw values (``cells``).

    A duplicate of an order may have any date, so a compact id-to-week index (``directory``) locates the
    stored row. The index is append-only and is written before the orders. A stale or duplicate
    entry costs at most an extra partition read.

    The optional ``PREVIOUS`` column holds the values a restatement replaced. Other writes leave it null.
    """

    table: StoredTable
    directory: str

    @classmethod
    def at(cls, warehouse: Warehouse, name: str, columns_ddl: str) -> WeeklyOrders:
        """Return the table ``name``, whose schema has ``columns_ddl`` between ``source_id`` and ``cells``."""
        schema = f"source_id string, {columns_ddl}, cells {RAW_VALUES_TYPE}, {WEEK} int"
        return cls(
            warehouse.table(name, schema, partition_by=WEEK),
            warehouse.path(f"{name}_directory"),
        )

    def read(self, weeks: Weeks | None = None) -> DataFrame:
        """Read all orders, or only those in the given weeks."""
        orders = self.table.read()
        return (
            orders if weeks is None else orders.filter(in_weeks(col(WEEK), weeks))
        ).drop(WEEK, PREVIOUS)

    def create(self, orders: DataFrame, metadata: dict | None = None) -> None:
        """Write the initial orders. As in ``rewrite``, they are not shuffled."""
        staged = self.table.draft(self._as_stored(orders), metadata)
        self._enter(staged.rows)
        staged.release()

    def restate(self, orders: DataFrame, metadata: dict) -> None:
        """Overwrite all orders, which must keep their ids and dates. As in ``rewrite``, they are not shuffled."""
        self.table.replace(self._as_stored(orders), metadata)

    def winners(self, candidates: DataFrame, raw: DataFrame) -> DataFrame:
        """Return the upserts: candidates that are new or supersede a stored row, with that row in ``replaced``.

        ``raw`` holds the candidates' source rows. Only stored orders with a matching id are compared.
        """
        batch_ids = raw.select(col("order_id").alias("source_id")).distinct()
        week_index = raw.sparkSession.read.schema(
            f"source_id string, {WEEK} int"
        ).parquet(self.directory)
        known_ids = materialize(
            week_index.join(batch_ids, "source_id", "left_semi"), "known-ids"
        )
        existing = materialize(
            self.read(_count_rows_by_week(known_ids)).join(
                known_ids, "source_id", "left_semi"
            ),
            "held",
        )

        def precedence_key(struct_col: str) -> Column:
            return nulls_last_key([col(struct_col)[name] for name in TIEBREAK_COLUMNS])

        joined = candidates.join(
            existing.select("source_id", struct("*").alias("replaced")),
            "source_id",
            "left",
        )
        should_upsert = col("replaced").isNull() | (
            precedence_key("cells") < precedence_key("replaced.cells")
        )
        return materialize(joined.filter(should_upsert), "winners")

    def crowded_weeks(self, change_counts: Mapping[int | None, int]) -> set[int | None]:
        """Return the weeks from ``count_changes_by_week`` that have too many changes to broadcast."""
        row_counts = _count_rows_by_week(
            self.table.read().filter(in_weeks(col(WEEK), change_counts))
        )
        heavy_weeks = set()
        remaining_budget = MAX_PATCH_CHANGES
        for week in sorted(change_counts, key=change_counts.get):
            if change_counts[week] <= min(
                remaining_budget, HEAVY_CHANGE_RATIO * row_counts.get(week, 0)
            ):
                remaining_budget -= change_counts[week]
            else:
                heavy_weeks.add(week)
        return heavy_weeks

    def with_winners(self, upserts: DataFrame, weeks: Weeks) -> DataFrame:
        """Return the orders in the given weeks with ``upserts`` applied."""
        stored = self.read(weeks)
        return stored.join(get_superseded_ids(upserts), "source_id", "left_anti").union(
            upserts.select(*stored.columns)
        )

    def rewrite(self, orders: DataFrame, weeks: Weeks, upserts: DataFrame) -> None:
        """Index ``upserts``, then atomically overwrite the partitions for ``weeks`` with ``orders``.

        All ``orders`` must fall within ``weeks``. Each task writes one file per week in its data.
        """
        self._enter(upserts)
        self.table.replace_partitions(self._as_stored(orders), weeks)

    def by_week(self, orders: DataFrame) -> DataFrame:
        """Rebalance orders so that each week spans as few tasks as its size allows."""
        return rebalance_by(self._as_stored(orders), WEEK, "source_id")

    def _enter(self, orders: DataFrame) -> None:
        index_entries = orders.select("source_id", week_of().alias(WEEK))
        index_entries.write.parquet(self.directory, mode="append", compression="zstd")

    def _as_stored(self, orders: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(self.table.schema)
        if PREVIOUS in schema.names and PREVIOUS not in orders.columns:
            orders = orders.withColumn(
                PREVIOUS, lit(None).cast(schema[PREVIOUS].dataType)
            )
        return orders.withColumn(WEEK, week_of()).select(*schema.names)


def get_superseded_ids(upserts: DataFrame) -> DataFrame:
    """Return the ids of stored orders replaced by ``upserts``, materialized so Spark has size statistics."""
    return materialize(
        upserts.filter(col("replaced").isNotNull()).select("source_id"), "beaten"
    )


def get_changed_keys(upserts: DataFrame) -> DataFrame:
    """Return the id, customer and week of each upserted order and each superseded order."""
    superseded = upserts.filter(col("replaced").isNotNull()).select("replaced.*")
    columns = "source_id", "cells.customer_id", week_of().alias(WEEK)
    return upserts.select(*columns).union(superseded.select(*columns))


def count_changes_by_week(upserts: DataFrame) -> dict[int | None, int]:
    """Count the upserted and superseded orders in each affected week."""
    return _count_rows_by_week(get_changed_keys(upserts))


def expand_weeks(weeks: Weeks, back: int = 0, ahead: int = 0) -> set[int | None]:
    """Return ``weeks`` plus ``back`` weeks before and ``ahead`` weeks after each. ``None`` is kept but not expanded."""
    return {
        *weeks,
        *(
            week + offset
            for week in weeks
            if week is not None
            for offset in range(-back, ahead + 1)
        ),
    }


def _count_rows_by_week(df: DataFrame) -> dict[int | None, int]:
    return dict(df.groupBy(WEEK).count().collect())
