"""Ingest CSV files into a raw table of string columns, preserving values as received."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    regexp_replace,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from orderloom.functions import csv_lines
from orderloom.sources.csv_feed import FEED_HEADER
from orderloom.sources.stored import StoredTable
from orderloom.sources.tables import RAW_TEXT_COLUMNS, SCHEMAS
from orderloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RAW_TABLE = "orders_raw"
LANDED_SCHEMA = (
    f"{SCHEMAS['orders_raw']}, file_name string, rejected_text string, line_kind string"
)


@dataclass(frozen=True)
class LandedFeed:
    """An ingested feed. Valid and rejected lines are two partitions of one table, written in one pass."""

    lines: DataFrame

    def loads(self) -> DataFrame:
        """Return the valid lines as raw rows. ``loaded_at`` is the source file's modification time."""
        return self.lines.filter(col("line_kind") == csv_lines.GOOD).select(
            *RAW_TEXT_COLUMNS, "loaded_at"
        )

    def raw(self) -> DataFrame:
        """Return only the seven text columns of each valid line."""
        return self.loads().select(*RAW_TEXT_COLUMNS)

    def rejected(self) -> DataFrame:
        """Return each rejected line with its file name and rejection reason."""
        text = col("rejected_text")
        return self.lines.filter(col("line_kind") == csv_lines.REJECTED).select(
            "file_name",
            text.alias("line_text"),
            csv_lines.rejection_reason(text, FEED_HEADER).alias("reason"),
        )


def raw_table(warehouse: Warehouse) -> StoredTable:
    """Return the raw table, partitioned by ``line_kind``."""
    return warehouse.table(RAW_TABLE, LANDED_SCHEMA, partition_by="line_kind")


def read_lines(reader: DataFrameReader | DataStreamReader, feed_dir: str) -> DataFrame:
    """Read lines as ``file_name``, ``loaded_at`` and ``line_text``. Lines end at LF or CRLF; a lone CR is preserved."""
    return reader.text(feed_dir, lineSep="\n", recursiveFileLookup=True).select(
        "_metadata.file_name",
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("loaded_at"),
        regexp_replace("value", r"\r\z", "").alias("line_text"),
    )


def _with_line_kind(lines: DataFrame) -> DataFrame:
    # A single-element explode blocks predicate pushdown on ``line_kind``, which would classify each line twice.
    return lines.withColumn(
        "line_kind",
        explode(array(csv_lines.classify_line(col("line_text"), FEED_HEADER))),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into ``LANDED_SCHEMA`` rows, dropping headers and empty lines anywhere in the file."""
    text = col("line_text")
    is_valid = col("line_kind") == csv_lines.GOOD
    data_lines = _with_line_kind(lines).filter(
        col("line_kind").isin(csv_lines.GOOD, csv_lines.REJECTED)
    )
    with_fields = data_lines.withColumn(
        "fields", when(is_valid, csv_lines.split_fields(text))
    )
    field_cols = (
        csv_lines.unquote_field(get("fields", index)).alias(name)
        for index, name in enumerate(RAW_TEXT_COLUMNS)
    )
    return with_fields.select(
        *field_cols,
        "loaded_at",
        "file_name",
        when(~is_valid, text).alias("rejected_text"),
        "line_kind",
    )


def land_feed(feed_dir: str, warehouse: Warehouse) -> LandedFeed:
    """Overwrite the raw table with the contents of a directory of CSV files.

    Files are read line by line, so Spark can split large files across tasks and a malformed line
    never affects adjacent lines.
    """
    lines = read_lines(warehouse.spark.read, feed_dir)
    landed = LandedFeed(raw_table(warehouse).replace(parse_lines(lines)))
    counts = dict(landed.lines.groupBy("line_kind").count().collect())
    log.info(
        "rows loaded: %d, lines rejected: %d",
        counts.get(csv_lines.GOOD, 0),
        counts.get(csv_lines.REJECTED, 0),
    )
    return landed


def land_raw_rows(raw_rows: DataFrame, warehouse: Warehouse) -> LandedFeed:
    """Overwrite the raw table with rows that are already split into fields."""
    valid_rows = raw_rows.select(
        *RAW_TEXT_COLUMNS, "loaded_at", lit(csv_lines.GOOD).alias("line_kind")
    )
    return LandedFeed(raw_table(warehouse).replace(valid_rows))


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each file's line counts by kind, its first rejected line and whether it starts with a header."""
    kind = col("line_kind")
    line_no = col("line_no")
    first_header_line = F.min(when(kind == csv_lines.HEADER, line_no))
    return (
        _with_line_kind(lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("total_lines"),
            *(
                count_if(kind == name).alias(f"{name}_lines")
                for name in csv_lines.LINE_KINDS
            ),
            F.min(when(kind == csv_lines.REJECTED, line_no)).alias(
                "first_rejected_line"
            ),
            first_header_line.eqNullSafe(F.min(line_no)).alias("starts_with_header"),
        )
    )


def explain_rejections(lines: DataFrame) -> DataFrame:
    """Return each rejected line with its file, line number and rejection reason, so it can be fixed upstream."""
    reason = csv_lines.rejection_reason(col("line_text"), FEED_HEADER)
    rejected = _with_line_kind(lines).filter(col("line_kind") == csv_lines.REJECTED)
    return rejected.select("file_name", "line_no", "line_text", reason.alias("reason"))
