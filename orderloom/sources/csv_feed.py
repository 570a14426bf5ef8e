"""Read and write well-formed CSV feeds: UTF-8, a header in every file, and only string columns.

External feeds, which may contain malformed lines, are loaded by ``orderloom.plans.landing`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.stored import OutputFolder
from orderloom.sources.tables import RAW_TEXT_COLUMNS

# CSV header names, in the same order as RAW_TEXT_COLUMNS.
FEED_HEADER = (
    "Order ID",
    "Order Date",
    "Customer",
    "Area",
    "Restaurant Name",
    "Amount",
    "Delivery Time",
)

# Escape quotes by doubling and preserve surrounding whitespace. Spark's defaults differ on both.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_feed(raw_orders: DataFrame, target: OutputFolder) -> str:
    """Overwrite ``target`` with the seven text columns of ``raw_orders`` as CSV and return its path.

    Nulls and empty strings are both written as empty fields.
    """
    feed_df = raw_orders.select(*RAW_TEXT_COLUMNS).toDF(*FEED_HEADER)
    return target.save(
        feed_df.write.format("csv").options(**_CSV_OPTIONS, lineSep="\n", emptyValue="")
    )


def read_feed(
    spark: SparkSession,
    folder: str,
    mode: str = "FAILFAST",
    line_sep: str | None = "\n",
) -> DataFrame:
    """Read a feed as the seven raw text columns. Empty fields become null; a header mismatch is an error.

    Quoted fields may span lines, so each file is read by one task. An explicit ``line_sep`` preserves
    carriage returns inside fields; ``None`` auto-detects each file's line separator.
    """
    # If charToEscapeQuoteEscaping is unset, the parser defaults it to NUL and drops a NUL that precedes a quote.
    reader = spark.read.options(**_CSV_OPTIONS, charToEscapeQuoteEscaping='"')
    schema = ", ".join(f"`{column}` string" for column in FEED_HEADER)
    return reader.csv(
        folder, schema, enforceSchema=False, multiLine=True, mode=mode, lineSep=line_sep
    ).toDF(*RAW_TEXT_COLUMNS)
