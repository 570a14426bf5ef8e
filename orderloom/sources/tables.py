"""Input table schemas and readers. Each table is a file or folder named ``<name>.parquet`` in the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

RAW_TEXT_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "area",
    "restaurant_name",
    "amount",
    "delivery_time",
)
RAW_TEXT_SCHEMA = ", ".join(f"{name} string" for name in RAW_TEXT_COLUMNS)

SCHEMAS = {
    "orders_raw": f"{RAW_TEXT_SCHEMA}, loaded_at timestamp_ntz",
    "order_feed_lines": "file_name string, line_no bigint, line_text string, received_at timestamp_ntz",
    "typed_orders": (
        "order_no bigint, order_date date, customer_id string, area string, restaurant string, "
        "amount_inr int, delivery_minutes int"
    ),
    "restaurant_aliases": "rule_id bigint, alias_name string, golden_name string, added_at timestamp_ntz",
    "name_reviews": "review_id bigint, name_a string, name_b string, same_restaurant int, queued_at timestamp_ntz",
    "model_calls": (
        "call_id bigint, user_id bigint, ts timestamp_ntz, backend string, body string, model_name string, "
        "question string, latency_ms int, query_error string"
    ),
    "delivery_areas": "area string, display_name string",
    "price_plans": "plan_id bigint, plan_name string, price_in double, price_out double, usd_inr double",
    "saved_queries": "query_id bigint, title string, sql_text string",
    "approved_queries": "approval_id bigint, title string, sql_template string",
}

# A backlog is processed in micro-batches of about this size, so a failure reprocesses only one batch.
BYTES_PER_BATCH = 256 * 1024**3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_orders_and_aliases(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw orders and alias rules used to build the clean model."""
    return read_table(spark, data_dir, "orders_raw"), read_table(
        spark, data_dir, "restaurant_aliases"
    )


def create_file_stream_reader(
    spark: SparkSession, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataStreamReader:
    """Create a file stream reader that picks up all new files, including those with old timestamps."""
    return spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream that picks up newly added files."""
    # The streaming file source rejects a path to a single file; a glob matches either a file or a folder.
    return (
        create_file_stream_reader(spark, bytes_per_batch)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
