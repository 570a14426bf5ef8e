"""Corpus table schemas and reader. Each table is a ``<name>.parquet`` file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of a corpus table, keeping the data types stored in its Parquet files."""
    columns = [field.split()[0] for field in SCHEMAS[name].split(",")]
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)
