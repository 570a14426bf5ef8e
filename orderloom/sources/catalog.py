"""Register external tables in the Spark catalog and describe tables and views."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct
from pyspark.sql.types import StructType

from orderloom.sources import filesystem


def register_table(spark: SparkSession, name: str, path: str, schema: str) -> DataFrame:
    """Create or replace an external table over a Parquet folder, and return it.

    Raises ``ValueError`` if a managed table has that name, since dropping it would delete its files.
    """
    spark.catalog.dropTempView(name)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"the catalog already has a managed table or a view named {name}"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    filesystem.create_folder(spark, path)
    return spark.catalog.createTable(
        name,
        filesystem.qualify_path(spark, path),
        "parquet",
        StructType.fromDDL(schema),
    )


def data_dictionary(spark: SparkSession, table_names: Sequence[str]) -> DataFrame:
    """Return one row per column of each table or view, with its position, type, row count and null count."""

    def describe_table(name: str) -> DataFrame:
        df = spark.table(name)
        is_table = spark.catalog.getTable(name).tableType in ("EXTERNAL", "MANAGED")
        column_stats = (
            struct(
                lit(column).alias("column_name"),
                lit(position).alias("column_no"),
                lit(data_type).alias("data_type"),
                count("*").alias("row_count"),
                count_if(col(column).isNull()).alias("null_cells"),
            )
            for position, (column, data_type) in enumerate(df.dtypes, start=1)
        )
        return df.agg(array(*column_stats).alias("columns")).select(
            lit(name).alias("object_name"),
            lit("table" if is_table else "view").alias("object_kind"),
            inline("columns"),
        )

    return reduce(DataFrame.union, map(describe_table, table_names))
