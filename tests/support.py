"""Test helpers for building small tables and comparing results."""

import json
import math
import random
import uuid
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq

from orderloom.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@contextmanager
def session_setting(spark, name, value):
    """Temporarily override a Spark session config value, restoring it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def load(
    order_id,
    order_date="2026-01-10",
    customer="C1",
    area="North",
    name="Fig Tree",
    amount="100",
    time="30",
    at=None,
):
    """Build a raw order row, using valid defaults for unspecified fields."""
    return (
        order_id,
        order_date,
        customer,
        area,
        name,
        amount,
        time,
        at or datetime(2026, 1, 10, 12),
    )


def make_alias_rule(rule_id, alias, canonical_name):
    """Build a rule row that maps an alias to its canonical name."""
    return rule_id, alias, canonical_name, datetime(2026, 1, 1)


def create_arrow_table(schema, rows):
    """Create an Arrow table from tuples and a flat DDL schema."""
    fields = [
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    return pa.table(
        [[row[index] for row in rows] for index in range(len(fields))],
        schema=pa.schema(fields),
    )


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples. ``schema`` is a flat DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(schema, list(rows)), schema)


def create_call_log_df(spark, responses):
    """Create a synthetic model call log from ``(backend, body)`` pairs. The first call is duplicated."""
    rows = [
        (n, 1, datetime(2026, 1, 1), *response, "small", "Why?", 10, None)
        for n, response in enumerate(responses)
    ]
    return create_df(spark, "model_calls", rows + rows[:1])


def replying(text):
    """Build an Ollama ``(backend, body)`` pair with the given reply, 400 input tokens and 50 output tokens."""
    return "ollama", json.dumps(
        {"response": text, "prompt_eval_count": 400, "eval_count": 50}
    )


def append_parquet_file(data_dir, table, rows):
    """Append one Parquet file to an input table."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(SCHEMAS[table], rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir, **tables):
    """Write two Parquet files per input table under ``data_dir``. Omitted tables are written empty."""
    for table in SCHEMAS:
        rows = tables.get(table, [])
        append_parquet_file(data_dir, table, rows[::2])
        append_parquet_file(data_dir, table, rows[1::2])
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a query in DuckDB and return its ``(column name, Spark type name)`` pairs and its rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(sql)
        dtypes = [
            DUCKDB_TO_SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in result.types
        ]
        return list(zip(result.columns, dtypes)), result.fetchall()


def count_rows_across_readers(spark, path):
    """Return a Parquet directory's row count, failing unless Spark, PyArrow and a recursive DuckDB read agree."""
    (row_count,) = {
        spark.read.parquet(path).count(),
        ds.dataset(path).count_rows(),
        duckdb.sql(f"SELECT count(*) FROM '{path}/**/*.parquet'").fetchall()[0][0],
    }
    return row_count


def collect_rows(df):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def _sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def _values_equal(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_rows_equal(df, expected):
    """Assert that a DataFrame's rows equal the expected rows, ignoring order and within floating-point tolerance."""
    actual = _sort_rows(df.collect())
    expected = _sort_rows(expected)
    for one, other in zip(actual, expected):
        assert len(one) == len(other) and all(
            map(_values_equal, one, other)
        ), f"got {one}, expected {other}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame's column names, types and rows match the result of a DuckDB query."""
    columns, rows = run_sql(data_dir, sql)
    assert df.dtypes == columns, f"got {df.dtypes}, expected {columns}"
    assert_rows_equal(df, rows)


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan as text."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark, action):
    """Run ``action()`` and return the total shuffle bytes written by its Spark jobs."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group_id)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).shuffleWriteBytes()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def generate_raw_rows(count, days=140):
    """Generate synthetic raw orders with unique IDs, spread evenly over the first ``days`` days of 2026."""
    rng = random.Random(count)

    def make_row(index):
        order_date = datetime(2026, 1, 1) + timedelta(days=index * days // count)
        customer, area, name = (
            f"{prefix}{rng.randrange(n)}"
            for prefix, n in (("C", count // 4), ("A", 8), ("R", 50))
        )
        amount = str(rng.randrange(900))
        minutes = str(rng.randrange(70))
        return load(
            f"K{index:06}",
            f"{order_date:%Y-%m-%d}",
            customer,
            area,
            name,
            amount,
            minutes,
            order_date,
        )

    return [make_row(index) for index in range(count)]
