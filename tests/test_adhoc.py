"""Tests that saved SQL is limited to read-only queries on the model. The malicious queries are synthetic test data."""

import json
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from orderloom.plans import adhoc
from orderloom.queries import assistant, plain_sql
from tests.support import assert_rows_equal, create_df, run_sql


@pytest.fixture
def model_files(spark, tmp_path):
    orders_df = create_df(
        spark,
        "order_id string, order_date date",
        [("a", date(2026, 3, 7)), ("b;", None)],
    )
    orders_df.write.parquet(str(tmp_path / "model"))
    spark.read.parquet(str(tmp_path / "model")).createOrReplaceTempView("orders_clean")
    spark.range(3).createOrReplaceTempView("other_view")
    return tmp_path / "model"


def test_read_only_queries_are_accepted(spark, model_files):
    expected_counts = {
        "-- never drop this\nselect * from ORDERS_CLEAN; -- done": 2,
        "SELECT * FROM orders_clean WHERE order_id = 'b;' /* ; delete */ ;;": 1,
        "WITH other_view AS (SELECT * FROM orders_clean) SELECT * FROM other_view": 2,
        "(SELECT order_id FROM orders_clean) UNION ALL VALUES ('c')": 3,
        "SELECT order_id, order_id, 1 AS `a.b c` FROM orders_clean WHERE EXISTS (SELECT 1 FROM orders_clean)": 2,
        "SELECT 1": 1,
    }
    results = {sql: adhoc.run_query(spark, sql) for sql in expected_counts}
    assert {
        sql: result.error or result.rows.count() for sql, result in results.items()
    } == expected_counts


def test_invalid_and_unsafe_queries_fail_without_side_effects(
    spark, model_files, tmp_path
):
    statements = [
        None,
        "",
        "-- only a comment",
        "orders_clean",
        "SELECT missing FROM orders_clean",
        "SELECT 1; SELECT 2",
        "SELECT 1 / 0 FROM orders_clean",
        "SELECT CAST(order_id AS int) FROM orders_clean",
        "DROP VIEW orders_clean",
        "SET spark.sql.ansi.enabled = false",
        "BEGIN DROP VIEW orders_clean; END",
        "EXECUTE IMMEDIATE 'DROP VIEW orders_clean'",
        "WITH t AS (SELECT * FROM orders_clean) INSERT INTO orders_clean SELECT * FROM t",
        "FROM orders_clean INSERT INTO orders_clean SELECT *",
        f"INSERT OVERWRITE DIRECTORY '{tmp_path}/written' USING parquet SELECT 1",
        "SELECT * FROM other_view",
        "SELECT * FROM other_view AS orders_clean",
        "SELECT (SELECT max(id) FROM other_view) FROM orders_clean",
        f"WITH t AS (SELECT * FROM parquet.`{model_files}`) SELECT * FROM t",
        "SELECT upper(reflect('java.lang.System', 'getProperty', 'user.dir'))",
        "SELECT try_reflect('java.lang.System', 'getProperty', 'user.dir')",
        "SELECT TRANSFORM (order_id) USING 'cat' FROM orders_clean",
    ]
    files_before = sorted(tmp_path.rglob("*"))
    assert [sql for sql in statements if not adhoc.run_query(spark, sql).error] == []
    assert sorted(tmp_path.rglob("*")) == files_before
    assert spark.table("orders_clean").count() == 2


def test_storage_errors_propagate_to_caller(spark, model_files):
    for file in model_files.glob("*.parquet"):
        file.write_bytes(b"?" * file.stat().st_size)
    with pytest.raises(Py4JJavaError):
        adhoc.run_query(spark, "SELECT * FROM orders_clean")


def test_query_parquet_reads_files_and_partitioned_directories(spark, tmp_path):
    table = pa.table({"area": ["a", "a", "b"], "minutes": [1, 2, 3]})
    pq.write_table(table, tmp_path / "one.parquet")
    pq.write_to_dataset(table, tmp_path / "split", partition_cols=["area"])
    for path in (str(tmp_path / "one.parquet"), str(tmp_path / "split")):
        totals_df = adhoc.query_parquet(
            spark, path, "Trips", "SELECT area, sum(minutes) FROM trips GROUP BY 1"
        )
        assert_rows_equal(totals_df, [("a", 3), ("b", 3)])
        with pytest.raises(adhoc.QueryRejectedError, match="only trips"):
            adhoc.query_parquet(spark, path, "Trips", f"SELECT * FROM parquet.`{path}`")


def test_run_saved_reports_successful_failed_and_empty_queries(
    spark, model_files, caplog
):
    statements = [
        "SELECT nonsense(",
        "SELECT * FROM orders_clean",
        "SELECT * FROM orders_clean WHERE false",
    ]
    result_df = adhoc.run_saved(
        create_df(spark, "query_id bigint, sql_text string", enumerate(statements))
    )
    expected = [
        (0, "failed", None, None),
        (1, "ok", 2, '{"order_id":"a","order_date":"2026-03-07"}'),
        (1, "ok", 2, '{"order_id":"b;","order_date":null}'),
        (2, "ok", 0, None),
    ]
    assert_rows_equal(result_df.drop("error"), expected)
    assert "saved query 0 failed: [PARSE_SYNTAX_ERROR]" in caplog.text


def test_saved_query_results_match_duckdb(spark, small_dir):
    results = assistant.run_saved_queries(spark, small_dir).collect()
    sql_by_id = dict(
        run_sql(small_dir, "SELECT query_id, sql_text FROM saved_queries")[1]
    )
    successful_ids = {row.query_id for row in results if row.status == "ok"}
    assert successful_ids and {row.query_id for row in results} == set(sql_by_id)
    for query_id in successful_ids:
        sql = f"WITH orders_clean AS ({plain_sql.load('clean_orders')}) FROM ({sql_by_id[query_id].rstrip(';')}\n)"
        answers = [
            json.loads(row.answer).values()
            for row in results
            if row.query_id == query_id and row.answer
        ]
        expected = run_sql(small_dir, sql)[1]
        assert sorted([*map(str, row)] for row in answers) == sorted(
            [*map(str, row)] for row in expected
        )
