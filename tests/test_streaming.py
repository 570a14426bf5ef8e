"""Tests that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from orderloom.queries import plain_sql, streams
from orderloom.sources.stored import StoredTable
from orderloom.sources.tables import stream_table
from orderloom.streaming import feed
from orderloom.streaming.dedup import deduplicate_stream
from tests import odd_tables
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    load,
    collect_rows,
    write_tables,
)


def delete_last_commit(warehouse):
    """Delete the latest checkpoint commit to simulate a crash after the last batch was written, forcing a replay."""
    (commits_dir,) = Path(warehouse.root).glob("progress/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def run_incrementally_with_replay(spark, job, tmp_path, warehouse):
    """Run the job after each of three randomly ordered input batches, replaying one micro-batch in the last run."""
    tables = odd_tables.generate_tables(seed=6)
    rng = random.Random(6)
    data_dir = write_tables(
        tmp_path / "data", restaurant_aliases=tables["restaurant_aliases"]
    )
    rows_by_table = {
        name: rng.sample(tables[name], len(tables[name]))
        for name in ("orders_raw", "model_calls")
    }
    for batch_index in range(3):
        for name, rows in rows_by_table.items():
            append_parquet_file(data_dir, name, rows[batch_index::3])
        if batch_index == 2:
            delete_last_commit(warehouse)
        yield data_dir, job(spark, data_dir, warehouse.root)


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_feed_profile,
        streams.stream_restaurant_master,
        streams.stream_golden_revenue,
        streams.stream_area_lateness,
        streams.stream_reorder_labels,
        streams.stream_token_spend,
    ],
)
def test_result_matches_reference_sql_after_each_batch(spark, tmp_path, warehouse, job):
    for data_dir, result in run_incrementally_with_replay(
        spark, job, tmp_path, warehouse
    ):
        assert_matches_sql(result, data_dir, plain_sql.load(job.__name__))


def test_each_order_id_is_emitted_exactly_once(spark, tmp_path, warehouse):
    previously_emitted = set()
    for data_dir, result in run_incrementally_with_replay(
        spark, streams.stream_dedup_loads, tmp_path, warehouse
    ):
        raw_rows = collect_rows(
            spark.read.parquet(f"{data_dir}/orders_raw.parquet").drop("loaded_at")
        )
        valid_rows = {
            row for row in raw_rows if row[0] is not None and row[4] is not None
        }
        emitted_rows = collect_rows(result)
        assert sorted(row[0] for row in emitted_rows) == sorted(
            {row[0] for row in valid_rows}
        )
        assert previously_emitted <= set(emitted_rows) <= valid_rows
        previously_emitted = set(emitted_rows)


def test_deduplicating_hot_key_preserves_other_keys(spark):
    skewed_df = spark.range(45_000, numPartitions=1).selectExpr(
        "if(id % 3 = 0, id, 0) AS key"
    )
    assert_rows_equal(deduplicate_stream(skewed_df, "key"), zip(range(0, 45_000, 3)))


@pytest.mark.parametrize("failing_delivery", [0, 1])
def test_failure_between_writes_does_not_double_count(
    spark, tmp_path, warehouse, monkeypatch, failing_delivery
):
    def fail_partition_overwrite(*_):
        raise OSError("stopped")

    data_dir = write_tables(tmp_path / "data")
    batches = [
        [load("1", "2026-03-01", time="50"), load("2")],
        [load("1", "2026-01-12"), load("3", time=None)],
    ]
    for batch_index, raw_rows in enumerate(batches):
        append_parquet_file(data_dir, "orders_raw", raw_rows)
        if batch_index == failing_delivery:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                patch.setattr(
                    StoredTable, "replace_partitions", fail_partition_overwrite
                )
                streams.stream_area_lateness(spark, data_dir, warehouse.root)
        result = streams.stream_area_lateness(spark, data_dir, warehouse.root)
    assert_matches_sql(result, data_dir, plain_sql.load("stream_area_lateness"))


def test_backlog_is_processed_in_bounded_batches(spark, odd_dir, warehouse):
    query = feed.start_profile(
        stream_table(spark, odd_dir, "orders_raw", bytes_per_batch=1), warehouse
    )
    query.awaitTermination()
    assert len(query.recentProgress) == 2
    assert_matches_sql(
        feed.profile_table(warehouse).read(),
        odd_dir,
        plain_sql.load("stream_feed_profile"),
    )


def test_each_file_is_ingested_exactly_once(tmp_path, warehouse):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, text in {
        "0.csv": "\n",
        "1.csv": "a,b,c,d,e,f,g\nshort\n",
        "2.csv": 'a,b,c,d,e,f,g\n" x",,,,,,',
    }.items():
        (input_dir / name).write_text(text)
        feed.start_landing(str(input_dir), warehouse).awaitTermination()
        delete_last_commit(warehouse)
    landed_feed = feed.read_landed_feed(warehouse)
    assert_rows_equal(
        landed_feed.raw(), [tuple("abcdefg"), tuple("abcdefg"), (" x", *[None] * 6)]
    )
    assert_rows_equal(landed_feed.rejected(), [("1.csv", "short", "too_few_fields")])


def test_ingested_rows_reach_downstream_query(tmp_path, warehouse):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, text in {
        "1.csv": "a,b,c,d,e,f,g\nshort",
        "2.csv": "a,x,x,x,x,x,x\nz,b,c,d,e,f,g",
    }.items():
        (input_dir / name).write_text(text)
        feed.start_landing(str(input_dir), warehouse).awaitTermination()
        feed.start_dedup(
            feed.stream_landed_rows(warehouse), warehouse
        ).awaitTermination()
    assert_rows_equal(feed.read_unique_loads(warehouse), ["abcdefg", "zbcdefg"])
