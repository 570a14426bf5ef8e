"""Tests for the data quality gate, the full refresh and the CLI."""

from datetime import datetime
from pathlib import Path

import pytest

from orderloom import cli
from orderloom.plans import incremental, mastering, publishing, reports
from orderloom.queries import orders
from orderloom.sources.csv_feed import FEED_HEADER
from orderloom.sources.stored import StagedWrite
from orderloom.streaming.feed import read_landed_feed
from tests.support import (
    assert_rows_equal,
    load,
    count_rows_across_readers,
    collect_rows,
    make_alias_rule,
    session_setting,
    write_tables,
)

VALID_LINES = [
    f"K{n},2026-01-1{n},C{n % 4},Area {n},figtree,₹100,{30 + 5 * n} min"
    for n in range(8)
]
INVALID_DATE_LINE = "K9,pending,C1,Area 1,Clay Oven,50,30"


@pytest.fixture
def run_refresh(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path / "data",
        restaurant_aliases=[make_alias_rule(1, "figtree", "Fig Tree")],
    )

    def run(lines, *options):
        (tmp_path / "feed.csv").write_text(
            "\n".join([",".join(FEED_HEADER), *lines]), encoding="utf-8"
        )
        input_args = [
            "--feed",
            str(tmp_path / "feed.csv"),
            "--aliases",
            f"{data_dir}/restaurant_aliases.parquet",
        ]
        return cli.main(
            ["refresh", *input_args, "--warehouse", warehouse.root, *options], spark
        )

    return run


def read_report(warehouse, name):
    return warehouse.table(f"reports/{name}").read()


def read_diagnostic(warehouse, name):
    return warehouse.table(f"diagnostics/{name}").read()


def test_invalid_feed_is_not_published(spark, run_refresh, warehouse):
    assert run_refresh(VALID_LINES + VALID_LINES[:1]) == cli.SUCCESS
    published_rows = collect_rows(publishing.open_model(warehouse))
    assert len(published_rows) == 8
    assert_rows_equal(
        mastering.master_table(warehouse).read(), [("figtree", "Fig Tree")]
    )
    assert_rows_equal(
        read_diagnostic(warehouse, "raw_profile"), [(0, 1, 0, 9, 0, 0, 8)]
    )
    assert_rows_equal(
        read_diagnostic(warehouse, "revenue_by_golden_name"), [("Fig Tree", 9, 900.0)]
    )
    assert_rows_equal(
        read_report(warehouse, "reorder_by_lateness"),
        [("On time", 4, 100.0), ("Late (over 45 min)", 4, 0.0)],
    )
    assert read_report(warehouse, "lateness_by_area").count() == 8

    assert run_refresh([*VALID_LINES, INVALID_DATE_LINE]) == cli.TESTS_FAILED
    assert_rows_equal(publishing.open_model(warehouse), published_rows)
    assert count_rows_across_readers(spark, warehouse.path("orders_clean")) == 8
    assert (
        spark.sql(
            "SELECT * FROM orders_raw JOIN restaurant_master ON restaurant_name = source_name"
        ).count()
        == 9
    )
    assert_rows_equal(read_report(warehouse, "reorder_trend"), [("2026-01", 50.0)])
    assert_rows_equal(
        read_diagnostic(warehouse, "revenue_by_raw_name"),
        [("figtree", 8, 800.0), ("Clay Oven", 1, 50.0)],
    )


def test_interrupted_refresh_recovers_on_rerun(
    spark, run_refresh, warehouse, monkeypatch, capsys
):
    original_release = StagedWrite.release

    def fail_on_model_release(staged_write):
        if staged_write.table == publishing.model_table(warehouse):
            raise OSError("stopped")
        return original_release(staged_write)

    with monkeypatch.context() as patch:
        patch.setattr(StagedWrite, "release", fail_on_model_release)
        assert run_refresh([INVALID_DATE_LINE], "--no-gate") == cli.STEP_FAILED
    assert not publishing.model_table(warehouse).exists()

    assert run_refresh([INVALID_DATE_LINE], "--no-gate") == cli.SUCCESS
    assert (
        cli.main(
            ["sql", "--warehouse", warehouse.root, "DROP VIEW orders_clean"], spark
        )
        == cli.STEP_FAILED
    )
    assert (
        cli.main(
            [
                "sql",
                "--warehouse",
                warehouse.root,
                "SELECT restaurant FROM orders_clean",
            ],
            spark,
        )
        == cli.SUCCESS
    )
    assert capsys.readouterr().out.count("Clay Oven") == 1


def test_reports_and_sql_use_settings_and_tables_stored_with_model(
    spark, run_refresh, warehouse, capsys
):
    assert run_refresh(VALID_LINES, "--late-over", "40") == cli.SUCCESS
    assert (
        cli.main(
            ["report", "--warehouse", warehouse.root, "--only", "reorder_by_lateness"],
            spark,
        )
        == cli.SUCCESS
    )
    assert_rows_equal(
        read_report(warehouse, "reorder_by_lateness"),
        [("On time", 3, 100.0), ("Late (over 40 min)", 5, 20.0)],
    )
    query = "SELECT golden_name FROM orders_raw JOIN restaurant_master ON restaurant_name = source_name"
    assert cli.main(["sql", "--warehouse", warehouse.root, query], spark) == cli.SUCCESS
    assert (
        cli.main(
            ["sql", "--parquet", warehouse.path("orders_clean"), "FROM orders_clean"],
            spark,
        )
        == cli.SUCCESS
    )
    assert capsys.readouterr().out.count("Fig Tree") == 16


def test_republish_overwrites_all_partitions_with_one_file_per_month(
    spark, tmp_path, warehouse
):
    for months in ("123", "23"):
        raw_rows = [
            load(f"{month}{n}", f"2026-0{month}-10")
            for month in months
            for n in range(50)
        ]
        with session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ):
            orders.publish_clean_orders(
                spark,
                write_tables(tmp_path / months, orders_raw=raw_rows),
                warehouse.root,
            )
    assert count_rows_across_readers(spark, warehouse.path("orders_clean")) == 100
    partition_dirs = sorted(
        file.parent.name for file in Path(warehouse.root).rglob("*.parquet")
    )
    assert partition_dirs == ["order_month=2026-02", "order_month=2026-03"]


@pytest.mark.parametrize(
    "loads, rows",
    [
        ([load("1"), load("1", amount=None, at=datetime(2026, 6, 1))], (2, 1, 1)),
        ([], (0, 0, 0)),
    ],
)
def test_catalog_tables_can_be_queried_and_described(spark, tmp_path, loads, rows):
    data_dictionary_df = orders.catalog_named_tables(
        spark, write_tables(tmp_path / "in", orders_raw=loads), f"{tmp_path}/a b"
    )
    row_counts = dict(zip(("orders_raw", "restaurant_master", "orders_clean"), rows))
    assert {
        name: spark.sql(f"SELECT * FROM {name}").count() for name in row_counts
    } == row_counts
    assert data_dictionary_df.count() == 19
    expected = [
        ("orders_raw", "table", "amount", 6, "string", rows[0], rows[0] // 2),
        ("restaurant_master", "table", "golden_name", 2, "string", rows[1], 0),
        ("orders_clean", "view", "amount_inr", 7, "double", rows[2], 0),
    ]
    assert_rows_equal(
        data_dictionary_df.filter("column_name RLIKE 'amount|golden'"), expected
    )


def test_missing_feed_fails_first_step(run_refresh, tmp_path):
    assert run_refresh([], "--feed", str(tmp_path / "nowhere")) == cli.STEP_FAILED


def test_valid_model_passes_quality_gate(spark, tmp_path):
    raw_rows = [
        load(f"K{n}", area=f"Area {n}", at=datetime(2026, 5 + n % 2, 1))
        for n in range(8)
    ]
    assert collect_rows(
        orders.gated_publish(spark, write_tables(tmp_path, orders_raw=raw_rows))
    ) == [(0, True, 4, 8, 8)]


def test_reports_from_published_model_match_reports_from_raw_rows(
    spark, odd_dir, warehouse
):
    orders.publish_clean_orders(spark, odd_dir, warehouse.root)
    assert cli.main(["report", "--warehouse", warehouse.root], spark) == cli.SUCCESS
    for name in reports.model_reports():
        assert_rows_equal(
            read_report(warehouse, name), cli.JOBS[name](spark, odd_dir).collect()
        )


def test_run_command_passes_options_to_job(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "out")
    assert (
        cli.main(
            [
                "run",
                "most_late_areas",
                "--data",
                small_dir,
                "--count",
                "2",
                "--out",
                output_path,
            ],
            spark,
        )
        == cli.SUCCESS
    )
    assert spark.read.parquet(output_path).count() == 2
    with pytest.raises(SystemExit):
        cli.main(["run", "data_tests", "--data", small_dir, "--count", "2"], spark)


def test_merge_and_watch_commands(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path / "data", orders_raw=[load("1"), load("1"), load("2")]
    )
    input_args = [
        "--loads",
        f"{data_dir}/orders_raw.parquet",
        "--aliases",
        f"{data_dir}/restaurant_aliases.parquet",
    ]
    merge_args = ["merge", *input_args, "--warehouse", warehouse.root, "--publish"]
    assert cli.main(merge_args, spark) == cli.TESTS_FAILED
    assert (
        incremental.incremental_model_table(warehouse).read().count() == 2
        and not publishing.model_table(warehouse).exists()
    )
    assert cli.main([*merge_args, "--areas", "1"], spark) == cli.SUCCESS
    assert publishing.open_model(warehouse).count() == 2

    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_text(INVALID_DATE_LINE)
    assert (
        cli.main(
            ["watch", "--feed", str(tmp_path / "inbox"), "--warehouse", warehouse.root],
            spark,
        )
        == cli.SUCCESS
    )
    assert read_landed_feed(warehouse).raw().count() == 1


def test_all_jobs_are_listed_and_documented(capsys):
    assert cli.main(["jobs"]) == cli.SUCCESS
    output_lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in output_lines] == list(cli.JOBS)
    assert all(len(line.split()) > 4 for line in output_lines)
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in cli.JOBS if f"`{name}`" not in jobs_doc] == []
