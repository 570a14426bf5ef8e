"""Tests for CSV ingestion and export. The malformed lines and values are synthetic."""

import csv
import random
from pathlib import Path

import pytest

from orderloom.plans import landing
from orderloom.queries import feed
from orderloom.sources import csv_feed
from orderloom.sources.tables import RAW_TEXT_COLUMNS, RAW_TEXT_SCHEMA, read_table
from tests.support import assert_rows_equal, create_df, collect_rows

HEADER = ",".join(csv_feed.FEED_HEADER)


def generate_edge_case_rows(characters, count=1500):
    rng = random.Random(4)

    def generate_cell():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(characters, k=rng.randrange(5)))
        )

    return [
        (None,) * 7,
        ('"x", ' * 20_000, *"bcdefg"),
        *(tuple(generate_cell() for _ in RAW_TEXT_COLUMNS) for _ in range(count)),
    ]


def replace_empty_with_null(rows):
    return [tuple(cell or None for cell in row) for row in rows]


@pytest.mark.parametrize(
    ("quoting", "line_end"), [(csv.QUOTE_MINIMAL, "\r\n"), (csv.QUOTE_ALL, "\n")]
)
def test_landing_parses_csv_writer_output(tmp_path, warehouse, quoting, line_end):
    rows = generate_edge_case_rows("a ,\"\\\t#₹'\x00\u2028")
    with open(tmp_path / "feed.csv", "w", encoding="utf-8-sig", newline="") as file:
        file.write(HEADER + line_end)
        csv.writer(file, quoting=quoting, lineterminator=line_end).writerows(rows)
    assert_rows_equal(
        landing.land_feed(str(tmp_path / "feed.csv"), warehouse).raw(),
        replace_empty_with_null(rows),
    )


def test_malformed_lines_are_quarantined_without_affecting_valid_rows(
    tmp_path, warehouse, caplog
):
    malformed_lines = {
        '1,b,c,d,"open,f,g': "broken_quotes",
        " ": "too_few_fields",
        "2,b,c,d,e,f,g,h": "too_many_fields",
    }
    malformed_lines["3,b,c,d,e,f,2\r7 min"] = "line_break"
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "a.csv").write_text(
        "\n".join(["a,b,c,d,e,f,g", *malformed_lines, "", HEADER, "a,b,c,d,e,f,g"])
    )
    (tmp_path / "feed" / "b.csv").write_text(HEADER)
    caplog.set_level("INFO", "orderloom")
    for _ in range(2):
        landing.land_feed(str(tmp_path / "feed"), warehouse)
    landed = landing.LandedFeed(landing.raw_table(warehouse).read())
    assert collect_rows(landed.raw()) == [tuple("abcdefg")] * 2
    assert_rows_equal(
        landed.rejected(),
        [("a.csv", *rejection) for rejection in malformed_lines.items()],
    )
    assert "rows loaded: 2, lines rejected: 4" in caplog.text


def test_export_round_trip_preserves_rows(spark, warehouse):
    rows = [
        csv_feed.FEED_HEADER,
        *generate_edge_case_rows("a ,\"\\\t#₹'\r\n\x00\ufeff"),
    ]
    export_dir = csv_feed.write_feed(
        create_df(spark, RAW_TEXT_SCHEMA, rows), warehouse.folder("export")
    )
    assert_rows_equal(
        csv_feed.read_feed(spark, export_dir), replace_empty_with_null(rows)
    )

    csv_reader_rows = []
    for path in Path(export_dir).glob("*.csv"):
        with open(path, encoding="utf-8", newline="") as file:
            header, *data_rows = csv.reader(file)
        assert tuple(header) == csv_feed.FEED_HEADER
        csv_reader_rows += data_rows
    assert sorted(csv_reader_rows) == sorted(
        [cell or "" for cell in row] for row in rows
    )


def test_rejects_feed_with_reordered_columns(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(
        ",".join(reversed(csv_feed.FEED_HEADER)) + "\na,b,c,d,e,f,g\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        csv_feed.read_feed(spark, str(tmp_path)).collect()


def test_export_overwrites_previous_output(
    spark, small_dir, odd_dir, empty_dir, warehouse
):
    for data_dir in (small_dir, odd_dir, empty_dir):
        expected = replace_empty_with_null(
            collect_rows(
                read_table(spark, data_dir, "orders_raw").select(*RAW_TEXT_COLUMNS)
            )
        )
        assert_rows_equal(
            feed.export_raw_csv(spark, data_dir, warehouse.root), expected
        )
