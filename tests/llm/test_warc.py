"""Tests for WARC archive round trips and handling of simulated corruption."""

import base64
import hashlib
import io
import struct

import pytest
import zstandard

from orderloom.llm import queries, warc, warc_format
from orderloom.llm.tables import SCHEMAS, read_corpus_table
from tests.llm.corpus import generate_text, with_extra_columns
from tests.support import assert_rows_equal, create_df

FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2026-01-01T00:00:00Z",
    "WARC-Target-URI": "http://example.org/",
}
RECORD = warc_format.format_record(FIELDS, b"hello")


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def read_payloads(archive):
    return [
        getattr(record, "payload", None)
        for _, record in warc_format.read_records(io.BytesIO(archive))
    ]


def test_round_trip_with_revisits_and_edge_case_rows(spark, tmp_path):
    long_text = generate_text(1, 300_000)
    warc_like_text = "a\r\n\r\nWARC/1.1\r\n\r\n"
    rows = [
        (9, "http://a/", "é"),
        (2, "http://b/\r\nX: ü", "é"),
        (2, "http://b/", "é"),
        (3, None, None),
        (4, "", ""),
    ]
    rows += [
        (-5, "u", long_text),
        (6, "u", long_text),
        (6, "u", long_text),
        (7, "u", warc_like_text),
        (None, "u", "no id"),
    ]
    archive_dir = str(tmp_path / "new archives")
    pages_df = with_extra_columns(
        create_df(spark, SCHEMAS["pages"], rows), "payload", "refers_to"
    ).repartition(2)
    manifest = warc.write_archives(pages_df, archive_dir, archive_bytes=500).collect()
    records_df = warc.read_archives(spark, archive_dir).select(
        warc.page_id_of("record_id"),
        "record_type",
        warc.page_id_of("refers_to"),
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    original_ids = {9: 2, 4: 3, 6: -5}
    expected = [
        (
            (
                page_id,
                "revisit",
                original_ids[page_id],
                len(payload),
                f"sha1:{digest(html)}",
                b"",
            )
            if page_id in original_ids
            else (
                page_id,
                "response",
                None,
                len(payload),
                f"sha1:{digest(html)}",
                payload,
            )
        )
        for page_id, _, html in rows[:-1]
        for payload in [(html or "").encode()]
    ]
    assert_rows_equal(records_df, expected)
    files = sorted((tmp_path / "new archives").iterdir())
    assert len(files) == len(manifest) > 2 and sum(
        row.records for row in manifest
    ) == len(expected)
    assert all(file.read_bytes().startswith(b"\x5d\x2a\x4d\x18") for file in files)
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, archive_dir)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = create_df(
        spark,
        SCHEMAS["pages"],
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
    )
    warc.write_archives(pages_df, str(tmp_path), min_revisit_bytes=3)
    records_df = warc.read_archives(spark, str(tmp_path)).select(
        warc.page_id_of("record_id"), "record_type"
    )
    assert_rows_equal(
        records_df, [(1, "response"), (2, "response"), (3, "response"), (4, "revisit")]
    )


def test_reader_accepts_uncompressed_dictionary_and_ignores_skippable_frames():
    dictionary = zstandard.train_dictionary(
        1024, [RECORD + generate_text(seed, 20).encode() for seed in range(200)]
    )
    frame_bytes = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary.as_bytes()))
        + dictionary.as_bytes()
    )
    assert (
        read_payloads(
            dictionary_frame
            + frame_bytes
            + struct.pack("<II", 0x184D2A50, 2)
            + b"??"
            + frame_bytes
        )
        == [b"hello"] * 2
    )
    assert read_payloads(frame_bytes) == [None]


@pytest.mark.parametrize(
    "damaged",
    [
        RECORD.replace(b"WARC/1.1", b"WARC/9"),
        RECORD.replace(b"Content-Length: 5", b"Content-Length: 4"),
        RECORD.replace(b"Content-Length: 5", b"Content-Length: five"),
        RECORD.replace(b"WARC-Date", b"Date"),
        RECORD.replace(b"2026-01-01T", b"noon "),
        RECORD.replace(b"WARC-Type:", b"WARC-Type"),
        RECORD.replace(b"hello", b"jello"),
        RECORD[:-2],
        RECORD + RECORD,
    ],
)
def test_reader_reports_corrupt_record_and_continues(damaged):
    assert read_payloads(zstandard.compress(damaged) + zstandard.compress(RECORD)) == [
        None,
        b"hello",
    ]


def test_corrupt_frames_raise_only_in_strict_mode(spark, tmp_path):
    valid_frame = zstandard.compress(RECORD)
    (tmp_path / "cut.warc.zst").write_bytes(
        valid_frame + b"junk" * 5000 + valid_frame + valid_frame[:-9]
    )
    lenient_df = warc.read_archives(spark, str(tmp_path), strict=False).selectExpr(
        "offset", "error IS NULL"
    )
    assert_rows_equal(
        lenient_df,
        [
            (0, True),
            (len(valid_frame), False),
            (len(valid_frame) + 20_000, True),
            (2 * len(valid_frame) + 20_000, False),
        ],
    )
    with pytest.raises(Exception, match="cut.warc.zst, byte"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    archive_dir = str(tmp_path / "none")
    assert (
        warc.write_archives(create_df(spark, SCHEMAS["pages"], []), archive_dir).count()
        == 0
    )
    assert warc.read_archives(spark, archive_dir).count() == 0


def test_job_round_trips_every_sample_page(spark, small_dir):
    pages = read_corpus_table(spark, small_dir, "pages").orderBy("page_id").collect()
    first_id_by_html = {page.html: page.page_id for page in reversed(pages)}
    expected = [
        (
            page_id,
            len(html.encode()),
            digest(html),
            *(
                ("response", None)
                if first_id_by_html[html] == page_id
                else ("revisit", first_id_by_html[html])
            ),
        )
        for page_id, _, html in pages
    ]
    assert_rows_equal(queries.archive_pages(spark, small_dir), expected)
