"""Write web pages to deduplicated ``.warc.zst`` archives, and read such archives into a DataFrame."""

from __future__ import annotations

import io
import string
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from itertools import chain, islice
from urllib.parse import quote

import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    length,
    map_from_entries,
    regexp_extract,
    sha2,
    struct,
    try_element_at,
    unhex,
    when,
)

from orderloom.llm import warc_format
from orderloom.llm.batches import (
    BATCH_BYTES,
    Batches,
    rows_to_columns,
    map_partitions,
    iter_rows,
    store,
    text_or_empty,
)
from orderloom.sources import filesystem

ARCHIVE_BYTES = 128 * 1024**2
DICTIONARY_BYTES = 32 * 1024
DICTIONARY_SAMPLE_RECORDS = 256

RECORDS_SCHEMA = (
    "archive string, offset bigint, error string, record_type string, record_id string, refers_to string, "
    "url string, date string, payload_digest string, payload binary, payload_bytes bigint"
)
_RECORD_FIELDS = (
    "type",
    "record-id",
    "refers-to",
    "target-uri",
    "date",
    "payload-digest",
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new or empty shared folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
    becomes a response record, and the others become revisit records that refer to it. Null html is written
    as an empty payload, and a null or empty url as ``about:blank``. Rows with a null id are dropped,
    duplicate rows are each written, and other columns are ignored. Empty input produces no archives.

    Each task trains a compression dictionary on its first records. It writes deterministic content to a
    hidden temporary file and then renames it, so task retries leave no duplicate or partial archives.

    Returns:
        One row per archive: ``archive``, ``records`` and ``n_bytes``.
    """
    spark = pages.sparkSession
    if filesystem.list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.create_folder(spark, folder)
    uri = filesystem.full_uri(spark, folder)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty("html").cast("binary").alias("payload")
    pages = pages.select("page_id", "url", payload).filter(col("page_id").isNotNull())

    def write_batches(batches: Batches) -> Iterator[Sequence]:
        records = (
            _format_page_record(*row, date)
            for batch in batches
            for row in iter_rows(batch)
        )
        yield rows_to_columns(_write_partition(records, uri, archive_bytes), 3)

    joined = pages.join(_find_revisits(pages, min_revisit_bytes), "page_id", "left")
    refers_to = when(
        col("originals").isNotNull(), try_element_at("originals", _payload_digest())
    )
    ordered = joined.select(
        *pages.columns, refers_to.alias("refers_to")
    ).sortWithinPartitions(*pages.columns)
    return store(
        map_partitions(
            ordered, write_batches, "archive string, records bigint, n_bytes bigint"
        ),
        "archives",
    )


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path``, streaming each through a task frame by frame.

    Every record's header, length and digests are validated. A corrupt record fails the job if ``strict``;
    otherwise it becomes a row with only ``archive``, ``offset`` and ``error`` set, and reading continues.

    Returns:
        Rows of ``RECORDS_SCHEMA``. A revisit record has an empty payload but the original's digest and size.
    """

    def read_files(batches: Batches) -> Iterator[Sequence]:
        rows, size = [], 0
        for row in (
            row
            for batch in batches
            for (uri,) in iter_rows(batch)
            for row in _read_archive(uri, strict)
        ):
            rows.append(row)
            size += sum(len(value) for value in row[2:-1] if value)
            if size >= BATCH_BYTES:
                yield rows_to_columns(rows, 11)
                rows, size = [], 0
        yield rows_to_columns(rows, 11)

    files = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc.zst").select(
        "_metadata.file_path"
    )
    return map_partitions(files, read_files, RECORDS_SCHEMA)


def page_id_of(record_id_col: str) -> Column:
    """Extract the page id from a record id generated by ``write_archives``; null for any other record id."""
    return regexp_extract(record_id_col, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")


def _payload_digest() -> Column:
    return unhex(sha2("payload", 256))


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """For each duplicate page, map payload digest to the original page id. Groups only digests, never payloads."""
    digests = pages.filter(length("payload") >= min_bytes).select(
        "page_id", _payload_digest().alias("content")
    )
    digests = store(digests, "payload-digests")
    digest_groups = digests.groupBy("content").agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("last")
    )
    digest_groups = store(
        digest_groups.filter(col("first") < col("last")), "shared-payloads"
    )
    duplicates = digests.join(digest_groups, "content").filter(
        col("page_id") > col("first")
    )
    originals = map_from_entries(collect_set(struct("content", "first")))
    return store(
        duplicates.groupBy("page_id").agg(originals.alias("originals")), "revisits"
    )


def _format_page_record(
    page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str
) -> bytes:
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": warc_format.format_sha1_digest(payload),
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if refers_to is None:
        return warc_format.format_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": warc_format.REVISIT_PROFILE,
        "WARC-Refers-To": f"<urn:page:{refers_to}>",
    }
    return warc_format.format_record(fields | revisit_fields, http_header)


def _write_partition(
    records: Iterator[bytes], uri: str, archive_bytes: int
) -> Iterator[tuple[str, int, int]]:
    sample = list(islice(records, DICTIONARY_SAMPLE_RECORDS))
    if not sample:
        return
    dictionary = _train_dictionary(sample)
    task_context = TaskContext.get()
    frames = map(
        zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress,
        chain(sample, records),
    )
    fs, folder = FileSystem.from_uri(uri)
    for file_index, first_frame in enumerate(frames):
        filename = f"part-{task_context.partitionId():06d}-{file_index:04d}.warc.zst"
        record_count = 0
        temp_path = f"{folder}/.{filename}.{task_context.taskAttemptId()}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=BATCH_BYTES
        ) as archive:
            size = archive.write(warc_format.build_dictionary_frame(dictionary))
            for frame in chain([first_frame], frames):
                size, record_count = size + archive.write(frame), record_count + 1
                if size >= archive_bytes:
                    break
        fs.move(temp_path, f"{folder}/{filename}")
        yield f"{uri}/{filename}", record_count, size


def _train_dictionary(sample: list[bytes]) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=256, d=8)
    except zstandard.ZstdError:
        # Too few records to train on, so fall back to their raw bytes as the dictionary.
        return zstandard.ZstdCompressionDict(b"".join(sample)[:DICTIONARY_BYTES])


def _read_archive(uri: str, strict: bool) -> Iterator[tuple]:
    fs, path = FileSystem.from_uri(uri)
    with io.BufferedReader(fs.open_input_file(path), BATCH_BYTES) as archive:
        for offset, record in warc_format.read_records(archive):
            if isinstance(record, warc_format.Record):
                fields = (record.fields.get(f"warc-{name}") for name in _RECORD_FIELDS)
                yield uri, offset, None, *fields, record.payload, record.payload_bytes
            elif strict:
                raise warc_format.CorruptArchiveError(f"{uri}, byte {offset}: {record}")
            else:
                yield uri, offset, str(record), *[None] * 8
