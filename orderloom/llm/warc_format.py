"""Serialize and parse WARC 1.1 records. An archive is a dictionary frame, then one Zstandard frame per record."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Header fields that the WARC standard requires for all records and for specific record types.
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
REQUIRED_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}

BLANK_LINE = b"\r\n\r\n"
READ_BYTES = 8192
_SKIPPABLE_HEADER = struct.Struct("<II")
_HTTP_LENGTH = re.compile(rb"\r\ncontent-length: *(\d{1,18})\r\n", re.IGNORECASE)
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")


class CorruptArchiveError(ValueError):
    """A frame or record is malformed."""


@dataclass(frozen=True)
class Record:
    """A validated WARC record.

    Attributes:
        fields: Header fields, keyed by lowercase name.
        payload: The content block without HTTP headers.
        payload_bytes: The size of the full payload. For a revisit record, the HTTP Content-Length if present.
    """

    fields: dict[str, str]
    payload: bytes
    payload_bytes: int | None


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in the WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record with the given header fields, adding the block's digest and length."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in all_fields.items())]
    )
    return header.encode() + BLANK_LINE + block + BLANK_LINE


def parse_record(content: bytes) -> Record:
    """Parse ``content`` as exactly one record, validating its header fields, length and SHA-1 digests."""
    header, _, body = content.partition(BLANK_LINE)
    fields = _parse_header(header.decode(errors="replace"))
    block = body.removesuffix(BLANK_LINE)
    if len(block) == len(body) or fields["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise CorruptArchiveError(
            f"the record does not end after its Content-Length of {fields['content-length']}"
        )
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    _check_digest(fields, "warc-block-digest", block)
    if fields["warc-type"] == "revisit":
        length_match = _HTTP_LENGTH.search(block)
        return Record(fields, payload, int(length_match[1]) if length_match else None)
    if not fields.keys() & {"warc-truncated", "warc-segment-number"}:
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(fields, payload, len(payload))


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the skippable frame that stores the compression dictionary at the start of an archive."""
    compressed = zstandard.compress(dictionary.as_bytes())
    return _SKIPPABLE_HEADER.pack(DICTIONARY_MAGIC, len(compressed)) + compressed


def read_records(
    archive: BinaryIO,
) -> Iterator[tuple[int, Record | CorruptArchiveError]]:
    """Yield each frame's offset with its parsed record, or with an error if it is corrupt.

    If a frame cannot be decompressed, reading resumes at the next frame's magic number.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while header := archive.read(_SKIPPABLE_HEADER.size):
        magic, size = _SKIPPABLE_HEADER.unpack(
            header.ljust(_SKIPPABLE_HEADER.size, b"\x01")
        )
        try:
            if magic not in SKIPPABLE_MAGICS:
                archive.seek(offset)
                yield offset, parse_record(_decode_frame(archive, decompressor))
            elif len(content := archive.read(size)) < size:
                raise CorruptArchiveError("the archive ends inside a skippable frame")
            elif magic == DICTIONARY_MAGIC:
                decompressor = _create_decompressor(content)
        except zstandard.ZstdError as error:
            yield offset, CorruptArchiveError(str(error))
            _seek_next_frame(archive, offset + 1)
        except CorruptArchiveError as error:
            yield offset, error
        offset = archive.tell()


def _parse_header(header: str) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise CorruptArchiveError("the frame does not start with a WARC version line")
    fields: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        name = name.lower()
        if not colon or (name in fields and name in REQUIRED_FIELDS):
            raise CorruptArchiveError(
                f"the header line {line!r} is malformed or repeated"
            )
        fields[name] = value.strip()
    required = (*REQUIRED_FIELDS, *REQUIRED_BY_TYPE.get(fields.get("warc-type"), ()))
    if missing := [name for name in required if not fields.get(name)]:
        raise CorruptArchiveError(f"the header lacks {', '.join(missing)}")
    if not _DATE.fullmatch(fields["warc-date"]):
        raise CorruptArchiveError(f"the date {fields['warc-date']!r} is malformed")
    return fields


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    expected = fields.get(name, "").lower()
    if expected.startswith("sha1:") and expected != format_sha1_digest(content).lower():
        if expected != f"sha1:{hashlib.sha1(content).hexdigest()}":
            raise CorruptArchiveError(f"{name} does not match the content")


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(FRAME_MAGIC):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _decode_frame(archive: BinaryIO, decompressor: zstandard.ZstdDecompressor) -> bytes:
    stream, parts = decompressor.decompressobj(), []
    while not stream.eof:
        if not (compressed := archive.read(READ_BYTES)):
            raise zstandard.ZstdError("the archive ends inside a frame")
        parts.append(stream.decompress(compressed))
    archive.seek(archive.tell() - len(stream.unused_data))
    return b"".join(parts)


def _seek_next_frame(archive: BinaryIO, start: int) -> None:
    while True:
        archive.seek(start)
        window = archive.read(READ_BYTES + len(FRAME_MAGIC))
        if (magic_index := window.find(FRAME_MAGIC)) >= 0:
            archive.seek(start + magic_index)
        if magic_index >= 0 or len(window) <= READ_BYTES:
            return
        start += READ_BYTES
