"""WARC 1.1 record serialization, and a scanner that recovers valid records from corrupt archives.

Each record's gzip checksum, version line, required fields, length, trailing line breaks and digests are
validated. On failure, the scanner resumes at the next gzip member or version line that passes every
check. Every byte of an archive therefore belongs to either a record or a reported gap.
"""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

# Format markers and required header fields.
GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
BLANK_LINE = b"\r\n\r\n"
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")

# Spark caps a value at 2 GiB. Records over the limit below are reported as gaps instead of being decompressed.
MAX_RECORD_BYTES = 2**30
MAX_HEADER_BYTES = 2**22
READ_BYTES = 8192

_POSSIBLE_START = re.compile(b"|".join(map(re.escape, (GZIP_MAGIC, *VERSION_LINES))))


class CorruptRecordError(Exception):
    """Raised when a record fails validation. The message identifies the failed check."""


class Span(NamedTuple):
    """A byte range of an archive: a record with lowercase field names, or a gap with its first ``fault``."""

    offset: int
    length: int
    fields: Mapping[str, str] | None = None
    http_head: bytes | None = None
    payload: bytes | None = None
    fault: str | None = None


def sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its content length and block digest. Fields set to ``None`` are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join((VERSION_LINES[-1], header.encode(), BLANK_LINE, block, BLANK_LINE))


def recover_records(
    archive: BinaryIO, size: int, max_bytes: int = MAX_RECORD_BYTES, unpack: bool = True
) -> Iterator[Span]:
    """Yield the records and gaps of a seekable archive in order. It may mix plain records and gzip members.

    Only one member is in memory at a time. Records in the same member all get that member's offset and length.
    """
    position, gap = 0, None
    while position < size:
        try:
            archive.seek(position)
            if archive.read(len(GZIP_MAGIC)) == GZIP_MAGIC and unpack:
                content, length = _read_gzip_member(archive, position, max_bytes)
                spans = list(
                    recover_records(
                        io.BytesIO(content), len(content), max_bytes, unpack=False
                    )
                )
                if all(span.fault for span in spans):
                    raise CorruptRecordError(
                        spans[0].fault if spans else "empty_member"
                    )
            else:
                spans = [_read_record(archive, position, size, max_bytes)]
                length = spans[0].length
        except CorruptRecordError as error:
            gap = gap or Span(position, 0, fault=str(error))
            position = _find_next_record_start(archive, position + 1, size)
            continue
        if gap:
            yield gap._replace(length=position - gap.offset)
        yield from (span._replace(offset=position, length=length) for span in spans)
        position, gap = position + length, None
    if gap:
        yield gap._replace(length=size - gap.offset)


def _find_next_record_start(archive: BinaryIO, start: int, size: int) -> int:
    for position in range(start, size, READ_BYTES):
        archive.seek(position)
        if match := _POSSIBLE_START.search(
            archive.read(READ_BYTES + len(VERSION_LINES[0]))
        ):
            return position + match.start()
    return size


def _read_gzip_member(
    archive: BinaryIO, position: int, max_bytes: int
) -> tuple[bytearray, int]:
    """Return a gzip member's decompressed content and its compressed length."""
    archive.seek(position)
    decompressor = zlib.decompressobj(wbits=31)
    content = bytearray()
    while not decompressor.eof:
        if not (chunk := archive.read(READ_BYTES)):
            raise CorruptRecordError("truncated")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise CorruptRecordError("bad_gzip") from error
        if len(content) > max_bytes:
            raise CorruptRecordError("too_large")
    return content, archive.tell() - len(decompressor.unused_data) - position


def _read_record(archive: BinaryIO, position: int, size: int, max_bytes: int) -> Span:
    fields, block_start = _read_header(archive, position)
    length = int(fields["content-length"])
    end = block_start + length + len(BLANK_LINE)
    if end > size:
        raise CorruptRecordError("truncated")
    archive.seek(block_start + length)
    if archive.read(len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("wrong_length")
    if length > max_bytes:
        raise CorruptRecordError("too_large")

    archive.seek(block_start)
    block = archive.read(length)
    is_http = fields.get("content-type", "").startswith("application/http")
    http_head, _, payload = (
        block.partition(BLANK_LINE) if is_http else (None, None, block)
    )
    _check_digest(fields.get("warc-block-digest"), block, "wrong_block_digest")
    if (
        fields["warc-type"] in ("response", "resource")
        and "warc-truncated" not in fields
    ):
        _check_digest(
            fields.get("warc-payload-digest"), payload, "wrong_payload_digest"
        )
    return Span(position, end - position, fields, http_head, payload)


def _read_header(archive: BinaryIO, position: int) -> tuple[dict[str, str], int]:
    """Return a record's header fields and the offset of its content block."""
    archive.seek(position)
    buffer = archive.read(READ_BYTES)
    if not buffer.startswith(VERSION_LINES):
        raise CorruptRecordError("no_version_line")
    while (end := buffer.find(BLANK_LINE)) < 0:
        if len(buffer) > MAX_HEADER_BYTES or not (chunk := archive.read(len(buffer))):
            raise CorruptRecordError("unfinished_header")
        buffer += chunk

    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", buffer[:end].decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        name, colon, value = line.partition(":")
        # A required field is duplicated when a truncated header runs into the next one.
        if not colon or (name := name.lower()) in fields and name in REQUIRED_FIELDS:
            raise CorruptRecordError("bad_header")
        fields[name] = value.strip()
    if not all(map(fields.get, REQUIRED_FIELDS)) or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise CorruptRecordError("bad_header")
    return fields, position + end + len(BLANK_LINE)


def _check_digest(digest_field: str | None, content: bytes, fault: str) -> None:
    """Verify a base32 or hex digest. Digests with an unknown algorithm are skipped."""
    algorithm, _, expected = (digest_field or "").lower().partition(":")
    if algorithm in ("sha1", "sha256", "md5"):
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise CorruptRecordError(fault)
