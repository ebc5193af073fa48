"""Serialise and parse WARC 1.1 (ISO 28500) records, uncompressed or as one gzip member each."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa

MAX_HEADER_BYTES = 2**20

_VERSION = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW_BITS = 31
_BLANK_LINE = b"\r\n\r\n"
_HEADER = re.compile(rb"WARC/1\.[01]\r\n((?:(?:[^\s:]++:|[ \t])[^\r\n]*+\r\n)++)\r\n")
_FOLD = re.compile(r"\r\n[ \t]+")
_LENGTH = re.compile(r"[0-9]{1,18}")
_INFLATE_BYTES = 8192


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialise_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialise one record, omitting header fields whose value is None."""
    header_fields = {**fields, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}" for name, value in header_fields.items() if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE
    if len(header) > MAX_HEADER_BYTES:
        raise ValueError(f"A record's header may have {MAX_HEADER_BYTES} bytes at most")
    record = header + block + _BLANK_LINE
    return (
        record
        if gzip_level is None
        else zlib.compress(record, gzip_level, _GZIP_WINDOW_BITS)
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's fields, keyed by lowercase name, and its block without any HTTP header."""
    if record.startswith(_GZIP_MAGIC):
        record = zlib.decompress(record, _GZIP_WINDOW_BITS)
    fields, start, end = _parse_header(record, 0) or ({}, 0, 0)
    if not fields or record[end:] != _BLANK_LINE:
        raise ValueError("Expected exactly one WARC record")
    block = record[start:end]
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(_BLANK_LINE)[2] if is_http else block


def find_candidate_offsets(
    file: pa.NativeFile, start: int, end: int
) -> Iterator[tuple[int, int]]:
    """Yield (offset, next record offset) for each candidate record starting in ``[start, end)``.

    Candidates may be false positives, because a payload can contain record-like bytes.
    """
    is_gzip = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
    magic = _GZIP_MAGIC if is_gzip else _VERSION
    data = file.read_at(min(end + MAX_HEADER_BYTES, file.size()) - start, start)
    for match in re.compile(re.escape(magic)).finditer(
        data, 0, end - start + len(magic) - 1
    ):
        offset = start + match.start()
        if is_gzip and (
            length := _gzip_member_length(_pieces(file, data, start, offset))
        ):
            yield offset, offset + length
        elif not is_gzip and (parsed_header := _parse_header(data, match.start())):
            yield offset, start + parsed_header[2] + len(_BLANK_LINE)


def _parse_header(data: bytes, offset: int) -> tuple[dict[str, str], int, int] | None:
    """Parse the header at ``offset`` into (fields, block start, block end), or None if invalid."""
    header = _HEADER.match(data, offset, offset + MAX_HEADER_BYTES)
    if not header:
        return None
    lines = _FOLD.sub(" ", header[1].decode(errors="replace")).split("\r\n")[:-1]
    parts = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in parts}
    if not _LENGTH.fullmatch(length := fields.get("content-length", "")):
        return None
    return fields, header.end(), header.end() + int(length)


def _pieces(
    file: pa.NativeFile, buffer: bytes, buffer_start: int, offset: int
) -> Iterator[bytes]:
    """Yield chunks from ``offset`` to EOF, using the prefetched ``buffer`` before reading more."""
    for pos in range(offset - buffer_start, len(buffer), _INFLATE_BYTES):
        yield buffer[pos : pos + _INFLATE_BYTES]
    for pos in range(buffer_start + len(buffer), file.size(), _INFLATE_BYTES):
        yield file.read_at(_INFLATE_BYTES, pos)


def _gzip_member_length(chunks: Iterator[bytes]) -> int | None:
    """Return the compressed length of the gzip member at the start of ``chunks``.

    Returns None if the member is invalid, truncated or does not begin with a WARC version prefix.
    """
    decompressor = zlib.decompressobj(_GZIP_WINDOW_BITS)
    prefix = b""
    length = 0
    for chunk in chunks:
        try:
            prefix = (prefix + decompressor.decompress(chunk))[: len(_VERSION)]
        except zlib.error:
            return None
        length += len(chunk) - len(decompressor.unused_data)
        if decompressor.eof or not _VERSION.startswith(prefix):
            return length if prefix == _VERSION else None
    return None
