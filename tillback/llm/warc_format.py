"""Serialize and parse WARC 1.1 records, with one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 16
_INFLATE_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 20


@dataclass
class WarcRecord:
    """A parsed record. Header names are lowercased; ``problem`` holds the error message, if any."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    problem: str | None = None


class _CorruptRecordError(Exception):
    pass


def compute_warc_digest(content: bytes) -> str:
    """Return the digest in WARC header format: ``sha1:`` followed by uppercase Base32."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and gzip a record, adding its block digest and length and omitting null headers."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": compute_warc_digest(block),
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}" for name, value in all_headers.items() if value is not None
    )
    raw_header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        raw_header + _BLANK_LINE + block + _BLANK_LINE, compresslevel=4, mtime=0
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Read an archive sequentially, holding one record in memory at a time.

    A corrupt record is yielded with ``problem`` set and no payload, and reading resumes at the next
    gzip member.
    """
    source = _BufferedSource(stream)
    while source.has_more():
        record = WarcRecord(source.offset)
        try:
            block = _read_block(source.inflate_member(), record)
        except (_CorruptRecordError, zlib.error) as error:
            record.problem = str(error)
            source.skip_to_member_after(record.offset)
        else:
            _verify_record(record, block)
        yield record


class _BufferedSource:
    """A compressed stream with a buffer of bytes read but not yet consumed by a gzip member."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream, self._unused = stream, b""

    @property
    def offset(self) -> int:
        return self._stream.tell() - len(self._unused)

    def has_more(self) -> bool:
        self._unused = self._unused or self._stream.read(_READ_BYTES)
        return bool(self._unused)

    def inflate_member(self) -> Iterator[bytes]:
        inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        while not inflater.eof:
            had_input = self.has_more()
            chunk = inflater.decompress(self._unused, _INFLATE_BYTES)
            if not (chunk or had_input or inflater.eof):
                raise _CorruptRecordError("the archive ends inside a record")
            self._unused = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            yield chunk

    def skip_to_member_after(self, offset: int) -> None:
        self._stream.seek(offset + 1)
        self._unused = window = b""
        while chunk := self._stream.read(_READ_BYTES):
            window = window[1 - len(_GZIP_MAGIC) :] + chunk
            if _GZIP_MAGIC in window:
                self._unused = window[window.index(_GZIP_MAGIC) :]
                return


def _read_block(chunks: Iterator[bytes], record: WarcRecord) -> bytes:
    """Populate ``record.headers`` and return the block, bounding reads by its Content-Length."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        if _BLANK_LINE in buffer or len(buffer) > _MAX_HEADER_BYTES:
            break
    raw_header, separator, body = buffer.partition(_BLANK_LINE)
    if not (separator and raw_header.startswith(b"WARC/")):
        raise _CorruptRecordError("no WARC header")
    record.headers = _parse_header_fields(raw_header)
    if not re.fullmatch("[0-9]{1,18}", record.headers.get("content-length", "")):
        raise _CorruptRecordError("no Content-Length")
    length = int(record.headers["content-length"])
    while (
        len(body) <= length + len(_BLANK_LINE)
        and (chunk := next(chunks, None)) is not None
    ):
        body += chunk
    if body[length:] != _BLANK_LINE:
        raise _CorruptRecordError(
            "the record does not end where its Content-Length says"
        )
    return bytes(memoryview(body)[:length])


def _verify_record(record: WarcRecord, block: bytes) -> None:
    headers, payload = record.headers, block
    if headers.get("content-type", "").startswith("application/http"):
        raw_header, _, payload = block.partition(_BLANK_LINE)
        record.http_headers = _parse_header_fields(raw_header)
    if not _digest_matches(headers.get("warc-block-digest"), block):
        record.problem = "wrong block digest"
    elif headers.get("warc-type") == "revisit":
        return
    elif "warc-truncated" in headers or _digest_matches(
        headers.get("warc-payload-digest"), payload
    ):
        record.payload = payload
    else:
        record.problem = "wrong payload digest"


def _digest_matches(digest_header: str | None, content: bytes) -> bool:
    if digest_header is None:
        return True
    algorithm, _, expected = digest_header.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, content).digest()
    base32 = base64.b32encode(digest).decode().lower()
    return expected.rstrip("=") in (base32.rstrip("="), digest.hex())


def _parse_header_fields(raw_header: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line, unfolding indented continuation lines."""
    lines = re.sub(r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    pairs = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}
