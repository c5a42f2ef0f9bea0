"""Encode and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 << 10
_INFLATE_BYTES = 1 << 20
_MAX_BUFFERED_READS = 256


class CorruptArchiveError(ValueError):
    """Raised when a record's compression or framing is invalid."""


@dataclass
class WarcRecord:
    """A record at byte ``offset`` of its file. Header names are lowercase; ``problem`` is None for a valid record."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    problem: str | None = None


def labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def gzip_member(content: bytes) -> bytes:
    return zlib.compress(content, level=4, wbits=_GZIP_WBITS)


def encode_record(headers: dict[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member, adding its length and block digest and omitting headers set to None."""
    headers = headers | {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"\r\n{name}: {value}" for name, value in headers.items() if value is not None
    )
    return gzip_member(
        b"".join([b"WARC/1.1", header_lines.encode(), _BLANK_LINE, block, _BLANK_LINE])
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield an archive's records in order, holding only one in memory at a time.

    A record with invalid framing or a digest mismatch is yielded with ``problem`` set, and reading resumes
    at the next member. A decompression error loses the member boundary, so the reader scans for it.
    """
    members = _Members(stream)
    while members.advance():
        record = WarcRecord(members.offset)
        try:
            try:
                _read_record(members, record)
            except CorruptArchiveError as record_error:
                record.problem = str(record_error)
                members.skip_rest()
        except zlib.error as error:
            record.problem = f"unreadable: {error}"
            members.search_next()
        if record.headers or record.problem:
            yield record


def _read_record(members: "_Members", record: WarcRecord) -> None:
    """Populate ``record`` from the current gzip member, unless the member is empty."""
    if not (head := members.read_head()):
        return
    if not head.startswith(b"WARC/") or not head.endswith(_BLANK_LINE):
        raise CorruptArchiveError("no WARC header")
    record.headers = headers = _parse_headers(head)
    if not (length := headers.get("content-length", "")).isdecimal():
        raise CorruptArchiveError("no Content-Length")
    record.payload = block = members.read(int(length))
    if members.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise CorruptArchiveError("wrong Content-Length")

    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, record.payload = block.partition(_BLANK_LINE)
        record.http_headers = _parse_headers(http_head)
    _verify_digest(headers, "block", block)
    # A revisit record's payload digest refers to a payload stored in another record.
    if headers.get("warc-type") != "revisit":
        _verify_digest(headers, "payload", record.payload)


def _parse_headers(head: bytes) -> dict[str, str]:
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {
        name.strip().lower(): value.strip() for name, colon, value in fields if colon
    }


def _verify_digest(headers: dict[str, str], part: str, content: bytes) -> None:
    """Verify ``content`` against the base32 or hex digest header for ``part``, if present."""
    if declared_digest := headers.get(f"warc-{part}-digest"):
        algorithm, _, expected = declared_digest.lower().replace("-", "").partition(":")
        if algorithm not in ("md5", "sha1", "sha256", "sha512"):
            raise CorruptArchiveError(f"unknown {part} digest")
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise CorruptArchiveError(f"wrong {part} digest")


class _Members:
    """Decompresses a stream's gzip members sequentially, one chunk at a time."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._consumed = 0
        self._pending = b""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._inflated = bytearray()
        self._latest_reads: deque[bytes] = deque(maxlen=_MAX_BUFFERED_READS)
        self.offset = 0

    def advance(self) -> bool:
        """Advance to the next member and return whether one exists. The previous member must be fully consumed."""
        self.offset = self._consumed - len(self._pending)
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._latest_reads.clear()
        self._latest_reads.append(self._pending)
        return self._has_input()

    def read(self, size: int) -> bytes:
        """Read ``size`` decompressed bytes, or fewer if the current member ends first."""
        while len(self._inflated) < size and self._inflate():
            pass
        content = bytes(self._inflated[:size])
        del self._inflated[:size]
        return content

    def read_head(self) -> bytes:
        """Read through the first blank line, or return the buffered bytes at the size limit or end of the member."""
        while (end := self._inflated.find(_BLANK_LINE)) < 0:
            if len(self._inflated) > 16 * _INFLATE_BYTES or not self._inflate():
                return self.read(len(self._inflated))
        return self.read(end + len(_BLANK_LINE))

    def skip_rest(self) -> None:
        while self.read(_INFLATE_BYTES):
            pass

    def search_next(self) -> None:
        """Skip to the next gzip header, rescanning buffered input because the decompressor may have read past it."""
        self._inflated.clear()
        search_buffer, self._pending = b"".join(self._latest_reads)[1:], b""
        while (start := search_buffer.find(_GZIP_MAGIC)) < 0:
            if not self._has_input():
                return
            search_buffer, self._pending = (
                search_buffer[1 - len(_GZIP_MAGIC) :] + self._pending,
                b"",
            )
        self._pending = search_buffer[start:]

    def _has_input(self) -> bool:
        if not self._pending:
            self._pending = self._stream.read(_READ_BYTES)
            self._consumed += len(self._pending)
            self._latest_reads.append(self._pending)
        return bool(self._pending)

    def _inflate(self) -> bool:
        if self._inflater.eof:
            return False
        if not self._has_input():
            raise zlib.error("the file ends inside a record")
        self._inflated += self._inflater.decompress(self._pending, _INFLATE_BYTES)
        self._pending = (
            self._inflater.unused_data
            if self._inflater.eof
            else self._inflater.unconsumed_tail
        )
        return True
