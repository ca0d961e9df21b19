"""Serialize and parse individual WARC records (ISO 28500), either uncompressed or as one gzip member per record."""

from __future__ import annotations

import base64
import collections
import contextlib
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple
from urllib.parse import quote

# Takes (offset, size) and returns that byte range of a file, truncated at EOF.
RangeReader = Callable[[int, int], bytes]

# Magic bytes that start a record. An uncompressed record also follows the blank line that ends the previous one.
PLAIN_MAGIC = b"WARC/"
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_GZIP_BITS = 31
_BYTES_AT_ONCE = 2**20
_VERSION = re.compile(rb"WARC/\d+\.\d+\r\n")
_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class PageMetadata(NamedTuple):
    """The fields that identify a page in an archive."""

    page_id: int | None
    url: str | None

    @property
    def uri(self) -> str:
        """The URL, percent-encoded so that it is safe to use in a header."""
        return (
            quote(self.url, safe="%/:?#[]@!$&'()*+,;=") if self.url else "about:blank"
        )

    def record_id(self, digest: str) -> str:
        """Return an id that is stable across retries and executors, so revisits can derive their response's id."""
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr((self.page_id, self.url, digest)))}>"


def build_record(
    page: PageMetadata, payload: bytes, original: PageMetadata | None, date: str
) -> bytes:
    """Build a response record, or a revisit record without the payload if an ``original`` page already stores it."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if original else payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.uri,
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": digest,
    }
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = original.record_id(digest)
        headers["WARC-Refers-To-Target-URI"] = original.uri
        headers["WARC-Refers-To-Date"] = date
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + BLANK_LINE


def as_member(record: bytes) -> bytes:
    """Compress the record as a gzip member. Records are short, so higher compression levels would save little."""
    return zlib.compress(record, level=1, wbits=_GZIP_BITS)


def plain_record_end(read: RangeReader, start: int) -> int | None:
    """Return the end offset of the record at ``start`` from its header, or None if no complete record starts there."""
    size = 1024
    while (
        BLANK_LINE not in (head := read(start, size))
        and len(head) == size
        and _VERSION.match(head)
    ):
        size *= 8
    header_size = head.find(BLANK_LINE) + len(BLANK_LINE)
    length_match = _VERSION.match(head) and _LENGTH.search(head, 0, header_size)
    if not length_match:
        return None
    end = start + header_size + int(length_match[1])
    return end + len(BLANK_LINE) if read(end, len(BLANK_LINE)) == BLANK_LINE else None


class GzipMember:
    """Lazily decompresses the gzip member at ``start``. ``end`` is its end offset, set once it is read successfully."""

    def __init__(self, read: RangeReader, start: int) -> None:
        self.end: int | None = None
        self._parts = self._unpack(read, start)
        self._held = bytearray()
        self._offset = 0

    def read(self, offset: int, size: int) -> bytes:
        """Read decompressed content as a ``RangeReader``. ``offset`` must not precede the last released offset."""
        while (
            self._offset + len(self._held) < offset + size
            and (chunk := next(self._parts, None)) is not None
        ):
            self._held += chunk
        return bytes(self._held[offset - self._offset : offset - self._offset + size])

    def release(self, offset: int) -> None:
        """Discard the buffered content before ``offset``, all of which must already have been read."""
        del self._held[: offset - self._offset]
        self._offset = offset

    def skip(self) -> int | None:
        """Decompress and discard the remaining content, then return ``end``."""
        collections.deque(self._parts, maxlen=0)
        return self.end

    def _unpack(self, read: RangeReader, at: int) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(_GZIP_BITS)
        size = 4096
        with contextlib.suppress(zlib.error):
            while not decompressor.eof:
                compressed = b"" if decompressor.unconsumed_tail else read(at, size)
                chunk = decompressor.decompress(
                    decompressor.unconsumed_tail or compressed, _BYTES_AT_ONCE
                )
                if not (compressed or chunk or decompressor.eof):
                    return
                at, size = at + len(compressed), min(2 * size, _BYTES_AT_ONCE)
                yield chunk
            self.end = at - len(decompressor.unused_data)


def member_end(read: RangeReader, start: int) -> int | None:
    """Return the end offset of the gzip member at ``start``, or None if invalid. Requires decompressing it in full."""
    return GzipMember(read, start).skip()


def parse_record(record: bytes) -> tuple[dict[str, str], bytes | None, bytes]:
    """Parse a complete record into its headers (keyed by lowercase name), HTTP header (if any) and payload."""
    head, _, block = record.removesuffix(BLANK_LINE).partition(BLANK_LINE)
    lines = (
        head.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return headers, None, block
    http_header, _, payload = block.partition(BLANK_LINE)
    return headers, http_header, payload
