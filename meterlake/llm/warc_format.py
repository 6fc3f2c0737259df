"""Encode and parse individual WARC records (ISO 28500), either uncompressed or as one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
CRLF_CRLF = b"\r\n\r\n"
MAX_HEADER_BYTES = 1024 * 1024
_GZIP_WBITS = 31
_READ_CHUNK_BYTES = 8 * 1024
_BUFFER_BYTES = 1024 * 1024
_VERSION_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_HEADER_FIELD_PATTERN = re.compile(r"^([^:\s]+):[ \t]*(.*(?:\n[ \t].*)*)", re.MULTILINE)
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*\r\n", re.IGNORECASE
)


@dataclass(frozen=True)
class WarcRecord:
    """A parsed record: header fields keyed by lowercase name, the content block, and the next record's offset."""

    fields: dict[str, str]
    block: bytes
    successor: int

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(CRLF_CRLF)[2] if is_http else self.block


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record, omitting fields that are None and adding ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = (
        "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
        + CRLF_CRLF
    )
    if len(header) > MAX_HEADER_BYTES:
        raise ValueError(f"a record's header may have {MAX_HEADER_BYTES} bytes")
    record = header + block + CRLF_CRLF
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


class WarcReader:
    """Random-access reader for an open WARC file. Offsets do not have to be record boundaries."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._start = 0
        self._buffer = b""
        self.size = file.size()
        self.is_compressed = file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC

    def magic_offsets(self, start: int, end: int) -> Iterator[int]:
        """Yield the offsets in ``[start, end)`` that match the magic bytes at the start of a record."""
        magic = GZIP_MAGIC if self.is_compressed else PLAIN_MAGIC
        for chunk_start in range(start, end, _BUFFER_BYTES):
            chunk = self._read(
                chunk_start, min(_BUFFER_BYTES, end - chunk_start) + len(magic) - 1
            )
            yield from (
                chunk_start + match.start()
                for match in re.finditer(re.escape(magic), chunk)
            )

    def successor(self, offset: int) -> int | None:
        """Return the next record's offset, or None if no complete record starts at ``offset``.

        Does not load the full content block into memory.
        """
        if self.is_compressed:
            prefix, end = self._inflate(offset, MAX_HEADER_BYTES)
            return end if _parse_block_bounds(prefix) else None
        bounds = _parse_block_bounds(self._header(offset))
        if (
            bounds is None
            or self._read(offset + bounds[1], len(CRLF_CRLF)) != CRLF_CRLF
        ):
            return None
        return offset + bounds[1] + len(CRLF_CRLF)

    def record(self, offset: int) -> WarcRecord | None:
        """Return the complete record at ``offset``, or None. A gzip member with multiple records also gives None."""
        if self.is_compressed:
            data, end = self._inflate(offset)
        else:
            end = self.successor(offset)
            data = self._read(offset, end - offset) if end else b""
        bounds = _parse_block_bounds(data)
        if bounds is None or data[bounds[1] :] != CRLF_CRLF:
            return None
        header = data[: bounds[0]].decode(errors="replace").replace("\r\n", "\n")
        fields = {
            name.lower(): value.replace("\n", "").strip(" \t")
            for name, value in _HEADER_FIELD_PATTERN.findall(header)
        }
        return WarcRecord(fields, data[bounds[0] : bounds[1]], end)

    def _header(self, offset: int) -> bytes:
        prefix = self._read(offset, _READ_CHUNK_BYTES)
        return (
            self._read(offset, MAX_HEADER_BYTES)
            if _VERSION_PATTERN.match(prefix) and CRLF_CRLF not in prefix
            else prefix
        )

    def _inflate(
        self, offset: int, prefix_bytes: float = float("inf")
    ) -> tuple[bytes, int | None]:
        """Decompress a gzip member and return at least its first ``prefix_bytes`` bytes and its end offset.

        Returns ``(b"", None)`` if the member is truncated or corrupt.
        """
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        output = bytearray()
        try:
            while not decompressor.eof and (
                chunk := self._read(offset, _READ_CHUNK_BYTES)
            ):
                data, offset = decompressor.decompress(chunk), offset + len(chunk)
                if len(output) < prefix_bytes:
                    output += data
        except zlib.error:
            return b"", None
        return (
            (bytes(output), offset - len(decompressor.unused_data))
            if decompressor.eof
            else (b"", None)
        )

    def _read(self, offset: int, num_bytes: int) -> bytes:
        end = min(offset + num_bytes, self.size)
        if end <= offset:
            return b""
        if offset < self._start or end > self._start + len(self._buffer):
            self._start, self._buffer = offset, self._file.read_at(
                max(end - offset, _BUFFER_BYTES), offset
            )
        return self._buffer[offset - self._start : end - self._start]


def _parse_block_bounds(data: bytes) -> tuple[int, int] | None:
    """Return the content block's start and end offsets, or None if ``data`` does not begin with a valid header."""
    if (
        not _VERSION_PATTERN.match(data)
        or (header_end := data.find(CRLF_CRLF, 0, MAX_HEADER_BYTES)) < 0
    ):
        return None
    start = header_end + len(CRLF_CRLF)
    length_match = _CONTENT_LENGTH_PATTERN.search(data, 0, start)
    return (start, start + int(length_match[1])) if length_match else None
