"""Parse and serialize WARC records (ISO 28500), either uncompressed or as one gzip member per record."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
MAX_HEADER_BYTES = 1 << 20
READ_BYTES = 1 << 14
_GZIP_WBITS = 31

_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)


def format_record(
    headers: Mapping[str, object], block: bytes, compress_level: int | None
) -> bytes:
    """Serialize a record, omitting headers set to None. The result is a gzip member unless `compress_level` is None."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([header, BLANK_LINE, block, BLANK_LINE])
    return (
        record
        if compress_level is None
        else zlib.compress(record, compress_level, _GZIP_WBITS)
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its headers (with lowercased names) and payload (the block without any HTTP headers)."""
    header, _, rest = record.partition(BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    block = rest[: -len(BLANK_LINE)]
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, block.partition(BLANK_LINE)[2] if is_http else block


@dataclass(frozen=True)
class Split:
    """An in-memory byte range of an archive. Records that start in it are read in full, even past its end."""

    file: pa.NativeFile
    start: int
    data: bytes
    compressed: bool

    @classmethod
    def load(cls, file: pa.NativeFile, start: int, stop: int) -> Split:
        compressed = file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC
        lookahead = len(GZIP_MAGIC if compressed else PLAIN_MAGIC) - 1
        return cls(
            file, start, file.read_at(stop - start + lookahead, start), compressed
        )

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of every complete candidate record that starts in this split."""
        for match in re.finditer(
            re.escape(GZIP_MAGIC if self.compressed else PLAIN_MAGIC), self.data
        ):
            offset = self.start + match.start()
            if end := (
                self._inflate(offset, None)
                if self.compressed
                else self._plain_end(offset)
            ):
                yield offset, end

    def record(self, offset: int) -> tuple[bytes, int] | None:
        """Return the uncompressed record at `offset` and its end offset, or None if there is no complete record."""
        if self.compressed:
            parts = []
            return (
                (b"".join(parts), end)
                if (end := self._inflate(offset, parts))
                else None
            )
        return (
            (self._read(offset, end - offset), end)
            if (end := self._plain_end(offset))
            else None
        )

    def _read(self, offset: int, length: int) -> bytes:
        if offset + length <= self.start + len(self.data):
            return self.data[offset - self.start : offset - self.start + length]
        return self.file.read_at(length, offset) if offset < self.file.size() else b""

    def _plain_end(self, offset: int) -> int | None:
        for size in (1 << 10, READ_BYTES, MAX_HEADER_BYTES):
            header, separator, _ = self._read(offset, size).partition(BLANK_LINE)
            if separator:
                break
        if not (
            separator
            and header.startswith(PLAIN_MAGIC)
            and (match := _CONTENT_LENGTH.search(header + separator))
        ):
            return None
        block_end = offset + len(header) + len(separator) + int(match[1])
        return (
            block_end + len(separator)
            if self._read(block_end, len(separator)) == separator
            else None
        )

    def _inflate(self, offset: int, parts: list[bytes] | None) -> int | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        prefix = b""
        while not decompressor.eof:
            chunk = self._read(offset, READ_BYTES)
            try:
                part = decompressor.decompress(chunk)
            except zlib.error:
                return None
            offset = offset + len(chunk)
            prefix = prefix + part[: len(PLAIN_MAGIC) - len(prefix)]
            if not chunk or not PLAIN_MAGIC.startswith(prefix):
                return None
            if parts is not None:
                parts.append(part)
        return offset - len(decompressor.unused_data) if prefix == PLAIN_MAGIC else None
