"""Encode WARC records (ISO 28500) as gzip members and read them from any byte offset. Runs inside Spark tasks."""

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/\d+\.\d+\r\n")
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x1F\x7F]")
_WINDOW_BYTES = 2**20
_INFLATE_BYTES = 2**13
# Upper bound on the size of a deflate stored block, whose bytes are copied into the member verbatim.
_LONGEST_STORED_BLOCK = 2**16


class WarcRecord(NamedTuple):
    """A record spanning bytes `offset` to `end`. Header names are lowercased. Corrupt ranges have no headers."""

    offset: int
    end: int
    headers: dict[str, str] | None = None
    http_headers: dict[str, str] | None = None
    payload: bytes | None = None


def encode_record(headers: Mapping[str, str | None], block: bytes, level: int) -> bytes:
    """Encode a record as one gzip member, omitting null headers and percent-encoding control characters in the rest."""
    fields = {name: value for name, value in headers.items() if value is not None} | {
        "Content-Length": str(len(block))
    }
    lines = [
        f"{name}: {_UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), value)}"
        for name, value in fields.items()
    ]
    raw_header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        b"".join([raw_header, _BLANK_LINE, block, _BLANK_LINE]), level, mtime=0
    )


class WarcReader:
    """Buffered reader for a WARC file of concatenated gzip members."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._window_start, self._window = 0, b""

    def records(self, start: int, stop: int) -> Iterator[WarcRecord]:
        """Yield the records that start in a byte range. Ranges that partition a file yield each record exactly once."""
        offset = self._boundary(start)
        end = self._boundary(stop)
        while offset < end:
            record = self._record_at(offset) or WarcRecord(
                offset, self._next_record(offset + 1)
            )
            yield record
            offset = record.end

    def _boundary(self, offset: int) -> int:
        """Return the offset of the first confirmed top-level record at or after `offset`.

        A payload may be a nested archive whose members deflate stores verbatim. A contiguous run of such members
        cannot exceed one stored block, so a candidate is accepted if its run is longer than that or reaches EOF.
        Records skipped because they closely precede corrupt data are read by the previous split, which ends at the
        same boundary.
        """
        if offset == 0:
            return 0
        while True:
            candidate = offset = self._next_record(offset)
            while offset - candidate <= _LONGEST_STORED_BLOCK and (
                record := self._record_at(offset)
            ):
                offset = record.end
            if offset == self._size or offset - candidate > _LONGEST_STORED_BLOCK:
                return candidate

    def _next_record(self, offset: int) -> int:
        while len(chunk := self._read(offset, _INFLATE_BYTES)) >= len(_GZIP_MAGIC):
            magic_idx = chunk.find(_GZIP_MAGIC)
            if magic_idx >= 0 and self._record_at(offset + magic_idx):
                return offset + magic_idx
            offset += 1 + (
                magic_idx if magic_idx >= 0 else len(chunk) - len(_GZIP_MAGIC)
            )
        return self._size

    def _record_at(self, offset: int) -> WarcRecord | None:
        """Parse the record at `offset`, or return None if its gzip member, checksum, header or length is invalid."""
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        parts = []
        end = offset
        try:
            while not decompressor.eof and (chunk := self._read(end, _INFLATE_BYTES)):
                parts.append(decompressor.decompress(chunk))
                end += len(chunk) - len(decompressor.unused_data)
                if not b"WARC/".startswith(parts[0][:5]):
                    return None
        except zlib.error:
            return None
        raw_header, _, body = b"".join(parts).partition(_BLANK_LINE)
        headers = _parse_header_fields(raw_header)
        block = body.removesuffix(_BLANK_LINE)
        if not (
            decompressor.eof
            and _VERSION.match(raw_header)
            and headers.get("content-length") == str(len(block))
        ):
            return None
        if not headers.get("content-type", "").lower().startswith("application/http"):
            return WarcRecord(offset, end, headers, None, block)
        http_header, _, payload = block.partition(_BLANK_LINE)
        return WarcRecord(
            offset, end, headers, _parse_header_fields(http_header), payload
        )

    def _read(self, offset: int, num_bytes: int) -> bytes:
        num_bytes = min(num_bytes, self._size - offset)
        if num_bytes <= 0:
            return b""
        if (
            not self._window_start
            <= offset
            <= self._window_start + len(self._window) - num_bytes
        ):
            self._window_start, self._window = offset, self._file.read_at(
                _WINDOW_BYTES, offset
            )
        return self._window[
            offset - self._window_start : offset - self._window_start + num_bytes
        ]


def _parse_header_fields(raw_header: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding continuation lines."""
    lines = re.sub(r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
