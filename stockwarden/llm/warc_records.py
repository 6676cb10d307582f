"""Encode and parse WARC 1.1 records (ISO 28500): named header fields followed by a block of a declared length.

A compressed archive has one gzip member per record. We store each member's length in the gzip header's
`sl` (skip length) field, as some crawlers do, so a reader can skip a record without decompressing it.
"""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_VERSION_LINE = b"WARC/1.1\r\n"
_RECORD_END = b"\r\n\r\n"
_MAX_LINE_BYTES = 1 << 24
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
_FIELD_NAME = re.compile(r"[A-Za-z0-9!#$%&'*+.^_`|~-]+")

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with only an extra field, whose single `sl` subfield holds the member and record lengths.
_MEMBER_START = _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_TWO_NUMBERS = struct.Struct("<II")
_MEMBER_HEADER_BYTES = len(_MEMBER_START) + _TWO_NUMBERS.size
_HEADER_BUFFER_BYTES = 512
_READ_BYTES = 1 << 14


class WarcError(ValueError):
    """Raised when an archive is corrupt or a record cannot be written."""


def encode_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialise a record. Control characters in values are percent-encoded to prevent header injection."""
    lines = []
    for name, value in {**fields, "Content-Length": str(len(block))}.items():
        if not _FIELD_NAME.fullmatch(name):
            raise WarcError(f"{name!r} is not a valid field name.")
        lines.append(
            f"{name}: {_CONTROL_CHARACTER.sub(lambda match: f'%{ord(match[0]):02X}', value)}\r\n"
        )
    return b"".join(
        [_VERSION_LINE, "".join(lines).encode(), b"\r\n", block, _RECORD_END]
    )


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member whose header stores the member's length."""
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    lengths = _TWO_NUMBERS.pack(
        _MEMBER_HEADER_BYTES + len(compressed) + _TWO_NUMBERS.size, len(record)
    )
    return b"".join(
        [
            _MEMBER_START,
            lengths,
            compressed,
            _TWO_NUMBERS.pack(zlib.crc32(record), len(record)),
        ]
    )


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses the gzip member at the file's current position."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(_READ_BYTES)
            if decompressed := self._inflater.decompress(compressed, len(buffer)):
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not compressed:
                raise WarcError("The archive ends inside a record.")
        return 0


class Record:
    """A WARC record with parsed header `fields`, keyed by lower-case name, and a block that is read on demand."""

    def __init__(self, fields: dict[str, str], stream: BinaryIO) -> None:
        if not fields.get("content-length", "").isdecimal():
            raise WarcError("A record has no valid Content-Length.")
        self.fields = fields
        self._stream = stream
        self._unread = int(fields["content-length"])

    @classmethod
    def parse(cls, stream: BinaryIO) -> "Record | None":
        """Parse the next record's header and return the record, or None at EOF."""
        while (line := stream.readline(_MAX_LINE_BYTES)).isspace():
            continue
        if not line:
            return None
        if not line.startswith(b"WARC/"):
            raise WarcError(f"Expected a record but found {line[:40]!r}.")
        fields, name = {}, None
        while (
            header_line := stream.readline(_MAX_LINE_BYTES)
            .decode(errors="replace")
            .rstrip("\r\n")
        ):
            if name and header_line[0] in " \t":
                fields[name] += " " + header_line.strip(" \t")
            else:
                name, _, value = header_line.partition(":")
                name, value = name.lower(), value.strip(" \t")
                fields[name] = f"{fields[name]}, {value}" if name in fields else value
        return cls(fields, stream)

    def read_block(self) -> bytes:
        """Read the content block. It can only be read once, and only before the next record is parsed."""
        block = self._stream.read(self._unread)
        if len(block) < self._unread:
            raise WarcError("The archive ends inside a record.")
        self._unread = 0
        return block

    def skip_block(self) -> None:
        """Seek past the block if it has not been read."""
        if self._unread:
            self._stream.seek(self._unread - 1, io.SEEK_CUR)
            self._unread = 1
            self.read_block()


def iter_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable plain or compressed archive, skipping blocks the caller does not read."""
    position = 0
    while (header := file.read(_MEMBER_HEADER_BYTES)).startswith(_MEMBER_START) and len(
        header
    ) == _MEMBER_HEADER_BYTES:
        file.seek(position)
        yield Record.parse(
            io.BufferedReader(_GzipMemberReader(file), _HEADER_BUFFER_BYTES)
        )
        position += max(
            _TWO_NUMBERS.unpack_from(header, len(_MEMBER_START))[0],
            _MEMBER_HEADER_BYTES,
        )
        file.seek(position - 1)
        if not file.read(1):
            raise WarcError("The archive ends inside a record.")
    file.seek(position)
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if header.startswith(_GZIP_MAGIC)
        else file
    )
    while record := Record.parse(stream):
        yield record
        record.skip_block()
