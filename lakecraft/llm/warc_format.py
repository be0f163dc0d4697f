"""Records of WARC 1.1 archives: building them, and reading them headers first."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP, HAS_EXTRA = b"\x1f\x8b\x08", 4
CHUNK = 1 << 16


def clean(value: str) -> str:
    """A header value must stay on its line."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


def build(headers: dict[str, str | None], http: dict[str, str | int], payload: bytes) -> bytes:
    """One record whose block is an HTTP response. Headers without a value are left out."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in http.items())
    block = f"HTTP/1.1 200 OK\r\n{lines}\r\n".encode() + payload
    fields = {**headers, "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {clean(value)}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n"


def gzipped(record: bytes, level: int) -> bytes:
    """The record as a gzip member of its own, which names its compressed size so that readers can step over it."""
    packer = zlib.compressobj(level, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = packer.compress(record) + packer.flush()
    size = 10 + 2 + 12 + len(body) + 8
    extra = b"sl" + struct.pack("<HII", 8, size & 0xFFFFFFFF, len(record) & 0xFFFFFFFF)
    return (GZIP + struct.pack("<BIBBH", HAS_EXTRA, 0, 0, 255, len(extra)) + extra + body
            + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF))


def parse_head(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; a line that begins with white space continues the one before."""
    fields: dict[str, str] = {}
    name = ""
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        if line[:1] in (" ", "\t") and name:
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


class Record:
    """A record whose headers are read; its block is read only when asked for."""

    def __init__(self, headers: dict[str, str], source: Member | Plain, started: bytes):
        self.headers, self._source, self._started = headers, source, started

    def block(self) -> bytes:
        length = int(self.headers.get("content-length", 0))
        parts, have = [self._started], len(self._started)
        while have < length and (more := self._source.read()):
            parts.append(more)
            have += len(more)
        data = b"".join(parts)
        if len(data) < length:
            raise EOFError(f"record {self.headers.get('warc-record-id')} ends after {len(data)} of {length} bytes")
        return data[:length]


class Member:
    """One gzip member of a file, inflated as far as it is read."""

    def __init__(self, file: BinaryIO, start: int):
        self.file, self.start = file, start
        file.seek(start)
        self.pending = file.read(CHUNK)
        self.inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        self.known_size = 0
        if self.pending[:3] == GZIP and self.pending[3] & HAS_EXTRA and self.pending[12:14] == b"sl" and len(self.pending) >= 24:
            self.known_size = struct.unpack("<I", self.pending[16:20])[0]

    def read(self) -> bytes:
        """Some more of the content; nothing at its end."""
        while not self.inflater.eof:
            if not self.pending:
                self.pending = self.file.read(CHUNK)
                if not self.pending:
                    raise EOFError("the file ends within a record")
            out = self.inflater.decompress(self.pending, CHUNK)
            self.pending = self.inflater.unconsumed_tail
            if out:
                return out
        return b""

    def end(self, headers: dict[str, str]) -> int:
        # Sizes from 4 GB on do not fit the size field, nor do they matter: such members are inflated.
        if self.known_size and int(headers.get("content-length", 0)) < 1 << 31:
            return self.start + self.known_size
        while self.read():
            pass
        return self.file.tell() - len(self.inflater.unused_data)


class Plain:
    """The rest of an uncompressed file from one record on."""

    def __init__(self, file: BinaryIO, start: int):
        self.file, self.start, self.head_size = file, start, 0
        file.seek(start)

    def read(self) -> bytes:
        return self.file.read(CHUNK)

    def end(self, headers: dict[str, str]) -> int:
        return self.start + self.head_size + int(headers.get("content-length", 0)) + 4


def records(file: BinaryIO) -> Iterator[Record]:
    """The records of an open archive in order. Blocks that nobody asks for are skipped."""
    at, size = 0, file.seek(0, 2)
    while at < size:
        file.seek(at)
        source = Member(file, at) if file.read(3) == GZIP else Plain(file, at)
        head = b""
        while b"\r\n\r\n" not in head and (more := source.read()):
            head += more
        if not head.strip():
            return
        head, found, started = head.partition(b"\r\n\r\n")
        if not head.startswith(b"WARC/") or not found:
            raise ValueError(f"no WARC record at byte {at}")
        if isinstance(source, Plain):
            source.head_size = len(head) + 4
        record = Record(parse_head(head), source, started)
        yield record
        at = source.end(record.headers)
