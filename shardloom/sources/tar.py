"""Tar archive helpers for WebDataset shards.

Writing uses the standard library's ``tarfile`` in GNU format, so names over 100 bytes round-trip.
Reading uses a small tolerant scanner instead, because published shards may lack their
end-of-archive blocks or stop inside a member, and the scan must report that rather than fail.
"""

from __future__ import annotations

import bz2
import dataclasses
import gzip
import hashlib
import io
import tarfile
import zlib
from collections.abc import Iterator

BLOCK = 512
_ZERO_BLOCK = bytes(BLOCK)
_READ_CHUNK = 1 << 20

# File-name endings of whole-archive compression, and how to undo them.
COMPRESSED_SUFFIXES = (".gz", ".bz2", ".zst", ".deflate")


@dataclasses.dataclass
class Member:
    name: str
    size: int
    md5: str
    data: bytes | None
    offset: int = 0  # position of the data's first byte in the uncompressed archive


@dataclasses.dataclass
class ScanResult:
    members: int = 0
    finished: bool = False
    truncated: bool = False


def compression_of(name: str) -> str | None:
    lower = name.lower()
    if lower.endswith(".gz"):
        return "gzip"
    if lower.endswith(".bz2"):
        return "bzip2"
    if lower.endswith(".zst"):
        return "zstd"
    if lower.endswith(".deflate"):
        return "deflate"
    return None


def decompress(data: bytes, compression: str | None) -> bytes:
    """Undoes whole-file compression; a stream cut short yields what could be decoded."""
    if compression is None:
        return data
    if compression == "gzip":
        out = io.BytesIO()
        rest = data
        while rest:
            d = zlib.decompressobj(16 + zlib.MAX_WBITS)
            try:
                out.write(d.decompress(rest))
            except zlib.error:
                break
            rest = d.unused_data if d.eof else b""
        return out.getvalue()
    if compression == "bzip2":
        out = io.BytesIO()
        rest = data
        while rest:
            d = bz2.BZ2Decompressor()
            try:
                out.write(d.decompress(rest))
            except (OSError, EOFError):
                break
            rest = d.unused_data if d.eof else b""
        return out.getvalue()
    if compression == "zstd":
        import zstandard

        reader = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True)
        out = io.BytesIO()
        try:
            while chunk := reader.read(_READ_CHUNK):
                out.write(chunk)
        except zstandard.ZstdError:
            pass
        return out.getvalue()
    if compression == "deflate":
        d = zlib.decompressobj()
        try:
            return d.decompress(data)
        except zlib.error:
            return b""
    raise ValueError(f"unknown compression {compression!r}")


def _octal(field: bytes) -> int:
    if field and field[0] & 0x80:
        # GNU base-256 encoding for large sizes.
        value = field[0] & 0x3F
        for b in field[1:]:
            value = (value << 8) | b
        return value
    text = field.replace(b"\x00", b" ").strip()
    return int(text, 8) if text else 0


def _header_ok(block: bytes) -> bool:
    stored = block[148:156]
    try:
        expected = _octal(stored)
    except ValueError:
        return False
    total = sum(block[:148]) + 8 * 32 + sum(block[156:])
    return total == expected


def _cstr(field: bytes) -> str:
    return field.split(b"\x00", 1)[0].decode("utf-8", "surrogateescape")


def _pax_path(data: bytes) -> str | None:
    pos = 0
    found = None
    while pos < len(data):
        space = data.find(b" ", pos)
        if space < 0:
            break
        length = int(data[pos:space])
        record = data[space + 1 : pos + length - 1]
        key, _, value = record.partition(b"=")
        if key == b"path":
            found = value.decode("utf-8", "surrogateescape")
        pos += length
    return found


class _Deflated:
    """A readable zlib stream."""

    def __init__(self, raw):
        self._raw = raw
        self._z = zlib.decompressobj()
        self._buf = b""

    def read(self, n: int) -> bytes:
        while len(self._buf) < n and not self._z.eof:
            chunk = self._raw.read(_READ_CHUNK)
            if not chunk:
                self._buf += self._z.flush()
                break
            self._buf += self._z.decompress(chunk)
        out, self._buf = self._buf[:n], self._buf[n:]
        return out


def open_decompressed(raw, compression: str | None):
    """A readable stream of the archive inside ``raw``, undoing whole-file compression."""
    if compression is None:
        return raw
    if compression == "gzip":
        return gzip.GzipFile(fileobj=raw, mode="rb")
    if compression == "bzip2":
        return bz2.BZ2File(raw, mode="rb")
    if compression == "zstd":
        import zstandard

        return zstandard.ZstdDecompressor().stream_reader(raw, read_across_frames=True)
    if compression == "deflate":
        return _Deflated(raw)
    raise ValueError(f"unknown compression {compression!r}")


class StorageError(Exception):
    """The storage failed while an archive was read, which says nothing about the archive itself."""


class _Stored:
    """A stream from storage whose own errors cannot be taken for damage inside the archive."""

    def __init__(self, raw):
        self._raw = raw

    def read(self, n: int = -1) -> bytes:
        try:
            return self._raw.read(n)
        except OSError as error:
            raise StorageError(str(error)) from error

    def __getattr__(self, name):
        return getattr(self._raw, name)


def _read(stream, n: int) -> bytes:
    """Up to n bytes; fewer only at the end of the stream, or where a compressed stream breaks off."""
    chunks = []
    got = 0
    while got < n:
        try:
            chunk = stream.read(n - got)
        except (EOFError, OSError, zlib.error, ValueError):
            chunk = b""
        except Exception as e:
            if type(e).__name__ == "ZstdError":
                chunk = b""
            else:
                raise
        if not chunk:
            break
        chunks.append(chunk)
        got += len(chunk)
    return b"".join(chunks)


def scan_stream(stream, with_data: bool, result: ScanResult | None = None) -> Iterator[Member]:
    """Yields every complete regular-file member of an uncompressed tar stream, reading it once,
    front to back, so archives of any size are scanned in bounded memory (plus one member's data
    when ``with_data``).

    ``result`` receives the archive-level findings: how many members were complete, whether two
    zero blocks follow the last member, and whether the last member was cut short.
    """
    result = result if result is not None else ScanResult()
    long_name: str | None = None
    pax_name: str | None = None
    at = 0
    while True:
        block = _read(stream, BLOCK)
        if not block:
            return
        if len(block) < BLOCK:
            result.truncated = any(block)
            return
        if block == _ZERO_BLOCK:
            result.finished = _read(stream, BLOCK) == _ZERO_BLOCK
            return
        if not _header_ok(block):
            result.truncated = True
            return
        size = _octal(block[124:136])
        offset = at + BLOCK
        at = offset + size + (-size) % BLOCK
        kind = block[156:157]
        name = _cstr(block[0:100])
        if block[257:263] == b"ustar\x00":
            prefix = _cstr(block[345:500])
            if prefix:
                name = f"{prefix}/{name}"
        regular = kind in (b"0", b"\x00", b"7")
        keep = with_data or kind in (b"L", b"x")
        digest = hashlib.md5()
        parts = []
        remaining = size
        while remaining > 0:
            chunk = _read(stream, min(remaining, _READ_CHUNK))
            if not chunk:
                break
            digest.update(chunk)
            if keep:
                parts.append(chunk)
            remaining -= len(chunk)
        if remaining > 0:
            result.truncated = True
            return
        _read(stream, (-size) % BLOCK)
        data = b"".join(parts) if keep else None
        if kind == b"L":
            long_name = _cstr(data)
            continue
        if kind == b"x":
            pax_name = _pax_path(data)
            continue
        if not regular:
            if kind not in (b"g", b"K"):
                long_name = pax_name = None
            continue
        name = pax_name or long_name or name
        long_name = pax_name = None
        result.members += 1
        yield Member(name, size, digest.hexdigest(), data if with_data else None, offset)


def scan(buf: bytes, with_data: bool, result: ScanResult | None = None) -> Iterator[Member]:
    """``scan_stream`` over an uncompressed tar image held in memory."""
    return scan_stream(io.BytesIO(buf), with_data, result)


def archive_members(name: str, content: bytes, with_data: bool, result: ScanResult | None = None) -> Iterator[Member]:
    """Members of one stored archive, decompressing it first when its name says so."""
    return scan_stream(open_decompressed(io.BytesIO(content), compression_of(name)), with_data, result)


def file_members(name: str, stream, with_data: bool, result: ScanResult | None = None) -> Iterator[Member]:
    """Members of an archive read from an open binary stream, decompressing by its name. Only damage
    inside the archive ends the scan early; a failing storage raises ``StorageError``."""
    return scan_stream(open_decompressed(_Stored(stream), compression_of(name)), with_data, result)


def split_member_name(name: str) -> tuple[str, str]:
    """The sample key is the member name up to its first '.', the extension the rest."""
    dot = name.find(".")
    if dot < 0:
        return name, ""
    return name[:dot], name[dot + 1 :]


class _RawDeflate:
    def __init__(self, raw):
        self._raw = raw
        self._z = zlib.compressobj()

    def write(self, data):
        self._raw.write(self._z.compress(data))

    def close(self):
        self._raw.write(self._z.flush())
        self._raw.close()


class _ZstdStream:
    def __init__(self, raw):
        import zstandard

        self._raw = raw
        self._w = zstandard.ZstdCompressor().stream_writer(raw, closefd=False)

    def write(self, data):
        self._w.write(data)

    def close(self):
        self._w.close()
        self._raw.close()


def compressing_stream(raw, compression: str | None):
    """Wraps a binary output stream so that the whole archive is compressed as one stream."""
    if compression is None:
        return raw
    if compression == "gzip":
        return _Closing(gzip.GzipFile(filename="", mode="wb", fileobj=raw, mtime=0), raw)
    if compression == "bzip2":
        return _Closing(bz2.BZ2File(raw, mode="wb"), raw)
    if compression == "zstd":
        return _ZstdStream(raw)
    if compression == "deflate":
        return _RawDeflate(raw)
    raise ValueError(f"unknown compression {compression!r}")


class _Closing:
    def __init__(self, inner, raw):
        self._inner = inner
        self._raw = raw

    def write(self, data):
        self._inner.write(data)

    def close(self):
        self._inner.close()
        self._raw.close()


class ArchiveWriter:
    """Appends samples to one closed-on-exit tar stream; member timestamps and owners are zeroed
    so that the same samples always give the same bytes.

    Nothing is kept of a written member, so memory does not grow with the archive. With ``ends=False`` the
    stream is a slice of an archive, to which more slices or ``archive_end`` can be appended.
    """

    def __init__(self, raw, compression: str | None, ends: bool = True):
        self._stream = compressing_stream(raw, compression)
        self._ends = ends
        self.samples = 0
        self.members = 0
        self.length = 0  # bytes before compression

    def add_member(self, name: str, data: bytes | None) -> None:
        data = data if data is not None else b""
        info = tarfile.TarInfo(name)
        info.size = len(data)
        info.mtime = 0
        info.mode = 0o644
        info.uid = info.gid = 0
        info.uname = info.gname = ""
        header = info.tobuf(tarfile.GNU_FORMAT, "utf-8", "surrogateescape")
        self._write(b"".join((header, data, bytes(-len(data) % BLOCK))))
        self.members += 1

    def _write(self, data: bytes) -> None:
        self._stream.write(data)
        self.length += len(data)

    def add_sample(self, key: str, members: list[tuple[str, bytes]]) -> None:
        """Adds the members ``<key>.<ext>`` of one sample, adjacent and sorted by name."""
        for ext, data in sorted(members, key=lambda m: m[0]):
            self.add_member(f"{key}.{ext}" if ext else key, data)
        self.samples += 1

    def close(self) -> None:
        if self._ends:
            # Two empty blocks end an archive, and the whole is filled up to full records.
            self._write(bytes(2 * BLOCK + -(self.length + 2 * BLOCK) % tarfile.RECORDSIZE))
        self._stream.close()


def archive_end(length: int, compression: str | None) -> bytes:
    """What closes an archive whose slices are ``length`` bytes long before compression."""
    out = io.BytesIO()

    class _Keep:
        def write(self, data):
            out.write(data)

        def close(self):
            pass

    writer = ArchiveWriter(_Keep(), compression)
    writer.length = length
    writer.close()
    return out.getvalue()


def empty_archive(compression: str | None) -> bytes:
    return archive_end(0, compression)
