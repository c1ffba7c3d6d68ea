"""Small made-up images and archives for the tests, written with the standard library only."""

from __future__ import annotations

import io
import struct
import tarfile
import zlib


def png(width: int, height: int, pixel, mode: str = "RGB") -> bytes:
    """A PNG whose pixel (x, y) is ``pixel(x, y)``: an (r, g, b), (r, g, b, a) or grey value."""
    colour_type, size = {"L": (0, 1), "RGB": (2, 3), "RGBA": (6, 4)}[mode]
    raw = bytearray()
    for y in range(height):
        raw.append(0)
        for x in range(width):
            value = pixel(x, y)
            raw.extend([value] if mode == "L" else value[:size])

    return _png(struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0), zlib.compress(bytes(raw)))


def _png(header: bytes, data: bytes) -> bytes:
    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", data) + chunk(b"IEND", b"")


def striped_png(width: int, height: int, greys: list[int]) -> bytes:
    """A large grey PNG of equally high stripes, compressed row by row so that it is quick to make."""
    packer = zlib.compressobj(1)
    data = b"".join(packer.compress(b"\x00" + bytes([greys[y * len(greys) // height]]) * width) for y in range(height))
    return _png(struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0), data + packer.flush())


def png_header_only(width: int, height: int) -> bytes:
    """A PNG signature and header claiming a size, with no pixel data."""
    data = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    ihdr = struct.pack(">I", len(data)) + b"IHDR" + data + struct.pack(">I", zlib.crc32(b"IHDR" + data) & 0xFFFFFFFF)
    return b"\x89PNG\r\n\x1a\n" + ihdr


def bmp(width: int, height: int, pixel) -> bytes:
    """A 24-bit bottom-up BMP."""
    row_size = (width * 3 + 3) // 4 * 4
    rows = bytearray()
    for y in reversed(range(height)):
        row = bytearray()
        for x in range(width):
            r, g, b = pixel(x, y)
            row.extend([b, g, r])
        row.extend(b"\x00" * (row_size - len(row)))
        rows.extend(row)
    header = struct.pack("<2sIHHI", b"BM", 54 + len(rows), 0, 0, 54)
    info = struct.pack("<IiiHHIIiiII", 40, width, height, 1, 24, 0, len(rows), 2835, 2835, 0, 0)
    return header + info + bytes(rows)


def flat(colour):
    return lambda x, y: colour


def tar_bytes(members: list[tuple[str, bytes]], closed: bool = True) -> bytes:
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w", format=tarfile.GNU_FORMAT) as tar:
        for name, data in members:
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    data = out.getvalue()
    if closed:
        return data
    end = 0
    for name, payload in members:
        end += 512 * (1 + (len(name.encode()) > 100) * (1 + (len(name.encode()) + 511) // 512))
        end += (len(payload) + 511) // 512 * 512
    return data[:end]
