"""Image jobs over the stored file table, checked against independent Python header reads."""

import os

import struct

import pyarrow.parquet as pq

from testsupport import data_root
from shardloom import jobs


def _header_size(b: bytes):
    if b[:3] == b"\xff\xd8\xff":
        i = 2
        while i + 3 < len(b):
            if b[i] != 0xFF:
                return None
            marker = b[i + 1]
            if marker == 0xFF:
                i += 1
                continue
            if marker == 0x01 or 0xD0 <= marker <= 0xD8:
                i += 2
                continue
            if marker in (0xD9, 0xDA):
                return None
            length = struct.unpack(">H", b[i + 2 : i + 4])[0]
            if 0xC0 <= marker <= 0xCF and marker not in (0xC4, 0xC8, 0xCC):
                h, w = struct.unpack(">HH", b[i + 5 : i + 9])
                return w, h
            i += 2 + length
        return None
    if b[:8] == b"\x89PNG\r\n\x1a\n" and b[12:16] == b"IHDR":
        return struct.unpack(">II", b[16:24])
    if b[:2] == b"BM" and len(b) >= 26:
        w, h = struct.unpack("<ii", b[18:26])
        return abs(w), abs(h)
    if b[:6] in (b"GIF87a", b"GIF89a"):
        return struct.unpack("<HH", b[6:10])
    return None


def _stored(folder: str):
    return pq.read_table(str(data_root() / folder / "image_files.parquet"), columns=["path", "content"]).to_pylist()


def test_header_sizes_match_an_independent_parse(spark, sf01):
    expected = {r["path"]: _header_size(r["content"]) for r in _stored("sf0.01")}
    got = {r["path"]: (None if r["width"] is None else (r["width"], r["height"])) for r in jobs.image_dimensions(spark, sf01).collect()}
    assert got == expected


def test_letterbox_boxes_follow_the_header_sizes(spark, sf01):
    sizes = {r["path"]: _header_size(r["content"]) for r in _stored("sf0.01")}
    rows = jobs.letterbox_boxes(spark, sf01).collect()
    assert {r["path"] for r in rows} == {p for p, s in sizes.items() if s is not None}
    for r in rows:
        w, h = sizes[r["path"]]
        if h * 200 < w * 100:
            bw, bh = 200, h * 200 // w
        else:
            bw, bh = w * 100 // h, 100
        assert (r["box_width"], r["box_height"], r["box_x"], r["box_y"]) == (bw, bh, (200 - bw) // 2, (100 - bh) // 2)
        assert r["rejected"] == (bw == 0 or bh == 0)


def test_thin_rejects_are_the_zero_box_rows(spark, sf01):
    sizes = {r["path"]: _header_size(r["content"]) for r in _stored("sf0.01")}
    manifest = pq.read_table(str(data_root() / "sf0.01" / "manifest.parquet"), columns=["path"]).to_pylist()
    expected = 0
    for row in manifest:
        size = sizes.get(row["path"])
        if size:
            w, h = size
            expected += ((h * 224) // w == 0) if h < w else ((w * 224) // h == 0)
    assert jobs.thin_image_rejects(spark, sf01).count() == expected


def test_size_quantiles_lie_within_one_percent_of_rank(spark, sf01):
    import math

    stored = _stored("sf0.01")
    values = {
        "bytes": sorted(len(r["content"]) for r in stored),
        "width": sorted(s[0] for s in map(_header_size, (r["content"] for r in stored)) if s),
        "height": sorted(s[1] for s in map(_header_size, (r["content"] for r in stored)) if s),
    }
    rows = {r["measure"]: r for r in jobs.image_size_quantiles(spark, sf01).collect()}
    assert set(rows) == set(values)
    for measure, vals in values.items():
        n = len(vals)
        assert rows[measure]["n"] == n
        for pct, col in ((25, "p25"), (50, "p50"), (75, "p75"), (99, "p99")):
            target = math.ceil(pct / 100 * n)
            got = rows[measure][col]
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_distinct_estimates_within_two_percent(spark):
    from collections import defaultdict

    for folder in ("sf0.01", "sf0.1"):
        manifest = pq.read_table(str(data_root() / folder / "manifest.parquet"), columns=["source", "path", "image_id", "label_index"]).to_pylist()
        exact = defaultdict(lambda: [0, set(), set(), set()])
        for r in manifest:
            e = exact[r["source"]]
            e[0] += 1
            for i, col in ((1, "path"), (2, "image_id"), (3, "label_index")):
                if r[col] is not None:
                    e[i].add(r[col])
        rows = {r["source"]: r for r in jobs.approx_distinct_images(spark, str(data_root() / folder)).collect()}
        assert set(rows) == set(exact)
        for source, (n, paths, ids, labels) in exact.items():
            row = rows[source]
            assert row["rows"] == n
            for got, want in ((row["paths"], len(paths)), (row["image_ids"], len(ids)), (row["labels"], len(labels))):
                assert abs(got - want) <= 0.02 * want


def test_only_a_missing_file_counts_as_missing(scratch):
    from shardloom.sources import fs

    present = os.path.join(scratch, "present.jpg")
    open(present, "wb").write(b"x")
    assert fs.is_file(present) and not fs.is_file(present + ".missing") and not fs.is_file(scratch)
    assert not fs.is_file(os.path.join(scratch, "n" * 300))
