"""Reading archives by an index of byte positions. The archives are made up for the tests."""

import os

from imagedata import tar_bytes
from shardloom.session import prepare
from shardloom.sources import archive_index, fs
from shardloom.sources.archive_index import index_archives, read_index, read_members_at
from shardloom.sources.tar import empty_archive


def test_many_tasks_read_one_archive(spark, scratch, monkeypatch):
    prepare(spark)
    monkeypatch.setattr(archive_index, "RANGE_BYTES", 4096)
    long_name = "k" * 130
    members = [(f"{i}.image", bytes([i]) * (i * 37)) for i in range(40)] + [(f"{long_name}.record", b"{}"), ("last", b"")]
    data = tar_bytes(members)
    for name, content in {"train/a.tar": data, "b.wds": data[:5000], "empty.tar": empty_archive(None), "c.tar.gz": b"", "_temporary/d.tar": data}.items():
        fs.write_bytes(os.path.join(scratch, name), content)
    assert index_archives(spark, scratch) == 3 and fs.read_bytes(os.path.join(scratch, "train/a.tar")) == data
    assert sorted(name for name, _ in fs.list_files(os.path.join(scratch, "_index"))) == ["b.wds.parquet", "empty.tar.parquet", "train/a.tar.parquet"]

    found = read_members_at(read_index(spark, scratch).where("archive = 'train/a.tar'"), scratch)
    rows = sorted(found.collect(), key=lambda r: r["data_offset"])
    assert [(r["member_name"], bytes(r["data"])) for r in rows] == members
    assert all(data[r["data_offset"] :][: r["member_bytes"]] == r["data"] for r in rows) and rows[40]["sample_key"] == long_name
    assert found.rdd.mapPartitions(lambda part: [1 for _ in [next(part, None)] if _]).count() > 1
    one = read_members_at(read_index(spark, scratch).where("archive = 'b.wds' AND member_name = '3.image'"), scratch).collect()
    assert [bytes(r["data"]) for r in one] == [members[3][1]]


def test_nothing_to_index(spark, scratch):
    assert index_archives(spark, scratch) == 0 and read_index(spark, scratch).count() == 0
