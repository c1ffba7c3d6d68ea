"""Archives larger than a task's share are written and read in slices, and stay one ordinary archive."""

import os

import pytest
from pyspark.sql import functions as F

from shardloom.operators import samples as placing
from shardloom.operators.samples import route_to_shards
from shardloom.session import prepare
from shardloom.sources import fs, tar, webdataset
from shardloom.sources.webdataset import read_webdataset, write_webdataset, written_archive_checks


def _samples(spark, n, shards):
    key = F.format_string("%036d", "id")
    members = F.create_map(F.lit("image"), F.encode(F.repeat(F.lit("x"), F.col("id").cast("int") + 500), "UTF-8"), F.lit("record"), F.encode(key, "UTF-8"))
    rows = spark.range(n).select(F.lit("").alias("split"), key.alias("sample_key"), members.alias("members"), (F.col("id") % shards).cast("int").alias("shard"))
    return rows.withColumn("order_hash", F.md5("sample_key")).withColumn("size", F.lit(2560))


def _read(path):
    return {name: fs.read_bytes(os.path.join(path, name)) for name in os.listdir(path) if name.startswith("output")}


@pytest.mark.parametrize("compression", [None, "gzip", "bzip2", "zstd", "deflate"])
@pytest.mark.parametrize("in_parts", [True, False])
def test_slices_give_the_archive_of_a_single_task(spark, scratch, monkeypatch, compression, in_parts):
    prepare(spark)
    samples = _samples(spark, 300, 2)
    whole, sliced = os.path.join(scratch, "whole"), os.path.join(scratch, "sliced")
    write_webdataset(route_to_shards(samples, {"": 2}), whole, {"": 2}, compression=compression)
    monkeypatch.setattr(placing, "TASK_BYTES", 50_000)
    monkeypatch.setattr(fs, "fills_in_parts", lambda path: in_parts)
    routed = route_to_shards(samples, {"": 2}, sizes=samples)
    per_task = routed.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) == 16 and max(r["count"] for r in per_task) < 40
    summary = write_webdataset(routed, sliced, {"": 2}, compression=compression)
    assert summary["samples"] == 300 and not os.path.exists(os.path.join(sliced, "_temporary"))

    unpacked = [{name: tar.decompress(data, compression) for name, data in _read(path).items()} for path in (whole, sliced)]
    assert unpacked[0] == unpacked[1] and len(unpacked[0]) == 2
    assert all(r["finished"] and not r["truncated"] and r["members"] == 300 for r in written_archive_checks(spark, sliced).collect())
    found = read_webdataset(spark, sliced)
    assert found.rdd.getNumPartitions() == (2 if compression == "deflate" else 16)
    assert sorted(found.collect()) == sorted(read_webdataset(spark, whole).collect())


def test_slices_of_an_archive_are_checked_by_several_tasks(spark, scratch, monkeypatch):
    prepare(spark)
    samples = _samples(spark, 300, 1)
    monkeypatch.setattr(placing, "TASK_BYTES", 50_000)
    write_webdataset(route_to_shards(samples, {"": 1}, sizes=samples), scratch, {"": 1})
    read = []
    scan = webdataset._scan_tasks
    monkeypatch.setattr(webdataset, "_scan_tasks", lambda *listed: read.extend(scan(*listed)) or scan(*listed))
    columns = ("archive", "members", "finished", "truncated", "incomplete_samples")
    name = "output-00000-of-00001.tar"
    assert written_archive_checks(spark, scratch).select(*columns).collect() == [(name, 300 * 2, True, False, 0)]
    assert len(read) == 16 and all(len(task) == 1 for task in read)

    # An archive that lost its end, and one with a slice overwritten, are not finished.
    data = fs.read_bytes(os.path.join(scratch, name))
    _, start, length = read[3][0]
    for damaged in (data[:start] + b"x" * length + data[start + length :], data[:start] + bytes(length) + data[start + length :]):
        fs.write_bytes(os.path.join(scratch, name), damaged)
        assert [r["finished"] for r in written_archive_checks(spark, scratch).collect()] == [False]


def test_many_small_archives_share_tasks(spark, scratch):
    prepare(spark)
    samples = _samples(spark, 900, 300)
    routed = route_to_shards(samples, {"": 300}, sizes=samples)
    assert routed.rdd.getNumPartitions() <= 5 * spark.sparkContext.defaultParallelism
    assert write_webdataset(routed, scratch, {"": 300})["per_file"] == {f"output-{i:05d}-of-00300.tar": 3 for i in range(300)}
    found = read_webdataset(spark, scratch)
    assert found.rdd.getNumPartitions() <= 2 * webdataset.SCAN_TASKS and found.count() == 1800


def test_written_members_are_not_kept_in_memory():
    import tracemalloc

    class Sink:
        def write(self, data):
            pass

        def close(self):
            pass

    writer = tar.ArchiveWriter(Sink(), None)
    tracemalloc.start()
    try:
        for i in range(20_000):
            writer.add_sample(f"{i:036d}", [("image", b"x"), ("record", b"{}")])
        assert tracemalloc.get_traced_memory()[0] < 1_000_000
    finally:
        tracemalloc.stop()
