import dataclasses
import gzip
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from imagedata import flat, png
from shardloom.config import BuildConfig
from shardloom.operators.samples import route_to_shards
from shardloom.operators.sampling import shard_of
from shardloom.plans.build import build_dataset, read_samples
from shardloom.session import prepare
from shardloom.sources import tar
from shardloom.sources.webdataset import read_webdataset, write_webdataset


def _samples(spark, n, shards, split=""):
    rows = [(split, f"{i:036d}", {"image": bytes([i % 256]) * i, "record": json.dumps({"i": i}).encode()}) for i in range(n)]
    df = spark.createDataFrame(rows, "split string, sample_key string, members map<string, binary>")
    return df.withColumn("shard", shard_of(F.col("sample_key"), F.lit(shards))).withColumn("order_hash", F.md5("sample_key"))


def _archives(path):
    out = {}
    for root, _, names in os.walk(path):
        for name in names:
            rel = os.path.relpath(os.path.join(root, name), path)
            if not rel.startswith("_"):
                with open(os.path.join(root, name), "rb") as f:
                    out[rel] = f.read()
    return out


@pytest.mark.parametrize("n", [0, 3])
def test_exact_shard_count_with_empty_shards(spark, scratch, n):
    prepare(spark)
    summary = write_webdataset(route_to_shards(_samples(spark, n, 5), {"": 5}), scratch, {"": 5})
    files = _archives(scratch)
    assert sorted(files) == [f"output-{i:05d}-of-00005.tar" for i in range(5)]
    for data in files.values():
        result = tar.ScanResult()
        list(tar.scan(data, False, result))
        assert result.finished
    assert summary["samples"] == n
    assert not os.path.exists(os.path.join(scratch, "_temporary"))


def test_compression_and_suffix_names(spark, scratch):
    prepare(spark)
    write_webdataset(route_to_shards(_samples(spark, 4, 1), {"": 1}), scratch, {"": 1}, compression="gzip", suffix=".wds")
    files = _archives(scratch)
    assert list(files) == ["output-00000-of-00001.wds.gz"]
    result = tar.ScanResult()
    assert len(list(tar.scan(gzip.decompress(files["output-00000-of-00001.wds.gz"]), False, result))) == 8
    assert result.finished
    members = read_webdataset(spark, scratch).collect()
    assert len(members) == 8


def test_rerun_replaces_without_duplicates(spark, scratch):
    prepare(spark)
    for _ in range(2):
        write_webdataset(route_to_shards(_samples(spark, 6, 2, "train"), {"train": 2}), scratch, {"train": 2})
    members = read_webdataset(spark, scratch).collect()
    assert Counter(m["sample_key"] for m in members) == Counter({f"{i:036d}": 2 for i in range(6)})


def test_retried_task_leaves_no_duplicates(spark, scratch):
    prepare(spark)

    def fail_first_attempt(batches):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        if ctx.partitionId() == 0 and ctx.attemptNumber() == 0:
            raise RuntimeError("made-up failure for the test")
        yield from batches

    samples = route_to_shards(_samples(spark, 20, 2), {"": 2})
    flaky = samples.mapInArrow(fail_first_attempt, samples.schema)
    write_webdataset(flaky, scratch, {"": 2})
    keys = [m["sample_key"] for m in read_webdataset(spark, scratch).where("extension = 'image'").collect()]
    assert sorted(keys) == sorted(f"{i:036d}" for i in range(20))
    assert not os.path.exists(os.path.join(scratch, "_temporary"))


def _build_inputs(spark):
    # A made-up manifest and storage: good images, a missing file, a null path, text, a thin image.
    files = [
        ("img/a.png", png(60, 30, flat((255, 0, 0)))),
        ("img/b.png", png(20, 40, flat((0, 255, 0)))),
        ("img/c.png", png(50, 50, flat((0, 0, 255)))),
        ("img/text.jpg", b"not an image"),
        ("img/thin.png", png(300, 1, flat((9, 9, 9)))),
    ]
    manifest = [
        ("red", "img/a.png", 0), ("red", "img/a.png", 0), ("green", "img/b.png", 1), ("blue", "img/c.png", 2),
        ("x", "img/missing.png", 3), ("y", None, 4), ("z", "img/text.jpg", 5), ("w", "img/thin.png", 6),
        (None, "img/c.png", None),
    ] * 5
    return (
        spark.createDataFrame(manifest, "label string, path string, label_index bigint"),
        spark.createDataFrame(files, "path string, content binary"),
    )


def test_split_build_writes_and_rejects_every_row(spark, scratch):
    prepare(spark)
    manifest, files = _build_inputs(spark)
    config = BuildConfig(output_dir=scratch, train_shards=4, valid_shards=1, test_shards=1, image_size=32)
    result = build_dataset(manifest, files, config)
    assert result.written_total + result.rejected == manifest.count()
    assert result.rejected == 4 * 5
    archives = _archives(scratch)
    assert sum(1 for a in archives if a.startswith("train/")) == 4
    assert sum(1 for a in archives if a.startswith("valid/")) == 1 and sum(1 for a in archives if a.startswith("test/")) == 1
    samples = read_samples(spark, scratch).collect()
    assert len(samples) == result.written_total and len({s["sample_key"] for s in samples}) == len(samples)
    assert {(s["image_width"], s["image_height"]) for s in samples} == {(32, 32)}
    written = Counter((s["label"], s["path"], s["label_index"]) for s in samples)
    assert written[("red", "img/a.png", 0)] == 10 and written[(None, "img/c.png", None)] == 5
    rejects = spark.read.parquet(result.rejects_path)
    assert Counter((r["stage"], r["error_code"]) for r in rejects.collect()) == Counter(
        {("fetch", "IMAGE_READ_EXCEPTION"): 10, ("resize", "IMAGE_RESIZE_EXCEPTION"): 10}
    )
    again = build_dataset(manifest, files, config)
    assert again.written == result.written
    assert Counter(s["sample_key"] for s in read_samples(spark, scratch).collect()) == Counter(s["sample_key"] for s in samples)


def test_single_build_and_limit(spark, scratch):
    prepare(spark)
    manifest, files = _build_inputs(spark)
    config = BuildConfig(output_dir=scratch, train_shards=1, single_dataset=True, limit=7, image_size=16)
    result = build_dataset(manifest, files, config)
    assert result.written_total + result.rejected == 7
    assert [a for a in _archives(scratch)] == ["output-00000-of-00001.tar"]


def test_build_refuses_bad_options(spark, scratch):
    manifest, files = _build_inputs(spark)
    with pytest.raises(ValueError):
        build_dataset(manifest, files, BuildConfig(output_dir=""))
    with pytest.raises(ValueError):
        build_dataset(manifest, files, BuildConfig(output_dir=scratch, test_proportion=0.7, valid_proportion=0.7))


def test_build_reads_files_from_storage(spark, scratch):
    prepare(spark)
    manifest, files = _build_inputs(spark)
    store = os.path.join(scratch, "store")
    for row in files.collect():
        target = os.path.join(store, row["path"])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as f:
            f.write(row["content"])
    out = os.path.join(scratch, "out")
    config = BuildConfig(output_dir=out, train_shards=1, valid_shards=1, test_shards=1, image_size=16, base_dir=store)
    result = build_dataset(manifest, None, config)
    listed = build_dataset(manifest, files, dataclasses.replace(config, output_dir=os.path.join(scratch, "out2")))
    assert (result.written, result.rejected) == (listed.written, listed.rejected)


def test_failed_write_publishes_nothing(spark, scratch):
    prepare(spark)

    def always_fail(batches):
        for batch in batches:
            raise RuntimeError("made-up failure for the test")
        yield from ()

    samples = route_to_shards(_samples(spark, 10, 2), {"": 2})
    with pytest.raises(Exception):
        write_webdataset(samples.mapInArrow(always_fail, samples.schema), scratch, {"": 2})
    assert _archives(scratch) == {}
    assert not os.path.exists(os.path.join(scratch, "_SUCCESS"))
    assert not os.path.exists(os.path.join(scratch, "_temporary")) or not os.listdir(os.path.join(scratch, "_temporary"))


def test_builds_are_byte_for_byte_reproducible(spark, scratch):
    prepare(spark)
    manifest, files = _build_inputs(spark)
    outs = [os.path.join(scratch, name) for name in ("a", "b")]
    for out, parts in zip(outs, (1, 5)):
        config = BuildConfig(output_dir=out, train_shards=2, valid_shards=1, test_shards=1, image_size=24)
        build_dataset(manifest.repartition(parts), files, config)
    assert _archives(outs[0]) == _archives(outs[1])


def test_salted_hot_paths_give_the_same_build(spark, scratch, monkeypatch):
    from shardloom.operators import joins

    prepare(spark)
    manifest, files = _build_inputs(spark)
    plain = build_dataset(manifest, files, BuildConfig(output_dir=os.path.join(scratch, "plain"), train_shards=2, valid_shards=1, test_shards=1, image_size=16))
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 3)
    salted = build_dataset(manifest, files, BuildConfig(output_dir=os.path.join(scratch, "salted"), train_shards=2, valid_shards=1, test_shards=1, image_size=16))
    assert (plain.written, plain.rejected) == (salted.written, salted.rejected)
    assert _archives(os.path.join(scratch, "plain")) == _archives(os.path.join(scratch, "salted"))


@pytest.mark.parametrize("share", [0.0, 2.0])
def test_large_needed_sets_render_in_place_or_by_join(spark, scratch, monkeypatch, share):
    from shardloom.plans import build

    prepare(spark)
    manifest, files = _build_inputs(spark)
    config = BuildConfig(output_dir=os.path.join(scratch, "a"), train_shards=2, valid_shards=1, test_shards=1, image_size=16)
    small = build_dataset(manifest, files, config)
    monkeypatch.setattr(build, "BROADCAST_PATHS", 0)
    monkeypatch.setattr(build, "RENDER_IN_PLACE_SHARE", share)
    large = build_dataset(manifest, files, dataclasses.replace(config, output_dir=os.path.join(scratch, "b")))
    assert (small.written, small.rejected) == (large.written, large.rejected)
    assert _archives(os.path.join(scratch, "a")) == _archives(os.path.join(scratch, "b"))


def test_build_without_overwrite_refuses_a_used_folder(spark, scratch):
    prepare(spark)
    manifest, files = _build_inputs(spark)
    config = BuildConfig(output_dir=scratch, train_shards=1, valid_shards=1, test_shards=1, image_size=16, overwrite=False)
    build_dataset(manifest, files, config)
    with pytest.raises(FileExistsError):
        build_dataset(manifest, files, config)


def test_single_build_uses_the_train_shard_count_only(spark, scratch):
    prepare(spark)
    manifest, files = _build_inputs(spark)
    config = BuildConfig(output_dir=scratch, single_dataset=True, train_shards=2, valid_shards=9, image_size=16)
    build_dataset(manifest, files, config)
    assert sorted(_archives(scratch)) == ["output-00000-of-00002.tar", "output-00001-of-00002.tar"]


def test_long_names_and_empty_members_round_trip_through_the_sink(spark, scratch):
    prepare(spark)
    key = "k" * 130
    df = spark.createDataFrame(
        [("", key, {"image": b"", "record": b"{}", "txt": "é".encode()})], "split string, sample_key string, members map<string, binary>"
    ).withColumn("shard", F.lit(0)).withColumn("order_hash", F.lit("0"))
    write_webdataset(route_to_shards(df, {"": 1}), scratch, {"": 1})
    rows = read_webdataset(spark, scratch, with_data=True).collect()
    assert [(r["member_name"], r["data"]) for r in rows] == [
        (f"{key}.image", b""), (f"{key}.record", b"{}"), (f"{key}.txt", "é".encode())
    ]
