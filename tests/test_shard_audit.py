"""Audits of earlier output over a made-up table of stored archives."""

import datetime
import gzip

import pytest

from imagedata import tar_bytes
from shardloom.operators import shard_audit
from shardloom.session import prepare

RECORD_A = b'{"label":"a \\u003c b","path":"p/1.jpg","label_index":1}'
RECORD_B = b'{"path":"p/2.jpg"}'
T0 = datetime.datetime(2025, 3, 1, 12, 0, 0)


def _archives():
    run = "datasets/run-00000000000000aa"
    single = "datasets/run-00000000000000bb"
    closed_train = tar_bytes([("k1.image", b"IMG1"), ("k1.record", RECORD_A), ("k2.record", RECORD_B), ("k2.image", b"IMG2")])
    open_valid = tar_bytes([("k3.image", b"IMG3"), ("k3.record", RECORD_A)], closed=False)
    leaked_test = gzip.compress(tar_bytes([("k4.image", b"IMG1"), ("k4.record", RECORD_A), ("k5.image", b"IMG5")]))
    partial = tar_bytes([("k6.image", b"IMG6"), ("k6.record", RECORD_B)])[:1300]
    return [
        (f"{run}/train/output-00000-of-00002.tar", T0, closed_train),
        (f"{run}/valid/output-00000-of-00001.tar", T0, open_valid),
        (f"{run}/test/output-00000-of-00001.tar.gz", T0, leaked_test),
        (f"{run}/_temporary/0/train/output-00001-of-00002.tar.abc.tmp", T0 + datetime.timedelta(hours=1), partial),
        (f"{single}/output-00000-of-00001.tar", T0, b""),
    ]


@pytest.fixture(scope="module")
def archives(spark):
    prepare(spark)
    rows = [(p, t, len(c), c) for p, t, c in _archives()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def test_samples_are_reassembled_and_records_decoded(archives):
    rows = {(r["archive"].rsplit("/", 2)[-2], r["sample_key"]): r for r in shard_audit.webdataset_samples(archives).collect()}
    k1 = rows[("train", "k1")]
    assert (k1["label"], k1["path"], k1["label_index"], k1["split"]) == ("a < b", "p/1.jpg", 1, "train")
    assert rows[("train", "k2")]["label"] is None and rows[("train", "k2")]["has_image"]
    assert rows[("test", "k5")]["has_record"] is False
    assert not any(key == "k6" for _, key in rows)


def test_verify_flags(archives):
    rows = {r["path"].split("/", 2)[-1]: r for r in shard_audit.verify_webdataset_shards(archives).collect()}
    assert rows["train/output-00000-of-00002.tar"]["finished"] is True
    valid = rows["valid/output-00000-of-00001.tar"]
    assert (valid["finished"], valid["truncated"], valid["members"]) == (False, False, 2)
    test = rows["test/output-00000-of-00001.tar.gz"]
    assert test["compressed"] and test["incomplete_samples"] == 1
    temp = rows["_temporary/0/train/output-00001-of-00002.tar.abc.tmp"]
    assert temp["truncated"] and temp["members"] == 1
    empty = rows["output-00000-of-00001.tar"]
    assert (empty["members"], empty["finished"]) == (0, False)


def test_inventory_and_incomplete_runs(archives):
    inv = {(r["run"][-2:], r["split"]): r for r in shard_audit.shard_inventory(archives).collect()}
    train = inv[("aa", "train")]
    assert (train["expected_shards"], train["present_shards"], train["missing_shards"], train["samples"]) == (2, 1, 1, 2)
    runs = {r["run"][-2:]: r for r in shard_audit.incomplete_runs(archives).collect()}
    assert set(runs) == {"aa"} and runs["aa"]["temp_files"] == 1 and runs["aa"]["missing_shards"] == 1


def test_duplicates_and_leakage(archives):
    dups = shard_audit.duplicate_samples_in_dataset(archives).collect()
    assert [(d["path"], d["copies"], d["same_image"]) for d in dups] == [("p/1.jpg", 3, False)]
    leaks = shard_audit.split_leakage_check(archives).collect()
    assert [(r["path"], r["splits"], r["samples"]) for r in leaks] == [("p/1.jpg", ["test", "train", "valid"], 3)]


def test_balance_counts_empty_archives(archives):
    rows = {(r["run"][-2:], r["split"]): r for r in shard_audit.shard_size_balance(archives).collect()}
    assert rows[("bb", None)]["shards"] == 1 and rows[("bb", None)]["max_samples"] == 0
