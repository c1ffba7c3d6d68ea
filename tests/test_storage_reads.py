"""Reading many stored files: read-ahead, passing and lasting errors. All stores and faults are made up for the tests."""

import os
import threading
import time

import pytest

from shardloom.config import BuildConfig
from shardloom.plans.build import build_dataset
from shardloom.session import prepare
from shardloom.sources import files, fs
from shardloom.sources.files import FileErrors, read_ahead, read_file, read_stored_files


def test_slow_files_are_read_at_the_same_time():
    def slow(path):
        time.sleep(0.05)
        return path.encode(), None

    names = [str(i) for i in range(100)]
    start = time.monotonic()
    assert list(read_ahead(iter(names), slow)) == [(n, n.encode(), None) for n in names]
    assert time.monotonic() - start < 1


def test_held_content_is_bounded(monkeypatch):
    monkeypatch.setattr(files, "READ_AHEAD_BYTES", 1000)
    lock, read = threading.Lock(), []

    def load(path):
        with lock:
            read.append(path)
        return b"x" * 1000, None

    found = read_ahead((str(i) for i in range(200)), load)
    for taken in range(1, 150):
        next(found)
        time.sleep(0.001)
        # Reads under way when the bound is met may finish; no further ones start.
        assert len(read) <= taken + files.READ_AHEAD_FILES
    found.close()
    assert len(read) < 200


def test_reads_are_tried_again(monkeypatch):
    left = {"passing": 2, "lasting": 99, "gone": 99}

    def read(path):
        left[path] -= 1
        if left[path] >= 0:
            raise OSError("connection reset")
        return b"content"

    monkeypatch.setattr(fs, "read_bytes", read)
    monkeypatch.setattr(fs, "is_file", lambda path: path != "gone")
    assert read_file("passing", (0, 0, 0)) == (b"content", None)
    assert read_file("lasting", (0, 0, 0)) == (None, "connection reset")
    assert read_file("gone", (0, 0, 0)) == (None, None) and left["gone"] == 98


def unreadable(folder, name):
    """A made-up broken file: it is listed as a file, but reading its first bytes fails, whoever asks."""
    os.symlink("/proc/self/mem", os.path.join(folder, name))


def test_one_broken_file_is_rejected_and_a_broken_store_ends_the_build(spark, scratch):
    prepare(spark)
    store = os.path.join(scratch, "store")
    os.makedirs(store)
    from imagedata import flat, png

    for i in range(20):
        with open(os.path.join(store, f"{i}.png"), "wb") as f:
            f.write(png(9, 9, flat((i, 0, 0))))
    unreadable(store, "broken.png")
    rows = [("a", f"{i}.png", i) for i in range(20)] + [("b", "broken.png", 1), ("c", "missing.png", 2)]
    manifest = spark.createDataFrame(rows, "label string, path string, label_index bigint")
    assert {r["path"]: r["read_error"] is None for r in read_stored_files(manifest, store).collect()} == {r[1]: r[0] == "a" for r in rows[:-1]}

    config = BuildConfig(output_dir=os.path.join(scratch, "out"), train_shards=1, valid_shards=1, test_shards=1, image_size=16, base_dir=store)
    result = build_dataset(manifest, None, config)
    rejects = {r["path"]: (r["stage"], r["error_code"]) for r in spark.read.parquet(result.rejects_path).collect()}
    assert rejects == {p: ("fetch", "IMAGE_READ_EXCEPTION") for p in ("broken.png", "missing.png")} and result.written_total == 20

    for i in range(9):
        unreadable(store, f"broken-{i}.png")
    worse = spark.createDataFrame(rows + [("b", f"broken-{i}.png", 1) for i in range(9)], manifest.schema)
    with pytest.raises(FileErrors):
        build_dataset(worse, None, config)


def test_sound_files_do_not_wait_for_broken_ones(monkeypatch):
    monkeypatch.setattr(files, "RETRY_PAUSES", (0.1, 0.2))
    tries, lock = {}, threading.Lock()

    def read(name):
        with lock:
            tries[name] = tries.get(name, 0) + 1
        lasting, passing = int(name) % 16 == 0, int(name) % 16 == 1
        return (None, "made-up error") if lasting or (passing and tries[name] <= 2) else (name.encode(), None)

    names = [str(i) for i in range(1600)]
    start = time.monotonic()
    found = {name: (data, error) for name, data, error in files.read_with_later_retries(iter(names), read)}
    # With pauses between the reads of sound files this takes over ten seconds.
    assert time.monotonic() - start < 3
    assert found == {n: (None, "made-up error") if int(n) % 16 == 0 else (n.encode(), None) for n in names}
    assert {tries[n] for n in names if int(n) % 16 == 0} == {3}


def test_a_store_that_fails_for_most_files_is_given_up_early(monkeypatch):
    monkeypatch.setattr(files, "RETRY_PAUSES", (0.01,))
    asked = []

    def read(name):
        asked.append(name)
        return None, "made-up error"

    with pytest.raises(FileErrors):
        list(files.read_with_later_retries((str(i) for i in range(5000)), read))
    assert len(asked) < 500
