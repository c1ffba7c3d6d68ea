"""Jobs over earlier builds: reports, decode costs, relabelling, retries, merging and rebuilding."""

import datetime
import json
import os
from collections import Counter

import pytest

from imagedata import flat, png, tar_bytes
from shardloom import jobs
from shardloom.config import BuildConfig
from shardloom.plans.build import read_samples
from shardloom.sources import tar

RUN = "datasets/run-00000000000000a{}"
FILES = "path string, modification_time timestamp, length bigint, content binary"
MANIFEST = "label string, path string, label_index bigint"


def day(n: int) -> datetime.datetime:
    return datetime.datetime(2025, 1, n)


def config(folder: str) -> BuildConfig:
    return BuildConfig(output_dir=folder, train_shards=2, valid_shards=1, test_shards=1, image_size=32)


def record(**fields) -> bytes:
    return json.dumps(fields).encode()


@pytest.fixture(scope="module")
def archives(spark):
    """Made-up archives of two runs; one sample lacks its image, one image is text."""
    small, wide = png(32, 32, flat((9, 9, 9))), png(64, 40, flat((200, 0, 0)))
    first = [
        ("a.image", small), ("a.record", record(label="Cat & dog", path="x.png", label_index=1)),
        ("b.record", record(label="Lost", path="lost.png")),
    ]
    second = [
        ("c.image", wide), ("c.record", record(label="Cat & dog", path="x.png", label_index=1)),
        ("d.image", b"not an image"), ("d.record", record(path="bad.png", label_index=9)),
        ("e.image", small), ("e.record", record(label_index=2)),
    ]
    rows = [
        (RUN.format(1) + "/train/output-00000-of-00001.tar", day(10), 0, tar_bytes(first, closed=False)),
        (RUN.format(2) + "/test/output-00000-of-00001.tar", day(20), 0, tar_bytes(second)),
    ]
    return spark.createDataFrame(rows, FILES)


def test_merged_runs_share_no_image_between_splits(spark, sf001):
    merged = jobs.merge_datasets(spark, sf001).collect()
    assert merged and len({r["sample_key"] for r in merged}) == len(merged)
    splits = Counter(path for path, _ in {(r["path"], r["split"]) for r in merged})
    assert set(splits.values()) == {1}
