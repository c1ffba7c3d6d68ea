"""Builds that keep all copies and versions of a picture in one split, and builds with one sample a path."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shardloom import jobs
from shardloom.config import BuildConfig
from shardloom.plans.build import build_outcomes
from shardloom.tables import load


def _groups(rows):
    """The smallest path of every path's group, by plain union-find."""
    first = {path: path for path, _, _ in rows}

    def find(path):
        while first[path] != path:
            path = first[path]
        return path

    seen = {}
    for path, *marks in rows:
        for mark in enumerate(marks):
            if mark[1] is not None:
                a, b = sorted((find(path), find(seen.setdefault(mark, path))))
                first[b] = a
    return {path: find(path) for path in first}


def test_no_picture_lies_in_two_splits(spark, sf001):
    samples = jobs.build_leak_free_dataset(spark, sf001).collect()
    assert len({r["sample_key"] for r in samples}) == len(samples)
    split_of = defaultdict(set)
    for r in samples:
        split_of[r["path"]].add(r["split"])
    written = spark.createDataFrame([(p, s) for p, found in split_of.items() for s in found], "path string, split string")
    assert all(len(found) == 1 for found in split_of.values())
    for manifest, files in (("manifest", "image_files"), ("imported_manifest", "imported_files")):
        listed = load(spark, sf001, manifest).select("path", "image_id").distinct().join(load(spark, sf001, files), "path")
        marks = listed.select("path", F.explode(F.array("image_id", F.md5("content"))).alias("mark"))
        for r in marks.join(written, "path").select("mark", "split").distinct().collect():
            split_of["mark " + r["mark"]].add(r["split"])
    assert all(len(found) == 1 for found in split_of.values())
    # As many samples as both collections give on their own.
    want = 0
    for manifest, files in (("manifest", "image_files"), ("imported_manifest", "imported_files")):
        config = BuildConfig(output_dir="unused")
        want += build_outcomes(load(spark, sf001, manifest), load(spark, sf001, files), config).where("stage IS NULL").count()
    assert len(samples) == want


def test_one_sample_carries_all_labels(spark, sf001):
    several = jobs.build_multi_label_dataset(spark, sf001).collect()
    assert len({r["path"] for r in several}) == len(several)
    for r in several:
        pairs = [(p["label_index"], p["label"]) for p in r["labels"]]
        assert pairs == sorted(set(pairs), key=lambda p: (p[0] is not None, p[0] or 0, p[1] is not None, (p[1] or "").encode()))
    unfolded = Counter((r["split"], p["label"], r["path"], p["label_index"]) for r in several for p in r["labels"])
    single = jobs.build_split_dataset(spark, sf001).select("split", "label", "path", "label_index").distinct()
    assert unfolded == Counter(map(tuple, single.collect()))
