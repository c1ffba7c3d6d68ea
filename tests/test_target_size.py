"""Archives of a target size, whatever the number of samples, cores or input partitions."""

import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from imagedata import png
from shardloom.config import BuildConfig
from shardloom.operators.samples import cut_by_size
from shardloom.plans.build import build_dataset, read_samples
from shardloom.session import prepare
from shardloom.sources.webdataset import archive_sizes


def test_cut_by_size_equals_adding_up_in_order(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["train", "test"]), f"{rng.getrandbits(128):032x}", rng.randint(500, 9000)) for _ in range(3000)]
    rows += [("valid", "ab" * 16, 5)]
    found = cut_by_size(spark.createDataFrame(rows, "split string, order_hash string, size bigint").repartition(5), 56_144).collect()
    at, expected = Counter(), {}
    for split, order, size in sorted(rows, key=lambda r: r[1]):
        expected[split, order] = at[split] // 50_000
        at[split] += size
    assert {(r["split"], r["order_hash"]): r["shard"] for r in found} == expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_archives_have_the_target_size(spark, scratch, partitions):
    prepare(spark)
    rng = random.Random(8)
    images = [(f"{i}.png", png(40, 40, lambda x, y, c=[rng.randbytes(3) for _ in range(1600)]: tuple(c[x + 40 * y]))) for i in range(12)]
    files = spark.createDataFrame(images, "path string, content binary")
    rows = [(f"label {i}", f"{i % 12}.png", i) for i in range(900)] + [("gone", "gone.png", 1), ("none", None, 1)]
    manifest = spark.createDataFrame(rows, "label string, path string, label_index bigint").repartition(partitions)
    config = BuildConfig(output_dir=scratch, valid_shards=2, test_proportion=0.2, valid_proportion=0.2, shard_bytes=200_000, image_size=40)
    result = build_dataset(manifest, files, config)
    sizes = defaultdict(list)
    for name, size in archive_sizes(scratch).items():
        sizes[name.split("/")[0]].append(size)
    assert result.shard_counts == {s: len(sizes[s]) for s in ("train", "valid", "test")} and len(sizes["valid"]) == 2
    for split in ("train", "test"):
        short = [s for s in sizes[split] if not 180_000 <= s <= 220_000]
        assert len(short) <= 1 and all(s < 180_000 for s in short)
    assert len(sizes["train"]) > 3
    samples = read_samples(spark, scratch)
    assert Counter(r["label"] for r in samples.collect()) == Counter(r[0] for r in rows[:900])
    # Every archive mixes images and labels from all over the manifest.
    spread = samples.where("split = 'train'").groupBy("archive").agg(F.max("label_index").alias("most"), F.min("label_index").alias("least")).collect()
    assert all(r["most"] - r["least"] > 300 for r in spread[:-1] if r)


def test_nothing_to_write_gives_one_empty_archive_per_split(spark, scratch):
    prepare(spark)
    none = spark.createDataFrame([], "label string, path string, label_index bigint")
    result = build_dataset(none, spark.createDataFrame([], "path string, content binary"), BuildConfig(output_dir=os.path.join(scratch, "o")))
    assert result.shard_counts == {"train": 1, "valid": 1, "test": 1} and result.written_total == 0
