import datetime
import os

from pyspark.sql import functions as F

from shardloom.sources import fs
from shardloom.streaming import arrivals

SCHEMA = "image_id string, label string, path string, label_index bigint, labelled_at timestamp, added_at timestamp"
DAY = datetime.datetime(2025, 5, 1, 10, 0, 0)


def _rows(offset_hours):
    # Made-up arrivals: on-time rows, one row labelled 3 days before it arrived, and a repeat.
    late = DAY - datetime.timedelta(days=3)
    base = DAY + datetime.timedelta(hours=offset_hours)
    return [
        ("i1", "a", "p1", 1, base, base + datetime.timedelta(minutes=5)),
        ("i1", "a", "p1", 1, base, base + datetime.timedelta(minutes=5)),
        ("i2", "b", "p2", None, base, base + datetime.timedelta(hours=2)),
        ("i3", "c", "p3", 1, late, base + datetime.timedelta(minutes=30)),
    ]


def test_label_arrivals_resume_without_double_counting(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    out = os.path.join(scratch, "out")
    checkpoint = os.path.join(scratch, "checkpoint")
    for step in range(2):
        spark.createDataFrame(_rows(step), SCHEMA).write.parquet(os.path.join(inbox, f"part-{step}"))
        stream = spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(inbox)
        for query in arrivals.stream_label_arrivals(stream, out, checkpoint):
            query.awaitTermination()
    counts = {(r["day"].isoformat(), r["label_index"]): (r["on_time"], r["late"]) for r in arrivals.label_arrival_counts(spark, out).collect()}
    assert counts == {("2025-05-01", 1): (4, 0), ("2025-05-01", None): (2, 0), ("2025-04-28", 1): (0, 2)}
    assert arrivals.late_rows(spark, out).count() == 2


def test_fetch_monitor_counts_per_arrival_hour(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    out = os.path.join(scratch, "out")
    spark.createDataFrame(_rows(0), SCHEMA).write.parquet(inbox)
    files = spark.createDataFrame([("p1", b"x"), ("p3", b"y")], "path string, content binary")
    stream = spark.readStream.schema(SCHEMA).parquet(inbox)
    for query in arrivals.stream_fetch_monitor(stream, files, out, os.path.join(scratch, "cp")):
        query.awaitTermination()
    rows = {r["window_start"].hour: (r["rows"], r["fetchable"], r["missing"]) for r in arrivals.fetch_monitor_counts(spark, out).collect()}
    assert rows == {10: (3, 3, 0), 12: (1, 0, 1)}


def test_batch_folders_publish_once(spark, scratch):
    df = spark.range(3).withColumn("v", F.lit(1))
    arrivals.write_batch_once(df, scratch, 7)
    arrivals.write_batch_once(spark.range(100), scratch, 7)
    assert spark.read.parquet(arrivals.batch_folder(scratch, 7)).count() == 3
    assert fs.exists(arrivals.batch_folder(scratch, 7))


def test_streamed_build_matches_a_batch_build(spark, scratch):
    from collections import Counter

    from imagedata import flat, png
    from shardloom.config import BuildConfig
    from shardloom.plans.build import build_dataset, read_samples
    from shardloom.session import prepare

    prepare(spark)
    # Made-up storage and arrivals: two images, a missing file, and a repeated row.
    files = spark.createDataFrame(
        [("a.png", png(20, 10, flat((200, 0, 0)))), ("b.png", png(10, 20, flat((0, 200, 0))))], "path string, content binary"
    )
    rows = [(f"i{i}", "lab", p, 1, DAY, DAY + datetime.timedelta(hours=i)) for i, p in enumerate(["a.png", "b.png", "x.png", "a.png", "a.png"])]
    inbox = os.path.join(scratch, "inbox")
    out = os.path.join(scratch, "stream-out")
    checkpoint = os.path.join(scratch, "stream-cp")
    config = BuildConfig(output_dir=out, train_shards=1, valid_shards=1, test_shards=1, image_size=16)
    for step, part in enumerate((rows[:2], rows[2:])):
        spark.createDataFrame(part, SCHEMA).write.parquet(os.path.join(inbox, f"part-{step}"))
        stream = spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(inbox)
        for query in arrivals.stream_build_shards(stream, files, config, checkpoint):
            query.awaitTermination()
    streamed = read_samples(spark, out).collect()
    batch_out = os.path.join(scratch, "batch-out")
    build_dataset(spark.createDataFrame(rows, SCHEMA), files, BuildConfig(output_dir=batch_out, image_size=16, train_shards=1, valid_shards=1, test_shards=1))
    batch = read_samples(spark, batch_out).collect()
    def fields(r):
        return (r["split"], r["label"], r["path"], r["label_index"])

    assert Counter(map(fields, streamed)) == Counter(map(fields, batch))
    assert len({r["sample_key"] for r in streamed}) == len(streamed) == 4


def test_large_streamed_archives_are_read_by_many_tasks(spark, scratch, monkeypatch):
    from imagedata import flat, png
    from shardloom.config import BuildConfig
    from shardloom.operators import samples
    from shardloom.sources.webdataset import WebDatasetReader

    monkeypatch.setattr(samples, "TASK_BYTES", 10_000)
    # Made-up storage and arrivals: forty pictures, which all go into the one archive of the split train.
    files = spark.createDataFrame([(f"{i}.png", png(20, 10, flat((5 * i, 0, 0)))) for i in range(40)], "path string, content binary")
    rows = [(f"i{i}", "lab", f"{i}.png", 1, DAY, DAY + datetime.timedelta(hours=i)) for i in range(40)]
    inbox, out = os.path.join(scratch, "inbox"), os.path.join(scratch, "out")
    spark.createDataFrame(rows, SCHEMA).write.parquet(inbox)
    config = BuildConfig(output_dir=out, train_shards=1, valid_shards=1, test_shards=1, image_size=16, test_proportion=0.0, valid_proportion=0.0)
    for query in arrivals.stream_build_shards(spark.readStream.schema(SCHEMA).parquet(inbox), files, config, os.path.join(scratch, "cp")):
        query.awaitTermination()
    streamed = arrivals.streamed_samples(spark, out)
    assert streamed.count() == 40 and streamed.select("sample_key").distinct().count() == 40
    tasks = WebDatasetReader({"path": out, "marker": arrivals.BATCH_MARKERS}, False).partitions()
    assert sum(any(name.startswith("train/") for name, *_ in task.files) for task in tasks) > 1
