"""Storage that fails, stops half-way or goes by another scheme, and keys that many rows share."""

import io
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader

from imagedata import tar_bytes
from shardloom.operators import joins
from shardloom.plans.build import read_samples
from shardloom.sources import fs, tar
from shardloom.sources.manifest import read_manifest, to_records
from shardloom.sources.webdataset import WebDatasetWriter, _FileCommit

MEMBERS = [("a.image", b"x" * 2000), ("a.record", b"{}")]


class Unreliable(io.BytesIO):
    """A made-up storage stream that fails after its first reads."""

    def __init__(self, data: bytes, reads: int):
        super().__init__(data)
        self.left = reads

    def read(self, n: int = -1) -> bytes:
        self.left -= 1
        if self.left < 0:
            raise OSError("connection reset")
        return super().read(n)


def test_storage_errors_do_not_shorten_an_archive():
    data = tar_bytes(MEMBERS)
    with pytest.raises(tar.StorageError):
        list(tar.file_members("a.tar", Unreliable(data, 2), False))
    assert [m.name for m in tar.file_members("a.tar", io.BytesIO(data[:3000]), False)] == ["a.image"]


def test_a_write_that_stops_between_two_renames_does_not_look_complete(scratch):
    with open(os.path.join(scratch, "_SUCCESS"), "w") as f:
        f.write("{}")
    writer = WebDatasetWriter({"path": scratch, "shards": '{"": 2}'}, overwrite=True)
    first = os.path.join(writer._job_dir(), "first.tar")
    fs.write_bytes(first, tar.empty_archive(None))
    files = [
        {"final": f"output-0000{i}-of-00002.tar", "temp": temp, "samples": 0, "members": 0}
        for i, temp in enumerate((first, first + ".gone"))
    ]
    with pytest.raises(OSError):
        writer.commit([_FileCommit(files)])
    assert os.path.exists(os.path.join(scratch, "output-00000-of-00002.tar"))
    assert not os.path.exists(os.path.join(scratch, "_SUCCESS"))


def test_hadoop_schemes_and_literal_names(monkeypatch):
    asked = []

    def from_uri(uri):
        asked.append(uri)
        return "client", "bucket"

    monkeypatch.setattr(fs, "pafs", SimpleNamespace(FileSystem=SimpleNamespace(from_uri=from_uri)))
    assert fs.resolve("s3a://bucket/a b/50%#1?.jpg") == ("client", "bucket/a b/50%#1?.jpg")
    monkeypatch.setitem(fs._registered, "store", "own client")
    assert fs.resolve("store://images/x.jpg") == ("own client", "images/x.jpg")
    assert asked == ["s3://bucket/"]


def test_a_connector_gets_its_options_and_no_path(spark):
    class AnswerReader(DataSourceReader):
        def __init__(self, options):
            self.options = options

        def read(self, partition):
            yield self.options["query"], self.options["project"], "7"

    class Answer(DataSource):
        """A made-up warehouse connector that answers with the options it was given."""

        @classmethod
        def name(cls):
            return "made-up-warehouse"

        def schema(self):
            return "label string, path string, label_index string"

        def reader(self, schema):
            return AnswerReader(self.options)

    spark.dataSource.register(Answer)
    sql = "select label, path, label_index from t where source = 'verified' order by rand()"
    manifest = read_manifest(spark, format="made-up-warehouse", options={"query": sql, "project": "p"})
    assert [tuple(r) for r in to_records(manifest).collect()] == [(sql, "p", 7)]
    with pytest.raises(ValueError):
        read_manifest(spark, format="made-up-warehouse")


def test_frequent_and_missing_keys_are_joined_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    rows = spark.range(9000).select(
        "id", F.when(F.col("id") < 4000, F.lit("hot")).when(F.col("id") < 8000, F.lit(None)).otherwise(F.col("id").cast("string")).alias("path")
    )
    files = spark.createDataFrame([("hot", 1), ("8500", 2), (None, 3)], "path string, size int")
    hot = joins.hot_keys(rows, "path")
    assert hot == {"hot": 40}
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        for keys in (hot, {}):
            joined = joins.salted_join(rows, files, "path", "left", F.xxhash64("id"), keys)
            assert joined.count() == 9000
            assert {(r[0], r[1]) for r in joined.where("size is not null").groupBy("size").count().collect()} == {(1, 4000), (2, 1)}
            kind = F.when(F.col("path").isNull(), "none").otherwise("named") if not keys else F.coalesce("path", F.lit("none"))
            tasks = joined.groupBy(kind.alias("kind"), F.spark_partition_id().alias("task")).count()
            spread = {r["kind"]: r["n"] for r in tasks.groupBy("kind").agg(F.count("*").alias("n")).collect()}
            assert spread["none"] >= 6 and spread.get("hot", 8) >= 6
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_samples_are_read_in_one_scan(spark, scratch):
    with open(os.path.join(scratch, "a.tar"), "wb") as f:
        f.write(tar_bytes(MEMBERS))
    plan = read_samples(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BatchScan") == 1


def test_publishing_can_stop_and_go_on(spark, scratch):
    import json

    from shardloom.session import prepare
    from shardloom.sources.webdataset import publish_archives, published_files

    prepare(spark)
    writer = WebDatasetWriter({"path": scratch, "shards": '{"": 3}', "job": "first"}, overwrite=True)
    files = []
    for i in range(2):
        temp = os.path.join(writer._job_dir(), f"{i}.tar")
        fs.write_bytes(temp, tar_bytes(MEMBERS))
        files.append({"final": f"output-0000{i}-of-00003.tar", "temp": temp, "samples": 1, "members": 2})
    writer.commit([_FileCommit(files)])
    assert not [name for name in os.listdir(scratch) if name.endswith(".tar")]
    # The publishing job was stopped after its first rename.
    os.rename(files[0]["temp"], os.path.join(scratch, files[0]["final"]))
    assert not os.path.exists(os.path.join(scratch, "_SUCCESS"))
    summary = publish_archives(spark, scratch, "first")
    assert published_files(scratch) == summary["files"] == [f"output-0000{i}-of-00003.tar" for i in range(3)]
    assert json.loads(fs.read_bytes(os.path.join(scratch, "_SUCCESS")))["samples"] == 2
    assert not os.path.exists(os.path.join(scratch, "_temporary"))
