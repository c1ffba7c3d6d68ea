"""Physical plans: columns are pruned at the scan and file bytes stay out of shuffles that do not need them."""

import re

from pyspark.sql import functions as F

from shardloom import jobs
from shardloom.operators.samples import route_to_shards


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _sections(plan: str) -> dict[str, str]:
    out = {}
    for block in re.split(r"\n(?=\(\d+\) )", plan):
        head = block.split("\n", 1)[0]
        out[head] = block
    return out


def test_scans_read_only_needed_columns(spark, sf01):
    plan = _formatted(jobs.label_catalog_check(spark, sf01))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert "struct<label:string,label_index:bigint>" in schemas
    assert all("image_id" not in s and "confidence" not in s for s in schemas)


def test_file_digests_are_taken_before_the_join(spark, sf01):
    plan = _formatted(jobs.fetch_images(spark, sf01))
    exchanges = [b for h, b in _sections(plan).items() if re.match(r"\(\d+\) (Exchange|BroadcastExchange)", h)]
    assert exchanges
    for block in exchanges:
        inputs = re.search(r"Input \[\d+\]: \[([^\]]*)\]", block)
        assert inputs is None or "content#" not in inputs.group(1)


def test_both_resize_modes_are_checked_in_one_pass_over_the_files(spark, sf01):
    plan = _formatted(jobs.resize_pixel_fidelity(spark, sf01))
    assert len(re.findall(r"\n\(\d+\) Scan parquet", plan)) == 1


def test_samples_are_routed_one_shard_per_partition(spark):
    df = spark.createDataFrame([("train", 1, "k", "h", {"image": b"x"})], "split string, shard int, sample_key string, order_hash string, members map<string, binary>")
    plan = _formatted(route_to_shards(df, {"train": 4, "valid": 1}))
    assert "shufflepartitionidpassthrough" in plan.lower()
    assert re.search(r"\(\d+\) Sort", plan)
