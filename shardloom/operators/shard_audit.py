"""Audits of earlier build output, given as a table of stored archives (path, length,
modification_time, content): members, samples, completeness, balance, duplicates and leakage.

Archives are scanned once in Python workers (``archive_members``), which emit one narrow row per
member (name, size, md5; bytes only where a check needs them); everything after that is Spark
grouping and joining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardloom.functions.records import parse_record, record_json
from shardloom.operators.images import inspect
from shardloom.sources.webdataset import archive_checks, archive_members

RUN_PATTERN = r"(datasets/run-[0-9a-f]+)"
SPLIT_PATTERN = r"datasets/run-[0-9a-f]+/(?:_temporary/[^/]+/)?(train|valid|test)/"


def run_of(path: Column) -> Column:
    found = F.regexp_extract(path, RUN_PATTERN, 1)
    return F.when(found != "", found)


def split_of_path(path: Column) -> Column:
    found = F.regexp_extract(path, SPLIT_PATTERN, 1)
    return F.when(found != "", found)


def is_temporary(path: Column) -> Column:
    return path.contains("_temporary/")


def published(archives: DataFrame) -> DataFrame:
    return archives.where(~is_temporary(F.col("path")))


def read_members(archives: DataFrame, with_data: bool | tuple[str, ...] = False) -> DataFrame:
    """Every complete member of the published archives."""
    return archive_members(published(archives).select("path", "content"), with_data)


def webdataset_samples(archives: DataFrame) -> DataFrame:
    """One row per (archive, sample_key) with image digest and the decoded record fields."""
    return samples_of(read_members(archives, with_data=("record",)))


def samples_of(members: DataFrame) -> DataFrame:
    """The samples that a table of archive members makes up."""
    is_image = F.col("extension") == "image"
    is_record = F.col("extension") == "record"
    grouped = members.groupBy("archive", "sample_key").agg(
        F.max(is_image).alias("has_image"),
        F.max(is_record).alias("has_record"),
        F.max(F.when(is_image, F.col("member_bytes"))).alias("image_bytes"),
        F.max(F.when(is_image, F.col("member_md5"))).alias("image_md5"),
        F.max(F.when(is_record, F.decode(F.col("data"), "UTF-8"))).alias("_record"),
    )
    rec = parse_record(F.col("_record"))
    return grouped.select(
        "archive",
        "sample_key",
        run_of(F.col("archive")).alias("run"),
        split_of_path(F.col("archive")).alias("split"),
        "has_image",
        "has_record",
        "image_bytes",
        "image_md5",
        rec.label.alias("label"),
        rec.path.alias("path"),
        rec.label_index.alias("label_index"),
    )


def verify_webdataset_shards(archives: DataFrame) -> DataFrame:
    """Every stored file, temporary ones included: readable members, finished, truncated and
    samples missing one of their two members."""
    return archive_checks(archives.select("path", "content")).withColumnRenamed("archive", "path")


def _split_files(archives: DataFrame) -> DataFrame:
    return archives.select(
        "path",
        "length",
        "modification_time",
        run_of(F.col("path")).alias("run"),
        split_of_path(F.col("path")).alias("split"),
        is_temporary(F.col("path")).alias("temporary"),
        F.regexp_extract(F.col("path"), r"-of-([0-9]+)", 1).alias("_of"),
    ).where(F.col("run").isNotNull())


def _complete_samples_per_archive(archives: DataFrame) -> DataFrame:
    samples = webdataset_samples(archives)
    return (
        samples.where(F.col("has_image") & F.col("has_record"))
        .groupBy(F.col("archive").alias("path"))
        .agg(F.count(F.lit(1)).alias("samples"))
    )


def shard_inventory(archives: DataFrame) -> DataFrame:
    """Per run and split: promised shard count, published files, missing shards, complete
    samples and published bytes."""
    files = _split_files(archives.select("path", "length", "modification_time"))
    counts = _complete_samples_per_archive(archives)
    per_split = (
        files.join(counts, "path", "left")
        .groupBy("run", "split")
        .agg(
            F.max(F.when(F.col("_of") != "", F.col("_of").cast("int"))).alias("expected_shards"),
            F.sum(F.when(~F.col("temporary"), 1).otherwise(0)).cast("int").alias("present_shards"),
            F.sum(F.when(~F.col("temporary"), F.coalesce(F.col("samples"), F.lit(0))).otherwise(0))
            .cast("bigint")
            .alias("samples"),
            F.sum(F.when(~F.col("temporary"), F.col("length")).otherwise(0)).cast("bigint").alias("bytes"),
        )
    )
    return per_split.select(
        "run",
        "split",
        F.col("expected_shards").cast("int").alias("expected_shards"),
        "present_shards",
        (F.col("expected_shards") - F.col("present_shards")).cast("int").alias("missing_shards"),
        "samples",
        "bytes",
    )


def incomplete_runs(archives: DataFrame) -> DataFrame:
    """Runs with temporary files or with fewer published shards than their names promise."""
    files = _split_files(archives.select("path", "length", "modification_time"))
    per_split = files.groupBy("run", "split").agg(
        F.max(F.when(F.col("_of") != "", F.col("_of").cast("int"))).alias("_expected"),
        F.sum(F.when(~F.col("temporary"), 1).otherwise(0)).alias("_present"),
        F.sum(F.when(F.col("temporary"), 1).otherwise(0)).alias("_temp"),
        F.max("modification_time").alias("_last"),
    )
    per_run = per_split.groupBy("run").agg(
        F.sum("_temp").cast("bigint").alias("temp_files"),
        F.sum(F.coalesce(F.col("_expected") - F.col("_present"), F.lit(0))).cast("bigint").alias("missing_shards"),
        F.max("_last").alias("last_write"),
    )
    return per_run.where((F.col("temp_files") > 0) | (F.col("missing_shards") > 0))


def duplicate_samples_in_dataset(archives: DataFrame) -> DataFrame:
    """Records stored more than once within a run under different sample keys."""
    samples = webdataset_samples(archives).where(F.col("has_record"))
    groups = samples.groupBy("run", "label", "path", "label_index").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("sample_key").alias("_keys"),
        F.countDistinct("image_md5").alias("_md5s"),
        F.min(F.col("has_image")).alias("_all_images"),
    )
    return groups.where(F.col("_keys") > 1).select(
        "run",
        "label",
        "path",
        "label_index",
        "copies",
        (F.col("_all_images") & (F.col("_md5s") == 1)).alias("same_image"),
    )


def split_leakage_check(archives: DataFrame) -> DataFrame:
    """Paths that one run placed in two or more of train, valid and test."""
    samples = webdataset_samples(archives).where(F.col("path").isNotNull() & F.col("split").isNotNull())
    per_path = samples.groupBy("run", "path").agg(
        F.array_sort(F.collect_set("split")).alias("splits"), F.count(F.lit(1)).alias("samples")
    )
    return per_path.where(F.size("splits") >= 2)


def dataset_manifest_coverage(archives: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per run: samples with a record, how many match a manifest row exactly (nulls matching
    nulls), and how many distinct manifest paths the run never names."""
    records = (
        webdataset_samples(archives)
        .where(F.col("has_record"))
        .groupBy("run", "path", record_json().alias("_rid"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    wanted = manifest.select(record_json().alias("_rid")).distinct().withColumn("_wanted", F.lit(True))
    paths = manifest.where(F.col("path").isNotNull()).select("path").distinct()
    path_total = paths.count()
    found = (
        records.join(wanted, "_rid", "left")
        .join(paths.withColumn("_listed", F.lit(True)), "path", "left")
        .groupBy("run", "path")
        .agg(F.sum("_n").alias("_n"), F.sum(F.when(F.col("_wanted"), F.col("_n"))).alias("_m"), F.max("_listed").alias("_listed"))
        .groupBy("run")
        .agg(F.sum("_n").alias("samples"), F.sum("_m").alias("matched"), F.count("_listed").alias("_named"))
    )
    runs = published(archives).select(run_of(F.col("path")).alias("run")).where(F.col("run").isNotNull()).distinct()
    return (
        runs.join(found, "run", "left")
        .select(
            "run",
            F.coalesce(F.col("samples"), F.lit(0)).cast("bigint").alias("samples"),
            F.coalesce(F.col("matched"), F.lit(0)).cast("bigint").alias("matched"),
            (F.coalesce(F.col("samples"), F.lit(0)) - F.coalesce(F.col("matched"), F.lit(0)))
            .cast("bigint")
            .alias("unmatched"),
            (F.lit(path_total) - F.coalesce(F.col("_named"), F.lit(0))).cast("bigint").alias("paths_not_in_run"),
        )
    )


def shard_size_balance(archives: DataFrame) -> DataFrame:
    """Per run and split: published shards and the spread of complete samples and bytes."""
    files = published(archives.select("path", "length")).select(
        "path", "length", run_of(F.col("path")).alias("run"), split_of_path(F.col("path")).alias("split")
    ).where(F.col("run").isNotNull())
    counts = _complete_samples_per_archive(archives)
    per_file = files.join(counts, "path", "left").withColumn("samples", F.coalesce(F.col("samples"), F.lit(0)))
    return per_file.groupBy("run", "split").agg(
        F.count(F.lit(1)).cast("int").alias("shards"),
        F.min("samples").cast("bigint").alias("min_samples"),
        F.max("samples").cast("bigint").alias("max_samples"),
        F.avg("samples").cast("double").alias("mean_samples"),
        F.min("length").cast("bigint").alias("min_bytes"),
        F.max("length").cast("bigint").alias("max_bytes"),
    )


def shard_image_sizes(archives: DataFrame) -> DataFrame:
    """Per run and decoded image size, the number of image members; undecodable ones under null."""
    images = read_members(archives, with_data=("image",)).where(F.col("extension") == "image")
    decoded = images.select(F.col("archive"), F.explode(F.array(inspect(F.col("data")))).alias("_d"))
    return (
        decoded.select(
            run_of(F.col("archive")).alias("run"),
            F.when(F.col("_d.valid"), F.col("_d.width")).alias("width"),
            F.when(F.col("_d.valid"), F.col("_d.height")).alias("height"),
        )
        .groupBy("run", "width", "height")
        .agg(F.count(F.lit(1)).alias("images"))
    )


def read_webdataset_members(archives: DataFrame) -> DataFrame:
    """Every complete member of every published archive."""
    return read_members(archives).select(
        "archive", "member_name", "sample_key", "extension", "member_bytes", "member_md5"
    )
