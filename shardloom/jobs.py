"""Ready-to-run jobs over a data folder holding the project's Parquet tables.

Every job takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` (``manifest``,
``image_files``, ``class_labels``, ``shard_files``, ``documents``, ``build_summaries``,
``build_rejects``, ``imported_manifest``, ``imported_files``, ``removal_requests``), runs the library's operators
with the parameters stated in its docstring and returns a DataFrame. Jobs that write files write
them to a fresh folder below the session's checkpoint directory and return what they read back
from the written files, so the result reflects the real output.
"""

from __future__ import annotations

import dataclasses
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardloom.config import BuildConfig
from shardloom.functions.formats import detect_format as format_of
from shardloom.functions.formats import mime_type as mime_of
from shardloom.functions.records import MULTI_LABEL_SCHEMA
from shardloom.functions.records import record_json as record_of
from shardloom.operators import build_history, image_profile, images, labels, manifest_checks, shard_audit
from shardloom.operators.joins import hot_keys, salted_join
from shardloom.operators.samples import TAR_BLOCK, route_to_shards, sample_members, stored_size
from shardloom.operators.sampling import assign_sample_keys as keys_for
from shardloom.operators.sampling import random_limit as limit_rows
from shardloom.operators.sampling import shard_of
from shardloom.operators.sampling import shuffle_rows as positions_for
from shardloom.operators.sampling import split_dataset as split_rows
from shardloom.plans import build as builds
from shardloom.plans import leak_free, maintenance, multi_label, retry, reuse, withdrawal
from shardloom.session import new_work_dir, prepare
from shardloom.sources import fs
from shardloom.sources.files import fetch_digests, fetch_images as fetch_rows
from shardloom.sources.manifest import read_manifest as read_table
from shardloom.sources.manifest import to_records as records_of
from shardloom.sources.webdataset import archive_sizes, read_webdataset, write_webdataset, written_archive_checks
from shardloom.tables import load, table_path

SEED = 42

log = logging.getLogger("shardloom.jobs")


def _manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(prepare(spark), data_dir, "manifest")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(prepare(spark), data_dir, "image_files")


def _classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(prepare(spark), data_dir, "class_labels")


def _archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(prepare(spark), data_dir, "shard_files")


def _stored(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Stored files with the given columns, spread so that decoding uses every task slot."""
    files = _files(spark, data_dir)
    return images.spread_for_decode(files.select(*(columns or ("path", "content"))), files.count())


def _ready(spark: SparkSession) -> SparkSession:
    return prepare(spark)


# --- manifest, records and keys -------------------------------------------------------------


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest, every column and row, read from its Parquet files."""
    return read_table(spark, path=table_path(data_dir, "manifest"))


def to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, path, label_index of every manifest row."""
    return records_of(_manifest(spark, data_dir))


def record_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each manifest row's record, the compact JSON stored beside its image."""
    return records_of(_manifest(spark, data_dir)).withColumn("record", record_of())


def assign_sample_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """A unique, reproducible UUID-form key per manifest row (seed 42)."""
    keyed = keys_for(records_of(_manifest(spark, data_dir)), SEED)
    return keyed.select("label", "path", "label_index", "sample_key")


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manifest row with its position in the seeded random order (seed 42)."""
    keyed = keys_for(records_of(_manifest(spark, data_dir)), SEED)
    return positions_for(keyed).select("position", "label", "path", "label_index")


def random_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """1000 manifest rows drawn uniformly without replacement in seeded order (seed 42)."""
    keyed = keys_for(records_of(_manifest(spark, data_dir)), SEED)
    return limit_rows(keyed, 1000).select("label", "path", "label_index")


def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each manifest row's split from the seeded hash of its path (test 0.1, valid 0.1)."""
    return split_rows(records_of(_manifest(spark, data_dir)), 0.1, 0.1, "path", SEED)


def fetch_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each manifest row with the length and md5 of the stored file its path names exactly."""
    fetched = fetch_digests(records_of(_manifest(spark, data_dir)), _files(spark, data_dir))
    return fetched.select("label", "path", "label_index", "byte_length", "content_md5", "error_code")


def _fetched_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed manifest rows whose file was fetched, with their unresized member map."""
    keyed = keys_for(records_of(_manifest(spark, data_dir)), SEED)
    files = _files(spark, data_dir).select("path", "content", F.length("content").alias("content_bytes"))
    hot = hot_keys(keyed, "path")
    stored = files.withColumn("_found", F.lit(True))
    joined = salted_join(keyed, stored, "path", "inner", F.xxhash64("sample_key"), hot)
    return joined.withColumn("members", sample_members(F.col("content"))).drop("content", "_found")


def to_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member map of every fetched manifest row, measured: names, image size and md5, record."""
    fetched = fetch_rows(records_of(_manifest(spark, data_dir)), _files(spark, data_dir))
    samples = fetched.where(F.col("error_code").isNull()).withColumn("members", sample_members(F.col("content")))
    return samples.select(
        "label",
        "path",
        "label_index",
        F.array_sort(F.map_keys("members")).alias("member_names"),
        F.length(F.col("members")["image"]).cast("bigint").alias("image_bytes"),
        F.md5(F.col("members")["image"]).alias("image_md5"),
        F.decode(F.col("members")["record"], "UTF-8").alias("record"),
    )


# --- manifest checks ---------------------------------------------------------------------------


def label_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest_checks.label_catalog_check(_manifest(spark, data_dir), _classes(spark, data_dir))


def label_index_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest_checks.label_index_conflicts(_manifest(spark, data_dir))


def duplicate_manifest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest_checks.duplicate_manifest_rows(_manifest(spark, data_dir))


def multi_listed_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest_checks.multi_listed_paths(_manifest(spark, data_dir))


def missing_image_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest_checks.missing_image_report(_manifest(spark, data_dir), _files(spark, data_dir))


def orphan_image_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest_checks.orphan_image_report(_manifest(spark, data_dir), _files(spark, data_dir))


def label_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest_checks.label_frequencies(_manifest(spark, data_dir), _classes(spark, data_dir))


def manifest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validates the manifest against the class list, writes clean rows and quarantined rows to
    two tables, and returns both read back."""
    checked = manifest_checks.manifest_validation(_manifest(spark, data_dir), _classes(spark, data_dir))
    out = new_work_dir(spark, "manifest-validation")
    clean, quarantine = fs.join(out, "clean"), fs.join(out, "quarantine")
    checked.where(F.col("reason").isNull()).write.parquet(clean)
    checked.where(F.col("reason").isNotNull()).write.parquet(quarantine)
    return spark.read.parquet(clean).unionByName(spark.read.parquet(quarantine))


def image_split_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image ids whose paths the default split (0.1 / 0.1, seed 42) sends to different splits."""
    return manifest_checks.image_split_conflicts(_manifest(spark, data_dir), 0.1, 0.1, SEED)


def duplicate_image_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored files with identical bytes under different paths."""
    return manifest_checks.duplicate_image_content(_files(spark, data_dir))


def approx_distinct_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest_checks.approx_distinct_images(_manifest(spark, data_dir))


def current_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest verdict per image and class, without labels that were refuted later."""
    return labels.current_labels(_manifest(spark, data_dir))


def expand_to_broader_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every image's labels and all broader classes, stored as a manifest and read back."""
    out = new_work_dir(spark, "broader-classes")

    def store(df: DataFrame) -> DataFrame:
        return builds.materialise(df, fs.join(out, f"paths-{uuid.uuid4().hex}"))

    expanded = labels.expand_to_broader_classes(_manifest(spark, data_dir), _classes(spark, data_dir), store)
    expanded.write.parquet(fs.join(out, "manifest"))
    return read_table(spark, path=fs.join(out, "manifest"))


# --- stored images -----------------------------------------------------------------------------


def detect_format(spark: SparkSession, data_dir: str) -> DataFrame:
    return _files(spark, data_dir).select("path", format_of(F.col("content")).alias("format"))


def mime_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return _files(spark, data_dir).select("path", mime_of(format_of(F.col("content"))).alias("mime_type"))


def image_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    _ready(spark)
    return images.image_dimensions(_files(spark, data_dir).select("path", "content")).select("path", "width", "height")


def letterbox_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letterbox boxes on a 200 x 100 canvas, from header sizes."""
    _ready(spark)
    sized = images.image_dimensions(_files(spark, data_dir).select("path", "content")).where(
        F.col("width").isNotNull() & F.col("height").isNotNull()
    )
    return images.with_letterbox_box(sized, 200, 100).select(
        "path", "width", "height", "box_x", "box_y", "box_width", "box_height", "rejected"
    )


def center_crop_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    _ready(spark)
    sized = images.image_dimensions(_files(spark, data_dir).select("path", "content")).where(
        F.col("width").isNotNull() & F.col("height").isNotNull()
    )
    return images.with_center_crop_box(sized).select("path", "width", "height", "crop_x", "crop_y", "crop_side")


def thin_image_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest rows whose stored image is too thin for a 224 x 224 letterbox."""
    _ready(spark)
    dims = images.image_dimensions(_files(spark, data_dir).select("path", "content")).select("path", "width", "height")
    boxed = images.with_letterbox_box(dims.where(F.col("width").isNotNull() & F.col("height").isNotNull()), 224, 224)
    thin = boxed.where(F.col("rejected")).select("path", "width", "height")
    rows = records_of(_manifest(spark, data_dir)).where(F.col("path").isNotNull())
    joined = salted_join(rows, thin, "path", "inner", F.xxhash64(F.monotonically_increasing_id()), hot_keys(rows, "path"))
    return joined.select("label", "path", "label_index", "width", "height")


def validate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    _ready(spark)
    return images.validate_images(_stored(spark, data_dir)).select(
        "path", "is_valid", "error_code"
    )


def encode_jpeg(spark: SparkSession, data_dir: str) -> DataFrame:
    _ready(spark)
    out = images.encode_jpeg(_stored(spark, data_dir))
    return out.select(
        "path",
        "out_width",
        "out_height",
        "out_channels",
        format_of(F.col("jpeg")).alias("out_format"),
        "error_code",
    )


def resize_letterbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letterbox to 224 x 224 on black."""
    _ready(spark)
    out = images.resize_letterbox(_stored(spark, data_dir), 224, 224)
    decoded = F.col("src_width").isNotNull()
    return out.select(
        "path",
        "src_width",
        "src_height",
        *[F.when(decoded, F.col(c)).alias(c) for c in ("box_x", "box_y", "box_width", "box_height")],
        "out_width",
        "out_height",
        "error_code",
    )


def resize_center_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre crop scaled to 224 x 224."""
    _ready(spark)
    out = images.resize_center_crop(_stored(spark, data_dir), 224, 224)
    decoded = F.col("src_width").isNotNull()
    return out.select(
        "path",
        "src_width",
        "src_height",
        *[F.when(decoded, F.col(c)).alias(c) for c in ("crop_x", "crop_y", "crop_side")],
        "out_width",
        "out_height",
        "out_channels",
        "error_code",
    )


def prepare_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """The build's resize step with size 128 and mode 'Center-Crop', which is not the exact
    centre-crop name and therefore letterboxes."""
    _ready(spark)
    out = images.prepare_images(_stored(spark, data_dir), 128, "Center-Crop")
    return out.select("path", "mode_applied", "out_width", "out_height", "error_code")


def image_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    _ready(spark)
    return image_profile.image_format_census(_stored(spark, data_dir, "path", "length", "content"))


def extension_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return image_profile.extension_mismatch(_files(spark, data_dir))


def image_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    _ready(spark)
    return image_profile.image_size_profile(_files(spark, data_dir))


def image_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    _ready(spark)
    return image_profile.image_size_quantiles(_files(spark, data_dir))


def image_decode_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded pixels and bytes per stored file and size band."""
    return image_profile.image_decode_cost(_files(spark, data_dir))


def resize_pixel_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decodable stored image and resize mode at 224: the source centre colour against the
    output centre colour, bar colour where a bar is at least 16 pixels thick, and whether it passes."""
    from shardloom.operators.fidelity import resize_fidelity

    _ready(spark)
    return resize_fidelity(_stored(spark, data_dir), 224)


# --- the default build and its reports ---------------------------------------------------------


def _default_config(out: str = "unused") -> BuildConfig:
    return BuildConfig(output_dir=out, train_shards=4, valid_shards=1, test_shards=1, image_size=224)


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    _ready(spark)
    return builds.build_outcomes(_manifest(spark, data_dir), _files(spark, data_dir), _default_config())


def drop_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the default build sets aside, with stage and error code."""
    return _outcomes(spark, data_dir).where(F.col("stage").isNotNull()).select(
        "label", "path", "label_index", "stage", "error_code"
    )


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    rejects = _outcomes(spark, data_dir).where(F.col("stage").isNotNull())
    return rejects.groupBy("stage", "error_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("path").alias("distinct_paths"),
        F.sum(F.when(F.col("path").isNull(), 1).otherwise(0)).cast("bigint").alias("null_paths"),
    )


def build_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct paths per outcome of the default build: train, valid, test, rejected."""
    outcome = F.when(F.col("stage").isNotNull(), F.lit("rejected")).otherwise(F.col("split"))
    counted = (
        _outcomes(spark, data_dir)
        .groupBy(outcome.alias("outcome"))
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("path").alias("distinct_paths"))
    )
    every = spark.createDataFrame([(o,) for o in ("train", "valid", "test", "rejected")], "outcome string")
    return every.join(counted, "outcome", "left").select(
        "outcome",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("distinct_paths"), F.lit(0)).cast("bigint").alias("distinct_paths"),
    )


def split_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    written = _outcomes(spark, data_dir).where(F.col("stage").isNull())
    per = written.groupBy("label_index").agg(
        *[F.sum(F.when(F.col("split") == s, 1).otherwise(0)).cast("bigint").alias(s) for s in ("train", "valid", "test")],
        F.count(F.lit(1)).alias("total"),
    )
    return per.select("label_index", "train", "valid", "test", "total")


def _build(spark: SparkSession, data_dir: str, name: str, **options) -> tuple[builds.BuildResult, DataFrame]:
    _ready(spark)
    out = new_work_dir(spark, name)
    config = dataclasses.replace(_default_config(out), **options)
    result = builds.build_dataset(_manifest(spark, data_dir), _files(spark, data_dir), config)
    return result, builds.read_samples(spark, out)


_SPLIT_COLUMNS = ("split", "shard", "sample_key", "label", "path", "label_index", "image_width", "image_height")


def build_split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default build (224, letterbox, 0.1/0.1, shards 4/1/1), read back from the archives."""
    _, samples = _build(spark, data_dir, "split-build")
    return samples.select(*_SPLIT_COLUMNS)


def build_single_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single mode: every sample in one archive directly under the output folder."""
    _, samples = _build(spark, data_dir, "single-build", single_dataset=True, train_shards=1)
    return samples.select(*_SPLIT_COLUMNS[1:])


def build_local_sample_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """A trial build of 100 seeded random rows in single mode with one shard."""
    _, samples = _build(spark, data_dir, "local-build", single_dataset=True, train_shards=1, limit=100)
    return samples.select(*_SPLIT_COLUMNS[2:])


def build_center_crop_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    _, samples = _build(spark, data_dir, "crop-build", resize_mode="center-crop")
    return samples.select(*_SPLIT_COLUMNS)


def build_compressed_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default build with gzip-compressed shards named ``.wds.gz``."""
    _, samples = _build(spark, data_dir, "compressed-build", compression="gzip", suffix=".wds")
    return samples.select(*_SPLIT_COLUMNS)


def build_target_size_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default build in archives of about a million bytes each, with each archive's real size."""
    result, samples = _build(spark, data_dir, "sized-build", train_shards=0, valid_shards=0, test_shards=0, shard_bytes=1_000_000)
    sizes = spark.createDataFrame(sorted(archive_sizes(result.output_dir).items()), "archive string, shard_bytes bigint")
    return samples.join(F.broadcast(sizes), "archive").select(*_SPLIT_COLUMNS[:2], "shard_bytes", *_SPLIT_COLUMNS[2:])


def build_multi_label_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default build with one sample per image that lists all its labels, read back."""
    out = new_work_dir(spark, "multi-label-build")
    multi_label.build_multi_label_dataset(_manifest(spark, data_dir), _files(spark, data_dir), _default_config(out))
    return builds.read_samples(spark, out, MULTI_LABEL_SCHEMA).select("split", "sample_key", "path", "labels", "image_width", "image_height")


def build_leak_free_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """One data set from the own and the imported collection, with every picture in one split only."""
    out = new_work_dir(spark, "leak-free-build")
    own = leak_free.Collection("own", _manifest(spark, data_dir), _files(spark, data_dir))
    imported = leak_free.Collection("imported", load(spark, data_dir, "imported_manifest"), load(spark, data_dir, "imported_files"))
    leak_free.build_leak_free_dataset([own, imported], _default_config(out))
    return builds.read_samples(spark, out).select("split", *_SPLIT_COLUMNS[2:])


# --- the generic sink ----------------------------------------------------------------------------


def _write_fetched(spark: SparkSession, data_dir: str, name: str, shards: int, **options) -> tuple[str, dict]:
    _ready(spark)
    out = new_work_dir(spark, name)
    samples = _fetched_samples(spark, data_dir)
    if shards <= 0:
        shards = max(1, int(spark.sparkContext.defaultParallelism))
    counts = {"": shards}
    placed = samples.withColumn("split", F.lit("")).withColumn("shard", shard_of(F.col("sample_key"), F.lit(shards), SEED))
    size = stored_size([F.coalesce("content_bytes", F.lit(0)), F.octet_length(record_of())])
    sizes = placed.select("split", "shard", size.alias("size"))
    summary = write_webdataset(route_to_shards(placed, counts, sizes=sizes), out, counts, **options)
    return out, summary


def _sample_rows(spark: SparkSession, out: str) -> DataFrame:
    samples = builds.read_samples(spark, out)
    return samples.select("shard", "sample_key", "label", "path", "label_index", "image_bytes", "image_md5")


def write_webdataset_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched samples written with shard count 0 (one per task slot), read back."""
    out, _ = _write_fetched(spark, data_dir, "webdataset-sink", 0)
    return _sample_rows(spark, out)


def write_sharded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched samples written into exactly seven archives; complete samples and closed per file."""
    out, _ = _write_fetched(spark, data_dir, "sharded-sink", 7)
    members = read_webdataset(spark, out)
    complete = (
        members.groupBy("archive", "sample_key")
        .agg(F.max(F.col("extension") == "image").alias("i"), F.max(F.col("extension") == "record").alias("r"))
        .where(F.col("i") & F.col("r"))
        .groupBy("archive")
        .agg(F.count(F.lit(1)).alias("samples"))
    )
    return written_archive_checks(spark, out).join(complete, "archive", "left").select(
        F.col("archive").alias("shard"),
        F.coalesce(F.col("samples"), F.lit(0)).cast("bigint").alias("samples"),
        F.col("finished").alias("closed"),
    )


def write_compressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched samples in two zstd-compressed archives, read back after decompression."""
    out, _ = _write_fetched(spark, data_dir, "compressed-sink", 2, compression="zstd")
    return _sample_rows(spark, out)


def write_suffixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched samples in three archives named with the suffix ``.wds``."""
    out, _ = _write_fetched(spark, data_dir, "suffixed-sink", 3, suffix=".wds")
    return _sample_rows(spark, out)


def pack_documents_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document texts as ``.txt`` members in four archives, read back byte for byte."""
    _ready(spark)
    docs = load(spark, data_dir, "documents").where(F.col("text").isNotNull()).select("doc_id", "text")
    keyed = keys_for(docs, SEED, record=F.to_json(F.struct(F.col("doc_id"))))
    samples = keyed.select(
        F.lit("").alias("split"),
        "sample_key",
        "order_hash",
        F.create_map(
            F.lit("txt"),
            F.encode(F.col("text"), "UTF-8"),
            F.lit("record"),
            F.encode(F.to_json(F.struct(F.col("doc_id"))), "UTF-8"),
        ).alias("members"),
    ).withColumn("shard", shard_of(F.col("sample_key"), F.lit(4), SEED))
    out = new_work_dir(spark, "documents-sink")
    counts = {"": 4}
    # Keys deal the documents evenly, so each archive gets its share of all bytes.
    total = docs.agg(F.sum(stored_size([F.octet_length("text"), F.lit(TAR_BLOCK)])).alias("total"))
    shards = F.explode(F.sequence(F.lit(0), F.lit(3))).alias("shard")
    sizes = total.where("total is not null").select(F.lit("").alias("split"), shards, F.expr("total div 4").alias("size"))
    write_webdataset(route_to_shards(samples, counts, sizes=sizes), out, counts)
    members = read_webdataset(spark, out, with_data=True)
    grouped = members.groupBy("archive", "sample_key").agg(
        F.max(F.when(F.col("extension") == "txt", F.col("member_bytes"))).alias("payload_bytes"),
        F.max(F.when(F.col("extension") == "txt", F.col("member_md5"))).alias("payload_md5"),
        F.max(F.when(F.col("extension") == "record", F.decode(F.col("data"), "UTF-8"))).alias("_rec"),
    )
    return grouped.select(
        F.get_json_object(F.col("_rec"), "$.doc_id").cast("bigint").alias("doc_id"),
        "sample_key",
        "payload_bytes",
        "payload_md5",
    )


# --- earlier build output ------------------------------------------------------------------------


def read_webdataset_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return shard_audit.read_webdataset_members(_archives(spark, data_dir))


def webdataset_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return shard_audit.webdataset_samples(_archives(spark, data_dir))


def verify_webdataset_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return shard_audit.verify_webdataset_shards(_archives(spark, data_dir))


def shard_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return shard_audit.shard_inventory(_archives(spark, data_dir))


def incomplete_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return shard_audit.incomplete_runs(_archives(spark, data_dir))


def duplicate_samples_in_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return shard_audit.duplicate_samples_in_dataset(_archives(spark, data_dir))


def split_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return shard_audit.split_leakage_check(_archives(spark, data_dir))


def dataset_manifest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return shard_audit.dataset_manifest_coverage(_archives(spark, data_dir), _manifest(spark, data_dir))


def shard_size_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return shard_audit.shard_size_balance(_archives(spark, data_dir))


def shard_image_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    _ready(spark)
    return shard_audit.shard_image_sizes(_archives(spark, data_dir))


def reshard_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every earlier run's published samples rewritten into three closed shards per split."""
    _ready(spark)
    out = new_work_dir(spark, "reshard")
    maintenance.reshard_dataset(_archives(spark, data_dir), out, 3, SEED)
    return maintenance.read_resharded(out, spark)


def close_unfinished_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published earlier archive copied below a new folder, unfinished ones closed."""
    _ready(spark)
    out = new_work_dir(spark, "closed-archives")
    report = fs.join(out, "_report")
    maintenance.close_unfinished_archives(_archives(spark, data_dir), fs.join(out, "archives")).write.parquet(report)
    return spark.read.parquet(report)


def relabel_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every earlier archive rewritten with the current class names; its samples, read back."""
    archives, out = _archives(spark, data_dir), new_work_dir(spark, "relabelled")
    renamed = maintenance.relabel_archives(archives, _classes(spark, data_dir), fs.join(out, "archives"))
    renamed.write.parquet(fs.join(out, "changed"))
    changed = spark.read.parquet(fs.join(out, "changed")).distinct().withColumn("_changed", F.lit(True))
    samples = shard_audit.samples_of(read_webdataset(spark, fs.join(out, "archives"), with_data=True))
    return samples.join(changed, ["archive", "sample_key"], "left").select(
        "archive", "sample_key", "label", "path", "label_index", "image_md5",
        F.coalesce("_changed", F.lit(False)).alias("changed"),
    )


def remove_withdrawn_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier archives written anew without images whose removal was requested; all samples, read back."""
    out = new_work_dir(spark, "without-withdrawn")
    return withdrawal.remove_withdrawn_images(_archives(spark, data_dir), load(spark, data_dir, "removal_requests"), out)


def merge_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All earlier runs merged into one data set of 224 x 224 images, read back."""
    out = new_work_dir(spark, "merged")
    sizes = reuse.merge_datasets(_archives(spark, data_dir), _default_config(out))
    return builds.read_samples(spark, out).join(sizes, "sample_key").select(
        "split", *_SPLIT_COLUMNS[2:6], "stored_width", "image_width", "image_height"
    )


def rebuild_reusing_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default build with resized images taken from earlier archives where they are current."""
    out = new_work_dir(spark, "rebuilt")
    manifest, files = _manifest(spark, data_dir), _files(spark, data_dir)
    result, reused = reuse.rebuild_reusing_archives(manifest, files, _archives(spark, data_dir), _default_config(out))
    samples = builds.read_samples(spark, out).join(reused, "path", "left")
    taken = samples.where(F.col("archive_time").isNotNull()).count()
    log.info("reused %d, fetched %d, rejected %d rows", taken, result.written_total - taken, result.rejected)
    return samples.select("split", *_SPLIT_COLUMNS[2:6], "archive_time", "image_width", "image_height")


# --- build history -------------------------------------------------------------------------------


def build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Written samples, rejected rows and wall time of every build run."""
    return build_history.build_report(load(spark, data_dir, "build_summaries"), load(spark, data_dir, "build_rejects"))


def retry_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that earlier builds set aside, built again; the recovered samples, read back."""
    out = new_work_dir(spark, "retried")
    rejects, summaries = load(spark, data_dir, "build_rejects"), load(spark, data_dir, "build_summaries")
    retry.retry_rejected_rows(rejects, summaries, _files(spark, data_dir), _default_config(out))
    folder = F.regexp_replace("archive", "/[^/]+$", "")
    split = F.regexp_extract(folder, "/(train|valid|test)$", 1)
    return builds.read_samples(spark, out).select(
        F.regexp_replace(folder, "/(train|valid|test)$", "").alias("run"),
        F.when(split != "", split).alias("split"),
        *_SPLIT_COLUMNS[2:],
    )
