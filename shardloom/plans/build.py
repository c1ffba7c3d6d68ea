"""The dataset build: manifest rows to letterboxed or centre-cropped JPEG samples in tar shards.

Plan, for a manifest M of labelled paths and a table F of stored files (path, content):

1. Project M to (label, path, label_index), number copies of identical rows and derive each row's
   sample key and order hash from its values; keep the first ``limit`` rows by that order.
2. Assign the split from a hash of the path and the shard from a hash of the key. All of this is
   known before any file is read.
3. Render each needed file once: F semi-joined with the distinct needed paths, then decoded,
   resized and encoded in the JVM. The rendered table is checkpointed, so retries and the two
   outputs below never decode a file twice.
4. Join rows to rendered files by path (hot paths salted), giving samples and rejects.
   Splits without a given shard count are now cut into archives of a target size.
5. Route samples to partitions by shard, large shards to several ones and small shards together, sort
   each by the order hash and write the shards through the ``webdataset`` sink; write the rejects with their stage and error code.
"""

from __future__ import annotations

import dataclasses
import logging
import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardloom.config import READ_ERROR, RESIZE_ERROR, BuildConfig
from shardloom.functions.records import RECORD_FIELDS, RECORD_SCHEMA, parse_record, record_json
from shardloom.operators.images import decode_partitions, header, prepare_images, spread_for_decode
from shardloom.operators.joins import hot_keys, salted_join
from shardloom.operators.samples import cut_by_size, route_to_shards, sample_members, stored_size
from shardloom.operators.sampling import assign_sample_keys, random_limit, shard_of, split_of
from shardloom.session import checkpoint_root, default_parallelism, prepare
from shardloom.sources import fs
from shardloom.sources.files import FileErrors, read_stored_files
from shardloom.sources.manifest import to_records
from shardloom.sources.webdataset import DEFAULT_MARKER, published_files, read_webdataset, write_webdataset

log = logging.getLogger("shardloom.build")

REJECTS_DIR = "_rejects"

# A needed-path set known to be at most this many rows is broadcast to filter the stored files
# without shuffling their bytes.
BROADCAST_PATHS = 100_000

# When at least this share of the stored files is needed, every stored file is rendered in place
# instead of semi-joining the file bytes with the needed paths.
RENDER_IN_PLACE_SHARE = 0.8


@dataclasses.dataclass(frozen=True)
class BuildResult:
    output_dir: str
    shard_counts: dict[str, int]
    written: dict[str, int]
    rejected: int
    rejects_path: str
    files: list[str]

    @property
    def written_total(self) -> int:
        return sum(self.written.values())


def shard_counts(config: BuildConfig, parallelism: int) -> dict[str, int]:
    """Shard count per split folder; 0 becomes max(1, ceil(parallelism * share of the split)).

    For samples whose sizes are not known yet; a build replaces such counts by ``plan_by_size``.
    """
    def auto(count: int, share: float) -> int:
        return count if count > 0 else max(1, math.ceil(parallelism * share))

    if config.single_dataset:
        return {"": auto(config.train_shards, 1.0)}
    train_share = 1.0 - config.test_proportion - config.valid_proportion
    return {
        "train": auto(config.train_shards, train_share),
        "valid": auto(config.valid_shards, config.valid_proportion),
        "test": auto(config.test_shards, config.test_proportion),
    }


def plan_rows(manifest: DataFrame, config: BuildConfig, counts: dict[str, int], scope: str = "") -> DataFrame:
    """Selected manifest rows with sample_key, order_hash, split and shard; no file is read."""
    keyed = random_limit(assign_sample_keys(to_records(manifest), config.seed, scope), config.limit)
    if config.single_dataset:
        split = F.lit("")
    else:
        split = split_of(F.col(config.split_key), config.test_proportion, config.valid_proportion, config.seed)
    return place_rows(keyed, split, config, counts)


def place_rows(keyed: DataFrame, split: Column, config: BuildConfig, counts: dict[str, int]) -> DataFrame:
    """Adds ``split`` and the ``shard`` within it to rows with a sample key."""
    count_of = None
    for name, n in counts.items():
        cond = F.coalesce(split, F.lit("")) == F.lit(name)
        count_of = F.when(cond, F.lit(n)) if count_of is None else count_of.when(cond, F.lit(n))
    return keyed.withColumn("split", split).withColumn(
        "shard", shard_of(F.col("sample_key"), F.coalesce(count_of, F.lit(1)), config.seed)
    )


def render_needed(rows: DataFrame, files: DataFrame | None, config: BuildConfig, keep: tuple[str, ...] = ()) -> DataFrame:
    """path, jpeg, error for every stored file some selected row names, each rendered once.

    ``keep`` names further columns of ``files`` to carry along.

    The distinct needed paths are counted first (a job over narrow rows). A set of at most
    ``BROADCAST_PATHS`` paths is broadcast to filter the file scan in place, and the surviving
    files are spread for decoding. A larger set that covers most stored files renders every file
    where it is read; otherwise both sides are hashed on the path into as many partitions as
    decoding needs, so the needed file bytes are shuffled once.
    """
    needed = rows.where(F.col("path").isNotNull()).select("path").distinct()
    count = needed.count()
    parts = decode_partitions(rows.sparkSession, count)
    if files is None:
        if not config.base_dir:
            raise ValueError("give a table of stored files or a base_dir to read them from")
        stored = read_stored_files(needed.repartition(parts), config.base_dir)
        rendered = prepare_images(stored, config.image_size, config.resize_mode)
        # A file that cannot be read has no content, and the reason why is its error.
        return rendered.select(
            "path", "jpeg", F.col("jpeg").isNotNull().alias("rendered"), F.coalesce("read_error", "error").alias("error"), F.col("read_error").isNull().alias("found")
        )
    stored = files.select("path", "content", *keep)
    if count <= BROADCAST_PATHS:
        scan_parts = stored._jdf.rdd().getNumPartitions()
        stored = stored.join(F.broadcast(needed), "path", "left_semi")
        if scan_parts < parts:
            stored = stored.repartition(parts)
    else:
        stored_count = files.count()
        if count >= RENDER_IN_PLACE_SHARE * stored_count:
            # Nearly every stored file is needed: render them where they are read and shuffle only
            # the small JPEGs, rather than shuffling every file's bytes to filter out a few.
            stored = spread_for_decode(stored, stored_count)
        else:
            stored = stored.repartition(parts, "path").join(needed.repartition(parts, "path"), "path", "left_semi")
    rendered = prepare_images(stored, config.image_size, config.resize_mode)
    return rendered.select("path", "jpeg", F.col("jpeg").isNotNull().alias("rendered"), "error", F.lit(True).alias("found"), *keep)


def outcomes(rows: DataFrame, rendered: DataFrame) -> DataFrame:
    """Every selected row with its rendered image or its failure stage and error code."""
    hot = hot_keys(rows, "path")
    joined = salted_join(rows, rendered, "path", "left", F.xxhash64("sample_key"), hot)
    fetch_failed = F.col("path").isNull() | ~F.coalesce("found", F.lit(False))
    # The flag, not the JPEG bytes, decides the outcome, so the rejects never read image bytes.
    render_failed = ~F.col("rendered")
    return (
        joined.withColumn("stage", F.when(fetch_failed, F.lit("fetch")).when(render_failed, F.lit("resize")))
        .withColumn(
            "error_code",
            F.when(fetch_failed, F.lit(READ_ERROR)).when(render_failed, F.lit(RESIZE_ERROR)),
        )
        .withColumn(
            "error_message",
            F.when(F.col("path").isNull(), F.lit("null path"))
            .when(F.col("found").isNull(), F.lit("no stored file has this path"))
            .otherwise(F.col("error")),
        )
        .drop("found", "error", "rendered")
    )


def plan_by_size(
    rows: DataFrame, rendered: DataFrame, config: BuildConfig, splits: list[str], record: Column | None = None
) -> DataFrame:
    """(sample_key, split, shard) for every sample of ``splits``, cut by ``config.shard_bytes``."""
    chosen = rows.where(F.coalesce("split", F.lit("")).isin(splits)).drop("shard")
    samples = sample_sizes(chosen, rendered, record)
    return cut_by_size(samples.select("sample_key", "split", "order_hash", "size"), config.shard_bytes).select("sample_key", "split", "shard")


def sample_sizes(rows: DataFrame, rendered: DataFrame, record: Column | None = None) -> DataFrame:
    """The rows that become samples with ``size``, their bytes in an archive; no image bytes are read."""
    samples = outcomes(rows, rendered.drop("jpeg")).where(F.col("stage").isNull())
    return samples.withColumn("size", stored_size([F.col("jpeg_bytes"), F.octet_length(record_json() if record is None else record)]))


def build_outcomes(manifest: DataFrame, files: DataFrame, config: BuildConfig, scope: str = "") -> DataFrame:
    """Every selected row of a build with split, shard, key and either its JPEG or its failure,
    without writing anything."""
    config.validate()
    spark = manifest.sparkSession
    prepare(spark)
    counts = shard_counts(config, default_parallelism(spark))
    rows = plan_rows(manifest, config, counts, scope)
    return outcomes(rows, render_needed(rows, files, config))


def build_dataset(
    manifest: DataFrame,
    files: DataFrame | None,
    config: BuildConfig,
    scope: str = "",
    prefix: str = "output",
    marker: str = "_SUCCESS",
    render: Callable[[DataFrame, DataFrame | None, BuildConfig], DataFrame] | None = None,
) -> BuildResult:
    """Runs the build into ``config.output_dir`` and returns what was written and rejected.

    ``render`` may replace ``render_needed`` where some images are already at hand.
    """
    config.validate()
    spark = manifest.sparkSession
    prepare(spark)
    checkpoint_root(spark)
    if not config.overwrite and not scope and published_files(config.output_dir):
        raise FileExistsError(f"{config.output_dir} already holds archives; pass overwrite=True to replace them")
    counts = shard_counts(config, default_parallelism(spark))
    scratch = fs.join(checkpoint_root(spark), f"build-{uuid.uuid4().hex}")
    try:
        return _build(spark, manifest, files, config, counts, scope, prefix, marker, scratch, render or render_needed)
    finally:
        fs.remove_tree(scratch)


def _check_read_errors(rendered: DataFrame, most: float) -> None:
    """Stops a build whose storage lost more than the share ``most`` of the files that exist."""
    unreadable, files = rendered.agg(F.count(F.when(~F.col("found"), True)), F.count(F.lit(1))).first()
    if unreadable > most * files:
        raise FileErrors(f"{unreadable} of {files} stored files cannot be read; max_unreadable is {most}")
    if unreadable:
        log.warning("%d of %d stored files cannot be read; their rows are rejected", unreadable, files)


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` to ``path`` and reads it back: the lineage stops here, so later stages and
    task retries read the table instead of recomputing it."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _build(spark, manifest, files, config, counts, scope, prefix, marker, scratch, render) -> BuildResult:
    rows = materialise(plan_rows(manifest, config, counts, scope), fs.join(scratch, "rows"))
    rendered = materialise(render(rows, files, config).withColumn("jpeg_bytes", F.length("jpeg")), fs.join(scratch, "rendered"))
    if files is None:
        _check_read_errors(rendered, config.max_unreadable)
    return store_build(rows, rendered, config, counts, scratch, scope=scope, prefix=prefix, marker=marker)


def store_build(
    rows: DataFrame,
    rendered: DataFrame,
    config: BuildConfig,
    counts: dict[str, int],
    scratch: str,
    record: Column | None = None,
    row_columns: tuple[str | Column, ...] = RECORD_FIELDS,
    scope: str = "",
    prefix: str = "output",
    marker: str = "_SUCCESS",
) -> BuildResult:
    """Writes placed rows with their rendered images as archives, and the other rows as rejects.

    Both tables are read several times, so they should be stored ones. ``record`` is the JSON to keep
    beside each image, and ``row_columns`` are what a reject shows of its row.
    """
    spark = rows.sparkSession
    given = dict(zip(counts, (config.train_shards, config.valid_shards, config.test_shards)))
    left_open = [split for split in counts if not given[split]]
    if left_open:
        planned = materialise(plan_by_size(rows, rendered, config, left_open, record), fs.join(scratch, "planned"))
        last = dict(map(tuple, planned.groupBy("split").agg(F.max("shard")).collect()))
        counts = given | {split: last.get(split, 0) + 1 for split in left_open}
        cut = planned.select("sample_key", F.col("shard").alias("_cut"))
        rows = rows.join(cut, "sample_key", "left").withColumn("shard", F.coalesce("_cut", "shard")).drop("_cut")
    result = outcomes(rows, rendered.drop("jpeg_bytes"))

    rejects_path = fs.join(config.output_dir, REJECTS_DIR, scope or uuid.uuid4().hex)
    rejects = result.where(F.col("stage").isNotNull()).select(
        *row_columns, "sample_key", "stage", "error_code", "error_message"
    )
    if not scope:
        rejects.write.parquet(rejects_path)
    elif not fs.exists(rejects_path):
        # A batch that is tried again must find all of its rejects or none.
        staging = fs.join(config.output_dir, REJECTS_DIR, f"_staging-{uuid.uuid4().hex}")
        rejects.write.mode("errorifexists").parquet(staging)
        fs.move(staging, rejects_path)
    rejected = spark.read.parquet(rejects_path).count()

    samples = result.where(F.col("stage").isNull()).select(
        "split", "shard", "sample_key", "order_hash", sample_members(F.col("jpeg"), record).alias("members")
    )
    summary = write_webdataset(
        route_to_shards(samples, counts, sizes=sample_sizes(rows, rendered, record)),
        config.output_dir,
        counts,
        compression=config.compression,
        suffix=config.suffix,
        overwrite=config.overwrite,
        prefix=prefix,
        marker=marker,
        report_unlisted=not scope,
    )

    written = {}
    for name, n in summary["per_file"].items():
        split = name.split("/", 1)[0] if "/" in name else ""
        written[split] = written.get(split, 0) + n
    for split in counts:
        written.setdefault(split, 0)
    log.info(
        "build into %s wrote %s samples (%s) and rejected %d rows (%s)",
        config.output_dir, sum(written.values()), written, rejected, rejects_path,
    )
    return BuildResult(config.output_dir, counts, written, rejected, rejects_path, summary["files"])


def build_single_dataset(manifest: DataFrame, files: DataFrame, config: BuildConfig) -> BuildResult:
    """Every surviving sample in ``train_shards`` archives directly under the output folder."""
    return build_dataset(manifest, files, dataclasses.replace(config, single_dataset=True))


def build_split_dataset(manifest: DataFrame, files: DataFrame, config: BuildConfig) -> BuildResult:
    """Samples split into train, valid and test folders, each with its own shard count."""
    return build_dataset(manifest, files, dataclasses.replace(config, single_dataset=False))


def read_samples(spark: SparkSession, path: str, record_schema: str = RECORD_SCHEMA, marker: str = DEFAULT_MARKER) -> DataFrame:
    """The published samples under ``path``: split, shard file name, sample_key, the fields of the parsed
    record, the size of the image member and the archive's path below ``path``."""
    members = read_webdataset(spark, path, with_data=True, marker=marker)
    split = F.when(F.col("archive").contains("/"), F.substring_index(F.col("archive"), "/", 1))
    is_image, is_record = F.col("extension") == "image", F.col("extension") == "record"
    image = F.struct(header(F.col("data")).alias("size"), "member_bytes", "member_md5")
    # Only sizes, digests and records leave the archive's task, never image bytes.
    narrow = members.where(is_image | is_record).select(
        "archive",
        "sample_key",
        F.when(is_image, image).alias("_image"),
        F.when(is_record, F.decode(F.col("data"), "UTF-8")).alias("_record"),
    )
    samples = narrow.groupBy("archive", "sample_key").agg(F.max("_image").alias("_image"), F.max("_record").alias("_record"))
    return samples.withColumn("_rec", parse_record(F.col("_record"), record_schema)).select(
        split.alias("split"),
        F.substring_index(F.col("archive"), "/", -1).alias("shard"),
        "sample_key",
        "_rec.*",
        F.col("_image.size.width").alias("image_width"),
        F.col("_image.size.height").alias("image_height"),
        F.col("_image.member_bytes").alias("image_bytes"),
        F.col("_image.member_md5").alias("image_md5"),
        "archive",
    )
