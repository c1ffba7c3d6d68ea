"""Image operators over tables of stored files (``path``, ``content``).

Geometry is plain column arithmetic (``shardloom.functions.geometry``); decoding, resampling and
encoding run in the JVM through the codec functions. Each image is decoded once and encoded
once per operator. Results pass through a one-element ``explode`` so that later filters on the
result cannot make Catalyst evaluate the codec a second time.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardloom.config import (
    CENTER_CROP,
    ENCODE_ERROR,
    LETTERBOX,
    NOT_VALID_ERROR,
    RESIZE_ERROR,
)
from shardloom.functions.codec import ensure_codec
from shardloom.functions.geometry import center_crop_box, letterbox_box

log = logging.getLogger("shardloom.images")

BLACK = 0x000000
WHITE = 0xFFFFFF


def _int(v) -> Column:
    return (v if isinstance(v, Column) else F.lit(v)).cast("int")


def header(content: Column) -> Column:
    """struct<width, height, channels> from the file header, without decoding pixels."""
    ensure_codec()
    return F.call_function("image_header", content)


def render(
    content: Column,
    source_box: tuple | None,
    canvas: tuple | None,
    target_box: tuple | None,
    smooth: bool,
    background: int,
) -> Column:
    """struct<jpeg, src_width, src_height, error>; a None box means the whole image or canvas."""
    none4 = (None, None, None, None)
    sx, sy, sw, sh = source_box or none4
    cw, ch = canvas or (None, None)
    dx, dy, dw, dh = target_box or none4
    ensure_codec()
    return F.call_function(
        "image_render",
        content,
        _int(sx), _int(sy), _int(sw), _int(sh),
        _int(cw), _int(ch),
        _int(dx), _int(dy), _int(dw), _int(dh),
        F.lit(bool(smooth)),
        F.lit(int(background)).cast("int"),
    )


def inspect(content: Column, probes: Column | str = "") -> Column:
    """struct<valid, width, height, bands, error, pixels> after a full decode."""
    probes = probes if isinstance(probes, Column) else F.lit(probes)
    ensure_codec()
    return F.call_function("image_inspect", content, probes)


# Decoding costs milliseconds per image however small the file, so decode work is spread by
# image count rather than by bytes: at least one partition per task slot, and no more than this
# many images per partition.
IMAGES_PER_TASK = 2000

# Upper bound on decode partitions: beyond this a shuffle's map-by-reduce block count, not the
# decode work, becomes the cost, so larger inputs put more images in each partition instead.
MAX_DECODE_PARTITIONS = 100_000


def decode_partitions(spark, images: int | None = None) -> int:
    slots = max(1, int(spark.sparkContext.defaultParallelism))
    if images is None:
        return slots
    return max(slots, min(MAX_DECODE_PARTITIONS, -(-images // IMAGES_PER_TASK)))


def spread_for_decode(files: DataFrame, images: int | None = None) -> DataFrame:
    """Repartitions a table of stored files when it has fewer partitions than decoding needs.

    A large table already arrives in many scan partitions and is left alone; a small one (a
    single Parquet row group holds thousands of images) would otherwise decode in one task.
    """
    wanted = decode_partitions(files.sparkSession, images)
    if files._jdf.rdd().getNumPartitions() >= wanted:
        return files
    return files.repartition(wanted)


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a struct column computed exactly once per row."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def image_dimensions(files: DataFrame, content: str = "content") -> DataFrame:
    """Adds width and height read from each file's header (null without a recognisable header)."""
    h = header(F.col(content))
    return files.withColumn("_h", h).withColumn("width", F.col("_h.width")).withColumn(
        "height", F.col("_h.height")
    ).drop("_h")


def with_letterbox_box(df: DataFrame, width: int, height: int, w: str = "width", h: str = "height") -> DataFrame:
    box = letterbox_box(F.col(w), F.col(h), width, height)
    out = df
    for name, expr in box.items():
        out = out.withColumn(name, F.when(F.col(w).isNotNull() & F.col(h).isNotNull(), expr))
    return out.withColumn("rejected", (F.col("box_width") == 0) | (F.col("box_height") == 0))


def with_center_crop_box(df: DataFrame, w: str = "width", h: str = "height") -> DataFrame:
    out = df
    for name, expr in center_crop_box(F.col(w), F.col(h)).items():
        out = out.withColumn(name, expr)
    return out


def _finish(df: DataFrame, error_code: str) -> DataFrame:
    out = header(F.col("_r.jpeg"))
    return (
        df.withColumn("jpeg", F.col("_r.jpeg"))
        .withColumn("src_width", F.col("_r.src_width"))
        .withColumn("src_height", F.col("_r.src_height"))
        .withColumn("error", F.coalesce(F.col("_r.error"), F.when(F.col("_r.jpeg").isNull(), F.lit("no image header"))))
        .withColumn("error_code", F.when(F.col("jpeg").isNull(), F.lit(error_code)))
        .withColumn("_o", out)
        .withColumn("out_width", F.col("_o.width"))
        .withColumn("out_height", F.col("_o.height"))
        .withColumn("out_channels", F.col("_o.channels"))
        .drop("_r", "_o")
    )


def resize_letterbox(
    files: DataFrame, width: int = 224, height: int = 224, content: str = "content"
) -> DataFrame:
    """Scales each image to fit width x height keeping its aspect ratio, centred on black, as JPEG.

    Adds the header size, the box, ``jpeg`` and ``error_code`` (IMAGE_RESIZE_EXCEPTION when the
    content does not decode or a box side is 0), and the measured output size.
    """
    sized = with_letterbox_box(image_dimensions(files, content), width, height)
    r = render(
        F.col(content),
        None,
        (width, height),
        (F.col("box_x"), F.col("box_y"), F.col("box_width"), F.col("box_height")),
        smooth=True,
        background=BLACK,
    )
    out = _finish(_once(sized, "_r", F.when(F.col("width").isNotNull(), r)), RESIZE_ERROR)
    return out.withColumn("mode_applied", F.lit(LETTERBOX))


def resize_center_crop(
    files: DataFrame, width: int = 224, height: int = 224, content: str = "content"
) -> DataFrame:
    """Cuts the largest centred square and scales it to width x height (nearest pixel), drawn as
    RGB over white, as JPEG."""
    sized = with_center_crop_box(image_dimensions(files, content))
    r = render(
        F.col(content),
        (F.col("crop_x"), F.col("crop_y"), F.col("crop_side"), F.col("crop_side")),
        (width, height),
        (0, 0, width, height),
        smooth=False,
        background=WHITE,
    )
    out = _finish(_once(sized, "_r", F.when(F.col("width").isNotNull(), r)), RESIZE_ERROR)
    return out.withColumn("mode_applied", F.lit(CENTER_CROP))


def encode_jpeg(files: DataFrame, content: str = "content") -> DataFrame:
    """Re-encodes each image at its own size as a three-channel JPEG, transparency over white."""
    r = render(F.col(content), None, None, None, smooth=False, background=WHITE)
    return _finish(_once(files, "_r", r), ENCODE_ERROR)


def prepare_images(
    files: DataFrame, size: int = 224, mode: str = "black", content: str = "content"
) -> DataFrame:
    """Centre crop when ``mode`` is exactly 'center-crop', letterbox for any other string.

    The mode is resolved here, when the plan is built, so each row is rendered once and a job warns once.
    """
    if mode == CENTER_CROP:
        return resize_center_crop(files, size, size, content)
    log.warning("resize mode %r is not %r; letterboxing", mode, CENTER_CROP)
    return resize_letterbox(files, size, size, content)


def validate_images(files: DataFrame, content: str = "content") -> DataFrame:
    """Adds ``is_valid`` (the content decodes completely) and ``error_code``."""
    checked = _once(files, "_i", inspect(F.col(content)))
    return (
        checked.withColumn("is_valid", F.coalesce(F.col("_i.valid"), F.lit(False)))
        .withColumn("error_code", F.when(~F.col("is_valid"), F.lit(NOT_VALID_ERROR)))
        .withColumn("error", F.col("_i.error"))
        .drop("_i")
    )


def probe_pixels(files: DataFrame, probes: Column, content: str = "content") -> DataFrame:
    """Adds ``decoded`` = struct<valid, width, height, bands, error, pixels> at the probe points."""
    return _once(files, "decoded", inspect(F.col(content), probes))


def read_images(spark, folder: str) -> DataFrame:
    """Loads every file below ``folder``, decodes it and re-encodes it as a JPEG of the same
    size: path (relative to the folder), jpeg_width, jpeg_height and error_code
    (IMAGE_RESIZE_EXCEPTION for files that do not decode)."""
    from shardloom.sources.files import read_image_folder

    files = read_image_folder(spark, folder).select("path", "content")
    out = encode_jpeg(files)
    return out.select(
        "path",
        F.col("out_width").alias("jpeg_width"),
        F.col("out_height").alias("jpeg_height"),
        F.when(F.col("jpeg").isNull(), F.lit(RESIZE_ERROR)).alias("error_code"),
    )
