"""Image operators on made-up images: colour bands locate crops, bars and transparency."""

import os
import zipfile

import pytest
from pyspark.sql import functions as F

from imagedata import bmp, flat, png, png_header_only, striped_png
from shardloom.config import RESIZE_ERROR, BuildConfig
from shardloom.operators import images
from shardloom.plans.build import build_single_dataset
from shardloom.session import prepare

RED, GREEN, BLUE = (255, 0, 0), (0, 255, 0), (0, 0, 255)


def bands(x, y):
    # Three vertical colour bands over a 300 x 100 image.
    return RED if x < 100 else GREEN if x < 200 else BLUE


FILES = {
    "bands.png": png(300, 100, bands),
    "clear.png": png(40, 40, flat((10, 20, 30, 0)), "RGBA"),
    "grey.png": png(30, 50, lambda x, y: 200, "L"),
    "picture.bmp": bmp(64, 32, flat((0, 0, 255))),
    "thin.png": png(225, 1, flat(RED)),
    "huge.png": png_header_only(60000, 45000),
    "half.png": png(80, 80, bands)[:120],
    "empty.jpg": b"",
    "error.jpg": b"<html>not found</html>",
}


@pytest.fixture(scope="module")
def files(spark):
    prepare(spark)
    return spark.createDataFrame(list(FILES.items()), "path string, content binary")


def _probe(spark, df, points):
    probed = images.probe_pixels(df.where(F.col("jpeg").isNotNull()).select("path", F.col("jpeg").alias("content")), F.lit(points))
    return {
        r["path"]: [None if p is None else (p >> 16 & 255, p >> 8 & 255, p & 255) for p in r["decoded"]["pixels"]]
        for r in probed.collect()
    }


def close(a, b, tol=40):
    return all(abs(x - y) <= tol for x, y in zip(a, b))


def test_validity(files):
    rows = {r["path"]: r["is_valid"] for r in images.validate_images(files).collect()}
    assert rows == {
        "bands.png": True, "clear.png": True, "grey.png": True, "picture.bmp": True, "thin.png": True,
        "huge.png": False, "half.png": False, "empty.jpg": False, "error.jpg": False,
    }


def test_letterbox_bars_colours_and_rejects(spark, files):
    out = images.resize_letterbox(files, 224, 224)
    rows = {r["path"]: r for r in out.collect()}
    assert (rows["bands.png"]["box_width"], rows["bands.png"]["box_height"], rows["bands.png"]["box_y"]) == (224, 74, 75)
    assert rows["thin.png"]["error_code"] == RESIZE_ERROR and rows["thin.png"]["box_height"] == 0
    for bad in ("huge.png", "half.png", "empty.jpg", "error.jpg"):
        assert rows[bad]["error_code"] == RESIZE_ERROR and rows[bad]["out_width"] is None
    assert (rows["bands.png"]["out_width"], rows["bands.png"]["out_height"]) == (224, 224)
    px = _probe(spark, out, "20,112;112,112;200,112;112,10;112,215")
    left, mid, right, top, bottom = px["bands.png"]
    assert close(left, RED) and close(mid, GREEN) and close(right, BLUE)
    assert close(top, (0, 0, 0)) and close(bottom, (0, 0, 0))
    assert close(px["clear.png"][1], (0, 0, 0))


def test_center_crop_keeps_the_middle_over_white(spark, files):
    out = images.resize_center_crop(files, 224, 224)
    rows = {r["path"]: r for r in out.collect()}
    assert (rows["bands.png"]["crop_x"], rows["bands.png"]["crop_side"]) == (100, 100)
    assert rows["thin.png"]["error_code"] is None and rows["thin.png"]["out_channels"] == 3
    px = _probe(spark, out, "5,5;112,112;218,218")
    assert all(close(p, GREEN) for p in px["bands.png"])
    assert close(px["clear.png"][1], (255, 255, 255))


def test_encode_keeps_size_and_flattens_on_white(spark, files):
    out = images.encode_jpeg(files)
    rows = {r["path"]: r for r in out.collect()}
    assert (rows["grey.png"]["out_width"], rows["grey.png"]["out_height"], rows["grey.png"]["out_channels"]) == (30, 50, 3)
    px = _probe(spark, out, "15,25")
    grey = px["grey.png"][0]
    assert max(grey) - min(grey) <= 6 and close(grey, (200, 200, 200), 10)
    assert close(px["clear.png"][0], (255, 255, 255))
    assert rows["error.jpg"]["error_code"] == "IMAGE_ENCODE_EXCEPTION"


def test_prepare_resolves_the_mode_exactly(files, caplog):
    assert {r["mode_applied"] for r in images.prepare_images(files, 64, "Center-Crop").collect()} == {"letterbox"}
    assert {r["mode_applied"] for r in images.prepare_images(files, 64, "center-crop").collect()} == {"center-crop"}


def test_render_runs_once_per_row_under_filters(files):
    plan = images.resize_letterbox(files, 64, 64).where(F.col("error_code").isNull())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("image_render(") == 1


def test_images_of_seventy_million_pixels_are_decoded_in_bands(spark, scratch):
    large = spark.createDataFrame([("large.png", striped_png(7000, 10000, [0, 80, 160, 240]))], "path string, content binary")
    assert images.validate_images(large).first()["is_valid"]
    stripes = "112,20;112,80;112,140;112,200"
    for resize in (images.resize_letterbox, images.resize_center_crop):
        out = resize(large, 224, 224)
        row = out.first()
        assert (row["error_code"], row["src_width"], row["src_height"]) == (None, 7000, 10000)
        for found, grey in zip(_probe(spark, out, stripes)["large.png"], (0, 80, 160, 240)):
            assert close(found, (grey,) * 3, 6)
    manifest = spark.createDataFrame([("a", "large.png", 1)], "label string, path string, label_index bigint")
    result = build_single_dataset(manifest, large, BuildConfig(output_dir=scratch, train_shards=1))
    assert (result.written_total, result.rejected) == (1, 0)


def test_the_mode_warning_comes_with_every_job(files, caplog):
    for _ in range(2):
        caplog.clear()
        images.prepare_images(files, 64, "Center-Crop")
        assert len([r for r in caplog.records if "letterboxing" in r.message]) == 1


def test_jpeg_cut_inside_its_pixel_data_still_decodes(spark, files):
    encoded = images.encode_jpeg(files.where(F.col("path") == "bands.png")).select("jpeg").first()["jpeg"]
    cut = bytes(encoded[: len(encoded) * 2 // 3])
    df = spark.createDataFrame([("cut.jpg", cut)], "path string, content binary")
    row = images.validate_images(df).first()
    assert row["is_valid"] and row["error_code"] is None
    sized = images.resize_letterbox(df, 64, 64).first()
    assert (sized["src_width"], sized["src_height"], sized["out_width"]) == (300, 100, 64)


def test_codec_compiles_against_the_running_jvm(spark, scratch):
    from shardloom.functions.codec import build_jar, jvm_class_path

    assert "jar" in jvm_class_path(spark)
    target = os.path.join(scratch, "codec.jar")
    assert build_jar(spark, target) == target
    with zipfile.ZipFile(target) as jar:
        assert any(name.endswith("ImageCodec$Header.class") for name in jar.namelist())


def test_manifest_jobs_need_no_compiler(spark, sf001, monkeypatch):
    from shardloom import jobs
    from shardloom.functions import codec

    monkeypatch.setattr(codec, "build_jar", lambda *a: pytest.fail("compiled for a manifest job"))
    monkeypatch.setattr(codec, "register_codec", lambda *a: pytest.fail("registered for a manifest job"))
    assert jobs.to_records(spark, sf001).count() > 0


def test_compiler_messages_are_shown(spark, monkeypatch, scratch):
    from shardloom.functions import codec

    monkeypatch.setattr(codec, "jvm_class_path", lambda _: "")
    with pytest.raises(RuntimeError, match="org.apache.spark"):
        codec.build_jar(spark, os.path.join(scratch, "codec.jar"))
