from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shardloom.functions.geometry import center_crop_box, letterbox_box

CASES = [
    # w, h, letterbox (tw, th, x, y), crop (x, y, side), all at 224 x 224
    (640, 480, (224, 168, 0, 28), (80, 0, 480)),
    (480, 640, (168, 224, 28, 0), (0, 80, 480)),
    (500, 500, (224, 224, 0, 0), (0, 0, 500)),
    (1024, 685, (224, 149, 0, 37), (169, 0, 685)),
    (10, 5, (224, 112, 0, 56), (2, 0, 5)),
    (1, 1, (224, 224, 0, 0), (0, 0, 1)),
    (224, 1, (224, 1, 0, 111), (111, 0, 1)),
    (225, 1, (224, 0, 0, 112), (112, 0, 1)),
]


def _boxes(spark, sizes, W, H):
    df = spark.createDataFrame(sizes, "w int, h int")
    lb = letterbox_box(F.col("w"), F.col("h"), W, H)
    cc = center_crop_box(F.col("w"), F.col("h"))
    return df.select(
        "w", "h", lb["box_width"], lb["box_height"], lb["box_x"], lb["box_y"], cc["crop_x"], cc["crop_y"], cc["crop_side"]
    ).collect()


def test_worked_cases(spark):
    rows = {(r[0], r[1]): tuple(r[2:]) for r in _boxes(spark, [(w, h) for w, h, _, _ in CASES], 224, 224)}
    for w, h, letterbox, crop in CASES:
        assert rows[(w, h)] == letterbox + crop


def test_non_square_canvas(spark):
    (row,) = _boxes(spark, [(640, 480)], 200, 100)
    assert tuple(row[2:6]) == (133, 100, 33, 0)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 5000), st.integers(1, 5000)), min_size=50, max_size=50),
       st.integers(1, 400), st.integers(1, 400))
def test_box_fits_and_touches_two_edges(spark, sizes, W, H):
    for w, h, bw, bh, bx, by, cx, cy, side in _boxes(spark, sizes, W, H):
        assert 0 <= bx and 0 <= by and bx + bw <= W and by + bh <= H
        assert (bw == W and bx == 0) or (bh == H and by == 0)
        assert 0 <= W - bw - 2 * bx <= 1 and 0 <= H - bh - 2 * by <= 1
        assert side == min(w, h) and cx + side <= w and cy + side <= h
        assert 0 <= (w - side) - 2 * cx <= 1 and 0 <= (h - side) - 2 * cy <= 1
