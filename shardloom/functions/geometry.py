"""Resize geometry as integer column arithmetic; the codec only moves pixels.

Sizes are positive, so ``div`` (truncating) equals floor division. Both boxes are centred and an
odd spare pixel goes to the right or bottom.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(a: Column, b: Column | int) -> Column:
    """Exact integer division of non-negative a by positive b."""
    a = a.cast("bigint")
    b = F.lit(b) if isinstance(b, int) else b.cast("bigint")
    return ((a - F.pmod(a, b)) / b).cast("int")


def letterbox_box(w: Column, h: Column, W: int, H: int) -> dict[str, Column]:
    """Fit w x h inside W x H keeping the aspect ratio: box_x, box_y, box_width, box_height."""
    w64 = w.cast("bigint")
    h64 = h.cast("bigint")
    wide = h64 * W < w64 * H
    bw = F.when(wide, F.lit(W)).otherwise(int_div(w64 * H, h64)).cast("int")
    bh = F.when(wide, int_div(h64 * W, w64)).otherwise(F.lit(H)).cast("int")
    return {
        "box_x": int_div(F.lit(W) - bw, 2),
        "box_y": int_div(F.lit(H) - bh, 2),
        "box_width": bw,
        "box_height": bh,
    }


def center_crop_box(w: Column, h: Column) -> dict[str, Column]:
    """The largest centred square: crop_x, crop_y, crop_side."""
    side = F.least(w, h)
    return {
        "crop_x": int_div(w - side, 2),
        "crop_y": int_div(h - side, 2),
        "crop_side": side.cast("int"),
    }
