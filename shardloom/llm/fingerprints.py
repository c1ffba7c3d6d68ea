"""Document fingerprints by winnowing over word k-grams, in Spark SQL functions only.

Every run of ``k`` words gets a hash. From each window of neighbouring hashes the smallest is kept,
and of equal ones the rightmost, with its position. Two texts that share a passage of at least
``window + k - 1`` words therefore share a kept hash, wherever the passage stands.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM_WORDS = 5
WINDOW_GRAMS = 4

# Low bits of a packed item, which hold the place; enough for any text that fits a row.
_PLACE_BITS = 28
_PLACES = (1 << _PLACE_BITS) - 1


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _paired(left: Column, right: Column, distance: int, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine(left[i], right[i + distance])`` wherever both exist."""
    size = F.greatest(F.size(right) - distance, F.lit(0))
    return F.zip_with(F.slice(left, F.lit(1), size), F.slice(right, F.lit(distance + 1), size), combine)


def _spans(values: Column, length: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Combines every ``length`` neighbours, doubling the span with each pass."""

    def grow(have: Column, span: int) -> Column:
        if span == length:
            return have
        step = min(span, length - span)
        if step == span:
            return _once(_paired(have, have, span, combine), lambda wider: grow(wider, 2 * span))
        rest = _spans(values, step, combine)
        return _once(rest, lambda tail: _paired(have, tail, span, combine))

    return grow(values, 1)


def _padded(values: Column, size: int, filler: Column) -> Column:
    return _once(
        values,
        lambda v: F.when(F.size(v) >= size, v).otherwise(
            F.concat(v, F.array_repeat(filler, F.greatest(F.lit(size) - F.size(v), F.lit(0))))
        ),
    )


def winnow(text: Column, k: int = GRAM_WORDS, window: int = WINDOW_GRAMS) -> Column:
    """The fingerprint of a text: an array of kept hashes with their positions, in text order.

    Each item packs a 36-bit hash and the place of its k-gram, in words from the start (see
    ``positions``). Words are parted by white space. A text with fewer than ``k`` words has one hash
    for all of them, so null and empty texts share one fingerprint; equal texts always have equal
    fingerprints.
    """
    words = F.split(F.translate(F.coalesce(text, F.lit("")), "\n\t\r\v\f", "     "), " ")
    hashes = _padded(F.transform(words, lambda w: F.xxhash64(w)), k, F.lit(0).cast("bigint"))

    def select(grams: Column) -> Column:
        # The hash leads and the place counts down, so the least value is the rightmost smallest hash.
        countdown = F.sequence(F.lit(_PLACES), F.lit(_PLACES + 1) - F.size(grams), F.lit(-1).cast("bigint"))
        placed = F.zip_with(grams, countdown, lambda h, place: h.bitwiseAND(F.lit(~_PLACES)).bitwiseOR(place))
        return _spans_of(_padded(placed, window, F.lit((1 << 63) - 1)), window, lambda a, b: F.least(a, b))

    return F.array_distinct(_once(_spans_of(hashes, k, lambda a, b: F.xxhash64(a, b)), select))


def _spans_of(values: Column, length: int, combine: Callable[[Column, Column], Column]) -> Column:
    return _once(values, lambda v: _spans(v, length, combine))


def positions(fingerprint: Column) -> Column:
    """The place of each kept k-gram, in words from the start of the text."""
    return F.transform(fingerprint, lambda v: (F.lit(_PLACES) - v.bitwiseAND(F.lit(_PLACES))).cast("int"))


def _hashes(fingerprint: Column) -> Column:
    return F.array_distinct(F.transform(fingerprint, lambda v: F.shiftright(v, _PLACE_BITS)))


def digest(fingerprint: Column) -> Column:
    """A short name of a fingerprint: equal for equal fingerprints, hashes and positions alike."""
    return F.lower(F.concat(*[F.lpad(F.hex(F.xxhash64(F.lit(seed), fingerprint)), 16, "0") for seed in (0, 1)]))


def likeness(one: Column, other: Column) -> Column:
    """The share of kept hashes that two fingerprints have in common, from 0 to 1 (Jaccard)."""

    def compare(h: Column) -> Column:
        both = F.size(F.array_intersect(h["a"], h["b"]))
        return _once(both, lambda n: n / (F.size(h["a"]) + F.size(h["b"]) - n))

    return _once(F.struct(_hashes(one).alias("a"), _hashes(other).alias("b")), compare)
