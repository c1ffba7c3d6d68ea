"""Seeded, data-derived hashes.

Order, split and sample keys derive from md5 of the row's own values instead of a random
generator, so reruns, retried tasks, repartitioned inputs and SQL checks all agree:

    H(tag, x) = md5(tag || ':' || seed || ':' || x)      lower-case hex
    N(tag, x) = the first 8 hex digits of H as an unsigned 32-bit integer
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_md5(tag: str, value: Column, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{tag}:{seed}:"), value.cast("string")))


def seeded_u32(tag: str, value: Column, seed: int) -> Column:
    return F.conv(F.substring(seeded_md5(tag, value, seed), 1, 8), 16, 10).cast("bigint")


def seeded_unit(tag: str, value: Column, seed: int) -> Column:
    """A double in [0, 1) from N(tag, value) / 2^32."""
    return seeded_u32(tag, value, seed) / F.lit(4294967296.0)


def uuid_form(hex32: Column) -> Column:
    """Groups 32 hex digits as 8-4-4-4-12."""
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )
