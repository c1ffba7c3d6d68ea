"""Removal of boilerplate lines: lines that many different sites share.

For every line, a HyperLogLog sketch of the sites that use it is built next to the data and merged
by aggregation, so a line on millions of pages costs one small sketch per task. Where a sketch's
estimate is too close to the limit to decide, the line's sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of a sketch's registers; the standard error of an estimate is about 1.04 / sqrt(2 ** 10) = 3 %.
SKETCH_BITS = 10

# Estimates within this share of the limit (over six standard errors) are settled by exact counts.
UNSURE_SHARE = 0.2

# Boilerplate stands on half of all sites in a small corpus. In a large one, so many sites are enough, and
# with fewer than the least number no line is shared by more than chance.
LEAST_SITES, MOST_SITES = 3, 10

# White space that does not count at either end of a line.
_BLANKS = " \t\r\x0b\x0c\u00a0\u3000"


def site_limit(docs: DataFrame, site: str) -> int:
    """The number of sites from which on a line is boilerplate."""
    sites = docs.agg(F.countDistinct(F.xxhash64(site))).first()[0]
    return max(LEAST_SITES, min(MOST_SITES, -(-sites // 2)))



def _line_rows(docs: DataFrame, site: str, min_chars: int) -> DataFrame:
    """(line, site, doc_id, place, text) for every line that may be boilerplate; all but id and place are hashes."""
    line = F.trim(F.col("_line"), F.lit(_BLANKS))
    return (
        docs.select("doc_id", F.xxhash64(site).alias("_site"), F.xxhash64("text").alias("_text"), F.posexplode(F.split("text", "\n")).alias("_place", "_line"))
        .where((F.length(line) >= min_chars) & line.rlike(r"[\p{L}\p{N}]"))
        .select(F.xxhash64(line).alias("line"), F.col("_site").alias("site"), "doc_id", F.col("_place").alias("place"), F.col("_text").alias("text"))
    )


def shared_lines(docs: DataFrame, site: str = "source", min_sites: int | None = None, min_chars: int = 1) -> DataFrame:
    """The hashes of lines found on at least ``min_sites`` sites, with the first row that has each.

    ``first`` names the occurrence with the smallest ``doc_id``, by its id, place and the text's hash.
    """
    min_sites = min_sites or site_limit(docs, site)
    rows = _line_rows(docs, site, min_chars)
    sketched = rows.groupBy("line").agg(
        F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"), F.min(F.struct("doc_id", "place", "text")).alias("first")
    )
    estimated = sketched.select("line", "first", F.hll_sketch_estimate("sketch").alias("sites"))
    likely = estimated.where(F.col("sites") >= min_sites * (1 - UNSURE_SHARE))
    sure = F.col("sites") > min_sites * (1 + UNSURE_SHARE)
    unsure = likely.where(~sure)
    exact = (
        rows.join(unsure.select("line"), "line", "left_semi").select("line", "site").distinct()
        .groupBy("line").agg(F.count(F.lit(1)).alias("sites")).where(F.col("sites") >= min_sites)
    )
    settled = unsure.join(exact.select("line"), "line", "left_semi")
    return likely.where(sure).unionByName(settled).select("line", "first")


def _without(text: Column, places: Column) -> Column:
    kept = F.filter(F.split(text, "\n"), lambda _, place: ~F.array_contains(places, place))
    return F.when(places.isNull(), text).otherwise(F.array_join(kept, "\n"))


def remove_shared_lines(
    docs: DataFrame,
    site: str = "source",
    min_sites: int | None = None,
    min_chars: int = 1,
    keep_first: bool = True,
) -> DataFrame:
    """Takes boilerplate lines out of every text and adds ``removed_lines``, their number.

    A line is boilerplate if at least ``min_sites`` different values of ``site`` use it, compared
    without surrounding white space; without that limit, it is half of all sites, but at least 3 and at most 10. With ``keep_first`` its first occurrence, by ``doc_id`` and place,
    stays, so no content is lost altogether. All other lines and all documents are kept as they are.

    Null texts stay null. A null site counts as a site of its own. Rows may share a ``doc_id`` or have
    none: each text loses only its own lines, and rows with equal id and text are treated alike. Further columns are kept, except one named
    ``removed_lines``, which is replaced. Lines without any letter or digit,
    and those shorter than ``min_chars``, always stay.
    """
    shared = shared_lines(docs, site, min_sites, min_chars)
    found = _line_rows(docs, site, min_chars).select("line", "doc_id", "place", "text").join(shared, "line")
    if keep_first:
        found = found.where(~F.struct("doc_id", "place", "text").eqNullSafe(F.col("first")))
    marked = found.groupBy(F.struct("doc_id", "text").alias("_doc")).agg(F.collect_set("place").alias("_places"))
    columns = [c for c in docs.columns if c != "removed_lines"]
    same = F.col("doc_id").eqNullSafe(F.col("_doc.doc_id")) & (F.xxhash64("text") == F.col("_doc.text"))
    joined = docs.select(*[F.col(f"`{c}`") for c in columns]).join(marked, same, "left")
    kept = [_without(F.col("text"), F.col("_places")).alias(c) if c == "text" else F.col(f"`{c}`") for c in columns]
    return joined.select(*kept, F.coalesce(F.size("_places"), F.lit(0)).alias("removed_lines"))
