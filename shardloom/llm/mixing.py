"""Mixing sources to target weights, with exact quotas for every output shard.

Each source's documents fall into blocks by a seeded hash, so a block is a random part of its
source. A source's quota, in blocks, is divided among the output shards by a splitting tree: every
node draws the left half's share of all remaining blocks from a multivariate hypergeometric
distribution, as if the blocks were dealt from one shuffled deck. Each shard then receives its own
blocks of the source's shuffled block list, and orders its documents by another hash.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardloom.llm.storage import written

WORD = r"[^\x20\x09-\x0D]+"

# Blocks per source and copy, at most; with very many sources each gets fewer.
BLOCK_BITS = 10
MAX_CELLS = 1 << 20

SHARDS = 64

# Documents per output partition, about; larger shards are split by place.
PART_ROWS = 50_000


def target_sizes(sizes: list[int], weights: list[float], total: float, repeats: float) -> list[float]:
    """Shares ``total`` by weight; no target exceeds ``repeats`` times its size, and what a full
    source cannot take goes to the others by their weights."""
    targets = [0.0] * len(sizes)
    open_sources = [i for i, size in enumerate(sizes) if size > 0]
    rest = total
    while open_sources:
        unit = rest / sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if unit * weights[i] >= repeats * sizes[i]]
        if not full:
            for i in open_sources:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = repeats * sizes[i]
            rest -= targets[i]
        open_sources = [i for i in open_sources if i not in full]
    return targets


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Divides each source's block count among ``shards``: row j holds shard j's blocks per source.

    Every column adds up to its quota exactly, and the shards' block totals differ by few blocks.
    """
    rng = np.random.default_rng(seed)
    out = np.zeros((shards, len(quotas)), np.int64)

    def divide(counts: np.ndarray, first: int, last: int) -> None:
        if last - first == 1:
            out[first] = counts
            return
        middle = (first + last) // 2
        share = int(counts.sum()) * (middle - first) // (last - first)
        left = rng.multivariate_hypergeometric(counts, share, method="marginals")
        divide(left, first, middle)
        divide(counts - left, middle, last)

    divide(np.asarray(quotas, np.int64), 0, shards)
    return out


def _cuts(sizes: DataFrame, wanted: dict[int, float], bits: int) -> dict[int, tuple[int, int]]:
    """Per source, the order hash at which its last copy stops, and the words taken from that row.

    ``sizes`` holds ``source_no``, ``order`` (a non-negative hash) and ``size``. The hash range is
    narrowed twice by counting words per cell; only the last cell's rows are put in order.
    """
    left, cells = dict(wanted), {no: 0 for no in wanted}
    for level in (1, 2):
        shift = 63 - level * bits
        near = sizes
        if level > 1:
            keep = sizes.sparkSession.createDataFrame(list(cells.items()), "source_no int, cell bigint")
            near = sizes.join(
                F.broadcast(keep), (sizes["source_no"] == keep["source_no"]) & (F.shiftright("order", shift + bits) == keep["cell"])
            ).select(sizes["source_no"], "order", "size")
        counted = near.groupBy("source_no", F.shiftright("order", shift).alias("cell")).agg(F.sum("size").alias("size"))
        by_source: dict[int, list] = {}
        for no, cell, size in counted.collect():
            by_source.setdefault(no, []).append((cell, size))
        for no in wanted:
            for cell, size in sorted(by_source.get(no, [])):
                cells[no] = cell
                if left[no] < size:
                    break
                left[no] -= size
    keep = sizes.sparkSession.createDataFrame(
        [(no, cells[no], float(left[no])) for no in wanted], "source_no int, cell bigint, left double"
    )
    last = sizes.join(F.broadcast(keep), "source_no").where(F.shiftright("order", 63 - 2 * bits) == F.col("cell"))
    rows = last.groupBy("source_no", "left", "order").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    until = F.sum("size").over(Window.partitionBy("source_no").orderBy("order"))
    cut = rows.withColumn("until", until).where(F.col("until") > F.col("left"))
    cut = cut.groupBy("source_no").agg(F.min(F.struct("order", "until", "size", "left", "n")).alias("c"))
    found = {r["source_no"]: r["c"] for r in cut.collect()}
    end = (1 << 63) - 1
    return {
        no: (found[no]["order"], round((found[no]["left"] - found[no]["until"] + found[no]["size"]) / found[no]["n"])) if no in found else (end, 0)
        for no in wanted
    }


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    total_share: float = 1.5,
    repeats: int = 2,
    shards: int = SHARDS,
    seed: int = 42,
) -> DataFrame:
    """Plans a mix of all sources in which each contributes words by its weight.

    Sources take the weights in turn, in code point order with null last. The mix holds
    ``total_share`` times all words; no source is used more than ``repeats`` times over. Adds to every
    document ``size`` (its words), ``source_size``, ``target`` (its source's, in words), ``taken``
    (words that the mix uses, repeats counted) and ``picks``, one struct per use: ``copy``, ``shard``,
    ``place`` (its order within the shard) and ``words`` (fewer than ``size`` only for the one
    document per source that completes its target).

    The result depends only on ids, sizes and the seed. Null and empty texts have no words and are
    never picked; rows with equal ids are treated alike; columns named like an added one are
    replaced. The number of sources is expected to fit the driver, as their weights do.
    """
    spark = docs.sparkSession
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("bigint")
    base = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sizes = written(docs.select("source", base.alias("base"), size.alias("size")), "mix-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sources = sorted((tuple(r) for r in totals), key=lambda r: (r[0] is None, r[0] or ""))
    counts = [int(s[1]) for s in sources]
    targets = target_sizes(counts, [weights[i % len(weights)] for i in range(len(sources))], total_share * sum(counts), repeats)
    whole = [int(t // c) if c else 0 for t, c in zip(targets, counts)]
    bits = max(1, min(BLOCK_BITS, (MAX_CELLS // max(1, len(sources) * (repeats + 1))).bit_length() - 1))

    known = "source string, source_no int, source_size bigint, target double, whole int"
    table = spark.createDataFrame(
        [(s[0], i, counts[i], float(targets[i]), whole[i]) for i, s in enumerate(sources)], known
    )

    def order_of(base, copy):
        return F.xxhash64(base, copy).bitwiseAND(F.lit((1 << 63) - 1))

    numbered = sizes.join(F.broadcast(table), sizes["source"].eqNullSafe(table["source"])).select(
        "source_no", order_of(F.col("base"), F.col("whole")).alias("order"), "size"
    )
    wanted = {i: targets[i] - whole[i] * counts[i] for i in range(len(sources)) if targets[i] > whole[i] * counts[i]}
    cuts = _cuts(numbered, wanted, bits) if wanted else {}

    # Quotas: all blocks of each whole copy, and of the last copy those up to its cut.
    blocks = [(i, copy, 1 << bits) for i in range(len(sources)) for copy in range(whole[i])]
    blocks += [(i, whole[i], (cuts[i][0] >> (63 - bits)) + 1) for i in cuts]
    placed = []
    if blocks:
        quotas = split_quotas(np.array([b[2] for b in blocks]), shards, seed)
        for k, (i, copy, count) in enumerate(blocks):
            shuffled = np.random.default_rng([seed, i, copy]).permutation(count)
            placed.append((i, copy, np.repeat(np.arange(shards), quotas[:, k])[np.argsort(shuffled)].tolist()))
    plan: dict[int, list] = {}
    for i, copy, shard_of_block in placed:
        order, words = cuts[i] if copy == whole[i] else ((1 << 63) - 1, 0)
        plan.setdefault(i, []).append((copy, order, words, shard_of_block))
    copies = "array<struct<copy:int,until:bigint,words:bigint,shards:array<int>>>"
    plans = spark.createDataFrame([(i, plan.get(i, [])) for i in range(len(sources))], f"source_no int, copies {copies}")
    table = F.broadcast(table.join(plans, "source_no").select(F.struct("*").alias("_s")))

    def pick(c):
        order = order_of(F.col("_base"), c["copy"])
        words = F.when(order < c["until"], F.col("_size")).when(order == c["until"], F.least(c["words"], F.col("_size"))).otherwise(0)
        shard = F.get(c["shards"], F.shiftright(order, 63 - bits).cast("int"))
        return F.struct(c["copy"].alias("copy"), shard.alias("shard"), F.xxhash64(order).alias("place"), words.alias("words"))

    added = ("size", "source_size", "target", "taken", "picks")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    rows = docs.select(*kept, base.alias("_base"), size.alias("_size")).join(table, F.col("source").eqNullSafe(F.col("_s.source")))
    picks = F.filter(F.transform("_s.copies", pick), lambda p: p["words"] > 0)
    return rows.withColumn("_picks", picks).select(
        *kept,
        F.col("_size").alias("size"),
        F.col("_s.source_size").alias("source_size"),
        F.col("_s.target").alias("target"),
        F.aggregate("_picks", F.lit(0).cast("bigint"), lambda n, p: n + p["words"]).alias("taken"),
        F.col("_picks").alias("picks"),
    )


def deal_mix(docs: DataFrame, shards: int = SHARDS, part_rows: int = PART_ROWS) -> DataFrame:
    """The documents of a mix, one row per use, in the shards and the order that ``mix_sources`` plans.

    Each partition holds one shard, or a run of places of a shard with more than about ``part_rows``
    documents, and is sorted by place. Partitions follow each other by shard and place. Columns are
    those of ``docs``.
    """
    parts = max(1, -(-docs.count() // (shards * part_rows)))
    uses = mix_sources(docs, shards=shards).select(*[F.col(f"`{c}`") for c in docs.columns], F.explode("picks").alias("_pick"))
    # Places are spread evenly over all 64-bit numbers; their upper 31 bits, from 0 on, choose the part.
    upper = F.shiftright("_pick.place", 33) + (1 << 30)
    part = F.col("_pick.shard") * parts + F.shiftright(upper * parts, 31)
    return uses.repartitionById(shards * parts, part.cast("int")).sortWithinPartitions("_pick.place").drop("_pick")
