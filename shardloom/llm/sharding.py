"""Shards of near-equal bytes by histogram sort.

Rows are ordered by a 64-bit key that starts with a hash of the text and ends with a hash of the
row's id, so equal texts lie side by side and even a very large group of copies can be divided. The
splitters between shards are found by counting: each pass adds up the exact bytes per cell of the
key range, keeps the cells that still hold a splitter and divides only those further. Once every
splitter is within tolerance, the rows are exchanged once, straight to their places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardloom.llm.storage import written

# Bits of the key that the passes look at, one after the other. The first TEXT_BITS are the text's hash, so
# up to there no splitter can part equal texts.
TEXT_BITS = 40
LEVELS = (16, 32, TEXT_BITS, 52, 64)

# A splitter may miss its exact place by this share of a shard's bytes.
TOLERANCE = 0.001

# Bytes placed by one task, about; a shard is numbered by as many tasks as it needs.
TASK_BYTES = 64 << 20

# Bytes that a row takes besides its text, in shards of any kind.
ROW_BYTES = 8


def sort_key(text: Column, row_id: Column) -> Column:
    """40 bits of the text's hash, then 24 bits of the id's, as a non-negative-prefix bit string."""
    head = F.xxhash64(text).bitwiseAND(F.lit(~0xFFFFFF))
    return head.bitwiseOR(F.xxhash64(row_id).bitwiseAND(F.lit(0xFFFFFF)))


def _prefix(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits) if bits < 64 else key


def find_splitters(sizes: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """The first key of shards 1 to ``shards - 1``, each as (bits, prefix): rows whose key has a
    smaller prefix of so many bits lie before the splitter.

    ``sizes`` holds ``key`` and ``size``. A pass returns one row per non-empty cell around an open
    splitter, so what reaches the driver depends on the number of shards, not on the data.
    """
    total, largest = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(0))).first()
    found: dict[int, tuple[int, int]] = {}
    open_cells = {0: [(shard, total * shard / shards) for shard in range(1, shards)]}
    for known, bits in zip((0, *LEVELS), LEVELS):
        if not (open_cells and total):
            break
        # Equal texts are only parted if keeping them together misses by more than any single row could.
        allowed = max(tolerance * total / shards, largest if bits == TEXT_BITS else 0)
        near = sizes
        if known:
            cells = sizes.sparkSession.createDataFrame([(c,) for c in open_cells], "cell bigint")
            near = sizes.join(F.broadcast(cells), _prefix(F.col("key"), known) == F.col("cell"), "left_semi")
        counted = near.groupBy(_prefix(F.col("key"), bits).alias("cell")).agg(F.sum("size").alias("size")).collect()
        within: dict[int, list[tuple[int, int]]] = {}
        for cell, size in sorted(((c & (1 << 64) - 1, s) for c, s in counted)):
            within.setdefault(cell >> (bits - known), []).append((cell, size))
        next_open: dict[int, list[tuple[int, float]]] = {}
        for parent, targets in open_cells.items():
            below, children = 0, iter(within[parent & (1 << 64) - 1])
            cell, size = next(children)
            for shard, target in targets:
                while below + size < target:
                    below += size
                    cell, size = next(children)
                after = below + size - target
                if min(target - below, after) <= allowed or bits == 64:
                    found[shard] = (bits, cell + (after < target - below))
                else:
                    signed = cell - (1 << 64) if cell >> 63 else cell
                    next_open.setdefault(signed, []).append((shard, target - below))
        open_cells = next_open
    return [found.get(s, (LEVELS[0], 1 << LEVELS[0])) for s in range(1, shards)]


def _shard_of(key: Column, splitters: list[tuple[int, int]]) -> Column:
    """The number of splitters at or below the key, found by halving the list."""

    def choose(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        bits, cell = splitters[middle]
        if cell >> bits:
            return choose(low, middle)
        if bits == 64:  # compared as unsigned numbers: flipping the first bit keeps their order
            before = key.bitwiseXOR(F.lit(-(1 << 63))) < F.lit(cell - (1 << 63))
        else:
            before = _prefix(key, bits) < F.lit(cell)
        return F.when(before, choose(low, middle)).otherwise(choose(middle + 1, high))

    return choose(0, len(splitters)).cast("int")


def shard_by_bytes(docs: DataFrame, shards: int, tolerance: float = TOLERANCE) -> DataFrame:
    """Adds ``size`` (UTF-8 bytes of the text plus 8), ``shard`` and ``slot`` (0, 1, ... within it).

    Shards differ in bytes by little more than one document or the tolerance. Equal texts share a shard,
    unless that would put it further off than the largest document can. Null texts count as no bytes; null and repeated ids
    are placed like any other; every further column is kept, whatever its name. An empty table stays
    empty, and with few rows some shards may stay empty.
    """
    spark = docs.sparkSession
    key = sort_key(F.coalesce("text", F.lit("")), F.col("doc_id"))
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("bigint")
    sizes = written(docs.select(key.alias("key"), size.alias("size")), "shard-sizes")
    splitters = find_splitters(sizes, shards, tolerance)

    # A shard's rows are dealt into parts by their id's hash; a part's slots follow the parts before.
    total = sizes.agg(F.sum("size")).first()[0] or 0
    parts = max(-(-total // (shards * TASK_BYTES)), spark.sparkContext.defaultParallelism // shards + 1)
    part = F.pmod(F.hash("_p.key"), F.lit(parts))
    counts = (
        sizes.select(F.struct("key").alias("_p"))
        .groupBy(_shard_of(F.col("_p.key"), splitters).alias("shard"), part.alias("part"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))

    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.struct(key.alias("key"), size.alias("size")).alias("_p"))
    placed = row.withColumn("_shard", _shard_of(F.col("_p.key"), splitters)).withColumn("_part", part)
    placed = placed.withColumn("_at", F.row_number().over(Window.partitionBy("_shard", "_part").orderBy("_p.key")))
    starts = starts.select(F.struct("shard", "part", "start").alias("_s"))
    joined = placed.join(F.broadcast(starts), (F.col("_shard") == F.col("_s.shard")) & (F.col("_part") == F.col("_s.part")))
    kept = [F.col(f"_row.`{c}`").alias(c) for c in docs.columns if c not in ("size", "shard", "slot")]
    return joined.select(
        *kept, F.col("_p.size").alias("size"), F.col("_shard").alias("shard"), (F.col("_s.start") + F.col("_at") - 1).alias("slot")
    )
